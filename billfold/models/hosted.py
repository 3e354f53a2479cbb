"""Adapters for hosted models behind an OpenAI-compatible client.

The client is created lazily in each task and reads its credentials from the executor's
environment, so they never pass through Spark. The client handles retries and rate limits.
"""

import importlib
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from billfold.functions.vectors import DIMENSIONS


def _load_openai_client_class() -> Callable:
    return importlib.import_module("openai").OpenAI


@dataclass
class _HostedModel:
    """Base class for hosted models. `name` is the model id and `connect` is the client factory.

    With the default factory, construction fails fast if `openai` is not installed.
    """

    name: str
    connect: Callable = field(default_factory=_load_openai_client_class)

    @cached_property
    def client(self):
        return self.connect()


@dataclass
class HostedEmbedder(_HostedModel):
    dimensions: int = DIMENSIONS

    def __call__(self, texts: list[str]) -> list[list[float]]:
        request = {"model": self.name, "input": texts, "dimensions": self.dimensions}
        items = self.client.embeddings.create(**request).data
        return [item.embedding for item in sorted(items, key=lambda item: item.index)]


@dataclass
class HostedChat(_HostedModel):
    """A hosted chat model. `concurrency` is the number of in-flight requests per task."""

    concurrency: int = 8

    def __call__(self, messages: list[dict[str, str]]) -> str:
        choice, *_ = self.client.chat.completions.create(
            model=self.name, messages=messages
        ).choices
        return choice.message.content
