"""Text embedders: callables that take a list of texts and return one vector per text."""

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike

from billfold.functions.vectors import DIMENSIONS

Embedder = Callable[[list[str]], ArrayLike]

# A letter followed by letters or digits, so customer ids match but amounts and years do not.
_WORD = re.compile(r"[^\W\d_][^\W_]*")
MAX_WORD_WEIGHT = 9
HASHING_MODEL_NAME = "hashed-words"


def get_model_name(embedder: Embedder) -> str:
    """Return the embedder's model identifier: its `name`, plus its `dimensions` if defined."""
    name = getattr(embedder, "name", None) or getattr(
        embedder, "__name__", type(embedder).__name__
    )
    return f"{name}/{embedder.dimensions}" if hasattr(embedder, "dimensions") else name


def resolve_offline_embedder(model_name: str | None) -> "HashingEmbedder | None":
    """Return the built-in embedder for `model_name`, or None if there is no match."""
    name, _, dimensions = (model_name or "").partition("/")
    return HashingEmbedder(int(dimensions)) if name == HASHING_MODEL_NAME else None


@dataclass(frozen=True)
class HashingEmbedder:
    """Embed text by random indexing, summing one pseudo-random vector per distinct word.

    Longer words tend to be rarer and get higher weights, so a customer id or a city name
    outweighs the words around it. This needs no model files or network access and works in any
    writing system, but similarity is lexical rather than semantic.
    """

    dimensions: int = DIMENSIONS
    name = HASHING_MODEL_NAME

    def __call__(self, texts: list[str]) -> np.ndarray:
        words_by_text = [set(_WORD.findall(text.lower())) or {text} for text in texts]
        vectors = {
            word: self._word_vector(word) for word in set().union(*words_by_text)
        }
        return np.array(
            [np.sum([vectors[w] for w in words], axis=0) for words in words_by_text]
        )

    def _word_vector(self, word: str) -> np.ndarray:
        hash_bytes = np.frombuffer(
            hashlib.shake_128(word.encode()).digest(self.dimensions), np.int8
        )
        return np.copysign(
            min(len(word), MAX_WORD_WEIGHT), hash_bytes, dtype=np.float64
        )
