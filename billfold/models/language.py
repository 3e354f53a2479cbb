"""Language models: callables that take chat messages and return a reply, or raise on failure."""

import re
from collections.abc import Callable

LanguageModel = Callable[[list[dict[str, str]]], str]

# Prompt templates.
SYSTEM_MESSAGE = (
    "You are a telecom analytics assistant. Answer using ONLY the given context. "
    "If the answer is not in the context, say so."
)
USER_MESSAGE = "Context:\n{context}\n\nQuestion:\n{question}"
NO_CONTEXT = "No relevant context found."

NOT_IN_CONTEXT = "The answer is not in the context."

_USER_MESSAGE_PATTERN = re.compile(
    USER_MESSAGE.format(context="(.*?)", question="(.*)"), re.DOTALL
)
_WORD = re.compile(r"\w+")
_ENTITY_TYPE_WORDS = {"account", "city", "customer", "id"}


def quote_context(messages: list[dict[str, str]]) -> str:
    """Return the context line that best matches the entities named in the question.

    This offline stub is deterministic and purely extractive; it does not interpret the question.
    """
    context, question = _USER_MESSAGE_PATTERN.fullmatch(
        messages[-1]["content"]
    ).groups()
    question_words = set(_WORD.findall(question.lower())) - _ENTITY_TYPE_WORDS

    def score_entity_overlap(line: str) -> int:
        entities = {word.lower() for word in _WORD.findall(line) if word[0].isupper()}
        return sum(map(len, entities & question_words))

    best_line = max(context.split("\n"), key=score_entity_overlap)
    return (
        best_line
        if context != NO_CONTEXT and score_entity_overlap(best_line)
        else NOT_IN_CONTEXT
    )
