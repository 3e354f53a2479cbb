"""Finds candidate PII spans. Every search runs in time linear in the text length."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

# A match of a base kind is PII if and only if it passes that kind's validation.
BASE_KINDS = ("email", "ip", "card", "phone")
# Matches of these kinds are only candidates, which the span classifier accepts or rejects.
LEARNED_KINDS = (
    "secret",
    "iban",
    "ssn",
    "local_phone",
    "ipv6",
    "spelled_email",
    "address",
    "name",
)
KINDS = BASE_KINDS + LEARNED_KINDS

_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_SPELLED_DOMAIN = re.compile(
    r"[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++"
)
_DIGIT = re.compile("[0-9]")
_NAME = re.compile(r"[A-Z](?<!\w.)[a-z]++(?=( [A-Z][a-z]++(?:-[A-Z][a-z]++)?)\b)")
_PASSWORD = re.compile(r"assw(?:or)?d[\"']? ?[:=] ?[\"']?([^\s\"']{6,})")
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
    "secret": re.compile(
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+", re.A
    ),
    "iban": re.compile(
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "ssn": re.compile(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}\b"),
    "local_phone": re.compile(
        r"[(0-9](?<![\w+].)[0-9]{2,3}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}\b"
    ),
    "ipv6": re.compile(
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){3,7}(?![\w:])"
    ),
    "address": re.compile(r"[0-9](?<![\w.-].)[0-9]{0,4}+(?: [A-Z][a-z]++){2,3}\b"),
}


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_candidates(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches. Only names may overlap one another."""
    yield from _find_email_addresses("email", _EMAIL_DOMAIN, text)
    if "[at]" in text or "(at)" in text:
        yield from _find_email_addresses(
            "spelled_email", _SPELLED_DOMAIN, text, gap=" "
        )
    yield from (
        Span("name", match.start(), match.end(1)) for match in _NAME.finditer(text)
    )
    yield from (Span("secret", *match.span(1)) for match in _PASSWORD.finditer(text))

    # No pattern spans multiple lines, so only lines containing a digit need to be searched.
    end = 0
    while digit := _DIGIT.search(text, end):
        start, end = text.rfind("\n", end, digit.start()) + 1, text.find(
            "\n", digit.end()
        )
        end = len(text) if end < 0 else end
        for kind, pattern in _NUMERIC_PATTERNS.items():
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text, start, end)
            )


def passes_base_check(kind: str, value: str) -> bool:
    digit_string = "".join(_DIGIT.findall(value))
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digit_string) <= 19 and _passes_luhn(digit_string)
    if kind == "phone":
        return 10 <= len(digit_string) <= 15
    return kind == "email"


def _passes_luhn(digit_string: str) -> bool:
    weighted = (int(digit) << i % 2 for i, digit in enumerate(reversed(digit_string)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _find_email_addresses(
    kind: str, domain_pattern: re.Pattern, text: str, gap: str = ""
) -> Iterator[Span]:
    """Match each domain and then its local part, to avoid rescanning words from every letter."""
    search_start = 0
    for match in domain_pattern.finditer(text):
        prefix = text[search_start : match.start()].removesuffix(gap)
        start = len(prefix.rstrip(_LOCAL_PART_CHARS))
        if start < len(prefix):
            yield Span(kind, search_start + start, match.end())
        search_start = match.end() if start < len(prefix) else match.start() + 1
