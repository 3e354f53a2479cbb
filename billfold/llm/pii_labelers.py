"""Noisy labeling functions. Each votes +1 for PII, -1 for not PII, or 0 to abstain."""

import ipaddress
import re
from typing import NamedTuple

from billfold.llm.pii_candidates import Span, passes_base_check

CONTEXT_CHARS = 32

# The typical format of each kind.
FORMAT_PATTERNS = {
    "email": r"[A-Za-z0-9][\w.+-]*@[\w.-]+\.[A-Za-z]{2,}",
    "ip": r"[1-9]\d{0,2}(\.\d{1,3}){3}",
    "card": r"\d{14,19}|\d{4}([ -]\d{4,6}){2,3}",
    "phone": r"\+\d{1,3}( ?\(\d{1,4}\))?([ .-]?\d){6,12}",
    "iban": r"\w{15,34}|(\w{4} ){3,7}\w{1,4}",
    "local_phone": r"\(\d{3}\) \d{3}-\d{4}|\d{3}([.-])\d{3}\1\d{4}|0\d{2,3} \d{3,4} \d{4}",
}

# Gazetteers of common given names, family names, and suffixes of non-person entity names.
GIVEN_NAMES = frozenset(
    "Ahmed Alice Ana Andrew Anna Barbara Carlos Carmen Charles Daniel David Elizabeth Emily Emma"
    " Fatima Hans James Jane Jean Jennifer John Jose Joseph Juan Julia Laura Linda Maria Marie Mary"
    " Michael Mohammed Olivia Paul Peter Pierre Priya Rahul Richard Robert Sarah Sophie Susan"
    " Thomas Wei William".split()
)
FAMILY_NAMES = frozenset(
    "Ali Anderson Bernard Brown Chen Davis Dubois Fischer Garcia Gonzalez Hernandez Johnson Jones"
    " Khan Kim Kumar Lee Lopez Martin Martinez Miller Moore Nguyen Patel Rodriguez Schmidt"
    " Schneider Sharma Singh Smith Taylor Wang Weber Williams Wilson".split()
)
NON_PERSON_WORDS = frozenset(
    "Airport Avenue Bank City College Commons Company County Foundation Inc Institute License Park"
    " Public River Road School Street University".split()
)

# Gazetteers of top-level domains, card issuers, calling codes, key prefixes and street types.
GAZETTEER_PATTERNS = {
    "email": r"\.(com|de|edu|es|fr|gov|in|io|net|org|uk)$",
    "spelled_email": r"\b(com|de|edu|es|fr|gov|in|io|net|org|uk)$",
    "card": r"^(2[2-7]|3[47]|4\d|5[1-5]|6[05])[\d -]{11}",
    "phone": r"^\+(1|33|34|44|49|61|81|86|91)",
    "secret": r"^(AIza|AKIA|gh[pos]_|glpat-|sk[-_]|xox[bp]-)",
    "iban": r"^(AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
    "address": r" (Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Place|Rd|Road|St|Street|Way)\b",
}
PLACEHOLDERS = (
    r"(?i)^(0\.0\.0\.0|127\.|fe80:|no-?reply@|[<{$])|changeme|(.)\2{5}|your[_-]"
)

# Context words that indicate each kind, and those that indicate a non-PII number or name.
POSITIVE_CUES = {
    "email": "contact|e-?mail|write",
    "spelled_email": "contact|e-?mail|write",
    "ip": "address|client|host|ip",
    "ipv6": "address|client|host|ip",
    "card": "amex|card|credit|mastercard|visa",
    "phone": "call|fax|mobile|phone|tel",
    "local_phone": "call|fax|mobile|phone|tel",
    "secret": "apikey|auth|bearer|credentials?|key|passwd|password|secret|token",
    "iban": "account|bank|iban|transfer",
    "ssn": "social security|ssn|taxpayer",
    "address": "address|deliver|lives|resides|ship",
    "name": "dear|dr|herr|madame|miss|mr|mrs|ms|name|named|prof|regards|signed|sincerely",
}
NEGATIVE_CUES = "build|checksum|commit|digest|hash|invoice|isbn|md5|order|part|serial|sha[0-9]*|version"


class Mention(NamedTuple):
    """A candidate span with its surrounding context."""

    kind: str
    before: str
    value: str
    after: str

    @classmethod
    def of(cls, span: Span, text: str) -> "Mention":
        kind, start, end = span
        before = text[max(start - CONTEXT_CHARS, 0) : start].lower()
        return cls(
            kind, before, text[start:end], text[end : end + CONTEXT_CHARS].lower()
        )


def usual_form(mention: Mention) -> int:
    if mention.kind not in FORMAT_PATTERNS:
        return 0
    return 1 if re.fullmatch(FORMAT_PATTERNS[mention.kind], mention.value) else -1


def valid_content(mention: Mention) -> int:
    """Vote on check digits, numeric ranges and, for a secret, whether it looks random."""
    kind, _, value, _ = mention
    if kind in ("ip", "card", "phone"):
        is_valid = passes_base_check(kind, value)
    elif kind == "iban":
        compact = value.replace(" ", "")
        is_valid = (
            int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
        )
    elif kind == "ssn":
        is_valid = not re.search(r"^(000|666|9)|-00-|-0000", value)
    elif kind == "ipv6":
        is_valid = _is_ipv6(value)
    elif kind == "secret" and len(value) >= 20:
        is_valid = (
            len(re.findall(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])|[a-z](?=[A-Z])", value)) >= 2
        )
    else:
        return 0
    return 1 if is_valid else -1


def known_part(mention: Mention) -> int:
    if mention.kind == "name":
        return int(mention.value.split()[0] in GIVEN_NAMES)
    match = mention.kind in GAZETTEER_PATTERNS and re.search(
        GAZETTEER_PATTERNS[mention.kind], mention.value
    )
    return 1 if match else -1 if mention.kind == "address" else 0


def known_ending(mention: Mention) -> int:
    suffix = mention.value.rpartition(" ")[2]
    return (
        (suffix in FAMILY_NAMES) - (suffix in NON_PERSON_WORDS)
        if mention.kind == "name"
        else 0
    )


def placeholder(mention: Mention) -> int:
    return -1 if re.search(PLACEHOLDERS, mention.value) else 0


def announced(mention: Mention) -> int:
    """Vote on whether the nearest preceding cue word is positive or negative for this kind."""
    cue_pattern = (
        rf"(?<![a-z])(?:({POSITIVE_CUES[mention.kind]})|{NEGATIVE_CUES})(?![^\W_])"
    )
    if mention.kind == "name":
        cue_pattern += r"(?: is)?\W{1,3}$"
    matches = re.findall(cue_pattern, mention.before)
    return 0 if not matches else 1 if matches[-1] else -1


def setting(mention: Mention) -> int:
    """Vote +1 for a PII field's value, -1 for a non-PII field's or for part of a token or path."""
    if re.search(
        rf"(?<![a-z])({POSITIVE_CUES[mention.kind]})[\"']? ?[:=] ?[\"']?$",
        mention.before,
    ):
        return 1
    has_negative_cue = re.search(
        rf"(?<![a-z])({NEGATIVE_CUES})\W{{1,4}}$", mention.before
    )
    is_embedded = re.search(r"[\w/]\Z", mention.before) or re.match(
        r"[\w/]", mention.after
    )
    return -1 if has_negative_cue or is_embedded else 0


REGEX_LABELERS = (usual_form, valid_content)
GAZETTEER_LABELERS = (known_part, known_ending, placeholder)
CONTEXT_LABELERS = (announced, setting)
LABELERS = REGEX_LABELERS + GAZETTEER_LABELERS + CONTEXT_LABELERS


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True
