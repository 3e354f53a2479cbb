"""All names, numbers, addresses and credentials in this module are synthetic test data."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billfold.llm import queries
from billfold.llm.documents import read_corpus_table
from billfold.llm.pii import (
    estimate_reliabilities,
    detect_pii,
    fit_span_model,
    mask_pii,
    train_span_model,
)
from tests.helpers import rows_by_key, rows
from tests.llm.corpora import EDGE_CASE_ROWS, sample_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@.+- (\né1",
    "b.c",
    "@x.y",
    "1.2",
    ".255",
    ".0256",
    "4111 1111",
    "11111111",
    "+44 20",
]


def is_valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    luhn_sum = sum(digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    valid_by_kind = {
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }
    return valid_by_kind.get(kind, True)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def format_spans(spans) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


@pytest.fixture(scope="module", params=["untrained", "trained"])
def model(request, spark, large_dir):
    if request.param == "untrained":
        return fit_span_model({})
    return train_span_model(read_corpus_table(spark, large_dir, "documents"))


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_patterns(model, text):
    actual = [span for span in model.spans_in(text) if span.kind in REFERENCE_PATTERNS]
    assert actual == base_spans(text)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("ask a.b@example.com or +1 (555) 555-0100.", "ask [EMAIL] or [PHONE]."),
        ("paid by 4111-1111-1111-1111 at x@10.0.0.7", "paid by [CARD] at [EMAIL]"),
        ('token = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"', 'token = "[SECRET]"'),
        ("Password: Made4Tests", "Password: [SECRET]"),
        ("SSN 123-45-6789, call (555) 555-0100", "SSN [SSN], call [LOCAL_PHONE]"),
        ("to DE89 3704 0044 0532 0130 00 today", "to [IBAN] today"),
        ("client 2001:db8::8a2e:370:7334", "client [IPV6]"),
        ("write jo [at] example [dot] org", "write [SPELLED_EMAIL]"),
        ("Dear Mary Smith, ship to 12 Elm Street", "Dear [NAME], ship to [ADDRESS]"),
        ("commit 0f1e2d3c4b5a69788796a5b4c3d2e1f0", None),
        ("order 4111-1111-1111-1112 from 999.1.1.1", None),
        ("General Public License, version 3. In 1999 Great Britain won", None),
        ("see a-long-title-of-a-post-from-2024 and 000-12-3456", None),
    ],
)
def test_masks_pii_without_false_positives(model, text, masked):
    assert model.masked(text) == (masked or text)


def test_estimates_reliabilities_without_ground_truth_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.9, 0.8, 0.7, 0.65])
    labels = np.where(rng.random((20_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < true_reliabilities, labels, -labels)
    votes, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    reliabilities, priors = estimate_reliabilities(
        np.zeros(len(counts), int), votes, counts
    )
    assert [*reliabilities, priors[0]] == pytest.approx(
        [*true_reliabilities, 0.3], abs=0.02
    )


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a@", "@a.a", "+1", "A", "Aa ", "a-", "1:"]
)
def test_scans_long_adversarial_input_in_linear_time(unit):
    fit_span_model({}).spans_in(unit * 50_000 + "@")


def test_sample_corpus_yields_exactly_base_and_secret_spans(spark, sample_dir):
    actual = rows_by_key(queries.personal_data_spans(spark, sample_dir))
    for doc_id, text in sample_rows(sample_dir):
        reference_spans = base_spans(text)
        secret_spans = [
            ("secret", *match.span()) for match in re.finditer("[0-9a-f]{40}", text)
        ]
        assert actual.pop(doc_id) == {
            "doc_id": doc_id,
            **{
                f"n_{kind}": sum(span[0] == kind for span in reference_spans)
                for kind in REFERENCE_PATTERNS
            },
            "base_sha256": hashlib.sha256(
                format_spans(reference_spans).encode()
            ).hexdigest(),
            "spans": format_spans(
                sorted(reference_spans + secret_spans, key=lambda span: span[1])
            ),
        }
    assert not actual


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert rows(detect_pii(odd_docs), "spans") == [([],)] * len(EDGE_CASE_ROWS)
    masked_df = mask_pii(odd_docs)
    assert masked_df.columns == odd_docs.columns
    assert Counter(rows(masked_df, "doc_id", "text")) == Counter(EDGE_CASE_ROWS)
    assert detect_pii(no_docs).count() == 0
