"""Detects and masks personally identifiable information (PII) using weak supervision.

Labelers vote on every candidate span in the corpus, and the voting patterns are counted.
Expectation-maximisation estimates each labeler's reliability from their agreement (Ratner et al.,
"Data Programming", 2016). The resulting soft labels train a logistic span classifier, which also
uses the span's kind, length and context as features. No hand-labelled data is needed.
"""

from bisect import bisect
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.llm.linear_models import fit_logistic, sigmoid
from billfold.llm.pii_candidates import (
    BASE_KINDS,
    KINDS,
    Span,
    find_candidates,
    passes_base_check,
)
from billfold.llm.pii_labelers import LABELERS, Mention
from billfold.workers import register_pickle_by_value

LENGTH_BIN_EDGES = (8, 16, 32)
# Priors for labeler reliability and the PII rate, and their weight as a pseudo-count of candidates.
PRIOR_RELIABILITY = 0.85
PRIOR_SHARE = 0.3
PRIOR_WEIGHT = 20
# Labelers are assumed to be better than chance, but never perfect.
RELIABILITY_RANGE = (0.6, 0.99)
# Bounded so a span stays unmasked if all labelers abstain, and votes can override a low prior.
CLASS_PRIOR_RANGE = (0.1, 0.4)
UNSEEN_WEIGHT = 0.1
MIN_PROBABILITY = 0.5

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SpanModel:
    """The labelers' estimated reliabilities, and the weights of the classifier trained on them."""

    reliabilities: dict[str, float]
    weights: np.ndarray

    def spans_in(self, text: str) -> list[Span]:
        """Return the PII spans in `text`, sorted by start and kind.

        Valid spans of a base kind are always included. Spans accepted by the classifier are added
        in descending order of probability, unless they overlap a span that is already included.
        """
        candidates = list(find_candidates(text))
        spans = [
            span
            for span in candidates
            if span.kind in BASE_KINDS
            and passes_base_check(span.kind, text[span.start : span.end])
        ]
        if to_classify := [span for span in candidates if span.kind not in BASE_KINDS]:
            patterns = np.array(
                [_extract_pattern(Mention.of(span, text)) for span in to_classify]
            )
            probs = sigmoid(_build_features(patterns) @ self.weights)
            is_covered = np.zeros(len(text), bool)
            for span in spans:
                is_covered[span.start : span.end] = True
            for prob, span in sorted(
                zip(probs, to_classify, strict=True), reverse=True
            ):
                if (
                    prob > MIN_PROBABILITY
                    and not is_covered[span.start : span.end].any()
                ):
                    is_covered[span.start : span.end] = True
                    spans.append(span)
        return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))

    def masked(self, text: str) -> str:
        """Replace each PII span with a tag such as [EMAIL]. Overlapping spans share one tag."""
        parts, cursor = [], 0
        for kind, start, end in self.spans_in(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def train_span_model(docs: DataFrame) -> SpanModel:
    """Train on the candidate spans in all texts, falling back to the priors if there are none.

    Only pattern counts are collected to the driver. Their number is bounded by the possible
    combinations of kind, votes and span features.
    """
    register_pickle_by_value()
    partial_counts = docs.select("text").mapInArrow(
        _count_patterns, "pattern array<int>, n long"
    )
    rows = sorted(partial_counts.groupBy("pattern").agg(F.sum("n")).collect())
    return fit_span_model({tuple(pattern): n for pattern, n in rows})


def detect_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return `doc_id` and the PII `spans` (kind, start and end in code points) for every row.

    If no model is given, one is trained on `docs`. Each row's full text is scanned independently in
    linear time, so duplicate rows and rows with a null id are preserved. Null and empty texts have
    no spans, other columns are ignored, and empty input returns no rows.
    """
    register_pickle_by_value()
    model = model or train_span_model(docs)

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.spans_in(text.as_py() or "") for text in texts], SPANS_TYPE
        )

    return docs.select("doc_id", detect_spans("text").alias("spans"))


def mask_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace PII spans in `text` with tags, preserving all rows, other columns and nulls."""
    register_pickle_by_value()
    model = model or train_span_model(docs)

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        raw_texts = (text.as_py() for text in texts)
        return pa.array(
            [text and model.masked(text) for text in raw_texts], pa.string()
        )

    return docs.withColumn("text", mask_texts("text"))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def fit_span_model(counts: dict[tuple[int, ...], int]) -> SpanModel:
    """Fit the label model to pattern counts, and train the classifier on its posteriors."""
    seen = np.array(list(counts), np.int64).reshape(-1, _VOTES.stop)
    n = np.array(list(counts.values()), float)
    reliabilities, priors = estimate_reliabilities(seen[:, _KIND], seen[:, _VOTES], n)

    # Add every pattern of up to two votes with a small weight, so the classifier also learns the
    # label model's posteriors for patterns missing from this corpus.
    vote_combos = [
        v for v in product((-1, 0, 1), repeat=len(LABELERS)) if np.count_nonzero(v) <= 2
    ]
    feature_combos = product(
        range(len(KINDS)), range(len(LENGTH_BIN_EDGES) + 1), (0, 1)
    )
    unseen = [
        (*features, *votes) for features in feature_combos for votes in vote_combos
    ]
    patterns = np.vstack([seen, unseen])
    n = np.append(n, np.full(len(unseen), UNSEEN_WEIGHT))
    posteriors = _compute_posteriors(
        patterns[:, _KIND], patterns[:, _VOTES], reliabilities, priors
    )
    weights = fit_logistic(_build_features(patterns), posteriors, n, ridge=0.01)
    names = [labeler.__name__ for labeler in LABELERS]
    return SpanModel(dict(zip(names, reliabilities.tolist(), strict=True)), weights)


def estimate_reliabilities(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each kind's class prior by expectation-maximisation."""
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    priors = np.full(len(KINDS), PRIOR_SHARE)
    n_votes = counts @ (votes != 0)
    n_by_kind = np.bincount(kinds, counts, len(KINDS))
    while True:
        prev_params = np.append(reliabilities, priors)
        expected_pii = counts * _compute_posteriors(kinds, votes, reliabilities, priors)
        n_correct = expected_pii @ (votes > 0) + (counts - expected_pii) @ (votes < 0)
        reliabilities = np.clip(
            _smoothed_rate(n_correct, n_votes, PRIOR_RELIABILITY), *RELIABILITY_RANGE
        )
        pii_by_kind = np.bincount(kinds, expected_pii, len(KINDS))
        priors = np.clip(
            _smoothed_rate(pii_by_kind, n_by_kind, PRIOR_SHARE), *CLASS_PRIOR_RANGE
        )
        if np.abs(np.append(reliabilities, priors) - prev_params).max() < 1e-6:
            return reliabilities, priors


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + PRIOR_WEIGHT * prior) / (trials + PRIOR_WEIGHT)


def _compute_posteriors(kinds, votes, reliabilities, priors) -> np.ndarray:
    def log_odds(probs: np.ndarray) -> np.ndarray:
        return np.log(probs / (1 - probs))

    return sigmoid(log_odds(priors)[kinds] + votes @ log_odds(reliabilities))


_KIND = 0
_LENGTH = 1
_APART = 2
_VOTES = slice(3, 3 + len(LABELERS))


def _extract_pattern(mention: Mention) -> tuple[int, ...]:
    """Return a mention's kind, its length bin, whether whitespace precedes it, and its votes."""
    length_bin = bisect(LENGTH_BIN_EDGES, len(mention.value))
    after_space = not mention.before[-1:].strip()
    return (
        KINDS.index(mention.kind),
        length_bin,
        int(after_space),
        *(labeler(mention) for labeler in LABELERS),
    )


def _build_features(patterns: np.ndarray) -> np.ndarray:
    kind_onehot = np.eye(len(KINDS))[patterns[:, _KIND]]
    length_onehot = np.eye(len(LENGTH_BIN_EDGES) + 1)[patterns[:, _LENGTH]]
    votes = patterns[:, _VOTES]
    return np.column_stack(
        [kind_onehot, length_onehot, patterns[:, _APART], votes > 0, votes < 0]
    )


def _count_patterns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for text in (value.as_py() or "" for value in batch["text"]):
            counts.update(
                _extract_pattern(Mention.of(span, text))
                for span in find_candidates(text)
            )
    patterns = pa.array(map(list, counts), pa.list_(pa.int32()))
    yield pa.record_batch(
        {"pattern": patterns, "n": pa.array(counts.values(), pa.int64())}
    )
