"""A Naive Bayes SVM (NBSVM) text quality classifier.

Based on Wang and Manning, "Baselines and Bigrams", 2012. Each text is represented by binary
features: hashed n-grams of words and of word shapes, which generalize to unseen words and
languages. Each feature is scaled by its log-count ratio between the classes, and a hinge-loss
model is fitted to the scaled features.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.llm.arrays import (
    rebatch_by_text_size,
    distinct,
    flatten_bytes,
    flatten_lists,
    offsets_to_segment_ids,
    slice_by_bytes,
)
from billfold.llm.documents import get_consistent_labels, distinct_documents
from billfold.llm.groups import join_texts
from billfold.llm.linear_models import fit_hinge, fit_logistic, sigmoid
from billfold.llm.words import LOWER_CASE, TEXT_BATCH_BYTES, ngram_hashes, word_hashes
from billfold.workers import register_pickle_by_value
from billfold.workspace import materialize

FEATURE_BITS = 18
N_FEATURES = 2**FEATURE_BITS
WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3, 4)
FOLDS = 3
MIN_SCORE = 0.3
# Feature counts are split into this many slices of the feature space for the shuffle.
N_COUNT_SLICES = 64

# Word shapes map lowercase and non-ASCII bytes to "a", uppercase to "A" and digits to "0".
_SHAPE_LOOKUP = np.frombuffer(
    bytes.maketrans(
        (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
)


@dataclass(frozen=True)
class QualityModel:
    """NBSVM parameters: log-count ratios and calibrated weights for the scaled features."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sum_per_text = partial(
            np.bincount, offsets_to_segment_ids(offsets), minlength=len(offsets) - 1
        )
        values = self.ratios[features]
        norms = np.maximum(np.sqrt(sum_per_text(weights=values * values)), 1)
        return sum_per_text(weights=values * self.weights[features]) / norms + self.bias


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    cost: float = 1.0,
    max_sample_rows: int = 20_000,
    max_sample_features: int = 2**25,
) -> QualityModel:
    """Train a binary classifier on the text of documents labelled 0 or 1.

    Log-count ratios are computed over all labelled documents. The hinge-loss model is fitted in a
    single task on a pseudo-random sample of at most `max_sample_rows` untruncated texts, with at
    most `max_sample_features` n-grams in total.

    Null and conflicting labels, rows with a null id, and extra columns are ignored. Rows are
    deduplicated by id. With fewer than two classes (e.g. an empty table), every text's score is
    the smoothed fraction of positive labels.
    """
    register_pickle_by_value()
    labelled = join_texts(
        materialize(get_consistent_labels(labels, label_col)), distinct_documents(docs)
    )
    sample_hash = F.xxhash64("doc_id", F.lit("sample"))
    sampled_hashes = (
        labelled.select(sample_hash.alias("draw"))
        .orderBy("draw")
        .limit(max_sample_rows)
    )
    max_sample_hash = sampled_hashes.agg(F.max("draw")).first()[0] or 0

    sample_and_counts = materialize(
        labelled.select("text", "label", sample_hash.alias("draw")).mapInArrow(
            partial(_sample_and_count_features, max_sample_hash),
            "label int, slice int, draw long, numbers array<int>",
        )
    )
    ratios = _log_count_ratios(sample_and_counts.filter(F.col("slice").isNotNull()))
    sample = (
        sample_and_counts.filter(F.col("slice").isNull())
        .repartition(1)
        .sortWithinPartitions("draw")
    )
    fit = partial(_fit_sample, ratios, cost, max_sample_features)
    fitted = sample.mapInArrow(fit, "weights array<double>, bias double").first()
    weights, bias = fitted or (np.zeros(N_FEATURES), 0.0)
    return QualityModel(ratios, np.array(weights), bias)


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """Return the probability of label 1 for the full text.

    Null, empty and blank texts all get the same score.
    """
    register_pickle_by_value()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = (
            extract_ngram_features(texts[rows])
            for rows in slice_by_bytes(texts, TEXT_BATCH_BYTES)
        )
        return pa.array(
            sigmoid(np.concatenate([model.margins(*chunk) for chunk in chunks]))
        )

    return score(text)


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` for every row, including duplicates and null ids."""
    scored = docs.select("doc_id", quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows that score at least `min_score`, preserving all columns."""
    return docs.filter(quality_score("text", model) >= min_score)


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as a flat array, with per-text offsets."""
    data, offsets = flatten_bytes(texts)
    words, word_offsets = word_hashes(LOWER_CASE[data], offsets)
    shapes = _shape_hashes(data, offsets)
    # A word that repeats the previous word gets a different shape hash.
    is_repeat = np.diff(words, prepend=words[:1], append=words[-1:]) == 0
    is_repeat[word_offsets[word_offsets < len(is_repeat)]] = False
    shapes += is_repeat[: len(words)]

    keys = []
    for tokens, ngram_sizes in ((words, WORD_NGRAMS), (~shapes, SHAPE_NGRAMS)):
        for n in ngram_sizes:
            hashes, feature_offsets = ngram_hashes(tokens, word_offsets, n)
            features = (hashes >> (64 - FEATURE_BITS)).view(np.int64)
            keys.append(
                offsets_to_segment_ids(feature_offsets) << FEATURE_BITS | features
            )
    unique_keys = distinct(np.concatenate(keys))
    feature_offsets = np.searchsorted(
        unique_keys, np.arange(len(offsets)) << FEATURE_BITS
    )
    return (unique_keys & N_FEATURES - 1).astype(np.int32), feature_offsets


def _shape_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each word's shape, collapsing runs of the same character class."""
    char_classes = _SHAPE_LOOKUP[data]
    is_run_start = np.ones(len(char_classes) + 1, bool)
    is_run_start[1:-1] = char_classes[1:] != char_classes[:-1]
    is_run_start[offsets] = True
    starts = np.flatnonzero(is_run_start[:-1])
    return word_hashes(char_classes[starts], np.searchsorted(starts, offsets))[0]


def _sample_and_count_features(
    last_draw: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the sampled texts' features and the partition's sliced feature counts in one pass.

    A text is sampled if its sampling hash (`draw`) is at most `last_draw`.
    """

    def build_batch(labels, slices, sample_hashes, values: pa.Array) -> pa.RecordBatch:
        columns = [pa.array(labels, pa.int32()), pa.array(slices, pa.int32())]
        columns += [pa.array(sample_hashes, pa.int64()), values]
        return pa.record_batch(columns, ["label", "slice", "draw", "numbers"])

    counts = np.zeros(2 * N_FEATURES, np.int32)
    for batch in rebatch_by_text_size(batches, TEXT_BATCH_BYTES):
        labels, sample_hashes = batch["label"].to_numpy(), batch["draw"].to_numpy()
        features, offsets = extract_ngram_features(batch["text"])
        np.add.at(
            counts,
            labels[offsets_to_segment_ids(offsets)] * N_FEATURES + features,
            np.int32(1),
        )
        lists = pa.ListArray.from_arrays(offsets, features)
        yield build_batch(labels, [None] * len(batch), sample_hashes, lists).filter(
            sample_hashes <= last_draw
        )

    labels, slices = np.divmod(np.arange(2 * N_COUNT_SLICES), N_COUNT_SLICES)
    lists = pa.ListArray.from_arrays(
        np.arange(2 * N_COUNT_SLICES + 1) * (N_FEATURES // N_COUNT_SLICES), counts
    )
    has_counts = counts.reshape(2 * N_COUNT_SLICES, -1).any(axis=1)
    yield build_batch(labels, slices, [None] * len(lists), lists).filter(has_counts)


def _log_count_ratios(partial_counts: DataFrame) -> np.ndarray:
    """Compute log-count ratios, with proportional smoothing so that unseen features get 0."""

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(N_FEATURES // N_COUNT_SLICES, np.int64)
        for batch in batches:
            total += (
                flatten_lists(batch["numbers"])[0]
                .to_numpy()
                .reshape(len(batch), -1)
                .sum(axis=0)
            )
        yield batch.select(["label", "slice"])[:1].append_column(
            "numbers", pa.array([total])
        )

    counts = np.zeros((2, N_COUNT_SLICES, N_FEATURES // N_COUNT_SLICES))
    by_slice = partial_counts.groupBy("label", "slice")
    summed = by_slice.applyInArrow(
        sum_counts, "label int, slice int, numbers array<long>"
    )
    for label, slice_id, slice_counts in summed.collect():
        counts[label, slice_id] = slice_counts
    counts = counts.reshape(2, N_FEATURES)
    totals = counts.sum(axis=1, keepdims=True) + 1
    log_freq_neg, log_freq_pos = np.log(counts / totals + 2 / totals.min())
    return log_freq_pos - log_freq_neg


def _fit_sample(
    ratios: np.ndarray,
    cost: float,
    max_features: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, labels, n_features = [], [], 0
    for batch in batches:
        for label, features in zip(
            batch["label"].to_pylist(), batch["numbers"], strict=True
        ):
            if (n_features := n_features + len(features)) <= max_features:
                rows.append(features.values.to_numpy())
                labels.append(label)
    model = _fit_calibrated(rows, np.array(labels, np.int64), ratios, cost)
    yield pa.record_batch({"weights": pa.array([model.weights]), "bias": [model.bias]})


def _fit_calibrated(
    rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float
) -> QualityModel:
    """Average the per-fold models and calibrate with Platt scaling on out-of-fold margins."""
    n_neg, n_pos = np.bincount(labels, minlength=2)
    if not (n_neg and n_pos):
        return QualityModel(
            ratios, np.zeros(N_FEATURES), np.log((n_pos + 1) / (n_neg + 1))
        )

    folds = np.argsort(np.argsort(labels, kind="stable")) % FOLDS
    weights = np.zeros(N_FEATURES)
    bias = 0.0
    margins = np.zeros(len(rows))
    for fold in range(FOLDS):
        train_idx = np.flatnonzero(folds != fold)
        fitted = fit_hinge(
            [rows[i] for i in train_idx], 2 * labels[train_idx] - 1, ratios, cost
        )
        model = QualityModel(ratios, *fitted)
        for i in np.flatnonzero(folds == fold):
            margins[i] = model.margins(rows[i], np.array([0, len(rows[i])]))[0]
        weights = weights + model.weights / FOLDS
        bias = bias + model.bias / FOLDS

    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    ones = np.ones(len(rows))
    slope, intercept = fit_logistic(
        np.column_stack([margins, ones]), targets, ones, ridge=1e-3
    )
    return QualityModel(ratios, slope * weights, slope * bias + intercept)
