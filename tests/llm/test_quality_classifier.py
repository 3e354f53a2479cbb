import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from billfold.llm import queries
from billfold.llm.documents import read_corpus_table
from billfold.llm.linear_models import fit_hinge
from billfold.llm.quality_classifier import (
    drop_low_quality,
    extract_ngram_features,
    score_quality,
    train_quality_model,
)
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_ROWS

LABELS_SCHEMA = "doc_id long, quality int"


def acceptance_rates(scored_df, labels_df) -> dict[int, float]:
    return dict(
        rows(
            scored_df.join(labels_df, "doc_id")
            .groupBy("quality")
            .agg(F.avg("predicted"))
        )
    )


def test_classifier_is_accurate_on_held_out_documents(spark, large_dir):
    scored_df = queries.quality_scores(spark, large_dir).cache()
    labels_df = read_corpus_table(spark, large_dir, "labels")
    rates = acceptance_rates(scored_df.filter("held_out"), labels_df)
    assert rates[0] < 0.05 and rates[1] > 0.99
    for doc_id, held_out, score, predicted in rows(scored_df):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    scored_df.unpersist()


def test_scores_are_independent_of_held_out_labels_and_extra_columns(
    spark, sample_dir, tmp_path
):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df.select("doc_id", "text").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scores = [
        rows(queries.quality_scores(spark, data_dir))
        for data_dir in (sample_dir, str(tmp_path))
    ]
    assert scores[0] == scores[1]


def test_model_trained_on_small_sample_is_accurate(spark, large_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_sample_rows=300
    )
    rates = acceptance_rates(
        score_quality(docs_df, model), labels_df.filter("doc_id % 2 = 1")
    )
    assert rates[0] < 0.1 and rates[1] > 0.98


def test_coordinate_descent_finds_max_margin_solution():
    features = [np.array([0]), np.array([1]), np.array([0]), np.array([1])]
    labels = np.array([1, -1, 1, -1])
    weights, bias = fit_hinge(
        features, labels, np.array([0.5, 0.5]), 100, 1000, tolerance=1e-9
    )
    assert [*weights, bias] == pytest.approx([2, -2, 0], abs=1e-6)


def test_features_are_independent_of_other_texts_in_batch():
    texts = [text for _, text in EDGE_CASE_ROWS]
    features, offsets = extract_ngram_features(pa.array(texts))
    for text, batched_features in zip(texts, np.split(features, offsets[1:])):
        assert np.array_equal(
            extract_ngram_features(pa.array([text], pa.string()))[0], batched_features
        )


def test_scores_all_edge_case_rows(spark, odd_docs):
    labels = [
        (-5, 1),
        (3, 1),
        (3, 1),
        (0, 0),
        (6, 0),
        (5, 0),
        (5, 1),
        (None, 1),
        (7, None),
    ]
    model = train_quality_model(odd_docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    scores = rows(score_quality(odd_docs, model), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len({score for doc_id, score in scores if doc_id in (0, 1, 2)}) == 1
    assert drop_low_quality(odd_docs, model).columns == odd_docs.columns


def test_single_class_or_empty_training_set_accepts_all_documents(
    spark, odd_docs, no_docs
):
    labels_df = spark.createDataFrame([(3, 1), (7, 1)], LABELS_SCHEMA)
    for train_df, expected_score in ((odd_docs, 0.75), (no_docs, 0.5)):
        model = train_quality_model(train_df, labels_df)
        scored_df = (
            score_quality(odd_docs, model).select("score", "predicted").distinct()
        )
        assert rows(scored_df) == [(pytest.approx(expected_score), 1)]
    assert score_quality(no_docs, model).count() == 0
