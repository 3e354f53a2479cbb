import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from billfold.llm.documents import read_corpus_table
from billfold.workspace import materialize
from tests.helpers import rows, read_table_rows
from tests.llm.corpora import documents, reference_token_ids, split_words
from tests.llm.test_near_dedup import brute_force_near_dedup, make_near_duplicates
from tests.llm.test_packing import sequence_sizes
from tests.llm.test_pii import base_spans


@pytest.fixture(scope="module")
def outputs(spark, sample_dir) -> dict:
    """Return each stage's output for the sample corpus, keyed by stage name."""
    docs = read_corpus_table(spark, sample_dir, "documents")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, sample_dir))
    return results


def collect_texts(docs) -> dict[int, str]:
    return dict(rows(docs, "doc_id", "text"))


def test_quality_filter_drops_low_quality_and_keeps_high_quality(outputs, sample_dir):
    retained = collect_texts(outputs["quality_classifier"])
    labels = read_table_rows(sample_dir, "labels")
    low_quality_retained, high_quality_retained = (
        [row["doc_id"] in retained for row in labels if row["quality"] == q]
        for q in (0, 1)
    )
    assert (
        np.mean(low_quality_retained) < 0.05 and np.mean(high_quality_retained) > 0.99
    )


def test_dedup_keeps_one_document_per_duplicate_group(outputs):
    before = collect_texts(outputs["quality_classifier"])
    exact_deduped = collect_texts(outputs["exact_dedup"])
    normalized_texts = sorted(
        "".join(split_words(text)) for text in exact_deduped.values()
    )
    assert normalized_texts == sorted(
        {"".join(split_words(text)) for text in before.values()}
    )
    expected_ids = [
        doc_id
        for doc_id, _, _, is_retained in brute_force_near_dedup(exact_deduped, 80)
        if is_retained
    ]
    assert list(collect_texts(outputs["near_dedup"])) == expected_ids and len(
        expected_ids
    ) < len(exact_deduped) < len(before)


def test_near_dedup_of_large_cluster_expands_nodes_once_and_keeps_one_document(
    spark, sample_dir, branchings
):
    deduplicated_df = corpus_pipeline.remove_near_copies(
        spark, documents(spark, make_near_duplicates(400)), sample_dir
    )
    assert list(collect_texts(deduplicated_df)) == [0]
    assert len(branchings.value) == len(set(branchings.value)) > 0


def test_masks_pii_and_leaves_other_texts_unchanged(outputs):
    before = collect_texts(outputs["near_dedup"])
    after = collect_texts(outputs["pii"])
    pii_doc_ids = {
        doc_id
        for doc_id, text in before.items()
        if base_spans(text) or re.search("token = ", text)
    }
    assert (
        pii_doc_ids
        and {doc_id for doc_id in before if before[doc_id] != after[doc_id]}
        == pii_doc_ids
    )
    assert not any(map(base_spans, after.values()))
    assert outputs["pii"].filter("n_chars != length(text)").count() == 0


def test_end_to_end_run_packs_masked_texts(spark, sample_dir, outputs):
    packed = corpus_pipeline.run(spark, sample_dir).toArrow()
    assert rows(packed) == rows(outputs["packing"])
    expected = reference_token_ids(
        "byte_bpe_50k.json", collect_texts(outputs["pii"]), end_id=0
    )
    token_bytes = b"".join(ids for _, _, ids in rows(packed, "doc_id", "piece", "ids"))
    assert (
        token_bytes == np.concatenate(list(expected.values())).astype("<u4").tobytes()
    )
    assert sum(sequence_sizes(packed, 2048)) == len(token_bytes) // 4


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, sample_dir, odd_docs, name, stage
):
    null_column_types = {"lang": "string", "source": "string", "n_chars": "long"}
    docs = odd_docs.withColumns(
        {column: F.lit(None).cast(dtype) for column, dtype in null_column_types.items()}
    )
    result = stage(spark, docs, sample_dir)
    assert name == "packing" or result.dtypes == docs.dtypes
    assert len(rows(result)) > 0
    assert stage(spark, docs.limit(0), sample_dir).count() == 0
