import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billfold.llm import queries
from billfold.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from billfold.llm.packing_plan import best_fit_decreasing, plan_sequences
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    reference_token_ids,
    sample_rows,
    canonical_texts_by_id,
    tokenizer_path,
)

BYTE_BPE = "byte_bpe_50k.json"
HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 12))


def expected_pieces(texts: dict[int, str], capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, ids in reference_token_ids(BYTE_BPE, texts, end_id=0).items():
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.uint32(ids[start:end]).tobytes(),
                )
            )
    return pieces


def sequence_sizes(packed, capacity: int) -> list[int]:
    """Assert that sequences are contiguous and within capacity, and return their sizes."""
    sizes = Counter()
    for sequence_id, offset, length in rows(packed, "sequence_id", "offset", "length"):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    assert max(sizes.values()) <= capacity
    return list(sizes.values())


def reference_best_fit(counts: dict[int, int], capacity: int) -> int:
    free_space = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        if not any(space >= length for space in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    return len(free_space)


def count_sequences(patterns) -> int:
    return sum(pattern.repeats for pattern in patterns)


@settings(deadline=None, max_examples=300)
@given(HISTOGRAMS)
def test_plan_packs_every_piece_exactly_once(counts):
    packed_counts = Counter()
    for lengths, repeats in plan_sequences(counts, 40):
        assert repeats > 0 and 0 < sum(lengths.elements()) <= 40
        packed_counts.update(
            {length: count * repeats for length, count in lengths.items()}
        )
    assert packed_counts == counts


@given(HISTOGRAMS)
def test_histogram_best_fit_matches_per_piece_reference(counts):
    assert count_sequences(best_fit_decreasing(counts, 40)) == reference_best_fit(
        counts, 40
    )


@pytest.mark.parametrize(
    ("counts", "fewest"),
    [({51: 6, 27: 6, 26: 6, 23: 12}, 9), ({46: 30, 18: 90}, 30)],
    ids=["pairs", "triples"],
)
def test_exact_fit_patterns_use_fewer_sequences_than_best_fit(counts, fewest):
    assert (
        count_sequences(plan_sequences(counts, 100))
        == fewest
        < reference_best_fit(counts, 100)
    )


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 10**6).astype(int) % 2048 + 1
    counts = {length: 10_007 * n for length, n in Counter(lengths.tolist()).items()}
    plan = plan_sequences(counts, 2048)
    assert len(plan) < 4 * 2048
    assert (
        count_sequences(plan)
        < 1.0005 * sum(length * n for length, n in counts.items()) / 2048
    )


def test_sample_corpus_packing_is_no_worse_than_best_fit(spark, sample_dir):
    packed = queries.packed_pieces(spark, sample_dir).toArrow()
    expected = expected_pieces(canonical_texts_by_id(sample_rows(sample_dir)), 2048)
    actual = rows(packed, "doc_id", "piece", "start", "length", "ids_crc32")
    assert actual == [(*piece[:4], zlib.crc32(piece[4])) for piece in expected]
    best_fit_count = reference_best_fit(Counter(piece[3] for piece in expected), 2048)
    assert len(sequence_sizes(packed, 2048)) <= best_fit_count


def test_packs_and_assembles_edge_case_rows(odd_docs):
    packed_df = pack_pieces(
        tokenize_into_pieces(odd_docs, tokenizer_path(BYTE_BPE), 0, 64), 64
    )
    actual = rows(packed_df, "doc_id", "piece", "start", "length", "ids")
    assert actual == expected_pieces(canonical_texts_by_id(EDGE_CASE_ROWS), 64)
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert [len(ids) // 4 for ids in sequences.values()] == sequence_sizes(
        packed_df, 64
    )
    for sequence_id, offset, ids in rows(packed_df, "sequence_id", "offset", "ids"):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark, no_docs):
    assert (
        pack_pieces(tokenize_into_pieces(no_docs, tokenizer_path(BYTE_BPE), 0)).count()
        == 0
    )
    invalid_df = spark.createDataFrame(
        [(1, 0, 65), (2, 0, None)], "doc_id long, piece int, length int"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(invalid_df, 64)
