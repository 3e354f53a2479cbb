import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billfold.llm import queries, string_merge
from billfold.llm.string_merge import (
    adjacent_lcp,
    front_code,
    front_decode,
    merge_runs,
    sort_rows,
)
from billfold.llm.substring_dedup import remove_repeated_passages
from tests.helpers import rows_by_key, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    sample_rows,
    canonical_texts_by_id,
)


def brute_force_substring_dedup(
    texts: dict[int, str], window: int = 100
) -> dict[int, tuple[list, bytes]]:
    """Return each document's removed spans and retained bytes by tracking every window seen."""
    seen, results = set(), {}
    for doc_id, text in texts.items():
        data = text.encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
    return results


def collect_dedup_results(result_df) -> dict[int, tuple[list, bytes]]:
    return {
        doc_id: ([(span["start"], span["end"]) for span in row["spans"]], row["kept"])
        for doc_id, row in rows_by_key(result_df).items()
    }


def make_sorted_runs(seed: int, n_runs: int, max_run_size: int) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    sizes = rng.integers(0, max_run_size + 1, n_runs)
    runs = [
        rng.choice(np.uint8([0, 1, 255]), (size, 7), p=[0.8, 0.1, 0.1])
        for size in sizes
    ]
    return [run[sort_rows(run)[0]] for run in runs]


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 999), st.integers(1, 300), st.sampled_from([1, 5, 200]))
def test_front_coded_runs_merge_in_sorted_order_with_correct_lcp(
    seed, n_runs, max_run_size
):
    runs = make_sorted_runs(seed, n_runs, max_run_size)
    merged, lcp = merge_runs(*front_decode([front_code(run) for run in runs], 7))
    assert list(map(bytes, merged)) == sorted(bytes(row) for run in runs for row in run)
    assert lcp.tolist() == adjacent_lcp(merged).tolist()


def test_merge_does_not_recompare_matched_bytes(monkeypatch):
    """Every byte matched in a comparison permanently extends a longest common prefix (LCP)."""
    strings, lcp, runs = front_decode(
        [front_code(run) for run in make_sorted_runs(1, 16, 200)], 7
    )
    original_compare = string_merge._play
    match_counts = []

    def compare_spy(bytes_from, first, first_lcp, second, second_lcp):
        result = original_compare(bytes_from, first, first_lcp, second, second_lcp)
        match_counts.append((result[3] - np.minimum(first_lcp, second_lcp)).sum())
        return result

    monkeypatch.setattr(string_merge, "_play", compare_spy)
    monkeypatch.setattr(string_merge, "ROWS_PER_TREE", len(strings))
    assert merge_runs(strings, lcp, runs)[1].sum() - lcp.sum() == sum(match_counts)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = canonical_texts_by_id(sample_rows(sample_dir))
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(retained_bytes),
            len(spans),
        )
        + (hashlib.sha256(retained_bytes).hexdigest(),)
        for doc_id, (spans, retained_bytes) in brute_force_substring_dedup(
            texts
        ).items()
    ]
    assert rows(queries.repeated_passages(spark, sample_dir)) == expected


def test_detects_min_length_duplicate_without_crossing_document_boundaries(spark):
    passage = random_text(4, 60).encode("ascii", "ignore").decode()
    corpus = [(1, passage), (2, f"<{passage[:99]}>"), (3, f"[{passage[:100]}]")]
    corpus += [(4, passage[:60]), (5, passage[60:120])]
    actual = collect_dedup_results(
        remove_repeated_passages(documents(spark, corpus, 1).orderBy("doc_id"))
    )
    assert {doc_id: spans for doc_id, (spans, _) in actual.items() if spans} == {
        3: [(1, 101)]
    }


@pytest.mark.parametrize(
    ("window", "run_rows", "fan_out"), [(100, 2**17, 2), (100, 200, 1024), (16, 200, 3)]
)
def test_split_groups_and_multilevel_merges_match_brute_force(
    spark, window, run_rows, fan_out
):
    rng = random.Random(window)
    source = random_text(5, window // 2)

    def sample_fragment() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(2 * window)] + rng.choice(
            ["", "x", "é"]
        )

    corpus = [
        (doc_id, sample_fragment() + sample_fragment() + sample_fragment())
        for doc_id in rng.sample(range(999), 110)
    ]
    result_df = remove_repeated_passages(
        documents(spark, corpus), window, run_rows, fan_out
    )
    assert collect_dedup_results(result_df) == brute_force_substring_dedup(
        canonical_texts_by_id(corpus), window
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert collect_dedup_results(
        remove_repeated_passages(odd_docs)
    ) == brute_force_substring_dedup(canonical_texts_by_id(EDGE_CASE_ROWS))
    assert remove_repeated_passages(no_docs).count() == 0
