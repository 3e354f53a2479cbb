import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from billfold.llm import queries, simple8b, tokenizing
from billfold.llm.token_files import read_token_files, write_token_files
from billfold.llm.tokenizing import TextEncoder
from tests.helpers import configured, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    reference_token_ids,
    random_text,
    sample_rows,
    canonical_texts_by_id,
    tokenizer_path,
)

WORD_BPE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aB.,' \n\t\x1c1é  　́\x85Σà", "'s", "<|endoftext|>"]
)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def expected_rows(texts: dict[int, str]) -> list[tuple]:
    ids_by_doc = reference_token_ids(WORD_BPE, texts, end_id=1)
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    return [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, ids), offset in zip(ids_by_doc.items(), offsets)
    ]


def assert_matches_reference_tokenizer(encoder: TextEncoder, texts: list[str]) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == expected


@pytest.fixture(scope="module", params=[WORD_BPE, "byte_bpe_50k.json"])
def encoder(request):
    return TextEncoder(Path(tokenizer_path(request.param)).read_bytes())


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS, max_size=30).map("".join) | st.text(), max_size=5
    )
)
def test_per_word_tokenization_matches_reference(encoder, texts):
    assert encoder.by_word
    assert_matches_reference_tokenizer(encoder, texts)


def test_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    for seed in range(5):
        assert_matches_reference_tokenizer(encoder, [random_text(seed, 200)])
    assert len(encoder.cache.words) < 300


def test_falls_back_to_full_text_when_per_word_tokenization_is_unsafe():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_matches_reference_tokenizer(
        TextEncoder(tokenizer.to_str().encode()), [random_text(1, 50), ""]
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8), st.data()
)
def test_simple8b_round_trips_arbitrary_values_and_ranges(segment_specs, data):
    rng = np.random.default_rng(len(segment_specs))
    segments = [
        rng.integers(0, 2**bits, size, np.uint64) for bits, size in segment_specs
    ]
    values = np.concatenate([np.zeros(0, np.uint64), *segments])
    packed = simple8b.pack(values)
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert simple8b.unpack(packed, 0, len(values)).tolist() == values.tolist()
    assert simple8b.unpack(packed, start, stop).tolist() == values[start:stop].tolist()


def test_simple8b_packs_words_to_capacity_and_escapes_outliers():
    packed = simple8b.pack(np.uint32([0] * 240 + [1] * 60 + [7] * 20 + [70_000]))
    assert packed.words[:3].tolist() == [0, 2 << 60 | 2**60 - 1, 4 << 60 | 2**60 - 1]
    assert packed.escapes.tolist() == [70_000]


def test_sample_corpus_round_trips_in_order_across_multiple_files(
    spark, sample_dir, tmp_path
):
    with configured(spark, NO_COALESCE_CONF):
        actual = rows(queries.stored_tokens(spark, sample_dir, str(tmp_path)))
    expected = expected_rows(canonical_texts_by_id(sample_rows(sample_dir)))
    assert actual == [(*row[:3], zlib.crc32(row[3])) for row in expected]
    file_sizes = [file.stat().st_size for file in tmp_path.glob("*.s8b")]
    assert len(file_sizes) > 1 and sum(file_sizes) < 2.5 * sum(
        row[2] for row in expected
    )


def test_handles_edge_case_rows_range_reads_and_corrupt_files(
    spark, odd_docs, tmp_path
):
    output_dir = tmp_path / "odd tokens [1]"
    write_token_files(odd_docs, str(output_dir), tokenizer_path(WORD_BPE), end_id=1)
    expected = expected_rows(canonical_texts_by_id(EDGE_CASE_ROWS))
    assert rows(read_token_files(spark, str(output_dir))) == expected
    range_rows = rows(read_token_files(spark, str(output_dir), first_id=6, last_id=9))
    assert range_rows == [row for row in expected if 6 <= row[0] <= 9]
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, str(output_dir), tokenizer_path(WORD_BPE), end_id=1)

    # The file is corrupted on purpose.
    file = next(output_dir.glob("*.s8b"))
    file.write_bytes(file.read_bytes()[:-1] + b"?")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, str(output_dir)).collect()


def test_handles_empty_input(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), tokenizer_path(WORD_BPE), end_id=1)
    assert read_token_files(spark, str(tmp_path)).count() == 0
