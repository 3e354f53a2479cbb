import hashlib
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from billfold.llm import piece_lattice, queries
from billfold.llm.piece_model import BPE, NORMAL, UNIGRAM, UNKNOWN, PieceModel
from billfold.llm.pieces import PieceDecoder, PieceEncoder, decode_pieces, encode_pieces
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_ROWS, sample_rows, tokenizer_path

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def content() -> bytes:
    return Path(tokenizer_path(MODEL)).read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def coders(content):
    return PieceEncoder(content), PieceDecoder(content)


def build_model_proto(
    algorithm: int, scores: dict[str, float], piece_type: int = NORMAL
) -> bytes:
    def serialize_field(field_number: int, value: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(value)]) + value

    def serialize_piece(text: str, score: float, type_: int) -> bytes:
        return serialize_field(
            1,
            serialize_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, type_),
        )

    pieces = b"".join(
        serialize_piece(text, score, piece_type) for text, score in scores.items()
    )
    return (
        serialize_piece("<unk>", 0, UNKNOWN)
        + pieces
        + serialize_field(2, bytes([0x18, algorithm]))
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text("the  \n▁.=-ß日😀0", max_size=60), max_size=4))
def test_encode_matches_sentencepiece(coders, library, texts):
    ids = coders[0].encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=8), max_size=4
    )
)
def test_decode_matches_sentencepiece(coders, library, sequences):
    sequences = [
        [1, *(id_ for id_ in ids if id_ not in (1, 2)), 2] for ids in sequences
    ]
    texts = coders[1].decode(pa.array(sequences, pa.list_(pa.int32())))
    assert texts.to_pylist() == [library.decode(ids) for ids in sequences]


@settings(deadline=None, max_examples=200)
@given(
    st.sampled_from([UNIGRAM, BPE]),
    st.dictionaries(
        st.text("ab▁", min_size=2, max_size=4), st.integers(-12, -1), max_size=14
    ),
    st.lists(st.text("aaabbb c", max_size=30), min_size=1, max_size=3),
)
def test_synthetic_unigram_and_bpe_models_match_sentencepiece(algorithm, scores, texts):
    model_proto = build_model_proto(algorithm, {"a": -5, "b": -5, "▁": -5} | scores)
    expected = SentencePieceProcessor(model_proto=model_proto).encode(
        texts, num_threads=1
    )
    assert PieceEncoder(model_proto).encode(pa.array(texts)).to_pylist() == expected


def test_words_exceeding_lattice_chunk_size_match_sentencepiece(
    content, library, monkeypatch
):
    monkeypatch.setattr(piece_lattice, "STRETCH", 50)
    texts = ["internationalization" * 20, " " * 333 + "x", "a" * 201]
    ids = PieceEncoder(content).encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="plain"):
        PieceModel.parse(build_model_proto(BPE, {"<sep>": 0}, piece_type=4))


def test_sample_corpus_round_trips_losslessly(spark, sample_dir, library):
    expected = [
        (
            doc_id,
            len(ids := library.encode(text)),
            ids,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sorted(sample_rows(sample_dir))
    ]
    assert rows(queries.piece_round_trip(spark, sample_dir)) == expected


def test_handles_edge_case_rows_invalid_ids_and_empty_input(
    spark, odd_docs, no_docs, library
):
    model_path = tokenizer_path(MODEL)
    encoded = [(doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS]
    expected = [(doc_id, ids, library.decode(ids)) for doc_id, ids in encoded]
    actual = rows(decode_pieces(encode_pieces(odd_docs, model_path), model_path))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    invalid_ids_df = spark.createDataFrame(
        [("x", None), ("y", [None, 99_999])], ["text", "ids"]
    )
    assert rows(decode_pieces(invalid_ids_df, model_path), "text") == [
        ("",),
        (" ⁇  ⁇ ",),
    ]
    assert decode_pieces(encode_pieces(no_docs, model_path), model_path).count() == 0
