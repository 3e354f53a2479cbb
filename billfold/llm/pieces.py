"""SentencePiece encoding and decoding for DataFrames of text.

Each batch is split into words at boundaries that no piece can span, and words missing from the
worker's cache are segmented together (see `piece_lattice`). The `sentencepiece` package is used
only for normalization.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from billfold.llm.arrays import (
    to_binary_array,
    rebatch_by_text_size,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
)
from billfold.llm.documents import select_id_and_text
from billfold.llm.piece_lattice import Lattice
from billfold.llm.piece_model import SPACE, UNKNOWN, PieceModel
from billfold.llm.tokenizing import TEXT_BATCH_BYTES, WordCache, cache_per_worker

DECODE_BATCH_SIZE = 256


def encode_pieces(
    docs: DataFrame, model_file: str, decode_again: bool = False
) -> DataFrame:
    """Encode each row's full text with a unigram or BPE model, returning `doc_id` and `ids`.

    `decode_again` adds the decoded `text`, as `decode_pieces` would but in the same worker. Rows
    are encoded independently, so duplicate rows and rows with a null id are preserved. Null and
    empty texts have no ids, other columns are ignored, and empty input returns no rows.
    """
    encoder = cache_per_worker(docs.sparkSession, PieceEncoder, model_file)
    decoder = (
        cache_per_worker(docs.sparkSession, PieceDecoder, model_file)
        if decode_again
        else None
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, TEXT_BATCH_BYTES):
            encoded = batch.select(["doc_id"]).append_column(
                "ids", encoder().encode(batch["text"])
            )
            yield from _decode_batch(encoded, decoder()) if decoder else [encoded]

    schema = "doc_id long, ids array<int>" + (", text string" if decode_again else "")
    return select_id_and_text(docs).mapInArrow(encode_batches, schema)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids` into `text`, preserving all rows and other columns.

    A null list is treated as empty. A null or out-of-vocabulary id decodes as the unknown piece,
    and each invalid UTF-8 byte as U+FFFD.
    """
    decoder = cache_per_worker(encoded.sparkSession, PieceDecoder, model_file)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _decode_batch(batch, decoder())

    encoded = encoded.drop("text")
    return encoded.mapInArrow(decode_batches, f"{encoded.schema.toDDL()}, text string")


class PieceEncoder:
    def __init__(self, model_content: bytes):
        self.normalize = SentencePieceProcessor(model_proto=model_content).normalize
        self.lattice = Lattice(PieceModel.parse(model_content))
        self.cache = WordCache()
        # joins[a, b] is true if byte b can follow byte a within one character or piece.
        self.joins = np.zeros((256, 256), bool)
        self.joins[:, 0x80:0xC0] = True
        piece_bytes, offsets = flatten_bytes(pa.array(list(self.lattice.score_of)))
        inner_positions = np.setdiff1d(np.arange(len(piece_bytes)), offsets)
        self.joins[piece_bytes[inner_positions - 1], piece_bytes[inner_positions]] = (
            True
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        raw_texts = texts.cast(pa.binary()).to_pylist()
        data, offsets = flatten_bytes(
            pa.array(map(self.normalize, raw_texts), pa.binary())
        )
        is_word_start = np.ones(len(data), bool)
        is_word_start[1:] = ~self.joins.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        ids, offsets = self.cache.encode(
            data, offsets, is_word_start, self.lattice.segment
        )
        if not self.lattice.byte_ids:
            ids, offsets = _collapse_runs(ids, offsets, self.lattice.unknown_id)
        return pa.ListArray.from_arrays(offsets, ids)


class PieceDecoder:
    def __init__(self, model_content: bytes):
        model = PieceModel.parse(model_content)
        self.surfaces = pa.array(
            map(model.surface, range(len(model.pieces))), pa.large_binary()
        )
        self.has_added_space = (
            np.char.startswith(model.pieces, SPACE) & model.adds_space
        )
        self.unknown_id = model.types.index(UNKNOWN)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, piece_offsets = flatten_bytes(self.surfaces.take(ids))
        text_offsets = piece_offsets[offsets]
        first_nonempty = np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1
        texts = []
        for text, first in zip(
            to_binary_array(data, text_offsets).to_pylist(), first_nonempty
        ):
            texts.append(
                _decode_utf8(
                    text[1:] if text and self.has_added_space[ids[first]] else text
                )
            )
        return pa.array(texts, pa.string())


def _decode_batch(
    batch: pa.RecordBatch, decoder: PieceDecoder
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(batch), DECODE_BATCH_SIZE):
        chunk = batch[start : start + DECODE_BATCH_SIZE]
        yield chunk.append_column("text", decoder.decode(chunk["ids"]))


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


def _collapse_runs(ids: np.ndarray, offsets: np.ndarray, piece_id: int):
    """Collapse consecutive occurrences of `piece_id` within each text into one."""
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != piece_id) | (ids[:-1] != piece_id)
    keep_mask[offsets] = True
    return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]
