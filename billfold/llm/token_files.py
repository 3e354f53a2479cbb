"""Read and write a tokenized corpus as Simple-8b files.

A folder contains `tokens-000000.s8b`, `tokens-000001.s8b` and so on, with documents sorted by id
across the files, and a Parquet table `index` with one row per frame. The index is written last, so
a folder without one is incomplete. Each file is a sequence of frames with this layout:

    header           see HEADER
    document ids     one int64 per document
    token offsets    one int64 per document, plus the end offset
    word offsets     one int64 per block, plus the end offset
    escape offsets   one int64 per block, plus the end offset
    words            uint64
    escapes          unsigned integers of the width given in the header

All numbers are little-endian.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billfold.llm.arrays import to_binary_array
from billfold.llm.documents import distinct_documents
from billfold.llm.files import (
    prepare_output_folder,
    resolve_folder_uri,
    open_file,
    published,
)
from billfold.llm.simple8b import PackedValues, pack, unpack
from billfold.llm.tokenizing import Tokens, make_document_tokenizer
from billfold.sources import filesystem
from billfold.workers import register_pickle_by_value
from billfold.workspace import materialize

MAGIC = b"S8B1"
# Magic, CRC-32 of the frame body, document/block/word counts, bytes per escape, escape code.
HEADER = "<4sIIIIIQ"
FRAMES_PER_TASK = 32


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each document in full, append `end_id`, and write the output sorted by document id.

    `folder` must be new or empty, and accessible to all executors. A null or empty text produces
    only `end_id`, and a very long text gets its own frame. Rows with a null id are dropped,
    duplicate ids are resolved to the maximum text, other columns are ignored, and empty input
    produces an empty index.
    """
    spark = docs.sparkSession
    output_folder = prepare_output_folder(spark, folder)
    tokenize = make_document_tokenizer(spark, tokenizer_file, end_id)
    sorted_docs = (
        distinct_documents(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    frames = materialize(
        sorted_docs.mapInArrow(
            lambda batches: _write_file(tokenize(batches), output_folder),
            "file string, offset long, size long, first_id long, last_id long,"
            " start long, n_tokens long",
        )
    )
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    file_offsets = (
        frames.groupBy("file")
        .agg(F.sum("n_tokens").alias("n"))
        .select(
            "file",
            F.coalesce(F.sum("n").over(preceding_files), F.lit(0)).alias("before"),
        )
    )
    index = frames.join(file_offsets, "file").withColumn(
        "start", F.col("start") + F.col("before")
    )
    index.drop("before").write.parquet(filesystem.join(folder, "index"))


def read_token_files(
    spark: SparkSession, folder: str, first_id: int = -(2**63), last_id: int = 2**63 - 1
) -> DataFrame:
    """Read documents with ids in [`first_id`, `last_id`], decoding only the blocks they occupy.

    Returns `doc_id`, `start` (the token offset within the full corpus), `n_tokens` and `ids`
    (as little-endian unsigned 32-bit integers). A corrupt frame fails the read.
    """
    register_pickle_by_value()
    index = spark.read.parquet(filesystem.escape_glob(filesystem.join(folder, "index")))
    frames = index.filter(
        (F.col("last_id") >= first_id) & (F.col("first_id") <= last_id)
    )
    n_tasks = max(
        frames.count() // FRAMES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return frames.repartition(n_tasks, "file", "offset").mapInArrow(
        partial(_read_frames, resolve_folder_uri(spark, folder), first_id, last_id),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def encode_frame(tokens: Tokens) -> bytes:
    packed = pack(tokens.ids)
    tables = [
        tokens.doc_ids,
        tokens.offsets,
        packed.word_offsets,
        packed.escape_offsets,
    ]
    width = packed.escapes.itemsize
    body = (
        np.concatenate(tables).astype("<i8").tobytes()
        + packed.words.astype("<u8").tobytes()
        + packed.escapes.astype(f"<u{width}").tobytes()
    )
    counts = len(tokens.doc_ids), len(packed.word_offsets) - 1, len(packed.words)
    return (
        struct.pack(HEADER, MAGIC, zlib.crc32(body), *counts, width, packed.escape_code)
        + body
    )


def decode_frame(frame: bytes) -> tuple[np.ndarray, np.ndarray, PackedValues]:
    """Validate a frame and return its document ids, token offsets and packed tokens."""
    header = struct.unpack_from(HEADER, frame)
    magic, checksum, n_docs, n_blocks, n_words, width, escape_code = header
    body = np.frombuffer(frame, np.uint8, offset=struct.calcsize(HEADER))
    if magic != MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("A frame of a token file is damaged")
    sizes = [n_docs, n_docs + 1, n_blocks + 1, n_blocks + 1, n_words]
    *tables, words, escapes = np.split(body, 8 * np.cumsum(sizes))
    doc_ids, offsets, word_offsets, escape_offsets = (
        table.view("<i8") for table in tables
    )
    words = words.view("<u8")
    escapes = escapes.view(f"<u{width}")
    return (
        doc_ids,
        offsets,
        PackedValues(words, word_offsets, escapes, escape_offsets, escape_code),
    )


def _write_file(batches: Iterator[Tokens], folder: str) -> Iterator[pa.RecordBatch]:
    """Write a partition to a single file and yield its frame metadata."""
    if (first_batch := next(batches, None)) is None:
        return
    file_name = f"tokens-{TaskContext.get().partitionId():06d}.s8b"
    frames, token_offset = [], 0
    with published(folder, file_name) as stream:
        for tokens in chain([first_batch], batches):
            frames.append(
                {
                    "file": file_name,
                    "offset": stream.tell(),
                    "size": stream.write(encode_frame(tokens)),
                    "first_id": tokens.doc_ids[0],
                    "last_id": tokens.doc_ids[-1],
                    "start": token_offset,
                    "n_tokens": len(tokens.ids),
                }
            )
            token_offset += len(tokens.ids)
    yield pa.RecordBatch.from_pylist(frames)


def _read_frames(
    folder: str, first_id: int, last_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for frame in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{frame['file']}") as stream:
            stream.seek(frame["offset"])
            doc_ids, offsets, packed = decode_frame(stream.read(frame["size"]))
        start = np.searchsorted(doc_ids, first_id)
        end = np.searchsorted(doc_ids, last_id, "right")
        if start < end:
            offsets = offsets[start : end + 1]
            token_ids = unpack(packed, offsets[0], offsets[-1]).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": frame["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(token_ids, offsets - offsets[0]),
                }
            )
