"""Read and write WARC 1.1 archives in chunks, without loading whole records into memory.

A payload is represented as (`record_id`, `chunk_no`, `chunk`) rows. The writer streams them into
one gzip member per record, and the reader streams them back out. Both compute a running SHA-1,
which the reader includes in every row.
"""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from billfold.llm.files import prepare_output_folder, open_file, published
from billfold.sources import filesystem
from billfold.workers import register_pickle_by_value

CHUNK_BYTES = 2**16
BATCH_BYTES = 2**22
MAX_HEADER_BYTES = 2**24
GZIP_MAGIC = b"\x1f\x8b"
_ACRONYM = re.compile(r"\b(Warc|Id|Ip|Uri)\b")

CHUNK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "chunk": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "error": pa.string(),
    }
)


def split_payloads(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split (`record_id`, binary `payload`) rows into chunks. An empty payload yields one chunk."""
    last_chunk_no = F.floor(F.greatest(F.length("payload") - 1, F.lit(0)) / chunk_bytes)
    exploded = records.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no))
    )
    start = (F.col("chunk_no") * chunk_bytes + 1).cast("int")
    chunk = F.substring("payload", start, chunk_bytes)
    return exploded.select("record_id", "chunk_no", chunk.alias("chunk"))


def write_warc(
    records: DataFrame, chunks: DataFrame, folder: str, gzip_level: int = 4
) -> None:
    """Write records as `.warc.gz` files to a new or empty folder accessible to all executors.

    `records` has one row per `record_id`, with its `headers`, nullable `http_head`, and the stored
    payload's `payload_bytes` and hex `payload_digest`, as in the `is_last` rows from `read_warc`.
    A size or digest mismatch fails the write. Chunks are skipped if their record is missing from
    `records` or stores no payload. A `_SUCCESS` marker is written on completion.
    """
    register_pickle_by_value()
    spark = records.sparkSession
    write_partition = partial(
        _write_archive, prepare_output_folder(spark, folder), gzip_level
    )
    metadata = F.struct(
        "headers", "http_head", "payload_bytes", "payload_digest"
    ).alias("head")
    rows = records.select(
        "record_id", F.lit(-1).alias("chunk_no"), metadata
    ).unionByName(
        chunks.select("record_id", "chunk_no", "chunk"), allowMissingColumns=True
    )
    sorted_rows = rows.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    sorted_rows.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()
    filesystem.touch(spark, filesystem.join(folder, "_SUCCESS"))


def read_warc(
    spark: SparkSession,
    path: str,
    chunk_bytes: int = CHUNK_BYTES,
    with_payloads: bool = True,
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files at `path` as chunk rows matching `CHUNK_SCHEMA`.

    `payload_bytes` and `payload_digest` are cumulative, including the current chunk. A record's
    last row sets `is_last`, `headers` and `http_head`. A mismatch with the declared digest sets
    `error`. A corrupt file ends with a row containing only `file` and `error`.
    """
    register_pickle_by_value()
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc{,.gz}")
    files = reader.load(filesystem.escape_glob(path)).select(
        F.col("_metadata.file_path")
    )
    read_partition = partial(_read_archives, chunk_bytes, with_payloads)
    return files.mapInArrow(read_partition, from_arrow_schema(CHUNK_SCHEMA))


def _write_archive(folder: str, gzip_level: int, batches: Iterable[pa.RecordBatch]):
    sub_batches = (
        batch[i : i + 64] for batch in batches for i in range(0, len(batch), 64)
    )
    rows = chain.from_iterable(part.to_pylist() for part in sub_batches)
    if (first_row := next(rows, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    with published(folder, file_name) as stream:
        for record_id, record_rows in groupby(
            chain([first_row], rows), itemgetter("record_id")
        ):
            if metadata := next(record_rows)["head"]:
                compressor = zlib.compressobj(gzip_level, wbits=16 + zlib.MAX_WBITS)
                for part in _serialize_record(
                    record_id, (row["chunk"] for row in record_rows), **metadata
                ):
                    stream.write(compressor.compress(part))
                stream.write(compressor.flush())
    yield pa.record_batch({"file": [file_name]})


def _serialize_record(
    record_id: str,
    chunks: Iterable[bytes],
    headers: list[tuple[str, str | None]],
    http_head: bytes | None,
    payload_bytes: int,
    payload_digest: str,
) -> Iterator[bytes]:
    http_head = http_head or b""
    fields = {name: value for name, value in headers if value is not None}
    fields.setdefault("WARC-Payload-Digest", f"sha1:{_hex_to_base32(payload_digest)}")
    fields["WARC-Record-ID"] = f"<{record_id}>"
    fields["Content-Length"] = str(len(http_head) + payload_bytes)
    lines = [f"{name}: {value}" for name, value in fields.items()]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError(f"A header of record {record_id} holds a line break")
    yield "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http_head

    if payload_bytes:
        digest, size = hashlib.sha1(), 0
        for chunk in chunks:
            digest.update(chunk)
            size += len(chunk)
            yield chunk
        if (size, digest.hexdigest()) != (payload_bytes, payload_digest):
            raise ValueError(
                f"The chunks of record {record_id} are not its stated payload"
            )
    yield b"\r\n\r\n"


def _read_archives(
    chunk_bytes: int, with_payloads: bool, batches: Iterable[pa.RecordBatch]
):
    rows_per_batch = max(BATCH_BYTES // chunk_bytes, 1) if with_payloads else 1024
    for uri in chain.from_iterable(batch["file_path"].to_pylist() for batch in batches):
        rows = []
        with open_file(uri) as stream:
            for row in parse_archive(stream, chunk_bytes):
                rows.append(
                    row | {"file": uri} | ({} if with_payloads else {"chunk": None})
                )
                if len(rows) == rows_per_batch:
                    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)


def parse_archive(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunk rows of one archive. Storage errors propagate so that the task is retried."""
    if stream.peek(2).startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline(MAX_HEADER_BYTES):
            if line.startswith(b"WARC/"):
                yield from _parse_record(stream, chunk_bytes)
            elif line.strip():
                raise ValueError("Expected the start of a record")
    except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as exc:
        yield {"error": str(exc)}


def _parse_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    headers = _parse_headers(_read_header_block(stream, MAX_HEADER_BYTES))
    if not headers.get("Content-Length", "").isdigit():
        raise ValueError("A record has no valid Content-Length")
    length = int(headers["Content-Length"])
    http_head = None
    if headers.get("Content-Type", "").startswith("application/http"):
        http_head = _read_header_block(stream, min(length, MAX_HEADER_BYTES))
        length -= len(http_head)

    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        end = min(start + chunk_bytes, length)
        if len(chunk := stream.read(end - start)) < end - start:
            raise EOFError("The file ends within a record")
        digest.update(chunk)
        row = {
            "record_id": headers.get("WARC-Record-ID", "").strip("<>"),
            "chunk_no": chunk_no,
            "chunk": chunk,
            "payload_bytes": end,
            "payload_digest": digest.hexdigest(),
            "is_last": end == length,
        }
        if row["is_last"]:
            error = _digest_error(headers, row["payload_digest"])
            row |= {
                "headers": list(headers.items()),
                "http_head": http_head,
                "error": error,
            }
        yield row


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, limited to `max_bytes` bytes."""
    header_block = bytearray()
    while line := stream.readline(max_bytes - len(header_block)):
        header_block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header_block)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse headers, normalizing name case, unfolding lines and joining repeated fields."""
    text = header_block.decode(errors="replace").replace("\r\n", "\n")
    headers: dict[str, str] = {}
    for line in text.replace("\n ", " ").replace("\n\t", " ").split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name = _ACRONYM.sub(lambda match: match[0].upper(), name.title())
            headers[name] = ", ".join(filter(None, [headers.get(name), value.strip()]))
    return headers


def _digest_error(headers: dict[str, str], digest: str) -> str | None:
    algorithm, _, expected = (
        headers.get("WARC-Payload-Digest", "").lower().partition(":")
    )
    if headers.get("WARC-Type") == "revisit" or algorithm != "sha1":
        return None
    return (
        None
        if expected in (digest, _hex_to_base32(digest).lower())
        else "The payload digest differs"
    )


def _hex_to_base32(hex_digest: str) -> str:
    return base64.b32encode(bytes.fromhex(hex_digest)).decode()
