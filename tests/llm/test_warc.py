import gzip
import hashlib
import io
import tracemalloc

import pytest
from pyspark.sql import functions as F

from billfold.llm import queries
from billfold.llm.files import published
from billfold.llm.page_archive import archive_pages, list_archived_pages
from billfold.llm.warc import parse_archive, read_warc, write_warc
from tests.helpers import rows, read_table_rows
from tests.llm.corpora import random_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
RECORD_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_records(pages: dict[int, str | None]) -> list[tuple]:
    payloads = {
        page_id: (html or "").encode() for page_id, html in sorted(pages.items())
    }
    canonical_ids = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    records = []
    for page_id, payload in payloads.items():
        canonical_id = canonical_ids.get(payload, page_id)
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        records.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    return records


def record(record_id: str, block: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-record-id: <{record_id}>",
        f"content-length: {len(block)}",
        *headers,
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(archive: bytes, chunk_bytes: int = 4):
    return parse_archive(io.BufferedReader(io.BytesIO(archive)), chunk_bytes)


def test_sample_pages_round_trip(spark, sample_dir):
    pages = {
        row["page_id"]: row["html"] for row in read_table_rows(sample_dir, "pages")
    }
    assert rows(
        queries.archived_pages(spark, sample_dir), *RECORD_COLUMNS
    ) == expected_records(pages)


def test_edge_case_pages_and_revisits_round_trip_and_can_be_copied(spark, tmp_path):
    html = {
        1: "é" * 500,
        2: "é" * 500,
        3: "é" * 500,
        4: "x" * 999,
        5: "x" * 999,
        6: None,
        7: "",
    }
    html |= {
        8: "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00",
        -9: random_text(1, 30_000),
    }
    urls = {
        1: None,
        2: "http://example.com/a b\r\nWARC-Type: x",
        3: "",
        4: "http://é.example/",
    }
    pages = [
        (page_id, urls.get(page_id, "http://example.com/"), html[page_id])
        for page_id in html
    ]
    pages_df = spark.createDataFrame(
        [*pages, pages[0], (None, None, "no id")], PAGES_SCHEMA
    )
    archive_dir = str(tmp_path / "odd pages [1]")
    copy_dir = str(tmp_path / "copy")
    archive_pages(with_conflicting_columns(pages_df), archive_dir, chunk_bytes=333)
    assert rows(
        list_archived_pages(spark, archive_dir), *RECORD_COLUMNS
    ) == expected_records(html)

    chunks_df = read_warc(spark, archive_dir, chunk_bytes=1000)
    assert chunks_df.agg(F.max(F.length("chunk"))).first()[0] == 1000
    write_warc(chunks_df.filter("is_last"), chunks_df, copy_dir)
    assert rows(
        list_archived_pages(spark, copy_dir), *RECORD_COLUMNS
    ) == expected_records(html)
    with pytest.raises(Exception, match="not its stated payload"):
        write_warc(
            chunks_df.filter("is_last"),
            chunks_df.filter("chunk_no != 3"),
            str(tmp_path / "gap"),
        )

    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("copy/*.gz")
    )
    assert (
        warc_bytes.count(html[1].encode()) == 1
        and warc_bytes.count(b"WARC-Type: revisit\r\n") == 2
    )


def test_handles_empty_input(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert list_archived_pages(spark, str(tmp_path)).count() == 0


def test_each_chunk_has_running_payload_digest():
    chunks = list(
        parsed(record("a", b"0123456789", "X-Note: one", "\ttwo") + record("b", b""))
    )
    assert [
        (r["record_id"], r["chunk_no"], r["chunk"], r["is_last"]) for r in chunks
    ] == [
        ("a", 0, b"0123", False),
        ("a", 1, b"4567", False),
        ("a", 2, b"89", True),
        ("b", 0, b"", True),
    ]
    assert chunks[1]["payload_digest"] == hashlib.sha1(b"01234567").hexdigest()
    assert dict(chunks[2]["headers"])["X-Note"] == "one two"


# These archives are corrupted on purpose.
@pytest.mark.parametrize(
    "archive",
    [
        record("a", b"good") + record("b", b"cut off")[:-6],
        record("a", b"good") + b"not a record",
        record("a", b"good") + b"WARC/1.1\r\nContent-Length: -1\r\n\r\n",
        record("a", b"good") + record("b", b"bad", "WARC-Payload-Digest: sha1:AAAA"),
        gzip.compress(record("a", b"good"))
        + gzip.compress(record("b", b"cut off"))[:-20],
    ],
    ids=["cut", "junk", "length", "digest", "gzip"],
)
def test_reports_corruption_after_valid_records(archive):
    first, *_, last = parsed(archive)
    assert (first["chunk"], first["error"]) == (b"good", None) and last["error"]


def test_page_listing_raises_on_corrupt_archive(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"not a record")
    with pytest.raises(Exception, match="a.warc: Expected the start of a record"):
        list_archived_pages(spark, str(tmp_path))


def test_streams_large_record_with_bounded_memory():
    archive = gzip.compress(record("huge", bytes(2**26)), 1)
    tracemalloc.start()
    bytes_read = sum(len(row["chunk"]) for row in parsed(archive, 2**16))
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == 2**26 and peak_memory < 2**21


def test_file_writes_are_atomic_and_idempotent(tmp_path):
    with pytest.raises(InterruptedError), published(
        tmp_path.as_uri(), "a.warc"
    ) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.glob("*.warc"))
    for _ in range(2):
        with published(tmp_path.as_uri(), "a.warc") as stream:
            stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("*.warc")] == [b"whole"]
