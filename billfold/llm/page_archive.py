"""Archives web pages as WARC, deduplicating large payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.llm.documents import deduplicate_by_key, coalesce_empty
from billfold.llm.groups import with_group_totals
from billfold.llm.warc import CHUNK_BYTES, read_warc, split_payloads, write_warc
from billfold.workspace import materialize

# Values defined by the WARC 1.1 and HTTP standards.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write one WARC record per page (`page_id`, `url`, `html`), dated `captured_at` or now.

    Among pages with identical payloads of at least `min_revisit_bytes`, the largest id gets the
    response record and the others get revisit records that refer to it. Null html is an empty
    payload, long html is streamed in chunks, and a missing URL defaults to `urn:page:<id>`. Rows
    with a null id are dropped, and the rest are deduplicated by id, keeping the greatest html and
    URL. Other columns are ignored, and empty input produces a directory with no archives.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def build_record_id(id_col: str) -> Column:
        digest = F.md5(F.concat(F.lit(f"{output_dir} {date} "), id_col))
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return F.regexp_replace(digest, uuid_pattern, "urn:uuid:$1-$2-3$3-8$4-$5")

    deduped = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", ("html", "url")
    )
    payloads = deduped.withColumns(
        {
            "record_id": build_record_id("page_id"),
            "payload": coalesce_empty("html").cast("binary"),
        }
    )
    metadata = materialize(
        payloads.select(
            "page_id",
            "url",
            F.length("payload").cast("long").alias("n_bytes"),
            F.sha1("payload").alias("payload_digest"),
            # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
            F.unhex(F.sha2("payload", 256)).alias("content"),
        )
    )
    grouped = with_group_totals(
        metadata, ["content"], "page_id", stored=(F.max, "page_id")
    )
    is_revisit = (F.col("n_bytes") >= min_revisit_bytes) & (
        F.col("page_id") != F.col("stored")
    )
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": _target_uri(),
        "WARC-Refers-To": F.when(
            is_revisit, F.format_string("<%s>", build_record_id("stored"))
        ),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "Page-ID": F.col("page_id").cast("string"),
        "Content-Type": F.lit(HTTP_RESPONSE),
    }
    records = grouped.select(
        build_record_id("page_id").alias("record_id"),
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.format_string(HTTP_HEAD, "n_bytes").cast("binary").alias("http_head"),
        F.when(is_revisit, 0).otherwise(F.col("n_bytes")).alias("payload_bytes"),
        "payload_digest",
    )
    write_warc(records, split_payloads(payloads, chunk_bytes), output_dir)


def list_archived_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Scan all archives in full and list their pages. Any corruption fails the read.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (a page id) and
    `url`. Size and digest are computed from the stored bytes; a revisit uses those of its response.
    """
    chunks = read_warc(spark, archive_dir, with_payloads=False)
    error = F.raise_error(F.concat_ws(": ", "file", "error"))
    header = F.col("headers").getItem
    records = materialize(
        chunks.filter(
            F.when(F.col("error").isNull(), F.col("is_last")).otherwise(error)
        ).select(
            header("Page-ID").cast("long").alias("page_id"),
            header("WARC-Type").alias("record_type"),
            header("WARC-Target-URI").alias("url"),
            F.coalesce(
                F.btrim(header("WARC-Refers-To"), F.lit("<>")), "record_id"
            ).alias("source"),
            "payload_bytes",
            "payload_digest",
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    response = F.when(
        ~is_revisit, F.struct("page_id", "payload_bytes", "payload_digest")
    )
    return with_group_totals(
        records, ["source"], "page_id", stored=(F.max, response)
    ).select(
        "page_id",
        "stored.payload_bytes",
        "stored.payload_digest",
        "record_type",
        F.when(is_revisit, F.col("stored.page_id")).alias("refers_to"),
        "url",
    )


def _target_uri() -> Column:
    """Build the target URI, percent-encoding characters that would break a header line."""
    uri = F.coalesce(
        F.nullif("url", F.lit("")), F.concat(F.lit("urn:page:"), "page_id")
    )
    for character in "\t\n\r ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri
