"""Shared streaming helpers for query startup, deduplication and exactly-once writes."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from billfold.sources.filesystem import join
from billfold.sources.versioned import VersionedTable
from billfold.workspace import is_local

# With no watermark, state grows without bound. RocksDB keeps it off the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start or resume a streaming query checkpointed in `output`/checkpoint.

    `trigger_interval` is a processing-time interval such as '1 minute'. Without one, the query
    processes all available data and then stops.
    """
    writer.option("checkpointLocation", join(output, "checkpoint"))
    writer.trigger(
        **(
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
    )
    with _START_LOCK, _use_state_store_defaults(spark):
        return writer.start()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so the query copies them at startup."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Each partition opens its own state store; Spark's default of 200 overloads one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_append_stream(
    df: DataFrame, table_path: str, output: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append a stream to the Parquet directory `table_path` with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", table_path)
    return start(df.sparkSession, writer, output, trigger_interval)


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch of new or updated rows and its commit label."""
    writer = df.writeStream.outputMode("update")
    writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
    )
    return start(df.sparkSession, writer, output, trigger_interval)


def start_upsert_stream(
    aggregated_df: DataFrame,
    table: VersionedTable,
    output: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Keep `table` in sync with a streaming aggregate by upserting the changed groups."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if table.has(label):
            # A replayed batch must still be evaluated, or its state would not be committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, label=label)

    return start_foreach_batch(aggregated_df, upsert_batch, output, trigger_interval)


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    A streaming dropDuplicates shuffles every row. Each Arrow batch is deduplicated first, so
    the duplicates of a hot key are reduced map-side, before the shuffle.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)
