"""Test helpers for building small tables and comparing results."""

import ast
import json
import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from billfold import settings
from billfold.plans.catalog import load_duckdb_sql
from billfold.sources.tables import TABLES
from billfold.sources.versioned import VersionedTable

SMALL_TASK_CONF = {
    settings.TASK_ROWS: "20",
    settings.BROADCAST_QUERIES: "2",
    settings.BUCKETS: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_invoice(
    invoice_id, customer_id="CUST1", period="March 2024", plan="Gold", **overrides
) -> dict:
    """Build a default invoice for 118.00 with the given field overrides."""
    return {
        "invoice_id": invoice_id,
        "customer_id": customer_id,
        "customer_name": "Asha Rao",
        "city": "Pune",
        "plan": plan,
        "billing_month": period,
        "usage_charges": Decimal("100.00"),
        "gst_amount": Decimal("18.00"),
        "bill_due": Decimal("118.00"),
        "received_at": datetime(2024, 4, 2),
    } | overrides


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


def make_df(spark, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the schema of the input table `name`. Missing fields are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def expected_rows(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, load_duckdb_sql(name))


def to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    table = to_arrow(result)
    values = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def rows_by_key(result: DataFrame | pa.Table) -> dict:
    """Collect the rows as dicts keyed by the first column, which must be unique."""
    table = to_arrow(result)
    by_key = dict(zip(table.column(0).to_pylist(), table.to_pylist()))
    assert len(by_key) == len(table), "a key occurs twice"
    return by_key


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use a tolerance."""
    actual = to_arrow(actual)
    expected = to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(a, b) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-12)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b


@contextmanager
def configured(spark, values: dict[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class TaskMetrics(NamedTuple):
    """Row counts aggregated across a job's tasks."""

    scanned: int
    shuffled: int
    most_in_a_task: int


def collect_task_metrics(spark, folder: Path, job) -> TaskMetrics:
    """Run `job` with an event log in `folder` and aggregate its task metrics."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        job()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / log_name).read_bytes().splitlines())
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    return TaskMetrics(
        scanned=sum(task["Input Metrics"]["Records Read"] for task in tasks),
        shuffled=sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        ),
        most_in_a_task=max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
        ),
    )


def write_file_tree(folder: Path, data_dir: str) -> str:
    """Write the rows of invoice_files as files under `folder`."""
    for file in read_table_rows(data_dir, "invoice_files"):
        (folder / file["path"]).parent.mkdir(parents=True, exist_ok=True)
        (folder / file["path"]).write_bytes(file["content"])
    return str(folder)


def write_csv_folder(folder: Path, data_dir: str) -> str:
    """Write the rows of invoice_csv_lines as CSV files in `folder`."""
    folder.mkdir(exist_ok=True)
    for line in read_table_rows(data_dir, "invoice_csv_lines"):
        with open(folder / line["file_name"], "a", encoding="utf-8") as file:
            file.write(line["line"] + "\n")
    return str(folder)


def corrupt_partition(folder: Path, partition: str) -> None:
    """Deliberately corrupt the Parquet files of a partition, so that reading any of them fails."""
    for file in folder.rglob(f"{partition}/*.parquet"):
        file.write_bytes(b"ruined")


def get_valid_vectors(records: list[dict], key: str) -> dict:
    """Return the embeddings that consist of 64 finite values, sorted by key."""
    arrays = {row[key]: np.array(row["embedding"] or [], float) for row in records}
    return {
        k: v for k, v in sorted(arrays.items()) if len(v) == 64 and np.isfinite(v).all()
    }


def with_call_log(model, log_path: Path):
    """Wrap a model so each call, in any process, appends its argument as a line to `log_path`."""
    log_path.write_text("")

    def wrapper(argument):
        with open(log_path, "a", encoding="utf-8") as file:
            file.write(repr(argument) + "\n")
        return model(argument)

    for attr in ("name", "dimensions"):
        if hasattr(model, attr):
            setattr(wrapper, attr, getattr(model, attr))
    return wrapper


def calls(log_path: Path) -> list:
    """Return the arguments recorded by `with_call_log`."""
    return [
        ast.literal_eval(line)
        for line in log_path.read_text("utf-8").split("\n")
        if line
    ]


def assert_good_clusters(
    points, labels, n_clusters: int, max_spread: float
) -> np.ndarray:
    """Assert that all clusters are non-empty, converged and compact, and return their centroids."""
    assert set(labels) == set(range(n_clusters))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(n_clusters)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= max_spread * ((points - points.mean(axis=0)) ** 2).sum()
    )
    return centroids


@contextmanager
def stopped_at(table_name: str, after: bool = False):
    """Inject a failure before (or `after`) a commit to a table and assert that the block raises."""
    original_commit = VersionedTable._commit

    def failing_commit(table, *args):
        is_target = table.path.endswith(table_name)
        if after or not is_target:
            original_commit(table, *args)
        if is_target:
            raise InterruptedError("stopped for the test")

    with patch.object(VersionedTable, "_commit", failing_commit):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def reference_parse_request(body: str | None) -> tuple[str, str | None]:
    """Parse a request body into (status, question), using Python's JSON parser as a reference."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        request = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        request = None
    if not isinstance(request, dict):
        return "bad_json", None
    question = request.get("question")
    question = question.strip(" \t\n\v\f\r") if isinstance(question, str) else None
    return ("ok", question) if question else ("no_question", None)
