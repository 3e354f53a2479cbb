"""Compare an incremental batch with a much larger target table.

Spark can broadcast only the right side of a left or anti join, so joining a batch directly to
the target would shuffle the entire table. The target is first semi-joined to the batch's keys,
which avoids a shuffle whenever Spark finds the batch small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_partition_filter(batch: DataFrame, column: str) -> Column:
    """Build a predicate matching the batch's values of an integer partition column."""
    values = batch.select(column).dropna().distinct().toArrow()[column].to_pylist()
    return F.expr(f"{column} IN ({', '.join(map(str, sorted(values))) or 'NULL'})")


def get_existing_rows(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the target rows whose key is in the batch. Assumes the batch's keys are unique."""
    return target.join(batch.select(key), key, "left_semi")


def filter_new_rows(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the batch rows whose key is not in the target."""
    return batch.join(
        get_existing_rows(batch, target.select(key), key), key, "left_anti"
    )
