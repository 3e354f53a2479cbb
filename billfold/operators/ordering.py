"""Skew-resistant window functions that avoid sending a large table or hot key to one task.

A window over `customer_id` sends every invoice of a bulk account to the same task. Here the
rows are range-partitioned into slices of about one task each. Windows run within each slice,
and one summary row per slice carries state across slice boundaries.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from billfold.functions.expressions import nested_literal
from billfold.operators.skew import SAMPLES_PER_PARTITION, sample_for_partitioning

SLICE_COLUMN = "_slice"
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Cuts:
    """Range boundaries that split rows (ascending, nulls first) into slices of similar size.

    The boundaries are literals in the query plan, so slice assignment is stable across task retries.
    """

    order: StructType
    points: list[dict]

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[str], n_rows: int | None = None
    ) -> "Cuts":
        """Sample range boundaries from `df`. The last `order_by` column must be unique per row."""
        order_df = df.select(*order_by)
        sample = sample_for_partitioning(order_df, order_by[-1], n_rows=n_rows)
        if sample is None:
            return cls(order_df.schema, [])
        sorted_sample = F.sort_array(F.collect_list(F.struct(*order_by)))
        boundaries = F.filter(
            sorted_sample, lambda _, i: (i + 1) % SAMPLES_PER_PARTITION == 0
        )
        boundaries_json = F.to_json(boundaries, {"ignoreNullFields": "false"})
        return cls(order_df.schema, json.loads(sample.agg(boundaries_json).first()[0]))

    def sliced(self, df: DataFrame, where: Column | None = None) -> DataFrame:
        """Add the slice ID: the number of boundaries at or before a row, or 0 outside `where`.

        Uses a binary search with one projection per step, which stays within Spark codegen.
        """
        sort_key = F.struct(*self.order.names).cast(self.order.toNullable())
        sort_key = sort_key if where is None else F.when(where, sort_key)
        df = df.withColumns({"_row": sort_key, SLICE_COLUMN: F.lit(0)})
        for power in reversed(range(len(self.points).bit_length())):
            midpoints = nested_literal(
                self.points[2**power - 1 :: 2 * 2**power], ArrayType(self.order)
            )
            in_upper_half = F.when(
                F.get(midpoints, SLICE_COLUMN) <= F.col("_row"), 1
            ).otherwise(0)
            df = df.withColumn(SLICE_COLUMN, F.col(SLICE_COLUMN) * 2 + in_upper_half)
        return df.drop("_row")


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function over a key's ordered rows, decomposed so it can be evaluated per slice.

    summarize: aggregates one slice, given the rows' sort key.
    carry: computes a slice's carry-over value from the summaries of its key's other slices.
    finish: computes a row's result, given the window over its slice and the carry-over value.
    """

    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[WindowSpec, Column], Column]


def lag_value(column: str) -> SlicedWindowFunction:
    """Return the value of `column` in the previous row, or null if there is none."""
    return SlicedWindowFunction(
        lambda sort_key: F.max_by(column, sort_key),
        lambda last, slice_window: F.lag(last).over(slice_window),
        lambda window, carry: F.call_function(
            "lag", F.col(column), F.lit(1), carry
        ).over(window),
    )


def lead_value(column: str) -> SlicedWindowFunction:
    """Return the value of `column` in the next row, or null if there is none."""
    return SlicedWindowFunction(
        lambda sort_key: F.min_by(column, sort_key),
        lambda first, slice_window: F.lead(first).over(slice_window),
        lambda window, carry: F.call_function(
            "lead", F.col(column), F.lit(1), carry
        ).over(window),
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum through the current row. `value` must not be null."""
    return SlicedWindowFunction(
        lambda _: F.sum(value),
        lambda subtotal, slice_window: F.sum(subtotal).over(
            slice_window.rowsBetween(*PRECEDING_FRAME)
        ),
        lambda window, carry: (
            F.sum(value).over(window.rowsBetween(*CUMULATIVE_FRAME))
            + F.coalesce(carry, F.lit(0))
        ),
    )


def max_value(column: str) -> SlicedWindowFunction:
    """Return the maximum of `column` across all rows with the same key."""
    return SlicedWindowFunction(
        lambda _: F.max(column),
        lambda slice_max, slice_window: F.max(slice_max).over(
            slice_window.rowsBetween(*UNBOUNDED_FRAME)
        ),
        lambda window, carry: F.greatest(
            F.max(column).over(window.rowsBetween(*UNBOUNDED_FRAME)), carry
        ),
    )


@dataclass(frozen=True)
class History:
    """A window per `key` in ascending `order`, with hot keys (`long_keys`) split into slices."""

    key: str
    order: Sequence[str]
    cuts: Cuts
    long_keys: tuple

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        ranged: bool = False,
        n_rows: int | None = None,
    ) -> "History":
        """Build a `History` that splits only hot keys: those that fill at least one whole slice.

        With `ranged`, boundaries also fall between the other keys, as `with_row_index` requires.
        Pass `n_rows` to avoid counting `df`.
        """
        sampled = Cuts.of(df, [key, *order_by], n_rows)
        boundaries, hot_keys = [], []
        for value, group in groupby(sampled.points, lambda boundary: boundary[key]):
            # A boundary with only the key column set sorts before all rows of that key.
            key_start = {key: value}
            key_boundaries = list(group)
            if len(key_boundaries) > 1:
                hot_keys.append(value)
                boundaries += [key_start, *key_boundaries]
            elif ranged:
                boundaries.append(key_start)
        return cls(key, order_by, Cuts(sampled.order, boundaries), tuple(hot_keys))

    def salts_by_hash(self, spark: SparkSession) -> dict[int, int]:
        """Map each hot key's hash to its salt count (one per slice) for a `lookup_join` on the key."""
        if not self.long_keys:
            return {}
        boundaries = spark.tvf.inline(
            nested_literal(self.cuts.points, ArrayType(self.cuts.order))
        )
        key_hashes = (
            boundaries.filter(self._is_long).select(F.xxhash64(self.key)).collect()
        )
        return dict(Counter(key_hash for (key_hash,) in key_hashes).most_common())

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice ID column so that successive `with_values` calls share one shuffle."""
        # Any slice ID works for an unsplit key, and its hash makes rows cheap to compare.
        slice_id = F.hash(self.key)
        if self.long_keys:
            df = self.cuts.sliced(df, where=self._is_long)
            slice_id = F.when(self._is_long, F.col(SLICE_COLUMN)).otherwise(slice_id)
        return df.withColumn(SLICE_COLUMN, slice_id)

    def with_values(
        self,
        df: DataFrame,
        source: DataFrame | None = None,
        **window_fns: SlicedWindowFunction,
    ) -> DataFrame:
        """Add one column for each window function in `window_fns`.

        Hot-key rows are scanned a second time. Pass `source` if they are cheaper to read from there.
        """
        if SLICE_COLUMN not in df.columns:
            return self.with_values(self.sliced(df), source, **window_fns).drop(
                SLICE_COLUMN
            )
        window = Window.partitionBy(SLICE_COLUMN, self.key).orderBy(*self.order)
        if not self.long_keys:
            return df.withColumns(
                {
                    name: fn.finish(window, F.lit(None))
                    for name, fn in window_fns.items()
                }
            )

        sort_key = F.struct(*self.order)
        slice_window = Window.partitionBy(self.key).orderBy("_place")
        summary_cols = [
            fn.summarize(sort_key).alias(name) for name, fn in window_fns.items()
        ]
        carry_cols = [
            fn.carry(F.col(name), slice_window).alias(f"_{name}")
            for name, fn in window_fns.items()
        ]
        carry_df = (
            (df if source is None else self.sliced(source))
            .filter(self._is_long)
            .groupBy(F.col(SLICE_COLUMN).alias("_place"))
            .agg(F.first(self.key).alias(self.key), *summary_cols)
            .select("_place", *carry_cols)
        )
        # Safe to broadcast: `carry_df` has at most one row per boundary, and their number is capped.
        return (
            df.withColumn("_place", F.when(self._is_long, F.col(SLICE_COLUMN)))
            .join(F.broadcast(carry_df), "_place", "left")
            .withColumns(
                {
                    name: fn.finish(window, F.col(f"_{name}"))
                    for name, fn in window_fns.items()
                }
            )
            .drop(*carry_df.columns)
        )

    @cached_property
    def _is_long(self) -> Column:
        key = F.col(self.key)
        is_hot_key = key.isin([value for value in self.long_keys if value is not None])
        return is_hot_key | key.isNull() if None in self.long_keys else is_hot_key


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str, cuts: Cuts | None = None
) -> DataFrame:
    """Add a global zero-based row index in ascending `order_by` order.

    Partition i of the result holds slice i, sorted, so output files preserve the order.
    The slice column is kept for reuse by a `History` with the same `cuts`.
    """
    cuts = cuts or Cuts.of(df, order_by)
    sliced = cuts.sliced(df)
    local_index = (
        F.row_number()
        .over(Window.partitionBy(SLICE_COLUMN).orderBy(*order_by))
        .cast("long")
        - 1
    )
    if not cuts.points:
        return sliced.withColumn(output_col, local_index)

    offset = F.sum("count").over(
        Window.orderBy(SLICE_COLUMN).rowsBetween(*PRECEDING_FRAME)
    )
    # Safe to broadcast: one row per slice, and the number of slices is capped.
    offsets = (
        sliced.groupBy(SLICE_COLUMN)
        .count()
        .select(SLICE_COLUMN, offset.alias("_offset"))
    )
    return (
        sliced.repartitionById(len(cuts.points) + 1, SLICE_COLUMN)
        .withColumn(output_col, local_index)
        .join(F.broadcast(offsets), SLICE_COLUMN, "left")
        .withColumn(output_col, F.col(output_col) + F.coalesce("_offset", F.lit(0)))
        .drop("_offset")
    )
