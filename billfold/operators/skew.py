"""Hot key detection and salted joins for skewed data.

As in Spark's own range partitioning, a small sample determines how rows are partitioned.
The sample affects only their distribution, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from billfold import settings
from billfold.functions.expressions import nested_literal

SAMPLES_PER_PARTITION = 16
MAX_PARTITIONS = 50_000
PREFERRED_MAX_PARTITION_ROWS = 4_000_000


def hash_fraction(*columns: str) -> Column:
    """Hash `columns` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def sample_for_partitioning(
    df: DataFrame, *id_cols: str, n_rows: int | None = None
) -> DataFrame | None:
    """Sample about SAMPLES_PER_PARTITION rows per target partition, or return None if `df` is small.

    The partition count is capped at MAX_PARTITIONS, which bounds the sample and anything
    collected or broadcast from it. Rows are sampled by hashing `id_cols`, so Spark computes
    the other columns only for sampled rows. `df` is counted first unless `n_rows` is given.
    """
    spark = df.sparkSession
    row_count = df.count() if n_rows is None else n_rows
    min_rows = settings.task_rows(spark)
    if row_count <= 2 * min_rows:
        return None
    balanced_rows = row_count / (
        4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    rows_per_partition = max(
        min_rows,
        min(balanced_rows, PREFERRED_MAX_PARTITION_ROWS),
        row_count / MAX_PARTITIONS,
    )
    return df.filter(
        hash_fraction(*id_cols) < SAMPLES_PER_PARTITION / rows_per_partition
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str], id_col: str) -> list[Row]:
    """Return up to MAX_PARTITIONS keys estimated to exceed the target rows per task, largest first."""
    sample = df.filter(
        hash_fraction(id_col)
        < SAMPLES_PER_PARTITION / settings.task_rows(df.sparkSession)
    )
    hot_keys = (
        sample.groupBy(*keys).count().filter(F.col("count") > SAMPLES_PER_PARTITION)
    )
    return hot_keys.orderBy(F.desc("count")).take(MAX_PARTITIONS)


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    salts_by_hash: dict[int, int] | None = None,
) -> DataFrame:
    """Join `facts` to a lookup `table` with one row per join key, salting the hot keys in `facts`.

    A hot key's fact rows are distributed by their `spread_by` column over as many tasks as
    needed, and only hot-key rows of `table` are replicated. Detecting hot keys takes an extra
    scan of `facts`, so materialize it first if it is expensive to compute, or pass precomputed
    `salts_by_hash` from a `History`.
    """
    keys = list(keys)
    if salts_by_hash is None:
        salts_by_hash = _compute_salt_counts(facts, keys, spread_by)
    if not salts_by_hash:
        return facts.join(table, keys, how)

    key_hash = F.xxhash64(
        *[F.col(key).cast(facts.schema[key].dataType) for key in keys]
    )
    salt_counts = F.map_from_arrays(
        nested_literal(list(salts_by_hash), "array<bigint>"),
        nested_literal(list(salts_by_hash.values()), "array<bigint>"),
    )
    n_salts = F.when(
        key_hash.isin(*salts_by_hash), F.element_at(salt_counts, key_hash)
    ).otherwise(1)
    salted_facts = facts.withColumn("_salt", F.pmod(F.xxhash64(spread_by), n_salts))
    replicated_table = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


def _compute_salt_counts(
    facts: DataFrame, keys: list[str], spread_by: str
) -> dict[int, int]:
    """Map key hash to salt count for keys that need more than one partition, hottest first."""
    sample = sample_for_partitioning(facts, *keys, spread_by)
    if sample is None:
        return {}
    n_salts = F.ceil(F.count("*") / SAMPLES_PER_PARTITION).alias("shares")
    hot_keys = (
        sample.groupBy(F.xxhash64(*keys)).agg(n_salts).filter("shares > 1").collect()
    )
    return dict(sorted(hot_keys, key=lambda row: -row.shares))
