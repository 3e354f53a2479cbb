"""Skew-resistant group aggregates, and id lookups that minimize shuffling of document text."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.workspace import materialize

# Maximum salts per group. Bounds the size of the salt set in each partial aggregate.
MAX_SALTS = 4096
BITS_PER_ID = 16
# Caps the broadcast bitmap at 16 MB. Saturation adds false positives but never false negatives.
MAX_BITMAP_WORDS = 2**21


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregations: tuple[Callable, Column | str]
) -> DataFrame:
    """Add group aggregates to every row, like a window function but salted to handle skew.

    Each aggregation is `name=(agg_func, value)`, with an aggregate function such as `F.sum`. The
    aggregation shuffles only one partial result per group and task. Rows are salted by the
    `salt_by` column, and results are replicated only to the salts present in their group. Keys must
    not be null. `df` is read twice, so it should be materialized.
    """
    n_salts = min(get_shuffle_partitions(df), MAX_SALTS)
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)).cast("int")
    )
    aggregated = salted.groupBy(*keys).agg(
        F.collect_set("salt").alias("salt"),
        *(
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        ),
    )
    return salted.join(
        aggregated.withColumn("salt", F.explode("salt")), [*keys, "salt"]
    ).drop("salt")


def drop_singleton_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows that share their `keys` with at least one other row, and add `group_size`."""
    with_sizes = with_group_totals(
        df.drop("group_size"), keys, "doc_id", group_size=(F.sum, F.lit(1))
    )
    return with_sizes.filter(F.col("group_size") > 1)


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into those that may be in `ids` and those that definitely are not.

    Broadcasts a size-limited bitmap (a single-hash Bloom filter) to avoid shuffling the documents.
    `ids` should be materialized.
    """
    n_words = min(ids.count() * BITS_PER_ID // 64 + 1, MAX_BITMAP_WORDS)

    def get_word_and_mask(doc_id: Column) -> tuple[Column, Column]:
        bit_index = F.pmod(F.xxhash64(doc_id.cast("long")), F.lit(64 * n_words)).cast(
            "int"
        )
        return F.shiftright(bit_index, 6), F.call_function(
            "shiftleft", F.lit(1).cast("long"), bit_index % 64
        )

    word, mask = get_word_and_mask(ids["doc_id"])
    bitmap = ids.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    word, mask = get_word_and_mask(F.col("doc.doc_id"))
    wrapped = docs.select(F.struct("*").alias("doc"))
    probed = wrapped.join(F.broadcast(bitmap), word == F.col("word"), "left")
    is_set = F.coalesce("bits", F.lit(0)).bitwiseAND(mask) != 0
    return probed.filter(is_set).select("doc.*"), probed.filter(~is_set).select("doc.*")


def join_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join a materialized `df` to `docs` on `doc_id`, prefiltering `docs` to reduce the shuffle."""
    return df.join(split_by_ids(docs, df)[0], "doc_id")


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded` on `doc_id`, shuffling only the possible matches."""
    excluded = materialize(excluded.select("doc_id"))
    candidates, unmatched = split_by_ids(docs, excluded)
    return unmatched.union(
        candidates.join(
            excluded, candidates["doc_id"] == excluded["doc_id"], "left_anti"
        )
    )
