"""Session settings that tune how work is distributed. They never affect results."""

from pyspark.sql import SparkSession

TASK_ROWS = "spark.billfold.taskRows"
BROADCAST_QUERIES = "spark.billfold.broadcastQueries"
BUCKETS = "spark.billfold.buckets"


def task_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows per task when splitting a large group."""
    return int(spark.conf.get(TASK_ROWS, "100000"))


def get_max_broadcast_queries(spark: SparkSession) -> int:
    """Return the maximum number of query vectors that a search broadcasts."""
    return int(spark.conf.get(BROADCAST_QUERIES, "4096"))


def buckets(spark: SparkSession) -> int:
    """Return the bucket count for a new table. Defaults to one per 16 shuffle partitions."""
    default_buckets = int(spark.conf.get("spark.sql.shuffle.partitions")) // 16
    return max(int(spark.conf.get(BUCKETS, str(default_buckets))), 1)
