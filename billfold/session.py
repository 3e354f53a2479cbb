"""SparkSession setup for the CLI. Library functions use the session passed to them."""

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("billfold").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            # Recording a call site for every column expression slows down building large plans.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()
