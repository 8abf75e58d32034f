"""Recommended Spark session settings and accessors for the configuration that the library reads."""

from pyspark.sql import SparkSession

# These settings do not affect results. The master, memory and partition counts are left to the cluster.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run executes many short queries; these two settings reduce plan construction and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session_builder(app_name: str = "salesflow") -> SparkSession.Builder:
    """Create a session builder with the recommended settings."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str | None:
    """Return the checkpoint directory used for intermediate results, or None if it is not configured."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and split across multiple tasks."""
    return int(spark.conf.get("spark.salesflow.hotKeyRows", "100000"))


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(spark.conf.get("spark.salesflow.broadcastRows", "100000"))
