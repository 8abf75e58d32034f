"""Per-group outlier detection using iterative sigma clipping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_samp, when

from salesflow.operators.skew import HotKeys, MaterializedLookup
from salesflow.sources.parquet import materialize


def mark_inliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: float,
    tolerance: float,
    iterations: int,
) -> DataFrame:
    """Add ``is_kept``, which is false for each group's outliers. Keys and values must not be null.

    Each iteration computes the mean and sample standard deviation of the remaining inliers, then
    excludes values further from the mean than ``sigmas`` standard deviations plus ``tolerance``.
    Once an iteration excludes nothing, the result has converged.

    Non-hot groups are shuffled once, and all iterations reuse that partitioning. Hot groups are never
    moved to a single partition: each iteration aggregates them and joins the statistics back.
    """
    inlier_value = when(col("is_kept"), col(value_col))
    mean = avg(inlier_value)
    stddev = stddev_samp(inlier_value)

    def is_inlier(group_mean: Column, group_stddev: Column) -> Column:
        threshold = sigmas * coalesce(group_stddev, lit(0.0)) + tolerance
        return col("is_kept") & (F.abs(col(value_col) - group_mean) <= threshold)

    non_hot_df, hot_df = HotKeys(df.withColumn("is_kept", lit(True)), keys).split()
    window = Window.partitionBy(*keys)
    for _ in range(iterations):
        non_hot_df = non_hot_df.withColumn(
            "is_kept", is_inlier(mean.over(window), stddev.over(window))
        )
    if hot_df is None:
        return non_hot_df

    hot_df = materialize(hot_df)
    for _ in range(iterations):
        stats = MaterializedLookup(
            hot_df.groupBy(*keys).agg(mean.alias("_mean"), stddev.alias("_deviation"))
        )
        flagged = stats.join_to(hot_df, keys).withColumn(
            "is_kept", is_inlier(col("_mean"), col("_deviation"))
        )
        hot_df = flagged.drop("_mean", "_deviation")
    return non_hot_df.unionByName(hot_df)
