"""Per-group percentiles that scale to groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    floor,
    isnotnull,
    lit,
    log,
    rint,
    row_number,
    signum,
    when,
)

from salesflow.functions.money import is_finite
from salesflow.operators.running import add_running_aggregates
from salesflow.operators.skew import HotKeys

# Measured on a natural log scale, so adjacent buckets differ by 0.2%.
_BUCKET_WIDTH = 0.002


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the non-null ``value_count`` and one column per named quantile for each key.

    For n values in ascending order, quantile p is at zero-based position ``p * (n - 1)``, with linear
    interpolation. Non-hot groups are ranked with a window, and hot groups across range partitions.
    """
    values = df.select(*keys, value.alias("_value")).where(isnotnull("_value"))
    non_hot_df, hot_df = HotKeys(values, keys).split()
    agg_exprs = [
        _interpolate_percentile(quantile).alias(name)
        for name, quantile in quantiles.items()
    ]
    result = (
        _rank_with_window(non_hot_df, keys)
        .groupBy(*keys, "value_count")
        .agg(*agg_exprs)
    )
    if hot_df is None:
        return result
    return result.unionByName(
        _rank_with_range_partitions(hot_df, keys)
        .groupBy(*keys, "value_count")
        .agg(*agg_exprs)
    )


def compute_approx_medians(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Compute the ``value_count`` and lower median (within 0.1%) of the finite values for each key.

    Values are counted in logarithmic buckets (Masson, Rim and Lee, "DDSketch", 2019), so even the
    largest group shuffles only a few thousand rows. Unlike ``percentile_approx``, the result does
    not depend on input order or partitioning.
    """
    values = df.select(*keys, value.alias("_value")).where(is_finite("_value"))
    magnitude = exp(rint(log(F.abs("_value")) / _BUCKET_WIDTH) * _BUCKET_WIDTH)
    buckets = values.groupBy(
        *keys, coalesce(signum("_value") * magnitude, lit(0.0)).alias("_value")
    ).count()

    window = Window.partitionBy(*keys).orderBy("_value")
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = buckets.withColumn(
        "_past_half",
        2 * F.sum("count").over(window) >= F.sum("count").over(group_window),
    )
    median = F.min(when(col("_past_half"), col("_value")))
    return flagged.groupBy(*keys).agg(
        F.sum("count").alias("value_count"), median.alias(output_col)
    )


def _rank_with_window(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("_value")
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return values.withColumns(
        {
            "_position": row_number().over(window) - 1,
            "value_count": count("*").over(group_window),
        }
    )


def _rank_with_range_partitions(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and distinct value, with the sorted position of its first occurrence."""
    value_counts = values.groupBy(*keys, "_value").agg(count("*").alias("copies"))
    running_counts = add_running_aggregates(
        value_counts, keys, ["_value"], {"copies": F.sum}
    )
    return running_counts.withColumns(
        {
            "_position": coalesce("copies_before", lit(0)),
            "value_count": col("copies_overall"),
        }
    )


def _interpolate_percentile(quantile: float) -> Column:
    def value_at(position: Column) -> Column:
        return F.max(when(col("_position") <= position, col("_value")))

    position = (col("value_count") - 1) * quantile
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * (position - floor(position))
