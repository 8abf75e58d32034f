"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last

from salesflow.operators.validate import sale_rules, filter_valid_rows
from salesflow.schemas import METRIC_COLUMNS, SALE_KEY, SALE_VALUE_COLUMNS, SNAPSHOT_KEY


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None
) -> DataFrame:
    """Keep the first row per key by ``order_by``, or an arbitrary row if no ordering is given.

    Null keys compare equal. In both modes each task deduplicates its own rows before the shuffle,
    so heavily duplicated keys do not cause skew.
    """
    if order_by is None:
        return df.dropDuplicates(list(keys))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def earliest_delivery_first() -> list[Column]:
    """Order sale versions by earliest delivery, breaking ties by value, with nulls last."""
    return [asc_nulls_last(name) for name in ("run_date", *SALE_VALUE_COLUMNS)]


def latest_delivery_first() -> list[Column]:
    """Order sale versions by latest delivery, breaking ties by value."""
    return [desc("run_date"), *(asc_nulls_last(name) for name in SALE_VALUE_COLUMNS)]


def largest_metrics_first() -> list[Column]:
    """Order duplicate summary rows by descending metrics, with NaN first and nulls last."""
    return [desc_nulls_last(name) for name in METRIC_COLUMNS]


def get_first_valid_sales(deliveries: DataFrame) -> DataFrame:
    """Return the earliest valid version of each delivered sale."""
    return dedup_by_key(
        filter_valid_rows(deliveries, sale_rules()), SALE_KEY, earliest_delivery_first()
    )


def dedup_snapshots(summaries: DataFrame) -> DataFrame:
    """Keep the row with the largest metrics for each region, product and snapshot time."""
    return dedup_by_key(summaries, SNAPSHOT_KEY, largest_metrics_first())
