"""Sales aggregations: additive totals and derived metrics.

Totals contain only sums and counts, so they can be merged without rescanning the underlying sales.
Null keys form groups, null values are skipped, and NaN and infinities propagate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, try_divide
from pyspark.sql.types import DoubleType, LongType

from salesflow.functions.money import from_cents, to_cents
from salesflow.schemas import METRIC_COLUMNS, GROUP_KEY

TOTALS_COLUMN_TYPES = {
    "sale_count": LongType(),
    "total_quantity": LongType(),
    "total_cents": DoubleType(),
    "amount_count": LongType(),
}


def sale_totals_exprs() -> list[Column]:
    """Return aggregate expressions that compute totals from sales."""
    return [
        count("*").alias("sale_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(to_cents("sale_amount")).alias("total_cents"),
        count("sale_amount").alias("amount_count"),
    ]


def single_sale_totals_exprs() -> list[Column]:
    """Return expressions that convert a single sale into mergeable totals."""
    return [
        lit(1).alias("sale_count"),
        col("quantity").alias("total_quantity"),
        to_cents("sale_amount").alias("total_cents"),
        isnotnull("sale_amount").cast("int").alias("amount_count"),
    ]


def merge_totals_exprs() -> list[Column]:
    """Return aggregate expressions that merge partial totals."""
    return [F.sum(name).alias(name) for name in TOTALS_COLUMN_TYPES]


def aggregate_sale_totals(sales: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Compute totals per key. With map-side aggregation, even a hot key shuffles only one row per task."""
    return sales.groupBy(*keys).agg(*sale_totals_exprs())


def sum_totals_over_window(totals: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's totals with their sum over a window."""
    return totals.withColumns(
        {name: F.sum(name).over(window) for name in TOTALS_COLUMN_TYPES}
    )


def with_amount_metrics(totals: DataFrame) -> DataFrame:
    """Add ``total_amount`` and ``average_sale_amount``. The average is not weighted by quantity."""
    total = from_cents(col("total_cents"))
    average = try_divide(total, col("amount_count"))
    return totals.withColumns({"total_amount": total, "average_sale_amount": average})


def summarise_sales_by(sales: DataFrame, keys: Sequence[str] = GROUP_KEY) -> DataFrame:
    """Compute the sale count, total quantity, revenue and average sale amount per key."""
    return with_amount_metrics(aggregate_sale_totals(sales, keys)).select(
        *keys, "sale_count", *METRIC_COLUMNS
    )
