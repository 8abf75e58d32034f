"""Alignment of dated rows to a date series, such as snapshot dates, without a range join."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lead,
    sequence,
    unix_date,
    when,
)

_EPOCH = date(1970, 1, 1)


def filter_sales_before(sales: DataFrame, cutoff_date: date | None) -> DataFrame:
    """Return sales dated before ``cutoff_date``, or all sales if it is None."""
    return sales if cutoff_date is None else sales.where(col("sale_date") < cutoff_date)


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct non-null dates in ascending order. The date range bounds the result size."""
    dates = (
        df.select(col(column).cast("date").alias("day"))
        .where(isnotnull("day"))
        .distinct()
    )
    return sorted(row.day for row in dates.collect())


class DateIndex:
    """A sorted, zero-based index of dates. A date's ``step`` is the number of indexed dates before it.

    An indexed date maps to its own position, and any other date to the position of the next indexed date.
    """

    def __init__(self, days: Sequence[date]):
        self._days = sorted(days)

    def __len__(self) -> int:
        return len(self._days)

    def with_step(self, df: DataFrame, date_col: Column) -> DataFrame:
        """Add ``step`` using a binary search within each task. Null dates get a null step."""
        if not self._days:
            return df.withColumn("step", when(date_col.isNotNull(), 0))
        boundaries = [(day - _EPOCH).days + 0.5 for day in self._days]
        bucketizer = Bucketizer(
            splits=[float("-inf"), *boundaries, float("inf")],
            inputCol="_day",
            outputCol="step",
        )
        bucketed = bucketizer.transform(
            df.withColumn("_day", unix_date(date_col.cast("date")))
        )
        return bucketed.withColumn("step", col("step").cast("int")).drop("_day")

    def carry_forward(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Forward-fill each row until its group's next row or the end of the index.

        Each group must have at most one row per step, which keeps the window small. The result has at
        most one row per group and date, the size of a complete history.
        """
        next_step = lead("step", default=len(self)).over(
            Window.partitionBy(*keys).orderBy("step")
        )
        intervals = df.where(col("step") < len(self)).withColumn(
            "_last_step", next_step - 1
        )
        return intervals.withColumn(
            "step", explode(sequence("step", "_last_step"))
        ).drop("_last_step")
