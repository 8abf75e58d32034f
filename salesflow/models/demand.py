"""One-week-ahead demand forecasts per product.

Each forecast is the exponentially weighted moving average (EWMA) of the product's past weekly units,
including weeks with no sales. Because an EWMA lags seasonal peaks, it is scaled by a market trend
factor that compares the previous week's units across all products with their own EWMA. A forecast
uses only data from before its target week.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from salesflow.operators.timeline import filter_sales_before
from salesflow.sources import datasets

# Weekly EWMA decay factor. Most products sell only a few units a week, so a slow decay is needed
# to smooth out the noise.
_DECAY = 0.9


def forecast_demand(sales: DataFrame, as_of: date | None = None) -> DataFrame:
    """Forecast each known product's units for the week after the last full week of sales before ``as_of``.

    Ingestion accepts future-dated sales. Without ``as_of``, such a sale would determine the forecast week.
    """
    return _forecast_weeks(
        filter_sales_before(sales, as_of), weeks_back=0, weeks=1
    ).drop("actual_quantity")


def backtest_demand(
    sales: DataFrame, weeks: int = 12, as_of: date | None = None
) -> DataFrame:
    """Return forecast and actual units per known product for the last ``weeks`` full weeks before ``as_of``."""
    return _forecast_weeks(
        filter_sales_before(sales, as_of), weeks_back=weeks, weeks=weeks
    )


def _forecast_weeks(sales: DataFrame, weeks_back: int, weeks: int) -> DataFrame:
    """Forecast ``weeks`` consecutive weeks, starting ``weeks_back`` weeks before the end of the last full week."""
    valid_sales = sales.select("product_id", "sale_date", "quantity").dropna()
    # Safe to collect: one row per calendar day.
    daily_units = dict(
        valid_sales.groupBy("sale_date").agg(F.sum("quantity")).collect()
    )
    exclusive_end = max(daily_units, default=date.today()) + timedelta(days=1)
    first_monday = exclusive_end - timedelta(
        weeks=weeks_back, days=exclusive_end.weekday()
    )
    trend_factors = [
        _compute_market_trend(daily_units, first_monday + timedelta(weeks=week))
        for week in range(weeks)
    ]

    sale_week = (
        floor(datediff("sale_date", lit(first_monday)) / 7)
        .cast("int")
        .alias("sale_week")
    )
    weekly = valid_sales.groupBy("product_id", sale_week).agg(
        F.sum("quantity").alias("units")
    )
    # Repartition by product before exploding into forecast weeks, so the exploded rows are never shuffled.
    weekly = weekly.where(col("sale_week") < weeks).repartition("product_id")
    exploded = weekly.withColumn(
        "week", explode(sequence(greatest("sale_week", lit(0)), lit(weeks - 1)))
    )

    lag = col("week") - col("sale_week")
    weighted_units = F.sum(when(lag > 0, col("units") * F.pow(_DECAY, lag - 1)))
    ewma = try_divide(weighted_units * (1 - _DECAY), 1 - F.pow(_DECAY, F.max(lag)))
    forecast = greatest(ewma * get(lit(trend_factors), col("week")), lit(0.0))
    forecasts = exploded.groupBy("product_id", "week").agg(
        F.max(lag).alias("weeks_known"),
        date_add(lit(first_monday), col("week") * 7).alias("week_start"),
        _sum_units_where(lag == 0).alias("actual_quantity"),
        _sum_units_where(lag == 1).alias("previous_quantity"),
        F.round(forecast, 6).alias("forecast_quantity"),
    )
    return forecasts.where(col("weeks_known") > 0).drop("week", "weeks_known")


def _sum_units_where(condition: Column) -> Column:
    return F.sum(when(condition, col("units")).otherwise(0))


def _compute_market_trend(daily_units: dict[date, int], monday: date) -> float:
    """Return the ratio of last week's units to the EWMA as of ``monday``, clipped and damped by a square root."""
    history = [
        (((monday - day).days - 1) // 7, units)
        for day, units in sorted(daily_units.items())
        if day < monday
    ]
    if not history:
        return 1.0
    total_weight = sum(_DECAY**lag for lag in range(history[0][0] + 1))
    ewma = sum(units * _DECAY**lag for lag, units in history) / total_weight
    last_week_units = sum(units for lag, units in history if lag == 0)
    return min(max(last_week_units / ewma, 0.25), 4.0) ** 0.5 if ewma > 0 else 1.0


def next_week_demand(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Forecast next week's units for each product in the stored sales."""
    return forecast_demand(datasets.read_stored_sales(spark, data_dir), as_of)


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the demand forecast over the last twelve full weeks of the stored sales."""
    return backtest_demand(datasets.read_stored_sales(spark, data_dir))
