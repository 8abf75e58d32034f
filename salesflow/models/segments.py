"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    unix_date,
)

from salesflow.functions.money import from_cents, is_finite, to_cents
from salesflow.models.clustering import with_cluster
from salesflow.sources import datasets
from salesflow.sources.parquet import materialize


def segment_customers(
    sales: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return one row per paying customer with a ``segment``, numbered by ascending purchase frequency.

    Customers are clustered on log sale count, log average sale amount and days since the last sale.
    Each feature is standardised so that none dominates the others.
    """
    paid_sales = sales.where(is_finite("sale_amount") & (col("sale_amount") > 0))
    customers = paid_sales.dropna(subset=["customer_id", "sale_date"]).groupBy(
        "customer_id"
    )
    customers = materialize(
        customers.agg(
            count("*").alias("sale_count"),
            from_cents(avg(to_cents("sale_amount"))).alias("average_sale_amount"),
            unix_date(F.max("sale_date")).alias("last_day"),
        )
    )
    features = [log("sale_count"), log("average_sale_amount"), -col("last_day")]
    latest_day, means, stddevs = customers.agg(
        F.max("last_day"), array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()

    scaled_features = list(map(_standardize, features, means, stddevs))
    segmented = with_cluster(
        customers, scaled_features, "segment", num_segments, iterations=40, seed=seed
    )
    recency = (lit(latest_day) - col("last_day")).alias("recency_days")
    return segmented.select(
        "customer_id", "sale_count", "average_sale_amount", recency, "segment"
    )


def _standardize(
    feature: Column, mean: float | None, deviation: float | None
) -> Column:
    return (feature - mean) / deviation if deviation else lit(0.0)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customers in the stored sales into five segments."""
    return segment_customers(datasets.read_stored_sales(spark, data_dir))
