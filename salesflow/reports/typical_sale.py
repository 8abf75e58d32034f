"""Sale amount statistics that, unlike the plain mean, are robust to outliers from mistyped amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, when

from salesflow.functions.money import from_cents, is_finite, to_cents
from salesflow.operators.clipping import mark_inliers
from salesflow.operators.percentiles import compute_exact_percentiles
from salesflow.schemas import GROUP_KEY
from salesflow.sources import datasets

HALF_CENT = 0.005


def compute_amount_percentiles(sales: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of finite amounts per region and product."""
    fractions = {"median_amount": 0.5, "p90_amount": 0.9}
    priced_sales = sales.where(is_finite("sale_amount"))
    percentiles = compute_exact_percentiles(
        priced_sales, GROUP_KEY, col("sale_amount"), fractions
    )
    return percentiles.withColumnRenamed("value_count", "sale_count")


def compute_sigma_clipped_averages(
    sales: DataFrame, num_stddevs: float = 3.0, max_passes: int = 5
) -> DataFrame:
    """Compute each product's average sale amount after removing outliers by iterative sigma clipping."""
    amounts = sales.where(isnotnull("product_id") & is_finite("sale_amount"))
    amounts = amounts.select("product_id", "sale_amount")
    flagged_amounts = mark_inliers(
        amounts, ["product_id"], "sale_amount", num_stddevs, HALF_CENT, max_passes
    )
    return flagged_amounts.groupBy("product_id").agg(
        count("*").alias("sale_count"),
        count_if("is_kept").alias("kept_count"),
        from_cents(avg(when(col("is_kept"), to_cents("sale_amount")))).alias(
            "clipped_average"
        ),
    )


def median_sale_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 90th percentile of stored sale amounts per region and product."""
    return compute_amount_percentiles(datasets.read_stored_sales(spark, data_dir))


def clipped_average_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's average stored sale amount after up to five passes of 3-sigma clipping."""
    return compute_sigma_clipped_averages(datasets.read_stored_sales(spark, data_dir))


AMOUNT_PERCENTILES_SQL = """
SELECT region, product_id, count(*) AS sale_count,
       quantile_cont(sale_amount, 0.5) AS median_amount, quantile_cont(sale_amount, 0.9) AS p90_amount
FROM sales_stored WHERE isfinite(sale_amount) GROUP BY region, product_id
"""

_CLIPPING_PASS_TEMPLATE = """kept{done} AS (
    SELECT * FROM kept{before} WINDOW product AS (PARTITION BY product_id)
    QUALIFY abs(sale_amount - avg(sale_amount) OVER product)
            <= 3 * coalesce(stddev_samp(sale_amount) OVER product, 0) + 0.005
)"""
CLIPPED_AVERAGES_SQL = f"""
WITH kept0 AS (
    SELECT product_id, sale_amount, count(*) OVER (PARTITION BY product_id) AS sale_count
    FROM sales_stored WHERE product_id IS NOT NULL AND isfinite(sale_amount)
), {", ".join(_CLIPPING_PASS_TEMPLATE.format(before=pass_number - 1, done=pass_number) for pass_number in range(1, 6))}
SELECT product_id, sale_count, count(*) AS kept_count, avg(sale_amount) AS clipped_average
FROM kept5 GROUP BY product_id, sale_count
"""
