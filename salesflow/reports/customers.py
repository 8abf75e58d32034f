"""Customer reports on the stored sales.

A walk-in account can hold a large share of all sales. To limit skew, each report pre-aggregates by
customer and region, product or month before grouping by customer alone.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    months_between,
    struct,
    when,
)

from salesflow import sql_fragments as sql
from salesflow.functions.times import month_start
from salesflow.operators.totals import (
    merge_totals_exprs,
    sale_totals_exprs,
    with_amount_metrics,
)
from salesflow.schemas import METRIC_COLUMNS
from salesflow.sources import datasets


def summarise_customers(sales: DataFrame) -> DataFrame:
    """Return each customer's spend, average sale, first and last purchase, main region and distinct product count."""
    customer_sales = sales.where(isnotnull("customer_id"))
    region_totals = customer_sales.groupBy("customer_id", "region").agg(
        *sale_totals_exprs(),
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
    )
    region_sort_key = when(isnotnull("region"), struct(-col("sale_count"), "region"))
    customer_totals = region_totals.groupBy("customer_id").agg(
        *merge_totals_exprs(),
        F.min("first_day").alias("first_sale_date"),
        F.max("last_day").alias("last_sale_date"),
        F.min(region_sort_key)["region"].alias("main_region"),
    )
    product_counts = customer_sales.groupBy("customer_id").agg(
        count_distinct("product_id").alias("product_count")
    )
    detail_columns = [
        "first_sale_date",
        "last_sale_date",
        "main_region",
        "product_count",
    ]
    customers = with_amount_metrics(customer_totals).join(product_counts, "customer_id")
    return customers.select(
        "customer_id", "sale_count", *METRIC_COLUMNS, *detail_columns
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Return monthly active customers and retention for each cohort, defined by month of first purchase."""
    customer_months = (
        sales.select("customer_id", month_start("sale_date").alias("month"))
        .dropna()
        .distinct()
    )
    customer_months = customer_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    active_counts = customer_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers")
    )
    # Every customer is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_counts = active_counts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return cohort_counts.withColumn(
        "retention", col("active_customers") / col("cohort_size")
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stored sales per customer."""
    return summarise_customers(datasets.read_stored_sales(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many customers buy again in each month after their first purchase."""
    return compute_cohort_retention(datasets.read_stored_sales(spark, data_dir))


CUSTOMER_SUMMARY_SQL = f"""
SELECT customer_id, count(*) AS sale_count, {sql.METRICS},
       min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
       first(region ORDER BY region_sales DESC, region) AS main_region,
       count(DISTINCT product_id) AS product_count
FROM (SELECT *, count(region) OVER (PARTITION BY customer_id, region) AS region_sales FROM sales_stored)
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

COHORT_RETENTION_SQL = """
WITH dated AS (
    SELECT customer_id, sale_date,
           CAST(date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
    FROM sales_stored WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, sale_date) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM dated JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""
