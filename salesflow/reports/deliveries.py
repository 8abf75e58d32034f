"""Reports on the contents of deliveries and the expected result of loading them."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from salesflow import sql_fragments as sql
from salesflow.functions.conditions import any_null
from salesflow.functions.money import money_sum
from salesflow.functions.times import month_start
from salesflow.operators.counts import row_count
from salesflow.operators.dedup import get_first_valid_sales
from salesflow.operators.keys import filter_new_rows
from salesflow.operators.totals import summarise_sales_by
from salesflow.operators.validate import (
    amount_not_finite,
    sale_date_malformed,
    violates_any_rule,
    region_too_long,
    sale_rules,
)
from salesflow.schemas import SALE_SCHEMA, SALE_KEY
from salesflow.sources import datasets

DAYS_BETWEEN_RUNS = 7


def reconcile_row_counts(deliveries: DataFrame, stored_sales: DataFrame) -> DataFrame:
    """Count each delivery's invalid, stored, resent, inserted and duplicate rows, and the resulting fact rows.

    Rows are pre-aggregated by key and delivery, so each key contributes at most one row per delivery
    to the join and the window.
    """
    valid_key = when(~violates_any_rule(sale_rules()), col("sale_id")).alias("sale_id")
    key_counts = deliveries.groupBy(valid_key, "run_date").agg(count("*").alias("rows"))
    key_counts = key_counts.join(
        stored_sales.select("sale_id", lit(True).alias("is_stored")), "sale_id", "left"
    )
    load_status = (
        when(isnull("sale_id"), "invalid")
        .when(col("is_stored"), "stored")
        .when(
            col("run_date") > F.min("run_date").over(Window.partitionBy("sale_id")),
            "resent",
        )
        .otherwise("new")
    )

    def count_rows_with_status(status: str) -> Column:
        return F.sum(when(col("fate") == status, col("rows")).otherwise(0))

    inserted_count = count_if(col("fate") == "new")
    keys_by_delivery = key_counts.withColumn("fate", load_status).groupBy("run_date")
    audit = keys_by_delivery.agg(
        F.sum("rows").alias("received_rows"),
        count_rows_with_status("invalid").alias("invalid_rows"),
        count_rows_with_status("stored").alias("stored_rows"),
        count_rows_with_status("resent").alias("resent_rows"),
        inserted_count.alias("inserted_rows"),
        (count_rows_with_status("new") - inserted_count).alias("duplicate_rows"),
    )
    # An unpartitioned window is safe here: there is only one row per delivery date.
    cumulative_inserted = F.sum("inserted_rows").over(Window.orderBy("run_date"))
    return audit.withColumn(
        "fact_rows", row_count(stored_sales).scalar() + cumulative_inserted
    )


def precheck_batches(handover: DataFrame, stored_sales: DataFrame) -> DataFrame:
    """Validate each handover batch independently, returning violation counts, new key counts and whether it would load."""
    violation_conditions = {
        "null_rows": any_null(SALE_SCHEMA.names),
        "bad_date_rows": sale_date_malformed(),
        "long_region_rows": region_too_long(),
        "non_finite_rows": amount_not_finite(),
    }
    violation_counts = handover.groupBy("run_date").agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in violation_conditions.items()
        ),
    )
    key_counts = (
        handover.where(isnotnull("sale_id")).groupBy("run_date", "sale_id").count()
    )
    new_key_counts = filter_new_rows(key_counts, stored_sales, SALE_KEY).groupBy(
        "run_date"
    )
    new_key_counts = new_key_counts.agg(
        count("*").alias("new_keys"),
        count_if(col("count") > 1).alias("repeated_new_keys"),
    )
    batch_stats = violation_counts.join(new_key_counts, "run_date", "left").fillna(0)
    return batch_stats.withColumn(
        "is_loadable", greatest(*violation_conditions, "repeated_new_keys") == 0
    )


def summarise_late_arrivals(
    deliveries: DataFrame, stored_sales: DataFrame
) -> DataFrame:
    """Summarise new sales by delivery and sale month, with the number that missed a run and the maximum lag."""
    lag_days = datediff("run_date", "sale_date")
    new_sales = filter_new_rows(
        get_first_valid_sales(deliveries), stored_sales, SALE_KEY
    )
    return new_sales.groupBy(
        "run_date", month_start("sale_date").alias("sale_month")
    ).agg(
        count("*").alias("sale_count"),
        money_sum("sale_amount").alias("total_amount"),
        count_if(lag_days > DAYS_BETWEEN_RUNS).alias("late_sales"),
        F.max(lag_days).alias("max_lag_days"),
    )


def batch_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units, revenue and average sale by region and product, directly from deduplicated deliveries."""
    return summarise_sales_by(
        get_first_valid_sales(datasets.read_raw_sales(spark, data_dir))
    )


def delivery_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all delivered rows against the stored sales."""
    return reconcile_row_counts(
        datasets.read_raw_sales(spark, data_dir),
        datasets.read_stored_sales(spark, data_dir),
    )


def handover_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which handover batches the fact table would reject and why, without loading them."""
    return precheck_batches(
        datasets.handover(spark, data_dir), datasets.read_stored_sales(spark, data_dir)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which past months each delivery affects."""
    return summarise_late_arrivals(
        datasets.read_raw_sales(spark, data_dir),
        datasets.read_stored_sales(spark, data_dir),
    )


DELIVERED_SALES_SUMMARY_SQL = f"""
SELECT region, product_id, count(*) AS sale_count, {sql.METRICS}
FROM {sql.FIRST_VALID_SALES} GROUP BY region, product_id
"""

LOAD_AUDIT_SQL = f"""
WITH classed AS (
    SELECT run_date, sale_id,
           CASE WHEN NOT {sql.IS_VALID} THEN 'invalid'
                WHEN sale_id IN (SELECT sale_id FROM sales_stored) THEN 'stored'
                WHEN run_date > min(run_date) FILTER ({sql.IS_VALID}) OVER (PARTITION BY sale_id)
                THEN 'resent' ELSE 'new' END AS fate
    FROM sales_raw
), counted AS (
    SELECT run_date, count(*) AS received_rows,
           count(*) FILTER (fate = 'invalid') AS invalid_rows,
           count(*) FILTER (fate = 'stored') AS stored_rows,
           count(*) FILTER (fate = 'resent') AS resent_rows,
           count(DISTINCT sale_id) FILTER (fate = 'new') AS inserted_rows,
           count(*) FILTER (fate = 'new') - inserted_rows AS duplicate_rows
    FROM classed GROUP BY run_date
)
SELECT *, CAST((SELECT count(*) FROM sales_stored) + sum(inserted_rows) OVER (ORDER BY run_date) AS BIGINT)
          AS fact_rows
FROM counted
"""

HANDOVER_FAULTS_SQL = f"""
WITH marked AS (
    SELECT *, sale_id NOT IN (SELECT sale_id FROM sales_stored) AS is_new,
           count(*) OVER (PARTITION BY run_date, sale_id) AS copies
    FROM sales_handover
)
SELECT run_date, count(*) AS row_count,
       count(*) FILTER ({sql.any_null(sql.SALE_COLUMNS)}) AS null_rows,
       count(*) FILTER (sale_date IS NOT NULL AND {sql.parse_date_strict("sale_date")} IS NULL) AS bad_date_rows,
       count(*) FILTER (length(region) > 20) AS long_region_rows,
       count(*) FILTER (NOT isfinite(sale_amount)) AS non_finite_rows,
       count(DISTINCT sale_id) FILTER (is_new) AS new_keys,
       count(DISTINCT sale_id) FILTER (is_new AND copies > 1) AS repeated_new_keys,
       null_rows + bad_date_rows + long_region_rows + non_finite_rows + repeated_new_keys = 0 AS is_loadable
FROM marked GROUP BY run_date
"""

LATE_ARRIVALS_SQL = f"""
SELECT run_date, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, count(*) AS sale_count,
       {sql.TOTAL_AMOUNT}, count(*) FILTER (run_date - sale_date > 7) AS late_sales,
       CAST(max(run_date - sale_date) AS INTEGER) AS max_lag_days
FROM {sql.NEW_SALES} GROUP BY run_date, sale_month
"""
