"""Snapshot queries on the history and serving tables, and reconciliation against their sources."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lag,
    lit,
    when,
)

from salesflow import sql_fragments as sql
from salesflow.functions.money import is_finite, money_sum, round_to_cents
from salesflow.operators.dedup import (
    dedup_by_key,
    largest_metrics_first,
    dedup_snapshots,
)
from salesflow.operators.serving import servable_rows
from salesflow.operators.skew import salted_join
from salesflow.operators.timeline import DateIndex, collect_distinct_dates
from salesflow.schemas import GROUP_KEY, SNAPSHOT_KEY, SUMMARY_SCHEMA
from salesflow.sources import datasets


def get_latest_metrics(serving: DataFrame) -> DataFrame:
    """Return the latest row per region and product. Snapshots are cumulative, so they must never be summed."""
    return dedup_by_key(
        serving, GROUP_KEY, [desc("aggregation_date"), *largest_metrics_first()]
    )


def compute_snapshot_deltas(history: DataFrame) -> DataFrame:
    """Compute the change in quantity and revenue since the previous snapshot of each region and product."""
    # Deduplicate first so that each window partition has one row per run.
    window = Window.partitionBy(*GROUP_KEY).orderBy("aggregation_date")
    return dedup_snapshots(history).select(
        *SNAPSHOT_KEY,
        lag("aggregation_date").over(window).alias("previous_date"),
        (col("total_quantity") - lag("total_quantity").over(window)).alias(
            "quantity_change"
        ),
        round_to_cents(col("total_amount") - lag("total_amount").over(window)).alias(
            "amount_change"
        ),
    )


def reconcile_serving_with_history(history: DataFrame, serving: DataFrame) -> DataFrame:
    """Count the expected, loaded, missing and surplus serving rows per snapshot.

    Identical rows are counted on each side instead of joined, which avoids fan-out on duplicates.
    """
    expected = servable_rows(history).withColumn("is_served", lit(False))
    combined = expected.unionByName(serving.withColumn("is_served", lit(True)))
    row_counts = combined.groupBy(SUMMARY_SCHEMA.names).agg(
        count_if(~col("is_served")).alias("expected"),
        count_if("is_served").alias("served"),
    )
    count_diff = col("expected") - col("served")
    return row_counts.groupBy("aggregation_date").agg(
        F.sum("expected").alias("source_rows"),
        F.sum("served").alias("loaded_rows"),
        F.sum(greatest(count_diff, lit(0))).alias("missing_rows"),
        F.sum(greatest(-count_diff, lit(0))).alias("surplus_rows"),
        bool_and(count_diff == 0).alias("is_complete"),
    )


def reconcile_snapshot_with_sales(history: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the stored sales totals minus the latest snapshot's totals, per region and product.

    The snapshot totals are negated and unioned with the sales, so a single aggregation replaces a
    null-safe full outer join.
    """
    latest_snapshot = history.where(
        col("aggregation_date") == history.agg(F.max("aggregation_date")).scalar()
    )
    negated_totals = dedup_by_key(
        latest_snapshot, GROUP_KEY, largest_metrics_first()
    ).select(
        *GROUP_KEY,
        (-col("total_quantity")).alias("quantity"),
        (-col("total_amount")).alias("sale_amount"),
        lit(False).alias("is_sale"),
    )
    combined = sales.select(
        *GROUP_KEY, "quantity", "sale_amount", lit(True).alias("is_sale")
    ).union(negated_totals)
    found_in = when(bool_and("is_sale"), "fact_only").when(bool_or("is_sale"), "both")
    return combined.groupBy(*GROUP_KEY).agg(
        found_in.otherwise("snapshot_only").alias("found_in"),
        coalesce(F.sum("quantity"), lit(0)).alias("quantity_gap"),
        coalesce(money_sum("sale_amount"), lit(0.0)).alias("amount_gap"),
    )


def compare_with_prior_average(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each sale with the latest positive average for its region and product before the sale date.

    Each group's average is forward-filled across the snapshot dates, and each sale is mapped to the last
    snapshot date before its own. The as-of join then becomes an equi-join with at most one match per
    sale, and sales that predate the history skip the shuffle.
    """
    valid_averages = history.where(
        is_finite("average_sale_amount") & (col("average_sale_amount") > 0)
    )
    valid_averages = valid_averages.select(*SNAPSHOT_KEY, "average_sale_amount").dropna(
        subset=list(GROUP_KEY)
    )
    snapshot_dates = collect_distinct_dates(history, "aggregation_date")
    date_index = DateIndex(snapshot_dates)
    latest_per_day = dedup_by_key(
        date_index.with_step(valid_averages, col("aggregation_date")),
        [*GROUP_KEY, "step"],
        [desc("aggregation_date"), desc("average_sale_amount")],
    )
    filled_averages = date_index.carry_forward(latest_per_day, GROUP_KEY)

    has_prior_snapshot = col("sale_date") > lit(min(snapshot_dates, default=None))
    indexed_sales = date_index.with_step(
        sales.where(has_prior_snapshot), col("sale_date")
    )
    matched = salted_join(
        indexed_sales.withColumn("step", col("step") - 1),
        filled_averages,
        [*GROUP_KEY, "step"],
        "left",
    )
    unmatched = sales.where(~has_prior_snapshot.eqNullSafe(True))
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        "sale_id",
        "aggregation_date",
        "average_sale_amount",
        (col("sale_amount") / col("average_sale_amount")).alias("amount_ratio"),
    )


def current_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metrics for each region and product in the serving table."""
    return get_latest_metrics(datasets.serving(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the cumulative snapshots in the history table into deltas between consecutive runs."""
    return compute_snapshot_deltas(datasets.history(spark, data_dir))


def reconcile_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the serving table with the history table for each snapshot."""
    return reconcile_serving_with_history(
        datasets.history(spark, data_dir), datasets.serving(spark, data_dir)
    )


def snapshot_fact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest snapshot with the stored sales for each region and product."""
    return reconcile_snapshot_with_sales(
        datasets.history(spark, data_dir), datasets.read_stored_sales(spark, data_dir)
    )


def sales_against_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored sale with the average sale amount as of the start of its sale date."""
    history = datasets.history(spark, data_dir)
    return compare_with_prior_average(
        datasets.read_stored_sales(spark, data_dir), history
    )


LATEST_METRICS_SQL = f"""
SELECT * FROM summary_serving
QUALIFY row_number() OVER (
    PARTITION BY region, product_id ORDER BY aggregation_date DESC, {sql.METRICS_DESC_ORDER}
) = 1
"""

SNAPSHOT_CHANGES_SQL = f"""
SELECT region, product_id, aggregation_date, lag(aggregation_date) OVER by_time AS previous_date,
       total_quantity - lag(total_quantity) OVER by_time AS quantity_change,
       round(total_amount - lag(total_amount) OVER by_time, 2) AS amount_change
FROM (SELECT * FROM summary_history QUALIFY {sql.HAS_LARGEST_METRICS})
WINDOW by_time AS (PARTITION BY region, product_id ORDER BY aggregation_date)
"""

SERVING_RECONCILIATION_SQL = f"""
WITH expected AS {sql.SERVABLE_HISTORY}, tagged AS (
    SELECT aggregation_date, 'source' AS tag FROM expected
    UNION ALL SELECT aggregation_date, 'loaded' FROM summary_serving
    UNION ALL SELECT aggregation_date, 'missing' FROM (FROM expected EXCEPT ALL FROM summary_serving)
    UNION ALL SELECT aggregation_date, 'surplus' FROM (FROM summary_serving EXCEPT ALL FROM expected)
)
SELECT aggregation_date,
       count(*) FILTER (tag = 'source') AS source_rows, count(*) FILTER (tag = 'loaded') AS loaded_rows,
       count(*) FILTER (tag = 'missing') AS missing_rows, count(*) FILTER (tag = 'surplus') AS surplus_rows,
       missing_rows + surplus_rows = 0 AS is_complete
FROM tagged GROUP BY aggregation_date
"""

SNAPSHOT_RECONCILIATION_SQL = f"""
WITH newest AS (
    SELECT *, true AS present FROM summary_history
    WHERE aggregation_date = (SELECT max(aggregation_date) FROM summary_history)
    QUALIFY {sql.HAS_LARGEST_METRICS}
), fact AS (
    SELECT region, product_id, {sql.METRICS}, true AS present FROM sales_stored GROUP BY region, product_id
)
SELECT coalesce(f.region, n.region) AS region, coalesce(f.product_id, n.product_id) AS product_id,
       CASE WHEN f.present AND n.present THEN 'both' WHEN f.present THEN 'fact_only' ELSE 'snapshot_only' END
           AS found_in,
       coalesce(f.total_quantity, 0) - coalesce(n.total_quantity, 0) AS quantity_gap,
       round(coalesce(f.total_amount, 0) - coalesce(n.total_amount, 0), 2) AS amount_gap
FROM fact f FULL JOIN newest n
    ON f.region IS NOT DISTINCT FROM n.region AND f.product_id IS NOT DISTINCT FROM n.product_id
"""

SALES_VS_PRIOR_AVERAGE_SQL = """
SELECT sale_id, aggregation_date, average_sale_amount, sale_amount / average_sale_amount AS amount_ratio
FROM sales_stored s
LEFT JOIN (FROM summary_history WHERE isfinite(average_sale_amount) AND average_sale_amount > 0) h
    ON s.region = h.region AND s.product_id = h.product_id AND aggregation_date < CAST(sale_date AS TIMESTAMP)
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY aggregation_date DESC, average_sale_amount DESC) = 1
"""
