"""Write the history table: one all-time summary snapshot of the fact table per run."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col

from salesflow import sql_fragments as sql
from salesflow.functions.times import normalize_run_time
from salesflow.operators.skew import MaterializedLookup
from salesflow.operators.stamps import snapshot_at, stamp_snapshot
from salesflow.operators.timeline import DateIndex, collect_distinct_dates
from salesflow.operators.totals import (
    aggregate_sale_totals,
    summarise_sales_by,
    sum_totals_over_window,
    with_amount_metrics,
)
from salesflow.plans.warehouse import create_scratch_warehouse
from salesflow.schemas import GROUP_KEY, SUMMARY_SCHEMA
from salesflow.sources import datasets
from salesflow.sources.tables import Table

log = logging.getLogger(__name__)


def has_snapshot(history: Table, run_time: datetime) -> bool:
    """Return whether a snapshot exists for the run. Snapshot writes are atomic, so finding one row is enough."""
    snapshot_time = normalize_run_time(run_time)
    return (
        not history.create()
        .between("aggregation_date", snapshot_time, snapshot_time)
        .isEmpty()
    )


def append_snapshot(sales: DataFrame, history: Table, run_time: datetime) -> int:
    """Append a summary snapshot of all sales unless the run already has one. Return the number of rows written."""
    if has_snapshot(history, run_time):
        log.info("the snapshot of %s is stored already", run_time)
        return 0
    written_count = history.append(stamp_snapshot(summarise_sales_by(sales), run_time))
    log.info("the snapshot of %s has %d rows", run_time, written_count)
    return written_count


def restate_history(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Recompute each snapshot in the history from the sales dated on or before its snapshot date.

    The sales are scanned once. Each is assigned to the earliest snapshot date that includes it, and
    running totals are computed across those dates. This avoids joining every sale to every snapshot.
    """
    snapshot_times = MaterializedLookup(
        history.select("aggregation_date").distinct()
    ).rows
    date_index = DateIndex(collect_distinct_dates(snapshot_times, "aggregation_date"))
    sales_in_range = date_index.with_step(sales, col("sale_date")).where(
        col("step") < len(date_index)
    )
    incremental_totals = aggregate_sale_totals(sales_in_range, [*GROUP_KEY, "step"])
    running_totals = sum_totals_over_window(
        incremental_totals, Window.partitionBy(*GROUP_KEY).orderBy("step")
    )
    daily_summary = with_amount_metrics(
        date_index.carry_forward(running_totals, GROUP_KEY)
    )
    snapshot_time_lookup = MaterializedLookup(
        date_index.with_step(snapshot_times, col("aggregation_date"))
    )
    return snapshot_time_lookup.join_to(daily_summary, ["step"]).select(
        SUMMARY_SCHEMA.names
    )


def append_summary_snapshot(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2025, 1, 7, 12, 45),
) -> DataFrame:
    """Append a snapshot of the stored sales to the history, rerun to exercise idempotency, and return the snapshot."""
    history = create_scratch_warehouse(spark, data_dir, "history").history
    sales = datasets.read_stored_sales(spark, data_dir)
    append_snapshot(sales, history, run_time)
    append_snapshot(sales, history, run_time)
    return snapshot_at(history.read(), run_time)


def rebuild_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate all snapshots into a new history table to include late-arriving sales, and return its rows."""
    rebuilt_history = create_scratch_warehouse(spark, data_dir).history
    rebuilt_history.replace(
        restate_history(
            datasets.read_stored_sales(spark, data_dir),
            datasets.history(spark, data_dir),
        )
    )
    return rebuilt_history.read()


STORED_SALES_SNAPSHOT_SQL = f"""
SELECT region, product_id, {sql.METRICS}, TIMESTAMP '2025-01-07 12:45:00' AS aggregation_date
FROM sales_stored GROUP BY region, product_id
"""

RESTATED_HISTORY_SQL = f"""
SELECT region, product_id, {sql.METRICS}, aggregation_date
FROM sales_stored
JOIN (SELECT DISTINCT aggregation_date FROM summary_history) ON sale_date <= CAST(aggregation_date AS DATE)
GROUP BY aggregation_date, region, product_id
"""
