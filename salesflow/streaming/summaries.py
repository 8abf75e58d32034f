"""Summary tables that are updated incrementally as sales arrive between weekly runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesflow import sql_fragments as sql
from salesflow.operators.totals import (
    TOTALS_COLUMN_TYPES,
    merge_totals_exprs,
    single_sale_totals_exprs,
    with_amount_metrics,
)
from salesflow.plans.loading import load_deliveries
from salesflow.plans.running_totals import RunningTotals
from salesflow.schemas import (
    DELIVERED_SALE_SCHEMA,
    METRIC_COLUMNS,
    GROUP_KEY,
    SALE_SCHEMA,
    SUMMARY_SCHEMA,
    with_fields,
)
from salesflow.sources import datasets
from salesflow.sources.parquet import create_scratch_dir
from salesflow.sources.tables import ParquetTable
from salesflow.streaming.inbox import (
    get_batch_label,
    run_available_now,
    read_inbox,
    replay_deliveries,
    replay_in_chunks,
)

DAY_KEY = ("region", "sale_date")
LIVE_SUMMARY_SCHEMA = with_fields(
    StructType([SUMMARY_SCHEMA[name] for name in (*GROUP_KEY, *METRIC_COLUMNS)]),
    **TOTALS_COLUMN_TYPES,
)


def update_live_summary(
    spark: SparkSession,
    inbox_dir: str,
    path: str,
    checkpoint_dir: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Update the summary table at ``path`` with the available sales and return it.

    The stream is stateless. Each micro-batch merges its totals into the table and commits its label
    in the same atomic rename, so retrying it after an interruption is idempotent.
    """
    table = ParquetTable(
        spark, path, LIVE_SUMMARY_SCHEMA, keeps_replaced=False
    ).create()

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = get_batch_label(batch_df, batch_id)
        if label in table.labels():
            return
        partial_totals_df = batch_df.select(*GROUP_KEY, *single_sale_totals_exprs())
        # A stream with a new checkpoint reprocesses the whole inbox, so batch 0 discards the existing totals.
        if batch_id > 0:
            partial_totals_df = partial_totals_df.unionByName(
                table.read().select(partial_totals_df.columns)
            )
        table.replace(
            with_amount_metrics(
                partial_totals_df.groupBy(*GROUP_KEY).agg(*merge_totals_exprs())
            ),
            label,
        )

    run_available_now(
        read_inbox(
            spark, inbox_dir, SALE_SCHEMA, max_bytes_per_batch
        ).writeStream.foreachBatch(merge_batch),
        checkpoint_dir,
    )
    return table.read().select(*GROUP_KEY, "sale_count", *METRIC_COLUMNS)


def update_daily_revenue(
    spark: SparkSession, inbox_dir: str, root_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Update the revenue per region and day with the available deliveries and return it.

    Duplicates can arrive arbitrarily late, so sales are deduplicated against a table under
    ``root_dir`` rather than in executor state. Each micro-batch appends its new sales to that table,
    and only those are added to the daily totals.
    """
    sales_table = ParquetTable(
        spark, f"{root_dir}/counted_sales", DELIVERED_SALE_SCHEMA
    )
    daily_totals = RunningTotals(sales_table, f"{root_dir}/daily_revenue", DAY_KEY)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_deliveries(batch_df, sales_table)
        daily_totals.refresh()

    run_available_now(
        read_inbox(spark, inbox_dir, DELIVERED_SALE_SCHEMA).writeStream.foreachBatch(
            process_batch
        ),
        checkpoint_dir,
    )
    return daily_totals.read().select(
        *DAY_KEY, "sale_count", "total_quantity", "total_amount"
    )


def stream_running_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored sales in chunks, restarting once, and return the summary table."""
    scratch_dir = create_scratch_dir(spark)
    for inbox_dir in replay_in_chunks(datasets.read_stored_sales(spark, data_dir)):
        summary_df = update_live_summary(
            spark, inbox_dir, f"{scratch_dir}/summary", f"{scratch_dir}/checkpoint"
        )
    return summary_df


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries, restarting once, and return the revenue per region and day."""
    scratch_dir = create_scratch_dir(spark)
    for inbox_dir in replay_deliveries(datasets.read_raw_sales(spark, data_dir)):
        daily_revenue_df = update_daily_revenue(
            spark, inbox_dir, scratch_dir, f"{scratch_dir}/checkpoint"
        )
    return daily_revenue_df


RUNNING_SUMMARY_SQL = f"""
SELECT region, product_id, count(*) AS sale_count, {sql.METRICS} FROM sales_stored GROUP BY region, product_id
"""

DAILY_REVENUE_SQL = f"""
SELECT region, sale_date, count(*) AS sale_count, {sql.TOTAL_QUANTITY}, {sql.TOTAL_AMOUNT}
FROM {sql.FIRST_VALID_SALES} GROUP BY region, sale_date
"""
