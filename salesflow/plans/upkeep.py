"""Maintenance jobs that keep growing tables efficient to read. Existing rows stay readable if a job fails."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DateType

from salesflow import sql_fragments as sql
from salesflow.errors import IncompleteWriteError
from salesflow.functions.money import money_sum
from salesflow.functions.times import month_start
from salesflow.operators.counts import reconcile_load
from salesflow.operators.dedup import dedup_snapshots
from salesflow.operators.skew import MaterializedLookup
from salesflow.operators.stamps import snapshots_among
from salesflow.plans.warehouse import create_scratch_warehouse
from salesflow.schemas import (
    DELIVERED_SALE_SCHEMA,
    GROUP_KEY,
    SALE_SCHEMA,
    SALE_KEY,
    with_fields,
)
from salesflow.sources import datasets
from salesflow.sources.parquet import create_scratch_dir
from salesflow.sources.tables import ParquetTable

log = logging.getLogger(__name__)

MONTHLY_SALE_SCHEMA = with_fields(SALE_SCHEMA, sale_month=DateType())


def rewrite_by_month(sales: DataFrame, path: str) -> ParquetTable:
    """Overwrite the table at ``path`` with the sales partitioned by ``sale_month``, and return it.

    Rebalancing coalesces a small month into one file and splits a large one into files of Spark's
    advisory partition size. The row count is verified before the new files replace the existing ones.
    """
    monthly_table = ParquetTable(
        sales.sparkSession, path, MONTHLY_SALE_SCHEMA, partition_by=("sale_month",)
    )
    rebalanced_sales = sales.withColumn("sale_month", month_start("sale_date")).hint(
        "rebalance", "sale_month"
    )
    monthly_table.replace(rebalanced_sales, expected_rows=sales.count())
    return monthly_table


def sort_by_sale_id(fact: ParquetTable) -> int:
    """Rewrite the fact table in place, sorted by ``sale_id``, and return its row count.

    This compacts small appends, copies in adopted rows, and clusters adjacent ids in the same file,
    where later loads can pack them. The keys are unique, so the sort is not skewed.
    """
    fact_with_run_date = fact.with_schema(DELIVERED_SALE_SCHEMA)
    sales = fact_with_run_date.read()
    return fact_with_run_date.replace(
        sales.orderBy(*SALE_KEY), expected_rows=sales.count()
    )


def deduplicate_serving_table(serving: ParquetTable) -> int:
    """Deduplicate by region, product and snapshot time, and return the number of rows removed.

    The remaining rows are sorted across each snapshot's files. Their keys are unique, so the sort is not skewed.
    """
    serving_df = serving.read()
    removed_count = serving_df.count() - serving.replace(
        dedup_snapshots(serving_df).orderBy("aggregation_date", *GROUP_KEY)
    )
    log.info("removed %d copies from %s", removed_count, serving.path)
    return removed_count


def archive_old_snapshots(history: ParquetTable, archive: ParquetTable) -> int:
    """Archive all but the last snapshot of each month, and return the number of rows moved.

    The history is overwritten only after verifying that the archive contains every row being removed.
    Snapshots already archived by an interrupted attempt are not appended again.
    """
    history_df = history.read()
    snapshot_status = MaterializedLookup(
        _get_snapshot_archive_status(history_df, archive.create().read())
    ).rows
    expired_times = snapshot_status.where(~col("is_kept"))
    if expired_times.isEmpty():
        return 0
    archive.append(
        snapshots_among(history_df, expired_times.where(~col("is_archived")))
    )
    reconciliation = reconcile_load(
        snapshots_among(history_df, expired_times),
        snapshots_among(archive.read(), expired_times),
    ).first()
    if not reconciliation.is_complete:
        raise IncompleteWriteError(
            f"the archive holds {reconciliation.loaded_rows} of {reconciliation.source_rows} rows to be moved"
        )
    history.replace(snapshots_among(history_df, snapshot_status.where("is_kept")))
    log.info("moved %d rows to %s", reconciliation.source_rows, archive.path)
    return reconciliation.source_rows


def _get_snapshot_archive_status(
    history_df: DataFrame, archive_df: DataFrame
) -> DataFrame:
    """Return one row per snapshot time, flagging whether it is the month's last and whether it is archived."""
    snapshot_time = col("aggregation_date")
    latest_in_month = F.max(snapshot_time).over(
        Window.partitionBy(month_start(snapshot_time.cast("date")))
    )
    archived_times = archive_df.select(
        snapshot_time, lit(True).alias("is_archived")
    ).distinct()
    snapshot_status = (
        history_df.select(snapshot_time)
        .distinct()
        .join(archived_times, "aggregation_date", "left")
        .fillna(False)
    )
    return snapshot_status.withColumn("is_kept", snapshot_time == latest_in_month)


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored sales partitioned by month, and return the control totals of each partition."""
    monthly_table = rewrite_by_month(
        datasets.read_stored_sales(spark, data_dir),
        f"{create_scratch_dir(spark)}/fact_by_month",
    )
    sales_by_month = monthly_table.read().groupBy("sale_month")
    return sales_by_month.agg(
        count("*").alias("row_count"),
        F.min("sale_id").alias("min_sale_id"),
        F.max("sale_id").alias("max_sale_id"),
        F.sum("quantity").alias("total_quantity"),
        money_sum("sale_amount").alias("total_amount"),
    )


def compact_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a scratch copy of the serving table, and return its rows."""
    serving = create_scratch_warehouse(spark, data_dir, "serving").in_parquet("serving")
    deduplicate_serving_table(serving)
    return serving.read()


def thin_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune a scratch copy of the history to each month's last snapshot, and return its rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, "history")
    archive_old_snapshots(warehouse.in_parquet("history"), warehouse.archive)
    return warehouse.history.read()


MONTHLY_CONTROL_TOTALS_SQL = f"""
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, count(*) AS row_count,
       min(sale_id) AS min_sale_id, max(sale_id) AS max_sale_id, {sql.TOTAL_QUANTITY}, {sql.TOTAL_AMOUNT}
FROM sales_stored GROUP BY sale_month
"""

DEDUPLICATED_SERVING_SQL = f"""
SELECT * FROM summary_serving
QUALIFY {sql.HAS_LARGEST_METRICS}
"""

MONTH_END_SNAPSHOTS_SQL = """
SELECT * FROM summary_history
QUALIFY aggregation_date = max(aggregation_date) OVER (PARTITION BY date_trunc('month', aggregation_date))
"""
