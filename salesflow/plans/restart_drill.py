"""Failure recovery test: interrupt a weekly run partway through each of its writes, then restart it.

Run it against a new storage system to verify that an interrupted run neither loses nor duplicates rows.
"""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from salesflow import sql_fragments as sql
from salesflow.errors import SalesflowError
from salesflow.functions.money import from_cents, money_sum
from salesflow.operators.id_sets import count_ids_by_word
from salesflow.operators.totals import sale_totals_exprs
from salesflow.plans.warehouse import Warehouse, create_scratch_warehouse
from salesflow.plans.weekly import RunReport, run_batch
from salesflow.schemas import GROUP_KEY
from salesflow.sources import datasets
from salesflow.sources.tables import ParquetTable


class InjectedFailure(SalesflowError):
    """Raised deliberately to simulate a write failure."""


class FaultInjectingTable(ParquetTable):
    """A table whose writes fail after staging about half of the rows, simulating a killed job."""

    def _stage(self, df: DataFrame, directory: str) -> int:
        super()._stage(df.where(xxhash64(*self.schema.names) < 0), directory)
        raise InjectedFailure(f"stopped while writing {self.path}")


def inject_write_failure(warehouse: Warehouse, table_name: str) -> Warehouse:
    """Return a copy of the warehouse in which writes to the given Parquet table fail partway through."""
    table = warehouse.in_parquet(table_name)
    failing_table = FaultInjectingTable(
        table.spark, table.path, table.schema, table.partition_by
    )
    return replace(warehouse, **{table_name: failing_table})


def run_with_injected_failures(
    batch: DataFrame, root: str, run_time: datetime
) -> RunReport:
    """Run a batch with a write failure in each main table in turn, then once more to completion.

    Each attempt reopens the tables, so recovery relies only on persisted state.
    """
    spark = batch.sparkSession
    for table_name in ("fact", "history", "serving"):
        with suppress(InjectedFailure):
            run_batch(
                batch,
                inject_write_failure(Warehouse.at(spark, root), table_name),
                run_time,
            )
    return run_batch(batch, Warehouse.at(spark, root), run_time)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct key count, total quantity and total amount of each main table."""

    def compute_summary_totals(table_name: str) -> DataFrame:
        df = warehouse.main_tables()[table_name].read()
        return df.agg(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(struct(*GROUP_KEY)).alias("key_count"),
            F.sum("total_quantity").alias("total_quantity"),
            money_sum("total_amount").alias("total_amount"),
        )

    # A plain distinct count would shuffle a row for every sale.
    fact_totals = count_ids_by_word(
        warehouse.fact.read(), "sale_id", *sale_totals_exprs()
    ).agg(
        lit("fact").alias("table_name"),
        zeroifnull(F.sum("sale_count")).alias("row_count"),
        zeroifnull(F.sum("id_count")).alias("key_count"),
        F.sum("total_quantity").alias("total_quantity"),
        from_cents(F.sum("total_cents")).alias("total_amount"),
    )
    return reduce(
        DataFrame.unionByName,
        [
            fact_totals,
            compute_summary_totals("history"),
            compute_summary_totals("serving"),
        ],
    )


def weekly_run_restart(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2025, 2, 11, 12, 45),
) -> DataFrame:
    """Run the recovery test with all deliveries on top of the stored sales, and return the control totals."""
    warehouse = create_scratch_warehouse(spark, data_dir, "fact")
    run_with_injected_failures(
        datasets.read_raw_sales(spark, data_dir), warehouse.root, run_time
    )
    return compute_control_totals(warehouse)


CONTROL_TOTALS_SQL = f"""
SELECT 'fact' AS table_name, count(*) AS row_count, count(*) AS key_count,
       {sql.TOTAL_QUANTITY}, {sql.TOTAL_AMOUNT}
FROM {sql.LOADED_FACT}
UNION ALL
SELECT 'history', count(*), count(*), CAST(sum(total_quantity) AS BIGINT), {sql.money_sum("total_amount")}
FROM {sql.LOADED_SUMMARY}
UNION ALL
SELECT 'serving', count(*), count(*), CAST(sum(total_quantity) AS BIGINT), {sql.money_sum("total_amount")}
FROM {sql.LOADED_SUMMARY} WHERE NOT {sql.any_null("region, product_id, total_quantity, total_amount")}
"""
