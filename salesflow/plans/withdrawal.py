"""Roll back a delivery that was loaded into the fact table by mistake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from salesflow import sql_fragments as sql
from salesflow.operators.dedup import earliest_delivery_first
from salesflow.operators.id_sets import dedup_and_flag_ids, pack_ids
from salesflow.operators.validate import sale_rules, filter_valid_rows
from salesflow.plans.loading import load_deliveries
from salesflow.plans.warehouse import create_scratch_warehouse
from salesflow.schemas import DELIVERED_SALE_SCHEMA
from salesflow.sources import datasets
from salesflow.sources.parquet import materialize
from salesflow.sources.tables import ParquetTable


def roll_back_delivery(
    fact: ParquetTable, run_date: date, deliveries: DataFrame
) -> DataFrame:
    """Roll back the ``run_date`` delivery from the fact table, and return the outcome for each affected sale.

    A sale is ``replaced`` by its first valid version in later ``deliveries`` (previously skipped as a
    duplicate), or ``removed`` if there is none. The stored sales are copied without a shuffle, and the
    old table stays in place until the new one is complete. The rollback is idempotent. Sales that were
    adopted or rewritten by a corrections merge are not associated with any delivery.
    """
    fact_with_run_date = fact.with_schema(DELIVERED_SALE_SCHEMA)
    stored_sales = fact_with_run_date.read()
    should_roll_back = col("run_date").eqNullSafe(run_date)
    rollback_ids = materialize(stored_sales.where(should_roll_back).select("sale_id"))
    if not rollback_ids.isEmpty():
        later_sales = filter_valid_rows(
            deliveries.where(col("run_date") > run_date), sale_rules()
        )
        first_versions = dedup_and_flag_ids(
            later_sales,
            "sale_id",
            earliest_delivery_first(),
            pack_ids(rollback_ids, "sale_id"),
            "was_blocked",
        )
        fact_with_run_date.replace(
            stored_sales.where(~should_roll_back).unionByName(
                first_versions.where("was_blocked").select(stored_sales.columns)
            )
        )

    replacement_candidates = fact_with_run_date.read().where(col("run_date") > run_date)
    outcome = when(isnull("run_date"), "removed").otherwise("replaced")
    return rollback_ids.join(replacement_candidates, "sale_id", "left").withColumn(
        "outcome", outcome
    )


def withdraw_delivery(
    spark: SparkSession, data_dir: str, run_date: date = date(2025, 1, 14)
) -> DataFrame:
    """Load all deliveries on top of the stored sales, roll one back, and return the outcome per affected sale."""
    fact = create_scratch_warehouse(spark, data_dir, "fact").in_parquet("fact")
    deliveries = datasets.read_raw_sales(spark, data_dir)
    load_deliveries(deliveries, fact)
    return roll_back_delivery(fact, run_date, deliveries)


ROLLED_BACK_SALES_SQL = f"""
WITH successors AS (
    SELECT * FROM sales_raw WHERE {sql.IS_VALID} AND run_date > DATE '2025-01-14'
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY run_date, {sql.SALE_VALUES}) = 1
)
SELECT *, CASE WHEN run_date IS NULL THEN 'removed' ELSE 'replaced' END AS outcome
FROM (SELECT sale_id FROM {sql.NEW_SALES} WHERE run_date = DATE '2025-01-14') LEFT JOIN successors USING (sale_id)
"""
