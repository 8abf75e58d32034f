"""Last-write-wins upsert of sale deliveries, applying corrections that the insert-only load ignores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when
from pyspark.sql.types import StringType

from salesflow import sql_fragments as sql
from salesflow.operators.dedup import dedup_by_key, latest_delivery_first
from salesflow.operators.validate import sale_rules, filter_valid_rows
from salesflow.plans.cleaning import quarantine_invalid
from salesflow.plans.warehouse import create_scratch_warehouse
from salesflow.schemas import SALE_SCHEMA, SALE_KEY, SALE_VALUE_COLUMNS, with_fields
from salesflow.sources import datasets
from salesflow.sources.tables import ParquetTable

MERGED_SALE_SCHEMA = with_fields(SALE_SCHEMA, merge_action=StringType())


def upsert_latest_sales(stored_sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the latest valid version of every sale, with ``merge_action`` set to inserted, updated or unchanged.

    The stored sales are read and shuffled once, and the join reuses the deduplication shuffle.
    """
    latest_sales = dedup_by_key(
        filter_valid_rows(deliveries, sale_rules()), SALE_KEY, latest_delivery_first()
    )
    values = struct(*SALE_VALUE_COLUMNS)
    old = col("old")
    new = col("new")
    incoming = latest_sales.select("sale_id", values.alias("new"))
    joined = stored_sales.select("sale_id", values.alias("old")).join(
        incoming, "sale_id", "full"
    )
    action = (
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    merged = joined.select(
        "sale_id", coalesce(new, old).alias("sale"), action.alias("merge_action")
    )
    return merged.select("sale_id", "sale.*", "merge_action")


def apply_corrections(
    deliveries: DataFrame,
    fact_table: ParquetTable,
    quarantine_table: ParquetTable,
    delivery_id: str,
) -> DataFrame:
    """Quarantine invalid rows, overwrite the fact table with the merged sales, and return its new contents.

    The existing table stays in place until the merged one is fully written. The new files include
    ``merge_action`` as an audit column, which is not visible to readers using the declared sale schema.
    """
    quarantine_invalid(deliveries, quarantine_table, delivery_id)
    audited_table = fact_table.create().with_schema(MERGED_SALE_SCHEMA)
    audited_table.replace(upsert_latest_sales(fact_table.read(), deliveries))
    return audited_table.read()


def upsert_sale_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into the stored sales and return the merged table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "fact")
    deliveries = datasets.read_raw_sales(spark, data_dir)
    return apply_corrections(
        deliveries, warehouse.in_parquet("fact"), warehouse.quarantine, "sales_raw"
    )


MERGED_SALES_SQL = f"""
WITH latest AS (
    SELECT {sql.SALE_COLUMNS} FROM sales_raw WHERE {sql.IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY run_date DESC, {sql.SALE_VALUES}) = 1
), changed AS (
    SELECT * FROM latest EXCEPT SELECT {sql.SALE_COLUMNS} FROM sales_stored
)
SELECT *, CASE WHEN sale_id IN (SELECT sale_id FROM sales_stored) THEN 'updated' ELSE 'inserted' END
          AS merge_action
FROM changed
UNION ALL
SELECT {sql.SALE_COLUMNS}, 'unchanged' FROM sales_stored ANTI JOIN changed USING (sale_id)
"""
