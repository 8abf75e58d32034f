"""Import a delivery whose columns are all strings."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc

from salesflow import sql_fragments as sql
from salesflow.operators.conform import (
    conform_text,
    build_parse_failure_conditions,
    require_columns,
)
from salesflow.operators.dedup import dedup_by_key
from salesflow.operators.validate import null_rules, region_too_long, filter_valid_rows
from salesflow.plans.cleaning import quarantine_invalid
from salesflow.plans.loading import insert_unseen
from salesflow.plans.warehouse import create_scratch_warehouse
from salesflow.schemas import SALE_SCHEMA, SALE_KEY, SALE_VALUE_COLUMNS
from salesflow.sources import datasets
from salesflow.sources.tables import ParquetTable, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImportReport:
    read_rows: int
    quarantined_rows: int
    inserted_rows: int


def text_rules() -> dict[str, Column]:
    """Return the sale validation rules for unparsed string columns."""
    parse_rules = {
        f"bad_{name}": condition
        for name, condition in build_parse_failure_conditions(SALE_SCHEMA).items()
    }
    return null_rules() | parse_rules | {"region_too_long": region_too_long()}


def import_text(
    text_df: DataFrame, fact: Table, quarantine: ParquetTable, delivery_name: str
) -> ImportReport:
    """Quarantine invalid rows with their original text, then deduplicate the rest and insert the new sales.

    Keys are compared after casting, so ``007`` and ``+7`` are the same sale. Re-importing with the same
    ``delivery_name`` leaves both tables unchanged.
    """
    require_columns(text_df, SALE_SCHEMA)
    rules = text_rules()
    quarantined_count = quarantine_invalid(text_df, quarantine, delivery_name, rules)
    sales = conform_text(filter_valid_rows(text_df, rules), SALE_SCHEMA).select(
        SALE_SCHEMA.names
    )
    inserted_count = insert_unseen(
        dedup_by_key(sales, SALE_KEY, [asc(name) for name in SALE_VALUE_COLUMNS]), fact
    )
    report = ImportReport(text_df.count(), quarantined_count, inserted_count)
    log.info("%s: %s", delivery_name, report)
    return report


def conform_text_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the text delivery to the sale schema, listing the columns that failed to parse in each row."""
    return conform_text(datasets.read_text_delivery(spark, data_dir), SALE_SCHEMA)


def import_text_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the text delivery on top of the stored sales, and return the inserted sales."""
    warehouse = create_scratch_warehouse(spark, data_dir, "fact")
    fact = warehouse.in_parquet("fact")
    start_position = fact.position()
    import_text(
        datasets.read_text_delivery(spark, data_dir),
        fact,
        warehouse.text_quarantine,
        "sales_text",
    )
    return fact.read_since(start_position)


def _trim_sql(column: str) -> str:
    return f"trim(t.{column}, ' ' || chr(9) || chr(10) || chr(13))"


def _parse_number_sql(column: str, sql_type: str, pattern: str = "[+-]?[0-9]+") -> str:
    cast_expr = f"TRY_CAST({_trim_sql(column)} AS {sql_type})"
    return f"CASE WHEN regexp_full_match({_trim_sql(column)}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


_CONVERSIONS = {
    "sale_id": _parse_number_sql("sale_id", "BIGINT"),
    "customer_id": _parse_number_sql("customer_id", "BIGINT"),
    "product_id": _parse_number_sql("product_id", "BIGINT"),
    "quantity": _parse_number_sql("quantity", "INTEGER"),
    "sale_date": sql.parse_date_strict(_trim_sql("sale_date")),
    "sale_amount": _parse_number_sql(
        "sale_amount", "DOUBLE", "[+-]?[0-9]+([.][0-9]+)?"
    ),
}
_CONVERTED_COLUMNS_SQL = ", ".join(
    f"{expr} AS {name}" for name, expr in _CONVERSIONS.items()
)
_CONVERSION_FAILURES_SQL = ", ".join(
    f"CASE WHEN t.{name} IS NOT NULL AND {expr} IS NULL THEN '{name}' END"
    for name, expr in _CONVERSIONS.items()
)

CONFORMED_TEXT_SQL = f"""
SELECT {_CONVERTED_COLUMNS_SQL}, region, concat_ws(',', {_CONVERSION_FAILURES_SQL}) AS bad_columns FROM sales_text t
"""

IMPORTED_SALES_SQL = f"""
SELECT {sql.SALE_COLUMNS} FROM ({CONFORMED_TEXT_SQL}) ANTI JOIN sales_stored USING (sale_id)
WHERE {sql.IS_VALID}
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY {sql.SALE_VALUES}) = 1
"""
