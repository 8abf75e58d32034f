"""Sale version history (SCD Type 2), with validity intervals based on delivery dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    isnull,
    lag,
    lead,
    row_number,
    struct,
)
from pyspark.sql.types import DateType, IntegerType

from salesflow import sql_fragments as sql
from salesflow.operators.dedup import dedup_by_key, earliest_delivery_first
from salesflow.operators.validate import sale_rules, filter_valid_rows
from salesflow.schemas import (
    DELIVERED_SALE_SCHEMA,
    SALE_SCHEMA,
    SALE_KEY,
    SALE_VALUE_COLUMNS,
    with_fields,
)
from salesflow.sources import datasets
from salesflow.sources.parquet import parquet_scan, create_scratch_dir
from salesflow.sources.tables import parquet_overwrite

SALE_VERSION_SCHEMA = with_fields(
    SALE_SCHEMA,
    version_number=IntegerType(),
    valid_from=DateType(),
    valid_to=DateType(),
)


def build_sale_versions(stored_sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build the version history from the stored sales, adding a version whenever a delivery changes a sale.

    A version is valid from its delivery date (unbounded for stored sales) until ``valid_to``, exclusive.
    Each delivery is first deduplicated to one valid row per sale, so the rows per sale are bounded by
    the number of deliveries, however many duplicates were sent.
    """
    valid_sales = filter_valid_rows(deliveries, sale_rules()).select(
        DELIVERED_SALE_SCHEMA.names
    )
    deduped_sales = dedup_by_key(
        valid_sales, [*SALE_KEY, "run_date"], earliest_delivery_first()
    )
    candidate_versions = deduped_sales.unionByName(
        stored_sales.select(SALE_SCHEMA.names), allowMissingColumns=True
    )

    version_window = Window.partitionBy(*SALE_KEY).orderBy(asc_nulls_first("run_date"))
    values = struct(*SALE_VALUE_COLUMNS)
    changes = candidate_versions.withColumn(
        "is_change", ~values.eqNullSafe(lag(values).over(version_window))
    ).where("is_change")
    return changes.select(
        *SALE_SCHEMA.names,
        row_number().over(version_window).alias("version_number"),
        col("run_date").alias("valid_from"),
        lead("run_date").over(version_window).alias("valid_to"),
    )


def get_sales_as_of(versions: DataFrame, as_of_date: date) -> DataFrame:
    """Return the version of each sale in effect on ``as_of_date``, including that day's deliveries."""
    has_started = isnull("valid_from") | (col("valid_from") <= as_of_date)
    return versions.where(
        has_started & (isnull("valid_to") | (col("valid_to") > as_of_date))
    ).select(SALE_SCHEMA.names)


def sale_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of the stored and delivered sales to a table, and return its rows."""
    versions = build_sale_versions(
        datasets.read_stored_sales(spark, data_dir),
        datasets.read_raw_sales(spark, data_dir),
    )
    return parquet_scan(
        spark,
        parquet_overwrite(versions, f"{create_scratch_dir(spark)}/sale_versions"),
        SALE_VERSION_SCHEMA,
    )


SALE_VERSIONS_SQL = f"""
WITH states AS (
    SELECT {sql.SALE_COLUMNS}, CAST(NULL AS DATE) AS valid_from FROM sales_stored
    UNION ALL
    SELECT {sql.SALE_COLUMNS}, run_date FROM sales_raw WHERE {sql.IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY sale_id, run_date ORDER BY {sql.SALE_VALUES}) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY ({sql.SALE_VALUES}) IS DISTINCT FROM
        lag(({sql.SALE_VALUES})) OVER (PARTITION BY sale_id ORDER BY valid_from NULLS FIRST)
)
SELECT {sql.SALE_COLUMNS}, CAST(row_number() OVER in_time AS INTEGER) AS version_number,
       valid_from, lead(valid_from) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY sale_id ORDER BY valid_from NULLS FIRST)
"""
