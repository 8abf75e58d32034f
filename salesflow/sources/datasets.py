"""Readers for a data directory: six Parquet datasets with the input feeds and initial table contents.

Throughout the library, functions that take ``(spark, data_dir)`` treat this directory as read-only.
"""

from pyspark.sql import DataFrame, SparkSession

from salesflow.schemas import (
    DELIVERED_SALE_SCHEMA,
    HANDOVER_SALE_SCHEMA,
    SALE_SCHEMA,
    SUMMARY_SCHEMA,
)
from salesflow.sources.parquet import parquet_scan

# Maps each warehouse table to the dataset that seeds it.
SEED_DATASETS = {
    "fact": "sales_stored",
    "history": "summary_history",
    "serving": "summary_serving",
}


def get_dataset_path(data_dir: str, dataset: str) -> str:
    return f"{data_dir}/{dataset}.parquet"


def read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales, each tagged with the ``run_date`` of the run that ingests it."""
    return parquet_scan(
        spark, get_dataset_path(data_dir, "sales_raw"), DELIVERED_SALE_SCHEMA
    )


def read_stored_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table as it is before the raw sales are loaded, one row per ``sale_id``."""
    return parquet_scan(spark, get_dataset_path(data_dir, "sales_stored"), SALE_SCHEMA)


def handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batches that an upstream system cleaned for the load step. Dates are strings."""
    return parquet_scan(
        spark, get_dataset_path(data_dir, "sales_handover"), HANDOVER_SALE_SCHEMA
    )


def read_text_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an untyped delivery, inferring the schema so that missing columns can be detected."""
    return parquet_scan(spark, get_dataset_path(data_dir, "sales_text"))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the all-time summaries by region and product, one snapshot per past run."""
    return parquet_scan(
        spark, get_dataset_path(data_dir, "summary_history"), SUMMARY_SCHEMA
    )


def serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the initial serving table, as populated by earlier copies from the history table."""
    return parquet_scan(
        spark, get_dataset_path(data_dir, "summary_serving"), SUMMARY_SCHEMA
    )
