"""Streaming validation that routes incoming sales to accepted and quarantined outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import StringType

from salesflow import sql_fragments as sql
from salesflow.operators.validate import sale_rules, validate_rows
from salesflow.schemas import (
    DELIVERED_SALE_SCHEMA,
    QUARANTINED_SALE_SCHEMA,
    with_fields,
)
from salesflow.sources import datasets
from salesflow.sources.parquet import parquet_scan, create_scratch_dir
from salesflow.streaming.inbox import run_available_now, read_inbox, replay_in_chunks

ROUTED_SALE_SCHEMA = with_fields(QUARANTINED_SALE_SCHEMA, outcome=StringType())


def route_sales(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_bytes_per_batch: int | None = None,
) -> None:
    """Route incoming rows to ``outcome=accepted`` or, with their violations, ``outcome=quarantined``.

    Both partitions belong to one file sink at ``output_dir``, so each micro-batch commits atomically, exactly once.
    """
    validated_df = validate_rows(
        read_inbox(spark, inbox_dir, DELIVERED_SALE_SCHEMA, max_bytes_per_batch),
        sale_rules(),
    )
    routed_df = validated_df.withColumn(
        "outcome", when(col("violations") == "", "accepted").otherwise("quarantined")
    )
    run_available_now(
        routed_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", output_dir),
        checkpoint_dir,
    )


def read_routed_sales(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read both partitions through the sink's metadata log, which excludes uncommitted micro-batches."""
    return parquet_scan(spark, output_dir, ROUTED_SALE_SCHEMA)


def compute_quality_counts(routed_df: DataFrame) -> DataFrame:
    """Count the accepted and quarantined rows per delivery, with a breakdown by violation type."""
    violations = col("violations")
    return routed_df.groupBy("run_date").agg(
        count_if(col("outcome") == "accepted").alias("accepted_rows"),
        count_if(col("outcome") == "quarantined").alias("quarantined_rows"),
        count_if(violations.contains("null_")).alias("null_rows"),
        count_if(violations.contains("region_too_long")).alias("long_region_rows"),
        count_if(violations.contains("amount_not_finite")).alias("non_finite_rows"),
    )


def stream_quarantine_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all delivered rows through validation, restarting once, and return the data quality counts."""
    scratch_dir = create_scratch_dir(spark)
    for inbox_dir in replay_in_chunks(datasets.read_raw_sales(spark, data_dir)):
        route_sales(
            spark, inbox_dir, f"{scratch_dir}/routed", f"{scratch_dir}/checkpoint"
        )
    return compute_quality_counts(read_routed_sales(spark, f"{scratch_dir}/routed"))


QUALITY_COUNTS_SQL = f"""
SELECT run_date, count(*) FILTER ({sql.IS_VALID}) AS accepted_rows,
       count(*) - accepted_rows AS quarantined_rows,
       count(*) FILTER ({sql.any_null(sql.SALE_COLUMNS)}) AS null_rows,
       count(*) FILTER (length(region) > 20) AS long_region_rows,
       count(*) FILTER (NOT isfinite(sale_amount)) AS non_finite_rows
FROM sales_raw GROUP BY run_date
"""
