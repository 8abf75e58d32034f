"""Streaming ingestion of sales deliveries."""

from pyspark.sql import DataFrame, SparkSession

from salesflow import sql_fragments as sql
from salesflow.plans.cleaning import quarantine_invalid, screen_batch
from salesflow.plans.loading import load_deliveries
from salesflow.plans.warehouse import Warehouse, create_scratch_warehouse
from salesflow.schemas import DELIVERED_SALE_SCHEMA
from salesflow.sources import datasets
from salesflow.streaming.inbox import (
    get_batch_label,
    run_available_now,
    read_inbox,
    replay_deliveries,
)


def incremental_ingest(
    spark: SparkSession, inbox_dir: str, warehouse: Warehouse, checkpoint_dir: str
) -> None:
    """Ingest the available deliveries, quarantining invalid rows and appending new sales to the fact table.

    Sales are deduplicated against the fact table itself, so the stream is stateless and retrying a
    micro-batch after an interruption is idempotent.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_batch = screen_batch(batch_df)
        quarantine_invalid(
            validated_batch, warehouse.quarantine, get_batch_label(batch_df, batch_id)
        )
        load_deliveries(batch_df, warehouse.fact, validated_batch)

    warehouse.fact.create()
    run_available_now(
        read_inbox(spark, inbox_dir, DELIVERED_SALE_SCHEMA).writeStream.foreachBatch(
            load_batch
        ),
        checkpoint_dir,
    )


def stream_ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries into a fact table seeded with the stored sales, restarting once, and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir, "fact")
    for inbox_dir in replay_deliveries(datasets.read_raw_sales(spark, data_dir)):
        incremental_ingest(spark, inbox_dir, warehouse, f"{warehouse.root}/checkpoint")
    return warehouse.fact.read()


INGESTED_FACT_SQL = f"SELECT * FROM {sql.LOADED_FACT}"
