"""Streaming publication of history rows to the serving table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, lit

from salesflow import sql_fragments as sql
from salesflow.operators.serving import (
    cut_to_seconds,
    in_region_order,
    servable_rows,
    unservable_rows,
)
from salesflow.operators.stamps import snapshots_among
from salesflow.plans.warehouse import Warehouse, create_scratch_warehouse
from salesflow.schemas import SUMMARY_SCHEMA
from salesflow.sources import datasets
from salesflow.streaming.inbox import (
    get_batch_label,
    run_available_now,
    read_inbox,
    replay_in_chunks,
)


def find_unserved_rows(history_df: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Return the distinct servable history rows that are not already in the serving table.

    Only serving snapshots with a matching timestamp are shuffled. A single aggregation performs both
    the deduplication and the set difference.
    """
    existing_df = snapshots_among(
        serving_df, cut_to_seconds(history_df.select("aggregation_date")).distinct()
    )
    candidates_df = servable_rows(history_df).withColumn("is_new", lit(True))
    combined_df = candidates_df.unionByName(
        existing_df.withColumn("is_new", lit(False))
    )
    return (
        combined_df.groupBy(SUMMARY_SCHEMA.names)
        .agg(bool_and("is_new").alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def stream_history_to_serving(
    spark: SparkSession,
    inbox_dir: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    max_bytes_per_batch: int | None = None,
) -> None:
    """Append each incoming history row to the serving table once, quarantining rows that contain nulls.

    Rows are deduplicated on all columns, so a snapshot can be split across files in any way and
    micro-batch retries are idempotent. ``inbox_dir`` can be the ``location`` of a history table.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.set_aside.append(
            unservable_rows(batch_df), get_batch_label(batch_df, batch_id)
        )
        warehouse.serving.append(
            in_region_order(find_unserved_rows(batch_df, warehouse.serving.read()))
        )

    warehouse.serving.create()
    stream_df = read_inbox(
        spark, inbox_dir, SUMMARY_SCHEMA, max_bytes_per_batch, partitioned=True
    )
    run_available_now(stream_df.writeStream.foreachBatch(publish_batch), checkpoint_dir)


def stream_publish_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history in chunks, restarting once, and return the rows appended to the serving table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "serving")
    serving_table = warehouse.in_parquet("serving")
    start_position = serving_table.position()
    for inbox_dir in replay_in_chunks(datasets.history(spark, data_dir)):
        stream_history_to_serving(
            spark, inbox_dir, warehouse, f"{warehouse.root}/checkpoint"
        )
    return serving_table.read_since(start_position)


UNSERVED_ROWS_SQL = (
    f"SELECT * FROM {sql.SERVABLE_HISTORY} EXCEPT SELECT * FROM summary_serving"
)
