"""Helpers to read and process a stream's input directory (the inbox), and to replay tables through it."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from salesflow.sources.files import FileSystemClient
from salesflow.sources.parquet import create_scratch_dir, write_parquet


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    schema: StructType,
    max_bytes_per_batch: int | None = None,
    partitioned: bool = False,
) -> DataFrame:
    """Stream the Parquet files under a directory, ignoring names that start with ``_`` or ``.``.

    Subdirectories may have any name unless ``partitioned`` is set, in which case they must be named
    ``column=value`` and supply the partition columns.

    Without a size limit, a single micro-batch reads all available files, so a delivery that is
    atomically renamed into the directory is never split across batches.
    """
    reader = spark.readStream.schema(schema).option(
        "recursiveFileLookup", not partitioned
    )
    # By default the source skips files a week older than the newest, and renames preserve modification times.
    reader = reader.option("maxFileAge", "36500d")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(inbox_dir).select(schema.names)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Run a streaming query until it has processed all available data."""
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()


def get_batch_label(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch's idempotency key, which is stable across retries but changes with a new checkpoint."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}.{batch_id}"


def replay(df: DataFrame, chunk_key: Column, num_rounds: int = 2) -> Iterator[str]:
    """Backfill a stream from a table by moving whole chunks into a new inbox in ascending order.

    Yields the inbox path after each round of chunks so that the caller can run the stream.
    """
    scratch_dir = create_scratch_dir(df.sparkSession)
    staging_dir = f"{scratch_dir}/waiting"
    inbox_dir = f"{scratch_dir}/inbox"
    write_parquet(
        df.withColumn("piece", chunk_key), staging_dir, partition_by=["piece"]
    )
    fs = FileSystemClient(df.sparkSession, scratch_dir)
    fs.make_folder(inbox_dir)
    chunks = fs.names_in(staging_dir, "piece=")
    for round_index in range(num_rounds):
        for name in chunks[
            len(chunks)
            * round_index
            // num_rounds : len(chunks)
            * (round_index + 1)
            // num_rounds
        ]:
            fs.rename(f"{staging_dir}/{name}", f"{inbox_dir}/{name}")
        yield inbox_dir


def replay_deliveries(deliveries_df: DataFrame) -> Iterator[str]:
    """Replay whole deliveries, oldest first."""
    return replay(deliveries_df, col("run_date"))


def replay_in_chunks(df: DataFrame, num_chunks: int = 4) -> Iterator[str]:
    """Replay all rows in hash-partitioned chunks of roughly equal size, in no particular order."""
    return replay(df, pmod(xxhash64(*df.columns), lit(num_chunks)))
