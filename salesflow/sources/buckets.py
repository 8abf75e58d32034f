"""Parquet directories bucketed and sorted by a join key, so that joins on that key do not shuffle them.

Spark reads bucketing metadata only from its catalog. Each directory is registered as an external table
just long enough to plan the read or write; dropping an external table leaves its files in place.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesflow.sources.files import FileSystemClient
from salesflow.sources.parquet import create_scratch_dir


def write_buckets(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write a DataFrame to a new directory, with one sorted file per bucket."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temporary_table(spark) as table:
        writer.saveAsTable(
            table, format="parquet", path=FileSystemClient(spark, path).qualified(path)
        )


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a directory written by ``write_buckets``. The keys and bucket count must match the write."""
    columns = ", ".join(f"`{key}`" for key in keys)
    location = (
        FileSystemClient(spark, path)
        .qualified(path)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    with _temporary_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table)


def materialize_bucketed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bucket a DataFrame into shared storage, so that it is shuffled only once for all later joins on ``keys``."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_buckets(df, path, keys, num_buckets)
    return read_buckets(spark, path, df.schema, keys, num_buckets)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table = f"salesflow_{uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
