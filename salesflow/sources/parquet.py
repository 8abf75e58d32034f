"""Parquet read and write helpers, and scratch storage for intermediate results."""

import tempfile
from collections.abc import Sequence
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from salesflow.errors import SalesflowError
from salesflow.operators.conform import require_columns
from salesflow.schemas import DELIVERED_SALE_SCHEMA, SALE_SCHEMA
from salesflow.session import runs_on_one_machine, shared_folder
from salesflow.sources.files import FileSystemClient

# About 250 MB of sales data. Only takes effect when a single task writes more than this.
MAX_FILE_ROWS = 20_000_000


def parquet_scan(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet dataset with the given schema, or infer the schema if none is given."""
    if schema is None:
        return spark.read.parquet(path)
    # Spark puts partition columns last, and includes them even if the schema omits them.
    return spark.read.schema(schema).parquet(path).to(schema.toNullable())


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered sales with the declared schema; ``run_date`` is null if the files lack it.

    A delivery missing any other column is rejected, since Spark would silently fill it with nulls.
    """
    require_columns(parquet_scan(spark, path), SALE_SCHEMA)
    return parquet_scan(spark, path, DELIVERED_SALE_SCHEMA)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), read_back: bool = False
) -> int:
    """Write a DataFrame to a new directory and return the row count.

    Rows are counted during the write. With ``read_back``, a separate job counts them from the file footers instead.
    """
    observation = Observation()
    output_df = df if read_back else df.observe(observation, count("*").alias("rows"))
    output_df.write.option("maxRecordsPerFile", MAX_FILE_ROWS).partitionBy(
        *partition_by
    ).parquet(path)
    if read_back:
        return df.sparkSession.read.schema(df.schema).parquet(path).count()
    return observation.get["rows"]


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that all executors can access and that is deleted on application exit.

    It is created under ``spark.checkpoint.dir``, which must be set unless the session is local.
    """
    shared_dir = shared_folder(spark)
    if not shared_dir:
        if not runs_on_one_machine(spark):
            raise SalesflowError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = Path(tempfile.gettempdir()).as_uri()
    return FileSystemClient(spark, shared_dir).make_temporary_folder(
        shared_dir, f"salesflow-{uuid4().hex}"
    )


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed once and survives executor loss."""
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return parquet_scan(df.sparkSession, path, df.schema)
