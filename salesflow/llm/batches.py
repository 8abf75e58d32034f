"""Helpers for running Python functions on executors over size-limited Arrow batches."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import salesflow
from salesflow.sources.files import FileSystemClient
from salesflow.sources.parquet import create_scratch_dir

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

# Small enough that the per-word arrays for a slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 20
# Chunk size and fan-in for the tree aggregation of partial sums.
_PIECE_BYTES = 128 << 10
_FAN_IN = 64
_PARTIAL_SUMS_SCHEMA = "branch long, piece int, total binary"

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it does not need to be installed on them."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(salesflow.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    # Use a unique name: Spark rejects duplicate file names, and the caller may also have shipped the library.
    path = f"{create_scratch_dir(spark)}/salesflow-{uuid4().hex}.zip"
    fs = FileSystemClient(spark, path)
    fs.write_bytes(path, archive.getvalue())
    spark.sparkContext.addPyFile(fs.qualified(path))
    _contexts_with_library.add(spark.sparkContext)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches until each fits in ``max_bytes`` or has a single row, preserving row order."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            mid = batch.num_rows // 2
            yield from slice_batches([batch.slice(0, mid), batch.slice(mid)], max_bytes)
        elif batch.num_rows:
            yield batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's sliced batches. It must yield column batches that match ``schema``."""
    distribute_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(slice_batches(batches, max_bytes)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values. It must yield zero or more rows that match ``schema``."""
    column_names = StructType.fromDDL(schema).names

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            input_rows = zip(*(column.to_pylist() for column in batch.columns))
            if results := [result for values in input_rows for result in func(*values)]:
                yield dict(zip(column_names, zip(*results), strict=True))

    return map_partitions(df, process_partition, schema)


def sum_arrays(
    df: DataFrame,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
    dtype: type = np.float64,
    max_bytes: int = SLICE_BYTES,
) -> np.ndarray:
    """Sum a fixed-shape array over all rows. ``accumulate`` adds each batch's contribution in place.

    Each task builds one partial sum. These are split into chunks and merged by tree aggregation, so neither
    a task nor the driver receives more than a few megabytes, or one full array, at a time.
    """
    array_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    n_chunks = array_bytes // _PIECE_BYTES + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            accumulate(batch, total)
        for chunk_id, chunk in enumerate(np.array_split(total.ravel(), n_chunks)):
            if chunk.any():
                yield {
                    "branch": [TaskContext.get().partitionId()],
                    "piece": [chunk_id],
                    "total": [chunk.tobytes()],
                }

    def merge_chunks(chunks: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(chunk_bytes.as_buffer(), dtype)
            for chunk_bytes in chunks["total"]
        )
        return (
            chunks.slice(0, 1)
            .drop_columns("total")
            .append_column("total", pa.array([total.tobytes()]))
        )

    sums = map_partitions(df, sum_partition, _PARTIAL_SUMS_SCHEMA, max_bytes)
    n_branches = df.rdd.getNumPartitions()
    while n_branches > 1 and n_branches * array_bytes > _FAN_IN * _PIECE_BYTES:
        grouped = sums.withColumn("branch", expr(f"branch div {_FAN_IN}")).groupBy(
            "branch", "piece"
        )
        sums = grouped.applyInArrow(merge_chunks, _PARTIAL_SUMS_SCHEMA)
        n_branches = -(-n_branches // _FAN_IN)

    result = np.zeros(shape, dtype)
    chunks = np.array_split(result.reshape(-1), n_chunks)
    for _, chunk_id, chunk_bytes in sums.collect():
        chunks[chunk_id] += np.frombuffer(chunk_bytes, dtype)
    return result
