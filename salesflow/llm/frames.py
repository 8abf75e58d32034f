"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from salesflow.operators.skew import MaterializedLookup
from salesflow.sources.parquet import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_text_columns(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns are pruned and cannot collide with intermediate ones."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def row_key() -> Column:
    """Build a key for joining results back to documents, even if an id is null or shared by different texts."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    ).alias("key")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in a ``document`` struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("document"))


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join the documents against ``keys`` on ``key``, preserving all columns."""
    return (
        MaterializedLookup(keys.select("key").distinct())
        .join_to(with_row_key(docs), ["key"], "anti")
        .select("document.*")
    )


def join_sampled_labels(
    docs: DataFrame, labels: DataFrame, label_column: str, max_labels: int
) -> DataFrame:
    """Inner-join the documents with a broadcast random sample of at most ``max_labels`` labels."""
    sampled_labels = (
        labels.select("doc_id", label_column)
        .dropna()
        .orderBy(xxhash64("doc_id"), label_column)
        .limit(max_labels)
    )
    return docs.join(broadcast(sampled_labels), "doc_id")


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files.

    Materializing truncates the lineage, so those files would only waste executor disk space. It also
    lets Spark split skewed partitions in a later join, which it cannot do directly on an aggregation.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a uniform value in [0, 1), so that task retries produce the same result."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)
