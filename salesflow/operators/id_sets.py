"""Integer ID sets stored as bitmaps, with 64 IDs per row.

Sale IDs are sequential, so adjacent IDs tend to be in the same file. Each task packs its IDs into
64-bit words before the shuffle, so shuffling a fact table's keys costs a few bits per key instead
of a full row. The encoding is lossless for any IDs, but saves no space when they are sparse.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    getbit,
    isnotnull,
    lit,
    shiftright,
)
from pyspark.sql.types import LongType, StructField, StructType

from salesflow.functions.bits import bit_mask
from salesflow.operators.dedup import dedup_by_key
from salesflow.operators.skew import HotKeys, salted_join
from salesflow.sources.parquet import materialize

IDS_PER_WORD = 64
PACKED_IDS_SCHEMA = StructType(
    [StructField("_word", LongType()), StructField("_bits", LongType())]
)


def pack_ids(df: DataFrame, key: str) -> DataFrame:
    """Pack non-null IDs into ``_word`` and ``_bits`` rows, where bit b represents ID ``64 * _word + b``."""
    grouped = df.where(isnotnull(key)).groupBy(_word_index(key).alias("_word"))
    return grouped.agg(bit_or(bit_mask(_bit_position(key))).alias("_bits"))


def merge_ids(bitmaps: DataFrame) -> DataFrame:
    """Return the set union of multiple ID bitmaps stored in one DataFrame."""
    return bitmaps.groupBy("_word").agg(bit_or("_bits").alias("_bits"))


def count_ids_by_word(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Compute the distinct ``id_count`` and any extra aggregates per word. Null counts as one ID."""
    id_count = coalesce(bit_count(bit_or(bit_mask(_bit_position(key)))), lit(1))
    return df.groupBy(_word_index(key).alias("_word")).agg(
        id_count.alias("id_count"), *extra_aggs
    )


def exclude_ids(
    df: DataFrame, other: DataFrame, key: str, salted: bool = False
) -> DataFrame:
    """Return rows whose integer ``key`` is null or not in ``other``, which may contain duplicates."""
    return exclude_packed_ids(df, pack_ids(other, key), key, salted)


def exclude_packed_ids(
    df: DataFrame, bitmap: DataFrame, key: str, salted: bool = False
) -> DataFrame:
    """Return rows whose integer ``key`` is null or not in ``bitmap``."""
    indexed = df.withColumn("_word", _word_index(key))
    joined = (
        salted_join(indexed, bitmap, ["_word"], "left")
        if salted
        else indexed.join(bitmap, "_word", "left")
    )
    return joined.where(~_is_bit_set(key)).select(df.columns)


def dedup_and_flag_ids(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    bitmap: DataFrame,
    flag: str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Keep the first row per ``key`` and add a ``flag`` column indicating whether its ID is in ``bitmap``.

    The deduplication and the join share one shuffle by word. Only hot keys, such as placeholder IDs,
    are deduplicated beforehand in a separate shuffle. ``HotKeys`` detects them, using ``sample`` if
    provided.
    """
    non_hot_df, hot_df = HotKeys(df, [key], sample).split()
    reduced = (
        non_hot_df
        if hot_df is None
        else non_hot_df.unionByName(dedup_by_key(hot_df, [key], order_by))
    )
    deduped = dedup_by_key(
        reduced.withColumn("_word", _word_index(key)).repartition("_word"),
        ["_word", key],
        order_by,
    )
    return deduped.join(bitmap, "_word", "left").select(
        *df.columns, _is_bit_set(key).alias(flag)
    )


def split_by_ids(
    df: DataFrame, other: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split a large table into matched and unmatched rows by whether its unique ``key`` is in ``other``.

    The ID bitmap is materialized first, so Spark plans the join with its actual size. If it fits the
    broadcast threshold, the table is split without a shuffle. Otherwise the table is shuffled by word.
    """
    joined = df.withColumn("_word", _word_index(key)).join(
        materialize(pack_ids(other, key)), "_word", "left"
    )
    is_matched = _is_bit_set(key)
    return joined.where(is_matched).select(df.columns), joined.where(
        ~is_matched
    ).select(df.columns)


def _is_bit_set(key: str) -> Column:
    return getbit("_bits", _bit_position(key)).eqNullSafe(1)


def _word_index(key: str) -> Column:
    return shiftright(col(key).cast("long"), 6)


def _bit_position(key: str) -> Column:
    return col(key).bitwiseAND(IDS_PER_WORD - 1).cast("int")
