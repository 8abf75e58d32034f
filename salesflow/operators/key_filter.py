"""A Bloom filter stored as a table, so it scales with the key count and no task has to hold all of it.

This is a blocked Bloom filter (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom
filters", 2007): each key sets a few bits in a single 64-bit word. Building takes one aggregation, and
probing takes one equi-join on the word index. At five keys per word, the filter uses 3.2 bytes per
key, including the index, and has a false positive rate of about 1%.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from salesflow.functions.bits import bit_mask

KEY_FILTER_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("word", "bits", "word_count")]
)

_KEYS_PER_WORD = 5
_BITS_PER_KEY = 6
_MIN_WORDS = 1024


def build_key_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on an integer key. ``word_count`` is constant and best stored as a partition column."""
    word_count = max(_MIN_WORDS, df.count() // _KEYS_PER_WORD)
    words = df.groupBy(_word_index(key, word_count).alias("word")).agg(
        bit_or(_bloom_bit_mask(key)).alias("bits")
    )
    return words.withColumn("word_count", lit(word_count).cast("long"))


def probe_key_filter(df: DataFrame, key: str, key_filter: DataFrame) -> DataFrame:
    """Flag each distinct non-null key with ``maybe_stored``. False positives can occur; false negatives cannot."""
    metadata = key_filter.select("word_count").first()
    word_count = metadata.word_count if metadata else _MIN_WORDS
    distinct_keys = df.select(key).where(isnotnull(key)).distinct()
    probes = distinct_keys.withColumns(
        {"word": _word_index(key, word_count), "mask": _bloom_bit_mask(key)}
    )
    all_bits_set = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
    return probes.join(key_filter, "word", "left").select(
        key, all_bits_set.alias("maybe_stored")
    )


def _hash(key: str, salt: str) -> Column:
    return xxhash64(lit(salt), col(key).cast("long"))


def _word_index(key: str, word_count: int) -> Column:
    return pmod(_hash(key, "word"), lit(word_count))


def _bloom_bit_mask(key: str) -> Column:
    """Return the key's bit mask, taking each bit position from a separate six-bit slice of one hash."""
    positions = (
        shiftright(_hash(key, "bits"), 6 * index).bitwiseAND(63)
        for index in range(_BITS_PER_KEY)
    )
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (bit_mask(position.cast("int")) for position in positions),
    )
