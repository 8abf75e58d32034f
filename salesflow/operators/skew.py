"""Hot key detection, splits and salted joins for skewed data."""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from salesflow.session import get_broadcast_row_limit, hot_key_rows
from salesflow.sources.buckets import materialize_bucketed
from salesflow.sources.parquet import materialize

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 50
# The hot key list is broadcast, at 16 bytes per key. A key cut off by this limit has less than
# 1/250,000 of the rows, and takes the non-hot path with the same result.
_MAX_HOT_KEYS = 250_000
_MAX_SALT_BUCKETS = 65_536
_MAX_BROADCAST_BYTES = 32 << 20


def get_sample_fraction(spark: SparkSession) -> float:
    """Return the fraction of rows to sample for hot key detection."""
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_rows(spark))


class HotKeys:
    """Keys with too many rows for a single task, detected by sampling.

    The sample affects only how the work is partitioned, never the results. Callers that have already
    sampled at the ``get_sample_fraction`` rate can pass that ``sample`` to avoid an extra scan.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], sample: DataFrame | None = None
    ):
        self._rows = df
        self._keys = list(keys)
        threshold = hot_key_rows(df.sparkSession)
        fraction = get_sample_fraction(df.sparkSession)
        key_hash = self._key_hash().alias("_key_hash")
        sampled = (
            df.select(key_hash).sample(fraction, seed=0)
            if sample is None
            else sample.select(key_hash)
        )
        num_salt_buckets = least(
            ceil(count("*") / fraction / threshold), lit(_MAX_SALT_BUCKETS)
        )
        hot_keys = (
            sampled.groupBy("_key_hash")
            .agg(num_salt_buckets.alias("_pieces"))
            .where(col("_pieces") > 1)
        )
        self._found = hot_keys.orderBy(desc("_pieces")).limit(_MAX_HOT_KEYS).toArrow()

        self._dealt, self._join_keys = df, self._keys
        if self:
            # Salting by input partition also spreads identical rows, and is deterministic across task retries.
            salted = self._with_pieces(df).withColumn(
                "_salt", spark_partition_id() % col("_pieces")
            )
            self._dealt, self._join_keys = salted.drop("_pieces"), [
                *self._keys,
                "_salt",
            ]

    def place(self) -> Self:
        """Materialize the table bucketed by key and salt, so later ``join`` calls do not reshuffle it."""
        self._dealt = materialize_bucketed(self._dealt, self._join_keys)
        return self

    def __len__(self) -> int:
        return self._found.num_rows

    def split(self) -> tuple[DataFrame, DataFrame | None]:
        """Split the rows into ``(non_hot_df, hot_df)``. ``hot_df`` is None if there are no hot keys."""
        if not self:
            return self._rows, None
        annotated = self._with_pieces(self._rows)
        is_hot = col("_pieces") > 1
        return annotated.where(~is_hot).drop("_pieces"), annotated.where(is_hot).drop(
            "_pieces"
        )

    def join(self, other: DataFrame, how: str) -> DataFrame:
        """Join with a table that has few rows per key. ``how`` must be inner, left, semi or anti.

        Hot key rows are spread across salt buckets, and matching rows in ``other`` are replicated per bucket.
        """
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a salted join cannot be {how!r}")
        if self:
            salt_values = explode(sequence(lit(0), col("_pieces") - 1))
            other = (
                self._with_pieces(other)
                .withColumn("_salt", salt_values)
                .drop("_pieces")
            )
        return self._dealt.join(other, self._join_keys, how).drop("_salt")

    def _key_hash(self) -> Column:
        # Equal numbers of different widths hash differently, so cast both sides to this table's key types.
        return xxhash64(
            *(col(key).try_cast(self._rows.schema[key].dataType) for key in self._keys)
        )

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        hot_keys = broadcast(df.sparkSession.createDataFrame(self._found))
        joined = df.withColumn("_key_hash", self._key_hash()).join(
            hot_keys, "_key_hash", "left"
        )
        return joined.withColumn("_pieces", coalesce("_pieces", lit(1))).drop(
            "_key_hash"
        )


def salted_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame with a table of any size that has few rows per key."""
    return HotKeys(df, keys).join(other, how)


class MaterializedLookup:
    """A reusable lookup table that is expected to be small, such as one row per run.

    It is materialized once to shared storage and its size is measured there. Joins broadcast it if it
    is within the row and byte limits, and otherwise fall back to a salted shuffle join.
    """

    def __init__(self, df: DataFrame):
        self.rows = materialize(df)

    @cached_property
    def is_small(self) -> bool:
        row_limit = get_broadcast_row_limit(self.rows.sparkSession)
        row_string = struct("*").cast("string")
        row_sizes = self.rows.select(
            (octet_length(row_string) + 8 * len(self.rows.columns)).alias("bytes")
        )
        n_rows, n_bytes = (
            row_sizes.limit(row_limit + 1)
            .agg(count("*"), zeroifnull(F.sum("bytes")))
            .first()
        )
        return n_rows <= row_limit and n_bytes <= _MAX_BROADCAST_BYTES

    def join_to(
        self, large_df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``large_df``, as the left side, with this lookup table."""
        if self.is_small:
            return large_df.join(broadcast(self.rows), list(keys), how)
        return salted_join(large_df, self.rows, keys, how)
