"""Build each document's set of word shingles, ordered by ascending document frequency.

Documents are hash-partitioned into blocks and shingles into buckets, with the number of each scaled
to the corpus to keep them small. Each block sends partial document counts to each bucket, and the
bucket returns global counts for the shingles that occur in multiple documents. A shingle is therefore
shuffled once per block, however many documents contain it, and without a document id.

Shingles are counted by a short key: their bucket plus 32 more bits. A key collision inflates the
counts of both shingles, which changes the order but does not affect correctness: every document
uses the same order, and a count of one guarantees that no other document contains the shingle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, lit, pmod, shiftright, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from salesflow.llm.batches import (
    Columns,
    map_partitions,
    distribute_library,
    slice_batches,
)
from salesflow.llm.frames import stage, count_text_bytes, select_text_columns
from salesflow.llm.words import (
    Hashes,
    counts_to_offsets,
    build_shingle_sets,
    hash_whitespace_tokens,
)

# About a million shingles.
BLOCK_BYTES = 8 << 20
# Shuffle overhead grows with the task count, so above this limit a task processes several blocks or buckets in sequence.
MAX_TASKS = 1 << 16
# An ordered shingle is packed into a long: five bits for the log2 of its count, then this many bits of its hash.
_HASH_BITS = 58
_MAX_FREQUENCY_LEVEL = 31

_COUNTS_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "bucket": pa.int32(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_ORDERED_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "shared": pa.list_(pa.int64()),
        "fingerprint": pa.binary(),
    }
)


def build_frequency_ordered_sets(
    docs: DataFrame, width: int, min_shared_percent: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per document: ``doc_id``, its shingle set's ``size``, ``shared`` and ``fingerprint``.

    Shingles unique to a document sort first and can never match, so ``shared`` lists only the rest,
    in ascending order. It is empty if they make up less than ``min_shared_percent`` of the set.
    ``fingerprint`` is equal for equal sets, and null if the set is known to have no duplicate.
    """
    spark = docs.sparkSession
    distribute_library(spark)
    texts = select_text_columns(docs)
    n_blocks = max(
        -(-count_text_bytes(texts) // block_bytes),
        spark.sparkContext.defaultParallelism,
    )
    counter = _ShingleCounter(
        width, bucket_bits=n_blocks.bit_length(), min_shared_percent=min_shared_percent
    )

    block = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int")
    blocks = _dealt(texts.withColumn("block", block), "block", n_blocks)
    partial_counts = blocks.applyInArrow(
        lambda rows: counter.tally(rows), from_arrow_schema(_COUNTS_SCHEMA)
    )
    buckets = _dealt(partial_counts, "bucket", 1 << counter.bucket_bits)
    global_counts = buckets.applyInArrow(
        _count_shared_keys, from_arrow_schema(_COUNTS_SCHEMA)
    ).withColumnRenamed("block", "asker")
    cogrouped = blocks.cogroup(_dealt(global_counts, "asker", n_blocks))
    return stage(
        cogrouped.applyInArrow(
            lambda rows, counts: counter.order(rows, counts),
            from_arrow_schema(_ORDERED_SET_SCHEMA),
        )
    )


def compute_set_sizes(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc_id`` and the ``size`` of its shingle set. Requires no shuffle."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "size": build_shingle_sets(
                    hash_whitespace_tokens(batch["text"]), width
                ).counts,
            }

    return map_partitions(
        select_text_columns(docs), count_shingles, "doc_id long, size long"
    )


def first_with_similar_frequency(shingles: Column, shingle: Column) -> Column:
    """Return the first of the ordered ``shingles`` with the same log2 frequency level as ``shingle``."""
    frequency_level = shiftright(shingle, _HASH_BITS)
    return array_min(
        F.filter(
            shingles,
            lambda candidate: shiftright(candidate, _HASH_BITS) == frequency_level,
        )
    )


def _dealt(df: DataFrame, group_id_col: str, n_groups: int) -> GroupedData:
    """Repartition and group by ``group_id_col``, distributing the groups evenly across partitions."""
    return df.repartitionById(min(n_groups, MAX_TASKS), group_id_col).groupBy(
        group_id_col
    )


@dataclass(frozen=True)
class _ShingleCounter:
    """Per-block operations that compute partial shingle counts and order the sets by the global counts."""

    width: int
    bucket_bits: int
    min_shared_percent: int

    def tally(self, block: pa.Table) -> pa.Table:
        """Return one row per bucket with the block's keys and their document counts within the block."""
        all_keys = np.concatenate(
            [self._keys(sets.values) for _, sets in self._sets(block)]
        )
        keys, counts = np.unique(all_keys, return_counts=True)
        buckets, starts = np.unique(keys >> 32, return_index=True)
        return _pack_counts(
            np.full(len(buckets), block["block"][0].as_py()),
            buckets,
            starts,
            keys,
            counts,
        )

    def order(self, block: pa.Table, global_counts: pa.Table) -> pa.Table:
        global_counts = global_counts.sort_by("bucket")
        low_bits, lengths = _unpack(global_counts["keys"])
        buckets = np.repeat(
            global_counts["bucket"].to_numpy().astype(np.uint64), lengths
        )
        # Append a sentinel key that matches no shingle, so every search returns an in-bounds index.
        shared_keys = np.append(buckets << 32 | low_bits, ~np.uint64(0))
        frequency_levels = np.minimum(
            np.ceil(np.log2(_unpack(global_counts["counts"])[0])), _MAX_FREQUENCY_LEVEL
        ).astype(np.uint64)

        batches = []
        for doc_ids, sets in self._sets(block):
            keys = self._keys(sets.values)
            indices = np.searchsorted(shared_keys, keys)
            is_shared = shared_keys[indices] == keys
            meets_threshold = (
                100 * sets.where(is_shared).counts
                >= self.min_shared_percent * sets.counts
            )
            output_mask = is_shared & np.repeat(meets_threshold, sets.counts)
            shared = sets.where(output_mask)
            shared.values[:] = frequency_levels[
                indices[output_mask]
            ] << _HASH_BITS | shared.values >> (64 - _HASH_BITS)
            batches.append(_build_ordered_set_batch(doc_ids, sets.counts, shared))
        return pa.Table.from_batches(batches, _ORDERED_SET_SCHEMA)

    def _sets(self, block: pa.Table) -> Iterator[tuple[pa.Array, Hashes]]:
        for batch in slice_batches(block.to_batches()):
            yield batch["doc_id"], build_shingle_sets(
                hash_whitespace_tokens(batch["text"]), self.width
            )

    def _keys(self, shingles: np.ndarray) -> np.ndarray:
        return shingles >> (32 - self.bucket_bits)


def _count_shared_keys(bucket: pa.Table) -> pa.Table:
    """Return, for each block, its keys that occur in multiple documents and their global counts."""
    keys, lengths = _unpack(bucket["keys"])
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, _unpack(bucket["counts"])[0])[key_indices]
    shared = np.flatnonzero(totals > 1)
    starts = np.searchsorted(shared, counts_to_offsets(lengths)[:-1])
    counts = np.minimum(totals[shared], 1 << _MAX_FREQUENCY_LEVEL)
    return _pack_counts(
        bucket["block"].to_numpy(),
        bucket["bucket"].to_numpy(),
        starts,
        keys[shared],
        counts,
    )


def _build_ordered_set_batch(
    doc_ids: pa.Array, sizes: np.ndarray, shared: Hashes
) -> pa.RecordBatch:
    fingerprints = [None] * len(sizes)
    for doc_index in np.flatnonzero(shared.counts):
        shingles = shared.of(doc_index)
        shingles.sort()
        if len(shingles) == sizes[doc_index]:
            fingerprints[doc_index] = xxhash.xxh3_128_digest(shingles)
    shared_lists = pa.ListArray.from_arrays(
        shared.offsets.astype(np.int32), shared.values.view(np.int64)
    )
    return pa.record_batch(
        [doc_ids, sizes, shared_lists, fingerprints], schema=_ORDERED_SET_SCHEMA
    )


def _pack_counts(
    blocks: np.ndarray,
    buckets: np.ndarray,
    starts: np.ndarray,
    *keys_and_counts: np.ndarray
) -> pa.Table:
    """Split the keys and counts at the ``starts`` offsets and pack each slice into one row as 32-bit integers."""
    packed = [
        [part.tobytes() for part in np.split(values.astype("<u4"), starts)[1:]]
        for values in keys_and_counts
    ]
    return pa.table(
        [blocks.astype(np.int32), buckets.astype(np.int32), *packed],
        schema=_COUNTS_SCHEMA,
    )


def _unpack(column: pa.ChunkedArray) -> tuple[np.ndarray, list[int]]:
    """Decode a packed column into a flat array of 32-bit integers and the number of values in each row."""
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), "<u4"), [len(part) // 4 for part in parts]
