"""Store a tokenised corpus as binary shards that a training job can memory-map.

Dataset directory layout::

    shards/<name>.bin   concatenated token IDs as little-endian 16- or 32-bit integers
    shards/<name>.idx   a header, then Elias-Fano encoded document offsets and document IDs
    manifest/           Parquet: each shard's name, n_docs, n_tokens and start (global token offset)

Shards are ordered by name and documents by ``doc_id``. Each task attempt writes uniquely named files,
and only files listed in the manifest belong to the dataset, so task failures and retries are safe.
The manifest is written last.

Null text is treated as empty and produces only the end-of-document token. Rows with duplicate IDs
are all written, ordered by text hash, and rows with a null ID come last. Other columns are not read.
"""

import io
import struct
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, coalesce, crc32, lit, xxhash64

from salesflow.errors import IncompleteWriteError, SalesflowError
from salesflow.llm import datasets
from salesflow.llm.batches import Columns, map_partitions
from salesflow.llm.elias_fano import EliasFano
from salesflow.llm.frames import stage, select_text_columns
from salesflow.llm.tokenizing import Encoder, shared_encoder
from salesflow.llm.words import counts_to_offsets
from salesflow.operators.running import add_running_aggregates
from salesflow.sources.files import FileSystemClient
from salesflow.sources.parquet import parquet_scan, create_scratch_dir

_MAGIC = b"TOKEF001"
# Magic number, bytes per token ID, and the first doc_id. Document IDs are stored relative to the first.
_HEADER = struct.Struct("<8sBq")
_ENCODE_BATCH_BYTES = 4 << 20
_READ_BATCH_TOKENS = 1 << 20


class ShardReader:
    """Reads ranges of documents from one shard. ``location`` is the shard URI without the file extension."""

    def __init__(self, location: str):
        self._system, self._path = _resolve_file_system(location)
        with self._system.open_input_stream(f"{self._path}.idx") as stream:
            index = io.BytesIO(stream.read())
        magic, bytes_per_token, self._first_id = _HEADER.unpack(
            index.read(_HEADER.size)
        )
        if magic != _MAGIC:
            raise SalesflowError(f"{location}.idx is not the index of a token shard")
        self._id_type = np.dtype(f"<u{bytes_per_token}")
        self._offsets = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return self._offsets.count - 1

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the shard-relative token offsets of documents ``[start, stop)``, plus the final end offset."""
        return self._offsets.between(start, stop + 1).astype(np.int64)

    def doc_ids(self, start: int, stop: int) -> list[int | None]:
        n_stored = self._doc_ids.count
        ids = [
            self._first_id + delta
            for delta in self._doc_ids.between(
                min(start, n_stored), min(stop, n_stored)
            ).tolist()
        ]
        return ids + [None] * (stop - start - len(ids))

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the concatenated token IDs of documents ``[start, stop)``."""
        start_byte, end_byte = (
            self.offsets(start, stop)[[0, -1]] * self._id_type.itemsize
        ).tolist()
        with self._system.open_input_file(f"{self._path}.bin") as file:
            packed = file.read_at(end_byte - start_byte, start_byte)
        if len(packed) != end_byte - start_byte:
            raise IncompleteWriteError(
                f"{self._path}.bin is shorter than its index says"
            )
        return np.frombuffer(packed, self._id_type)


def write_token_shards(
    docs: DataFrame,
    path: str,
    vocabulary_file: str,
    end_id: int,
    by_word: bool = False,
    shard_tokens: int = 1 << 28,
) -> None:
    """Tokenise the documents, append ``end_id`` to each, and write them as a new dataset at ``path``.

    A shard is closed once it holds at least ``shard_tokens`` tokens. See ``Encoder`` for ``by_word``.
    """
    spark = docs.sparkSession
    fs_client = FileSystemClient(spark, path)
    if fs_client.exists(path):
        raise FileExistsError(f"{path} exists; a token dataset needs a new folder")
    vocabulary = spark.sparkContext.broadcast(
        Path(vocabulary_file).read_text(encoding="utf-8")
    )
    token_dtype = np.dtype(
        "<u2"
        if max(Encoder(vocabulary.value, by_word).largest_id, end_id) < 1 << 16
        else "<u4"
    )
    shards_dir = fs_client.qualified(f"{path}/shards")
    fs_client.make_folder(shards_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = shared_encoder(vocabulary.value, by_word)
        for shard_number, batch in enumerate(batches):
            shard_name = f"{TaskContext.get().partitionId():08d}-{shard_number:05d}-{uuid4().hex[:12]}"
            file_system, base_path = _resolve_file_system(f"{shards_dir}/{shard_name}")
            doc_ids, doc_lengths = [], []
            with file_system.open_output_stream(f"{base_path}.bin") as stream:
                while batch is not None:
                    token_ids, offsets = encoder.encode(batch["text"])
                    stream.write(
                        np.insert(token_ids.astype(token_dtype), offsets[1:], end_id)
                    )
                    doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
                    doc_lengths.append(np.diff(offsets) + 1)
                    batch = (
                        next(batches, None)
                        if stream.tell() < shard_tokens * token_dtype.itemsize
                        else None
                    )
            offsets = counts_to_offsets(np.concatenate(doc_lengths))
            with file_system.open_output_stream(f"{base_path}.idx") as stream:
                stream.write(
                    _serialize_index(token_dtype, offsets, np.concatenate(doc_ids))
                )
            yield {
                "name": [shard_name],
                "n_docs": [len(offsets) - 1],
                "n_tokens": offsets[-1:],
            }

    sort_keys = [asc_nulls_last("doc_id"), asc("text_hash")]
    hashed_docs = select_text_columns(docs).withColumn("text_hash", xxhash64("text"))
    sorted_docs = (
        hashed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("text_hash")
    )
    schema = "name string, n_docs long, n_tokens long"
    shards = stage(
        map_partitions(sorted_docs, write_partition, schema, _ENCODE_BATCH_BYTES)
    )
    shards_with_offsets = add_running_aggregates(
        shards, [], ["name"], {"n_tokens": F.sum}
    )
    start_offset = coalesce("n_tokens_before", lit(0)).alias("start")
    shards_with_offsets.select(*shards.columns, start_offset).write.parquet(
        f"{path}/manifest"
    )


def read_token_shards(
    spark: SparkSession, path: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array of token IDs or, if ``packed`` is set, a binary column of little-endian uint32 values.
    """
    shards_dir = FileSystemClient(spark, path).qualified(f"{path}/shards")

    def read_shard(shard_name: str, shard_start: int) -> Iterator[Columns]:
        reader = ShardReader(f"{shards_dir}/{shard_name}")
        offsets = reader.offsets(0, len(reader))
        batch_bounds = [
            *np.unique(offsets[:-1] // _READ_BATCH_TOKENS, return_index=True)[
                1
            ].tolist(),
            len(reader),
        ]
        for start, stop in zip(batch_bounds, batch_bounds[1:]):
            token_ids = np.split(
                reader.tokens(start, stop).astype("<i4"),
                offsets[start + 1 : stop] - offsets[start],
            )
            yield {
                "doc_id": reader.doc_ids(start, stop),
                "start": shard_start + offsets[start:stop],
                "n_tokens": np.diff(offsets[start : stop + 1]),
                "ids": (
                    [doc_tokens.tobytes() for doc_tokens in token_ids]
                    if packed
                    else token_ids
                ),
            }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_shard(entry["name"], entry["start"])

    manifest = parquet_scan(spark, f"{path}/manifest")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_partitions(
        manifest.repartition(max(manifest.count(), 1)), read_partition, schema
    )


def _serialize_index(
    token_dtype: np.dtype, offsets: np.ndarray, doc_ids: np.ndarray
) -> bytes:
    first_id = int(doc_ids[0]) if len(doc_ids) else 0
    relative_ids = (doc_ids - first_id).view(np.uint64)
    header = _HEADER.pack(_MAGIC, token_dtype.itemsize, first_id)
    return (
        header
        + EliasFano.encode(offsets).to_bytes()
        + EliasFano.encode(relative_ids).to_bytes()
    )


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def export_and_verify(
    docs: DataFrame, path: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Write token shards with per-word encoding and end token ID 2, then read them back and compute checksums.

    Returns one row per document: ``doc_id``, ``start``, ``n_tokens``, and ``ids_crc32`` of its packed token IDs.
    """
    write_token_shards(
        docs,
        path,
        vocabulary_file or datasets.get_vocabulary_path(),
        end_id=2,
        by_word=True,
    )
    exported_docs = read_token_shards(docs.sparkSession, path, packed=True)
    return exported_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exported_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all documents as token shards in a scratch directory and return their offsets and checksums."""
    return export_and_verify(
        datasets.read_documents(spark, data_dir), f"{create_scratch_dir(spark)}/tokens"
    )
