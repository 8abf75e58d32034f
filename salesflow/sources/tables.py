"""Tables with atomic writes.

A Parquet table is a directory with this layout::

    _table.json                     table metadata, including the schema
    _staging/<id>/                  in-progress writes, invisible to readers
    v000000/append=000001-<label>/  one directory per append
    v000001/append=000001/          a full overwrite; the highest version is current

Every write is staged and then committed with a single rename. This requires a file system with
atomic directory renames (HDFS, hierarchical cloud storage, a local disk) and a single writer per
table at a time. Replaced versions stay on disk so that running queries can still read their files,
and ``obsolete_folders`` lists what a retention job can delete. An intermediate table can instead
delete replaced versions immediately, but only those written by the current process.
"""

import json
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property
from typing import NamedTuple, Protocol, Self
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from salesflow.errors import IncompleteWriteError, SalesflowError
from salesflow.functions.times import timestamp_ntz_literal
from salesflow.operators.conform import conform_schema
from salesflow.sources.files import FileSystemClient
from salesflow.sources.parquet import parquet_scan, write_parquet

# Version and append directories created by this process. Those of other processes are never deleted.
_own_folders: set[str] = set()


class ReadableTable(Protocol):
    """A table that supports full and time-range reads. Database tables override the defaults for pushdown."""

    def read(self) -> DataFrame:
        """Return all rows."""

    def times(self, column: str) -> DataFrame:
        """Return every value of a timestamp column, possibly with duplicates."""
        return self.read().select(column)

    def between(
        self, column: str, start: datetime, end: datetime | None = None
    ) -> DataFrame:
        """Return the rows where ``column`` is at or after ``start`` and, if given, at or before ``end``."""
        filtered_df = self.read().where(col(column) >= timestamp_ntz_literal(start))
        return (
            filtered_df.where(col(column) <= timestamp_ntz_literal(end))
            if end
            else filtered_df
        )


@dataclass(frozen=True)
class DataFrameTable(ReadableTable):
    """A read-only table backed by a DataFrame."""

    rows: DataFrame

    def read(self) -> DataFrame:
        return self.rows


class Table(ReadableTable, Protocol):
    """The table interface used by the weekly job, backed by either Parquet or a database."""

    def create(self) -> Self:
        """Create the table if it does not exist."""

    def count(self) -> int:
        """Return the exact row count."""

    def append(self, df: DataFrame) -> int:
        """Append rows atomically and return the number written."""


class CommitPosition(NamedTuple):
    """A point in a Parquet table's commit history: a version and the number of appends to it."""

    version: int
    appends: int

    def __str__(self) -> str:
        return f"{self.version}.{self.appends}"

    @classmethod
    def parse(cls, text: str) -> Self:
        return cls(*map(int, text.split(".")))


@dataclass(frozen=True)
class ParquetTable(ReadableTable):
    """A table stored as a directory of Parquet files. Columns are resolved by name.

    Disable ``keeps_replaced`` for an intermediate table that has no readers while it is being replaced.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    keeps_replaced: bool = True

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table with the schema it was created with."""
        metadata = _read_metadata(FileSystemClient(spark, path), path)
        return cls(
            spark,
            path,
            StructType.fromJson(metadata["schema"]),
            tuple(metadata["partition_by"]),
        )

    def with_schema(self, schema: StructType) -> Self:
        """Return this table with an extended schema. Added columns are null in rows written without them."""
        return replace(self, schema=schema)

    def create(self, adopt: str | None = None) -> Self:
        """Create the table if it does not exist.

        ``adopt`` is the path of a Parquet dataset with the initial rows. It is read in place and
        never modified, which avoids copying a large dataset. A table directory that contains
        unrelated files is rejected, since no write could replace them.
        """
        if self.exists():
            return self
        entries = (
            self._files.names_in(self.path) if self._files.exists(self.path) else []
        )
        if unexpected := [
            name for name in entries if name not in ("_staging", "v000000")
        ]:
            raise SalesflowError(
                f"{self.path} is not a table but holds {unexpected[0]}; name a new or empty folder"
            )
        metadata = {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "adopted": adopt and FileSystemClient(self.spark, adopt).qualified(adopt),
        }
        staging_path = self._staging_path()
        self._files.write_text(staging_path, json.dumps(metadata))
        if "v000000" not in entries:
            self._files.make_folder(self._version_folder(0))
            _own_folders.add(self._version_folder(0))
        self._files.rename(staging_path, _metadata_path(self.path))
        return self

    def exists(self) -> bool:
        return self._files.exists(_metadata_path(self.path))

    def read(self, as_of: CommitPosition | None = None) -> DataFrame:
        """Read a snapshot at a commit position, by default the latest. Later writes are not visible."""
        adopted_path = _read_metadata(self._files, self.path)["adopted"]
        as_of = as_of or self.position()
        appended_df = self.read_since(CommitPosition(as_of.version, 0), as_of)
        if adopted_path and as_of.version == 0:
            return parquet_scan(self.spark, adopted_path, self.schema).unionByName(
                appended_df
            )
        return appended_df

    def read_since(
        self, start: CommitPosition, end: CommitPosition | None = None
    ) -> DataFrame:
        """Read the rows appended between two commit positions, scanning only the files of those appends."""
        end = end or self.position()
        if start.version != end.version:
            raise SalesflowError(
                f"{self.path} has been replaced since position {start}"
            )
        version_dir = self._version_folder(end.version)
        append_dirs = [
            f"{version_dir}/{name}"
            for name in self._appends(end.version)[start.appends : end.appends]
        ]
        if not append_dirs:
            return parquet_scan(self.spark, version_dir, self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", version_dir)
        return reader.parquet(*append_dirs).to(self.schema.toNullable())

    def count(self) -> int:
        return self.read().count()

    def append(self, df: DataFrame, label: str | None = None) -> int:
        """Append rows atomically and return the number written.

        ``label`` is an idempotency key: repeating a label writes nothing and returns 0.
        """
        self.create()
        if label and label in self.labels():
            return 0
        staging_path = self._staging_path()
        row_count = self._stage(df, staging_path)
        if row_count or label:
            version, num_appends = self.position()
            append_dir = f"{self._version_folder(version)}/{_append_dir_name(num_appends + 1, label)}"
            self._files.rename(staging_path, append_dir)
            _own_folders.add(append_dir)
        else:
            self._files.remove(staging_path)
        return row_count

    def replace(
        self, df: DataFrame, label: str | None = None, expected_rows: int | None = None
    ) -> int:
        """Overwrite the table with ``df`` and return the row count. ``df`` may derive from the table itself.

        The old version stays readable until the new one is committed. With ``expected_rows``, the
        staged row count is validated first, and a mismatch raises and leaves the table unchanged.
        """
        self.create()
        staging_path = self._staging_path()
        row_count = self._stage(df, f"{staging_path}/{_append_dir_name(1, label)}")
        # For a partitioned table, staging already took the row count from the files.
        if expected_rows is not None and not self.partition_by:
            row_count = parquet_scan(self.spark, staging_path, self.schema).count()
        if expected_rows not in (None, row_count):
            raise IncompleteWriteError(
                f"the rewrite of {self.path} has {row_count} rows, not {expected_rows}"
            )
        previous_version = self._version()
        version_dir = self._version_folder(previous_version + 1)
        self._files.rename(staging_path, version_dir)
        _own_folders.update(
            [version_dir, f"{version_dir}/{_append_dir_name(1, label)}"]
        )
        if not self.keeps_replaced:
            self._remove_if_own(self._version_folder(previous_version))
        return row_count

    def location(self) -> str:
        """Return the current version's directory, a plain Parquet dataset that excludes adopted rows."""
        return self._version_folder(self._version())

    def position(self) -> CommitPosition:
        version = self._version()
        return CommitPosition(version, len(self._appends(version)))

    def labels(self) -> list[str]:
        """Return the labels of the commits in the current version, oldest first."""
        return [
            unquote(name.partition("-")[2])
            for name in self._appends(self._version())
            if "-" in name
        ]

    def obsolete_folders(self) -> list[str]:
        """List replaced versions and leftovers of aborted or empty writes, deletable once no job uses the table."""
        old_version_dirs = [
            f"{self.path}/{name}" for name in self._files.names_in(self.path, "v")[:-1]
        ]
        staging_dir = f"{self.path}/_staging"
        return old_version_dirs + [
            f"{staging_dir}/{name}" for name in self._files.names_in(staging_dir)
        ]

    @cached_property
    def _files(self) -> FileSystemClient:
        return FileSystemClient(self.spark, self.path)

    def _stage(self, df: DataFrame, folder: str) -> int:
        # Counting with observe() would hide from Spark that a snapshot goes to a single partition, forcing a sort.
        read_back = bool(self.partition_by)
        return write_parquet(
            conform_schema(df, self.schema), folder, self.partition_by, read_back
        )

    def _remove_if_own(self, version_dir: str) -> None:
        dirs = {
            version_dir,
            *(f"{version_dir}/{name}" for name in self._files.names_in(version_dir)),
        }
        if dirs <= _own_folders:
            self._files.remove(version_dir)
            _own_folders.difference_update(dirs)

    def _staging_path(self) -> str:
        return f"{self.path}/_staging/{uuid4().hex}"

    def _version(self) -> int:
        return max(int(name[1:]) for name in self._files.names_in(self.path, "v"))

    def _version_folder(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def _appends(self, version: int) -> list[str]:
        return self._files.names_in(self._version_folder(version), "append=")


def list_tables(spark: SparkSession, folder: str) -> list[ParquetTable]:
    """List the Parquet tables directly under ``folder``."""
    fs = FileSystemClient(spark, folder)
    if not fs.exists(folder):
        raise SalesflowError(f"there is no folder {folder}")
    paths = (f"{folder}/{name}" for name in fs.names_in(folder))
    return [
        ParquetTable.open(spark, path)
        for path in paths
        if fs.exists(_metadata_path(path))
    ]


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Create a Parquet table if it does not exist and return its rows. An existing table keeps its schema."""
    ParquetTable(spark, path, schema).create()
    return ParquetTable.open(spark, path).read()


def parquet_overwrite(df: DataFrame, path: str) -> str:
    """Overwrite the dataset at ``path`` with ``df`` and return the new version's directory.

    The previous version is deleted if this process wrote it; otherwise it is left to the retention job.
    """
    table = ParquetTable(df.sparkSession, path, df.schema, keeps_replaced=False)
    table.replace(df)
    return table.location()


def _append_dir_name(sequence_number: int, label: str | None) -> str:
    return (
        f"append={sequence_number:06d}-{quote(label, safe='')}"
        if label
        else f"append={sequence_number:06d}"
    )


def _metadata_path(table_path: str) -> str:
    return f"{table_path}/_table.json"


def _read_metadata(fs: FileSystemClient, table_path: str) -> dict:
    if not fs.exists(_metadata_path(table_path)):
        raise SalesflowError(f"there is no table at {table_path}")
    return json.loads(fs.read_text(_metadata_path(table_path)))
