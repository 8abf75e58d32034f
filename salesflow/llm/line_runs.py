"""Per-line document frequencies, persisted across batches as LSM-style sorted runs of line hashes.

Each batch adds one run. When a level reaches ``fan_in`` runs, they are compacted into one run at the
next level, so n batches leave about log n runs and each hash is rewritten about log n times.

A run is a Parquet directory named ``run-<first batch>-<last batch>-<level>``, bucketed and sorted by
hash. A batch is therefore shuffled once and merge-joined with every run, without shuffling the runs.
A run is committed by renaming it into place. It supersedes the runs whose batches it covers, so the
counts stay correct if a job is interrupted at any point. Concurrent writers are not supported.
"""

from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, zeroifnull
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from salesflow.errors import SalesflowError
from salesflow.sources.buckets import read_buckets, write_buckets
from salesflow.sources.files import FileSystemClient

_COUNTS_SCHEMA = StructType(
    [StructField("line_hash", BinaryType()), StructField("n_docs", LongType())]
)


class Run(NamedTuple):
    first_batch: int
    last_batch: int
    level: int

    @property
    def name(self) -> str:
        return f"run-{self.first_batch:08d}-{self.last_batch:08d}-{self.level}"

    def hides(self, other: "Run") -> bool:
        return (
            self.level > other.level
            and self.first_batch <= other.first_batch <= self.last_batch
        )


class LineRunStore:
    """A directory of sorted runs. A line is *common* once it appears in at least ``min_docs`` documents.

    ``buckets`` sets the number of tasks per run; choose it for the eventual size of the corpus.
    Neither ``buckets`` nor ``min_docs`` can change once the directory is initialised.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_docs: int,
        buckets: int,
        fan_in: int = 4,
    ):
        if min_docs < 1 or buckets < 1 or fan_in < 2:
            raise ValueError(
                "min_docs and buckets must be positive, and a merge needs two runs"
            )
        self._spark = spark
        self._files = FileSystemClient(spark, path)
        self._path = self._files.qualified(path)
        self._min_docs = min_docs
        self._buckets = buckets
        self._fan_in = fan_in

        settings = f"min_docs={min_docs} buckets={buckets}"
        settings_path = f"{self._path}/_settings"
        if not self._files.exists(settings_path):
            self._files.write_text(settings_path, settings)
        if (stored_settings := self._files.read_text(settings_path)) != settings:
            raise SalesflowError(f"the runs in {path} were made with {stored_settings}")

    def runs(self) -> list[Run]:
        """Return the active (not superseded) runs, oldest first."""
        all_runs = self._written()
        return [
            run for run in all_runs if not any(other.hides(run) for other in all_runs)
        ]

    def obsolete_folders(self) -> list[str]:
        """Return the paths of runs superseded by compaction, which can be deleted once no job is reading them."""
        active_runs = self.runs()
        return [
            f"{self._path}/{run.name}"
            for run in self._written()
            if run not in active_runs
        ]

    def add(self, batch_id: int, line_hashes: DataFrame) -> None:
        """Add a batch's counts, given one ``line_hash`` row per document containing the line.

        Batch ids are sequential from 0, and replaying a batch is idempotent. Lines that are already
        common in a single run are skipped, since further counts would not change the result.
        """
        runs = self.runs()
        next_batch_id = runs[-1].last_batch + 1 if runs else 0
        if batch_id > next_batch_id:
            raise SalesflowError(
                f"batch {next_batch_id} must be added before batch {batch_id}"
            )
        if batch_id == next_batch_id:
            counts = line_hashes.groupBy("line_hash").agg(count("*").alias("n_docs"))
            for run in runs:
                counts = counts.join(
                    self._common(self._read(run)).hint("merge"), "line_hash", "anti"
                )
            self._write(Run(batch_id, batch_id, 0), counts)
        self._compact()

    def common_lines(self) -> DataFrame:
        """Return the ``line_hash`` of every line that is common across the batches added so far."""
        if runs := self.runs():
            return self._common(self._merged(runs))
        return self._spark.createDataFrame([], "line_hash binary")

    def _compact(self) -> None:
        while (
            len(latest := self.runs()[-self._fan_in :]) == self._fan_in
            and latest[0].level == latest[-1].level
        ):
            self._write(
                Run(latest[0].first_batch, latest[-1].last_batch, latest[0].level + 1),
                self._merged(latest),
            )

    def _common(self, counts: DataFrame) -> DataFrame:
        return counts.where(col("n_docs") >= self._min_docs).select("line_hash")

    def _merged(self, runs: list[Run]) -> DataFrame:
        """Sum counts across runs with sort-merge joins, newest first, so that no stored run is shuffled."""

        # Avoid a union followed by an aggregation: Spark 4.1 plans it without a shuffle but then ignores
        # bucketing when scanning the runs, so the counts for a hash are not combined.
        def merge_counts(newer: DataFrame, older: DataFrame) -> DataFrame:
            joined = newer.join(
                older.withColumnRenamed("n_docs", "n_older").hint("merge"),
                "line_hash",
                "full",
            )
            return joined.select(
                "line_hash",
                (zeroifnull("n_docs") + zeroifnull("n_older")).alias("n_docs"),
            )

        return reduce(merge_counts, map(self._read, reversed(runs)))

    def _written(self) -> list[Run]:
        return [
            Run(*map(int, name.split("-")[1:]))
            for name in self._files.names_in(self._path, "run-")
        ]

    def _read(self, run: Run) -> DataFrame:
        return read_buckets(
            self._spark,
            f"{self._path}/{run.name}",
            _COUNTS_SCHEMA,
            ["line_hash"],
            self._buckets,
        )

    def _write(self, run: Run, counts: DataFrame) -> None:
        staging_path = f"{self._path}/_staging/{uuid4().hex}"
        write_buckets(counts, staging_path, ["line_hash"], self._buckets)
        self._files.rename(staging_path, f"{self._path}/{run.name}")
