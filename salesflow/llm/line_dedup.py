"""Remove boilerplate lines shared by many documents, such as menus, notices and signatures.

Text is split on line feeds; null or empty text counts as one empty line. Lines are normalised by
trimming ASCII whitespace and lowercasing A-Z, then compared by 128-bit hash. Blank lines are always
kept. Every row counts as a document, even if its id is null or duplicated, and each line is counted
once per document. Other columns are passed through unless their names collide with an output
column.
"""

from collections.abc import Iterator

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
)

from salesflow.llm import datasets
from salesflow.llm.batches import map_rows
from salesflow.llm.frames import with_row_key, row_key
from salesflow.llm.line_runs import LineRunStore
from salesflow.operators.skew import MaterializedLookup
from salesflow.sources.parquet import materialize, create_scratch_dir


def dedup_lines(
    docs: DataFrame, min_docs: int = 10, batches: int = 4, fan_in: int = 3
) -> DataFrame:
    """Remove all occurrences of lines that appear in at least ``min_docs`` documents.

    The whole corpus is counted, one sorted run per batch, before any line is removed, so the result
    does not depend on ``batches``. Adds ``n_lines`` (the original line count) and ``n_dropped``.
    """
    spark = docs.sparkSession
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    run_store = LineRunStore(
        spark, f"{create_scratch_dir(spark)}/runs", min_docs, n_buckets, fan_in
    )
    lines = materialize(
        _hash_lines(docs).withColumn("batch", pmod(F.hash("key"), lit(batches))),
        ["batch"],
    )
    for batch_id in range(batches):
        run_store.add(batch_id, lines.where(col("batch") == batch_id))
    return _remove_common_lines(docs, lines, run_store)


def dedup_lines_incremental(
    docs: DataFrame, batch_id: int, run_store: LineRunStore
) -> DataFrame:
    """Add one batch's line counts to ``run_store``, then remove the currently common lines from that batch.

    Suitable for ``foreachBatch``: a replayed batch is not counted twice. Earlier batches are not reprocessed.
    """
    lines = materialize(_hash_lines(docs))
    run_store.add(batch_id, lines)
    return _remove_common_lines(docs, lines, run_store)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per document ``key`` and distinct ``line_hash``, with the line's positions in ``places``."""

    def hash_document_lines(
        doc_id: int | None, text_hash: int, text: bytes | None
    ) -> Iterator[tuple]:
        positions: dict[bytes, list[int]] = {}
        for index, line in enumerate((text or b"").lower().split(b"\n")):
            if stripped := line.strip():
                positions.setdefault(xxhash.xxh3_128_digest(stripped), []).append(index)
        yield doc_id, text_hash, list(positions), list(positions.values())

    texts = docs.select(row_key(), col("text").cast("binary")).select("key.*", "text")
    schema = (
        "doc_id long, text_hash long, line_hash array<binary>, places array<array<int>>"
    )
    hashed = map_rows(texts, hash_document_lines, schema)
    return hashed.select(
        struct("doc_id", "text_hash").alias("key"),
        inline(arrays_zip("line_hash", "places")),
    )


def _remove_common_lines(
    docs: DataFrame, lines: DataFrame, run_store: LineRunStore
) -> DataFrame:
    common_lines = MaterializedLookup(run_store.common_lines()).join_to(
        lines, ["line_hash"], "semi"
    )
    drop_indices = common_lines.groupBy("key").agg(
        flatten(collect_set("places")).alias("dropped")
    )
    # Many crawled documents contain boilerplate, so this side grows with the corpus and must not be broadcast.
    split_docs = (
        with_row_key(docs)
        .join(drop_indices.hint("merge"), "key", "left")
        .select(
            "document",
            split(coalesce("document.text", lit("")), "\n").alias("lines"),
            coalesce("dropped", array().cast("array<int>")).alias("dropped"),
        )
    )
    keep_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    document = (
        col("document")
        .withField(
            "text",
            array_join(
                transform(keep_indices, lambda index: get("lines", index)), "\n"
            ),
        )
        .withField("n_lines", size("lines").cast("long"))
        .withField("n_dropped", size("dropped").cast("long"))
    )
    return split_docs.select(document.alias("document")).select("document.*")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return each document's line counts and cleaned-text digest."""
    cleaned = dedup_lines(
        datasets.read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


LINES_WITHOUT_BOILERPLATE_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM numbered
),
judged AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS common FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT common), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
