"""Synthetic documents and helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "One  TWO\tthree",
    "ÉCOLE école İstanbul ΟΔΟΣ straße e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}sep\x1cfile\x85next \x00nul \U0001f332\U0001f332 漢字",
    "x" * 5000,
    "it's <|endoftext|> don't 12.5% a_b",
]

# Intermediate and output column names that could collide with a caller's input columns.
CLASHING_COLUMNS = (
    "key",
    "document",
    "size",
    "block",
    "count",
    "lot",
    "lines",
    "table",
    "place",
    "goes",
    "_salt",
    "_key_hash",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def generate_words(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu va ze"
) -> list[str]:
    """Generate synthetic words with a skewed distribution: a few are common and most are rare."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(num_words)
    ]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), DOCUMENT_SCHEMA).coalesce(2)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CLASHING_COLUMNS, *extra_columns)}
    )


def query_corpus(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the corpus tables in a data directory and return its rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "labels", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
