"""Tests that line deduplication removes boilerplate regardless of how the corpus is split into batches and runs."""

import random
from collections import Counter

import pytest

from salesflow.errors import SalesflowError
from salesflow.llm.line_dedup import (
    LINES_WITHOUT_BOILERPLATE_SQL,
    dedup_lines_incremental,
    dedup_lines,
    deduplicated_lines,
)
from salesflow.llm.line_runs import LineRunStore, Run
from tests.comparing import assert_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    get_executed_plan,
    query_corpus,
    with_clashing_columns,
)
from tests.samples import make_df


def brute_force(rows: list[tuple], min_docs: int) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_freq = Counter(
        key for _, lines in doc_lines for key in set(map(normalize, lines)) if key
    )
    deduped = [
        (
            doc_id,
            len(lines),
            [line for line in lines if doc_freq[normalize(line)] < min_docs],
        )
        for doc_id, lines in doc_lines
    ]
    return [
        (doc_id, "\n".join(retained_lines), n_lines, n_lines - len(retained_lines))
        for doc_id, n_lines, retained_lines in deduped
    ]


def test_sample_corpus_matches_reference_sql(spark, medium_dir):
    assert_rows(
        deduplicated_lines(spark, medium_dir),
        query_corpus(medium_dir, LINES_WITHOUT_BOILERPLATE_SQL),
    )


def test_edge_case_rows_match_brute_force(spark, at_scale):
    rng = random.Random(0)
    lines = [
        "Menu",
        " MENU\r",
        "menu\x1c",
        "É",
        "é",
        "",
        " ",
        *(f"line {i}" for i in range(70)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 8))) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        "alone\n" * 9,
        "\n".join(f"menu\nown {i}" for i in range(20_000)),
        "menu",
    ]
    rows = [
        *enumerate(texts),
        (None, "menu\nno id"),
        (0, texts[0]),
        (1, "a rival\nmenu"),
    ]
    docs = with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA), "n_lines")
    result = dedup_lines(docs, min_docs=4, batches=3, fan_in=2)
    assert_rows(
        result.where("lines = 'mine'").select("doc_id", "text", "n_lines", "n_dropped"),
        brute_force(rows, 4),
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(dedup_lines(make_documents_df(spark, []), batches=2, fan_in=2), [])


def test_batches_are_idempotent_and_compacted_by_level(spark, tmp_path):
    def open_store() -> LineRunStore:
        return LineRunStore(spark, str(tmp_path), min_docs=3, buckets=2, fan_in=2)

    def process_batch(batch_id: int) -> str:
        return (
            dedup_lines_incremental(
                make_documents_df(spark, [f"footer\nnews {batch_id}"]),
                batch_id,
                open_store(),
            )
            .first()
            .text
        )

    assert [process_batch(batch_id) for batch_id in (0, 1, 1)] == [
        "footer\nnews 0",
        "footer\nnews 1",
        "footer\nnews 1",
    ]
    assert [process_batch(batch_id) for batch_id in (2, 3, 4)] == [
        "news 2",
        "news 3",
        "news 4",
    ]
    assert open_store().runs() == [Run(0, 3, level=2), Run(4, 4, level=0)]
    assert len(open_store().obsolete_folders()) == 6
    # The compacted run already marks the footer as common, so the last batch did not store it again.
    assert spark.read.parquet(str(tmp_path / Run(4, 4, 0).name)).count() == 1
    assert "Exchange" not in get_executed_plan(open_store().common_lines())
    assert not spark.catalog.listTables()

    with pytest.raises(SalesflowError, match="batch 5"):
        process_batch(6)
    with pytest.raises(SalesflowError, match="min_docs=3"):
        LineRunStore(spark, str(tmp_path), min_docs=4, buckets=2)
