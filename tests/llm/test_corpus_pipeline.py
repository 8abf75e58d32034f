"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from salesflow.llm import datasets
from salesflow.llm.token_shards import read_token_shards
from salesflow.sources.parquet import materialize
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, with_clashing_columns
from tests.samples import write_rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
# Syllables for two synthetic languages.
SYLLABLES = {"en": "ba de ki lo mu na pe ri", "de": "schu ach ein ung keit ber zu tz"}


def write_corpus_dir(corpus_dir, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        write_rows(
            corpus_dir / f"{name}.parquet",
            rows_by_table.get(name, []),
            StructType.fromDDL(schema),
        )
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, tmp_path, set_conf):
    langs = ["en", "en", "de"] * 100
    texts = {
        doc_id: " ".join(generate_words(doc_id, 80, SYLLABLES[lang]))
        for doc_id, lang in enumerate(langs)
    }
    benchmark_text = " ".join(generate_words(999, 25))
    low_quality = dict(enumerate([*EDGE_CASE_TEXTS, texts[0].upper()], start=1000))
    # "grolp" is a synthetic toxic word. Only the first six of these documents are labelled.
    low_quality |= {
        doc_id: " ".join([*generate_words(doc_id, 80, SYLLABLES["en"]), "grolp Grolp!"])
        for doc_id in range(1500, 1509)
    }
    duplicates = {2000: texts[1], 2001: texts[2] + " more"}
    contaminated = {3000: " ".join([*generate_words(998, 60), benchmark_text])}
    rows = [
        (doc_id, text, langs[doc_id], "web", len(text))
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[5],
        *(
            (doc_id, text, None, None, None)
            for doc_id, text in (low_quality | duplicates | contaminated).items()
        ),
    ]
    labels = [*((doc_id, 1, 0) for doc_id in range(60)), (61, None, None), (1000, 0, 0)]
    labels += [(doc_id, 1, 1) for doc_id in range(1500, 1506)]
    corpus_dir = write_corpus_dir(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )
    set_conf("spark.salesflow.tokenFolder", str(tmp_path / "tokens"))

    docs = with_clashing_columns(datasets.read_documents(spark, corpus_dir))
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for stage_name, stage_fn in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage_fn(spark, docs, corpus_dir))
        ids_by_stage[stage_name] = sorted(row.doc_id for row in docs.collect())

    assert ids_by_stage["quality_rules"] == sorted(
        [*texts, 5, *duplicates, *contaminated]
    )
    assert ids_by_stage["near_duplicates"] == [*texts, *contaminated]
    assert ids_by_stage["decontamination"] == [*texts]
    assert (
        len(set(ids_by_stage["mixing"]))
        == len(ids_by_stage["mixing"])
        == pytest.approx(240, abs=20)
    )
    n_german = sum(langs[doc_id] == "de" for doc_id in ids_by_stage["mixing"])
    assert n_german / len(ids_by_stage["mixing"]) == pytest.approx(
        0.17 / 0.72, abs=0.05
    )
    assert ids_by_stage["token_shards"] == ids_by_stage["mixing"]
    assert read_token_shards(spark, str(tmp_path / "tokens")).count() == len(
        ids_by_stage["mixing"]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert_rows(corpus_pipeline.run_pipeline(spark, write_corpus_dir(tmp_path)), [])
