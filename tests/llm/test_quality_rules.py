"""Tests for text quality metrics, rule evaluation and cascade ordering."""

from hypothesis import given, settings
from hypothesis import strategies as st

from salesflow.llm import datasets
from salesflow.llm.quality_rules import (
    RULES,
    TextMetrics,
    Rule,
    document_quality,
    drop_low_quality,
    find_first_failed_rule,
    evaluate_quality,
    plan_cascade,
    build_quality_rules,
)
from tests.comparing import assert_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    query_corpus,
    with_clashing_columns,
    split_words,
)
from tests.samples import make_df

GOOD_WORDS = generate_words(0, 120)
# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_few_words": " ".join(GOOD_WORDS[:19]),
    "repeated_phrases": " ".join(GOOD_WORDS + GOOD_WORDS[:30]),
    "repeated_lines": "\n".join(f"{word}\nbuy it right now" for word in GOOD_WORDS),
    "one_word_dominates": " spam ".join(GOOD_WORDS),
    "symbols": "### ".join(GOOD_WORDS),
    "shouting": " ".join(GOOD_WORDS).upper(),
    "word_length": " ".join(word * 9 for word in GOOD_WORDS),
}


def compute_reference_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = (text or "").split("\n")
    ngram_starts: dict[tuple, list[int]] = {}
    for start in range(len(words) - 7):
        ngram_starts.setdefault(tuple(words[start : start + 8]), []).append(start)
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(
            {
                start + offset
                for starts in ngram_starts.values()
                if len(starts) > 1
                for start in starts
                for offset in range(8)
            }
        ),
    )


@settings(deadline=None)
@given(
    st.sampled_from(EDGE_CASE_TEXTS)
    | st.lists(st.sampled_from(["a ", "a a a a ", "é<", "\n", " ", "\x1c"])).map(
        "".join
    )
)
def test_metrics_match_reference_implementation(text):
    metrics = TextMetrics(text)
    actual = (
        metrics.n_words,
        metrics.word_chars,
        metrics.n_symbols,
        metrics.n_dup_lines,
        metrics.n_repeat_words,
    )
    assert actual == compute_reference_metrics(text)


def test_each_rule_rejects_low_quality_text_and_accepts_prose():
    for rule in RULES:
        assert rule.rejects(TextMetrics(LOW_QUALITY_TEXTS[rule.name])), rule.name
        assert not rule.rejects(TextMetrics(" ".join(GOOD_WORDS[:20]))), rule.name


def test_sample_corpus_matches_reference_metrics_and_agrees_with_labels(
    spark, medium_dir
):
    rows_by_id = {
        row.doc_id: row for row in document_quality(spark, medium_dir).collect()
    }
    rules = build_quality_rules(
        datasets.read_documents(spark, medium_dir), datasets.labels(spark, medium_dir)
    )
    for doc_id, text in query_corpus(medium_dir, "SELECT doc_id, text FROM documents"):
        n_words, *_, n_repeat_words = metrics = compute_reference_metrics(text)
        assert rows_by_id[doc_id][1:-1] == (
            *metrics,
            n_words < 20 or 100 * n_repeat_words > 30 * n_words,
        )
        assert rows_by_id[doc_id].kept == (
            not any(rule.rejects(TextMetrics(text)) for rule in rules)
        )
        assert not (rows_by_id[doc_id].kept and rows_by_id[doc_id].base_failed)
    labels = query_corpus(
        medium_dir, "SELECT doc_id, quality = 1 AND toxic = 0 FROM labels"
    )
    assert sum(
        rows_by_id[doc_id].kept == is_clean for doc_id, is_clean in labels
    ) >= 0.9 * len(labels)


def test_cascade_orders_rules_by_rejections_per_cost_and_short_circuits(spark):
    rules = [
        Rule(
            "slow",
            lambda metrics: sum(range(300_000)) > 0 and metrics.n_repeat_words == 0,
        ),
        Rule("rare", lambda metrics: metrics.n_words == 0),
        Rule("common", lambda metrics: metrics.n_words < 50),
    ]
    cascade = plan_cascade(
        make_documents_df(
            spark, (" ".join(GOOD_WORDS[: size % 60]) for size in range(300))
        ),
        rules,
    )
    assert [step.rule.name for step in cascade] == ["common", "rare", "slow"]
    assert round(cascade[0].selectivity, 2) == 0.83
    short_text_metrics = TextMetrics("too short")
    assert find_first_failed_rule(cascade, short_text_metrics) == "common"
    assert "n_repeat_words" not in vars(short_text_metrics)


def test_edge_case_rows_are_evaluated_on_text_only(spark):
    valid_rows = [
        (1, " ".join(GOOD_WORDS)),
        (1, " ".join(GOOD_WORDS)),
        (None, " ".join(generate_words(1, 200_000))),
    ]
    docs = with_clashing_columns(
        make_df(
            spark,
            valid_rows
            + list(enumerate([*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values()])),
            DOCUMENT_SCHEMA,
        ),
        "kept",
    )
    result = drop_low_quality(docs)
    assert result.dtypes == docs.dtypes
    assert_rows(
        result.select("doc_id", "text", "kept"), [(*row, "mine") for row in valid_rows]
    )
    assert_rows(
        evaluate_quality(docs).where("kept").select("doc_id"), [(1,), (1,), (None,)]
    )
    assert_rows(evaluate_quality(docs.limit(0)), [])
