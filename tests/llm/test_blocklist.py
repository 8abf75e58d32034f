"""Tests for the learned blocklist and the quality rule that uses it. The toxic words are synthetic."""

from pyspark.sql.functions import col

from salesflow.llm import datasets
from salesflow.llm.blocklist import learn_blocklist
from salesflow.llm.quality_rules import TextMetrics, blocklist_rule
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    query_corpus,
    with_clashing_columns,
)
from tests.samples import make_df

LABEL_SCHEMA = "doc_id long, toxic int"


def test_blocklist_rule_requires_min_hit_count_and_ratio():
    rule = blocklist_rule(["Grolp", "ÉSNARK"])
    for text in [
        "you GROLP, you ésnark!",
        " ".join([*generate_words(0, 198), "grolp", "grolp"]),
    ]:
        assert rule.rejects(TextMetrics(text))
    for text in [
        "one grolp",
        "grolpish grolps",
        " ".join([*generate_words(0, 199), "grolp", "grolp"]),
        *EDGE_CASE_TEXTS,
    ]:
        assert not rule.rejects(TextMetrics(text))


def test_detects_toxic_passage_anywhere_in_long_text():
    def is_rejected(*hit_positions: int) -> bool:
        words = (
            "grolp" if pos in hit_positions else word
            for pos, word in enumerate(clean_words)
        )
        return blocklist_rule(["grolp"]).rejects(TextMetrics(" ".join(words)))

    clean_words = generate_words(0, 20_000)
    assert all(
        is_rejected(start, start + 100, start + 299)
        for start in (0, 250, 12_345, 19_700)
    )
    assert not is_rejected(250, 350, 550)
    assert not is_rejected(250, 251, 19_999)


def test_learns_only_words_indicative_of_distinct_toxic_texts(spark):
    near_duplicates = (
        " ".join([*generate_words(0, 200), f"edit{i}"]) for i in range(9)
    )
    toxic_texts = [
        *(f"the Grolp! number{i}" for i in range(6)),
        *["the ésnark"] * 9,
        *near_duplicates,
        None,
    ]
    texts = [*toxic_texts, *(f"the number{i}" for i in range(30)), *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), (0, texts[0]), (None, "grolp")]
    docs = with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA), "toxic", "word")
    labels = [
        *((doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))),
        (None, 0),
        (1, None),
        (999, 1),
    ]
    assert learn_blocklist(docs, make_df(spark, labels, LABEL_SCHEMA)) == ["grolp"]


def test_blocklist_is_empty_without_both_label_classes(spark):
    docs = make_documents_df(spark, (f"grolp number{i}" for i in range(9)))
    toxic_labels = make_df(spark, [(doc_id, 1) for doc_id in range(9)], LABEL_SCHEMA)
    assert (
        learn_blocklist(docs, toxic_labels)
        == learn_blocklist(docs.limit(0), toxic_labels)
        == []
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_dir):
    train_labels = datasets.labels(spark, large_dir).where(col("doc_id") % 4 != 0)
    rule = blocklist_rule(
        learn_blocklist(datasets.read_documents(spark, large_dir), train_labels)
    )
    held_out = query_corpus(
        large_dir,
        "SELECT toxic, text FROM documents JOIN labels USING (doc_id) WHERE doc_id % 4 = 0",
    )
    clean_preds, toxic_preds = (
        [rule.rejects(TextMetrics(text)) for label, text in held_out if label == target]
        for target in (0, 1)
    )
    assert sum(toxic_preds) >= 0.85 * len(toxic_preds)
    assert sum(clean_preds) <= 0.005 * len(clean_preds)
