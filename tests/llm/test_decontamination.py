"""Tests that decontamination detects verbatim and perturbed benchmark items without flagging clean documents."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesflow.llm import word_search
from salesflow.llm.decontamination import (
    ContaminationThresholds,
    _BenchmarkIndex,
    lcs_length,
    contaminated_documents,
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from salesflow.llm.latent_space import LatentSpace, Passages, fit_latent_space
from salesflow.llm.words import hash_normalized_words
from tests.comparing import assert_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    query_corpus,
    with_clashing_columns,
)
from tests.samples import make_df

# Synthetic (question, answer) pairs.
BENCHMARK_ITEMS = [
    (generate_words(1000 + i, 12 + i % 50), generate_words(2000 + i, 3))
    for i in range(300)
]
CONTAMINATION_VARIANTS = {
    "verbatim": lambda question, answer: question + answer,
    "restyled": lambda question, answer: [
        f"“{word.upper()}”,\n" for word in question + answer
    ],
    "reworded": lambda question, answer: [
        "else" if pos % 5 == 2 else word for pos, word in enumerate(question + answer)
    ],
    "padded": lambda question, answer: [
        f"{word} ba" if pos % 3 else word for pos, word in enumerate(question + answer)
    ],
    "reordered": lambda question, answer: answer + question[::-1],
}


@settings(deadline=None)
@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 4)))
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(left) + 1)
    for right_word in right:
        prev_row, row = row, [0]
        for i, left_word in enumerate(left):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(prev_row[i + 1], row[-1])
            )
    assert lcs_length(left, right) == row[-1]


def test_randomised_svd_approximates_exact_svd(spark):
    topics = ["ba de ki", "lo mu na", "pe ri so", "tu va ze"]
    texts = [" ".join(generate_words(i, 70, topics[i % 4])) for i in range(60)]
    docs = make_documents_df(spark, texts)
    space = fit_latent_space(docs, docs, rank=4)

    passages = Passages(hash_normalized_words(pa.array(texts)))
    n_columns = len(space.basis)
    identity_blocks = (
        np.eye(n_columns, 512, -offset, np.float32)
        for offset in range(0, n_columns, 512)
    )
    matrix = np.hstack(
        [passages.project(space.idf, block) for block in identity_blocks]
    )
    assert np.median(np.linalg.norm(matrix, axis=1)) == pytest.approx(1, abs=1e-4)
    assert space.basis.T @ space.basis == pytest.approx(np.eye(4), abs=1e-4)
    exact_energy = np.square(np.linalg.svd(matrix, compute_uv=False)[:4]).sum()
    assert np.square(matrix @ space.basis).sum() >= 0.97 * exact_energy


def test_detects_perturbed_items_in_every_benchmark_block(spark):
    texts, expected = [], []
    for item_id, item in enumerate(BENCHMARK_ITEMS):
        perturb = list(CONTAMINATION_VARIANTS.values())[
            item_id // 7 % len(CONTAMINATION_VARIANTS)
        ]
        texts += [
            generate_words(item_id, item_id % 90)
            + perturb(*item)
            + generate_words(5000 + item_id, item_id % 3 * 40)
        ]
        texts += [
            generate_words(7000 + item_id, 100)
            + item[0][:4]
            + generate_words(8000 + item_id, 100)
            + item[1]
        ]
        expected += [(2 * item_id, True, item_id), (2 * item_id + 1, False, None)]
    docs = make_documents_df(spark, map(" ".join, texts))
    items = [
        (item_id, *map(" ".join, item)) for item_id, item in enumerate(BENCHMARK_ITEMS)
    ]
    benchmark = make_df(
        spark, items, "item_id long, text string, solution string"
    ).coalesce(1)
    leaks = find_leaks(docs, benchmark, answer_column="solution", block_bytes=50_000)
    assert_rows(flag_contamination(docs, leaks).drop("overlap"), expected)


SMALL_VOCAB_TEXTS = st.lists(st.sampled_from("abcdefghijkl"), max_size=30).map(" ".join)


@settings(deadline=None)
@given(
    st.lists(st.tuples(SMALL_VOCAB_TEXTS, st.integers(0, 6)), max_size=4),
    st.lists(SMALL_VOCAB_TEXTS, max_size=4),
)
def test_search_matches_brute_force_even_without_similar_passages(items, texts):
    thresholds = ContaminationThresholds(run_words=3)
    texts = pa.array([*texts, *(f"x {text[4:]}" for text, _ in items), "x"])
    rows = [
        (str(i), text, " ".join(text.split()[-n:]) if n else None)
        for i, (text, n) in enumerate(items)
    ]
    columns = zip(*rows, ("last", "a b c d e", None))
    table = pa.table(
        [pa.array(column, pa.string()) for column in columns],
        ["item_id", "text", "answer"],
    )
    idf = np.random.default_rng(0).random((1 << 19) + 1, np.float32) + 1
    index = _BenchmarkIndex(
        table, LatentSpace(idf, np.zeros((1 << 13, 1), np.float32)), thresholds
    )

    words, expected = hash_normalized_words(texts), []
    for item_idx, length in enumerate(hash_normalized_words(table["text"]).counts):
        for text_idx in range(len(texts)) if length >= 5 else ():
            windows = (
                words.of(text_idx)[start:][: 2 * length]
                for start in range(0, words.counts[text_idx], length // 2)
            )
            candidates = (index._examine(item_idx, window) for window in windows)
            if matches := [
                evidence for evidence in candidates if evidence.convicts(thresholds)
            ]:
                expected.append(
                    (text_idx, table["item_id"][item_idx].as_py(), max(matches))
                )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(word_search, "_MATCHES_AT_ONCE", 16)
        assert sorted(index.leaks(texts)) == sorted(expected)


def test_sample_corpus_matches_substring_search(spark, medium_dir):
    def normalize(text: str) -> str:
        return " ".join(["", *re.findall(r"\w+", text.lower()), ""])

    items = [
        normalize(text)
        for (text,) in query_corpus(medium_dir, "SELECT text FROM benchmark")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in query_corpus(
            medium_dir, "SELECT doc_id, text FROM documents"
        )
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_rows(
        contaminated_documents(spark, medium_dir).select("doc_id", "contaminated"),
        expected,
    )


def test_drop_contaminated_handles_edge_case_rows_and_items(spark):
    item = " ".join(BENCHMARK_ITEMS[20][0])
    benchmark = make_df(
        spark,
        [(None, item), (None, item), (1, None), (2, ""), (3, "one")],
        "item_id long, text string",
    )
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id")]
    contaminated_rows = [
        (4, item),
        (None, item),
        (None, item),
        (99, " ".join([*generate_words(0, 200_000), item])),
    ]
    docs = with_clashing_columns(
        make_df(spark, clean_rows + contaminated_rows, DOCUMENT_SCHEMA), "item_id"
    ).coalesce(2)
    result = drop_contaminated(docs, benchmark.coalesce(1))
    assert result.dtypes == docs.dtypes
    assert_rows(result.select("doc_id", "text"), clean_rows)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(
        clean_rows + contaminated_rows
    )
