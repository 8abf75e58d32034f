"""Tests that the Jaccard similarity join exactly matches a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesflow.llm import jaccard_join, shingle_order
from salesflow.llm.components import connected_components
from salesflow.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicate_groups,
    suffix_bound,
)
from tests.comparing import assert_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    generate_words,
    query_corpus,
    with_clashing_columns,
    split_words,
)
from tests.samples import make_df


def brute_force(
    texts: dict[int, str | None], width: int = 5, percent: int = 75
) -> tuple[dict, list[tuple]]:
    """Return the Jaccard similarity of each linked pair, and each document's shingle count and component id."""
    tokens = {
        doc_id: split_words(ascii_lower(text or "")) for doc_id, text in texts.items()
    }
    shingles = {
        i: {
            tuple(w[pos : pos + width])
            for pos in range(max(len(w) - width + 1, bool(w)))
        }
        for i, w in tokens.items()
    }
    links, component_ids = {}, {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(sorted(texts), 2):
        intersection_size = len(shingles[left] & shingles[right])
        union_size = len(shingles[left]) + len(shingles[right]) - intersection_size
        if intersection_size and 100 * intersection_size >= percent * union_size:
            links[left, right] = intersection_size / union_size
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                doc_id: low if root == high else root
                for doc_id, root in component_ids.items()
            }
    return links, [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in texts
    ]


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate texts by randomly editing earlier ones, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [generate_words(i, rng.randint(3, 90)) for i in range(6)]
    for i in range(170):
        words = list(rng.choice(texts))
        pos = rng.randrange(len(words))
        insertion = rng.choice(
            [words[pos : pos + 1], generate_words(i, 2), rng.choice(texts)[:9]]
        )
        words[pos : pos + rng.choice([0, 1, 1, 6])] = insertion
        texts.append(words)
    corpus = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two three",
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(("seed", "width", "percent"), [(1, 5, 75), (2, 2, 90)])
def test_links_and_groups_match_brute_force(spark, at_scale, seed, width, percent):
    texts = generate_near_duplicates(seed)
    links, groups = brute_force(dict(enumerate(texts)), width, percent)
    join = JaccardJoin(
        make_documents_df(spark, texts), width, percent, block_bytes=6000
    )
    assert_rows(join.groups(), groups)

    duplicates = dict(join.copies().collect())
    assert all(
        links[original_id, duplicate_id] == 1
        for duplicate_id, original_id in duplicates.items()
    )
    assert_rows(
        join.links(),
        [
            (*pair, similarity)
            for pair, similarity in links.items()
            if duplicates.keys().isdisjoint(pair)
        ],
    )
    assert_rows(join.link_counts(), list(Counter(chain.from_iterable(links)).items()))


def test_sample_corpus_matches_brute_force(spark, small_dir):
    links, groups = brute_force(
        dict(query_corpus(small_dir, "SELECT doc_id, text FROM documents"))
    )
    n_links = Counter(chain.from_iterable(links))
    assert_rows(
        near_duplicate_groups(spark, small_dir),
        [(*row, n_links[row[0]]) for row in groups],
    )


def test_duplicates_do_not_inherit_links_through_doc_id_collision(spark):
    text_a, text_b = (" ".join(generate_words(seed, 104)) for seed in range(2))
    rows = [
        (1, text_a),
        (1, text_b),
        (2, text_a),
        (2, text_a),
        (3, text_b),
        (4, f"{text_a} more"),
        (5, text_a),
        (6, None),
        (None, text_a),
    ]
    groups = JaccardJoin(
        make_df(spark, rows, DOCUMENT_SCHEMA).coalesce(2)
    ).groups_with_link_counts()
    expected = [
        (1, 1, 4),
        (1, 1, 4),
        (2, 1, 3),
        (2, 1, 3),
        (3, 1, 1),
        (4, 1, 3),
        (5, 1, 3),
    ]
    assert_rows(groups.drop("n_shingles"), [*expected, (6, 6, 0), (None, None, 0)])


@pytest.fixture
def compared(monkeypatch) -> list[tuple]:
    """Record every id pair that the join verifies during a test."""
    verified_pairs = []
    original_verify = JaccardJoin._verified

    def verify_spy(join, pairs):
        result = original_verify(join, pairs)
        verified_pairs.extend(result.select("doc_id", "other_id").collect())
        return result

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    return verified_pairs


def test_duplicate_rows_are_compared_once_and_all_returned(
    spark, either_scale, compared
):
    text = " ".join(generate_words(0, 104))
    rows = [(1, text), (2, f"{text} more"), (None, text), (3, None)] * 30
    groups = JaccardJoin(
        make_df(spark, [*rows, (4, text), (None, "other")], DOCUMENT_SCHEMA).coalesce(2)
    ).groups()
    expected = [(1, 100, 1), (2, 101, 1), (None, 100, None), (3, 0, 3)] * 30
    assert_rows(groups, [*expected, (4, 100, 1), (None, 1, None)])
    assert compared == [(1, 2)]


def test_task_can_process_multiple_blocks_and_buckets(spark, monkeypatch):
    docs = make_documents_df(spark, generate_near_duplicates(1))
    expected = sorted(
        shingle_order.build_frequency_ordered_sets(
            docs, 5, 75, block_bytes=6000
        ).collect()
    )
    monkeypatch.setattr(shingle_order, "MAX_TASKS", 3)
    assert (
        sorted(
            shingle_order.build_frequency_ordered_sets(
                docs, 5, 75, block_bytes=6000
            ).collect()
        )
        == expected
    )


def test_large_group_needs_linear_comparisons_and_threshold_is_inclusive(
    spark, compared
):
    base_words = generate_words(0, 200)
    boundary_words = generate_words(1, 104)
    variants = [
        [*base_words[:pos], f"edit{i}", *base_words[pos + 1 :]]
        for i, pos in enumerate([*range(200)] * 2)
    ]
    # The first text has 100 shingles. The second shares 75 (exactly the threshold) and the third shares 74.
    texts = map(
        " ".join, [boundary_words, boundary_words[:79], boundary_words[26:], *variants]
    )
    groups = JaccardJoin(make_documents_df(spark, texts)).groups()
    assert_rows(groups.groupBy("component_id").count(), [(0, 2), (2, 1), (3, 400)])
    assert len(set(compared)) == len(compared) < 10 * len(variants)


def test_counts_near_duplicates_without_materializing_all_pairs(spark, monkeypatch):
    rng = random.Random(0)
    base_words = generate_words(0, 150)
    edit_positions = [
        set(rng.sample(range(150), rng.randint(1, 4))) for _ in range(400)
    ]
    texts = [
        " ".join(
            "edit" if pos in positions else word for pos, word in enumerate(base_words)
        )
        for positions in edit_positions
    ]
    links, groups = brute_force(dict(enumerate(texts)))
    n_links = Counter(chain.from_iterable(links))
    staged_dfs = []
    original_stage = jaccard_join.stage

    def stage_spy(df):
        staged_dfs.append(original_stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr(jaccard_join, "stage", stage_spy)
    result = JaccardJoin(make_documents_df(spark, texts)).groups_with_link_counts()
    assert_rows(result, [(*row, n_links[row[0]]) for row in groups])
    assert max(df.count() for df in staged_dfs) < len(links) / 4


def test_link_counts_are_independent_of_bundle_size(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BUNDLE_SETS", 4)
    long_text = " ".join(generate_words(9, 9000))
    texts = [
        *generate_near_duplicates(3),
        *(f"{long_text} ending{i}" for i in range(8)),
    ]
    links, groups = brute_force(dict(enumerate(texts)), 3, 40)
    n_links = Counter(chain.from_iterable(links))
    result = JaccardJoin(
        make_documents_df(spark, texts), 3, 40
    ).groups_with_link_counts()
    assert_rows(result, [(*row, n_links[row[0]]) for row in groups])


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = " ".join(generate_words(3, 150_000))
    retained_rows = [
        (-(2**63), long_text),
        (2, "same words"),
        (3, "a rival"),
        (4, None),
        (5, None),
        (None, "same words"),
    ]
    duplicate_rows = [
        (2**63 - 1, long_text + " more"),
        (2, "same words"),
        (3, "the rival"),
    ]
    duplicate_rows += [(6, "SAME\nwords"), (7, "the rival")]
    docs = with_clashing_columns(
        make_df(spark, retained_rows + duplicate_rows, DOCUMENT_SCHEMA), "component_id"
    )
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert_rows(
        result, [(*row, *["mine"] * (len(docs.columns) - 2)) for row in retained_rows]
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows(JaccardJoin(make_documents_df(spark, [])).groups(), [])


def test_long_chain_forms_single_connected_component(spark):
    nodes = random.Random(0).sample(range(40), 40)
    edges = make_df(
        spark,
        [*zip(nodes, nodes[1:]), (50, 50), (61, 60), (60, 61)],
        "one long, other long",
    )
    assert_rows(
        connected_components(edges), [*((node, 0) for node in range(1, 40)), (61, 60)]
    )


@settings(deadline=None)
@given(st.sets(st.integers(0, 60), min_size=1), st.sets(st.integers(0, 60), min_size=1))
def test_suffix_bound_never_underestimates_overlap(left, right):
    assert (
        len(left & right)
        <= suffix_bound(np.array(sorted(left)), np.array(sorted(right)))
        <= min(len(left), len(right))
    )
