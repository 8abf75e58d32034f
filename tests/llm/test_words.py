"""Tests that word and shingle hashes map one-to-one to the words and shingles of a text."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from salesflow.llm import batches
from salesflow.llm.batches import slice_batches, sum_arrays
from salesflow.llm.words import (
    hash_normalized_words,
    build_shingle_sets,
    hash_whitespace_tokens,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, split_words

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "é", "É", "\x00", " ", "\n", "\x1c", "abcdefgh", "x" * 33]
)
TEXTS = st.lists(
    st.none()
    | st.sampled_from(EDGE_CASE_TEXTS[1:])
    | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashed = hash_whitespace_tokens(pa.array(texts, pa.string()))
    expected = [list(map(ascii_lower, split_words(text))) for text in texts]
    assert hashed.counts.tolist() == list(map(len, expected))
    words = sum(expected, [])
    assert (
        len(set(words))
        == len(set(hashed.values))
        == len(set(zip(words, hashed.values, strict=True)))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, width):
    hashed = build_shingle_sets(
        hash_whitespace_tokens(pa.array(texts, pa.string())), width
    )
    tokens = [list(map(ascii_lower, split_words(text))) for text in texts]
    expected = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in tokens
    ]
    assert hashed.counts.tolist() == list(map(len, expected))
    for left_idx, left_shingles in enumerate(expected):
        for right_idx, right_shingles in enumerate(expected):
            assert len(
                np.intersect1d(hashed.of(left_idx), hashed.of(right_idx))
            ) == len(left_shingles & right_shingles)


def test_normalized_words_ignore_case_and_punctuation():
    hashed = hash_normalized_words(
        pa.array(["“École”, (WELL)—¿done?", "école well done"])
    )
    assert hashed.of(0).tolist() == hashed.of(1).tolist()


def test_slice_batches_respects_max_bytes_and_preserves_rows():
    texts = ["x" * size for size in (10, 5000, 10, 400, 400, 400)]
    slices = list(slice_batches([pa.record_batch({"text": texts})], max_bytes=1000))
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert all(batch.nbytes <= 1000 or batch.num_rows == 1 for batch in slices)


def test_sum_arrays_tree_reduces_when_partitions_exceed_fan_in(spark, monkeypatch):
    def add_batch(batch, acc):
        acc += np.bincount(batch["id"].to_numpy() % 3, minlength=4).reshape(2, 2)

    monkeypatch.setattr(batches, "_FAN_IN", 3)
    monkeypatch.setattr(batches, "_PIECE_BYTES", 16)
    assert sum_arrays(
        spark.range(100, numPartitions=7), add_batch, (2, 2), np.int64
    ).tolist() == [[34, 33], [33, 0]]
