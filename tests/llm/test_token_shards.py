"""Tests that token shards round-trip the tokenizer's ids exactly and that their index size is near-optimal."""

import io
import math
import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesflow.errors import IncompleteWriteError
from salesflow.llm.datasets import get_vocabulary_path
from salesflow.llm.elias_fano import EliasFano
from salesflow.llm.token_shards import (
    ShardReader,
    exported_tokens,
    read_token_shards,
    write_token_shards,
)
from salesflow.llm.tokenizing import Encoder
from tests.comparing import assert_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    query_corpus,
    with_clashing_columns,
)
from tests.samples import make_df

TEXT_FRAGMENTS = [*"aZéÑßÿ×.,!' \n\x1c1", "ll", "<|endoftext|>", "<|EndOfText|>"]


def compute_reference_encoding(
    rows: list[tuple], vocabulary_path: str, end_id: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary_path)
    encoded_docs = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc_id, offset, len(token_ids), token_ids)
        for (doc_id, _), offset, token_ids in zip(rows, offsets, encoded_docs)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1)) | st.lists(st.integers(0, 5)), st.data())
def test_elias_fano_round_trips_any_range(values, data):
    values.sort()
    sequence = EliasFano.read(io.BytesIO(EliasFano.encode(values).to_bytes()))
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    assert sequence.between(start, stop).tolist() == values[start:stop]


def test_offsets_use_near_optimal_space_and_support_random_access():
    offsets = np.cumsum(np.random.default_rng(0).geometric(1 / 900, 5000))
    sequence = EliasFano.encode(offsets)
    assert 8 * len(sequence.to_bytes()) / len(offsets) < 2.2 + math.log2(
        offsets[-1] / len(offsets)
    )
    assert [
        sequence.between(i, i + 1)[0] for i in range(len(offsets))
    ] == offsets.tolist()
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.encode([2, 1])


def test_sample_corpus_round_trips(spark, small_dir):
    rows = query_corpus(small_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    expected = compute_reference_encoding(rows, get_vocabulary_path(), 2)
    checksums = [
        (*metadata, zlib.crc32(np.array(token_ids, "<u4").tobytes()))
        for *metadata, token_ids in expected
    ]
    assert_rows(exported_tokens(spark, small_dir), checksums)


@pytest.mark.parametrize(
    ("vocabulary", "by_word", "end_id"),
    [("word_bpe_49k", True, 2), ("byte_bpe_50k", False, 70_000)],
)
def test_edge_case_rows_round_trip_across_multiple_shards(
    spark, tmp_path, at_scale, vocabulary, by_word, end_id
):
    vocabulary_path = os.path.join(os.environ["TOKENIZER_DIR"], f"{vocabulary}.json")
    rows = [
        (-(2**63), "first"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
    ]
    rows += [
        (51, " ".join(generate_words(0, 50_000))),
        (2**63 - 1, "last"),
        (None, "no id"),
    ]
    docs = with_clashing_columns(
        make_df(spark, random.Random(0).sample(rows, len(rows)), DOCUMENT_SCHEMA),
        "text_hash",
        "start",
    )
    output_path = str(tmp_path / "my tokens")
    write_token_shards(
        docs, output_path, vocabulary_path, end_id, by_word, shard_tokens=5
    )
    assert_rows(
        read_token_shards(spark, output_path),
        compute_reference_encoding(rows, vocabulary_path, end_id),
    )
    with pytest.raises(FileExistsError):
        write_token_shards(docs, output_path, vocabulary_path, end_id)


def test_by_word_encoding_rejects_whitespace_preserving_vocabulary():
    with pytest.raises(ValueError, match="word by word"):
        Encoder(
            Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
                encoding="utf-8"
            ),
            by_word=True,
        )


@pytest.fixture(scope="module")
def encoders() -> list[Encoder]:
    return [
        Encoder(Path(get_vocabulary_path()).read_text(encoding="utf-8"), by_word)
        for by_word in (False, True)
    ]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)))
def test_by_word_encoding_matches_full_text_encoding(encoders, fragments):
    full_text, by_word = (
        encoder.encode(pa.array(["".join(fragments), None, " a "]))
        for encoder in encoders
    )
    assert [part.tolist() for part in by_word] == [part.tolist() for part in full_text]


def test_ignores_orphaned_shards_and_detects_truncation(spark, tmp_path):
    rows = [(-(2**63), "a b"), (2**63 - 1, "c")]
    write_token_shards(
        make_df(spark, rows, DOCUMENT_SCHEMA),
        str(tmp_path / "tokens"),
        get_vocabulary_path(),
        end_id=2,
    )
    (shard_path,) = (tmp_path / "tokens" / "shards").glob("*.bin")
    # Simulate a partial shard left behind by a failed task.
    shard_path.with_name("00000000-00000-lost.bin").write_bytes(b"half a shard")
    expected = compute_reference_encoding(rows, get_vocabulary_path(), 2)
    assert_rows(read_token_shards(spark, str(tmp_path / "tokens")), expected)

    reader = ShardReader(f"file:{shard_path.with_suffix('')}")
    assert (reader.doc_ids(1, 2), reader.tokens(1, 2).tolist()) == (
        [2**63 - 1],
        expected[1][-1],
    )
    shard_path.write_bytes(shard_path.read_bytes()[:-1])
    with pytest.raises(IncompleteWriteError):
        reader.tokens(1, 2)
