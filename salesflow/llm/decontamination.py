"""Benchmark decontamination: detect documents that contain a verbatim or paraphrased evaluation item.

Candidates are generated by comparing every corpus passage with every benchmark passage by cosine
similarity in a latent space. The words around each candidate are then verified against the full item.
A short leak can be diluted by the rest of its passage, so exact searches add every other position that
could pass verification: an item's n-grams, its answer, and enough of its rarest words close together.

Case and punctuation are ignored. Null or empty texts never match. Each row is evaluated on its own
text, regardless of its id. Items shorter than five words are ignored because they would match by
chance. Items with a null id are still matched. Other columns are not read.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from salesflow.llm import datasets
from salesflow.llm.batches import Columns, map_partitions
from salesflow.llm.frames import row_key, exclude_keys
from salesflow.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
    to_term_ids,
)
from salesflow.llm.word_search import OverlapSearch, PhraseSearch
from salesflow.llm.words import Hashes, hash_normalized_words

_MIN_ITEM_WORDS = 5
# If the benchmark provides no answer, this many trailing words of the item are treated as the answer.
_IMPLIED_ANSWER_WORDS = 4
_QUERY_BATCH_SIZE = 512
# Bytes of benchmark text per broadcast. A block takes about 60 MB including its embeddings,
# plus up to 40 bytes per word for the exact search indexes.
BENCHMARK_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for selecting candidate passages (``cosine``) and verifying the windows around them.

    A window matches an item if it contains a ``subsequence`` fraction of the item's words in order; or
    the answer plus an IDF-weighted ``question`` fraction of the question's words in any order; or
    ``run_words`` consecutive words of the item.
    """

    cosine: float = 0.3
    subsequence: float = 0.7
    question: float = 0.55
    run_words: int = 13


class MatchEvidence(NamedTuple):
    """Overlap metrics between a document window and a benchmark item."""

    subsequence: float
    question: float
    has_answer: bool
    has_run: bool

    def convicts(self, thresholds: ContaminationThresholds) -> bool:
        is_paraphrase = self.has_answer and self.question >= thresholds.question
        return (
            self.subsequence >= thresholds.subsequence or is_paraphrase or self.has_run
        )


def lcs_length(left: list[int], right: list[int]) -> int:
    """Return the longest common subsequence length, using a bit-parallel DP with one integer per row."""
    position_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(left):
        position_masks[word] |= 1 << position
    row = full_mask = (1 << len(left)) - 1
    for word in right:
        if matched := row & position_masks.get(word, 0):
            row = (row + matched | row - matched) & full_mask
    return len(left) - row.bit_count()


class _BenchmarkIndex:
    """Search index over a block of benchmark items and their passage embeddings."""

    def __init__(
        self, items: pa.Table, space: LatentSpace, thresholds: ContaminationThresholds
    ):
        self._space, self._limits = space, thresholds
        self._ids = items["item_id"].to_pylist()
        self._words = hash_normalized_words(items["text"])
        self._answer_words = hash_normalized_words(items["answer"]).counts
        passages = Passages(self._words)
        usable = self._words.counts[passages.texts] >= _MIN_ITEM_WORDS
        self._items = passages.texts[usable]
        self._first_words = passages.first_words[usable]
        # The projection retains only part of a query. Dividing by its squared norm makes the dot product
        # estimate the cosine similarity of the full vectors, so one threshold works for every rank.
        vectors = space.embed(passages)[usable]
        self._queries = vectors / np.maximum(
            np.square(vectors).sum(axis=1, keepdims=True), 1e-12
        )
        self._searches = self._exact_searches()

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int | None, MatchEvidence]]:
        """Yield the text index, item id and strongest evidence for each item found in a text."""
        words = hash_normalized_words(texts)
        starts = self._candidates(Passages(words))
        exact_hits = self._clues(words)
        for text_idx, item_idx in starts.keys() | exact_hits.keys():
            windows = self._stretches(
                item_idx,
                words.of(text_idx),
                starts[text_idx, item_idx],
                exact_hits[text_idx, item_idx],
            )
            if not self._has_enough_words(item_idx, windows):
                continue
            window_evidence = (self._examine(item_idx, window) for window in windows)
            if matches := [
                evidence
                for evidence in window_evidence
                if evidence.convicts(self._limits)
            ]:
                yield text_idx, self._ids[item_idx], max(matches)

    def _candidates(self, passages: Passages) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) pair with similar passages to the item's estimated start offsets in the text."""
        vectors = self._space.embed(passages)
        starts = defaultdict(set)
        for batch_start in range(0, len(self._queries), _QUERY_BATCH_SIZE):
            cosines = (
                vectors @ self._queries[batch_start : batch_start + _QUERY_BATCH_SIZE].T
            )
            passage_indices, query_indices = np.divmod(
                np.flatnonzero(cosines >= self._limits.cosine), cosines.shape[1]
            )
            query_indices += batch_start
            positions = (
                passages.first_words[passage_indices] - self._first_words[query_indices]
            )
            pairs = zip(
                passages.texts[passage_indices].tolist(),
                self._items[query_indices].tolist(),
                strict=True,
            )
            for pair, start in zip(pairs, positions.tolist(), strict=True):
                starts[pair].add(start)
        return starts

    def _exact_searches(self) -> tuple[PhraseSearch, OverlapSearch]:
        """Build exact searches that hit every matching window, regardless of its cosine similarity."""
        words = self._words
        ngram_size = self._limits.run_words
        lengths = words.counts
        ends = words.offsets[1:]
        item_indices = words.owners
        usable = lengths >= _MIN_ITEM_WORDS
        ngram_starts = np.flatnonzero(
            usable[item_indices]
            & (np.arange(len(item_indices)) + ngram_size <= ends[item_indices])
        )
        answer_lengths = np.array(
            [self._answer_length(item_idx) for item_idx in np.flatnonzero(usable)],
            np.int64,
        )
        widths = np.append(
            np.full(len(ngram_starts), ngram_size),
            np.minimum(answer_lengths, ngram_size),
        )
        phrase_search = PhraseSearch(
            words, np.append(ngram_starts, ends[usable] - answer_lengths), widths
        )
        # The epsilon stops rounding error from requiring an extra word. Ignored items get an unreachable minimum.
        min_lcs = np.maximum(
            np.ceil(self._limits.subsequence * lengths - 1e-6), 1
        ).astype(np.int64)
        min_overlap = np.where(usable, min_lcs, lengths + 1)
        return phrase_search, OverlapSearch(
            words, self._space.idf[to_term_ids(words.values)], min_overlap, 2 * lengths
        )

    def _clues(self, words: Hashes) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) pair to the offsets of its exact search hits in the text."""
        exact_hits = defaultdict(set)
        for search in self._searches:
            for positions, item_indices in search.find(words):
                text_indices = np.searchsorted(words.offsets, positions, "right") - 1
                for text_idx, item_idx, position in np.column_stack(
                    [
                        text_indices,
                        item_indices,
                        positions - words.offsets[text_indices],
                    ]
                ).tolist():
                    exact_hits[text_idx, item_idx].add(position)
        return exact_hits

    def _stretches(
        self,
        item_idx: int,
        text_words: np.ndarray,
        starts: set[int],
        exact_hits: set[int],
    ) -> list[np.ndarray]:
        """Return overlapping windows of twice the item's length, so that even a padded copy fits in one.

        Includes the windows around ``starts`` and every window that contains one of ``exact_hits``.
        """
        length = len(self._words.of(item_idx))
        stride = length // 2
        margin = PASSAGE_WORDS // stride + 1
        window_indices = {
            max(start // stride + shift, 0)
            for start in starts
            for shift in range(-margin, margin + 1)
        }
        for position in exact_hits:
            window_indices.update(
                range(
                    max((position - 2 * length) // stride + 1, 0),
                    position // stride + 1,
                )
            )
        return [
            text_words[window_idx * stride :][: 2 * length]
            for window_idx in window_indices
        ]

    def _has_enough_words(self, item_idx: int, windows: list[np.ndarray]) -> bool:
        """Check whether the windows could match if word order were ignored. This prunes most candidates."""
        window_words = set(np.concatenate(windows).tolist())
        is_found = bytes(
            map(window_words.__contains__, self._words.of(item_idx).tolist())
        )
        upper_bound = MatchEvidence(
            subsequence=sum(is_found) / len(is_found),
            question=1.0,
            has_answer=all(is_found[-self._answer_length(item_idx) :]),
            has_run=b"\1" * self._limits.run_words in is_found,
        )
        return upper_bound.convicts(self._limits)

    def _answer_length(self, item_idx: int) -> int:
        return int(self._answer_words[item_idx]) or _IMPLIED_ANSWER_WORDS

    def _examine(self, item_idx: int, window: np.ndarray) -> MatchEvidence:
        item_hashes = self._words.of(item_idx)
        window_words = window.tolist()
        item_words = item_hashes.tolist()
        answer_len = self._answer_length(item_idx)
        weights = dict(
            zip(
                item_words[:-answer_len],
                self._space.idf[to_term_ids(item_hashes)].tolist(),
            )
        )
        lcs_len = lcs_length(item_words, window_words)
        ngram_size = self._limits.run_words
        return MatchEvidence(
            subsequence=lcs_len / len(item_words),
            question=sum(weights[word] for word in weights.keys() & window_words)
            / (sum(weights.values()) or 1),
            has_answer=lcs_len >= answer_len
            and tuple(item_words[-answer_len:]) in _runs(window_words, answer_len),
            has_run=lcs_len >= ngram_size
            and not set(_runs(item_words, ngram_size)).isdisjoint(
                _runs(window_words, ngram_size)
            ),
        )


def _runs(words: list[int], ngram_size: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[shift:] for shift in range(ngram_size)))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    rank: int = 128,
    answer_column: str | None = None,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and leaked item: ``key``, ``item_id``, ``subsequence`` and ``has_answer``.

    ``benchmark`` has ``item_id``, ``text`` and optionally a separate answer column. It is split into
    blocks of about ``block_bytes``, each of which takes one scan of the corpus. The corpus is never shuffled.
    """
    answer = col(answer_column) if answer_column else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"),
        concat_ws(" ", "text", answer.cast("string")).alias("text"),
        answer.cast("string").alias("answer"),
    )
    space = fit_latent_space(docs, items, rank)
    n_blocks = (
        items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1
    block_id = pmod(xxhash64(*items.columns), lit(n_blocks))
    blocks = (items.where(block_id == i).distinct().toArrow() for i in range(n_blocks))
    return reduce(
        DataFrame.union,
        (
            _search_documents(docs, _BenchmarkIndex(block, space, thresholds))
            for block in blocks
        ),
    )


def _search_documents(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            if leaks := list(broadcast_index.value.leaks(batch["text"])):
                row_indices, item_ids, evidence = zip(*leaks)
                yield {
                    "key": batch["key"].take(list(row_indices)),
                    "item_id": item_ids,
                    "subsequence": [match.subsequence for match in evidence],
                    "has_answer": [match.has_answer for match in evidence],
                }

    schema = "key struct<doc_id long, text_hash long>, item_id long, subsequence double, has_answer boolean"
    return map_partitions(docs.select(row_key(), "text"), search_partition, schema)


def flag_contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return one row per document: ``doc_id``, ``contaminated``, the best-matching ``item_id`` and its ``overlap``.

    ``leaks`` is the output of ``find_leaks``. Overlap is the fraction of the item's words that appear
    in order in the document. Ties are broken by the smallest item id.
    """
    best_matches = leaks.groupBy("key").agg(
        min_by("item_id", struct(-col("subsequence"), "item_id")).alias("item_id"),
        F.max("subsequence").alias("overlap"),
    )
    joined = docs.select(row_key()).join(best_matches, "key", "left")
    contaminated = col("overlap").isNotNull().alias("contaminated")
    return joined.select(
        "key.doc_id",
        contaminated,
        "item_id",
        coalesce("overlap", lit(0.0)).alias("overlap"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    return exclude_keys(docs, find_leaks(docs, benchmark, thresholds))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and best-matching benchmark item."""
    docs = datasets.read_documents(spark, data_dir)
    return flag_contamination(
        docs, find_leaks(docs, datasets.read_benchmark(spark, data_dir))
    )
