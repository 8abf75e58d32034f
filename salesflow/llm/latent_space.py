"""Latent semantic analysis of text passages using TF-IDF vectors and a distributed randomised SVD.

Each text is split into 32-word passages with 50% overlap. Passage vectors are L2-normalised and mapped
to a fixed number of columns by signed feature hashing. Tasks exchange only fixed-size arrays, so the
passage matrix is never materialised or shuffled.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesflow.llm.batches import sum_arrays
from salesflow.llm.words import Hashes, hash_normalized_words, counts_to_offsets

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

# A term id is the top bits of a word's hash. The id's low bits select its column, and the next bit its sign.
_TERM_BITS = 19
_COLUMNS = 1 << 13
# Zero-weight term used to pad a text's last passage.
_PADDING_TERM = 1 << _TERM_BITS
_OVERSAMPLING = 8
_HALF_PASSAGE_BATCH_SIZE = 64
_GRAM_BATCH_BYTES = 6 << 20


class Passages:
    """The passages in a batch of texts. Each consists of two adjacent 16-word *halves*."""

    def __init__(self, words: Hashes):
        word_counts = words.counts
        half_counts = np.where(
            word_counts > 0, np.maximum(-(-word_counts // STRIDE), 2), 0
        )
        half_offsets = counts_to_offsets(half_counts)
        terms = np.full(half_offsets[-1] * STRIDE, _PADDING_TERM, np.int32)
        index_shifts = np.repeat(
            half_offsets[:-1] * STRIDE - words.offsets[:-1], word_counts
        )
        terms[np.arange(len(index_shifts)) + index_shifts] = to_term_ids(words.values)
        self._terms = terms.reshape(-1, STRIDE)

        text_indices = np.repeat(np.arange(len(word_counts)), half_counts)
        self._halves = np.flatnonzero(text_indices[1:] == text_indices[:-1])
        self.texts = text_indices[self._halves]
        self.first_words = (self._halves - half_offsets[self.texts]) * STRIDE

    def __len__(self) -> int:
        return len(self._halves)

    def count_terms(self, counts: np.ndarray) -> None:
        """Add each term's passage frequency to ``counts``, and the total passage count to its last entry."""
        counts[:-1] += np.bincount(self._term_counts[1], minlength=_PADDING_TERM + 1)[
            :-1
        ]
        counts[-1] += len(self)

    def project(self, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
        """Project the passages' TF-IDF vectors onto ``basis``."""
        columns = self._terms % _COLUMNS
        weights = self._weights(idf)[:, None, :]
        half_vectors = np.empty((len(columns), 1, basis.shape[1]), np.float32)
        for start in range(0, len(columns), _HALF_PASSAGE_BATCH_SIZE):
            chunk = slice(start, start + _HALF_PASSAGE_BATCH_SIZE)
            np.matmul(
                weights[chunk],
                basis.take(columns[chunk], axis=0),
                out=half_vectors[chunk],
            )
        return (
            half_vectors[self._halves, 0] + half_vectors[self._halves + 1, 0]
        ) / self._norms(idf)

    def add_gram_product(
        self, idf: np.ndarray, basis: np.ndarray, total: np.ndarray
    ) -> None:
        """Add ``A.T @ A @ basis`` to ``total``, where ``A`` is the passages' TF-IDF matrix."""
        projected = self.project(idf, basis) / self._norms(idf)
        half_vectors = np.zeros((len(self._terms), basis.shape[1]), np.float32)
        half_vectors[self._halves] = projected
        half_vectors[self._halves + 1] += projected

        columns = (self._terms.ravel() % _COLUMNS).astype(np.uint16)
        sort_order = np.argsort(columns, kind="stable")
        weights = self._weights(idf).ravel()[sort_order]
        half_indices = sort_order // STRIDE
        offsets = counts_to_offsets(np.bincount(columns)).tolist()
        for column, (start, end) in enumerate(zip(offsets, offsets[1:])):
            if start < end:
                total[column] += weights[start:end] @ half_vectors.take(
                    half_indices[start:end], axis=0
                )

    def _weights(self, idf: np.ndarray) -> np.ndarray:
        return idf[self._terms] * (1 - 2 * (self._terms // _COLUMNS & 1)).astype(
            np.float32
        )

    def _norms(self, idf: np.ndarray) -> np.ndarray:
        offsets, terms, counts = self._term_counts
        return np.sqrt(np.add.reduceat(np.square(idf[terms] * counts), offsets))[
            :, None
        ]

    @cached_property
    def _term_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sparse per-passage term frequencies as (passage start offsets, distinct term ids, counts)."""
        terms = np.hstack([self._terms[self._halves], self._terms[self._halves + 1]])
        terms.sort(axis=1)
        is_new = np.ones(terms.shape, bool)
        is_new[:, 1:] = terms[:, 1:] != terms[:, :-1]
        starts = np.flatnonzero(is_new)
        counts = np.diff(starts, append=terms.size).astype(np.float32)
        return counts_to_offsets(is_new.sum(axis=1))[:-1], terms.ravel()[starts], counts


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: passage-level ``idf`` weights, and the top right singular vectors as columns of ``basis``."""

    idf: np.ndarray
    basis: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        return passages.project(self.idf, self.basis)


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes >> (64 - _TERM_BITS)).astype(np.int32)


def fit_latent_space(
    corpus: DataFrame, queries: DataFrame, rank: int, n_passes: int = 1, seed: int = 0
) -> LatentSpace:
    """Fit a truncated SVD to the passages from the ``text`` column of ``corpus`` and ``queries``.

    Query passages are upweighted to match the total weight of the corpus, which would otherwise
    dominate. Uses randomised subspace iteration followed by the Nystrom approximation (Halko,
    Martinsson and Tropp, "Finding Structure with Randomness", 2011). The corpus is scanned once for
    frequencies and ``n_passes`` more times, after an initial iteration over the queries alone.
    """
    if not 0 < rank <= _COLUMNS - _OVERSAMPLING or n_passes < 1:
        raise ValueError(
            f"the rank must lie between 1 and {_COLUMNS - _OVERSAMPLING}, and one pass is the least"
        )
    corpus_counts = _count_terms(corpus)
    query_counts = _count_terms(queries)
    counts = corpus_counts + query_counts
    idf = (1 + np.log((1 + counts[-1]) / (1 + counts))).astype(np.float32)
    idf[_PADDING_TERM] = 0
    query_weight = max(corpus_counts[-1] / max(query_counts[-1], 1), 1)

    product = _gram_product(
        queries,
        idf,
        np.random.default_rng(seed).normal(size=(_COLUMNS, rank + _OVERSAMPLING)),
    )
    for _ in range(n_passes):
        subspace = np.linalg.qr(product).Q
        product = _gram_product(corpus, idf, subspace) + query_weight * _gram_product(
            queries, idf, subspace
        )

    eigenvalues, eigenvectors = np.linalg.eigh(subspace.T @ product)
    above_tolerance = eigenvalues > 1e-6 * eigenvalues.max()
    nystrom_factor = product @ (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    )
    basis = np.linalg.svd(nystrom_factor, full_matrices=False).U[:, :rank]
    return LatentSpace(idf, np.ascontiguousarray(basis, np.float32))


def _count_terms(texts: DataFrame) -> np.ndarray:
    def accumulate(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        Passages(hash_normalized_words(batch["text"])).count_terms(counts)

    return sum_arrays(texts.select("text"), accumulate, (_PADDING_TERM + 1,), np.int64)


def _gram_product(texts: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        (idf, np.ascontiguousarray(basis, np.float32))
    )

    def accumulate(batch: pa.RecordBatch, total: np.ndarray) -> None:
        Passages(hash_normalized_words(batch["text"])).add_gram_product(
            *broadcast_model.value, total
        )

    return sum_arrays(
        texts.select("text"), accumulate, basis.shape, np.float32, _GRAM_BATCH_BYTES
    ).astype(np.float64)
