"""Distinguish random strings from ordinary identifiers using two character-level Markov models.

Each model gives the probability of a character conditioned on the previous two. A token's score is
the per-character log-likelihood ratio of the random-string model to the identifier model. Unlike
entropy, this does not flag long identifiers just for having many distinct letters.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesflow.llm.batches import sum_arrays
from salesflow.llm.words import counts_to_offsets

ALPHABET = string.ascii_letters + string.digits + "+/_-"
# Two extra symbols represent out-of-alphabet characters and the start of a token.
_OTHER, _START = len(ALPHABET), len(ALPHABET) + 1
_NUM_SYMBOLS = len(ALPHABET) + 2
_SYMBOL_CODES = bytes(
    ALPHABET.index(chr(byte)) if chr(byte) in ALPHABET else _OTHER
    for byte in range(256)
)
# Smooth each context with this many pseudocounts plus this fraction of its observed count, distributed by
# the lower-order model, so that words from languages absent from the training data are not ruled out.
_PRIOR_CHARACTERS = 16
_PRIOR_FRACTION = 0.3


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio, in bits, of every symbol trigram."""

    log_ratios: np.ndarray

    def scores(self, tokens: Sequence[str]) -> np.ndarray:
        """Score each token in bits per character. Higher means more likely random; empty tokens score 0."""
        trigrams, token_indices = _extract_trigrams(tokens)
        lengths = np.bincount(token_indices, minlength=len(tokens))
        return np.bincount(
            token_indices, self.log_ratios[trigrams], len(tokens)
        ) / np.maximum(lengths, 1)


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit the model from trigram counts of ``token``, labelled by ``is_random``. Rows with a null in either are ignored.

    A class with no samples falls back to a uniform distribution over characters.
    """

    def count_trigrams(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        trigrams, token_indices = _extract_trigrams(batch["token"].to_pylist())
        flat_indices = (
            batch["is_random"].to_numpy()[token_indices] * _NUM_SYMBOLS**3 + trigrams
        )
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)

    labelled = samples.select(
        "token", col("is_random").cast("boolean").cast("long")
    ).dropna()
    ordinary, random = sum_arrays(
        labelled,
        count_trigrams,
        (2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS),
        np.int64,
    )
    return RandomnessModel(
        np.log2(_estimate_transitions(random) / _estimate_transitions(ordinary))
        .ravel()
        .astype(np.float32)
    )


def _estimate_transitions(counts: np.ndarray) -> np.ndarray:
    probabilities = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        context_counts = ngram_counts.sum(axis=-1, keepdims=True)
        pseudocounts = _PRIOR_CHARACTERS + _PRIOR_FRACTION * context_counts
        probabilities = (ngram_counts + pseudocounts * probabilities) / (
            context_counts + pseudocounts
        )
    return probabilities


def _extract_trigrams(tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each character of each token, the id of the trigram ending there and the token's index."""
    start_padding = bytes([_START, _START])
    padded = [
        start_padding + token.encode("ascii", "replace").translate(_SYMBOL_CODES)
        for token in tokens
    ]
    codes = np.frombuffer(b"".join(padded), np.uint8).astype(np.int64)
    ends = np.flatnonzero(codes != _START)
    token_indices = (
        np.searchsorted(counts_to_offsets(list(map(len, padded))), ends, side="right")
        - 1
    )
    return (codes[ends - 2] * _NUM_SYMBOLS + codes[ends - 1]) * _NUM_SYMBOLS + codes[
        ends
    ], token_indices
