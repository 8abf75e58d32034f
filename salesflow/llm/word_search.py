"""Multi-pattern search over the words of a batch of texts, with no false negatives.

Both searches return every candidate position and may include a few false positives, such as matches
that cross a text boundary. A position is an index into the batch's ``Hashes.values``.
"""

from collections.abc import Iterator

import numpy as np

from salesflow.llm.words import Hashes, counts_to_offsets

_FILTER_BITS = 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATCHES_AT_ONCE = 1 << 20


class _Postings:
    """An inverted index from hashes to pattern IDs."""

    def __init__(self, hashes: np.ndarray, pattern_ids: np.ndarray):
        order = np.argsort(hashes)
        self._hashes, counts = np.unique(hashes, return_counts=True)
        self._patterns = pattern_ids[order]
        self._offsets = counts_to_offsets(counts)
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[_top_bits(hashes)] = True

    def matches(
        self, hashes: np.ndarray, overlap: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching positions in ``hashes`` and pattern IDs, in chunks overlapping by ``overlap`` positions."""
        positions = np.flatnonzero(self._filter[_top_bits(hashes)])
        key_indices = np.searchsorted(self._hashes[:-1], hashes[positions])
        is_match = self._hashes[key_indices] == hashes[positions]
        positions = positions[is_match]
        key_indices = key_indices[is_match]
        counts = self._offsets[key_indices + 1] - self._offsets[key_indices]
        match_offsets = counts_to_offsets(counts)
        start = 0
        while start < len(positions):
            stop = min(
                np.searchsorted(match_offsets, match_offsets[start] + _MATCHES_AT_ONCE),
                len(positions),
            )
            chunk = slice(
                start,
                np.searchsorted(positions, positions[stop - 1] + overlap, "right"),
            )
            shifts = np.repeat(
                self._offsets[key_indices[chunk]] - match_offsets[chunk], counts[chunk]
            )
            pattern_ids = self._patterns[
                np.arange(match_offsets[chunk.start], match_offsets[chunk.stop])
                + shifts
            ]
            yield np.repeat(positions[chunk], counts[chunk]), pattern_ids
            start = stop


class PhraseSearch:
    """Finds word n-grams, where n-gram i is the ``widths[i]`` words at position ``starts[i]`` of ``patterns``."""

    def __init__(self, patterns: Hashes, starts: np.ndarray, widths: np.ndarray):
        self._widths = set(widths.tolist())
        hashes = np.zeros(len(starts), np.uint64)
        for width, ngram_hashes in self._runs(patterns):
            hashes[widths == width] = ngram_hashes[starts[widths == width]]
        self._postings = _Postings(hashes, patterns.owners[starts])

    def find(self, words: Hashes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and pattern IDs of matching n-grams."""
        for _, ngram_hashes in self._runs(words):
            yield from self._postings.matches(ngram_hashes)

    def _runs(self, words: Hashes) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each width and its n-gram hashes at every position. The next iteration overwrites the array."""
        hash_buffer = np.zeros(len(words.values), np.uint64)
        for width in range(1, min(max(self._widths, default=0), len(hash_buffer)) + 1):
            ngram_hashes = hash_buffer[: len(hash_buffer) - width + 1]
            ngram_hashes *= _MULTIPLIER
            ngram_hashes += words.values[width - 1 :]
            if width in self._widths:
                yield width, ngram_hashes


class OverlapSearch:
    """Finds windows of ``spans[i]`` words that may contain at least ``min_overlap[i]`` words of pattern i.

    Uses prefix filtering: a text missing at most m of a pattern's words must contain k of its m + k
    rarest words. ``rarity`` has one entry per pattern word and affects only performance.
    """

    def __init__(
        self,
        patterns: Hashes,
        rarity: np.ndarray,
        min_overlap: np.ndarray,
        spans: np.ndarray,
    ):
        self._least = np.minimum(min_overlap, min_overlap // 4 + 2)
        self._spans = spans
        pattern_ids = patterns.owners
        rarest_first = patterns.values[np.lexsort((-rarity, pattern_ids))]
        prefix_ends = patterns.offsets[1:] - min_overlap + self._least
        in_prefix = (np.arange(len(pattern_ids)) < prefix_ends[pattern_ids]) & (
            min_overlap <= patterns.counts
        )[pattern_ids]
        hashes, posting_ids = np.unique(
            [rarest_first[in_prefix], pattern_ids[in_prefix].astype(np.uint64)], axis=1
        )
        self._postings = _Postings(hashes, posting_ids.astype(np.int64))

    def find(self, words: Hashes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and pattern IDs of windows that contain k of a pattern's rarest words."""
        max_span = int(self._spans.max(initial=0))
        stride = len(words.values) + max_span
        for positions, pattern_ids in self._postings.matches(words.values, max_span):
            hits = np.sort(pattern_ids * stride + positions)
            pattern_ids, positions = np.divmod(hits, stride)
            kth_index = np.arange(len(hits)) + self._least[pattern_ids] - 1
            in_span = (kth_index < len(hits)) & (
                hits.take(kth_index, mode="clip") - hits < self._spans[pattern_ids]
            )
            yield positions[in_span], pattern_ids[in_span]


def _top_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FILTER_BITS)).view(np.int64)
