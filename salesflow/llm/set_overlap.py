"""Exact Jaccard comparison of ordered shingle sets, either pairwise or between two small bundles of sets."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product
from typing import Self

import numpy as np
import pyarrow as pa

LINK_COUNTS_SCHEMA = "doc_id long, reached long, n_links long, is_pair boolean"

# The suffix filter splits both suffixes into this many parts, equivalent to a search depth of three.
_SUFFIX_PARTS = 8
# Above this many pairs, one matrix product is cheaper than filtering each pair separately.
_FEW_PAIRS_THRESHOLD = 9
# Shingles per matrix product. The limit bounds memory use and keeps the float sums exact.
_PRODUCT_SHINGLES = 4096


def similarity(
    left: np.ndarray, right: np.ndarray, size_sum: int, threshold_percent: int
) -> float | None:
    """Return the Jaccard similarity of two sets from their ascending shared shingles, or None below the threshold."""
    min_overlap = -(-threshold_percent * size_sum // (100 + threshold_percent))
    if suffix_bound(left, right) < min_overlap:
        return None
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return overlap / (size_sum - overlap) if overlap >= min_overlap else None


def suffix_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return an upper bound on the overlap of two ascending arrays, using a few binary searches.

    Both are split at the same pivot shingles, and each part's overlap is at most the length of its shorter side.
    """
    left_splits = np.arange(_SUFFIX_PARTS + 1) * len(left) // _SUFFIX_PARTS
    right_splits = np.append(np.searchsorted(right, left[left_splits[:-1]]), len(right))
    return int(np.minimum(np.diff(left_splits), np.diff(right_splits)).sum())


def to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    return np.split(
        lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1]
    )


@dataclass(frozen=True)
class SetBundle:
    """Sets compared as a batch. Each represents ``weights`` documents; ``is_mixed`` flags ids with multiple sets."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray
    is_mixed: np.ndarray
    shared: list[np.ndarray]

    @classmethod
    def of(cls, sets: pa.StructArray) -> Self:
        fields = (
            sets.field(name).to_numpy(zero_copy_only=False)
            for name in ("doc_id", "size", "weight", "is_mixed")
        )
        return cls(*fields, to_numpy_arrays(sets.field("shared")))


def count_links(
    left: SetBundle, right: SetBundle, threshold_percent: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``LINK_COUNTS_SCHEMA`` columns for the links between two bundles, or within one that is passed twice.

    Each linked document gets one row, where ``reached`` is the smallest id reachable through these links.
    An id with several texts may link to the same neighbour more than once, so its links are excluded from
    that row's count and emitted individually with ``is_pair`` set.
    """
    adjacency = _build_adjacency_matrix(left, right, threshold_percent) & (
        left.doc_ids[:, None] != right.doc_ids
    )
    if adjacency.any():
        yield from _count_side_links(left, right, adjacency)
        if right is not left:
            yield from _count_side_links(right, left, adjacency.T)


def _build_adjacency_matrix(
    left: SetBundle, right: SetBundle, threshold_percent: int
) -> np.ndarray:
    size_sums = left.sizes[:, None] + right.sizes
    if size_sums.size > _FEW_PAIRS_THRESHOLD:
        return (100 + threshold_percent) * _count_overlaps(
            left.shared, right.shared
        ) >= threshold_percent * size_sums
    adjacency = np.zeros(size_sums.shape, bool)
    rows, columns = map(range, adjacency.shape)
    for row, column in (
        combinations(rows, 2) if right is left else product(rows, columns)
    ):
        jaccard = similarity(
            left.shared[row],
            right.shared[column],
            size_sums[row, column],
            threshold_percent,
        )
        adjacency[row, column] = jaccard is not None
    return adjacency | adjacency.T if right is left else adjacency


def _count_overlaps(
    left_sets: list[np.ndarray], right_sets: list[np.ndarray]
) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    common = np.intersect1d(np.concatenate(left_sets), np.concatenate(right_sets))
    overlaps = np.zeros((len(left_sets), len(right_sets)), np.int64)
    for start in range(0, len(common), _PRODUCT_SHINGLES):
        shingles = common[start : start + _PRODUCT_SHINGLES]
        overlaps += (
            _build_membership_matrix(left_sets, shingles)
            @ _build_membership_matrix(right_sets, shingles).T
        ).astype(np.int64)
    return overlaps


def _build_membership_matrix(
    sets: list[np.ndarray], shingles: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            members.take(np.searchsorted(members, shingles), mode="clip") == shingles
            for members in sets
        ],
        np.float32,
    )


def _count_side_links(
    left: SetBundle, right: SetBundle, adjacency: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    is_pair = adjacency & (left.is_mixed[:, None] | right.is_mixed)
    rows, columns = np.nonzero(is_pair)
    yield left.doc_ids[rows], right.doc_ids[columns], right.weights[columns], np.ones(
        len(rows), bool
    )

    rows = np.flatnonzero(adjacency.any(axis=1))
    min_ids = _min_reachable_ids(adjacency, left.doc_ids, right.doc_ids)
    n_links = (adjacency & ~is_pair) @ right.weights
    yield left.doc_ids[rows], min_ids[rows], n_links[rows], np.zeros(len(rows), bool)


def _min_reachable_ids(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> np.ndarray:
    while True:
        right_ids = np.minimum(
            right_ids, np.where(adjacency, left_ids[:, None], right_ids).min(axis=0)
        )
        updated_ids = np.minimum(
            left_ids, np.where(adjacency, right_ids, left_ids[:, None]).min(axis=1)
        )
        if np.array_equal(updated_ids, left_ids):
            return left_ids
        left_ids = updated_ids
