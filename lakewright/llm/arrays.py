"""NumPy helpers for ragged arrays: variable-length groups stored contiguously in one flat array."""

import numpy as np


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes) -> np.ndarray:
    """Return the group ID of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def places(sizes) -> np.ndarray:
    """Return the index of each element within its group."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def rank_within_groups(group_ids: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Return zero-based ranks within each group, ordered by ``sort_keys``. Groups need not be contiguous."""
    ranks = np.empty(len(group_ids), np.int64)
    ranks[np.lexsort((*reversed(sort_keys), group_ids))] = places(
        np.unique(group_ids, return_counts=True)[1]
    )
    return ranks


def find(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``targets`` found in ``sorted_values``, and the index of each one's first match."""
    if not len(sorted_values):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.searchsorted(sorted_values, targets)
    found = np.flatnonzero(sorted_values.take(positions, mode="clip") == targets)
    return found, positions[found]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans. Adjacent spans are not merged."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] >= max_ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [max_ends[gaps], max_ends[-1:]]
    )


def to_row_keys(matrix: np.ndarray) -> np.ndarray:
    """View each matrix row as a single key that sorts and compares bytewise."""
    return (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )
