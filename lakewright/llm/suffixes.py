"""Task-local steps of a sparse suffix array: sampling suffixes and matching them in sorted order.

A *window* is a word n-gram of the minimum passage length. Its *anchor* (minimiser) is the shorter n-gram inside it
with the lowest hash. Identical windows have the same anchor at the same offset, so only suffixes that start at an
anchor are kept. The *context* of such a suffix is the union of the windows that selected it.
"""

from typing import NamedTuple

import numpy as np

from lakewright.llm.arrays import sizes_to_offsets, to_row_keys

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Suffixes(NamedTuple):
    """Parallel arrays with each context's start, anchor offset and length in words, anchor hash and context hash."""

    start: np.ndarray
    lead: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    context: np.ndarray


def choose_suffixes(
    hashes: np.ndarray, text_index: np.ndarray, window_words: int, anchor_words: int
) -> Suffixes:
    """Select the suffixes that start at a minimiser, given the texts as one hash per word."""
    if len(hashes) < window_words:
        return Suffixes(*np.empty((len(Suffixes._fields), 0), np.int64))
    powers, inverses = (
        np.full(len(hashes), base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), (hashes * powers).cumsum()])
    ngram_hashes = (
        prefix_sums[anchor_words:] - prefix_sums[:-anchor_words]
    ) * inverses[: len(prefix_sums) - anchor_words]

    # Pack the position into the low bits so the minimum identifies the leftmost n-gram with the lowest hash.
    minima = (ngram_hashes & ~_POSITION_MASK) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    ngrams_per_window = window_words - anchor_words + 1
    while step := min(width, ngrams_per_window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    window_starts = np.flatnonzero(
        text_index[: len(minima)] == text_index[window_words - 1 :]
    )
    anchors = (minima[window_starts] & _POSITION_MASK).astype(np.int64)

    is_first = np.diff(anchors, prepend=-1) != 0
    is_last = np.diff(anchors, append=-1) != 0
    position = anchors[is_first]
    start = window_starts[is_first]
    end = window_starts[is_last] + window_words
    context = (prefix_sums[end] - prefix_sums[start]) * inverses[start]
    return Suffixes(
        start,
        position - start,
        end - start,
        ngram_hashes[position].view(np.int64),
        context.view(np.int64),
    )


def find_shared_windows(
    words: np.ndarray,
    anchor_offsets: np.ndarray,
    lengths: np.ndarray,
    window_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: windows that also occur in another context, and windows that occur in an earlier one.

    ``words`` holds the concatenated contexts. Both masks have one row per context and one column per possible anchor
    offset within a window. Suffixes are sorted and compared with their neighbours to find how far matches extend to
    the right; the reversed preceding words give the same for the left. Two contexts share a window if the longest
    common prefix (LCP) of every adjacent pair between them is long enough, in both directions.
    """
    anchors = sizes_to_offsets(lengths)[:-1] + anchor_offsets
    right = _SortedRuns(words, anchors, lengths - anchor_offsets, +1)
    left = _SortedRuns(words, anchors - 1, anchor_offsets, -1)
    shared = np.zeros((len(anchor_offsets), int(anchor_offsets.max()) + 1), bool)
    seen_before = np.zeros_like(shared)
    for offset in range(shared.shape[1]):
        rows = np.flatnonzero(
            (offset <= anchor_offsets)
            & (window_words - offset <= lengths - anchor_offsets)
        )
        keys = (
            left.classes(offset)[rows] * (len(anchor_offsets) + 1)
            + right.classes(window_words - offset)[rows]
        )
        _, first_indices, group_ids, counts = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )
        shared[rows, offset] = counts[group_ids] > 1
        seen_before[rows, offset] = rows[first_indices[group_ids]] < rows
    return shared, seen_before


class _SortedRuns:
    """Sort ranks and the longest common prefix (LCP) array for word sequences read in one direction."""

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, direction: int
    ):
        offsets = np.arange(int(lengths.max()) + 1)
        in_bounds = offsets < lengths[:, None]
        runs = np.where(
            in_bounds,
            words.take(starts[:, None] + direction * offsets, mode="clip") | 1,
            0,
        )
        order = np.argsort(to_row_keys(runs))
        runs = runs[order]
        self._rank = np.argsort(order)
        self._in_common = np.concatenate(
            [[0], ((runs[1:] == runs[:-1]) & (runs[1:] != 0)).argmin(axis=1)]
        )

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return an equivalence class id per sequence, grouping by the first ``prefix_length`` words."""
        return np.cumsum(self._in_common < prefix_length)[self._rank]
