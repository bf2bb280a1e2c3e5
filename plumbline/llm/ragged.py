"""Indexing helpers for ragged data stored in flat NumPy arrays."""

from collections.abc import Iterator

import numpy as np


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    ends = np.cumsum(lengths)
    indices = np.repeat(starts - (ends - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows. All columns must have the same length."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def chunk_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges of total weight at most ``max_weight``. An oversized item gets its own range."""
    prefix_sums = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(prefix_sums):
        offset = prefix_sums[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, offset + max_weight, side="right")),
        )
        yield start, stop
        start = stop
