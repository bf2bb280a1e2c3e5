"""Find repeated fixed-length substrings in a block of text using the Burrows-Wheeler transform (BWT).

Suffixes that share a prefix form an interval of the suffix array, and the BWT maps that interval
to the intervals of the prefix extended left by one character. Extending all intervals breadth-first
therefore visits the boundaries between adjacent suffixes in order of longest common prefix (LCP)
length (Beller et al., "Computing the Longest Common Prefix Array Based on the Burrows-Wheeler
Transform", 2013). The search stops at the target length: suffixes not yet separated by a boundary
share a prefix of that length.
"""

import numpy as np

from plumbline.llm.ragged import expand_ranges, run_starts


def find_repeat_starts(
    text: bytes | np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions that start a repeated sequence of ``length`` bytes or non-negative integers.

    Each position counts as ``weights[position]`` occurrences. Positions with weight 0 are never flagged.
    """
    symbols = np.append(np.asarray(memoryview(text)) + np.uint16(1), np.uint16(0))
    suffix_array = sort_suffixes(symbols, length)
    boundaries = np.flatnonzero(
        compute_lcp_array(symbols[suffix_array - 1], length) < length
    )
    occurrences = np.add.reduceat(np.append(weights, 0)[suffix_array], boundaries[:-1])
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffix_array] = np.repeat(occurrences > 1, np.diff(boundaries))
    return is_repeated[:-1] & (weights > 0)


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array sorted by at least the first ``depth`` symbols of each suffix.

    ``symbols`` must end in a unique 0 sentinel. A partial sort is enough for backward extension up
    to ``depth``. Each pass packs the ranks of as many consecutive segments as fit into one sort key.
    """
    ranks, sorted_depth = symbols.astype(np.int64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        n_segments, keys = 63 // rank_bits, ranks.copy()
        for segment in range(1, n_segments):
            keys <<= rank_bits
            keys[: -segment * sorted_depth] |= ranks[segment * sorted_depth :]
        suffix_array = np.argsort(keys)
        sorted_depth = sorted_depth * n_segments
        if sorted_depth >= depth:
            return suffix_array
        keys = keys[suffix_array]
        ranks[suffix_array] = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
        if ranks[suffix_array[-1]] == len(ranks) - 1:
            return suffix_array


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each BWT row's suffix with the previous one, capped at ``max_lcp``.

    The first entry and an extra trailing entry are set to -1.
    """
    n_rows = len(bwt)
    lf_mapping = np.empty(n_rows, np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(n_rows)

    # Repeats produce long runs of the same symbol, so enumerate each interval's symbols by run.
    starts = run_starts(bwt)
    ends = np.append(starts[1:], n_rows)
    row_to_run = np.repeat(np.arange(len(starts)), ends - starts)
    prev_run, next_run = _neighbours_of_same_symbol(bwt[starts])

    lcp = np.full(n_rows + 1, max_lcp, np.int32)
    lcp[[0, n_rows]] = -1
    low, high = np.array([0]), np.array([n_rows])
    for depth in range(max_lcp):
        first_run = row_to_run[low]
        last_run = row_to_run[high - 1]
        interval = np.repeat(np.arange(len(low)), last_run - first_run + 1)
        run = expand_ranges(first_run, last_run - first_run + 1)
        is_first = prev_run[run] < first_run[interval]
        is_last = next_run[run] > last_run[interval]
        # The extended intervals are disjoint, so their endpoints stay paired when sorted separately.
        low = np.sort(
            lf_mapping[np.maximum(starts[run[is_first]], low[interval[is_first]])]
        )
        high = (
            np.sort(
                lf_mapping[np.minimum(ends[run[is_last]], high[interval[is_last]]) - 1]
            )
            + 1
        )
        is_new = lcp[high] == max_lcp
        low, high = low[is_new], high[is_new]
        if not len(low):
            break
        lcp[high] = depth
    return lcp


def _neighbours_of_same_symbol(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and next index of each position's symbol, or an out-of-range sentinel if there is none."""
    order = np.argsort(symbols, kind="stable")
    matches = np.flatnonzero(symbols[order[1:]] == symbols[order[:-1]])
    prev_index = np.full(len(symbols), -1)
    next_index = np.full(len(symbols), len(symbols))
    prev_index[order[matches + 1]], next_index[order[matches]] = (
        order[matches],
        order[matches + 1],
    )
    return prev_index, next_index
