"""Split texts into segments so that identical windows get the same anchor.

A window's anchor is its minimizer: the smallest hash among the n-grams it contains (Roberts et al.,
2004). It depends only on the window's units, and adjacent windows usually share it.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from plumbline.llm.batches import byte_chunks
from plumbline.llm.ragged import run_starts
from plumbline.llm.units import HASH_MULTIPLIER, Bytes, Unit, Words, mix_bits

# Windows per slice, sized to fit in the CPU cache.
_SLICE_WINDOWS = 1 << 15


def segments(
    batches: Iterator[pa.RecordBatch], length: int, gram: int, unit: Unit
) -> Iterator[pa.RecordBatch]:
    """Segment ``(piece, data, copies)`` rows using windows of ``length`` units and anchors of ``gram`` units.

    A segment is a run of consecutive windows in one piece that share an ``anchor``. It starts at byte
    offset ``first`` and spans the ``stride`` bytes up to the next segment, plus ``overlap`` bytes. If
    two windows are identical, the ``occurrences`` of their anchor sum to at least 2.
    """
    for batch in batches:
        for start, stop in byte_chunks(batch["data"]):
            units = unit(batch["data"][start:stop].to_pylist())
            if np.diff(units.bounds).max() >= length:
                yield _build_segments(batch[start:stop], units, length, gram)


def _build_segments(
    batch: pa.RecordBatch, units: Bytes | Words, length: int, gram: int
) -> pa.RecordBatch:
    bounds = units.bounds
    change_points, anchors = _anchor_changes(units.hashes(), length, gram)

    # The texts are concatenated, so exclude windows that cross a text boundary.
    first_window = np.sort(np.append(change_points, bounds[bounds < bounds[-1]]))
    run_row = np.searchsorted(bounds, first_window, side="right") - 1
    n_windows = (
        np.minimum(
            np.append(first_window[1:], bounds[-1]), bounds[run_row + 1] - length + 1
        )
        - first_window
    )
    first_window, run_row, n_windows = (
        values[n_windows > 0] for values in (first_window, run_row, n_windows)
    )
    run_anchor = anchors[np.searchsorted(change_points, first_window, side="right") - 1]

    # In periodic text the same anchor recurs at every step. Merge a bounded number of these runs per segment.
    first_run = run_starts(
        run_row, run_anchor, (first_window - bounds[run_row]) // (length - gram + 1)
    )
    segment_row = run_row[first_run]
    next_window = first_window[first_run] + np.add.reduceat(n_windows, first_run)
    last_unit = next_window + (length - 2)
    start = units.start(segment_row, first_window[first_run])
    next_start = units.start(
        segment_row, np.minimum(next_window, bounds[segment_row + 1] - 1)
    )
    return pa.record_batch(
        {
            "piece": batch["piece"].take(segment_row),
            "first": start,
            "stride": next_start - start,
            "overlap": units.stop(segment_row, last_unit) - next_start,
            "anchor": run_anchor[first_run],
            "occurrences": np.add.reduceat(
                batch["copies"].to_numpy()[run_row], first_run, dtype=np.int64
            ),
        }
    )


def _anchor_changes(
    unit_hashes: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and anchors of windows whose anchor position differs from the previous window's."""
    position_mask = np.uint64((1 << (_SLICE_WINDOWS + length).bit_length()) - 1)
    slice_results = []
    for offset in range(0, len(unit_hashes) - length + 1, _SLICE_WINDOWS):
        unit_slice = unit_hashes[offset : offset + _SLICE_WINDOWS + length - 1]
        gram_hashes = mix_bits(
            _sliding_reduce(mix_bits(unit_slice + np.uint64(1)), gram, _extend_hash)
        )
        # Pack the position into the low bits so the sliding minimum also gives the argmin (leftmost on ties).
        keys = gram_hashes & ~position_mask | np.arange(
            len(gram_hashes), dtype=np.uint64
        )
        minima = _sliding_reduce(
            keys, length - gram + 1, lambda left, right, _: np.minimum(left, right)
        )
        windows = run_starts(minima)
        positions = (minima[windows] & position_mask).view(np.int64)
        slice_results.append(
            (
                windows + offset,
                positions + offset,
                gram_hashes[positions].view(np.int64),
            )
        )
    windows, positions, anchors = map(np.concatenate, zip(*slice_results))
    change_points = run_starts(positions)
    return windows[change_points], anchors[change_points]


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling; the two halves may overlap in the last step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered += step
    return values


def _extend_hash(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    combined = left * np.uint64(pow(HASH_MULTIPLIER, covered, 1 << 64))
    combined += right
    return combined
