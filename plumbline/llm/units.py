"""Represent a batch of texts as one sequence of bytes or words, the units in which repeat length is measured."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import decode, encode, regexp_replace

from plumbline.llm.ragged import chunk_by_weight, expand_ranges

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Hash words in chunks of about this many bytes so they stay in the CPU cache.
_SLICE_BYTES = 1 << 16


class Bytes:
    """A batch of texts as one byte sequence. Text ``i`` covers the units ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._data = np.frombuffer(b"".join(texts), np.uint8)
        self.bounds = np.cumsum([0, *map(len, texts)])

    def hashes(self) -> np.ndarray:
        """Return an unsigned hash per unit that depends only on the unit's content."""
        return self._data

    def symbols(self) -> np.ndarray:
        """Return a small integer code per unit, shared only by equal units within this batch."""
        return self._data

    def start(self, text_index: np.ndarray, unit: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each unit within its text."""
        return unit - self.bounds[text_index]

    def stop(self, text_index: np.ndarray, unit: np.ndarray) -> np.ndarray:
        """Return the exclusive ending byte offset of each unit within its text."""
        return unit + 1 - self.bounds[text_index]

    @staticmethod
    def first_gram(length: int) -> int:
        """Return the first-pass anchor length in units. Shorter anchors give fewer segments but more false matches."""
        return (length + 1) // 2

    @staticmethod
    def canonical(window: Column) -> Column:
        """Normalize a window so that windows with the same units compare equal."""
        return window


class Words:
    """Like :class:`Bytes`, but the units are words delimited by ASCII whitespace, which is itself ignored."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        # Pad with trailing spaces so an 8-byte read from any position in a word stays in bounds.
        self._data = np.frombuffer(b" ".join([b"", *texts, b" " * 7]), np.uint8)
        is_space = (self._data == ord(" ")) | (self._data >= ord("\t")) & (
            self._data <= ord("\r")
        )
        self._edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self._starts, self._stops = self._edges[::2], self._edges[1::2]
        self._offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self._starts, self._offsets)

    def hashes(self) -> np.ndarray:
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        sizes = self._stops - self._starts
        hashes = np.empty(len(self._starts), np.uint64)
        for low, high in chunk_by_weight(sizes, _SLICE_BYTES):
            counts = (sizes[low:high] + 7) // 8
            block_starts = np.repeat(
                self._starts[low:high], counts
            ) + 8 * expand_ranges(np.zeros_like(counts), counts)
            remaining_bytes = (
                np.repeat(self._stops[low:high], counts) - block_starts
            ).view(np.uint64)
            blocks = uint64_view[block_starts] & (
                ~np.uint64(0) >> (64 - 8 * np.minimum(remaining_bytes, 8))
            )
            hashes[low:high] = np.add.reduceat(
                mix_bits(blocks + mix_bits(remaining_bytes)), np.cumsum(counts) - counts
            )
        return hashes

    def symbols(self) -> np.ndarray:
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges) - 1, buffers
        )
        return words_and_gaps.dictionary_encode().indices.to_numpy()[::2]

    def start(self, text_index: np.ndarray, unit: np.ndarray) -> np.ndarray:
        return self._starts[unit] - self._offsets[text_index]

    def stop(self, text_index: np.ndarray, unit: np.ndarray) -> np.ndarray:
        return self._stops[unit] - self._offsets[text_index]

    @staticmethod
    def first_gram(length: int) -> int:
        return (length + 3) // 4

    @staticmethod
    def canonical(window: Column) -> Column:
        # ISO-8859-1 maps every byte to a character, so invalid UTF-8 bytes round-trip unchanged.
        return encode(
            regexp_replace(decode(window, "ISO-8859-1"), r"\s+", " "), "ISO-8859-1"
        )


Unit = type[Bytes] | type[Words]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with a multiply-xorshift step."""
    values = values * np.uint64(HASH_MULTIPLIER)
    values ^= values >> np.uint64(32)
    return values
