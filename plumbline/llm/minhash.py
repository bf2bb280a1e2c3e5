"""Word shingling, MinHash signatures, and Bayesian candidate pruning from partial signature comparisons."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from plumbline.llm.words import iter_word_batches

VALUE_TYPE = np.dtype("<u2")
_SHINGLE_BATCH_SIZE = 1024
_COLUMN_BATCH_SIZE = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilaritySettings:
    """The similarity threshold and the MinHash LSH parameters that control recall.

    Two texts match if the Jaccard similarity of their shingle sets (``shingle_words`` consecutive words
    per shingle) is at least ``threshold``. A pair becomes a candidate if it collides in any of ``n_bands``
    bands of ``band_values`` MinHash values. Signatures are then compared ``values_per_step`` values at a
    time, and the pair is pruned once its posterior match probability falls below ``tolerance``. With the
    defaults, the false negative rate is under one in a million at the threshold, and far lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_values: int = 4
    values_per_step: int = 32
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold has to be above 0 and at most 1")

    def sketch(self, text: bytes) -> tuple[int, bytes]:
        """Return the shingle count, including duplicates, and the MinHash signature (16 bits per value)."""
        digests = b"".join(
            [
                b"".join(map(xxhash.xxh3_64_digest, words))
                for words in iter_word_batches(text)
            ]
        )
        words = np.frombuffer(digests.ljust(8 * self.shingle_words, b"\0"), "<u8")
        n_shingles = len(words) - self.shingle_words + 1
        hashes = np.zeros(n_shingles, np.uint64)
        for offset in range(self.shingle_words):
            hashes = (hashes + words[offset : offset + n_shingles]) * _HASH_MULTIPLIER
        # Force the hashes to be odd, so that each odd multiplier acts as a permutation on them.
        hashes = (hashes >> np.uint64(32)).astype(np.uint32) | 1
        batch_starts = range(0, n_shingles, _SHINGLE_BATCH_SIZE)
        minima = [
            (self._multipliers * hashes[i : i + _SHINGLE_BATCH_SIZE]).min(axis=1)
            for i in batch_starts
        ]
        return n_shingles, (np.min(minima, axis=0) >> 1).astype(VALUE_TYPE).tobytes()

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune pairs that at any step are too unlikely to reach the threshold, and return the remaining pairs."""
        matches, n_compared = np.zeros(len(left), int), 0
        for n_values, min_matches in self.matches_needed:
            values = signatures[:, n_compared:n_values]
            matches += np.count_nonzero(values[left] == values[right], axis=1)
            mask = matches >= min_matches
            left = left[mask]
            right = right[mask]
            matches = matches[mask]
            n_compared = n_values
        return left, right

    def posterior(self, matches: int, n_values: int) -> float:
        """Return the posterior probability that the similarity reaches the threshold, given a uniform prior.

        After m matches in n values, the similarity follows Beta(m + 1, n - m + 1), whose tail is a binomial sum.
        """
        n, t = n_values + 1, self.threshold
        return sum(
            math.comb(n, j) * t**j * (1 - t) ** (n - j) for j in range(matches + 1)
        )

    @cached_property
    def matches_needed(self) -> list[tuple[int, int]]:
        """For each step, the cumulative number of values compared and the minimum matches to avoid pruning."""
        total = self.n_bands * self.band_values
        steps = [*range(self.values_per_step, total, self.values_per_step), total]
        return [
            (
                n,
                next(
                    (m for m in range(n) if self.posterior(m, n) >= self.tolerance), n
                ),
            )
            for n in steps
        ]

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = range(self.n_bands * self.band_values)
        return np.array(
            [[xxhash.xxh32_intdigest(b"", seed) | 1] for seed in seeds], np.uint32
        )


class ShingleSets:
    """Exact shingle sets for a small batch of texts. Words and shingles are dictionary-encoded, not hashed."""

    def __init__(self, texts: Sequence[bytes], shingle_words: int) -> None:
        vocab = defaultdict(count(1).__next__)
        windows = []
        for text in texts:
            word_ids = np.fromiter(
                map(vocab.__getitem__, chain.from_iterable(iter_word_batches(text))),
                np.int32,
            )
            padded = np.append(
                word_ids, np.zeros(max(shingle_words - len(word_ids), 0), np.int32)
            )
            windows.append(sliding_window_view(padded, shingle_words))
        ngrams = np.ascontiguousarray(np.concatenate(windows))
        shingles = pa.Array.from_buffers(
            pa.binary(4 * shingle_words), len(ngrams), [None, pa.py_buffer(ngrams)]
        )
        text_ids = np.repeat(np.arange(len(texts)), [len(rows) for rows in windows])
        postings = np.sort(
            shingles.dictionary_encode().indices.to_numpy().astype(np.int64)
            * len(texts)
            + text_ids
        )
        shingle_ids, text_ids = np.divmod(
            postings[np.append(True, postings[1:] != postings[:-1])], len(texts)
        )
        self._sizes = np.bincount(text_ids)

        # Only shingles shared by two or more texts can be in an intersection. Each gets a bitmap column.
        is_shared = np.bincount(shingle_ids) > 1
        self._owners = text_ids[is_shared[shingle_ids]]
        self._columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        self._n_columns = int(is_shared.sum())

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity for each pair of text indices."""
        intersection = np.zeros(len(left), np.int64)
        for start in range(0, self._n_columns, _COLUMN_BATCH_SIZE):
            n_words = -(-min(_COLUMN_BATCH_SIZE, self._n_columns - start) // 64)
            batch = slice(
                *np.searchsorted(self._columns, [start, start + _COLUMN_BATCH_SIZE])
            )
            bits = np.zeros((len(self._sizes), 64 * n_words), bool)
            bits[self._owners[batch], self._columns[batch] - start] = True
            bitmaps = np.packbits(bits, axis=1).view(np.uint64)
            intersection += np.bitwise_count(bitmaps[left] & bitmaps[right]).sum(
                axis=1, dtype=np.int64
            )
        return intersection / (self._sizes[left] + self._sizes[right] - intersection)
