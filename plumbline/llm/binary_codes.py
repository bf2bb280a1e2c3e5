"""Binary quantisation of vectors, and multi-index hashing to find all codes within a Hamming radius."""

from dataclasses import dataclass
from functools import cache

import numpy as np

from plumbline.llm.ragged import expand_ranges

_ROTATION_STEPS = 30


@dataclass(frozen=True)
class Coder:
    """Encodes a unit vector as the signs of its centred and rotated coordinates."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_bits: int, seed: int = 0) -> "Coder":
        """Learn rotations that minimise the sample's quantisation error, using iterative quantisation (ITQ).

        See Gong and Lazebnik, 2011. With fewer bits than dimensions, the principal components are
        rotated. With more, several rotations are learned, each from a different random initialisation.
        """
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        centred = sample - centre
        n_components = min(n_bits, sample.shape[1])
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -n_components:]
        reduced, blocks = centred @ components, []
        for _ in range(-(-n_bits // n_components)):
            rotation = np.linalg.qr(rng.standard_normal((n_components, n_components))).Q
            for _ in range(_ROTATION_STEPS):
                # Adding the current rotation preserves directions that a small sample leaves unconstrained.
                u, _, vt = np.linalg.svd(
                    reduced.T @ np.sign(reduced @ rotation) + rotation
                )
                rotation = u @ vt
            blocks.append(components @ rotation)
        return cls(centre, np.hstack(blocks)[:, :n_bits])

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of booleans."""
        return (vectors - self.centre) @ self.projection > 0

    def radius(
        self, left: np.ndarray, right: np.ndarray, n_stddevs: float
    ) -> np.ndarray:
        """Estimate a Hamming radius covering nearly all vectors as close as the given pairs of unit vectors.

        Each bit differs with probability angle / pi, so the Hamming distance is approximately binomial.
        """
        left = left - self.centre
        right = right - self.centre
        n_bits = self.projection.shape[1]
        norm_products = np.linalg.norm(left, axis=-1) * np.linalg.norm(right, axis=-1)
        flip_prob = (
            np.arccos(
                np.clip(
                    (left * right).sum(axis=-1) / np.maximum(norm_products, 1e-20),
                    -1,
                    1,
                )
            )
            / np.pi
        )
        return np.ceil(
            n_bits * flip_prob
            + n_stddevs * np.sqrt(1 + n_bits * flip_prob * (1 - flip_prob))
        ).astype(int)


class Codes:
    """Binary codes, stored both as packed 64-bit words and as ``n_tables`` substrings."""

    def __init__(self, bits: np.ndarray, n_tables: int) -> None:
        self.substring_bits = bits.shape[1] // n_tables
        self.substrings = (
            bits.reshape(len(bits), n_tables, -1)
            @ (1 << np.arange(self.substring_bits))
        ).T.copy()
        padded_bits = np.pad(bits, [(0, 0), (0, -bits.shape[1] % 64)])
        self._words = np.packbits(padded_bits, axis=1).view(np.uint64).T.copy()

    def distances(
        self, rows: np.ndarray, other: "Codes", other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the Hamming distance for each pair of codes indexed by ``rows`` and ``other_rows``."""
        total = np.zeros(len(rows), np.uint16)
        for words, other_words in zip(self._words, other._words):
            total += np.bitwise_count(words[rows] ^ other_words[other_rows])
        return total


class MultiIndex:
    """An index with one hash table per code substring (Norouzi et al., "Fast Search in Hamming Space", 2012).

    With m tables, search step s probes table s % m for substrings that differ from the query's in
    exactly s // m bits. By the pigeonhole principle, a code not found in steps 0 to r differs from
    the query in more than r bits.
    """

    def __init__(self, codes: Codes) -> None:
        self._n_bits = codes.substring_bits
        self._rows = np.argsort(codes.substrings, axis=1, kind="stable")
        self._sizes = np.stack(
            [
                np.bincount(keys, minlength=1 << self._n_bits)
                for keys in codes.substrings
            ]
        )
        self._starts = np.cumsum(self._sizes, axis=1) - self._sizes

    def probe(
        self, queries: Codes, query_indices: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (query, row) index pairs found for ``query_indices`` at this search step."""
        n_flips, table = divmod(step, len(self._rows))
        buckets = queries.substrings[table, query_indices, None] ^ _masks_with_popcount(
            self._n_bits, n_flips
        )
        bucket_sizes = self._sizes[table][buckets]
        positions = expand_ranges(
            self._starts[table][buckets.ravel()], bucket_sizes.ravel()
        )
        return (
            np.repeat(query_indices, bucket_sizes.sum(axis=1)),
            self._rows[table][positions],
        )


@cache
def _masks_with_popcount(n_bits: int, n_set: int) -> np.ndarray:
    return np.flatnonzero(np.bitwise_count(np.arange(1 << n_bits)) == n_set)
