"""Exact set membership using a cascade of Bloom filters.

The first filter holds the member keys. The second holds the first filter's false positives within
the universe of keys that can be queried. The third holds the member keys that pass the second, and
so on until a level has no false positives. A key is a member if it passes an odd number of
consecutive levels (Larisch et al., "CRLite", 2017).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, bit_or, lit, size

from plumbline.llm.batches import map_batches, add_library_to_worker_path
from plumbline.llm.staging import stored

# Gives a false positive rate of about 1%.
_MIN_BITS_PER_KEY = 10


class CascadeTooLarge(ValueError):
    """Raised when a cascade would exceed its memory limit."""


@dataclass(frozen=True)
class BloomFilter:
    """One level of a cascade. Each level uses a different seed, so their false positives are independent."""

    words: np.ndarray
    n_hashes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, n_words: int, n_hashes: int, seed: int
    ) -> "BloomFilter":
        """Build a filter from the ``key`` column. Only the filter's words are collected to the driver."""

        def compute_bit_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for word_index, mask in _probe_positions(
                    batch["key"].to_pylist(), n_words, n_hashes, seed
                ):
                    yield pa.record_batch({"word": word_index, "mask": mask})

        masks = map_batches(
            keys.select("key"), compute_bit_masks, "word long, mask long"
        )
        merged = masks.groupBy("word").agg(bit_or("mask").alias("bits")).toArrow()
        words = np.zeros(n_words, np.int64)
        words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
        return cls(words, n_hashes, seed)

    def passes(self, keys: list[bytes]) -> np.ndarray:
        """Return a boolean mask of the keys whose probed bits are all set."""
        might_contain = np.ones(len(keys), bool)
        for word_index, mask in _probe_positions(
            keys, len(self.words), self.n_hashes, self.seed
        ):
            might_contain &= (self.words[word_index] & mask) != 0
        return might_contain


@dataclass(frozen=True)
class Cascade:
    """An exact membership test for keys in the universe it was built for."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, member_keys: DataFrame, universe: DataFrame, max_bytes: int
    ) -> "Cascade":
        """Build a cascade from two DataFrames with a binary ``key`` column. Duplicate keys are allowed.

        Uses about 2 ln(universe size / member count) + 20 bits per member key. If the cascade needs more than
        ``max_bytes``, raises :class:`CascadeTooLarge` before anything of that size is collected or broadcast.
        """
        member_keys = stored(member_keys.select("key").distinct(), "listed-keys")
        n_keys = member_keys.count()
        if not n_keys:
            return cls(())
        # Size the first level to produce no more false positives than there are member keys.
        bits_per_key = max(
            _MIN_BITS_PER_KEY,
            math.log(1 + universe.count() / n_keys) / math.log(2) ** 2,
        )
        levels: list[BloomFilter] = []
        included = member_keys
        excluded = universe.select("key")
        while n_keys:
            n_words = math.ceil(n_keys * bits_per_key / 64)
            if 8 * n_words + sum(level.words.nbytes for level in levels) > max_bytes:
                raise CascadeTooLarge(
                    f"The cascade of this list takes more than {max_bytes} bytes"
                )
            levels.append(
                BloomFilter.of(
                    included,
                    n_words,
                    round(bits_per_key * math.log(2)),
                    seed=len(levels),
                )
            )
            matches = cls((levels[-1],)).members(member_keys.sparkSession, array("key"))
            false_positives = excluded.where(size(matches) > 0)
            if len(levels) == 1:
                false_positives = _exclude_keys(false_positives, member_keys)
            included, excluded = stored(false_positives, "false-positives"), included
            n_keys = included.count()
            bits_per_key = _MIN_BITS_PER_KEY
        return cls(tuple(levels))

    def contains(self, keys: list[bytes]) -> np.ndarray:
        """Return a boolean mask of the keys that are members of the set."""
        is_member = np.zeros(len(keys), bool)
        positions = np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            might_contain = level.passes(keys)
            keys = list(compress(keys, might_contain))
            positions = positions[might_contain]
            is_member[positions] = depth % 2 == 0
        return is_member

    def members(self, spark: SparkSession, keys: Column) -> Column:
        """Filter an array column of binary keys to the set's members. Arrays and keys must be non-null."""
        add_library_to_worker_path(spark)
        broadcast_cascade = spark.sparkContext.broadcast(self)

        @arrow_udf("array<binary>")
        def filter_members(arrays: pa.Array) -> pa.Array:
            flat_keys = arrays.flatten()
            offsets = arrays.offsets.to_numpy()
            is_member = broadcast_cascade.value.contains(flat_keys.to_pylist())
            prefix_counts = np.append(0, np.cumsum(is_member)).astype(np.int32)
            return pa.ListArray.from_arrays(
                prefix_counts[offsets - offsets[0]], flat_keys.filter(is_member)
            )

        return filter_members(keys)


def _exclude_keys(keys: DataFrame, member_keys: DataFrame) -> DataFrame:
    flagged = keys.withColumn("is_listed", lit(False)).union(
        member_keys.withColumn("is_listed", lit(True))
    )
    return (
        flagged.groupBy("key")
        .agg(F.max("is_listed").alias("is_listed"))
        .where("NOT is_listed")
        .select("key")
    )


def _probe_positions(
    keys: list[bytes], n_words: int, n_hashes: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys' word indices and bit masks for each hash function, using double hashing."""
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, keys, repeat(seed))), "<i8"
    )
    hashes, stride = digests[0::2], digests[1::2]
    for _ in range(n_hashes):
        yield (hashes >> 16) % n_words, 1 << ((hashes >> 10) & 63)
        hashes = hashes + stride
