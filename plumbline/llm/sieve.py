"""Prefilter rows by join key to avoid shuffling those that cannot match.

Deduplication affects a minority of documents, but still too many to broadcast their ids. A
size-bounded Bloom filter is broadcast instead. The subsequent join removes its false positives,
so the prefilter only affects how many rows are shuffled, never the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from plumbline.functions.text import unique_column_name
from plumbline.llm.staging import stored

_MAX_WORDS = 1 << 20
_KEYS_PER_WORD = 4
# Beyond this many keys per 64-bit word, the false positive rate would be about 50% or more.
_MAX_KEYS_PER_WORD = 32
_BITS_PER_KEY = 3


class KeyPrefilter:
    """A Bloom filter over ``keys``, a materialized single-column DataFrame.

    It is broadcast as at most 2**20 pairs of longs. If there are too many keys for that size, all rows pass.
    """

    def __init__(self, keys: DataFrame) -> None:
        n_keys = keys.count()
        self._n_words = min(n_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)
        self._words = None
        if n_keys <= self._n_words * _MAX_KEYS_PER_WORD:
            word_index, mask = self._place(keys[0])
            self._words = stored(
                keys.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits")),
                "sieve",
            )

    def possible(self, df: DataFrame, key: Column | str) -> DataFrame:
        """Return the rows whose key may be in the key set, including false positives."""
        return df if self._words is None else self._select(df, key, True)

    def impossible(self, df: DataFrame, key: Column | str) -> DataFrame:
        """Return the rows that the filter rules out, the complement of :meth:`possible`."""
        return df.limit(0) if self._words is None else self._select(df, key, False)

    def _select(
        self, df: DataFrame, key: Column | str, keep_matches: bool
    ) -> DataFrame:
        word_col = unique_column_name("_word", df.columns)
        bits_col = unique_column_name("_bits", df.columns)
        word_index, mask = self._place(key)
        might_contain = coalesce(bits_col, lit(0)).bitwiseAND(mask) == mask
        bitset = broadcast(self._words.toDF(word_col, bits_col))
        return (
            df.join(bitset, word_index == col(word_col), "left")
            .where(might_contain == keep_matches)
            .drop(word_col, bits_col)
        )

    def _place(self, key: Column | str) -> tuple[Column, Column]:
        key_hash, mask = xxhash64(key), lit(0)
        for bit in range(_BITS_PER_KEY):
            position = shiftright(key_hash, 6 * bit).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("long"), position)
            )
        return shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % self._n_words, mask
