"""Skew-aware joins to a lookup table that has few rows per key but may be of any size.

Nearly every join in this library follows that pattern: records to the registry, records to their
manifest, lines to their file's header. The right side grows with the data, and one key can account
for a large share of the left side.

The right side's size is checked first. If it is small, it is broadcast to avoid a shuffle.
Otherwise both sides are shuffled, with hot keys salted across several partitions and only their
lookup rows replicated. Adaptive query execution (AQE) alone is not enough: it doesn't split a
skewed partition if the other side has just been aggregated, or in a stateful stream.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from plumbline.functions.text import sql_name, unique_column_name
from plumbline.operators.sizes import (
    BROADCAST,
    estimated_bytes,
    fits_broadcast,
    choose_join_strategy,
    shuffle_partitions,
)
from plumbline.sources.workspace import on_disk

_SAMPLE_FRACTION = 0.01
_MAX_CACHED_SAMPLES = 64
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

_sample_cache: dict[tuple[int, ...], dict[int, int]] = {}


class Lookup:
    """A lookup table with join keys ``on``. Its size is checked once and reused across joins.

    With ``null_safe``, null keys match each other. Pass ``method`` to skip the size check when the result
    of :func:`~plumbline.operators.sizes.choose_join_strategy` is known for a table at least as large.
    """

    def __init__(
        self,
        table: DataFrame,
        on: Sequence[str],
        *,
        null_safe: bool = False,
        method: str | None = None,
    ) -> None:
        self._table = table
        self._on = list(on)
        self._null_safe = null_safe
        self._method = method or choose_join_strategy(table)

    def join(
        self, df: DataFrame, how: str = "left", *, like: DataFrame | None = None
    ) -> DataFrame:
        """Join the lookup table to ``df``, keeping the key columns of ``df``.

        Hot keys are detected by sampling. If ``df`` is a stream or expensive to compute, pass a stored
        table with a similar key distribution as ``like``. If there is no skew, such as after an
        aggregation, pass an empty table. Sampling affects partition balance, never the result.
        """
        if how not in _JOIN_TYPES:
            raise ValueError(
                f"Unsupported join type {how!r}; expected one of {', '.join(_JOIN_TYPES)}"
            )
        hot_keys = (
            {}
            if self._method == BROADCAST
            else find_hot_keys(df if like is None else like, self._on)
        )
        if not hot_keys:
            return join_on(
                df,
                self._table.hint(self._method),
                self._on,
                how,
                null_safe=self._null_safe,
            )

        # Salt by input partition ID: it separates even identical rows, and a retried task
        # assigns the same salts. It blocks predicate pushdown, so apply filters first.
        salt = unique_column_name("_salt", [*df.columns, *self._table.columns])
        key_hash = _key_hash(df.select(*self._on).schema)
        n_salts = _salt_count(hot_keys, salt)
        salted = df.withColumn(salt, key_hash).withColumn(
            salt, spark_partition_id() % n_salts
        )
        replicas = self._table.withColumn(salt, key_hash).withColumn(
            salt, explode(sequence(lit(0), n_salts - 1))
        )
        joined = join_on(
            salted,
            replicas.hint(self._method),
            [*self._on, salt],
            how,
            null_safe=self._null_safe,
        )
        return joined.drop(salt)


class ValueList:
    """Allowed values read from a table column and compared as strings. Duplicates are ignored."""

    def __init__(self, table: DataFrame, column: str) -> None:
        self._values = table.selectExpr(
            f"{_cast_to_string_sql(column)} AS _list_value"
        ).dropna()
        self._method = choose_join_strategy(self._values)
        self.fits = self._method == BROADCAST

    def reused(self) -> AbstractContextManager:
        """Return a context in which a list too large to broadcast is read and deduplicated only once."""
        return nullcontext() if self.fits else on_disk(self._values.distinct())

    def mark(
        self,
        df: DataFrame,
        column: str,
        flag_col: str,
        *,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Add a boolean ``flag_col`` that is true when ``column`` is null or in the list."""
        value = expr(_cast_to_string_sql(column))
        if self.fits:
            return df.withColumn(
                flag_col, value.isNull() | value.isin(broadcast(self._values))
            )

        key_col = unique_column_name("_list_value", df.columns)
        match_col = unique_column_name("_is_member", df.columns)
        allowed_df = (
            self._values.distinct().toDF(key_col).withColumn(match_col, lit(True))
        )
        like = None if like is None else like.select(value.alias(key_col))
        return (
            Lookup(allowed_df, [key_col], method=self._method)
            .join(df.withColumn(key_col, value), like=like)
            .withColumn(flag_col, expr(f"{key_col} IS NULL OR {match_col} IS NOT NULL"))
            .drop(key_col, match_col)
        )

    def keep_listed(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` is in the list. Assumes the column is not skewed."""
        allowed_df = self._values if self.fits else self._values.distinct()
        return df.join(
            allowed_df.hint(self._method),
            expr(f"{_cast_to_string_sql(column)} = _list_value"),
            "left_semi",
        )


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``table`` to ``df`` as a one-off lookup; see :class:`Lookup`."""
    return Lookup(table, on, null_safe=null_safe).join(df, how, like=like)


def prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` if they can be broadcast; otherwise return it unchanged.

    Use before work that is cheaper than a shuffle and whose extra results a later join discards anyway.
    """
    return (
        join_on(df, broadcast(keys_df), keys_df.columns, "left_semi")
        if fits_broadcast(keys_df)
        else df
    )


def summarize_for_keys(
    keys_df: DataFrame, df: DataFrame, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return per-key aggregates of ``df`` for only the keys in ``keys_df``.

    If the keys can be broadcast, filter before aggregating. Otherwise filter the aggregates, which is
    cheaper than shuffling the input rows.
    """
    strategy = choose_join_strategy(keys_df)
    if strategy == BROADCAST:
        return summarize(
            join_on(df, keys_df.hint(strategy), keys_df.columns, "left_semi")
        )
    return join_on(
        summarize(df), keys_df.distinct().hint(strategy), keys_df.columns, "left_semi"
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Run an inner or left (outer, semi, anti) join on shared column names, keeping the left key columns."""
    prefix = unique_column_name("_right_key_", [*left.columns, *right.columns])
    aliases = {name: f"{prefix}{position}" for position, name in enumerate(on)}
    operator = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{sql_name(name)} {operator} {alias}" for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Return a mapping from the hash of each hot key to its salt count.

    A key is hot if it would fill over a quarter of an average shuffle partition. Results are cached
    per table and join key, and reused across joins until the table's size changes.
    """
    keys_df = df.select(*on)
    n_partitions = shuffle_partitions(df.sparkSession)
    cache_key = keys_df.semanticHash(), estimated_bytes(keys_df), n_partitions
    if (hot_keys := _sample_cache.get(cache_key)) is None:
        if len(_sample_cache) >= _MAX_CACHED_SAMPLES:
            _sample_cache.clear()
        hot_keys = _sample_cache[cache_key] = (
            _sample_hot_keys(keys_df, n_partitions) if cache_key[1] else {}
        )
    return hot_keys


def _sample_hot_keys(keys_df: DataFrame, n_partitions: int) -> dict[int, int]:
    sample = keys_df.sample(fraction=_SAMPLE_FRACTION, seed=0).select(
        _key_hash(keys_df.schema).alias("key")
    )
    # At most 4 * n_partitions keys can be hot; the extra row is the rollup total.
    counts = dict(
        sample.rollup("key").count().orderBy(desc("count")).take(4 * n_partitions + 1)
    )
    cutoff = counts.pop(None, 0) / n_partitions / 4
    # A margin of two standard errors guards against false positives in small samples.
    ratios = {
        key: count / cutoff
        for key, count in counts.items()
        if count > max(1, cutoff + 2 * math.sqrt(cutoff))
    }
    # Round up to a power of four to limit the number of distinct salt counts.
    return {
        key: min(4 ** math.ceil(math.log(ratio, 4)), n_partitions)
        for key, ratio in ratios.items()
    }


def _salt_count(hot_keys: Mapping[int, int], hash_col: str) -> Column:
    cases = (
        f"WHEN {hash_col} IN ({', '.join(f'{key}L' for key in hot_keys if hot_keys[key] == n_salts)}) THEN {n_salts}"
        for n_salts in sorted(set(hot_keys.values()))
    )
    return expr(f"CASE {' '.join(cases)} ELSE 1 END")


def _key_hash(key_schema: StructType) -> Column:
    # Cast both sides to the same key types, since an int and a long hash differently.
    return xxhash64(
        *[col(sql_name(field.name)).try_cast(field.dataType) for field in key_schema]
    )


def _cast_to_string_sql(column: str) -> str:
    return f"CAST({sql_name(column)} AS STRING)"
