"""Fuzzy-match unknown values to known values at edit distance 1, without pairwise comparison.

Deleting one character from a string yields a *deletion key*: the deleted position and the remaining
string. Two distinct strings differ by one substitution if and only if they share a deletion key.
Insertions and deletions work similarly, using the unmodified string as the remainder. The search is
therefore an equi-join on deletion keys. The known side is pre-aggregated by key, so each probe
matches at most one row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    length,
    overlay,
    sha2,
    when,
    xxhash64,
)

from plumbline.operators.sizes import fits_broadcast, fixed_partitions
from plumbline.sources.workspace import materialize

_MAX_UNHASHED_KEY_LENGTH = 64

# Deleting either "0" from "100" gives the same string, so count only the first in a run of repeated characters.
_IS_RUN_START_SQL = "at <= 1 OR substring(value, at, 1) != substring(value, at - 1, 1)"


def find_one_edit_matches(
    unknown_df: DataFrame, known_df: DataFrame, column: str
) -> DataFrame:
    """Find the known values at edit distance 1 from each distinct unknown value.

    ``n_candidates`` is the number of matches and ``suggestion`` is the lexicographically smallest.
    An edit inserts, deletes or substitutes one code point. The two inputs must have no values in common.
    """
    unknown_df, known_df = (
        df.select(col(column).alias("value")) for df in (unknown_df, known_df)
    )
    unknown_df = materialize(
        _distinct_values(unknown_df).withColumn("value_key", _key(col("value")))
    )

    probes_df = _build_probe_keys(_filter_by_similar_length(unknown_df, known_df))
    index_df = _build_deletion_index(
        _distinct_values(_filter_by_similar_length(known_df, unknown_df))
    )
    # Skip redundant hashes: a value's insertions share one remainder, and its deletions repeat its substitutions'.
    probe_hashes_df = probes_df.where("IF(width = 0, at = 1, gap > 0)").select(
        xxhash64("rest").alias("wanted")
    )
    if fits_broadcast(probe_hashes_df):
        index_df = index_df.join(
            broadcast(probe_hashes_df), xxhash64("rest") == col("wanted"), "left_semi"
        )
    key_counts_df = index_df.groupBy("gap", "rest").agg(
        expr("count(1) AS n_all"),
        expr("count_if(starts_run) AS n_run_starts"),
        expr("min(letter) AS letter"),
    )

    matches_df = probes_df.join(key_counts_df, ["gap", "rest"])
    return (
        unknown_df.join(matches_df, "value_key", "left")
        .groupBy(col("value").alias(column))
        .agg(
            expr(
                "coalesce(sum(IF(width = 0, n_run_starts, n_all)), 0) AS n_candidates"
            ),
            F.min(overlay("value", "letter", col("at"), col("width"))).alias(
                "suggestion"
            ),
        )
    )


def _distinct_values(df: DataFrame) -> DataFrame:
    """Deduplicate non-null values and repartition, so Spark doesn't coalesce them before they are exploded."""
    return (
        df.dropna()
        .distinct()
        .repartition(fixed_partitions(df.sparkSession), xxhash64("value"))
    )


def _build_deletion_index(known_df: DataFrame) -> DataFrame:
    """Index each known value with one ``letter`` deleted at position ``gap``, and unmodified with ``gap`` 0."""
    return known_df.selectExpr(
        "value", "explode(sequence(0, length(value))) AS at"
    ).select(
        col("at").alias("gap"),
        _key(expr("IF(at = 0, value, overlay(value, '', at, 1))")).alias("rest"),
        expr("IF(at = 0, '', substring(value, at, 1)) AS letter"),
        expr(_IS_RUN_START_SQL).alias("starts_run"),
    )


def _build_probe_keys(unknown_df: DataFrame) -> DataFrame:
    """Build the index lookup keys. Each edit replaces ``width`` characters at ``at`` with the matched ``letter``."""
    return (
        unknown_df.selectExpr("*", "explode(sequence(1, length(value) + 1)) AS at")
        .selectExpr("*", "explode(array('insert', 'replace', 'delete')) AS edit")
        .where(
            f"edit = 'insert' OR at <= length(value) AND (edit = 'replace' OR {_IS_RUN_START_SQL})"
        )
        .selectExpr(
            "*",
            "IF(edit = 'insert', 0, 1) AS width",
            "IF(edit = 'delete', 0, at) AS gap",
        )
        .select(
            "value_key",
            "at",
            "width",
            "gap",
            _key(expr("overlay(value, '', at, width)")).alias("rest"),
        )
    )


def _filter_by_similar_length(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Keep values whose length is within 1 of some value's in ``other_df``, since no others can match."""
    # k distinct lengths require about k * k / 2 characters, so this is always small enough to broadcast.
    lengths_df = other_df.selectExpr(
        "explode(sequence(length(value) - 1, length(value) + 1)) AS near"
    ).distinct()
    return df.join(broadcast(lengths_df), length("value") == col("near"), "left_semi")


def _key(text: Column) -> Column:
    """Return a join key, hashing long strings so shuffle size is linear rather than quadratic in their length."""
    return when(length(text) <= _MAX_UNHASHED_KEY_LENGTH, text).otherwise(
        sha2(text, 384)
    )
