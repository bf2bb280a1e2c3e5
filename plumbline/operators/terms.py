"""Effective-dated reference data: check rows against validity intervals, and validate the intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from plumbline.operators.joins import Lookup
from plumbline.operators.sizes import choose_join_strategy
from plumbline.sources.workspace import materialize

# Sentinel end for open-ended intervals: an epoch day later than any date.
_MAX_DAY = 2**31 - 1


def find_rows_outside_intervals(
    df: DataFrame, intervals_df: DataFrame, key: str
) -> DataFrame:
    """Return the distinct rows whose ``key`` has validity intervals, none of which contains the row's ``day``.

    An interval runs from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); a null ``valid_to``
    means open-ended. ``next_valid_from`` is the key's first interval start after the day, and
    ``started`` indicates whether any of its intervals began on or before the day.

    Most rows fall in an open-ended interval, which takes only one date per key to check. Only the
    remaining rows are checked against all intervals.
    """
    open_starts_df = intervals_df.groupBy(key).agg(
        expr("min(IF(valid_to IS NULL, valid_from, NULL)) AS _open_from")
    )
    matched_df = Lookup(
        open_starts_df, [key], method=choose_join_strategy(intervals_df)
    ).join(df, "inner")
    candidates_df = materialize(
        matched_df.where("(day >= _open_from) IS NOT TRUE")
        .drop("_open_from")
        .distinct()
    )
    uncovered = Lookup(
        _find_uncovered_days(candidates_df, intervals_df, key),
        [key, "day"],
        method=choose_join_strategy(candidates_df),
    )
    return uncovered.join(candidates_df, "inner")


def count_interval_issues(df: DataFrame, key: str) -> DataFrame:
    """Count each ``key``'s intervals (``n_terms``) and how many are empty, overlap an earlier one or follow a gap.

    Empty intervals (``n_void``) contain no days, so they neither overlap nor close a gap. Intervals
    with the same start are pre-aggregated, so the window processes at most one row per calendar day.
    """
    bounds_df = df.selectExpr(
        key,
        "unix_date(valid_from) AS start",
        f"coalesce(unix_date(valid_to), {_MAX_DAY}) AS end",
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bounds_df.groupBy(key, "start")
        .agg(
            expr("count(1) AS n"),
            expr("count_if(end > start) AS n_valid"),
            expr("max(IF(end > start, end, NULL)) AS end"),
        )
        .withColumn("reach", F.max("end").over(preceding_window))
        .groupBy(key)
        .agg(
            expr("sum(n) AS n_terms"),
            expr("sum(n - n_valid) AS n_void"),
            expr(
                "sum(IF(reach > start, n_valid, greatest(n_valid - 1, 0))) AS n_overlapping"
            ),
            expr("count_if(n_valid > 0 AND reach < start) AS n_gaps"),
        )
    )


def _find_uncovered_days(
    days_df: DataFrame, intervals_df: DataFrame, key: str
) -> DataFrame:
    """Return the distinct (``key``, ``day``) pairs that no interval covers.

    Days and intervals are unioned into one timeline per key to avoid a range join. A timeline has
    at most one row per calendar day, regardless of how many rows or intervals the key has.
    """
    starts_df = intervals_df.selectExpr(
        key, "valid_from AS day", "valid_from", "valid_to", "valid_to IS NULL AS open"
    )
    timeline_df = (
        days_df.selectExpr(key, "day", "true AS asked")
        .unionByName(starts_df, allowMissingColumns=True)
        .groupBy(key, "day")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("asked", "valid_from", "valid_to", "open")
            ]
        )
    )
    as_of_window = Window.partitionBy(key).orderBy("day")
    later_days_window = (
        Window.partitionBy(key)
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        timeline_df.select(
            key,
            "day",
            "asked",
            (
                F.max("open").over(as_of_window)
                | (F.max("valid_to").over(as_of_window) > col("day"))
            ).alias("covered"),
            F.max("valid_from").over(as_of_window).isNotNull().alias("started"),
            F.min("valid_from").over(later_days_window).alias("next_valid_from"),
        )
        .where("asked AND covered IS NOT TRUE")
        .drop("asked", "covered")
    )
