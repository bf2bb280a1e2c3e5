"""Tests for joins and ordered computations on skewed data."""

from itertools import accumulate
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from plumbline.operators.changes import failure_runs
from plumbline.operators.joins import find_hot_keys, join_on, lookup
from plumbline.operators.ordering import (
    exact_percentiles,
    top_n_per_group,
    with_running_totals,
    build_range_predicates,
    with_rolling_aggregates,
)
from plumbline.operators.sizes import (
    broadcast_limit,
    fits_broadcast,
    choose_join_strategy,
)
from tests.support import (
    sort_rows,
    get_query_plan,
    collect_sorted,
    make_df,
    session_without_broadcasts,
)

GROUP_SIZES = {"large": 400, "small": 7, "single": 1, None: 30}
SERIES = {
    group: Random(size).choices(range(-50, 200), k=size)
    for group, size in GROUP_SIZES.items()
}


@pytest.fixture(scope="module")
def sliced_spark(spark):
    return session_without_broadcasts(spark)


@pytest.fixture(scope="module")
def series(sliced_spark):
    rows = [
        (group, position, value)
        for group, values in SERIES.items()
        for position, value in enumerate(values)
    ]
    return make_df(sliced_spark, "group string, turn int, value bigint", rows)


def skewed_rows(spark):
    return spark.range(6000, numPartitions=6).selectExpr(
        "id", "IF(id % 10 > 0, 7, nullif(id % 70, 0)) AS key"
    )


@pytest.mark.parametrize(
    "how, null_safe",
    [("inner", False), ("left", True), ("left_semi", True), ("left_anti", False)],
)
def test_lookup_matches_plain_join(either_spark, how, null_safe):
    skewed_df = skewed_rows(either_spark)
    lookup_df = make_df(
        either_spark,
        "key int, label string",
        [(7, "a"), (7, "b"), (10, "c"), (None, "d"), (99, "e")],
    )
    joined_df = lookup(skewed_df, lookup_df, ["key"], how, null_safe=null_safe)
    assert collect_sorted(joined_df) == collect_sorted(
        join_on(skewed_df, lookup_df, ["key"], how, null_safe=null_safe)
    )


def test_lookup_spreads_hot_key_across_partitions(spark):
    session = session_without_broadcasts(spark)
    session.conf.set("spark.sql.shuffle.partitions", "6")
    skewed_df = skewed_rows(session)
    joined_df = lookup(
        skewed_df, session.range(100).selectExpr("id AS key", "id AS label"), ["key"]
    )
    assert len(find_hot_keys(skewed_df, ["key"])) == 1
    assert "Broadcast" not in get_query_plan(joined_df)
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).agg(
        count("label").alias("size")
    )
    assert max(row.size for row in partition_sizes_df.collect()) < 3000


def test_broadcast_eligibility_depends_on_measured_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2KB")
    assert broadcast_limit(session) == 16_384
    assert fits_broadcast(session.range(100))
    assert not fits_broadcast(session.range(1000))
    assert not fits_broadcast(session.range(100).selectExpr("repeat('x', 500) AS text"))


def test_uses_sort_merge_join_when_partitions_exceed_memory(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    strategies = [
        choose_join_strategy(session.range(n_rows))
        for n_rows in (10, 3_000_000, 4_000_000)
    ]
    assert strategies == ["broadcast", "shuffle_hash", "merge"]


def test_running_totals_accumulate_across_group_slices(series):
    totals_df = with_running_totals(series, ["group"], ["turn"], {"sum": col("value")})
    assert collect_sorted(totals_df, "group", "turn", "sum", "sum_total") == sort_rows(
        (group, position, total, sum(values))
        for group, values in SERIES.items()
        for position, total in enumerate(accumulate(values))
    )


def test_rolling_window_includes_rows_from_previous_chunk(series):
    rolling_df = with_rolling_aggregates(
        series, ["group"], ["turn"], 5, {"highest": F.max("value")}, chunk_rows=8
    )
    assert collect_sorted(rolling_df, "group", "turn", "highest") == sort_rows(
        (group, position, max(values[:position][-5:], default=None))
        for group, values in SERIES.items()
        for position in range(len(values))
    )


def test_percentiles_are_exact(series):
    percents = {"low": 1, "middle": 50, "top": 100}
    assert collect_sorted(
        exact_percentiles(series, ["group"], "value", percents)
    ) == sort_rows(
        (
            group,
            len(values),
            *[
                sorted(values)[ceil(percent * len(values) / 100) - 1]
                for percent in percents.values()
            ],
        )
        for group, values in SERIES.items()
    )


def test_failure_run_can_span_all_slices(sliced_spark):
    df = sliced_spark.range(300).selectExpr(
        "'hub' AS sender", "id", "IF(id IN (4, 290), 2L, 3L) AS failed"
    )
    runs_df = failure_runs(df, ["sender"], ["id"], "failed", n_rules=3)
    assert collect_sorted(
        runs_df, "rule_no", "first.id", "last.id", "length", "next.id"
    ) == [
        (0, 0, 3, 4, 4),
        (0, 5, 289, 285, 290),
        (0, 291, 299, 9, None),
        (1, 0, 299, 300, None),
    ]


def test_top_n_per_group_applies_partial_limit_before_shuffle(series):
    assert "Partial" in get_query_plan(
        top_n_per_group(series, ["group"], [desc("value")], 3)
    )


def test_range_predicates_partition_all_rows_evenly(series):
    row_counts = [
        series.where(predicate).count()
        for predicate in build_range_predicates(series, "turn", 3)
    ]
    assert sum(row_counts) == series.count()
    assert len(row_counts) == 3 and max(row_counts) - min(row_counts) < 10
