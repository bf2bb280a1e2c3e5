"""Tests that streaming matches batch results despite out-of-order rows, cross-batch duplicates and mid-batch crashes."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

import pytest
from pyspark.sql.functions import col, floor, rand

from plumbline.jobs.distributors import DistributorRules
from plumbline.sources.tables import SCHEMAS, Tables
from plumbline.sources.workspace import materialize
from plumbline.sql import get_job_sql
from plumbline.streaming.bursts import FailureBursts, stream_failure_bursts
from plumbline.streaming.completion import (
    DeliveryCompletion,
    stream_delivery_completion,
)
from plumbline.streaming.rates import RateComparison, stream_rate_comparison
from plumbline.streaming.routing import MessageRouting
from plumbline.streaming.runtime import LandingZone, StreamJob
from plumbline.streaming.status import DistributorStatus, stream_distributor_status
from plumbline.streaming.totals import (
    HourlyQuality,
    RuleTotals,
    stream_hourly_quality,
    stream_rule_totals,
)
from tests.support import (
    assert_matches_sql,
    counted,
    crash,
    is_cache_empty,
    query_duckdb,
    collect_sorted,
    make_df,
)

N_BATCHES = 3


class RandomBatchFeed:
    """Randomly assigns table rows to batches so that duplicates are spread across batches."""

    def __init__(self, tables: Tables, folder: str) -> None:
        self.tables, self.folder = tables, folder
        self.rules = DistributorRules.of(tables)
        self._dealt = {}

    def inbox(self, table_name: str = "distributor_rows") -> LandingZone:
        landing_zone = LandingZone(
            self.tables.spark, f"{self.folder}/inbox/{table_name}", SCHEMAS[table_name]
        )
        self._dealt[landing_zone] = materialize(
            self.tables[table_name].withColumn("batch", floor(rand(0) * N_BATCHES))
        )
        return landing_zone

    def land(self, batch_id: int) -> None:
        for landing_zone, df in self._dealt.items():
            landing_zone.land(df.where(col("batch") == batch_id).drop("batch"))

    def check(self, result_df, replay: Callable) -> None:
        assert_matches_sql(result_df, get_job_sql(replay), self.tables.folder)


class CrashCase(NamedTuple):
    """A crash scenario: the job, the table and method of its last commit per batch, and if the crash follows that commit."""

    replay: Callable
    build: Callable[[RandomBatchFeed], StreamJob]
    table: str
    method: str
    dies_after_commit: bool


CASES = [
    CrashCase(
        stream_rule_totals,
        lambda feed: RuleTotals(feed.inbox(), feed.rules, feed.folder),
        "report",
        "replace",
        True,
    ),
    CrashCase(
        stream_hourly_quality,
        lambda feed: HourlyQuality(feed.inbox(), feed.rules, feed.folder),
        "hours",
        "upsert",
        False,
    ),
    CrashCase(
        stream_failure_bursts,
        lambda feed: FailureBursts(
            feed.inbox(), feed.tables["deliveries"], feed.rules, feed.folder
        ),
        "bursts",
        "upsert",
        True,
    ),
    CrashCase(
        stream_distributor_status,
        lambda feed: DistributorStatus(
            feed.inbox(), feed.rules, feed.folder, prune_after=1
        ),
        "statuses",
        "upsert",
        False,
    ),
    CrashCase(
        stream_delivery_completion,
        lambda feed: DeliveryCompletion(
            feed.inbox(), feed.inbox("deliveries"), feed.rules, feed.folder
        ),
        "outcomes",
        "upsert",
        False,
    ),
    CrashCase(
        stream_rate_comparison,
        lambda feed: RateComparison(
            feed.inbox("rate_candidate"), feed.tables["rate_baseline"], feed.folder
        ),
        "differences",
        "append",
        False,
    ),
]


@pytest.fixture
def feed(spark, awkward_dir, tmp_path) -> RandomBatchFeed:
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return RandomBatchFeed(Tables(session, awkward_dir), str(tmp_path))


def test_messages_are_routed_once_and_retain_body_unless_accepted(feed, tmp_path):
    job = MessageRouting(feed.inbox("feed_messages"), feed.rules, feed.folder)
    for batch_id in range(N_BATCHES):
        feed.land(batch_id)
        job.catch_up()
    bodies = dict(
        query_duckdb(feed.tables.folder, "SELECT message_id, body FROM feed_messages")
    )
    routed = collect_sorted(job.results(), "message_id", "route", "body")
    assert [message_id for message_id, _, _ in routed] == sorted(bodies)
    assert all(
        body == (None if route == "accepted" else bodies[message_id])
        for message_id, route, body in routed
    )
    partition_dirs = {path.name for path in tmp_path.glob("messages/route=*")}
    assert partition_dirs == {"route=accepted", "route=quarantined", "route=corrupt"}


def test_in_order_rows_do_not_trigger_log_reads(feed, monkeypatch):
    spark = feed.tables.spark
    row_zone = feed.inbox()
    manifest_zone = feed.inbox("deliveries")
    rules = DistributorRules(make_df(spark, "distibutor_id string", [("D1",)]))
    status_job = DistributorStatus(row_zone, rules, f"{feed.folder}/status")
    completion_job = DeliveryCompletion(
        row_zone, manifest_zone, rules, f"{feed.folder}/completion"
    )
    monkeypatch.setattr(status_job.log, "read", crash)
    monkeypatch.setattr(completion_job.arrivals, "read", crash)
    manifest_zone.land(
        make_df(
            spark,
            SCHEMAS["deliveries"],
            [(1, "hub", None, datetime(2025, 1, 1), 2, None, None)],
        )
    )
    for record_id, state in (1, "PARIS"), (2, "OSLO"):
        timestamp = datetime(2025, 1, record_id)
        row_zone.land(
            make_df(
                spark,
                row_zone.schema,
                [(record_id, 1, "D1", state, "F", "40", "1", timestamp, timestamp)],
            )
        )
        status_job.catch_up()
        completion_job.catch_up()
    assert collect_sorted(status_job.results()) == [
        ("D1", 2, datetime(2025, 1, 1), 1, "watch")
    ]
    assert collect_sorted(completion_job.results()) == [
        (1, "hub", 2, 1, datetime(2025, 1, 2), "bad")
    ]


def at(hour: int) -> datetime:
    return datetime(2025, 1, 1, hour)


# Synthetic test data: nulls, empty strings, duplicates within and across batches, and an empty batch.
CLEAN_ROW = (1, 1, "D1", "PARIS", "F", "40", "1", at(1), at(5))
EDGE_CASE_BATCHES = [
    [CLEAN_ROW, CLEAN_ROW, (2, 1, None, None, None, None, None, None, at(6))],
    [],
    [
        CLEAN_ROW,
        (3, 1, "", "", "", "", "", at(1), at(2)),
        (4, 2, "D9", "PARIS", "F", "40", "1", at(3), at(6)),
    ],
]


def count_catch_up_rows(job: StreamJob) -> int:
    query = job.start(availableNow=True)
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


def test_delivery_completion_reads_each_batch_and_log_once(
    either_spark, tmp_path, monkeypatch
):
    spark = either_spark
    log_rows_read = either_spark.sparkContext.accumulator(0)
    row_zone, manifest_zone = (
        LandingZone(spark, f"{tmp_path}/{name}", SCHEMAS[name])
        for name in ("distributor_rows", "deliveries")
    )
    rules = DistributorRules(make_df(spark, "distibutor_id string", [("D1",)]))
    job = DeliveryCompletion(row_zone, manifest_zone, rules, f"{tmp_path}/job")
    read_log = job.arrivals.read
    monkeypatch.setattr(
        job.arrivals, "read", lambda: counted(read_log(), log_rows_read)
    )
    manifests = [
        (1, "hub", None, at(0), 2, None, None),
        (2, "hub", None, at(0), None, None, None),
    ]
    manifest_zone.land(make_df(spark, manifest_zone.schema, manifests))

    input_row_counts, outcomes = [], []
    for batch in EDGE_CASE_BATCHES:
        row_zone.land(make_df(spark, row_zone.schema, batch))
        input_row_counts.append(count_catch_up_rows(job))
        outcomes += collect_sorted(job.results())
    assert outcomes == [
        *[(1, "hub", 2, 1, at(6), "bad")] * 2,
        (1, "hub", 3, 2, at(5), "bad"),
    ]
    assert input_row_counts == [5, 0, 3]
    # When broadcast joins are disabled, the log is also sampled for hot keys.
    assert log_rows_read.value == (4 if rules.registered_ids.fits else 8)
    assert is_cache_empty(spark)


def test_hourly_quality_reads_each_batch_once(either_spark, tmp_path):
    row_zone = LandingZone(
        either_spark, f"{tmp_path}/rows", SCHEMAS["distributor_rows"]
    )
    rules = DistributorRules(make_df(either_spark, "distibutor_id string", [("D1",)]))
    job = HourlyQuality(row_zone, rules, f"{tmp_path}/job")
    input_row_counts = []
    for batch in EDGE_CASE_BATCHES:
        row_zone.land(make_df(either_spark, row_zone.schema, batch))
        input_row_counts.append(count_catch_up_rows(job))
    assert collect_sorted(job.results()) == [
        (at(1), 2, 1, 1, True),
        (at(3), 1, 1, 0, True),
    ]
    assert input_row_counts == [3, 0, 3]
    assert is_cache_empty(either_spark)
