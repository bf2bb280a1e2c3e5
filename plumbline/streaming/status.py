"""Maintain a live status for every registered distributor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from plumbline.jobs.distributors import DistributorRules, flag_value_violations
from plumbline.operators.ids import SeenIds
from plumbline.operators.joins import lookup
from plumbline.operators.ordering import build_min_max_filter
from plumbline.sources.commits import AppendTable, KeyedTable
from plumbline.sources.tables import DISTRIBUTOR_ID
from plumbline.sources.workspace import materialize
from plumbline.streaming.replay import StreamReplay
from plumbline.streaming.runtime import LandingZone, StreamJob, for_each_batch

_RECORD_SCHEMA = (
    f"{DISTRIBUTOR_ID} string, recorded_at timestamp_ntz, record_id bigint, bad boolean"
)
_ORDER_KEY_TYPE = "struct<recorded_at: timestamp_ntz, record_id: bigint>"
_STATUS_SCHEMA = f"{DISTRIBUTOR_ID} string, last_clean {_ORDER_KEY_TYPE}, last_bad {_ORDER_KEY_TYPE}, n_bad bigint, status string"
_ORDER_KEY_SQL = "struct(recorded_at, record_id)"


class DistributorStatus(StreamJob):
    """Counts each distributor's invalid records since its last valid one, and suspends it at ``suspend_threshold``.

    Records are ordered by ``recorded_at`` and ``record_id``, regardless of arrival order. The new state can
    usually be derived from the batch and the stored state. But a late valid record can fall between invalid
    ones, so those are retained in a log rather than in per-key state, which the house account (a hot key)
    would overflow. The log is read only in that case, and only for the affected time range. Every
    ``prune_after`` commits, records superseded by a valid one and those with unregistered IDs are pruned.
    """

    def __init__(
        self,
        row_source: LandingZone,
        rules: DistributorRules,
        job_dir: str,
        suspend_threshold: int = 3,
        prune_after: int = 16,
    ) -> None:
        super().__init__(row_source.spark, job_dir)
        self.rows, self.rules = row_source, rules
        self.suspend_at = suspend_threshold
        self.prune_after = prune_after
        self.log = AppendTable(
            row_source.spark, f"{job_dir}/recent_records", _RECORD_SCHEMA
        )
        self.statuses = KeyedTable(
            row_source.spark, f"{job_dir}/statuses", _STATUS_SCHEMA, [DISTRIBUTOR_ID]
        )
        self.seen = SeenIds(row_source.spark, f"{job_dir}/seen_records", "record_id")

    def writer(self) -> DataStreamWriter:
        flagged_df = flag_value_violations(
            self.rows.stream().dropna(subset=[DISTRIBUTOR_ID, "recorded_at"])
        )
        events_df = flagged_df.selectExpr(
            DISTRIBUTOR_ID, "recorded_at", "record_id", "broken != 0 AS bad"
        )
        return for_each_batch(events_df, self._commit)

    def results(self) -> DataFrame:
        return self.statuses.read().selectExpr(
            DISTRIBUTOR_ID,
            "greatest(last_bad, last_clean).record_id AS last_record_id",
            "last_clean.recorded_at AS last_clean_at",
            "n_bad AS n_bad_since",
            "status",
        )

    def _commit(self, commit_name: str, batch_df: DataFrame) -> None:
        if commit_name in self.statuses.commit_names():
            return
        self.log.append(
            commit_name, _compact_events(self.seen.drop_seen(commit_name, batch_df))
        )
        status_sql = f"CASE WHEN n_bad = 0 THEN 'ok' WHEN n_bad < {self.suspend_at} THEN 'watch' ELSE 'suspended' END"
        self.statuses.upsert(
            commit_name,
            self._standings(self.log.read_commit(commit_name)).withColumn(
                "status", expr(status_sql)
            ),
        )
        if len(self.log.commit_names()) % self.prune_after == 0:
            self.log.replace(
                f"{commit_name}-pruned",
                _get_bad_since_last_clean(self.log.read(), self.statuses.read()),
            )

    def _standings(self, new_events_df: DataFrame) -> DataFrame:
        """Compute the updated state of the registered distributors affected by the new events."""
        latest_valid_df = new_events_df.groupBy(DISTRIBUTOR_ID).agg(
            expr(f"max({_ORDER_KEY_SQL}) FILTER (WHERE NOT bad) AS new_clean")
        )
        state_df = materialize(
            self.rules.registered(latest_valid_df)
            .join(
                self.statuses.read(new_events_df.select(DISTRIBUTOR_ID)),
                DISTRIBUTOR_ID,
                "left",
            )
            .withColumn(
                "moved", expr("NOT greatest(new_clean, last_clean) <=> last_clean")
            )
            .selectExpr(
                DISTRIBUTOR_ID,
                "greatest(new_clean, last_clean) AS last_clean",
                "last_bad",
                "IF(moved, 0, nvl(n_bad, 0)) AS n_bad",
                "(moved AND last_bad > new_clean) IS TRUE AS recount",
            )
        )
        invalid_df = _get_bad_since_last_clean(
            new_events_df, state_df.where("NOT recount")
        )
        recount_df = state_df.where("recount")
        if not recount_df.isEmpty():
            time_bounds_df = recount_df.selectExpr(
                "explode(array(last_clean.recorded_at, last_bad.recorded_at)) AS recorded_at"
            )
            time_range_filter = build_min_max_filter(
                time_bounds_df.union(new_events_df.select("recorded_at")), "recorded_at"
            )
            invalid_df = invalid_df.union(
                _get_bad_since_last_clean(
                    self.log.read().where(time_range_filter), recount_df
                )
            )
        return (
            invalid_df.selectExpr(
                DISTRIBUTOR_ID, f"{_ORDER_KEY_SQL} AS last_bad", "1L AS n_bad"
            )
            .unionByName(state_df, allowMissingColumns=True)
            .groupBy(DISTRIBUTOR_ID)
            .agg(
                *[F.max(name).alias(name) for name in ("last_clean", "last_bad")],
                F.sum("n_bad").alias("n_bad"),
            )
        )


def stream_distributor_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live status per distributor, suspending it after three consecutive invalid records.

    Replays the distributor rows through :class:`DistributorStatus`.
    """
    replay = StreamReplay(spark, data_dir, output_dir, "distributor_status")
    row_source = replay.inbox("distributor_rows", in_order_of="arrived_at")
    return replay.run(
        DistributorStatus(row_source, DistributorRules.of(replay.tables), replay.folder)
    )


def _compact_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate invalid records and keep only the latest valid record per distributor."""
    return (
        events_df.groupBy(DISTRIBUTOR_ID, "bad", expr("IF(bad, record_id, NULL)"))
        .agg(expr(f"max({_ORDER_KEY_SQL}) AS turn"))
        .select(DISTRIBUTOR_ID, "turn.*", "bad")
    )


def _get_bad_since_last_clean(events_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return the invalid records after ``last_clean`` for each distributor in ``state_df``."""
    joined_df = lookup(
        events_df.where("bad"),
        state_df.select(DISTRIBUTOR_ID, "last_clean"),
        [DISTRIBUTOR_ID],
        "inner",
    )
    return joined_df.where(f"last_clean IS NULL OR {_ORDER_KEY_SQL} > last_clean").drop(
        "last_clean"
    )
