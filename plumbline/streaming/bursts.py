"""Group invalid records into incidents, so that one outage raises one alert."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bool_or, col, expr, lit, window
from pyspark.sql.streaming import DataStreamWriter

from plumbline.jobs.distributors import DistributorRules, records, rule_numbers
from plumbline.operators.ids import SeenIds
from plumbline.operators.joins import Lookup
from plumbline.sources.commits import KeyedTable
from plumbline.sources.workspace import materialize
from plumbline.streaming.replay import StreamReplay
from plumbline.streaming.runtime import LandingZone, StreamJob, for_each_batch

_BURST_SCHEMA = "sender string, started_at timestamp_ntz, ended_at timestamp_ntz, n_bad bigint, broken bigint"


class FailureBursts(StreamJob):
    """Sessionizes each sender's invalid records into bursts, with at most ``gap_minutes`` between records.

    Bursts of every size are stored, since a late record can merge two small ones. Only those with
    at least ``min_records`` records are reported.

    Spark's session windows require a watermark and sort all of a sender's records in one task. Instead,
    each batch is pre-aggregated into tumbling windows as long as the gap, which can't span a session break.
    A sender's windows and stored bursts are then merged as intervals, with one or two intervals per window.
    """

    def __init__(
        self,
        row_source: LandingZone,
        deliveries: DataFrame,
        rules: DistributorRules,
        job_dir: str,
        gap_minutes: int = 30,
        min_records: int = 5,
    ) -> None:
        super().__init__(row_source.spark, job_dir)
        self.rows, self.rules = row_source, rules
        self.gap = f"{gap_minutes} minutes"
        self.min_records = min_records
        self.senders = Lookup(
            deliveries.select("delivery_id", "sender"), ["delivery_id"]
        )
        self.bursts = KeyedTable(
            row_source.spark,
            f"{job_dir}/bursts",
            _BURST_SCHEMA,
            ["sender", "started_at"],
        )
        self.seen = SeenIds(row_source.spark, f"{job_dir}/seen_records", "record_id")

    def writer(self) -> DataStreamWriter:
        return for_each_batch(self.rows.stream(), self._commit)

    def results(self) -> DataFrame:
        reportable_df = self.bursts.read().where(col("n_bad") >= self.min_records)
        return reportable_df.withColumn("broken_rules", rule_numbers()).drop("broken")

    def _commit(self, commit_name: str, batch_df: DataFrame) -> None:
        windowed_df = materialize(
            self._slots(self.seen.drop_seen(commit_name, batch_df))
        )
        stored_df = self.bursts.read(windowed_df.select("sender"))
        intervals_df = stored_df.withColumn("fresh", lit(False)).unionByName(
            windowed_df.withColumn("fresh", lit(True))
        )

        sender_window = Window.partitionBy("sender").orderBy("started_at", "fresh")
        preceding_window = sender_window.rowsBetween(Window.unboundedPreceding, -1)
        session_cutoff = F.max("ended_at").over(preceding_window) + expr(
            f"INTERVAL {self.gap}"
        )
        changed_intervals_df = materialize(
            intervals_df.withColumn("reach", session_cutoff)
            .withColumn(
                "burst_start",
                F.max(expr("IF(started_at <= reach, NULL, started_at)")).over(
                    sender_window
                ),
            )
            .withColumn(
                "changed",
                bool_or("fresh").over(Window.partitionBy("sender", "burst_start")),
            )
            .where("changed")
        )
        merged_df = changed_intervals_df.groupBy(
            "sender", col("burst_start").alias("started_at")
        ).agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("n_bad").alias("n_bad"),
            bit_or("broken").alias("broken"),
        )
        self.bursts.upsert(
            commit_name,
            merged_df,
            removed=changed_intervals_df.where(
                "NOT fresh AND started_at != burst_start"
            ),
        )

    def _slots(self, df: DataFrame) -> DataFrame:
        invalid_df = self.rules.flag(df.where("recorded_at IS NOT NULL")).where(
            "broken != 0"
        )
        return (
            self.senders.join(
                records(invalid_df, "delivery_id", "recorded_at", "broken"),
                "inner",
                like=df,
            )
            .groupBy("sender", window("recorded_at", self.gap))
            .agg(
                expr("min(recorded_at) AS started_at"),
                expr("max(recorded_at) AS ended_at"),
                expr("count(1) AS n_bad"),
                expr("bit_or(broken) AS broken"),
            )
            .drop("window")
        )


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each sender's invalid records into incidents, so that one outage raises one alert.

    Replays the distributor rows through :class:`FailureBursts`.
    """
    replay = StreamReplay(spark, data_dir, output_dir, "failure_bursts")
    row_source = replay.inbox("distributor_rows", in_order_of="arrived_at")
    rules = DistributorRules.of(replay.tables)
    return replay.run(
        FailureBursts(row_source, replay.tables["deliveries"], rules, replay.folder)
    )
