"""Streaming data quality metrics: running totals per rule and hourly counts by event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, window
from pyspark.sql.streaming import DataStreamWriter

from plumbline.functions.results import match_ratio, rule_result
from plumbline.jobs.distributors import DistributorRules
from plumbline.operators.ids import SeenIds
from plumbline.sources.commits import AppendTable, KeyedTable
from plumbline.sources.tables import FILE_COLUMNS
from plumbline.sources.workspace import on_disk
from plumbline.streaming.replay import StreamReplay
from plumbline.streaming.runtime import LandingZone, StreamJob, for_each_batch


class RuleTotals(StreamJob):
    """Incrementally updates the seventeen-rule report. Duplicates are counted, and the report is the only state."""

    def __init__(self, rows: LandingZone, rules: DistributorRules, folder: str) -> None:
        super().__init__(rows.spark, folder)
        self.rows, self.rules = rows, rules
        self.report = AppendTable(
            rows.spark,
            f"{folder}/report",
            "rule_no int, n_rows bigint, n_match bigint, ratio double, result string",
        )

    def writer(self) -> DataStreamWriter:
        return for_each_batch(self.rows.stream().select(*FILE_COLUMNS), self._commit)

    def results(self) -> DataFrame:
        return self.report.read()

    def _commit(self, commit_name: str, batch_df: DataFrame) -> None:
        totals_df = (
            self.rules.count(batch_df)
            .where("n_total > 0")
            .unionByName(self.report.read(), allowMissingColumns=True)
            .groupBy("rule_no")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_match").alias("n_match"))
        )
        self.report.replace(
            commit_name,
            totals_df.withColumns({"ratio": match_ratio(), "result": rule_result()}),
        )


class HourlyQuality(StreamJob):
    """Counts total, invalid and late records per hourly window of ``recorded_at``, and upserts the changed windows.

    A record is late if it arrives more than ``grace_hours`` after its window ends; it is still counted in that
    window. A window is flagged with an alert if more than ``alert_percent`` percent of its records are invalid.
    """

    def __init__(
        self,
        rows: LandingZone,
        rules: DistributorRules,
        folder: str,
        grace_hours: int = 2,
        alert_percent: int = 20,
    ) -> None:
        super().__init__(rows.spark, folder)
        self.rows, self.rules = rows, rules
        self.grace_hours = grace_hours
        self.alert_percent = alert_percent
        schema = "hour_start timestamp_ntz, n_records bigint, n_bad bigint, n_late bigint, alert boolean"
        self.hours = KeyedTable(rows.spark, f"{folder}/hours", schema, ["hour_start"])
        self.seen = SeenIds(rows.spark, f"{folder}/seen_records", "record_id")

    def writer(self) -> DataStreamWriter:
        return for_each_batch(self.rows.stream(), self._commit)

    def results(self) -> DataFrame:
        return self.hours.read()

    def _commit(self, commit_name: str, batch_df: DataFrame) -> None:
        # Materialize the micro-batch: Spark applies no pushdown to it, so each use would rescan its files in full.
        with on_disk(
            batch_df.select("record_id", *FILE_COLUMNS, "recorded_at", "arrived_at")
        ) as records_df:
            self.hours.upsert(
                commit_name,
                self._changed_hours(self.seen.drop_seen(commit_name, records_df)),
            )

    def _changed_hours(self, new_records_df: DataFrame) -> DataFrame:
        """Return updated totals for the hourly windows affected by the previously unseen records."""
        windowed_df = (
            new_records_df.withColumn("hour", window("recorded_at", "1 hour"))
            .withColumn("hour_start", col("hour.start"))
            .withColumn(
                "late",
                expr(f"arrived_at > hour.end + INTERVAL {self.grace_hours} HOURS"),
            )
        )
        increments_df = self.rules.patterns(
            windowed_df, "hour_start", "late"
        ).selectExpr(
            "hour_start",
            "n AS n_records",
            "IF(broken != 0, n, 0) AS n_bad",
            "IF(late, n, 0) AS n_late",
            "true AS fresh",
        )
        updated_df = (
            increments_df.unionByName(self.hours.read(), allowMissingColumns=True)
            .groupBy("hour_start")
            .agg(
                bool_or("fresh").alias("fresh"),
                *[F.sum(c).alias(c) for c in ("n_records", "n_bad", "n_late")],
            )
            .where("fresh")
        )
        return updated_df.withColumn(
            "alert", expr(f"100 * n_bad > {self.alert_percent} * n_records")
        )


def stream_rule_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the seventeen-rule report on each micro-batch and return the final report.

    The distributor rows are replayed through :class:`RuleTotals`.
    """
    replay = StreamReplay(spark, data_dir, output_dir, "rule_totals")
    landing_zone = replay.inbox("distributor_rows", in_order_of="arrived_at")
    return replay.run(
        RuleTotals(landing_zone, DistributorRules.of(replay.tables), replay.folder)
    )


def stream_hourly_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stream and count invalid and late records per hourly event-time window.

    The distributor rows are replayed through :class:`HourlyQuality`.
    """
    replay = StreamReplay(spark, data_dir, output_dir, "hourly_quality")
    landing_zone = replay.inbox("distributor_rows", in_order_of="arrived_at")
    rules = DistributorRules.of(replay.tables)
    with rules.registered_ids.reused():
        return replay.run(HourlyQuality(landing_zone, rules, replay.folder))
