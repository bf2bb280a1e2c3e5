"""Track delivery completion by matching streaming rows with streaming manifests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit, nvl
from pyspark.sql.streaming import DataStreamWriter

from plumbline.jobs.distributors import DistributorRules, records
from plumbline.operators.ids import SeenIds
from plumbline.operators.joins import lookup
from plumbline.operators.ordering import build_data_skipping_filter, with_running_totals
from plumbline.operators.sizes import fits_broadcast
from plumbline.sources.commits import AppendTable, KeyedTable
from plumbline.sources.tables import FILE_COLUMNS
from plumbline.sources.workspace import on_disk
from plumbline.streaming.replay import StreamReplay
from plumbline.streaming.runtime import LandingZone, StreamJob, for_each_batch

_USED_COLUMNS = (
    "record_id",
    "delivery_id",
    *FILE_COLUMNS,
    "arrived_at",
    "sender",
    "received_at",
    "declared_rows",
)
_ARRIVAL_SCHEMA = (
    "delivery_id bigint, record_id bigint, arrived_at timestamp_ntz, bad boolean"
)
_SUMMARY = (
    "delivery_id bigint, sender string, received_at timestamp_ntz, due bigint, "
    "last_arrival timestamp_ntz, n_records bigint, n_bad bigint"
)
_OUTCOME_SCHEMA = "delivery_id bigint, sender string, n_records bigint, n_bad bigint, completed_at timestamp_ntz, outcome string"


class DeliveryCompletion(StreamJob):
    """Stores a delivery's outcome once its manifest and all declared rows arrive, and updates it if more follow.

    A stream-stream join would keep all rows of a large delivery in one state partition. Instead,
    each batch updates one stored summary per delivery. Arrival times go into a narrow log, which is
    scanned only when a delivery exceeds its declared row count, to find the record that completed it.
    """

    def __init__(
        self,
        row_source: LandingZone,
        manifest_source: LandingZone,
        rules: DistributorRules,
        job_dir: str,
    ) -> None:
        super().__init__(row_source.spark, job_dir)
        self.rows = row_source
        self.manifests = manifest_source
        self.rules = rules
        self.seen = SeenIds(row_source.spark, f"{job_dir}/seen_records", "record_id")
        self.arrivals = AppendTable(
            row_source.spark, f"{job_dir}/arrivals", _ARRIVAL_SCHEMA
        )
        self.summaries = KeyedTable(
            row_source.spark, f"{job_dir}/summaries", _SUMMARY, ["delivery_id"]
        )
        self.outcomes = KeyedTable(
            row_source.spark, f"{job_dir}/outcomes", _OUTCOME_SCHEMA, ["delivery_id"]
        )

    def writer(self) -> DataStreamWriter:
        combined_df = self.rows.stream().unionByName(
            self.manifests.stream(), allowMissingColumns=True
        )
        return for_each_batch(combined_df, self._commit)

    def results(self) -> DataFrame:
        return self.outcomes.read()

    def _commit(self, commit_name: str, batch_df: DataFrame) -> None:
        # Persist the micro-batch: Spark does no pushdown into it, so each use would rescan its files in full.
        with on_disk(batch_df.select(*_USED_COLUMNS)) as cached_df:
            rows_df = cached_df.where("record_id IS NOT NULL")
            manifests_df = cached_df.where("record_id IS NULL")
            flagged_df = self.rules.flag(
                self.seen.drop_seen(commit_name, rows_df), like=rows_df
            )
            arrivals_df = records(
                flagged_df, "delivery_id", "arrived_at", expr("broken != 0 AS bad")
            )
            self.arrivals.append(
                commit_name, arrivals_df.sortWithinPartitions("delivery_id")
            )
            self.summaries.upsert(
                commit_name,
                self._summed(self.arrivals.read_commit(commit_name), manifests_df),
            )
        completed_df = self.summaries.read_commit(commit_name).where(
            "due > 0 AND n_records >= due"
        )
        self.outcomes.upsert(commit_name, self._outcomes(completed_df))

    def _summed(self, arrivals_df: DataFrame, manifests_df: DataFrame) -> DataFrame:
        """Return updated summaries for the deliveries affected by the new records and manifests."""
        record_updates_df = arrivals_df.selectExpr(
            "delivery_id",
            "arrived_at AS last_arrival",
            "1 AS n_records",
            "int(bad) n_bad",
        )
        manifest_updates_df = manifests_df.selectExpr(
            "delivery_id", "sender", "received_at", "declared_rows AS due"
        )
        updates_df = record_updates_df.unionByName(
            manifest_updates_df, allowMissingColumns=True
        ).withColumn("touched", lit(True))
        return (
            updates_df.unionByName(
                self.summaries.read(updates_df.select("delivery_id")),
                allowMissingColumns=True,
            )
            .groupBy("delivery_id")
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in (
                        "touched",
                        "sender",
                        "received_at",
                        "due",
                        "last_arrival",
                    )
                ],
                *[F.sum(name).alias(name) for name in ("n_records", "n_bad")],
            )
            .where("touched")
        )

    def _outcomes(self, completed_df: DataFrame) -> DataFrame:
        last_expected_arrival = col("last_arrival")
        with on_disk(
            completed_df.where("n_records > due").select("delivery_id", "due")
        ) as overdelivered_df:
            if not overdelivered_df.isEmpty():
                completed_df = completed_df.join(
                    self._completing(overdelivered_df), "delivery_id", "left"
                )
                last_expected_arrival = nvl("arrived_at", last_expected_arrival)
        outcome = expr("IF(n_bad = 0, 'clean', 'bad')")
        return completed_df.withColumns(
            {
                "completed_at": greatest("received_at", last_expected_arrival),
                "outcome": outcome,
            }
        )

    def _completing(self, overdelivered_df: DataFrame) -> DataFrame:
        """Return the time at which each delivery with extra records reached its declared row count."""
        pruned_log_df = (
            self.arrivals.read()
            .where(build_data_skipping_filter(overdelivered_df, "delivery_id"))
            .drop("bad")
        )
        # Persist the join result: range partitioning samples its input first, which would scan the log twice.
        with on_disk(
            lookup(pruned_log_df, overdelivered_df, ["delivery_id"], "inner")
        ) as arrivals_df:
            ranked_df = with_running_totals(
                arrivals_df,
                ["delivery_id"],
                ["arrived_at", "record_id"],
                {"place": lit(1)},
            )
        completion_times_df = ranked_df.where("place = due").select(
            "delivery_id", "arrived_at"
        )
        return (
            broadcast(completion_times_df)
            if fits_broadcast(overdelivered_df)
            else completion_times_df
        )


def stream_delivery_completion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each delivery's outcome once its manifest and all declared rows have arrived.

    Replays the rows and manifests through :class:`DeliveryCompletion`.
    """
    replay = StreamReplay(spark, data_dir, output_dir, "delivery_completion")
    row_source = replay.inbox("distributor_rows", in_order_of="arrived_at")
    manifest_source = replay.inbox("deliveries", in_order_of="received_at")
    rules = DistributorRules.of(replay.tables)
    with rules.registered_ids.reused():
        return replay.run(
            DeliveryCompletion(row_source, manifest_source, rules, replay.folder)
        )
