"""Maintain the latest report for each sender and business date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from plumbline.jobs.distributors import CUTOFF, DistributorRules
from plumbline.operators.joins import prefilter
from plumbline.operators.ordering import build_min_max_filter
from plumbline.sources.commits import KeyedTable
from plumbline.sources.tables import Tables
from plumbline.sources.workspace import materialize, output_path

_REPORT_KEY = ["sender", "business_date"]
_SCHEMA = (
    "sender string, business_date date, rule_no int, delivery_id bigint, "
    "n_rows bigint, n_match bigint, result string, received_at timestamp_ntz"
)


class ReportHistory:
    """A keyed table holding the results of the latest delivery for each sender and business date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, _SCHEMA, [*_REPORT_KEY, "rule_no"])

    def merge(
        self, deliveries: DataFrame, rows: DataFrame, rules: DistributorRules
    ) -> None:
        """Validate the given deliveries and upsert their results with :meth:`merge_counts`."""
        delivery_rows = prefilter(
            rows.where(build_min_max_filter(deliveries, "delivery_id")),
            deliveries.select("delivery_id"),
        )
        self.merge_counts(
            deliveries, materialize(rules.count(delivery_rows, ["delivery_id"]))
        )

    def merge_counts(self, deliveries: DataFrame, counts: DataFrame) -> None:
        """Upsert the precomputed rule counts of each delivery that is the latest for its report key.

        Deliveries with no rows or no business date are ignored. Only a strictly newer delivery
        replaces a report, so merges are idempotent and order-independent.
        """
        version = struct("received_at", "delivery_id")
        existing_reports = self.table.read(deliveries.select(*_REPORT_KEY))
        existing_versions = existing_reports.where("rule_no = 0").select(
            *_REPORT_KEY, version.alias("standing")
        )
        newer_deliveries = materialize(
            deliveries.where("business_date IS NOT NULL")
            .join(counts.where("rule_no = 0"), "delivery_id", "left_semi")
            .groupBy(*_REPORT_KEY)
            .agg(F.max(version).alias("latest"))
            .join(existing_versions, _REPORT_KEY, "left")
            .where("standing IS NULL OR latest > standing")
            .select(*_REPORT_KEY, "latest.*")
        )
        if not newer_deliveries.isEmpty():
            self.table.upsert(
                f"merge-{len(self.table.commit_names())}",
                counts.join(newer_deliveries, "delivery_id"),
            )


def report_history_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Upsert reports into ``report_history``, keeping the latest per sender and business date.

    The initial load contains the original deliveries received before ``cutoff``. Resubmitted and
    later deliveries are then merged in. Both steps share a single validation pass.
    """
    tables = Tables(spark, data_dir)
    deliveries = tables["deliveries"]
    rows = tables["distributor_rows"]
    rules = DistributorRules.of(tables)
    in_initial_load = isnull("replaces_id") & (col("received_at") < cutoff)
    history = ReportHistory(spark, output_path(spark, output_dir, "report_history"))
    counts = materialize(rules.count(rows, ["delivery_id"]))
    history.merge_counts(deliveries.where(in_initial_load), counts)
    history.merge_counts(deliveries.where(~in_initial_load), counts)
    return history.table.read().drop("received_at")
