"""Resumable backfill of per-delivery validation results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumbline.jobs.distributors import DistributorRules
from plumbline.operators.joins import summarize_for_keys
from plumbline.operators.ordering import build_range_predicates, build_min_max_filter
from plumbline.sources.commits import AppendTable
from plumbline.sources.tables import Tables
from plumbline.sources.workspace import materialize, output_path


class DeliveryResults:
    """An append-only table holding the seventeen rule results of every validated delivery."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = AppendTable(
            spark,
            path,
            "delivery_id bigint, rule_no int, n_rows bigint, n_match bigint, result string",
        )

    def backfill(
        self,
        rows: DataFrame,
        rules: DistributorRules,
        commits: int,
        stop_after: int | None = None,
    ) -> int:
        """Validate the deliveries that have no results yet, and return the number of commits made.

        Pending deliveries are split into up to ``commits`` ranges of ``delivery_id``, so no delivery
        spans commits and each commit can skip files outside its range. ``stop_after`` limits the
        number of ranges processed in this run. The results table is the only checkpoint, so a run
        can safely be killed at any point.
        """
        completed = self.table.read().where("rule_no = 0")
        pending_ids = materialize(
            rows.select("delivery_id")
            .distinct()
            .join(completed, "delivery_id", "left_anti")
        )
        candidate_rows = rows.where(build_min_max_filter(pending_ids, "delivery_id"))
        range_predicates = build_range_predicates(pending_ids, "delivery_id", commits)[
            :stop_after
        ]
        for commit_no, in_range in enumerate(
            range_predicates, start=len(self.table.commit_names())
        ):
            batch = candidate_rows.where(in_range)
            validate = partial(rules.count, by=["delivery_id"], like=batch)
            self.table.append(
                f"part-{commit_no}",
                summarize_for_keys(pending_ids.where(in_range), batch, validate),
            )
        return len(range_predicates)


def resumable_delivery_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, commits: int = 3
) -> DataFrame:
    """Validate each delivery separately and append the results to ``delivery_results`` in resumable commits.

    The first run stops before its last commit. A second run resumes from the stored table alone
    and validates the remaining deliveries.
    """
    tables = Tables(spark, data_dir)
    rows = tables["distributor_rows"]
    rules = DistributorRules.of(tables)
    path = output_path(spark, output_dir, "delivery_results")
    DeliveryResults(spark, path).backfill(rows, rules, commits, stop_after=commits - 1)
    resumed = DeliveryResults(spark, path)
    resumed.backfill(rows, rules, commits=1)
    return resumed.table.read()
