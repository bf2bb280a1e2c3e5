"""Daily rule counts, updated incrementally from newly arrived records."""

import uuid
from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, expr

from plumbline.functions.results import rule_result
from plumbline.jobs.distributors import DistributorRules
from plumbline.operators.ids import build_id_bitmaps, filter_by_id_bitmaps
from plumbline.sources.commits import AppendTable
from plumbline.sources.tables import Tables
from plumbline.sources.workspace import materialize, output_path

INCREMENT_ENDS = (datetime(2025, 1, 21), datetime(2025, 2, 11))

_SCHEMA = "day date, rule_no int, n_rows bigint, n_match bigint, result string, total_rows bigint, total_match bigint"


class DailyMetrics:
    """A persisted table of counts and running totals per rule and ``recorded_at`` date.

    Undated records are grouped under a null day, which sorts first. The table has only 17 rows per day, so
    each load overwrites it in full. A companion table tracks the IDs processed by each load as bitmaps. These
    are written first but only take effect once the metrics are committed, so an interrupted load has no effect.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = AppendTable(spark, path, _SCHEMA)
        self.counted_ids = AppendTable(
            spark, f"{path}/counted_ids", "_block bigint, bits bigint"
        )

    def load(
        self,
        df: DataFrame,
        rules: DistributorRules,
        until: datetime | None = None,
        since: datetime | None = None,
    ) -> None:
        """Update the metrics with records that arrived in ``[since, until)``, skipping any already processed.

        Progress is tracked by record ID rather than by timestamp, so a row written long after its arrival
        time is still counted exactly once. For rows already processed, only the ID is checked.
        """
        batch_df = df if until is None else df.where(_arrived_before(until))
        batch_df = (
            batch_df if since is None else batch_df.where(~_arrived_before(since))
        )
        processed_ids_df = self.counted_ids.read_commit(
            *self.table.commit_names()
        ).toDF("_block", "counted")
        blocks = (
            build_id_bitmaps(batch_df, "record_id")
            .unionByName(processed_ids_df, allowMissingColumns=True)
            .groupBy("_block")
        )
        new_ids_df = materialize(
            blocks.agg(expr("bit_or(bits) & ~nvl(bit_or(counted), 0) AS bits")).where(
                "bits != 0"
            )
        )
        if new_ids_df.isEmpty():
            return

        increment_df = filter_by_id_bitmaps(
            batch_df, "record_id", new_ids_df
        ).withColumn("day", expr("date(recorded_at)"))
        running_window = Window.partitionBy("rule_no").orderBy(asc_nulls_first("day"))
        metrics_df = (
            rules.count_records(increment_df, ["day"], like=df)
            .unionByName(self.table.read(), allowMissingColumns=True)
            .groupBy("day", "rule_no")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_match").alias("n_match"))
            .withColumn("result", rule_result())
            .withColumns(
                {
                    "total_rows": F.sum("n_rows").over(running_window),
                    "total_match": F.sum("n_match").over(running_window),
                }
            )
        )
        commit_name = f"load-{uuid.uuid4().hex}"
        self.counted_ids.append(commit_name, new_ids_df)
        self.table.replace(commit_name, metrics_df)


def incremental_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = INCREMENT_ENDS,
) -> DataFrame:
    """Update ``daily_metrics`` incrementally, validating each row once; late-arriving rows update past days.

    Rows are loaded in batches split at ``cutoffs``, with a final batch for all remaining rows.
    """
    tables = Tables(spark, data_dir)
    df = tables["distributor_rows"]
    rules = DistributorRules.of(tables)
    metrics = DailyMetrics(spark, output_path(spark, output_dir, "daily_metrics"))
    for since, until in pairwise([None, *cutoffs, None]):
        metrics.load(df, rules, until, since)
    return metrics.table.read()


def _arrived_before(cutoff: datetime) -> Column:
    return expr(f"arrived_at < TIMESTAMP_NTZ '{cutoff}'")
