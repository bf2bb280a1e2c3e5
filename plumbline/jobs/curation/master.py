"""Maintain the master table of each distributor's latest valid values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from plumbline.jobs.distributors import (
    CUTOFF,
    DistributorRules,
    flag_value_violations,
    records,
)
from plumbline.operators.ids import SeenIds
from plumbline.sources.commits import KeyedTable
from plumbline.sources.tables import DISTRIBUTOR_ID, FILE_COLUMNS, Tables, text_schema
from plumbline.sources.workspace import output_path

_SCHEMA = (
    f"{text_schema(*FILE_COLUMNS)}, record_id bigint, recorded_at timestamp_ntz, "
    "first_recorded_at timestamp_ntz, n_records bigint"
)


class DistributorMaster:
    """A persisted table with one row per distributor: its latest valid record, earliest timestamp and record count.

    Records are deduplicated within and across loads, so each is counted only once.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.seen = SeenIds(spark, f"{path}/seen_records", "record_id")
        self.table = KeyedTable(spark, f"{path}/current", _SCHEMA, [DISTRIBUTOR_ID])

    def merge(self, load_name: str, df: DataFrame, rules: DistributorRules) -> None:
        """Upsert a load's valid, timestamped records. An interrupted load must be retried before the next one."""
        committed_loads = self.table.commit_names()
        if load_name in committed_loads:
            return
        incomplete_loads = set(self.seen.table.commit_names()) - {
            *committed_loads,
            load_name,
        }
        if incomplete_loads:
            raise RuntimeError(
                f"The load {incomplete_loads.pop()} was cut off; run it again before {load_name}"
            )

        new_df = self.seen.drop_seen(load_name, df).where("recorded_at IS NOT NULL")
        valid_df = records(
            flag_value_violations(new_df).where("broken = 0"),
            *FILE_COLUMNS,
            "recorded_at",
        )
        changes_df = (
            valid_df.selectExpr(
                "*",
                "recorded_at AS first_recorded_at",
                "1L AS n_records",
                "true AS changed",
            )
            .unionByName(
                self.table.read(df.select(DISTRIBUTOR_ID)), allowMissingColumns=True
            )
            .groupBy(DISTRIBUTOR_ID)
            .agg(
                expr(
                    "max(struct(recorded_at, record_id, state, gender, age, salary)) AS latest"
                ),
                expr("min(first_recorded_at) AS first_recorded_at"),
                expr("sum(n_records) AS n_records"),
                expr("bool_or(changed) AS changed"),
            )
            .where("changed")
            .select(DISTRIBUTOR_ID, "latest.*", "first_recorded_at", "n_records")
        )
        self.table.upsert(load_name, rules.registered(changes_df))


def distributor_master_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Upsert into ``distributor_master``; invalid and late-arriving rows never overwrite newer valid ones.

    Rows that arrived before ``cutoff`` form the initial load, and the rest are merged incrementally.
    """
    tables = Tables(spark, data_dir)
    df = tables["distributor_rows"]
    rules = DistributorRules.of(tables)
    master = DistributorMaster(
        spark, output_path(spark, output_dir, "distributor_master")
    )
    is_before_cutoff = col("arrived_at") < cutoff
    # Each run makes two commits, so a retry reuses the commit names of the interrupted run.
    run_index = len(master.table.commit_names()) // 2
    master.merge(f"run-{run_index}-early", df.where(is_before_cutoff), rules)
    master.merge(f"run-{run_index}-late", df.where(~is_before_cutoff), rules)
    return master.table.read()
