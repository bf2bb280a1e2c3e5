"""Tests for persisted job output and for repeated, out-of-order and interrupted loads."""

import pytest

from plumbline.jobs.curation.cleansing import cleanse_and_revalidate, apply_repairs
from plumbline.jobs.curation.daily_metrics import incremental_daily_metrics
from plumbline.jobs.curation.gates import publish_passing_deliveries, row_quarantine
from plumbline.jobs.curation.master import distributor_master_upsert
from plumbline.jobs.curation.revalidation import registry_change_revalidation
from plumbline.jobs.distributors import DistributorRules
from plumbline.jobs.intake.formats import json_feed_validation, verified_export
from plumbline.jobs.rates.release import rate_release_merge
from plumbline.jobs.validation.backfill import resumable_delivery_validation
from plumbline.jobs.validation.history import report_history_upsert
from plumbline.jobs.validation.summaries import sender_summary_export
from plumbline.sources.tables import Tables
from plumbline.sql import get_job_sql
from tests.support import assert_matches_sql, collect_sorted


@pytest.fixture(scope="module")
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture(scope="module")
def rules(tables):
    return DistributorRules.of(tables)


def run_twice(job, tables: Tables, output_dir):
    job(tables.spark, tables.folder, str(output_dir))
    result_df = job(tables.spark, tables.folder, str(output_dir))
    assert_matches_sql(result_df, get_job_sql(job), tables.folder)
    return result_df


def test_apply_repairs_is_idempotent(tables):
    repaired_df = apply_repairs(tables["distributor_rows"])
    assert collect_sorted(apply_repairs(repaired_df)) == collect_sorted(repaired_df)


def test_repaired_and_exported_rows_round_trip(spark, tables, tmp_path):
    source_df = tables["distributor_rows"]
    cleanse_and_revalidate(spark, tables.folder, str(tmp_path))
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/repaired_rows")
    ) == collect_sorted(apply_repairs(source_df))
    result_df = verified_export(spark, tables.folder, str(tmp_path))
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/export/rows")
    ) == collect_sorted(source_df)
    report_rows = spark.read.csv(f"{tmp_path}/export/report", header=True).collect()
    assert [
        (rule_no, row.Result) for rule_no, row in enumerate(report_rows)
    ] == collect_sorted(result_df, "rule_no", "result")
