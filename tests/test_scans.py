"""Tests for how many times jobs scan their largest table when auto-broadcast joins are disabled."""

import re

import pytest

from plumbline.jobs.catalog import all_jobs
from plumbline.operators.joins import ValueList
from tests.support import (
    counted,
    is_cache_empty,
    recorded_plans,
    collect_sorted,
    make_df,
    session_without_broadcasts,
)

# Sampling for hot keys counts as a scan, even though it reads only one column.
MAX_SCANS = {
    "distributor_raw_results": 1,
    "report_history_upsert": 2,
    "row_quarantine": 2,
    "sender_summary_export": 2,
    "segment_quality_rollup": 3,
    "typed_load_reconciliation": 3,
}


def count_scans(
    session, job_name: str, data_dir: str, table_name: str = "distributor_rows"
) -> int:
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    with recorded_plans() as plans:
        all_jobs()[job_name](session, data_dir).collect()
    return len(re.findall(rf"FileScan .*{table_name}\.parquet", "\n".join(plans)))


@pytest.fixture
def unsampled_dir(awkward_dir, tmp_path) -> str:
    (tmp_path / "tables").symlink_to(awkward_dir)
    return str(tmp_path / "tables")


@pytest.mark.parametrize("name", MAX_SCANS)
def test_distributor_rows_scan_count_is_within_limit(spark, unsampled_dir, name):
    assert (
        0
        < count_scans(session_without_broadcasts(spark), name, unsampled_dir)
        <= MAX_SCANS[name]
    )


@pytest.mark.parametrize(
    "name",
    ["landed_files_validation", "missing_column_isolation", "csv_ingest_by_header"],
)
def test_landed_lines_are_scanned_once_each_for_counts_excerpt_and_rows(
    spark, unsampled_dir, name
):
    assert (
        count_scans(
            session_without_broadcasts(spark), name, unsampled_dir, "landed_lines"
        )
        == 3
    )


def test_table_is_sampled_once_per_key(spark, unsampled_dir):
    session = session_without_broadcasts(spark)
    assert [
        count_scans(session, "row_quarantine", unsampled_dir) for _ in range(2)
    ] == [2, 1]


def test_reused_value_list_is_read_once_across_joins(spark):
    session = session_without_broadcasts(spark)
    rows_read = spark.sparkContext.accumulator(0)
    allowed_ids = ValueList(
        counted(
            make_df(session, "id string", [("a",), ("a",), ("",), (None,)]), rows_read
        ),
        "id",
    )
    rows_read.value = 0
    with allowed_ids.reused():
        for value, is_allowed in ("a", True), ("b", False), ("", True), (None, True):
            assert collect_sorted(
                allowed_ids.mark(make_df(session, "id string", [(value,)]), "id", "ok")
            ) == [(value, is_allowed)]
    assert rows_read.value == 4
    assert is_cache_empty(session)
