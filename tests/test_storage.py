"""Tests for file I/O, commit-based tables, cross-load ID deduplication and intermediate storage."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from plumbline.operators.ids import SeenIds, distinct_counts
from plumbline.operators.ordering import build_data_skipping_filter
from plumbline.sources import commits
from plumbline.sources.commits import AppendTable, KeyedTable
from plumbline.sources.files import read_file, save_partitions_as_tables, write_file
from plumbline.sources.workspace import materialize, new_shared_path
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import (
    SimulatedCrash,
    crash,
    sort_rows,
    collect_sorted,
    make_df,
    session_without_broadcasts,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "two\nlines",
    "a\r\nb",
    "\r",
    "007",
    '""',
    '"',
    "#note",
    "\u0000",
    "\ufeffx",
    "x" * 50_000,
]


@pytest.mark.parametrize("file_format", ["CSV", "json", "Parquet"])
def test_round_trip_preserves_strings(spark, tmp_path, file_format):
    source_df = make_df(
        spark, "first string, last string", [(text, text) for text in TEXTS]
    )
    write_file(source_df, f"{tmp_path}/copy", file_format)
    reloaded_df = read_file(
        spark, f"{tmp_path}/copy", file_format, schema=source_df.schema, multiline=True
    )
    expected = [text or None for text in TEXTS] if file_format == "CSV" else TEXTS
    assert collect_sorted(reloaded_df) == sort_rows((text, text) for text in expected)


def test_read_file_honors_header_flag_and_rejects_unsupported_formats(spark, tmp_path):
    (tmp_path / "lines").write_text("a,b\n1,2\n")
    assert collect_sorted(read_file(spark, f"{tmp_path}/lines")) == [("1", "2")]
    assert collect_sorted(read_file(spark, f"{tmp_path}/lines", header=False)) == [
        ("1", "2"),
        ("a", "b"),
    ]
    assert collect_sorted(read_file(spark, f"{tmp_path}/lines", "text")) == [
        ("1,2",),
        ("a,b",),
    ]
    with pytest.raises(ValueError, match="orc"):
        read_file(spark, f"{tmp_path}/lines", "orc")


def test_write_error_is_logged_and_raised(spark, tmp_path, caplog):
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError):
        write_file(spark.range(1), f"{tmp_path}/file/report")
    assert "Failed to write" in caplog.text


def test_saving_partitions_overwrites_tables_for_empty_partitions(spark, tmp_path):
    for partition_values in (["a", "b"], ["a"]):
        df = make_df(
            spark,
            "n int, side string",
            [(len(partition_values), value) for value in partition_values],
        )
        tables = save_partitions_as_tables(df, f"{tmp_path}/split", "side", ["a", "b"])
    assert (collect_sorted(tables["a"]), collect_sorted(tables["b"])) == ([(1,)], [])


def test_append_is_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, f"{tmp_path}/table", "id bigint")
    table.append("load/1", spark.range(2))
    table.append("load/1", spark.range(9))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(commits, "create_marker", crash)
        table.append("load-2", spark.range(5, 7))
    assert collect_sorted(table.read()) == [(0,), (1,)]

    table.append("load-2", spark.range(5, 6))
    assert table.commit_names() == ["load/1", "load-2"]
    assert collect_sorted(table.read()) == [(0,), (1,), (5,)]


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, f"{tmp_path}/table", "key string, value int", ["key"], compact_after=2
    )
    expected = {}
    steps = [
        ("abc", ""),
        ("a", "b"),
        ("d", "c"),
        ("b", "a"),
        ("", "d"),
        ("e", ""),
        ("", ""),
        ("a", "e"),
    ]
    for step, (upserted, deleted) in enumerate(steps):
        upserts_df = make_df(
            spark, "key string, value int", [(key, step) for key in upserted]
        )
        table.upsert(
            f"step-{step}",
            upserts_df,
            removed=make_df(spark, "key string", [(key,) for key in deleted]),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted
        } | dict.fromkeys(upserted, step)
        assert collect_sorted(table.read()) == sorted(expected.items())
        assert collect_sorted(table.read_commit(f"step-{step}")) == [
            (key, step) for key in upserted
        ]


def test_large_keyed_table_returns_only_requested_keys(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    table = KeyedTable(session, f"{tmp_path}/table", "id bigint", ["id"])
    table.upsert("all", session.range(1000))
    assert collect_sorted(table.read(needed=session.range(2))) == [(0,), (1,)]


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_large_keyed_table_read_skips_data_despite_outlier_key(spark, tmp_path, kind):
    session = session_without_broadcasts(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.unset("spark.sql.files.maxPartitionBytes")
    table = KeyedTable(session, f"{tmp_path}/table", f"id {kind}", ["id"])
    table.upsert(
        "all",
        session.range(500_000, numPartitions=1).selectExpr(
            f"{kind}(id * 7919 % 500000) AS id"
        ),
    )
    keys_df = (
        session.range(499_980, 500_000)
        .union(session.range(1))
        .selectExpr(f"{kind}(id) AS id")
    )
    result_df = table.read(keys_df)
    assert set(result_df.collect()) >= set(keys_df.collect())
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 50_000


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("bigint", [-(2**63), -1, 0, 2**63 - 1]),
        ("int", [number**3 for number in range(-200, 200)]),
        ("bigint", []),
        ("string", []),
        ("string", [text for text in EDGE_CASE_TEXTS if text is not None]),
        ("string", [str(number) for number in range(100)]),
    ],
)
def test_data_skipping_filter_matches_all_non_null_source_values(spark, kind, values):
    df = make_df(spark, f"id {kind}", [(value,) for value in [None, *values]])
    assert df.dropna().where(build_data_skipping_filter(df, "id")).count() == len(
        values
    )


def test_distinct_counts_are_exact_across_bigint_range(spark):
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    counts_df = distinct_counts(
        make_df(spark, "id bigint", [(record_id,) for record_id in ids * 3]),
        "id",
        by=[],
    )
    assert tuple(counts_df.select(F.sum("n"), F.sum("n_loaded")).first()) == (8, 24)


def test_drop_seen_deduplicates_across_loads_and_is_idempotent(either_spark, tmp_path):
    seen_ids = SeenIds(either_spark, f"{tmp_path}/seen", "id")
    loads = [
        ("a", [-1, 1], [-1, 1]),
        *[("b", [-1, 2, 2, 65], [2, 2, 65])] * 2,
        ("c", [1, 2, 3, 65], [3]),
    ]
    for load_name, ids, new_ids in loads:
        df = make_df(either_spark, "id bigint", [(record_id,) for record_id in ids])
        assert collect_sorted(seen_ids.drop_seen(load_name, df)) == [
            (record_id,) for record_id in new_ids
        ]


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints
    assert Path(new_shared_path(spark, "trial")).parent == checkpoint_dir
