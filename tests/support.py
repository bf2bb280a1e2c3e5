"""Shared test helpers for creating sessions and DataFrames and comparing results against SQL."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.sql import expand_placeholders

# Maps DuckDB type names to their Spark equivalents for the types used in results.
_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
}


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash(*_arguments, **_options) -> None:
    """Raise ``SimulatedCrash``. Patch this over a function to inject a failure."""
    raise SimulatedCrash


def local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a small local session, using a non-UTC time zone to catch results that assume UTC."""
    return (
        SparkSession.builder.master("local[*]")
        .appName("plumbline-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        # Test jobs are too short to benefit from the JVM's optimizing compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.checkpoint.dir", str(checkpoint_dir))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )


def session_without_broadcasts(spark: SparkSession) -> SparkSession:
    """Create a session that plans small tables like large ones: multiple partitions and no auto-broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.files.maxPartitionBytes", "24k")
    session.conf.set("spark.sql.files.openCostInBytes", "1k")
    return session


def sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"memory_limit": "4GB"})
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Expand the library's SQL placeholders, run the query in DuckDB over ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_placeholders(sql)).fetchall()


def make_arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from a DDL schema and rows."""
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plan of every checkpoint, collect, count, isEmpty and write in the block, on any thread."""
    plans = []

    def with_plan_recording(action):
        def wrapper(df: DataFrame, *args, **kwargs):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "count", "isEmpty"):
            patch.setattr(
                ClassicDataFrame,
                name,
                with_plan_recording(getattr(ClassicDataFrame, name)),
            )
        patch.setattr(
            ClassicDataFrame,
            "write",
            property(with_plan_recording(ClassicDataFrame.write.fget)),
        )
        yield plans


def counted(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Wrap a DataFrame so that each evaluation adds the number of rows computed to ``rows_read``."""

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def is_cache_empty(spark: SparkSession) -> bool:
    """Return whether all cached DataFrames have been unpersisted."""
    return spark._jsparkSession.sharedState().cacheManager().isEmpty()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows, nulls first. Floating-point values only break ties, as their last digits may differ."""

    def sort_key(row: tuple) -> tuple[list, list]:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert _rows_approx_equal(
            row, expected_row
        ), f"got {row}, expected {expected_row} (of {len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's schema and rows match a DuckDB query over the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _TYPE_NAMES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(map(tuple, result_df.collect()), expected.fetchall())


def _rows_approx_equal(actual: Sequence, expected: Sequence) -> bool:
    return len(actual) == len(expected) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected)
    )
