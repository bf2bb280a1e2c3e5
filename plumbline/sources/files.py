"""Readers and writers for input files, reports and result tables."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumbline.sources.literals import empty_table

log = logging.getLogger(__name__)

FORMATS = ("csv", "text", "json", "parquet")

# Quotes are escaped by doubling, as in RFC 4180. Whitespace is preserved so that rules can validate it.
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@contextmanager
def logged_failure(action: str) -> Iterator[None]:
    """Log any exception together with the action that failed, then re-raise it."""
    try:
        yield
    except Exception as error:
        log.error("Failed to %s: %s", action, error)
        raise


def read_file(
    spark: SparkSession,
    path: str | list[str],
    file_format: str = "csv",
    *,
    header: bool = True,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a file or directory in one of :data:`FORMATS` (case-insensitive).

    CSV columns are strings unless ``schema`` specifies otherwise, and empty fields are null. ``header``
    and ``multiline`` apply to CSV only. Set ``multiline`` if quoted values can contain line breaks;
    each file is then read by a single task, so large inputs should be split into many files. For CSV
    with an unknown layout, see :func:`plumbline.sources.csv_parts.read_delivery`.
    """
    file_format = _validate_format(file_format)
    reader = spark.read.format(file_format)
    if schema is not None:
        reader = reader.schema(schema)
    if file_format == "csv":
        reader = reader.options(header=header, multiLine=multiline, **_CSV_DIALECT)
    with logged_failure(f"read {path}"):
        return reader.load(path)


def write_file(rows: DataFrame, path: str, file_format: str = "csv") -> None:
    """Overwrite a directory with ``rows``, in one of :data:`FORMATS`. CSV files include a header."""
    file_format = _validate_format(file_format)
    writer = rows.write.format(file_format).mode("overwrite")
    if file_format == "csv":
        writer = writer.options(header=True, **_CSV_DIALECT)
    with logged_failure(f"write {path}"):
        writer.save(path)


def write_summary(
    summary_df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite a directory with tab-separated files that have no header."""
    writer = (
        summary_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )
    with logged_failure(f"write {path}"):
        writer.csv(path, sep="\t", header=False, **_CSV_DIALECT)


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path``, including all partitions, and read it back."""
    writer = (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )
    with logged_failure(f"write {path}"):
        writer.parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def save_partitions_as_tables(
    rows: DataFrame, path: str, by: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Overwrite the tables ``<path>/<by>=<name>`` in one pass and return them by name.

    A single job commits them all, so they always come from the same input. A partition with no rows
    is written as an empty table.
    """
    spark = rows.sparkSession
    schema = save_table(rows, path, [by]).drop(by).schema
    partition_dirs = {name: f"{path}/{by}={name}" for name in names}
    for directory in partition_dirs.values():
        if not path_exists(spark, directory):
            empty_table(spark, schema).write.parquet(directory)
    return {
        name: spark.read.schema(schema).parquet(directory)
        for name, directory in partition_dirs.items()
    }


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists. Works on any file system that Spark can read."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    return sorted(
        entry.getPath().getName() for entry in _list_entries(spark, directory)
    )


def count_entries(spark: SparkSession, directory: str) -> int:
    """Count the entries in a directory, which is much faster than fetching their names."""
    return len(_list_entries(spark, directory))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not exist, creating any missing parent directories."""
    (file_system, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Can't move {source} to {target}")


def _validate_format(name: str) -> str:
    if name.lower() not in FORMATS:
        raise ValueError(
            f"Unknown file format {name!r}; expected one of {', '.join(FORMATS)}"
        )
    return name.lower()


def _list_entries(spark: SparkSession, directory: str) -> Sequence:
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    return (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    # PySpark has no file system API of its own; this is the Hadoop client that its readers use.
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
