"""Materialize intermediate DataFrames in shared storage."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from plumbline.sources.workspace import new_shared_path, temporary_folder


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as Parquet files that survive executor loss, and read them back.

    Unlike a checkpoint, the files are compressed and support column pruning.
    """
    return _through(rows, new_shared_path(rows.sparkSession, purpose))


@contextmanager
def stored_briefly(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Stage a large table like :func:`stored`, but delete it on exit. Materialize derived results inside the block."""
    with temporary_folder(rows.sparkSession, purpose) as staging_dir:
        yield _through(rows, staging_dir)


def _through(rows: DataFrame, staging_dir: str) -> DataFrame:
    rows.write.parquet(staging_dir, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)
