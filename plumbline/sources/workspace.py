"""Shared working storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from plumbline.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def resolve_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which also becomes Spark's checkpoint folder.

    A local session without the setting gets a temporary folder. On a cluster such a folder would
    be a different one on every machine, so there the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="plumbline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in shared storage."""
    return f"{resolve_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from :func:`new_shared_path` and delete it recursively on exit."""
    temp_dir = new_shared_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, temp_dir)
        file_system.delete(hadoop_path, True)


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for output ``name`` under ``output_dir``, or a new shared path if no directory is given."""
    return (
        f"{output_dir.rstrip('/')}/{name}"
        if output_dir
        else new_shared_path(spark, name)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so that repeated reads don't recompute it."""
    resolve_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist a DataFrame to executor disk and unpersist it on exit.

    This uses no storage memory, readers decode only the columns they need, and lost partitions are recomputed.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()
