"""Apply Python functions to Arrow batches with bounded memory usage."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from plumbline.llm.ragged import chunk_by_weight, run_starts
from plumbline.operators.sizes import fixed_partitions
from plumbline.sources.workspace import is_local

_CHUNK_BYTES = 1 << 20
_LIBRARY_PARENT = str(Path(__file__).parents[2])

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, mapping null to empty bytes."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def bytes_udf(
    spark: SparkSession, function: Callable[[bytes], object], return_type: pa.DataType
) -> Callable[[Column | str], Column]:
    """Build a column function that applies ``function`` to each value, encoded with :func:`to_utf8_bytes`."""
    add_library_to_worker_path(spark)

    @arrow_udf(from_arrow_type(return_type))
    def apply_to_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in byte_chunks(batch):
                yield pa.array(
                    [function(value) for value in batch[start:stop].to_pylist()],
                    return_type,
                )

    return lambda column: apply_to_values(to_utf8_bytes(column))


def byte_chunks(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Return index ranges that split a binary array into chunks of about one megabyte."""
    return chunk_by_weight(pc.binary_length(values).to_numpy(), _CHUNK_BYTES)


def map_batches(
    df: DataFrame, function: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Call ``mapInArrow`` after making this library importable on the Python workers."""
    add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``function`` to groups like ``applyInArrow``, but pass many groups per call.

    Intended for groups that are bounded in size and mostly very small. ``function`` receives a table
    of complete groups, each sorted by ``order``, and an array of their start offsets followed by the
    row count. Grouping keys must be non-null integers.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_batches: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered_batches, batch])
            group_starts = run_starts(*(table[key].to_numpy() for key in keys))
            if len(group_starts) > 1:
                yield from function(table[: group_starts[-1]], group_starts)
            buffered_batches = table[group_starts[-1] :].to_batches()
        if buffered_batches:
            table = pa.Table.from_batches(buffered_batches)
            yield from function(table, np.array([0, len(table)]))

    # The compute cost per byte is high, so Spark must not coalesce small partitions.
    partitioned = df.repartition(fixed_partitions(df.sparkSession), *keys)
    return map_batches(
        partitioned.sortWithinPartitions(*keys, *order), apply_to_groups, schema
    )


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library to the workers' ``PYTHONPATH`` in local mode. On a cluster, use ``--py-files``."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(spark) and _LIBRARY_PARENT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _LIBRARY_PARENT])
