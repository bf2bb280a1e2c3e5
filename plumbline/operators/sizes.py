"""Estimate a DataFrame's size before it is broadcast or held in memory.

Spark's planner relies on compressed file sizes, which poorly predict the size of the data after
filtering, aggregation and decoding. The rows are therefore measured directly, unless the files are
tiny or the plan is a plain scan of very large files.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from plumbline.functions.text import sql_name
from plumbline.sources.workspace import is_local

# Spark join hints, ordered from fastest to most memory-efficient.
BROADCAST = "broadcast"
SHUFFLE_HASH = "shuffle_hash"
MERGE = "merge"

# Spark's broadcast threshold applies to compressed files. Decoded rows may be larger by this factor.
_BROADCAST_EXPANSION_FACTOR = 8
# Skip measuring files that would stay within the limit even after expanding by this factor.
_MAX_EXPANSION_FACTOR = 64
_MAX_BROADCAST_BYTES = 512 * 1024**2
_MAX_HASHED_BYTES_PER_PARTITION = 64 * 1024**2
_ROW_OVERHEAD_BYTES = 32


def choose_join_strategy(df: DataFrame) -> str:
    """Return the fastest join strategy that the DataFrame's size allows, assuming few rows per join key."""
    spark = df.sparkSession
    max_broadcast = broadcast_limit(spark)
    max_hash = _MAX_HASHED_BYTES_PER_PARTITION * shuffle_partitions(spark)
    size_bytes = _estimate_size_bound(df, max_broadcast or max_hash)
    if size_bytes < max_broadcast:
        return BROADCAST
    return SHUFFLE_HASH if size_bytes < max_hash else MERGE


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame fits within the session's :func:`broadcast_limit`."""
    limit = broadcast_limit(df.sparkSession)
    return limit > 0 and _estimate_size_bound(df, limit) < limit


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate that PySpark only prints via ``explain("cost")``. Does not trigger a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum decoded bytes to broadcast, derived from Spark's threshold. Defaults to 80 MB."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    threshold_bytes = max(int(amount), 0) * 1024 ** ["", *"kmgtp"].index(unit)
    return min(threshold_bytes * _BROADCAST_EXPANSION_FACTOR, _MAX_BROADCAST_BYTES)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def fixed_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages that Spark won't coalesce, capped at the core count in local mode."""
    n_partitions = shuffle_partitions(spark)
    return (
        min(n_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else n_partitions
    )


def _estimate_size_bound(df: DataFrame, limit_bytes: int) -> int:
    """Measure the DataFrame's size in bytes, or return a conservative estimate if a scan isn't worthwhile."""
    plan_bytes = estimated_bytes(df)
    upper_bound = plan_bytes * _MAX_EXPANSION_FACTOR
    is_oversized = (
        plan_bytes > broadcast_limit(df.sparkSession) * _BROADCAST_EXPANSION_FACTOR
    )
    if upper_bound < limit_bytes or is_oversized and _is_plain_scan(df):
        return upper_bound
    row_size_sql = " + ".join(
        [f"{_ROW_OVERHEAD_BYTES}L", *map(_field_size_sql, df.schema)]
    )
    return df.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[0]


def _is_plain_scan(df: DataFrame) -> bool:
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return node.nodeName() == "LogicalRelation"


def _field_size_sql(field: StructField) -> str:
    name = sql_name(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        # An element takes at least two characters of JSON and about eight bytes in memory.
        return f"8 + 4L * coalesce(octet_length(to_json({name})), 0)"
    return "8"
