"""Ordered computations within groups that may be heavily skewed.

A window partitioned by group would sort each entire group in one task. These operators use range
partitioning instead, which splits a large group into slices. Each slice is processed independently,
and only one small subtotal per slice is exchanged.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    percentile_approx,
    shiftright,
    signum,
    spark_partition_id,
    when,
)
from pyspark.sql.types import IntegralType

from plumbline.operators.joins import join_on, lookup
from plumbline.sources.workspace import materialize

_BUCKETS_PER_DOUBLING = 8
_CHUNK_ROWS = 50_000
_MAX_IN_LIST_VALUES = 64
_MAX_GAPS = 15
_GAP_BUCKETS = 1024


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's running sum as ``<name>`` and its group total as ``<name>_total``.

    The running sum includes the current row. ``order_by`` must be unique within each group.
    """
    partitioned = materialize(
        df.withColumns(dict(measures))
        .repartitionByRange(*by, *order_by)
        .withColumn("_slice", spark_partition_id())
    )
    slice_keys = [*by, "_slice"]
    group_window = _over_clause(by)
    preceding_window = _over_clause(by, ["_slice"], "1 PRECEDING")
    slice_window = _over_clause(slice_keys)
    running_window = _over_clause(slice_keys, order_by, "CURRENT ROW")

    # Only a slice's first and last groups can span other slices, so this has at most two rows per slice.
    offsets = (
        partitioned.groupBy(*slice_keys)
        .agg(*[expr(f"sum({name}) AS {name}") for name in measures])
        .selectExpr(
            *slice_keys,
            f"count(1) {group_window} AS _n_slices",
            *[f"sum({name}) {preceding_window} AS _{name}_before" for name in measures],
            *[f"sum({name}) {group_window} AS _{name}_overall" for name in measures],
        )
        .where("_n_slices > 1")
    )
    return join_on(
        partitioned, broadcast(offsets), slice_keys, "left", null_safe=True
    ).selectExpr(
        *[name for name in df.columns if name not in measures],
        *[
            f"coalesce(_{name}_before, 0) + sum({name}) {running_window} AS {name}"
            for name in measures
        ],
        *[
            f"coalesce(_{name}_overall, sum({name}) {slice_window}) AS {name}_total"
            for name in measures
        ],
    )


def with_rolling_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    length: int,
    aggregates: Mapping[str, Column],
    chunk_rows: int = _CHUNK_ROWS,
) -> DataFrame:
    """Add rolling aggregates over up to ``length`` preceding rows in the group, excluding the current row.

    Groups are split into overlapping chunks: each includes a copy of the previous chunk's last rows.
    """
    chunk_rows = max(chunk_rows, length)
    numbered = with_running_totals(df, by, order_by, {"_place": lit(1)})
    primary_chunk = f"_place DIV {chunk_rows}"
    chunk_ids = expr(f"sequence({primary_chunk}, (_place + {length}) DIV {chunk_rows})")
    lookback_window = (
        Window.partitionBy(*by, "_chunk").orderBy("_place").rowsBetween(-length, -1)
    )
    return (
        numbered.withColumn("_chunk", explode(chunk_ids))
        .withColumns(
            {
                name: aggregate.over(lookback_window)
                for name, aggregate in aggregates.items()
            }
        )
        .where(f"_chunk = {primary_chunk}")
        .drop("_place", "_place_total", "_chunk")
    )


def exact_percentiles(
    df: DataFrame, by: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return ``n_values`` and the named nearest-rank percentiles for each group with non-null values.

    Percentile p is the ceil(p * n / 100)-th smallest value. To avoid a full sort, a first pass builds
    a log-scale histogram to find the bucket containing each target rank. Only the distinct values in
    those buckets are then sorted.
    """
    bucket = floor(
        signum(column)
        * log2(1 + 1e10 * F.abs(col(column).cast("double")))
        * _BUCKETS_PER_DOUBLING
    )
    bucketed = df.where(col(column).isNotNull()).select(
        *by, column, bucket.alias("_band")
    )

    window = Window.partitionBy(*by)
    target_buckets = materialize(
        bucketed.groupBy(*by, "_band")
        .count()
        .withColumns(
            {
                "n_values": F.sum("count").over(window),
                "_through": F.sum("count").over(window.orderBy("_band")),
            }
        )
        .withColumn("_percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn(
            "_rank",
            expr(
                "greatest(1, (_percent * n_values + 99) DIV 100) - (_through - count)"
            ),
        )
        .where("_rank >= 1 AND _rank <= count")
        .select(*by, "_band", "_percent", "_rank", "n_values")
    )

    candidates = lookup(
        bucketed, target_buckets, [*by, "_band"], "inner", null_safe=True
    )
    value_counts = candidates.groupBy(
        *by, "_percent", "_rank", "n_values", column
    ).count()
    ranked = with_running_totals(
        value_counts, [*by, "_percent"], [column], {"_through": col("count")}
    )
    at_or_above_rank = ranked.where("_through >= _rank")
    return at_or_above_rank.groupBy(*by, "n_values").agg(
        *[
            F.min(when(col("_percent") == pct, col(column))).alias(name)
            for name, pct in percentiles.items()
        ]
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so a large group shuffles at most
    ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {n}")


def build_range_predicates(df: DataFrame, column: str, n_ranges: int) -> list[Column]:
    """Build predicates that split a non-null column into up to ``n_ranges`` contiguous ranges of similar size.

    Together they cover every possible value, and each can be pushed down to a scan. Returns an empty
    list if ``df`` is empty.
    """
    boundaries = cut_points(df, column, n_ranges)
    return (
        []
        if boundaries is None
        else build_predicates_from_cut_points(df, column, boundaries)
    )


def cut_points(df: DataFrame, column: str, n_ranges: int) -> list[str] | None:
    """Return the range boundaries for :func:`build_range_predicates` as strings, or None if ``df`` is empty.

    These are the inclusive upper bounds of every range except the last.
    """
    probabilities = [i / n_ranges for i in range(n_ranges + 1)]
    [(quantiles,)] = df.select(
        percentile_approx(column, probabilities).cast("array<string>")
    ).collect()
    return quantiles and list(dict.fromkeys(quantiles[1:]))[:-1]


def build_predicates_from_cut_points(
    df: DataFrame, column: str, boundaries: Sequence[str]
) -> list[Column]:
    """Build one predicate per range from the boundaries returned by :func:`cut_points`."""
    value = col(column)
    upper_bounds = [lit(bound).cast(df.schema[column].dataType) for bound in boundaries]
    bound_checks = [lit(False), *[value <= bound for bound in upper_bounds], lit(True)]
    return [~previous & current for previous, current in pairwise(bound_checks)]


def build_min_max_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate that ``column`` is between its minimum and maximum in ``df``.

    Apply it before a join with ``df`` so that Parquet can skip data that cannot match.
    """
    bounds = df.select(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    return col(column).between(
        *[lit(bound).cast(df.schema[column].dataType) for bound in bounds]
    )


def build_data_skipping_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate like :func:`build_min_max_filter` that still skips Parquet data despite outliers.

    For integers, the widest gaps are excluded from the min/max range. Other types use equality checks
    if there are few distinct values, and are not filtered otherwise. The predicate is true for every
    non-null value in ``df``.
    """
    value = col(column)
    dtype = df.schema[column].dataType
    non_null_df = df.select(column).dropna()
    if not isinstance(dtype, IntegralType):
        distinct_values = (
            non_null_df.distinct()
            .select(value.cast("string"))
            .take(_MAX_IN_LIST_VALUES + 1)
        )
        if len(distinct_values) > _MAX_IN_LIST_VALUES:
            return lit(True)
        # Use OR because, for an IN list, Parquet only skips pages outside the list's min/max range.
        return reduce(
            or_,
            [value == lit(text).cast(dtype) for (text,) in distinct_values],
            lit(False),
        )

    low, high = non_null_df.select(F.min(column), F.max(column)).first()
    if low is None:
        return lit(False)
    bucket = shiftright(column, ((high - low) // _GAP_BUCKETS).bit_length())
    ranges = sorted(
        non_null_df.groupBy(bucket)
        .agg(F.min(column).alias("low"), F.max(column).alias("high"))
        .collect()
    )
    gaps = [(previous.high, current.low) for previous, current in pairwise(ranges)]
    widest_gaps = nlargest(_MAX_GAPS, gaps, key=lambda gap: gap[1] - gap[0])
    return reduce(
        and_,
        [(value <= start) | (value >= end) for start, end in widest_gaps],
        value.between(low, high),
    )


def _over_clause(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame_end: str = ""
) -> str:
    """Build an OVER clause for the whole partition or, with ``order_by``, from its start to ``frame_end``."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    frame = (
        f"ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        if order_by
        else ""
    )
    return f"OVER ({partition_clause} {frame})"
