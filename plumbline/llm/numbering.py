"""Consecutive row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, row_number, sqrt, xxhash64

from plumbline.functions.text import unique_column_name
from plumbline.llm.staging import stored
from plumbline.operators.sizes import choose_join_strategy


def number_rows(
    df: DataFrame, group_col: str, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a 0-based row number within each group, in a deterministic pseudorandom order.

    A group of n rows is salted into sqrt(n) buckets by a hash of ``key_cols``. Rows are numbered within
    their bucket and shifted by the bucket's offset, so no window partition holds much more than sqrt(n)
    rows. ``df`` is scanned three times and should be materialised; ``group_col`` must not contain nulls.
    """
    n_buckets_col, bucket_col, offset_col = (
        unique_column_name(name, df.columns)
        for name in ("_stripes", "_stripe", "_before")
    )
    bucket_counts = stored(
        df.groupBy(group_col).agg(ceil(sqrt(count("*"))).alias(n_buckets_col)),
        "group-sizes",
    )
    salted = df.join(bucket_counts.hint(choose_join_strategy(bucket_counts)), group_col)
    salted = salted.withColumn(
        bucket_col, pmod(xxhash64(*key_cols), col(n_buckets_col))
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(bucket_col)
    ) - col("count")
    offsets = stored(
        salted.groupBy(group_col, bucket_col)
        .count()
        .select(group_col, bucket_col, bucket_offset.alias(offset_col)),
        "stripes",
    )
    local_index = (
        row_number().over(Window.partitionBy(group_col, bucket_col).orderBy(*key_cols))
        - 1
    )
    joined = salted.join(
        offsets.hint(choose_join_strategy(offsets)), [group_col, bucket_col]
    )
    return joined.withColumn(output_col, col(offset_col) + local_index).drop(
        n_buckets_col, bucket_col, offset_col
    )
