"""Small or empty DataFrames built from literals. Unlike ``createDataFrame``, they need no Python workers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame by inlining ``rows`` as literals in the query plan."""
    if not rows:
        return empty_table(spark, schema)
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    structs = [struct(*map(lit, row)).cast(struct_type.toNullable()) for row in rows]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Build a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )
