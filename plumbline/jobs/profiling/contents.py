"""Exact type and format profiles of string columns, used to write rules for new file types."""

import string
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode, translate

from plumbline.functions.results import literal_at
from plumbline.operators.profiles import infer_column_types
from plumbline.sources.tables import DELIVERED_TABLES, FILE_COLUMNS, Tables

# Maps each character class to its symbol in a format pattern (shape).
_SHAPE_CLASSES = {
    string.ascii_uppercase: "A",
    string.ascii_lowercase: "a",
    string.digits: "9",
}


def column_type_profile(
    spark: SparkSession, data_dir: str, min_percent: int = 95
) -> DataFrame:
    """Infer whether each string column of the delivered tables holds integers, decimals or text.

    All file columns are read as strings, so this shows which ones need range rules and how many of
    their values would be lost in a cast.
    """
    tables = Tables(spark, data_dir)
    profiles = [
        infer_column_types(tables.as_stored(name), min_percent).select(
            lit(name).alias("table_name"), "*"
        )
        for name in DELIVERED_TABLES
    ]
    return reduce(DataFrame.unionByName, profiles)


def value_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the format patterns in each file column, such as ``AA-A999999999``, to reveal malformed values.

    ``shape`` maps A-Z to ``A``, a-z to ``a`` and digits to ``9``, leaving other characters unchanged.
    ``share`` is the fraction of all rows, and ``first_record_id`` identifies an example record.
    """
    rows = Tables(spark, data_dir)["distributor_rows"]
    symbols = "".join(
        symbol * len(characters) for characters, symbol in _SHAPE_CLASSES.items()
    )
    shapes = array(
        *[
            translate(column, "".join(_SHAPE_CLASSES), symbols)
            for column in FILE_COLUMNS
        ]
    )
    return (
        rows.select("record_id", posexplode(shapes).alias("position", "shape"))
        .groupBy("position", "shape")
        .agg(count("*").alias("n_rows"), F.min("record_id").alias("first_record_id"))
        .withColumn("share", col("n_rows") / rows.select(count("*")).scalar())
        .select(
            literal_at(FILE_COLUMNS, "position").alias("column_name"),
            "shape",
            "n_rows",
            "share",
            "first_record_id",
        )
    )
