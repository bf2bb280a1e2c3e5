"""Read a delivery of CSV files that may have different headers and multiline quoted values.

By default, Spark's reader applies one file's header to all files by position. The ``multiLine`` option
must also be chosen up front: when off, a multiline value produces a spurious row, and when on, an
unclosed quote silently consumes the rest of the file and files can't be split across tasks.

The raw lines are therefore inspected before parsing. Each file is then read with its own header,
and stays splittable unless it actually contains a multiline value.
"""

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    struct,
    when,
)

from plumbline.functions.text import fold_name, sql_name
from plumbline.sources.files import logged_failure, read_file

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_OPENS_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_CLOSES_QUOTE_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\z'


class UnclosedQuoteError(ValueError):
    """Raised when a quoted value isn't closed at a field boundary, making row boundaries ambiguous."""


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header, or a directory of such files, with all columns as strings.

    Columns are matched by name, ignoring case and order. A column that is missing from any file
    with data rows is dropped, so it counts as missing from the whole delivery.
    """
    lines_df = _lines(read_file(spark, path, "text"))
    with logged_failure(f"read {path}"):
        layouts = _group_files_by_layout(lines_df).collect()
        if multiline_files := [
            file for layout in layouts if layout.multiline for file in layout.files
        ]:
            _validate_quotes(
                _lines(read_file(spark, _escape_glob_paths(multiline_files), "text"))
            )
    if not layouts:
        return read_file(spark, path).limit(0)

    layout_dfs = [
        read_file(spark, _escape_glob_paths(layout.files), multiline=layout.multiline)
        for layout in layouts
    ]
    common_columns = set.intersection(
        *(set(map(fold_name, df.columns)) for df in layout_dfs)
    )
    columns = [
        sql_name(name)
        for name in layout_dfs[0].columns
        if fold_name(name) in common_columns
    ]
    return reduce(DataFrame.union, [df.select(*columns) for df in layout_dfs])


def _lines(text_df: DataFrame) -> DataFrame:
    """Return non-blank lines with their ``file``, position (``place``) and whether they end inside a quoted value."""
    return text_df.where("trim(value) != ''").select(
        "value",
        col("_metadata.file_path").alias("file"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        (col("value").contains('"') & col("value").rlike(_OPENS_QUOTE_PATTERN)).alias(
            "opens"
        ),
    )


def _group_files_by_layout(lines_df: DataFrame) -> DataFrame:
    """Group the files that have data rows by header and multiline mode, so each group can be read together.

    The result is safe to collect, since Spark has already listed all of the files on the driver.
    """
    # Including collect_set makes Spark use hash aggregation instead of sorting all lines to find each header.
    files_df = lines_df.groupBy("file").agg(
        min_by("value", "place").alias("header"),
        min_by("opens", "place").alias("header_goes_on"),
        array_max(collect_set("opens")).alias("multiline"),
        count("*").alias("n_lines"),
    )
    groups = files_df.where("n_lines > 1").groupBy(
        "header", "multiline", expr("IF(header_goes_on, file, NULL)")
    )
    return groups.agg(collect_list("file").alias("files"))


def _validate_quotes(lines_df: DataFrame) -> None:
    """Check that, in multiline files, lines with an odd number of quotes alternately open and close a value."""
    row_number = F.row_number().over(
        Window.partitionBy("file", "is_odd").orderBy("place")
    )
    violation = (
        lines_df.withColumn("is_odd", regexp_count("value", lit('"')) % 2 == 1)
        .where("is_odd OR opens")
        .select(
            "file",
            "place",
            "is_odd",
            "opens",
            col("value").rlike(_CLOSES_QUOTE_PATTERN).alias("closes"),
        )
        .withColumn(
            "in_turn", when(row_number % 2 == 1, col("opens")).otherwise(col("closes"))
        )
        .groupBy("file")
        .agg(
            expr("count_if(is_odd) AS n_odd"),
            expr("bool_or(is_odd AND NOT in_turn) AS out_of_turn"),
        )
        .where("n_odd = 0 OR n_odd % 2 = 1 OR out_of_turn")
        .first()
    )
    if violation:
        raise UnclosedQuoteError(
            f"{unquote(violation.file)} has a quote that is not closed"
        )


def _escape_glob_paths(files: list[str]) -> list[str]:
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files]
