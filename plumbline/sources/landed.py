"""Parse CSV files ingested as ``file_id``, ``line_no`` and ``line_text`` rows, each with its own header.

Spark's CSV reader applies one header to all files in a load. Here each file's header is reduced to
a few integers, its *layout*, and joined back to the lines. No file is collected into a single
partition, so heavily skewed file sizes are safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    transform,
    xxhash64,
)

from plumbline.functions.delimited import field_value, split_fields
from plumbline.functions.text import fold_case, fold_name, sql_literal
from plumbline.operators.joins import lookup
from plumbline.operators.ordering import build_min_max_filter
from plumbline.sources.workspace import materialize

_IS_BLANK_SQL = "trim(line_text) = ''"
_LINE_SAMPLING_INTERVAL = 64


class LandedFiles:
    """Parses the CSV files in ``lines_df`` and matches their headers against the expected ``columns``.

    ``layouts`` has one row per file describing its header, which is the first non-blank line.
    ``header`` lists the lowercased field names. ``lacking`` is a bitmask in which bit i is set unless exactly
    one field matches ``columns[i]``. ``n_fields`` counts the header fields and ``n_unknown`` those that
    match no expected column. ``n_blank`` and ``n_data`` count the file's blank and data lines.
    """

    def __init__(self, lines_df: DataFrame, columns: Sequence[str]) -> None:
        self._lines, self._columns = lines_df, columns
        file_stats_df = materialize(_count_lines(lines_df))
        # Aggregating line_text directly would sort all lines. Instead, fetch the few header candidates
        # afterwards, in the same scan as the sample that all later joins use to detect skewed keys.
        is_header_candidate = build_min_max_filter(file_stats_df, "line_no")
        is_sampled = xxhash64("file_id", "line_no") % _LINE_SAMPLING_INTERVAL == 0
        subset_df = materialize(lines_df.where(is_header_candidate | is_sampled))
        self._sample = subset_df.where(is_sampled)
        headers_df = file_stats_df.join(
            subset_df.where(is_header_candidate), ["file_id", "line_no"], "left"
        )
        self.layouts = materialize(_parse_header_layouts(headers_df, columns))

    def data_rows(self, layouts_df: DataFrame) -> DataFrame:
        """Parse the data lines of the files in ``layouts_df`` into the expected columns, as strings.

        Columns missing from a file are null. ``surplus`` is the line's field count minus the header's.
        """
        value_cols = [
            field_value(get("fields", _position_column_name(i))).alias(name)
            for i, name in enumerate(self._columns)
        ]
        surplus_col = F.expr("size(fields) - n_fields AS surplus")
        return self._split_lines(layouts_df).select(
            "file_id", "line_no", *value_cols, "lacking", surplus_col
        )

    def unclaimed_fields(self, layouts_df: DataFrame) -> DataFrame:
        """Return each data line's ``value`` at every header ``position`` not mapped to an expected column."""
        mapped_positions = ", ".join(
            _position_column_name(i) for i in range(len(self._columns))
        )
        return (
            self._split_lines(layouts_df)
            .withColumn(
                "position",
                F.expr(
                    f"explode(array_except(sequence(0, n_fields - 1), array({mapped_positions})))"
                ),
            )
            .select(
                "file_id",
                "lacking",
                "position",
                field_value(get("fields", "position")).alias("value"),
            )
        )

    def sampled_fields(self, column_name: str) -> DataFrame:
        """Return all fields of the sampled lines as ``column_name``, to find frequent values without a full scan."""
        fields_df = self._sample.select(
            explode(split_fields(col("line_text"))).alias("field")
        )
        return fields_df.select(field_value(col("field")).alias(column_name))

    def _split_lines(self, layouts_df: DataFrame) -> DataFrame:
        """Join each data line to its file's layout and split it into ``fields``."""
        positions_df = layouts_df.drop("header", "n_blank", "n_data", "n_unknown")
        return (
            lookup(
                self._lines.where(f"NOT {_IS_BLANK_SQL}"),
                positions_df,
                ["file_id"],
                "inner",
                like=self._sample,
            )
            .where("line_no > header_no")
            .withColumn("fields", split_fields(col("line_text")))
        )


def _count_lines(lines_df: DataFrame) -> DataFrame:
    """Count each file's blank and data lines, and find the ``line_no`` of its header."""
    return lines_df.groupBy("file_id").agg(
        F.expr(f"count_if({_IS_BLANK_SQL}) AS n_blank"),
        F.expr(f"greatest(count_if(NOT {_IS_BLANK_SQL}) - 1, 0) AS n_data"),
        F.expr(f"min(line_no) FILTER (WHERE NOT {_IS_BLANK_SQL}) AS line_no"),
    )


def _parse_header_layouts(headers_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    name_literals = [sql_literal(fold_name(column)) for column in columns]
    position_exprs = [
        f"IF(size(filter(header, field -> field = {name})) = 1, CAST(array_position(header, {name}) - 1 AS INT), NULL)"
        for name in name_literals
    ]
    missing_mask_sql = " | ".join(
        f"IF({_position_column_name(i)} IS NULL, {1 << i}L, 0L)"
        for i in range(len(columns))
    )
    header_col = transform(split_fields(fold_case("line_text")), field_value)
    return (
        headers_df.withColumn("header", coalesce(header_col, array()))
        .selectExpr(
            "file_id",
            "n_blank",
            "n_data",
            "line_no AS header_no",
            "header",
            "size(header) AS n_fields",
            f"size(filter(header, field -> (field IN ({', '.join(name_literals)})) IS NOT TRUE)) AS n_unknown",
            *[
                f"{expr} AS {_position_column_name(i)}"
                for i, expr in enumerate(position_exprs)
            ],
        )
        .withColumn("lacking", F.expr(missing_mask_sql))
    )


def _position_column_name(index: int) -> str:
    return f"position_{index}"
