"""Validation suites that users declare in the ``check_rules`` table."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from plumbline.functions.results import FAILURE, match_ratio, literal_at
from plumbline.operators.columns import text_columns
from plumbline.operators.joins import ValueList
from plumbline.operators.reports import roll_up_statuses
from plumbline.operators.verify import count_rules
from plumbline.plans.declared import parse_rule_declaration
from plumbline.sources.literals import empty_table
from plumbline.sources.tables import DELIVERED_TABLES, Tables, text_schema

_RULE_METADATA_COLUMNS = ("rule_id", "table_name", "check_name", "severity")
_RESULT_SCHEMA = f"rule_id bigint, {text_schema(*_RULE_METADATA_COLUMNS[1:])}, n_rows bigint, n_match bigint, result string"

_RULES_PER_SCAN = 248
_MAX_INLINE_VALUES = 5_000


def run_declared_rules(
    declarations: DataFrame,
    allowed_values: DataFrame,
    tables: Mapping[str, DataFrame],
    *,
    by: Sequence[str] = (),
    max_inline_values: int = _MAX_INLINE_VALUES,
) -> DataFrame:
    """Return ``n_rows``, ``n_match`` and ``result`` for each rule declared on ``tables``, per ``by`` group.

    Declarations are configuration, so they are collected to the driver and compiled into one
    aggregation per table. An invalid declaration fails with null counts without affecting the others.
    """
    rule_rows = declarations.where(col("table_name").isin(*tables)).collect()
    inline_lists, lookup_lists = _resolve_value_lists(
        rule_rows, allowed_values, max_inline_values
    )

    results = [empty_table(declarations.sparkSession, _RESULT_SCHEMA)]
    for name, table in tables.items():
        table_rules, columns = [
            row for row in rule_rows if row.table_name == name
        ], text_columns(table)
        results.append(table.select(*by).limit(0))
        for start in range(0, len(table_rules), _RULES_PER_SCAN):
            chunk = table_rules[start : start + _RULES_PER_SCAN]
            counts = count_rules(
                table,
                [parse_rule_declaration(row, columns, inline_lists) for row in chunk],
                lookup_lists,
                by=by,
            )
            metadata = {
                field: literal_at([row[field] for row in chunk], "rule_no")
                for field in _RULE_METADATA_COLUMNS
            }
            results.append(counts.withColumns(metadata).drop("rule_no", "n_total"))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), results
    )


def declared_suites_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every declared rule against its target table, so adding a rule needs no code change."""
    results = _whole_table_results(Tables(spark, data_dir)).withColumn(
        "ratio", match_ratio()
    )
    return results.select(
        "rule_id", "table_name", "check_name", "n_rows", "n_match", "ratio", "result"
    )


def check_severity_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up declared rule results to one status per check and per table, distinguishing errors from warnings."""
    return roll_up_statuses(
        _whole_table_results(Tables(spark, data_dir)), by=["table_name"]
    )


def declared_checks_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared checks per delivery and per rate book to identify which files fail a check.

    ``file_id`` is the delivery ID or rate book ID. Like whole-table validation, this takes one scan per table.
    """
    tables = Tables(spark, data_dir)
    inputs = {
        name: tables.as_stored(name).withColumnRenamed(key, "file_id")
        for name, key in DELIVERED_TABLES.items()
    }
    results = run_declared_rules(
        tables["check_rules"], tables["allowed_values"], inputs, by=["file_id"]
    )
    return roll_up_statuses(results, by=["table_name", "file_id"]).withColumnRenamed(
        "table_status", "file_status"
    )


def _whole_table_results(tables: Tables) -> DataFrame:
    declarations = tables["check_rules"]
    inputs = {name: tables.as_stored(name) for name in DELIVERED_TABLES}
    unknown_table_failures = declarations.where(
        ~col("table_name").isin(*inputs)
    ).select(*_RULE_METADATA_COLUMNS, lit(FAILURE).alias("result"))
    results = run_declared_rules(declarations, tables["allowed_values"], inputs)
    return results.unionByName(unknown_table_failures, allowMissingColumns=True)


def _resolve_value_lists(
    rule_rows: Sequence[Row], allowed_values: DataFrame, max_inline_values: int
) -> tuple[dict[str, list[str]], dict[str, ValueList]]:
    """Resolve the referenced value lists to literals, or to lookup tables above ``max_inline_values`` total values."""
    values = {row.list_name: [] for row in rule_rows if row.list_name is not None}
    list_name = col("list_name")
    value_rows = allowed_values.where(list_name.isin(*values)).take(
        max_inline_values + 1
    )
    if len(value_rows) > max_inline_values:
        return {}, {
            name: ValueList(allowed_values.where(list_name == name), "allowed_value")
            for name in values
        }
    for value_row in value_rows:
        values[value_row.list_name].append(value_row.allowed_value)
    return values, {}
