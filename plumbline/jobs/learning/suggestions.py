"""Suggest validation rules for a table by profiling an accepted baseline version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from plumbline.jobs.validation.declared import run_declared_rules
from plumbline.operators.profiles import count_column_matches
from plumbline.plans import conditions
from plumbline.plans.declared import RULE_KINDS
from plumbline.plans.rules import WARNING
from plumbline.sources.files import save_table
from plumbline.sources.literals import empty_table
from plumbline.sources.tables import SCHEMAS, Tables
from plumbline.sources.workspace import output_path

# Candidate rule kinds for numeric and non-numeric columns.
NUMBER_KINDS = ["complete", "non_negative", "positive"]
TEXT_KINDS = ["complete", "upper", "trimmed"]


def suggest_rules(
    baseline: DataFrame, table_name: str, min_percent: int = 95
) -> DataFrame:
    """Build ``check_rules`` rows for ``table_name`` from rules that at least ``min_percent`` of baseline rows pass.

    A column is treated as numeric if most of its values are numbers. Each rule has warning severity,
    with a threshold one percentage point below the baseline pass rate, rounded down.
    """
    kinds = sorted({*NUMBER_KINDS, *TEXT_KINDS})
    predicates = {kind: RULE_KINDS[kind][0] for kind in kinds} | {
        "number": conditions.is_number
    }
    applicable_kinds = when(
        expr("2 * n_number > n_complete"), lit(NUMBER_KINDS)
    ).otherwise(lit(TEXT_KINDS))
    suggestions = (
        count_column_matches(baseline, predicates)
        .withColumn("wanted", applicable_kinds)
        .unpivot(
            ["column_name", "n_rows", "wanted"],
            [col(f"n_{kind}").alias(kind) for kind in kinds],
            "kind",
            "n",
        )
        .where(
            f"array_contains(wanted, kind) AND n > 0 AND 100 * n >= {min_percent} * n_rows"
        )
        .select(
            xxhash64(lit(table_name), "column_name", "kind").alias("rule_id"),
            lit(table_name).alias("table_name"),
            lit("suggested").alias("check_name"),
            lit(WARNING).alias("severity"),
            "kind",
            "column_name",
            expr("CAST(100 * n DIV n_rows - 1 AS INT) AS min_percent"),
        )
    )
    return empty_table(baseline.sparkSession, SCHEMAS["check_rules"]).unionByName(
        suggestions, allowMissingColumns=True
    )


def suggested_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline_table: str = "rate_baseline",
    target_table: str = "rate_candidate",
) -> DataFrame:
    """Suggest rules from the baseline table, save them to ``suggested_rules``, and run them on the target table.

    The saved table has the ``check_rules`` schema, so useful rules can be appended to that table.
    """
    tables = Tables(spark, data_dir)
    suggestions = suggest_rules(tables.as_stored(baseline_table), target_table)
    rules = save_table(suggestions, output_path(spark, output_dir, "suggested_rules"))
    results = run_declared_rules(
        rules, tables["allowed_values"], {target_table: tables.as_stored(target_table)}
    )
    return rules.join(results, "rule_id").select(
        "column_name", "kind", "min_percent", "n_rows", "n_match", "result"
    )
