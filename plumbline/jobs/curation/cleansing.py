"""Repair formatting errors and measure the effect on validation results."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, trim, upper

from plumbline.functions.results import status
from plumbline.functions.text import empty_to_null
from plumbline.jobs.distributors import (
    RULES,
    VALUE_RULES,
    DistributorRules,
    flag_value_violations,
)
from plumbline.operators.columns import apply_to_columns, with_placeholders
from plumbline.operators.outcomes import mask_columns, with_outcome_masks
from plumbline.operators.verify import count_outcomes
from plumbline.sources.files import save_table
from plumbline.sources.tables import DISTRIBUTOR_ID, FILE_COLUMNS, Tables
from plumbline.sources.workspace import materialize, output_path


class Repair(NamedTuple):
    """A cleansing operation and the columns it applies to."""

    operation: Callable[[Column], Column]
    columns: Sequence[str]


REPAIRS = (
    Repair(trim, FILE_COLUMNS),
    Repair(empty_to_null, FILE_COLUMNS),
    Repair(upper, ("state", "gender")),
)


def apply_repairs(df: DataFrame, repairs: Sequence[Repair] = REPAIRS) -> DataFrame:
    """Apply the repairs in order."""
    for operation, columns in repairs:
        df = apply_to_columns(df, columns, operation)
    return df


def cleanse_and_revalidate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    repairs: Sequence[Repair] = REPAIRS,
) -> DataFrame:
    """Write the repaired rows to ``repaired_rows`` and report the violations fixed and introduced per rule.

    Each row is validated before and after repair in a single pass, which avoids joining the two versions.
    """
    tables = Tables(spark, data_dir)
    df = tables["distributor_rows"]
    save_table(
        apply_repairs(df, repairs), output_path(spark, output_dir, "repaired_rows")
    )

    counts_df = count_outcomes(
        _count_repair_outcomes(df, repairs, DistributorRules.of(tables)),
        RULES,
        "count",
        by=["broken"],
    )
    counts_df = counts_df.selectExpr(
        "*",
        "getbit(broken, rule_no) = 1 AS broken_before",
        "n_rows - n_match AS n_broken",
    )
    return (
        with_placeholders(counts_df, "rule_no", range(len(RULES)))
        .groupBy("rule_no")
        .agg(
            expr("sum(n_total) FILTER (WHERE broken_before) AS n_broken_before"),
            expr("sum(n_broken) AS n_broken_after"),
            expr("sum(n_total - n_broken) FILTER (WHERE broken_before) AS n_fixed"),
            expr("sum(n_broken) FILTER (WHERE NOT broken_before) AS n_newly_broken"),
            status(expr("sum(n_rows) > 0 AND sum(n_broken) = 0")).alias("result_after"),
        )
        .fillna(0)
    )


def _count_repair_outcomes(
    df: DataFrame, repairs: Sequence[Repair], rules: DistributorRules
) -> DataFrame:
    """Count rows by their pre-repair ``broken`` bitmask and their post-repair outcomes.

    Unchanged IDs reuse their outcome for rule 0. Only IDs modified by the repairs are looked up again.
    """
    [mask_col] = mask_columns(RULES)
    repaired_df = apply_repairs(
        flag_value_violations(df).withColumn("stored_id", col(DISTRIBUTOR_ID)), repairs
    )
    revalidated_df = with_outcome_masks(repaired_df, VALUE_RULES).selectExpr(
        "broken",
        mask_col,
        f"stored_id AS {DISTRIBUTOR_ID}",
        f"stored_id <=> {DISTRIBUTOR_ID} AS same_id",
        f"nullif({DISTRIBUTOR_ID}, stored_id) AS new_id",
    )
    flagged_df = rules.flag_unregistered(revalidated_df, like=df)
    counts_df = materialize(
        flagged_df.groupBy("broken", mask_col, "same_id", "new_id").count()
    )
    rule_0_bit = "CASE WHEN same_id THEN broken & 1 WHEN listed THEN 0 ELSE 1 END"
    return rules.registered_ids.mark(counts_df, "new_id", "listed").withColumn(
        mask_col, expr(f"{mask_col} | {rule_0_bit}")
    )
