"""Evaluate data quality rules against a table, overall or per group.

All rules are compiled into one projection and one aggregation, so the table is scanned once and
each task shuffles one row of counts per group. Only value lists that are supplied as lookup
tables add a join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from plumbline.functions.results import match_ratio, literal_at, rule_result
from plumbline.functions.text import fold_name, sql_name, unique_column_name
from plumbline.operators.outcomes import (
    MASK_PREFIX,
    RULES_PER_MASK,
    ValueLists,
    update_outcome_masks,
    can_evaluate,
    covers_sql,
    mask_columns,
    matches_sql,
    with_outcome_masks,
)
from plumbline.plans.rules import Rule, Suite
from plumbline.sources.literals import literal_table

_RESERVED_NAMES = frozenset(
    "rule_no n_total n_rows n_match result ratio file_name check_name severity column_name tested_column "
    "test_case constraint_text _covered _matching".split()
)


def verify(
    df: DataFrame,
    suite: Suite,
    value_lists: ValueLists | None = None,
    *,
    by: Sequence[str] = (),
    isolate_missing: bool = False,
) -> DataFrame:
    """Evaluate a suite and return one row of counts and metadata per rule and ``by`` group.

    A missing column is reported as a failure instead of raising. By default it fails every rule, with
    null counts, because a table with the wrong schema can't be trusted. With ``isolate_missing`` only
    the rules that reference the column fail. Input columns may have any name, but those in ``by``
    must not collide with a result column.
    """
    if conflicts := [
        name for name in by if fold_name(name.strip("`")) in _RESERVED_NAMES
    ]:
        raise ValueError(
            f"The results have their own column {conflicts[0]}; rename it to verify by it"
        )
    return with_rule_metadata(
        count_rules(df, _resolve_rules(df, suite, isolate_missing), value_lists, by=by),
        suite,
    )


def verify_while_writing(
    df: DataFrame,
    suite: Suite,
    write: Callable[[DataFrame], object],
    value_lists: ValueLists | None = None,
) -> DataFrame:
    """Pass the data to ``write`` and return the same result as :func:`verify`, without a second scan.

    The counts are collected as observed metrics, so ``write`` must consume the rows exactly once.
    It shouldn't sort them, since a global sort samples its input first.
    """
    rules = _resolve_rules(df, suite, isolate_missing=False)
    observation = Observation()
    masks = unique_column_name(MASK_PREFIX, df.columns)
    outcomes_df = with_outcome_masks(df, rules, value_lists, masks=masks)
    write(
        outcomes_df.observe(
            observation, *map(F.expr, _group_aggregates(rules, "1L", masks))
        ).drop(*mask_columns(rules, masks))
    )
    schema = "n_total bigint, _covered array<bigint>, _matching array<bigint>"
    counts = observation.get
    totals_df = literal_table(
        df.sparkSession,
        [(counts["n_total"], counts["_covered"], counts["_matching"])],
        schema,
    )
    return with_rule_metadata(_explode_rule_counts(totals_df, rules, by=()), suite)


def with_rule_metadata(counts_df: DataFrame, suite: Suite) -> DataFrame:
    """Add the match ratio and the rule metadata used in reports to the result of :func:`count_rules`."""
    rules = suite.rules
    checks = [check for check in suite.checks for _ in check.rules]
    metadata = {
        "check_name": [check.name for check in checks],
        "severity": [check.severity for check in checks],
        "column_name": [rule.subject for rule in rules],
        "tested_column": [rule.column for rule in rules],
        "test_case": [rule.test_case for rule in rules],
        "constraint_text": [rule.constraint_text for rule in rules],
    }
    metadata_columns = {
        name: literal_at(values, "rule_no").cast("string")
        for name, values in metadata.items()
    }
    return counts_df.withColumns(
        {"ratio": match_ratio(), "file_name": lit(suite.name), **metadata_columns}
    )


def count_rules(
    df: DataFrame,
    rules: Sequence[Rule | None],
    value_lists: ValueLists | None = None,
    *,
    by: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group and ``rule_no``, with ``n_total``, ``n_rows``, ``n_match`` and ``result``.

    ``n_total`` counts the group's rows, ``n_rows`` those in the rule's scope and ``n_match`` the
    in-scope rows that match. None marks a rule that can't be evaluated: it fails with null counts.
    ``df`` may be a streaming DataFrame; for ``like`` see :meth:`plumbline.operators.joins.Lookup.join`.
    """
    outcomes_df, weight, masks = _weighted_outcomes(df, rules, value_lists, by, like)
    return count_outcomes(outcomes_df, rules, weight, by=by, masks=masks)


def count_outcomes(
    outcomes_df: DataFrame,
    rules: Sequence[Rule | None],
    weight: str,
    *,
    by: Sequence[str] = (),
    masks: str = MASK_PREFIX,
) -> DataFrame:
    """Aggregate precomputed outcome masks as :func:`count_rules` does, counting each row ``weight`` times."""
    return _explode_rule_counts(
        outcomes_df.groupBy(*by).agg(
            *map(F.expr, _group_aggregates(rules, weight, masks))
        ),
        rules,
        by,
    )


def compute_failed_rule_mask(
    df: DataFrame,
    rules: Sequence[Rule],
    value_lists: ValueLists | None = None,
    *,
    by: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with ``failed``, a bigint bitmask with bit ``rule_no`` set for each failed rule."""
    if len(rules) > 2 * RULES_PER_MASK:
        raise ValueError(
            f"One bigint holds at most {2 * RULES_PER_MASK} rules, not {len(rules)}"
        )
    outcomes_df, weight, masks = _weighted_outcomes(df, rules, value_lists, by, like)
    bit_exprs = []
    for rule_no, rule in enumerate(rules):
        n_rows, n_match = _rule_aggregates(rule_no, rule, weight, masks)
        bit_exprs.append(
            f"IF({n_rows} > 0 AND 100 * {n_match} >= {rule.min_percent} * {n_rows}, 0L, {1 << rule_no}L)"
        )
    return outcomes_df.groupBy(*by).agg(F.expr(f"{' | '.join(bit_exprs)} AS failed"))


def _resolve_rules(
    df: DataFrame, suite: Suite, isolate_missing: bool
) -> list[Rule | None]:
    """Return the suite's rules, with None for those that fail because of a missing column."""
    rules = [rule if can_evaluate(df, rule) else None for rule in suite.rules]
    return rules if isolate_missing or None not in rules else [None] * len(rules)


def _weighted_outcomes(
    df: DataFrame,
    rules: Sequence[Rule | None],
    value_lists: ValueLists | None,
    by: Sequence[str],
    like: DataFrame | None,
) -> tuple[DataFrame, str, str]:
    """Return the rule outcomes (possibly pre-aggregated), the row weight column name and the mask column prefix."""
    weight = unique_column_name("_weight", df.columns)
    masks = unique_column_name(MASK_PREFIX, df.columns)
    large_lists = {
        name
        for name, values in (value_lists or {}).items()
        if not values.fits and not df.isStreaming
    }
    join_rules = [
        rule if rule and large_lists.intersection(rule.list_names) else None
        for rule in rules
    ]
    join_columns = {
        fold_name(ref.column) for rule in join_rules if rule for ref in rule.readings
    }

    def pre_aggregate(outcomes_df: DataFrame, *keys: str) -> DataFrame:
        return outcomes_df.groupBy(*keys, *mask_columns(rules, masks)).agg(
            count("*").alias(weight)
        )

    if (
        not by
        and len(join_columns) == 1
        and not any(rule and rule.free_sql for rule in join_rules)
    ):
        # Pre-aggregating by the join key removes skew, so the join needs no sampling or salting.
        other_rules = [
            None if join_rule else rule for rule, join_rule in zip(rules, join_rules)
        ]
        counts_df = pre_aggregate(
            with_outcome_masks(df, other_rules, value_lists, masks=masks),
            sql_name(*join_columns),
        )
        return (
            update_outcome_masks(
                counts_df, join_rules, value_lists, like=counts_df.limit(0), masks=masks
            ),
            weight,
            masks,
        )
    outcomes_df = with_outcome_masks(df, rules, value_lists, like=like, masks=masks)
    if by and join_columns:
        # The join has spread every group across all partitions. Shuffling bitmasks moves far
        # less data than shuffling one counter per rule.
        return pre_aggregate(outcomes_df, *by), weight, masks
    return outcomes_df.selectExpr("*", f"1L AS {weight}"), weight, masks


def _group_aggregates(
    rules: Sequence[Rule | None], weight: str, masks: str
) -> list[str]:
    """Build the SQL aggregates for a group: its row count and arrays of in-scope and matching counts per rule."""
    n_rows, n_match = zip(
        *[
            _rule_aggregates(rule_no, rule, weight, masks)
            for rule_no, rule in enumerate(rules)
        ]
    )
    return [
        f"{_sum_or_zero_sql(weight)} AS n_total",
        f"array({', '.join(n_rows)}) AS _covered",
        f"array({', '.join(n_match)}) AS _matching",
    ]


def _explode_rule_counts(
    totals_df: DataFrame, rules: Sequence[Rule | None], by: Sequence[str]
) -> DataFrame:
    min_percent = literal_at(
        [rule.min_percent if rule else 100 for rule in rules], "rule_no"
    )
    return (
        totals_df.selectExpr("*", "posexplode_outer(_covered) AS (rule_no, n_rows)")
        .select(
            *by, "rule_no", "n_total", "n_rows", F.expr("_matching[rule_no] AS n_match")
        )
        .withColumn("result", rule_result(min_percent))
    )


def _rule_aggregates(
    rule_no: int, rule: Rule | None, weight: str, masks: str
) -> tuple[str, str]:
    """Build the SQL aggregates for a rule's ``n_rows`` and ``n_match``."""
    if rule is None:
        return "CAST(NULL AS BIGINT)", "CAST(NULL AS BIGINT)"
    in_scope_weight = (
        f"IF({covers_sql(rule_no, masks)}, {weight}, 0L)" if rule.scope else weight
    )
    return _sum_or_zero_sql(in_scope_weight), _sum_or_zero_sql(
        f"IF({matches_sql(rule_no, masks)}, {weight}, 0L)"
    )


def _sum_or_zero_sql(expr: str) -> str:
    return f"coalesce(sum({expr}), 0L)"
