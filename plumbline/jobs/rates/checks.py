"""Data quality checks on the candidate release."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, lit, struct, try_multiply

from plumbline.functions.numbers import (
    number,
    number_of,
    to_numeric_array,
    parse_whole_number,
)
from plumbline.functions.results import with_pushdown_barrier, literal_at, rule_result
from plumbline.operators.columns import apply_to_columns, normalize, trim_columns
from plumbline.operators.compare import pair_by_key
from plumbline.operators.verify import count_rules
from plumbline.plans import conditions
from plumbline.plans.rules import satisfies
from plumbline.sources.tables import (
    RATE_KEY,
    RATE_LEVELS,
    RATE_TRENDS,
    TREND_LEVELS,
    Tables,
)

BENCH_YEARS = range(2019, 2025)
MODELS = ("lm", "wm")

_SERIES_KEY = [name for name in RATE_KEY if name != "bench_year"]
_VOLUME_TRENDS = [name for name in RATE_TRENDS if "cpt" in name or "upt" in name]
_IS_INDIVIDUAL = conditions.equal_text("lob", "INDIVIDUAL")
_NO_WM_CASES = conditions.is_null("wm_acpt")

# Units are per 1,000 members per year, while costs are per member per month (PMPM).
_MEMBER_MONTHS = 12_000

# Each rule's label is reported in the ``kind`` column.
RANGE_AND_SIGN_RULES = (
    satisfies(
        conditions.whole_between("bench_year", BENCH_YEARS[0], BENCH_YEARS[-1]),
        "whole_range",
    ),
    *[
        satisfies(conditions.not_negative(level), "non_negative")
        for level in RATE_LEVELS
    ],
    *[satisfies(conditions.positive(f"{model}_aupt"), "positive") for model in MODELS],
    *[
        satisfies(conditions.between(trend, -0.5, 0.5), "range")
        for trend in _VOLUME_TRENDS
    ],
)

BLANK_AND_NULL_RULES = (
    satisfies(conditions.blank("payer_type"), "payer_blank").where(_IS_INDIVIDUAL),
    satisfies(conditions.is_null("payer_type"), "payer_null").where(_IS_INDIVIDUAL),
    satisfies(~conditions.blank("payer_type"), "payer_given").where(~_IS_INDIVIDUAL),
    satisfies(
        conditions.all_null(["wm_aupt", "wm_ac", "wm_acpmpm"]), "wm_all_null"
    ).where(_NO_WM_CASES),
)


def rate_range_and_sign_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the ranges and signs of each rate book's numeric values, which are stored as strings."""
    counts = count_rules(
        Tables(spark, data_dir)["rate_candidate"], RANGE_AND_SIGN_RULES, by=["book_id"]
    )
    column_name = literal_at(
        [rule.column for rule in RANGE_AND_SIGN_RULES], "rule_no"
    ).alias("column_name")
    kind = literal_at([rule.label for rule in RANGE_AND_SIGN_RULES], "rule_no").alias(
        "kind"
    )
    return counts.select("book_id", column_name, kind, "n_rows", "n_match", "result")


def blank_and_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each rate book against the blank and null constraints that depend on other columns."""
    counts = count_rules(
        Tables(spark, data_dir)["rate_candidate"], BLANK_AND_NULL_RULES, by=["book_id"]
    )
    rule_name = literal_at(
        [rule.label for rule in BLANK_AND_NULL_RULES], "rule_no"
    ).alias("rule_name")
    return counts.select("book_id", rule_name, "n_rows", "n_match", "result")


def rate_normalized_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the candidate for comparison: trim its keys, and round its levels and unit cost trends."""
    measures = [*RATE_LEVELS, "faclm_trd", "baclm_trd"]
    normalized = normalize(
        Tables(spark, data_dir)["rate_candidate"], RATE_KEY, measures, number_of
    )
    return apply_to_columns(normalized, measures, lambda value: value.cast("long"))


def rate_formula_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rate rows whose PMPM cost differs by more than 0.001 from the value derived from units and unit cost."""
    model_structs = [
        f"struct('{model}' AS model, {model}_aupt AS units, {model}_ac AS cost, {model}_acpmpm AS stated)"
        for model in MODELS
    ]
    amounts = struct(
        *[number(name).alias(name) for name in ("units", "cost", "stated")]
    )
    units = col("amounts.units")
    unit_cost = col("amounts.cost")
    stated_pmpm = col("amounts.stated")
    return (
        trim_columns(Tables(spark, data_dir)["rate_candidate"], RATE_KEY)
        .selectExpr(*RATE_KEY, f"inline(array({', '.join(model_structs)}))")
        .withColumn("amounts", with_pushdown_barrier(amounts))
        .where(
            units.isNotNull()
            & unit_cost.isNotNull()
            & ~_matches_derived_rate(stated_pmpm, units, unit_cost)
        )
        .select(
            *RATE_KEY,
            "model",
            stated_pmpm.cast("double").alias("stated"),
            # Adding zero normalizes -0.0 to 0.0.
            (
                units.cast("double") * unit_cost.cast("double") / _MEMBER_MONTHS + 0.0
            ).alias("expected"),
        )
    )


def rate_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rate series with missing, duplicate or invalid benchmark years."""
    rows = _with_year(Tables(spark, data_dir)["rate_candidate"])
    years_sql = f"sequence({BENCH_YEARS[0]}, {BENCH_YEARS[-1]})"
    return (
        rows.groupBy(*_SERIES_KEY)
        .agg(
            array(*[expr(f"count_if(year = {year})") for year in BENCH_YEARS]).alias(
                "per_year"
            ),
            expr(
                f"count_if(year IS NULL OR year < {BENCH_YEARS[0]} OR year > {BENCH_YEARS[-1]}) AS n_stray"
            ),
        )
        .where("array_min(per_year) = 0 OR array_max(per_year) > 1 OR n_stray > 0")
        .selectExpr(
            *_SERIES_KEY,
            f"filter({years_sql}, (year, at) -> per_year[at] = 0) AS missing_years",
            f"filter({years_sql}, (year, at) -> per_year[at] > 1) AS repeated_years",
            "n_stray",
        )
    )


def rate_trend_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per book that the monthly trends are consistent with the year-over-year changes in levels.

    A year's forward trend must be within 0.0001 of both one twelfth of the change to the next year and
    the next year's negated backward trend. Years with multiple rows in a series are excluded.
    """
    rows = _with_year(Tables(spark, data_dir)["rate_candidate"]).where(
        "year IS NOT NULL"
    )
    levels = list(TREND_LEVELS.values())
    n_levels = len(TREND_LEVELS)
    current_rows = rows.withColumn(
        "values",
        to_numeric_array(rows, levels + [f"f{trend}_trd" for trend in TREND_LEVELS]),
    )
    next_rows = rows.withColumn(
        "values",
        to_numeric_array(rows, levels + [f"b{trend}_trd" for trend in TREND_LEVELS]),
    )
    return (
        pair_by_key(
            current_rows,
            next_rows.withColumn("year", col("year") - 1),
            [*_SERIES_KEY, "year"],
        )
        .where("n_left = 1 AND n_right = 1")
        .selectExpr("*", f"explode(sequence(0, {n_levels - 1})) AS position")
        .selectExpr(
            "book_id",
            "position",
            "right_values[position] - left_values[position] AS change",
            f"left_values[position + {n_levels}] AS forward",
            f"right_values[position + {n_levels}] AS backward",
        )
        .groupBy("book_id", literal_at(TREND_LEVELS, "position").alias("trend"))
        .agg(
            expr("count(1) AS n_rows"),
            expr(
                "count_if(abs(12 * forward - change) <= 0.0012 AND abs(forward + backward) <= 0.0001) AS n_match"
            ),
        )
        .withColumn("result", rule_result())
    )


def _with_year(rates: DataFrame) -> DataFrame:
    return trim_columns(rates, _SERIES_KEY).withColumn(
        "year", with_pushdown_barrier(parse_whole_number("bench_year"))
    )


def _matches_derived_rate(
    stated_pmpm: Column, units: Column, unit_cost: Column
) -> Column:
    """Check that ``stated_pmpm`` is within 0.001 of ``units * unit_cost / 12000``, using exact arithmetic.

    Spark would round a product with twenty decimal places, so both sides are scaled to integers. An
    overflow counts as a mismatch, since such a product far exceeds any stated value.
    """

    def scale_to_integer(value: Column) -> Column:
        return (value * expr("10000000000BD")).cast("decimal(20,0)")

    product = try_multiply(scale_to_integer(units), scale_to_integer(unit_cost))
    low, high = (
        (scale_to_integer(stated_pmpm) + margin) * (_MEMBER_MONTHS * 10**10)
        for margin in (-(10**7), 10**7)
    )
    return coalesce(product.between(low, high), lit(False))
