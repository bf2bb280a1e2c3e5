"""Cross-table rules and control total reconciliation for the typed order and line item tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, year

from plumbline.functions.numbers import round_half_up
from plumbline.functions.results import literal_at, rule_result
from plumbline.operators.joins import lookup
from plumbline.operators.verify import count_rules
from plumbline.plans.rules import satisfies
from plumbline.sources.tables import Tables

ORDER_RULES = (
    satisfies("l_shipdate >= o_orderdate", "ships_after_order"),
    satisfies("l_extendedprice <= o_totalprice", "price_within_total"),
    satisfies("l_linestatus = o_orderstatus", "status_agrees").where(
        "o_orderstatus IN ('F', 'O')"
    ),
)

_MAX_AMOUNT = 1e12


def cross_table_order_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each line item against its order, and report how many lines and orders fail per order year.

    Aggregating per order first reuses the join's partitioning and avoids a distinct count.
    """
    tables = Tables(spark, data_dir)
    orders_df = tables["orders"].selectExpr(
        "o_orderkey AS l_orderkey", "o_orderdate", "o_totalprice", "o_orderstatus"
    )
    lines_df = lookup(
        tables["lineitem"], orders_df, ["l_orderkey"], "inner"
    ).withColumn("order_year", year("o_orderdate"))
    return (
        count_rules(lines_df, ORDER_RULES, by=["l_orderkey", "order_year"])
        .groupBy(
            "order_year",
            literal_at([rule.label for rule in ORDER_RULES], "rule_no").alias(
                "rule_name"
            ),
        )
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_match) AS n_match"),
            expr("count_if(n_match < n_rows) AS n_bad_orders"),
        )
        .withColumn("result", rule_result())
    )


def order_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's stated total with the exact sum of its line items, both rounded to whole units."""
    tables = Tables(spark, data_dir)
    stated_totals_df = tables["orders"].select(
        col("o_orderkey").alias("order_key"),
        round_half_up(_to_exact_amount("o_totalprice"))
        .cast("long")
        .alias("stated_total"),
        lit(True).alias("has_order"),
    )
    line_totals_df = (
        tables["lineitem"]
        .groupBy(col("l_orderkey").alias("order_key"))
        .agg(
            count("*").alias("n_lines"),
            round_half_up(F.sum(_to_exact_amount("l_extendedprice")))
            .cast("long")
            .alias("line_total"),
        )
    )
    status_sql = """CASE WHEN has_order IS NULL THEN 'no_order'
                     WHEN n_lines IS NULL THEN 'no_lines'
                     WHEN stated_total <=> line_total THEN 'equal'
                     ELSE 'different' END"""
    return stated_totals_df.join(line_totals_df, "order_key", "full").selectExpr(
        "order_key",
        "stated_total",
        "coalesce(n_lines, 0) AS n_lines",
        "line_total",
        f"{status_sql} AS status",
    )


def _to_exact_amount(column: str) -> Column:
    """Cast a floating-point amount to ``decimal(15,2)``, returning null if it is NaN or out of range."""
    return when(F.abs(column) < _MAX_AMOUNT, col(column).cast("decimal(15,2)"))
