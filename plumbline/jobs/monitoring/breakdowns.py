"""Validation failure breakdowns by segment, distributor, value and sender."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_first,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    row_number,
    when,
)

from plumbline.functions.text import fold_name
from plumbline.jobs.distributors import (
    RULES,
    DistributorRules,
    failure_patterns,
    flag_value_violations,
    load_flagged_rows,
    records,
    rule_numbers,
    with_sender,
)
from plumbline.operators.columns import apply_to_columns
from plumbline.operators.ids import distinct_counts
from plumbline.operators.ordering import top_n_per_group
from plumbline.sources.tables import DISTRIBUTOR_ID, FILE_COLUMNS, Tables
from plumbline.sources.workspace import materialize


def segment_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invalid record counts by sender and state, by sender, by state, and overall.

    ``grain`` identifies the aggregation level, distinguishing a rolled-up column from a real null. Records
    are pre-aggregated by delivery and state, so the cube expands only those aggregates to the four levels.
    """
    tables = Tables(spark, data_dir)
    delivery_state_counts = (
        failure_patterns(tables, "delivery_id", "state")
        .groupBy("delivery_id", "state")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(IF(broken != 0, n, 0)) AS bad"),
            expr("sum(n * bit_count(broken)) AS breaks"),
        )
    )
    return (
        with_sender(delivery_state_counts, tables, summed=True)
        .cube("sender", "state")
        .agg(
            expr(
                "elt(CAST(grouping_id() AS INT) + 1, 'sender_state', 'sender', 'state', 'total') AS grain"
            ),
            expr("sum(n) AS n_records"),
            expr("sum(bad) AS n_bad"),
            expr("sum(breaks) AS n_breaks"),
            expr("count(DISTINCT IF(bad > 0, delivery_id, NULL)) AS n_bad_deliveries"),
        )
        .withColumn("bad_share", expr("n_bad / n_records"))
        .select(
            "grain",
            "sender",
            "state",
            "n_records",
            "n_bad",
            "n_breaks",
            "n_bad_deliveries",
            "bad_share",
        )
    )


def worst_distributors(
    spark: SparkSession, data_dir: str, top_n: int = 100
) -> DataFrame:
    """Rank registered distributors by invalid record count and report the rule each violates most often.

    Only invalid records are shuffled. Valid records are counted afterwards, for the top ids only.
    """
    tables = Tables(spark, data_dir)
    rows = tables["distributor_rows"]
    rule_counts_sql = ", ".join(
        f"sum(getbit(broken, {rule_no}))" for rule_no in range(len(RULES))
    )
    failure_counts = (
        records(
            flag_value_violations(rows).where("broken != 0"),
            DISTRIBUTOR_ID,
            "broken",
            "arrived_at",
        )
        .groupBy(DISTRIBUTOR_ID)
        .agg(
            expr("count(1) AS n_bad"),
            expr(f"array({rule_counts_sql}) AS per_rule"),
            expr("max(arrived_at) AS last_bad_at"),
        )
    )
    rank_order = [desc("n_bad"), asc(DISTRIBUTOR_ID)]
    ranked_distributors = materialize(
        DistributorRules.of(tables)
        .registered(failure_counts)
        .orderBy(*rank_order)
        .limit(top_n)
        .withColumn("place", row_number().over(Window.orderBy(*rank_order)))
        .withColumn(
            "top_rule",
            expr("CAST(array_position(per_rule, array_max(per_rule)) - 1 AS INT)"),
        )
    )
    matched_rows = rows.join(
        broadcast(ranked_distributors), DISTRIBUTOR_ID, "left_semi"
    )
    return (
        distinct_counts(matched_rows, "record_id", [DISTRIBUTOR_ID])
        .groupBy(DISTRIBUTOR_ID)
        .agg(F.sum("n").alias("n_records"))
        .join(broadcast(ranked_distributors), DISTRIBUTOR_ID)
        .select(
            "place", DISTRIBUTOR_ID, "n_records", "n_bad", "top_rule", "last_bad_at"
        )
    )


def top_offending_values(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each violated rule's most frequent invalid values and their share of its failing rows."""
    tables = Tables(spark, data_dir)
    rows = tables["distributor_rows"]
    # Rows that pass the value rules can only fail on their id, so null their other values before the registry join.
    pruned_rows = apply_to_columns(
        flag_value_violations(rows),
        FILE_COLUMNS[1:],
        lambda value: when(col("broken") != 0, value),
    )
    tested_values = array(*[fold_name(rule.column) for rule in RULES])
    value_counts = materialize(
        DistributorRules.of(tables)
        .flag_unregistered(pruned_rows, like=rows)
        .where("broken != 0")
        .withColumn("rule_no", explode(rule_numbers()))
        .groupBy("rule_no", get(tested_values, "rule_no").alias("bad_value"))
        .agg(count("*").alias("n_rows"))
    )
    rule_totals = value_counts.groupBy("rule_no").agg(F.sum("n_rows").alias("n_broken"))
    return (
        top_n_per_group(
            value_counts,
            ["rule_no"],
            [desc("n_rows"), asc_nulls_first("bad_value")],
            top_n,
        )
        .join(rule_totals, "rule_no")
        .selectExpr(
            "rule_no", "place", "bad_value", "n_rows", "n_rows / n_broken AS share"
        )
    )


def failure_examples(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return the latest failing records for each sender and rule as examples.

    ``n_broken`` is the total number of the sender's records that violate the rule.
    """
    tables = Tables(spark, data_dir)
    invalid = records(
        load_flagged_rows(tables).where("broken != 0"),
        "delivery_id",
        *FILE_COLUMNS,
        "arrived_at",
        "broken",
    )
    violations = materialize(with_sender(invalid, tables, "inner")).withColumn(
        "rule_no", explode(rule_numbers())
    )
    group_keys = ["sender", "rule_no"]
    return (
        top_n_per_group(
            violations, group_keys, [desc("arrived_at"), desc("record_id")], top_n
        )
        .join(
            violations.groupBy(*group_keys).agg(count("*").alias("n_broken")),
            group_keys,
        )
        .select(
            *group_keys, "place", "record_id", "delivery_id", *FILE_COLUMNS, "n_broken"
        )
    )
