"""Rule failure co-occurrence and repair prioritization.

Both jobs start by counting records per *failure pattern*, the set of rules that a record violates.
Seventeen rules give at most 131,071 patterns, so the counts table stays small at any data volume.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from plumbline.jobs.distributors import RULES, failure_patterns, rule_numbers
from plumbline.sources.literals import literal_table
from plumbline.sources.tables import Tables


def rule_cofailures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of rules that fail on the same records, to identify shared root causes and redundant rules.

    ``overlap`` is the Jaccard index of the two rules' failing records.
    """
    # A rule's highest co-occurrence count is with itself, which equals its total failure count.
    n_a, n_b = (
        F.max("n_both").over(Window.partitionBy(rule_col))
        for rule_col in ("rule_a", "rule_b")
    )
    return (
        _count_failure_patterns(Tables(spark, data_dir))
        .withColumn("rule_a", explode(rule_numbers()))
        .withColumn("rule_b", explode(rule_numbers()))
        .groupBy("rule_a", "rule_b")
        .agg(F.sum("count").alias("n_both"))
        .select("rule_a", "rule_b", n_a.alias("n_a"), n_b.alias("n_b"), "n_both")
        .where("rule_a != rule_b")
        .selectExpr(
            "*",
            "n_both / (n_a + n_b - n_both) AS overlap",
            "n_both = n_a AS a_implies_b",
        )
    )


def repair_priority_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the rules greedily, so that each repair releases the most records from quarantine.

    Ties are broken by the most remaining violations, then by the lowest rule number.
    """
    pattern_counts = dict(_count_failure_patterns(Tables(spark, data_dir)).collect())
    steps = [
        (step, *repair)
        for step, repair in enumerate(_greedy_repairs(pattern_counts), start=1)
    ]
    return literal_table(
        spark, steps, "step int, rule_no int, n_freed bigint, n_still_bad bigint"
    )


def _count_failure_patterns(tables: Tables) -> DataFrame:
    return (
        failure_patterns(tables)
        .where("broken != 0")
        .groupBy("broken")
        .agg(F.sum("n").alias("count"))
    )


def _greedy_repairs(
    pattern_counts: Mapping[int, int],
) -> Iterator[tuple[int, int, int]]:
    """Yield the rule number, released record count and remaining invalid record count for each repair."""

    def priority_key(rule_no: int) -> tuple[int, int, int]:
        bit = 1 << rule_no
        return (
            pattern_counts.get(bit, 0),
            sum(count for mask, count in pattern_counts.items() if mask & bit),
            -rule_no,
        )

    while pattern_counts:
        best_rule_no = max(range(len(RULES)), key=priority_key)
        remaining_counts: Counter[int] = Counter()
        for mask, count in pattern_counts.items():
            remaining_counts[mask & ~(1 << best_rule_no)] += count
        n_released = remaining_counts.pop(0, 0)
        yield best_rule_no, n_released, remaining_counts.total()
        pattern_counts = remaining_counts
