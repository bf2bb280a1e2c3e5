"""Pattern mining: discover conditional rules, explain differences and score anomalies."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    isnull,
    length,
    lit,
    log2,
    struct,
)

from plumbline.functions.results import literal_at
from plumbline.functions.text import sql_name
from plumbline.operators.joins import Lookup, lookup
from plumbline.operators.ordering import top_n_per_group
from plumbline.sources.workspace import materialize

MATCH_ALL = "TRUE"

_EXPLANATION_FILTER = "10 * n_differing >= n_total AND n_differing / n_keys >= least(1.5 * n_total / n_all_keys, 0.9)"


def mine_conditional_rules(
    df: DataFrame,
    is_training: Column,
    condition_cols: Sequence[str],
    target_cols: Sequence[str],
    min_rows: int = 20,
    min_confidence_pct: int = 90,
) -> DataFrame:
    """Mine all rules of the form "if string column A is X, then column B is Y" from the training rows.

    A rule qualifies if at least ``min_rows`` training rows meet its condition and
    ``min_confidence_pct`` percent of them have the expected value. It is dropped as trivial if at
    least half of all training rows have that value. ``confirmed`` indicates whether the test rows
    reach the same confidence threshold.

    Only a condition's most frequent value can qualify, so two aggregations find every rule.
    """
    if min_confidence_pct <= 50:
        raise ValueError("A rule must hold for more than half of its rows")
    # Pairs without a condition column give the baseline value counts over all rows.
    pairs = [
        (cond_col, target)
        for cond_col in [None, *condition_cols]
        for target in target_cols
        if cond_col != target
    ]
    pair_structs = [
        struct(
            lit(i).alias("pair"),
            (df[sql_name(cond_col)] if cond_col else lit("")).alias("where_value"),
            df[sql_name(target)].alias("value"),
        )
        for i, (cond_col, target) in enumerate(pairs)
    ]
    top_values_df = materialize(
        df.select(is_training.alias("training"), inline(array(*pair_structs)))
        .where("where_value IS NOT NULL")
        .groupBy("pair", "where_value", "value")
        .agg(
            expr("count_if(training) AS train"), expr("count_if(NOT training) AS test")
        )
        .groupBy("pair", "where_value")
        .agg(
            expr("sum(train) AS n_train"),
            expr("sum(test) AS n_test"),
            expr("max(struct(train, value, test)) AS leader"),
            expr("min(struct(-train, value)).value AS tied_value"),
        )
        .where(f"n_train >= {min_rows} AND 2 * leader.train >= n_train")
        .withColumn(
            "where_column", literal_at([cond_col for cond_col, _ in pairs], "pair")
        )
        .withColumn("column_name", literal_at([target for _, target in pairs], "pair"))
    )
    # At most two values can each account for half of a column's rows.
    trivial_df = top_values_df.where("where_column IS NULL").selectExpr(
        "column_name", "explode(array(leader.value, tied_value)) AS expected_value"
    )
    rules_df = top_values_df.where(
        f"where_column IS NOT NULL AND leader.value IS NOT NULL AND 100 * leader.train >= {min_confidence_pct} * n_train"
    ).selectExpr(
        "where_column",
        "where_value",
        "column_name",
        "leader.value AS expected_value",
        "n_train",
        "leader.train AS n_train_match",
        "n_test",
        "leader.test AS n_test_match",
        f"n_test > 0 AND 100 * leader.test >= {min_confidence_pct} * n_test AS confirmed",
    )
    return rules_df.join(
        broadcast(trivial_df), ["column_name", "expected_value"], "left_anti"
    ).select(*rules_df.columns)


def explain_differences(
    segments_df: DataFrame,
    by: Sequence[str],
    conditions: Column,
    max_steps: int = 3,
    coverage_pct: int = 80,
) -> DataFrame:
    """Greedily select a few conditions that together cover most of each group's differences.

    ``segments_df`` holds ``n_keys`` and ``n_differing`` for each segment (combination of attributes).
    ``conditions`` is a string array of the candidate conditions that a segment satisfies. Each
    ``step`` selects the ``condition`` with the best F0.5 score on the segments not yet covered,
    which favours precision over recall; ties go to the shortest condition. ``lift`` is the ratio of
    its keys' mismatch rate to the whole group's. A group stops once ``explained_share``, the
    cumulative fraction of differences covered, reaches ``coverage_pct`` percent.

    A condition must cover at least 10% of the differences, and have either a lift of at least 1.5
    or a mismatch rate of at least 90%. If none qualifies, a final step with a null condition counts
    the unexplained remainder. Groups without differences are omitted.
    """
    segments_df = materialize(segments_df)
    totals_df = (
        segments_df.groupBy(*by)
        .agg(expr("sum(n_differing) AS n_total"), expr("sum(n_keys) AS n_all_keys"))
        .where("n_total > 0")
    )
    remaining_df = lookup(
        segments_df,
        totals_df.withColumn("n_open", col("n_total")),
        by,
        "inner",
        null_safe=True,
    )
    score = expr("n_differing / (4 * n_keys + n_open)")
    sort_order = [
        isnull("condition"),
        score.desc(),
        length("condition"),
        col("condition"),
    ]
    n_unexplained = expr("n_open - IF(condition IS NULL, 0, n_differing)")

    step_dfs = []
    for step in range(1, max_steps + 1):
        candidates_df = (
            remaining_df.withColumn(
                "condition", explode(array_append(conditions, lit(None).cast("string")))
            )
            .groupBy(*by, "n_total", "n_all_keys", "n_open", "condition")
            .agg(
                F.sum("n_keys").alias("n_keys"),
                F.sum("n_differing").alias("n_differing"),
            )
            .where(f"n_differing > 0 AND (condition IS NULL OR {_EXPLANATION_FILTER})")
        )
        best_df = materialize(
            top_n_per_group(candidates_df, by, sort_order, 1).withColumn(
                "n_left", n_unexplained
            )
        )
        step_dfs.append(best_df.withColumn("step", lit(step)))
        if step < max_steps:
            active_df = best_df.where(
                f"condition IS NOT NULL AND 100 * n_left > {100 - coverage_pct} * n_total"
            )
            remaining_df = (
                Lookup(active_df.select(*by, "condition", "n_left"), by, null_safe=True)
                .join(remaining_df, "inner", like=segments_df)
                .where(~array_contains(conditions, col("condition")))
                .drop("condition", "n_open")
                .withColumnRenamed("n_left", "n_open")
            )
    return reduce(DataFrame.unionByName, step_dfs).selectExpr(
        *by,
        "step",
        "condition",
        "n_keys",
        "n_differing",
        "n_differing / n_keys AS differing_share",
        "n_differing / n_keys * n_all_keys / n_total AS lift",
        "(n_total - n_left) / n_total AS explained_share",
    )


def rank_by_anomaly_score(
    df: DataFrame, feature_parents: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add an anomaly score (``surprise``), its top contributing feature (``reason``) and its rank (``place``).

    ``feature_parents`` maps each feature column to the features it is conditioned on. The score is
    the row's negative log-likelihood in bits: the sum of -log2 P(feature | parents). Tied scores
    share a rank. Features must be non-null and come from small fixed sets, such as codes or bins.
    All statistics are computed from the counts per feature combination. The number of combinations
    doesn't grow with the table, and the input rows are never sorted.
    """
    features = sorted(
        {
            name
            for feature, parents in feature_parents.items()
            for name in [feature, *parents]
        }
    )
    factor_structs = [
        struct(
            lit(feature).alias("factor"),
            array(*[col(name).cast("string") for name in parents])
            .cast("array<string>")
            .alias("given"),
            col(feature).cast("string").alias("value"),
        )
        for feature, parents in feature_parents.items()
    ]
    marginal_count = F.sum("count").over(Window.partitionBy("factor", "given"))
    joint_count = F.sum("count").over(Window.partitionBy("factor", "given", "value"))
    # This window is unpartitioned, but processes only one row per feature combination.
    higher_scores_window = Window.orderBy(desc("millibits")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    scores_df = (
        df.groupBy(*features)
        .count()
        .select("*", inline(array(*factor_structs)))
        .withColumn(
            "cost", F.round(1000 * log2(marginal_count / joint_count)).cast("long")
        )
        .groupBy(*features, "count")
        .agg(
            F.sum("cost").alias("millibits"),
            expr("max(struct(cost, factor)).factor AS reason"),
        )
        .select(
            *features,
            (coalesce(F.sum("count").over(higher_scores_window), lit(0)) + 1).alias(
                "place"
            ),
            expr("millibits / 1000 AS surprise"),
            "reason",
        )
    )
    return lookup(df, materialize(scores_df), features, "inner")
