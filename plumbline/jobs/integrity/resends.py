"""Change detection, duplicate detection and version resolution for re-sent deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from plumbline.jobs.distributors import DistributorRules, records, rule_numbers
from plumbline.operators.chains import resolve_chain_roots
from plumbline.operators.joins import Lookup, lookup, prefilter
from plumbline.operators.sizes import choose_join_strategy
from plumbline.sources.tables import FILE_COLUMNS, Tables
from plumbline.sources.workspace import materialize


def resend_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each resend against the file it replaces: rows kept, removed and added, and whether the sets match.

    The join only looks up new rows in the old file. The removed count is derived from the old file's
    record count, so a large file with many resends isn't replicated for each of them.
    """
    tables = Tables(spark, data_dir)
    resends_df = _get_resends(tables)
    affected_df = lookup(
        tables["distributor_rows"],
        _get_resend_deliveries(resends_df),
        ["delivery_id"],
        "inner",
    )
    group_columns = ["delivery_id", "replaces_id", *FILE_COLUMNS]
    counts_df = materialize(
        records(affected_df, *group_columns).groupBy(*group_columns).count()
    )

    old_counts_df = counts_df.selectExpr(
        "delivery_id AS replaces_id", *FILE_COLUMNS, "count AS old_count"
    )
    new_totals_df = (
        lookup(
            counts_df.where("replaces_id IS NOT NULL"),
            old_counts_df,
            ["replaces_id", *FILE_COLUMNS],
            null_safe=True,
        )
        .groupBy("delivery_id")
        .agg(
            expr("sum(count) AS n_new"),
            expr("count(1) AS n_new_distinct"),
            expr("sum(least(count, coalesce(old_count, 0))) AS n_kept"),
            expr("count(old_count) AS n_kept_distinct"),
        )
    )
    old_totals_df = old_counts_df.groupBy("replaces_id").agg(
        expr("sum(old_count) AS n_old"), expr("count(1) AS n_old_distinct")
    )
    return (
        lookup(resends_df, old_totals_df, ["replaces_id"])
        .join(new_totals_df, "delivery_id", "left")
        .fillna(0)
        .selectExpr(
            "delivery_id",
            "replaces_id",
            "n_kept",
            "n_old - n_kept AS n_removed",
            "n_new - n_kept AS n_added",
            "n_old_distinct = n_kept_distinct AND n_new_distinct = n_kept_distinct AS same_set",
        )
    )


def resend_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fixed, regressed and still-failing rules for each resend.

    Pairs in which either file is empty are excluded, as there is nothing to compare.
    """
    tables = Tables(spark, data_dir)
    source_df = tables["distributor_rows"]
    resends_df = _get_resends(tables)
    affected_df = prefilter(
        source_df, _get_resend_deliveries(resends_df).select("delivery_id")
    )
    failure_masks_df = materialize(
        DistributorRules.of(tables).failed(affected_df, ["delivery_id"], like=source_df)
    )
    change_masks = {
        "fixed": "before & ~failed",
        "regressed": "failed & ~before",
        "unfixed": "failed & before",
    }
    return (
        lookup(
            resends_df,
            failure_masks_df.toDF("replaces_id", "before"),
            ["replaces_id"],
            "inner",
        )
        .join(failure_masks_df, "delivery_id")
        .withColumns(
            {
                f"{change}_rules": rule_numbers(mask)
                for change, mask in change_masks.items()
            }
        )
        .drop("before", "failed")
    )


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that duplicate the records of a delivery with a lower id, ignoring row order.

    If a duplicate isn't ``declared`` as a resend, consumers double-count its rows. To avoid pairwise
    comparison, each file is reduced to a 128-bit fingerprint: the sums of two hashes of its records.
    """
    tables = Tables(spark, data_dir)
    # xxhash64 skips nulls, so add null flags to distinguish (null, "x") from ("x", null).
    hash_inputs = ", ".join(f"{column}, {column} IS NULL" for column in FILE_COLUMNS)
    hashes = [
        expr(f"xxhash64({seed}, {hash_inputs}) AS hash_{seed}") for seed in (1, 2)
    ]
    fingerprint_columns = ["n_records", "sum_1", "sum_2"]
    fingerprints_df = materialize(
        records(tables["distributor_rows"], "delivery_id", *hashes)
        .groupBy("delivery_id")
        .agg(
            expr("count(1) AS n_records"),
            *[
                expr(f"sum(CAST(hash_{seed} AS DECIMAL(28))) AS sum_{seed}")
                for seed in (1, 2)
            ],
        )
    )
    counts_df = fingerprints_df.groupBy(*fingerprint_columns).agg(
        F.min("delivery_id").alias("first_delivery_id"), count("*").alias("n")
    )
    return (
        lookup(fingerprints_df, counts_df.where("n > 1"), fingerprint_columns, "inner")
        .where("delivery_id != first_delivery_id")
        .join(_get_resends(tables), "delivery_id", "left")
        .selectExpr(
            "delivery_id",
            "first_delivery_id",
            "n_records",
            "replaces_id IS NOT NULL AS declared",
        )
    )


def resend_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each resend chain to its original delivery, and find the version whose report is current.

    Deliveries with the same original form a version tree, including branches. The current version
    is the deepest, with ties going to the latest. Deliveries whose links form a cycle belong to no tree.
    """
    deliveries_df = Tables(spark, data_dir)["deliveries"].select(
        "delivery_id", "replaces_id", "received_at"
    )
    versions_df = resolve_chain_roots(
        deliveries_df, "delivery_id", "replaces_id"
    ).withColumnRenamed("root", "original_id")
    summary_df = versions_df.groupBy("original_id").agg(
        expr("count(1) AS n_versions"),
        expr("max(struct(depth, received_at, delivery_id)).delivery_id AS current_id"),
    )
    # Choose the join strategy from deliveries_df: the summary has no more rows, and the same row width.
    joined_df = Lookup(
        summary_df, ["original_id"], method=choose_join_strategy(deliveries_df)
    ).join(versions_df)
    return joined_df.select(
        "delivery_id", "original_id", "depth", "n_versions", "current_id"
    )


def _get_resends(tables: Tables) -> DataFrame:
    return (
        tables["deliveries"]
        .where("replaces_id != delivery_id")
        .select("delivery_id", "replaces_id")
    )


def _get_resend_deliveries(resends_df: DataFrame) -> DataFrame:
    """Return one row per resend or replaced delivery, with ``replaces_id`` set for the resends."""
    replaced_df = resends_df.selectExpr("replaces_id AS delivery_id")
    combined_df = resends_df.unionByName(replaced_df, allowMissingColumns=True)
    return combined_df.groupBy("delivery_id").agg(
        F.max("replaces_id").alias("replaces_id")
    )
