"""Registry checks for delivered ids: unregistered ids, validity intervals and typo suggestions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, trim

from plumbline.functions.text import fold_case
from plumbline.jobs.distributors import DistributorRules, records
from plumbline.operators.joins import ValueList
from plumbline.operators.terms import find_rows_outside_intervals, count_interval_issues
from plumbline.operators.typos import find_one_edit_matches
from plumbline.sources.tables import DISTRIBUTOR_ID, Tables
from plumbline.sources.workspace import materialize


def unregistered_distributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered ids missing from the registry, distinguishing formatting errors from unknown ids.

    The ``reason`` is ``format`` if the id matches after trimming and ASCII case folding.
    """
    tables = Tables(spark, data_dir)
    unregistered_df = (
        records(_unregistered_rows(tables), DISTRIBUTOR_ID, "delivery_id", "arrived_at")
        .groupBy(DISTRIBUTOR_ID)
        .agg(
            count("*").alias("n_records"),
            count_distinct("delivery_id").alias("n_deliveries"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
    normalized_id = fold_case(trim(DISTRIBUTOR_ID)).alias("tidy_id")
    normalized_registry = ValueList(
        tables["distributor_registry"].select(normalized_id), "tidy_id"
    )
    return (
        normalized_registry.mark(
            materialize(unregistered_df.select("*", normalized_id)), "tidy_id", "known"
        )
        .withColumn("reason", expr("IF(known, 'format', 'unknown')"))
        .drop("tidy_id", "known")
    )


def nearest_registered_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unregistered id, count the registered ids at edit distance 1 and suggest the first."""
    tables = Tables(spark, data_dir)
    return find_one_edit_matches(
        _unregistered_rows(tables), tables["distributor_registry"], DISTRIBUTOR_ID
    )


def registry_term_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose id is in the registry but wasn't valid on the day they were recorded.

    The ``reason`` is ``not_yet`` before the id's first validity interval, ``lapsed`` after its last,
    and ``between_terms`` otherwise.
    """
    tables = Tables(spark, data_dir)
    dated_df = (
        tables["distributor_rows"]
        .selectExpr("record_id", DISTRIBUTOR_ID, "date(recorded_at) AS day")
        .dropna()
    )
    reason_sql = "CASE WHEN NOT started THEN 'not_yet' WHEN next_valid_from IS NULL THEN 'lapsed' ELSE 'between_terms' END"
    violations_df = find_rows_outside_intervals(
        dated_df, tables["distributor_registry"], DISTRIBUTOR_ID
    )
    return violations_df.withColumn("reason", expr(reason_sql)).drop("started")


def registry_term_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the registry for ids whose validity intervals are empty, overlap or have gaps.

    These issues make valid records appear unregistered, and senders can't fix them.
    """
    issues_df = count_interval_issues(
        Tables(spark, data_dir)["distributor_registry"], DISTRIBUTOR_ID
    )
    return issues_df.where("n_void + n_overlapping + n_gaps > 0")


def _unregistered_rows(tables: Tables) -> DataFrame:
    marked_df = DistributorRules.of(tables).registered_ids.mark(
        tables["distributor_rows"], DISTRIBUTOR_ID, "listed"
    )
    return marked_df.where("NOT listed")
