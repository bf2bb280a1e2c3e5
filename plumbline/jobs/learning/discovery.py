"""Rule mining and anomaly detection for distributor records."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit, log2, regexp_extract, when

from plumbline.functions.numbers import number, parse_whole_number
from plumbline.jobs.distributors import CUTOFF, load_flagged_rows, records
from plumbline.operators.patterns import mine_conditional_rules, rank_by_anomaly_score
from plumbline.sources.tables import FILE_COLUMNS, Tables
from plumbline.sources.workspace import materialize

# Maps each feature of a clean record to the features it normally depends on.
FEATURE_DEPENDENCIES = {
    "state": ["id_letter"],
    "gender": ["state"],
    "age_band": ["state"],
    "salary_band": ["state", "age_band"],
    "age_notation": [],
    "salary_notation": [],
}


def conditional_rule_discovery(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Mine rules like "where age is 12, salary is 0" from historical records, and validate them on later ones."""
    condition_columns = ["state", "gender", "age"]
    columns = [*condition_columns, "salary"]
    is_training = (col("arrived_at") < cutoff).alias("training")
    records_df = records(
        Tables(spark, data_dir)["distributor_rows"], *columns, is_training
    )
    return mine_conditional_rules(
        records_df, col("training"), condition_columns, columns
    )


def unusual_record_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clean records by the anomaly score of their combination of values, highest first.

    ``surprise`` is the score in bits, and ``reason`` is the feature that contributes most. Typical
    anomalies are salaries in cents, states that contradict the id's letter, and unusual number formats.
    """
    clean_df = records(
        load_flagged_rows(Tables(spark, data_dir)).where("broken = 0"),
        "delivery_id",
        *FILE_COLUMNS
    )
    feature_exprs = {
        "id_letter": regexp_extract("distibutor_id", "([A-Z])[0-9]", 1),
        "age_band": floor(parse_whole_number("age") / 5),
        # Bucket on a log2 scale, with -1 for non-numeric values.
        "salary_band": coalesce(floor(log2(number("salary") + 1)), lit(-1)),
        "age_notation": _classify_number_format(col("age")),
        "salary_notation": _classify_number_format(col("salary")),
    }
    ranked_df = rank_by_anomaly_score(
        materialize(clean_df.withColumns(feature_exprs)), FEATURE_DEPENDENCIES
    )
    return ranked_df.select(
        "place", "record_id", "delivery_id", *FILE_COLUMNS, "surprise", "reason"
    )


def _classify_number_format(text: Column) -> Column:
    return (
        when(text.rlike(r"\A(?:0|[1-9][0-9]*+)\z"), "integer")
        .when(text.rlike(r"\A[0-9]++\.[0-9]++\z"), "decimal")
        .when(text.rlike(r"[0-9.][eE][+-]?[0-9]"), "scientific")
        .otherwise("other")
    )
