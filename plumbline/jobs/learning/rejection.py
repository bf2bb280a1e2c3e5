"""A rejection model trained on data stewards' verdicts, used to prioritize new deliveries for review."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from plumbline.jobs.distributors import CUTOFF, RULES, failure_patterns
from plumbline.sources.files import save_table
from plumbline.sources.literals import literal_table
from plumbline.sources.tables import Tables
from plumbline.sources.workspace import materialize, output_path

# Failure rates are square-root transformed: the first few bad records affect a steward's verdict most.
FEATURES = {
    "bad_share": "sqrt(n_bad / greatest(n_records, 1))",
    **{
        f"rule_{rule_no}_share": f"sqrt(n_broken_{rule_no} / greatest(n_records, 1))"
        for rule_no in range(len(RULES))
    },
    "size": "log1p(n_records)",
    "empty": "n_records = 0",
    "miscounted": "(declared_rows != n_records) IS TRUE",
    "resend": "replaces_id IS NOT NULL",
}
INTERCEPT = "intercept"

_RIDGE_PENALTY = 0.05
# The weights' last digits depend on task completion order. Rounding keeps the stored model reproducible.
_WEIGHT_DECIMALS = 6


def delivery_features(tables: Tables) -> DataFrame:
    """Return each manifest with ``n_records`` and one column per feature in :data:`FEATURES`."""
    count_exprs = {
        "n_records": "sum(n)",
        "n_bad": "sum(IF(broken != 0, n, 0))",
        **{
            f"n_broken_{rule_no}": f"sum(n * getbit(broken, {rule_no}))"
            for rule_no in range(len(RULES))
        },
    }
    counts_df = (
        failure_patterns(tables, "delivery_id")
        .groupBy("delivery_id")
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()])
    )
    feature_exprs = [
        f"CAST({expr} AS DOUBLE) AS {name}" for name, expr in FEATURES.items()
    ]
    deliveries_df = tables["deliveries"]
    joined_df = deliveries_df.join(counts_df, "delivery_id", "left").fillna(
        0, list(count_exprs)
    )
    return joined_df.selectExpr(*deliveries_df.columns, "n_records", *feature_exprs)


def fit_rejection_model(features_df: DataFrame) -> DataFrame:
    """Fit a logistic regression on the reviewed deliveries, and return its weights as a single row.

    Training requires both classes. If either is missing, all weights are zero and every score is 0.5.
    """
    training_df = features_df.where("verdict IN ('accepted', 'rejected')").select(
        F.expr("CAST(verdict = 'rejected' AS DOUBLE) AS label"),
        array_to_vector(array(*FEATURES)).alias("features"),
    )
    weights = [0.0] * (1 + len(FEATURES))
    if training_df.selectExpr("min(label) < max(label)").first()[0]:
        model = LogisticRegression(regParam=_RIDGE_PENALTY).fit(training_df)
        weights = [
            round(float(weight), _WEIGHT_DECIMALS)
            for weight in [model.intercept, *model.coefficients]
        ]
    schema = ", ".join(f"{name} double" for name in [INTERCEPT, *FEATURES])
    return literal_table(features_df.sparkSession, [weights], schema)


def score_deliveries(features_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability of rejection."""
    weights = model_df.first()
    log_odds = " + ".join(
        [f"{weights[INTERCEPT]}D", *[f"{weights[name]}D * {name}" for name in FEATURES]]
    )
    return features_df.withColumn("score", F.expr(f"1 / (1 + exp(-({log_odds})))"))


def delivery_rejection_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train on the reviewed deliveries received before ``cutoff``, and score those received on or after it.

    The weights are saved to ``rejection_model`` and read back for scoring.
    """
    features_df = materialize(delivery_features(Tables(spark, data_dir)))
    is_training = col("received_at") < cutoff
    model_df = fit_rejection_model(features_df.where(is_training))
    saved_model_df = save_table(
        model_df, output_path(spark, output_dir, "rejection_model")
    )
    return score_deliveries(features_df.where(~is_training), saved_model_df).select(
        "delivery_id", "n_records", "score"
    )
