"""Process a queue of delivery validation requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, coalesce, col, isnull, lit, when

from plumbline.functions.results import status
from plumbline.functions.strict_json import with_json_fields
from plumbline.functions.text import fold_case
from plumbline.jobs.distributors import DistributorRules
from plumbline.operators.joins import lookup, prefilter
from plumbline.plans.distributor import DISTRIBUTOR
from plumbline.sources.files import save_table
from plumbline.sources.run_config import RUN_MODES
from plumbline.sources.tables import Tables
from plumbline.sources.workspace import materialize, output_path


def run_request_dispatch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process every run request and write its outcome to the ``run_log`` table.

    A request is rejected (``bad_config``, ``unknown_mode``, ``unknown_file``), ``skipped`` because its
    delivery has no rows, or validated, with the number of failed rules in ``n_failed``. Each delivery
    is validated only once, even if several requests reference it.
    """
    tables = Tables(spark, data_dir)
    rows = tables["distributor_rows"]
    requests = materialize(
        _with_rejection_reason(tables["run_requests"]).select(
            "request_id", "delivery_id", "refusal"
        )
    )

    requested_rows = prefilter(
        rows, requests.where("refusal IS NULL").select("delivery_id")
    )
    failure_masks = materialize(
        DistributorRules.of(tables).failed(requested_rows, ["delivery_id"], like=rows)
    )

    validation_status = when(isnull("failed"), "skipped").otherwise(
        status(col("failed") == 0)
    )
    outcomes = lookup(requests, failure_masks, ["delivery_id"]).select(
        "request_id",
        "delivery_id",
        coalesce("refusal", validation_status).alias("outcome"),
        when(isnull("refusal"), bit_count("failed")).alias("n_failed"),
    )
    return save_table(outcomes, output_path(spark, output_dir, "run_log"))


def _with_rejection_reason(requests: DataFrame) -> DataFrame:
    configs = with_json_fields(
        requests, "config", {"run_mode": "runMode", "file_name": "fileName"}
    )
    known_mode = coalesce(fold_case("run_mode").isin(*RUN_MODES), lit(False))
    known_file = col("file_name").eqNullSafe(DISTRIBUTOR.name)
    reason = (
        when(col("corrupt"), "bad_config")
        .when(~known_mode, "unknown_mode")
        .when(~known_file, "unknown_file")
    )
    return configs.withColumn("refusal", reason)
