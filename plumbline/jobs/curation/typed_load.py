"""Load string data into a typed table and reconcile its numeric values against the source."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.numbers import number, parse_whole_number
from plumbline.operators.compare import compare_as
from plumbline.plans.catalog import register_suite
from plumbline.plans.rules import Suite, complete
from plumbline.sources.files import save_table
from plumbline.sources.tables import DISTRIBUTOR_ID, Tables
from plumbline.sources.workspace import output_path

TYPED_LOAD = register_suite(
    Suite.of("TYPED_LOAD", [complete("age"), complete("salary")]).compared_by(
        grouping=["delivery_id", DISTRIBUTOR_ID, "state", "gender"],
        numeric=["age", "salary"],
    )
)


def typed_load_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load distributor rows into ``typed_rows`` and identify deliveries whose numeric values were lost or altered.

    The load truncates ages to integers, and salaries of 10^10 or more overflow to null. The comparison
    detects both because it parses the source with no magnitude limit and rounds instead of truncating.
    """
    source_df = Tables(spark, data_dir)["distributor_rows"]
    typed_df = source_df.withColumns(
        {"age": parse_whole_number("age"), "salary": number("salary")}
    )
    loaded_df = save_table(typed_df, output_path(spark, output_dir, "typed_rows"))
    comparison_df = compare_as(
        TYPED_LOAD.name, source_df, loaded_df, by=["delivery_id"]
    )
    return comparison_df.toDF(
        "delivery_id", "column_name", "n_source_only", "n_loaded_only", "result"
    )
