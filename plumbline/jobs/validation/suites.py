"""Validation suites defined in code and run on whole tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plumbline.jobs.distributors import RULE_COLUMNS, DistributorRules
from plumbline.operators.profiles import profile_text_quality
from plumbline.operators.reports import select_raw_results
from plumbline.operators.verify import verify
from plumbline.plans.catalog import register_suite, suite_for_file, suite_named
from plumbline.plans.rules import Suite, satisfies
from plumbline.sources.tables import DELIVERED_TABLES, Tables

ORDER_LINES = register_suite(
    Suite.of(
        "ORDER_LINES",
        [
            satisfies("l_partkey IS NOT NULL", "l_partkey should be given"),
            satisfies(
                "l_returnflag IS NULL OR l_returnflag IN ('A', 'N', 'R')",
                "l_returnflag should be known",
            ),
            satisfies(
                "l_quantity BETWEEN 1 AND 50", "l_quantity should be from 1 to 50"
            ),
            satisfies(
                "l_discount BETWEEN 0 AND 0.08", "l_discount should be at most 8%"
            ),
            satisfies("l_tax IS NULL OR l_tax >= 0", "l_tax should not be negative"),
            satisfies(
                "l_extendedprice IS NULL OR l_extendedprice > 0",
                "l_extendedprice should be positive",
            ),
            satisfies(
                "l_extendedprice >= 100 * l_quantity",
                "l_extendedprice should be 100 or more per unit",
            ),
            satisfies(
                "l_shipdate < DATE '2001-01-01'", "l_shipdate should be before 2001"
            ).where("l_linestatus = 'F'"),
            satisfies("l_discount = 0", "l_discount should be zero for returns").where(
                "l_returnflag = 'R'"
            ),
            satisfies("l_tax = 0", "l_tax should be zero for exchanges").where(
                "l_returnflag = 'X'"
            ),
        ],
    )
)


def distributor_raw_results(
    spark: SparkSession, data_dir: str, file_name: str = "DISTRIBUTOR"
) -> DataFrame:
    """Validate the loaded distributor rows and return each rule's full text and status without writing output.

    The suite is looked up by ``file_name``. Rows are read as stored, including duplicates.
    """
    tables = Tables(spark, data_dir)
    suite = suite_for_file(file_name)
    return select_raw_results(
        verify(
            tables.as_stored("distributor_rows"),
            suite,
            DistributorRules.of(tables).lists,
        )
    )


def typed_table_suite(
    spark: SparkSession,
    data_dir: str,
    table: str = "lineitem",
    suite: str = ORDER_LINES.name,
) -> DataFrame:
    """Run a registered suite of arbitrary SQL predicates on a typed table (order lines by default)."""
    return verify(Tables(spark, data_dir).as_stored(table), suite_named(suite)).select(
        *RULE_COLUMNS
    )


def text_hygiene_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every string column of the delivered tables is populated, uppercase and trimmed.

    The columns come from each table's schema, so a new column is covered without a new rule.
    """
    tables = Tables(spark, data_dir)
    profiles = [
        profile_text_quality(tables.as_stored(name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in DELIVERED_TABLES
    ]
    return reduce(DataFrame.unionByName, profiles)
