"""Checks for allowed values, referential integrity, key uniqueness and attribute consistency."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if

from plumbline.functions.numbers import parse_whole_number
from plumbline.functions.results import literal_at
from plumbline.jobs.distributors import (
    DistributorRules,
    flag_value_violations,
    records,
    with_sender,
)
from plumbline.operators.containment import (
    foreign_key_check,
    key_uniqueness,
    list_usage,
)
from plumbline.plans.distributor import GENDERS, STATES
from plumbline.sources.tables import DISTRIBUTOR_ID, Tables

# Maps each list in ``allowed_values`` to the column validated against it.
LIST_CHECKS = {
    "states": "state",
    "genders": "gender",
    "ages": "age",
    "nothing": "state",
}


class ForeignKey(NamedTuple):
    """A column whose values must exist in the referenced column and, if ``mutual``, vice versa."""

    table: str
    column: str
    other_table: str
    other_column: str
    mutual: bool = False


FOREIGN_KEYS = (
    ForeignKey("lineitem", "l_orderkey", "orders", "o_orderkey", mutual=True),
    ForeignKey("lineitem", "l_partkey", "part", "p_partkey"),
    ForeignKey("lineitem", "l_suppkey", "supplier", "s_suppkey"),
    ForeignKey("orders", "o_custkey", "customer", "c_custkey"),
    ForeignKey("distributor_rows", "delivery_id", "deliveries", "delivery_id"),
    ForeignKey("deliveries", "replaces_id", "deliveries", "delivery_id"),
)


def allowed_list_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sender's categorical columns against the allowed lists, and count unlisted and unused values.

    Values are compared as strings, so ``07`` does not match ``7``. Rows without a manifest are
    grouped under a null sender.
    """
    tables = Tables(spark, data_dir)
    with_sender_df = with_sender(tables["distributor_rows"], tables)
    return list_usage(with_sender_df, ["sender"], LIST_CHECKS, tables["allowed_values"])


def foreign_key_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each foreign key's values exist in the large table it references."""
    tables = Tables(spark, data_dir)
    table_names = {name for fk in FOREIGN_KEYS for name in (fk.table, fk.other_table)}
    table_dfs = {name: tables[name] for name in table_names}
    result_dfs = [
        foreign_key_check(
            table_dfs[fk.table],
            fk.column,
            table_dfs[fk.other_table],
            fk.other_column,
            mutual=fk.mutual,
        )
        for fk in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, result_dfs)


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that distributor ids are unique within each delivery, ignoring loader duplicates."""
    ids_df = records(
        Tables(spark, data_dir)["distributor_rows"], "delivery_id", DISTRIBUTOR_ID
    )
    return key_uniqueness(ids_df, ["delivery_id"], DISTRIBUTOR_ID).withColumnRenamed(
        "worst", "worst_id"
    )


def conflicting_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distributors whose clean records differ in state or gender, or in age by more than a year.

    Clean records contain only allowed codes, so one conditional count per code avoids distinct counts.
    """
    tables = Tables(spark, data_dir)
    clean_df = flag_value_violations(tables["distributor_rows"]).where("broken = 0")
    states = sorted(STATES)
    conflicts_df = (
        records(
            clean_df,
            DISTRIBUTOR_ID,
            "state",
            "gender",
            parse_whole_number("age").alias("age"),
        )
        .groupBy(DISTRIBUTOR_ID)
        .agg(
            count("*").alias("n_records"),
            array(*[count_if(col("state") == state) for state in states]).alias(
                "per_state"
            ),
            array(*[count_if(col("gender") == gender) for gender in GENDERS]).alias(
                "per_gender"
            ),
            F.min("age").cast("int").alias("min_age"),
            F.max("age").cast("int").alias("max_age"),
        )
        .selectExpr(
            "*",
            "size(array_remove(per_state, 0L)) AS n_states",
            "size(array_remove(per_gender, 0L)) AS n_genders",
            "CAST(array_position(per_state, array_max(per_state)) - 1 AS INT) AS usual",
        )
        .where("n_states > 1 OR n_genders > 1 OR max_age - min_age > 1")
        .withColumn("usual_state", literal_at(states, "usual"))
        .select(
            DISTRIBUTOR_ID,
            "n_records",
            "n_states",
            "n_genders",
            "min_age",
            "max_age",
            "usual_state",
        )
    )
    return DistributorRules.of(tables).registered(conflicts_df)
