"""Revalidate clean and quarantined records when the registry of allowed IDs changes."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_remove, bool_or, col, expr, isnull

from plumbline.jobs.distributors import DistributorRules, records, rule_numbers
from plumbline.operators.joins import lookup
from plumbline.sources.commits import AppendTable, KeyedTable
from plumbline.sources.tables import DISTRIBUTOR_ID, FILE_COLUMNS, Tables, text_schema
from plumbline.sources.workspace import materialize, output_path

_RECORD_SCHEMA = f"record_id bigint, delivery_id bigint, {text_schema(*FILE_COLUMNS)}"
_VALIDATED_SCHEMA = f"{_RECORD_SCHEMA}, broken_rules array<int>"
_IS_CLEAN = "size(broken_rules) = 0"


class QuarantineStore:
    """Persisted ``clean`` and ``quarantine`` tables. Records move between them as IDs are added or removed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.clean = KeyedTable(spark, f"{path}/clean", _RECORD_SCHEMA, ["record_id"])
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", _VALIDATED_SCHEMA, ["record_id"]
        )
        self.changes = AppendTable(
            spark, f"{path}/changes", f"{_VALIDATED_SCHEMA}, outcome string"
        )

    def found(self, df: DataFrame, rules: DistributorRules) -> None:
        """Validate all records and initialize both tables. Does nothing if they are already initialized."""
        if not self.quarantine.commit_names():
            flagged_df = materialize(
                records(rules.flag(df), "delivery_id", *FILE_COLUMNS, "broken")
            )
            self.clean.upsert("founding", flagged_df.where("broken = 0"))
            self.quarantine.upsert(
                "founding",
                flagged_df.where("broken != 0").withColumn(
                    "broken_rules", rule_numbers()
                ),
            )

    def apply(self, commit_name: str, changed_ids_df: DataFrame) -> DataFrame:
        """Revalidate and return the records for IDs whose ``listed`` status has changed.

        Only the outcome of rule 0 can change. The change log is written before either table is updated,
        so the operation is idempotent and safe to retry after an interruption.
        """
        if commit_name not in self.changes.commit_names():
            existing_df = self.quarantine.read().unionByName(
                self.clean.read().withColumn("broken_rules", array())
            )
            outcome_sql = "CASE WHEN size(other_rules) > 0 THEN 'held' WHEN listed THEN 'released' ELSE 'recalled' END"
            revalidated_df = (
                lookup(existing_df, changed_ids_df, [DISTRIBUTOR_ID], "inner")
                .withColumn("other_rules", array_remove("broken_rules", 0))
                .withColumn(
                    "broken_rules",
                    expr("IF(listed, other_rules, array_prepend(other_rules, 0))"),
                )
            )
            self.changes.append(
                commit_name, revalidated_df.withColumn("outcome", expr(outcome_sql))
            )
        changes_df = self.changes.read_commit(commit_name)
        released_df = changes_df.where(_IS_CLEAN)
        self.clean.upsert(
            commit_name, released_df, removed=changes_df.where("outcome = 'recalled'")
        )
        self.quarantine.upsert(
            commit_name, changes_df.where(f"NOT {_IS_CLEAN}"), removed=released_df
        )
        return changes_df


def registry_change_revalidation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    old_date: date = date(2025, 1, 1),
    new_date: date = date(2025, 3, 1),
) -> DataFrame:
    """Revalidate records after a registry change, releasing those that now pass and quarantining those that fail.

    The tables in ``sorted_records`` are initialized from the registry as of ``old_date``, then updated to the
    registry as of ``new_date``. An affected record that is invalid under both is marked ``held``.
    """
    tables = Tables(spark, data_dir)
    registry_df = tables["distributor_registry"]
    store = QuarantineStore(spark, output_path(spark, output_dir, "sorted_records"))
    store.found(
        tables["distributor_rows"],
        DistributorRules(registry_df.where(_is_valid_on(old_date))),
    )

    id_status_df = registry_df.groupBy(DISTRIBUTOR_ID).agg(
        bool_or(_is_valid_on(old_date)).alias("was_listed"),
        bool_or(_is_valid_on(new_date)).alias("listed"),
    )
    changes_df = store.apply(
        f"{old_date} to {new_date}",
        materialize(id_status_df.where("listed != was_listed")),
    )
    return changes_df.select(
        "record_id", "delivery_id", DISTRIBUTOR_ID, "broken_rules", "outcome"
    )


def _is_valid_on(as_of_date: date) -> Column:
    return (col("valid_from") <= as_of_date) & (
        isnull("valid_to") | (col("valid_to") > as_of_date)
    )
