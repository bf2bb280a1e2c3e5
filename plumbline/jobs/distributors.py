"""Shared helpers for the distributor jobs: rule evaluation, record deduplication and sender lookup.

Loading is at-least-once, so ``distributor_rows`` contains exact duplicates. A *record* is one
distinct ``record_id``. It is *bad* if it violates any rule, and *clean* otherwise.

Rule 0 looks up the id in the registry, which grows with the data. Once the registry is too large to
broadcast, this rule requires a shuffle, unlike the other sixteen. Jobs therefore evaluate those first,
with :func:`flag_value_violations`, wherever that reduces the rows or columns in the registry join.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from plumbline.functions.numbers import number
from plumbline.functions.results import with_pushdown_barrier, set_bit_positions
from plumbline.operators.ids import distinct_counts, build_id_bitmaps
from plumbline.operators.joins import ValueList, lookup
from plumbline.operators.outcomes import (
    mask_columns,
    with_violation_mask,
    with_outcome_masks,
)
from plumbline.operators.verify import (
    count_outcomes,
    count_rules,
    compute_failed_rule_mask,
)
from plumbline.plans.distributor import DISTRIBUTOR, REGISTRY
from plumbline.sources.tables import DISTRIBUTOR_ID, Tables

RULES = DISTRIBUTOR.rules
# Row-level rules that need no lookup. The None placeholder preserves the rule numbers.
VALUE_RULES = (None, *RULES[1:])
RULE_COLUMNS = ("rule_no", "n_rows", "n_match", "result")

# Default first day of the later period, for jobs that split their input by date.
CUTOFF = date(2025, 2, 1)


class DistributorRules:
    """The DISTRIBUTOR rules bound to the registry used for id lookups.

    See :meth:`plumbline.operators.joins.Lookup.join` for the ``like`` parameter.
    """

    def __init__(self, registry: DataFrame) -> None:
        self.registered_ids = ValueList(registry, DISTRIBUTOR_ID)
        self.lists = {REGISTRY: self.registered_ids}

    @classmethod
    def of(cls, tables: Tables) -> "DistributorRules":
        """Create an instance from the ``distributor_registry`` table."""
        return cls(tables["distributor_registry"])

    def flag(self, df: DataFrame, *, like: DataFrame | None = None) -> DataFrame:
        """Add ``broken``, the bitmask of the rules that each row violates."""
        return self.flag_unregistered(
            flag_value_violations(df), like=df if like is None else like
        )

    def flag_unregistered(
        self, flagged_df: DataFrame, *, like: DataFrame | None = None
    ) -> DataFrame:
        """Add rule 0 violations to the bitmask from :func:`flag_value_violations`."""
        marked_df = self.registered_ids.mark(
            flagged_df, DISTRIBUTOR_ID, "_listed", like=like
        )
        return marked_df.withColumn(
            "broken", expr("IF(_listed, broken, broken | 1)")
        ).drop("_listed")

    def registered(self, distributors_df: DataFrame) -> DataFrame:
        """Filter a DataFrame with one row per id to the ids in the registry."""
        return self.registered_ids.keep_listed(distributors_df, DISTRIBUTOR_ID)

    def count(
        self, df: DataFrame, by: Sequence[str] = (), *, like: DataFrame | None = None
    ) -> DataFrame:
        """Return each rule's counts and result per group, including duplicate rows."""
        return count_rules(df, RULES, self.lists, by=by, like=like)

    def count_records(
        self,
        df: DataFrame,
        by: Sequence[str] = (),
        key: str = "record_id",
        *,
        like: DataFrame | None = None
    ) -> DataFrame:
        """Return each rule's counts and result per group, deduplicated by ``key``."""
        outcomes_df = distinct_counts(
            with_outcome_masks(df, RULES, self.lists, like=like),
            key,
            [*by, *mask_columns(RULES)],
        )
        return count_outcomes(outcomes_df, RULES, "n", by=by)

    def failed(
        self, df: DataFrame, by: Sequence[str], *, like: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per group with ``failed``, the bitmask of the rules whose result is Failure."""
        return compute_failed_rule_mask(df, RULES, self.lists, by=by, like=like)

    def patterns(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return partial record counts by ``columns`` and the ``broken`` bitmask. Sum ``n`` for the totals."""
        if self.registered_ids.fits:
            return distinct_counts(
                self.flag(df), "record_id", [*columns, "broken"]
            ).drop("n_loaded")

        # Shuffling by distributor id would scatter the bitmap blocks, so build them first, without rule 0.
        # Join only the two id columns to the registry, then merge the unregistered records back as bitmaps.
        marked_df = self.registered_ids.mark(
            df.select("record_id", DISTRIBUTOR_ID), DISTRIBUTOR_ID, "listed", like=df
        )
        unregistered_df = build_id_bitmaps(
            marked_df.where("NOT listed"), "record_id"
        ).withColumnRenamed("bits", "moved")
        return (
            build_id_bitmaps(
                flag_value_violations(df), "record_id", [*columns, "broken"]
            )
            .join(unregistered_df, "_block", "left")
            .withColumn("n_moved", expr("bigint(bit_count(bits & nvl(moved, 0)))"))
            .selectExpr(
                "*",
                "posexplode(array(bit_count(bits) - n_moved, n_moved)) AS (rule_0_bit, n)",
            )
            .where("n > 0")
            .selectExpr(*columns, "broken | rule_0_bit AS broken", "n")
        )


def flag_value_violations(df: DataFrame) -> DataFrame:
    """Add the ``broken`` violation bitmask for all rules except rule 0."""
    return with_violation_mask(df, VALUE_RULES)


def load_flagged_rows(tables: Tables) -> DataFrame:
    """Load all distributor rows, including duplicates, with the ``broken`` violation bitmask."""
    return DistributorRules.of(tables).flag(tables["distributor_rows"])


def failure_patterns(tables: Tables, *columns: str) -> DataFrame:
    """Apply :meth:`DistributorRules.patterns` to all distributor rows."""
    return DistributorRules.of(tables).patterns(tables["distributor_rows"], *columns)


def records(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``record_id`` and the given columns, then deduplicate. Only these columns are shuffled."""
    return df.select("record_id", *columns).distinct()


def filter_positive_salaries(df: DataFrame) -> DataFrame:
    """Return the records with a positive numeric salary, with ``delivery_id`` and the parsed ``salary``."""
    salaries_df = df.withColumn("salary", with_pushdown_barrier(number("salary")))
    return records(salaries_df.where("salary > 0"), "delivery_id", "salary")


def delivery_quality(tables: Tables) -> DataFrame:
    """Return ``n_records`` and ``n_bad`` for each non-empty delivery."""
    return (
        failure_patterns(tables, "delivery_id")
        .groupBy("delivery_id")
        .agg(expr("sum(n) AS n_records"), expr("sum(IF(broken != 0, n, 0)) AS n_bad"))
    )


def with_sender(
    df: DataFrame, tables: Tables, how: str = "left", *, summed: bool = False
) -> DataFrame:
    """Add the ``sender`` of each row's delivery. Rows without a manifest get null, or are dropped by an inner join.

    Set ``summed`` if the input is pre-aggregated to a few rows per delivery, to skip skew detection.
    """
    senders_df = tables["deliveries"].select("delivery_id", "sender")
    return lookup(
        df,
        senders_df,
        ["delivery_id"],
        how,
        like=senders_df.limit(0) if summed else tables["distributor_rows"],
    )


def rule_numbers(mask: str = "broken") -> Column:
    """Return the rule numbers set in a bitmask, in ascending order."""
    return set_bit_positions(mask, len(RULES))
