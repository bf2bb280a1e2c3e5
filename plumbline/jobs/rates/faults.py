"""Distinguish data corruption in a release from intentional revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from plumbline.jobs.rates.comparison import pair_measures, load_releases

# Scale factors that indicate a wrong unit or a misplaced decimal point.
_SCALE_ERROR_FACTORS = (10, 100, 1000)

# SQL predicates that classify the change from ``old`` to ``new``. The first match takes precedence.
CHANGE_KINDS = {
    "same": "old <=> new",
    "lost": "new IS NULL",
    "gained": "old IS NULL",
    "flipped": "new = -old",
    "rescaled": " OR ".join(
        f"new = {factor} * old OR old = {factor} * new"
        for factor in _SCALE_ERROR_FACTORS
    ),
    "nudged": "100 * abs(new - old) <= abs(old)",
    "revised": "true",
}


def rate_change_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each book's value changes by kind, to distinguish corruption such as sign flips from revisions.

    Only keys with exactly one row in each release are compared. A book's ``verdict`` is ``damaged`` if a
    value became null, was negated or was rescaled. Otherwise it is ``revised`` if a null was populated
    or a value changed by more than 1%, and ``steady`` if not.
    """
    kind = f"CASE {' '.join(f'WHEN {predicate} THEN {i}' for i, predicate in enumerate(CHANGE_KINDS.values()))} END"
    verdict = """CASE WHEN n_lost + n_flipped + n_rescaled > 0 THEN 'damaged'
                      WHEN n_gained + n_revised > 0 THEN 'revised'
                      ELSE 'steady' END"""
    return (
        pair_measures(*load_releases(spark, data_dir))
        .withColumn("kind", expr(kind))
        .groupBy("book_id")
        .agg(
            *[
                expr(f"count_if(kind = {i}) AS n_{name}")
                for i, name in enumerate(CHANGE_KINDS)
            ]
        )
        .withColumn("verdict", expr(verdict))
    )
