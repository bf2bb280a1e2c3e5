"""Exact distinct counts and deduplication of integer IDs using bitmaps.

Each *block* of 64 consecutive IDs is stored as a bigint with one bit per ID. Loaders assign IDs
sequentially, so a task shuffles up to 64 times fewer blocks than IDs, and never more blocks than IDs
even when they are sparse. Setting a bit is idempotent, so duplicate rows need no special handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from plumbline.operators.joins import lookup
from plumbline.sources.commits import KeyedTable
from plumbline.sources.workspace import materialize


def id_block_index(key: str) -> Column:
    """Return the block index of each ID, aliased as ``_block``."""
    return expr(f"shiftright({key}, 6) AS _block")


def build_id_bitmaps(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate IDs into one ``bits`` bitmap per ``by`` group and ``_block``."""
    return df.groupBy(*by, id_block_index(key)).agg(
        expr(f"bit_or({_bit_mask_sql(key)}) AS bits")
    )


def filter_by_id_bitmaps(df: DataFrame, key: str, bitmaps: DataFrame) -> DataFrame:
    """Return the rows whose ID is set in ``bitmaps``, as built by :func:`build_id_bitmaps`."""
    joined = lookup(
        df.select("*", id_block_index(key)),
        bitmaps.toDF("_block", "_bits"),
        ["_block"],
        "inner",
    )
    return joined.where(f"_bits & {_bit_mask_sql(key)} != 0").drop("_block", "_bits")


def distinct_counts(df: DataFrame, key: str, by: Sequence[str]) -> DataFrame:
    """Return partial counts per ``by`` group: ``n`` sums to the distinct ID count, ``n_loaded`` to the row count."""
    n_ids = expr(f"bit_count(bit_or({_bit_mask_sql(key)})) AS n")
    return (
        df.groupBy(*by, id_block_index(key))
        .agg(n_ids, count("*").alias("n_loaded"))
        .drop("_block")
    )


class SeenIds:
    """A persistent set of previously loaded IDs, used to deduplicate rows across loads."""

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self.key = key
        self.table = KeyedTable(
            spark, path, "_block bigint, seen bigint, repeated bigint", ["_block"]
        )

    def drop_seen(self, load_name: str, df: DataFrame) -> DataFrame:
        """Record a load's IDs and return the rows whose ID is new. Duplicates within the load are kept.

        The IDs found to be duplicates are also stored, so rerunning a load is idempotent.
        """
        indexed_df = df.select("*", id_block_index(self.key))
        committed_loads = self.table.commit_names()
        if load_name not in committed_loads:
            bitmaps = build_id_bitmaps(df, self.key)
            if not committed_loads:
                self.table.upsert(
                    load_name,
                    bitmaps.selectExpr("_block", "bits AS seen", "0L AS repeated"),
                )
                return df
            self.table.upsert(load_name, self._merged(materialize(bitmaps)))

        duplicates = (
            self.table.read_commit(load_name)
            .where("repeated != 0")
            .selectExpr("_block", "repeated AS _repeated")
        )
        if duplicates.isEmpty():
            return df
        is_new = f"coalesce(_repeated, 0) & {_bit_mask_sql(self.key)} = 0"
        return (
            lookup(indexed_df, duplicates, ["_block"])
            .where(is_new)
            .drop("_block", "_repeated")
        )

    def _merged(self, bitmaps: DataFrame) -> DataFrame:
        joined = bitmaps.join(
            self.table.read(bitmaps.select("_block")), "_block", "left"
        ).fillna(0, ["seen"])
        return joined.selectExpr(
            "_block", "bits | seen AS seen", "bits & seen AS repeated"
        )


def _bit_mask_sql(key: str) -> str:
    return f"shiftleft(1L, CAST({key} & 63 AS INT))"
