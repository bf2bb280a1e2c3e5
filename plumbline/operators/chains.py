"""Resolve parent-child chains to their root nodes."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plumbline.operators.joins import Lookup
from plumbline.operators.sizes import choose_join_strategy
from plumbline.sources.files import save_table
from plumbline.sources.workspace import new_shared_path


def resolve_chain_roots(df: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Add each row's ``root`` and its ``depth``, the number of edges to that root.

    ``key_col`` must be unique. A row whose parent is null, unknown or the row itself is a root. Rows
    whose chain leads into a cycle get a null root and depth.

    Uses pointer jumping: each iteration advances a row to its ancestor's ancestor, so a chain of
    length n takes log2(n) iterations. Only unresolved rows are rewritten. If an iteration resolves
    none of them, all remaining rows lead into cycles.
    """
    checkpoint_dir = new_shared_path(df.sparkSession, "chains")
    edges = df.selectExpr(
        f"{key_col} AS node",
        f"{parent_col} AS ancestor",
        "1L AS depth",
        "false AS at_root",
    )
    strategy = choose_join_strategy(edges)
    node_lookup = Lookup(
        edges.selectExpr("node AS ancestor"), ["ancestor"], method=strategy
    )
    pending = save_table(
        node_lookup.join(edges.where("ancestor != node"), "left_semi"),
        f"{checkpoint_dir}/0",
    )

    resolved: list[DataFrame] = []
    for iteration in count(1):
        pointers = reduce(DataFrame.unionByName, resolved, pending).toDF(
            "ancestor", "next", "next_depth", "next_at_root"
        )
        updated = (
            Lookup(pointers, ["ancestor"], method=strategy)
            .join(pending)
            .selectExpr(
                "node",
                "coalesce(next, ancestor) AS ancestor",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_at_root, true) AS at_root",
            )
        )
        updated = save_table(updated, f"{checkpoint_dir}/{iteration}")
        resolved.append(updated.where("at_root"))
        pending = updated.where("NOT at_root")
        if not updated.selectExpr("bool_or(at_root) AND bool_or(NOT at_root)").first()[
            0
        ]:
            break

    ancestors = reduce(DataFrame.unionByName, resolved, pending)
    return df.join(ancestors, col(key_col) == col("node"), "left").selectExpr(
        *df.columns,
        f"CASE WHEN node IS NULL THEN {key_col} WHEN at_root THEN ancestor END AS root",
        "CASE WHEN node IS NULL THEN 0 WHEN at_root THEN CAST(depth AS INT) END AS depth",
    )
