"""Shard a corpus using vector bin packing to balance bytes, tokens and rows.

Documents with identical text form a group, which stays in one shard. Each group is placed in the
shard whose residual capacity has the highest weighted dot product with the group's demand
(Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). Bytes are the hard constraint: a group
goes to a shard with enough free bytes or, if there is none, to the shard with the most free bytes.

The heuristic is sequential, so it runs in two phases. Heavy groups, whose count is bounded by the
number of shards, are placed first. Light groups are hash-partitioned into lanes of a few thousand.
Each lane gets a proportional share of the remaining capacity and is packed independently.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from plumbline.functions.text import unique_column_name
from plumbline.llm.batches import add_library_to_worker_path, to_utf8_bytes
from plumbline.llm.numbering import number_rows
from plumbline.llm.staging import stored
from plumbline.operators.joins import join_on, lookup

_DIMENSIONS = ("size", "n_tokens", "n_rows")
_WEIGHTS = np.array([16, 4, 1])
# A group is heavy if it takes at least this fraction of a shard's capacity in any dimension.
_HEAVY_SHARE = 1 / 16
_LANE_GROUPS_PER_SHARD = 256
_LARGE_ITEM_FACTOR = 3
_RESERVE_PER_SHARD = 16


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    n_tokens: Column | str,
    *,
    row_overhead: int = 16,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Build a shard manifest with ``doc_id``, ``size``, ``n_tokens``, ``text_crc32``, ``shard`` and ``slot``.

    A document's size is its UTF-8 byte length plus ``row_overhead``. Slots number each shard's documents
    from 0 in pseudorandom order. The result depends only on the input rows, not on their partitioning.

    A group with more bytes than a whole shard is split, since the shards could not be balanced otherwise.
    Null text is treated as empty and a null token count as 0. Duplicate rows each get a slot, ties are broken
    by hash, other columns are ignored, and empty input produces an empty manifest.
    """
    text_bytes = to_utf8_bytes(text)
    token_count = (col(n_tokens) if isinstance(n_tokens, str) else n_tokens).cast(
        "long"
    )
    doc_sizes = docs.select(
        col(doc_id).alias("doc_id"),
        (length(text_bytes).cast("long") + row_overhead).alias("size"),
        coalesce(token_count, lit(0)).alias("n_tokens"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("group"),
    )
    doc_sizes = stored(doc_sizes, "document-sizes").withColumn("n_rows", lit(1))
    totals = np.array(doc_sizes.agg(*_sum_dimensions()).first(), np.int64)
    capacity = np.maximum(totals, 1) / n_shards
    members = _split_oversized(doc_sizes, float(capacity[0]))
    groups = stored(members.groupBy("group").agg(*_sum_dimensions()), "text-groups")

    shares = [col(name) / float(limit) for name, limit in zip(_DIMENSIONS, capacity)]
    is_heavy = greatest(*shares) >= _HEAVY_SHARE
    initial_residual = np.ones((n_shards, len(_DIMENSIONS)))
    heavy_groups = stored(
        _assign_shards_by_lane(
            groups.where(is_heavy), 1, capacity, lambda _: initial_residual
        ),
        "heavy-groups",
    )
    residual = initial_residual.copy()
    for shard, *load in heavy_groups.groupBy("shard").agg(*_sum_dimensions()).collect():
        residual[shard] = np.maximum(1 - load / capacity, 1e-12)

    n_lanes = groups.count() // (n_shards * _LANE_GROUPS_PER_SHARD) + 1
    light_groups = _assign_shards_by_lane(
        groups.where(~is_heavy),
        n_lanes,
        capacity,
        lambda demand: residual / residual.sum(axis=0) * demand,
    )
    group_shards = stored(
        heavy_groups.union(light_groups).select("group", "shard"), "group-shards"
    )
    doc_shards = stored(
        lookup(members, group_shards, ["group"], "inner").drop("group", "n_rows"),
        "document-shards",
    )
    manifest = number_rows(doc_shards, "shard", ["doc_id", "text_crc32"], "slot")
    return manifest.select("doc_id", "size", "n_tokens", "text_crc32", "shard", "slot")


def write_shards(
    docs: DataFrame,
    manifest: DataFrame,
    path: str,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Write the manifest's documents and their ``slot`` to the new directory ``path``, partitioned by shard.

    A large shard is written by multiple tasks, with each file holding a contiguous range of slots.
    """
    join_key = unique_column_name("_key", docs.columns)
    keyed_docs = docs.drop("shard", "slot").withColumn(
        join_key, struct(col(doc_id), crc32(to_utf8_bytes(text)))
    )
    assignments = manifest.select(
        struct("doc_id", "text_crc32").alias(join_key), "shard", "slot"
    )
    sharded_docs = join_on(
        keyed_docs.dropDuplicates([join_key]), assignments, [join_key]
    ).drop(join_key)
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def place(demands: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Assign each demand vector to a bin, given residual capacities. The first dimension is the hard constraint."""
    residual = residual.copy()
    bins = np.empty(len(demands), np.int32)
    for item in _placement_order(demands, len(residual)):
        demand = demands[item]
        fits = residual[:, 0] >= min(demand[0], residual[:, 0].max())
        best_bin = bins[item] = np.where(
            fits, (residual * (demand * _WEIGHTS)).sum(axis=1), -np.inf
        ).argmax()
        residual[best_bin] -= demand
    return bins


def _placement_order(demands: np.ndarray, n_bins: int) -> np.ndarray:
    """Order large items first, then the rest by decreasing imbalance, and finally a reserve to even out bytes."""
    by_size = np.argsort(-demands[:, 0], kind="stable")
    large, small = np.split(
        by_size, [(demands[:, 0] > _LARGE_ITEM_FACTOR * demands[:, 0].mean()).sum()]
    )
    is_reserve = (
        np.arange(len(small))[::-1]
        % max(len(small) // (_RESERVE_PER_SHARD * n_bins), 1)
        == 0
    )
    unreserved = small[~is_reserve]
    return np.concatenate(
        [
            large,
            unreserved[np.argsort(-demands[unreserved].std(axis=1), kind="stable")],
            small[is_reserve],
        ]
    )


def _split_oversized(doc_sizes: DataFrame, shard_bytes: float) -> DataFrame:
    group_sizes = (
        doc_sizes.groupBy("group")
        .agg(F.sum("size").alias("size"))
        .where(col("size") > shard_bytes)
    )
    # Safe to broadcast: there are always fewer oversized groups than shards.
    oversized = group_sizes.select(
        "group", ceil(col("size") / (shard_bytes * _HEAVY_SHARE)).alias("n_parts")
    )
    salt = pmod(xxhash64("doc_id"), col("n_parts"))
    return (
        doc_sizes.join(
            broadcast(stored(oversized, "oversized-groups")), "group", "left"
        )
        .withColumn("group", xxhash64("group", salt))
        .drop("n_parts")
    )


def _assign_shards_by_lane(
    groups: DataFrame,
    n_lanes: int,
    capacity: np.ndarray,
    allocate_capacity: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Add ``shard`` to each group. ``allocate_capacity`` maps a lane's total demand to its per-shard capacities."""

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("group")
        demands = (
            np.column_stack([lane[name].to_numpy() for name in _DIMENSIONS]) / capacity
        )
        residual = allocate_capacity(demands.sum(axis=0))
        # Rotate the starting shard per lane; otherwise every lane's largest group would go to the same shard.
        start_shard = lane["lane"][0].as_py() % len(residual)
        shards = (
            place(demands, np.roll(residual, -start_shard, axis=0)) + start_shard
        ) % len(residual)
        return lane.drop_columns("lane").append_column(
            "shard", pa.array(shards, pa.int32())
        )

    add_library_to_worker_path(groups.sparkSession)
    lanes = groups.withColumn("lane", pmod("group", lit(n_lanes))).groupBy("lane")
    return lanes.applyInArrow(
        pack_lane, "group long, size long, n_tokens long, n_rows long, shard int"
    )


def _sum_dimensions() -> list[Column]:
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in _DIMENSIONS]
