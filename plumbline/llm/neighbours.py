"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing.

Each vector is encoded as a learned binary code. A query retrieves all codes within a Hamming radius from
a :class:`~plumbline.llm.binary_codes.MultiIndex`, and the candidates are reranked by exact cosine
similarity. The radius is adaptive: it shrinks to what the query's current top k require. Queries with
close neighbours stop after a few probes, and those with distant ones still find them.

Vectors are hash-partitioned by id into shards of bounded size, each with its own index, so duplicate
vectors don't cause skew. Query blocks are replicated to every shard, and Spark merges the per-shard
results. Only the encoder is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from plumbline.llm.batches import map_groups
from plumbline.llm.binary_codes import Coder, Codes, MultiIndex
from plumbline.sources.literals import empty_table

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_QUERY_BATCH_SIZE = 64
_COMPONENT_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class SearchSettings:
    """Index and partitioning parameters for the search.

    Codes have ``n_tables`` substrings of ``substring_bits`` bits, and the rotations are learned on at
    most ``sample_rows`` vectors. The search radius is ``deviations`` standard deviations above the expected
    distance of the k-th neighbour; higher values increase recall. Each task searches about ``shard_rows``
    vectors for about ``block_queries`` queries.
    """

    n_tables: int = 21
    substring_bits: int = 12
    sample_rows: int = 4096
    deviations: float = 1.5
    shard_rows: int = 16_384
    block_queries: int = 16_384


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

    Rows with the query's own id are excluded. All other rows are returned if there are at most ``k``.
    Ties are broken by the smaller id. Rows are dropped if their id is null or their vector is null, zero,
    has null or non-finite components, or differs from the most common dimension. Duplicate ids
    count once, with their best score. Other columns are ignored, and the result is empty if either
    input is empty.
    """
    spark = vectors.sparkSession
    vectors, queries = _filter_valid_vectors(
        vectors, vec_id, vector
    ), _filter_valid_vectors(queries, vec_id, vector)
    dims = vectors.groupBy(size("vector").alias("size")).agg(
        count("*").alias("count"), F.min("id").alias("id")
    )
    modal_dim = dims.orderBy(desc("count"), "size").first()
    if modal_dim is None:
        return empty_table(spark, _RESULT_SCHEMA)
    vectors, queries = (
        df.where(size("vector") == modal_dim["size"]) for df in (vectors, queries)
    )
    n_shards = -(-modal_dim["count"] // settings.shard_rows)
    n_blocks = queries.count() // settings.block_queries + 1

    sample = _sample(vectors, modal_dim["count"], modal_dim["id"], settings.sample_rows)
    coder = Coder.fit(
        _Vectors(sample).units, settings.n_tables * settings.substring_bits
    )
    coder_bc = spark.sparkContext.broadcast(coder)

    def search_shards(rows: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start, stop in zip(bounds, bounds[1:]):
            first_query = stop - rows["is_query"][start:stop].to_numpy().sum()
            if start < first_query < stop:
                shard = _Shard(
                    _Vectors(rows[start:first_query]), coder_bc.value, settings
                )
                yield from shard.answers(rows[first_query:stop], k).to_batches()

    index_df = _partition_and_replicate(
        vectors, "shard", n_shards, "block", n_blocks
    ).withColumn("is_query", lit(False))
    query_df = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).withColumn("is_query", lit(True))
    candidates = map_groups(
        index_df.unionByName(query_df),
        ["shard", "block"],
        search_shards,
        _CANDIDATE_SCHEMA,
        ["is_query", "id"],
    )
    # Each id pair is scored in only one task, so Spark can apply the per-query top-k limit before the shuffle.
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    is_nonzero = exists("vector", lambda component: component != 0)
    projected = df.select(
        col(vec_id).cast("long").alias("id"), col(vector).alias("vector")
    )
    return projected.where(col("id").isNotNull() & is_finite & is_nonzero)


def _sample(
    vectors: DataFrame, n_vectors: int, known_id: int, max_rows: int
) -> pa.Table:
    """Sample up to ``max_rows`` vectors by id hash. The sample is never empty if ``known_id`` is in ``vectors``."""
    # Downsample first so that each task doesn't send a full sample of its own to the global limit.
    stride = lit(n_vectors // (4 * max_rows + 64) + 1)
    sampled = vectors.where(
        pmod(F.hash("id"), stride) == pmod(F.hash(lit(known_id).cast("long")), stride)
    )
    return sampled.orderBy(xxhash64("id")).limit(max_rows).toArrow()


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Assign each row a partition by id hash and replicate it to every partition of the other input."""
    replica_id = explode(sequence(lit(0), lit(n_replicas - 1).cast("long")))
    return df.withColumn(
        partition_col, pmod(xxhash64("id"), lit(n_partitions))
    ).withColumn(replica_col, replica_id)


class _Vectors:
    """A batch of double-precision vectors and their ids."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids = rows["id"].to_numpy()
        values = (
            rows["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(rows), -1)
        )
        # Scaling by a power of two preserves cosine similarity and keeps the squares from overflowing.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.lengths = np.linalg.norm(self.values, axis=1)
        self.units = self.values / self.lengths[:, None]

    def cosines(
        self, rows: np.ndarray, other: "_Vectors", other_rows: np.ndarray
    ) -> np.ndarray:
        dot_products = np.empty(len(rows))
        batch_size = _COMPONENT_BATCH_SIZE // self.values.shape[1] + 1
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            dot_products[batch] = (
                self.values[rows[batch]] * other.values[other_rows[batch]]
            ).sum(axis=1)
        return dot_products / (self.lengths[rows] * other.lengths[other_rows])


class _Shard:
    """Vectors sorted by id, with a multi-index over their binary codes."""

    def __init__(
        self, vectors: _Vectors, coder: Coder, settings: SearchSettings
    ) -> None:
        self._vectors = vectors
        self._coder = coder
        self._settings = settings
        self._codes = Codes(coder.bits(vectors.units), settings.n_tables)
        self._index = MultiIndex(self._codes)

    def answers(self, queries: pa.Table, k: int) -> pa.Table:
        """Return the ``k`` nearest vectors found for each query row, keeping the best score per id pair."""
        batch_starts = range(0, len(queries), _QUERY_BATCH_SIZE)
        candidates = pa.Table.from_batches(
            self._search(_Vectors(queries[i : i + _QUERY_BATCH_SIZE]), k)
            for i in batch_starts
        )
        deduplicated = candidates.group_by(
            ["query_id", "vec_id"], use_threads=False
        ).aggregate([("score", "max")])
        return deduplicated.select(["query_id", "vec_id", "score_max"]).rename_columns(
            candidates.column_names
        )

    def _search(self, queries: _Vectors, k: int) -> pa.RecordBatch:
        vectors, settings = self._vectors, self._settings
        codes = Codes(self._coder.bits(queries.units), settings.n_tables)
        radius = np.full(len(queries.ids), settings.n_tables * settings.substring_bits)
        unseen = (queries.ids[:, None] != vectors.ids).ravel()
        top_k = np.empty(0, int), np.empty(0, int), np.empty(0)
        step = 0
        while len(active_queries := np.flatnonzero(radius >= step)):
            query, row = self._index.probe(codes, active_queries, step)
            step += 1
            pair_keys = query * len(vectors.ids) + row
            new = np.flatnonzero(unseen[pair_keys])
            unseen[pair_keys[new]] = False
            in_radius = new[
                codes.distances(query[new], self._codes, row[new]) <= radius[query[new]]
            ]
            if not len(in_radius):
                continue
            reranked = (
                query[in_radius],
                row[in_radius],
                queries.cosines(query[in_radius], vectors, row[in_radius]),
            )
            query, row, _ = top_k = self._top(
                *map(np.concatenate, zip(top_k, reranked)), k
            )
            required_radius = np.where(
                np.bincount(query, minlength=len(radius)) < k, radius, 0
            )
            pair_radii = self._coder.radius(
                queries.units[query], vectors.units[row], settings.deviations
            )
            np.maximum.at(required_radius, query, pair_radii)
            radius = np.minimum(radius, required_radius)
        query, row, score = top_k
        return pa.record_batch(
            {"query_id": queries.ids[query], "vec_id": vectors.ids[row], "score": score}
        )

    def _top(
        self, query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` pairs for each query, deduplicated by vector id."""
        ids = self._vectors.ids
        order = np.lexsort((row, -score, query))
        pair_keys = query[order] * len(ids) + np.searchsorted(ids, ids[row[order]])
        order = order[np.sort(np.unique(pair_keys, return_index=True)[1])]
        order = order[
            np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k
        ]
        return query[order], row[order], score[order]
