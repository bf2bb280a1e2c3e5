"""Self-join of documents on the Jaccard similarity of their word shingles, with Bayesian pruning.

Candidate pairs come from MinHash LSH bands. Their signatures are compared incrementally, a pair is
pruned as soon as it is too unlikely to reach the threshold, and the remaining pairs are verified
against the text (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing", 2012).

1. All exact duplicates of a text are collapsed into one node.
2. Nodes that match in a band share a bucket. Large buckets are split into blocks, and each pair of
   blocks forms a bounded-size tile that any task can process. A small bucket is a single tile.
3. Tiles are pruned using signatures only. Each pair is assigned to its first matching band, so it
   is evaluated once and the pairs need no deduplication.
4. Text is joined in only for nodes with a remaining candidate pair. Each tile verifies its pairs and
   emits, per node, a link count and the smallest connected node. Pairs are never shuffled.
5. Connected components over these results give the similarity classes.

Counting the links among n distinct but mutually similar texts takes n^2 / 2 comparisons, distributed across tiles.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    min_by,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from plumbline.llm.batches import bytes_udf, map_groups, to_utf8_bytes
from plumbline.llm.components import connected_components
from plumbline.llm.minhash import VALUE_TYPE, ShingleSets, SimilaritySettings
from plumbline.llm.ragged import chunk_by_weight, expand_ranges
from plumbline.llm.selection import exclude_ids
from plumbline.llm.sieve import KeyPrefilter
from plumbline.llm.staging import stored, stored_briefly
from plumbline.operators.joins import lookup

_SKETCH_TYPE = pa.struct([("n_shingles", pa.int64()), ("signature", pa.binary())])
_TILE_KEY = ["bucket", "band", "low_block", "high_block"]
# A text with more shingles than this occupies multiple slots in a block.
_SHINGLES_PER_SLOT = 512
_PAIR_BATCH_SIZE = 1 << 15


def similarity_classes(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_size: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id`` and ``n_links`` for each document.

    ``n_links`` is the number of other documents linked to it, including exact duplicates. A class is
    a connected component of linked documents, identified by its smallest ``doc_id``.

    Words are split on ASCII whitespace and are case-sensitive. A text too short for a full shingle
    gets one shingle of all its words, so null, empty and blank texts are linked to each other. The
    threshold is inclusive. Rows with the same integer id count as one document, using the text with
    the smallest SHA-256. Rows with a null id are dropped and other columns are ignored. Empty input
    gives empty output. ``block_size`` affects performance only.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), to_utf8_bytes(text_col).alias("data")
    ).dropna()
    texts = texts.withColumn("digest", unhex(sha2("data", 256)))
    sketch = bytes_udf(docs.sparkSession, similarity.sketch, _SKETCH_TYPE)("data")
    with stored_briefly(
        texts.select("doc_id", "digest", sketch.alias("sketch")), "sketches"
    ) as sketches:
        doc_digests = stored(
            sketches.groupBy("doc_id").agg(F.min("digest").alias("digest")), "members"
        )
        digest_counts = doc_digests.groupBy("digest").agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        )
        nodes = stored(digest_counts, "nodes")
        node_sketches = nodes.join(
            sketches.withColumnRenamed("doc_id", "node"), ["node", "digest"]
        )
        with stored_briefly(
            node_sketches.select("node", "digest", "copies", "sketch.*").distinct(),
            "signatures",
        ) as signatures:
            collisions = _find_bucket_collisions(signatures, similarity, block_size)

    tiles = _explode_tiles(collisions)
    schema = tiles.drop("signature").schema
    candidates = stored(
        map_groups(
            tiles,
            _TILE_KEY,
            partial(_prune_candidates, similarity),
            schema,
            ["is_high"],
        ),
        "candidates",
    )
    node_tiles = candidates.groupBy("node").agg(
        collect_list(struct(*_TILE_KEY, "is_high")).alias("tiles")
    )
    candidate_texts = KeyPrefilter(candidates.select("node")).possible(
        texts.withColumnRenamed("doc_id", "node"), "node"
    )
    with_text = (
        node_tiles.join(collisions, "node")
        .join(candidate_texts, ["node", "digest"])
        .dropDuplicates(["node", "digest"])
    )
    with_text = with_text.select(inline("tiles"), "node", "copies", "signature", "data")
    verified = map_groups(
        with_text,
        _TILE_KEY,
        partial(_verify_candidates, similarity),
        "node long, root long, linked long",
        ["is_high"],
    )
    verified = stored(verified, "link-reports")

    link_counts = verified.groupBy("node").agg(F.sum("linked").alias("linked"))
    classes = nodes.join(link_counts, "node", "left").join(
        connected_components(verified.select("node", "root")), "node", "left"
    )
    classes = classes.selectExpr(
        "digest",
        "coalesce(root, node) AS class_id",
        "copies - 1 + nvl(linked, 0) AS n_links",
    )
    doc_classes = lookup(
        doc_digests, stored(classes.where("n_links > 0"), "classes"), ["digest"]
    )
    return doc_classes.selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def deduplicate_by_similarity(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove near-duplicates, keeping one full row with the smallest id from each of the :func:`similarity_classes`."""
    classes = similarity_classes(docs, similarity, id_col, text_col)
    dropped_ids = stored(
        classes.where("doc_id != class_id").select(col("doc_id").alias(id_col)),
        "near-copies",
    )
    docs = docs.dropna(subset=id_col)
    counts = docs.groupBy(id_col).agg(count("*").alias("_rows"))
    non_unique_ids = stored(counts.where("_rows > 1").select(id_col), "repeated-ids")
    unique_docs = exclude_ids(docs, dropped_ids.union(non_unique_ids), id_col)
    if non_unique_ids.isEmpty():
        return unique_docs
    grouped = docs.join(
        non_unique_ids.subtract(dropped_ids), id_col, "left_semi"
    ).groupBy(id_col)
    return unique_docs.unionByName(
        grouped.agg(
            min_by(struct("*"), sha2(to_utf8_bytes(text_col), 256)).alias("_row")
        ).select("_row.*")
    )


def _find_bucket_collisions(
    signatures: DataFrame, similarity: SimilaritySettings, block_size: int
) -> DataFrame:
    """Return the nodes that share an LSH bucket with another node, each with a list of its shared ``buckets``."""
    band_bytes = similarity.band_values * VALUE_TYPE.itemsize
    bands = signatures.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.n_bands - 1)))
    )
    bands = bands.withColumn(
        "bucket",
        xxhash64(
            "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
        ),
    )
    slots = F.sum(ceil(col("n_shingles") / _SHINGLES_PER_SLOT))
    buckets = bands.groupBy("bucket").agg(
        count("*").alias("n_nodes"), ceil(slots / block_size).alias("n_blocks")
    )
    shared_buckets = buckets.where("n_nodes > 1").selectExpr(
        "bucket", "least(n_blocks, n_nodes) AS n_blocks"
    )
    shared_buckets = stored(shared_buckets, "buckets")

    # Exclude signatures from this join to avoid shuffling each one once per band.
    entries = stored(
        KeyPrefilter(shared_buckets.select("bucket")).possible(
            bands.select("bucket", "band", "node"), "bucket"
        ),
        "bands",
    )
    bucket_list = collect_list(struct("bucket", "band", "n_blocks")).alias("buckets")
    node_buckets = stored(
        lookup(entries, shared_buckets, ["bucket"], "inner")
        .groupBy("node")
        .agg(bucket_list),
        "node-buckets",
    )
    return stored(
        KeyPrefilter(node_buckets.select("node"))
        .possible(signatures, "node")
        .join(node_buckets, "node"),
        "sharing-nodes",
    )


def _explode_tiles(collisions: DataFrame) -> DataFrame:
    """Explode each node and its signature into one row per tile it belongs to, across all its buckets."""
    return (
        collisions.select("node", "signature", inline("buckets"))
        .selectExpr(
            "*",
            "pmod(xxhash64(node), n_blocks) AS own",
            "explode(sequence(0, n_blocks - 1)) AS other",
        )
        .selectExpr(
            "*", "least(own, other) AS low_block", "greatest(own, other) AS high_block"
        )
        .selectExpr(*_TILE_KEY, "own > other AS is_high", "node", "signature")
    )


def _prune_candidates(
    similarity: SimilaritySettings, tiles: pa.Table, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    is_candidate = np.zeros(len(tiles), bool)
    for left, right in _candidate_pairs(similarity, tiles, bounds):
        is_candidate[left] = is_candidate[right] = True
    yield from tiles.drop_columns("signature").filter(is_candidate).to_batches()


def _verify_candidates(
    similarity: SimilaritySettings, tiles: pa.Table, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    nodes = tiles["node"].to_numpy()
    copies = tiles["copies"].to_numpy()
    # Label rows by node rank, which also merges components across the tiles in this batch.
    ids, labels = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(ids))
    link_counts = np.zeros(len(tiles), np.int64)
    cached_tile, shingle_sets = None, None
    # Pruning again is cheaper than shuffling the candidate pairs.
    for left, right in _candidate_pairs(similarity, tiles, bounds):
        is_link = np.zeros(len(left), bool)
        pair_bounds = np.searchsorted(left, bounds)
        for tile in np.flatnonzero(np.diff(pair_bounds)):
            offset = bounds[tile]
            pairs = slice(pair_bounds[tile], pair_bounds[tile + 1])
            if tile != cached_tile:
                texts = tiles["data"][offset : bounds[tile + 1]].to_pylist()
                cached_tile = tile
                shingle_sets = ShingleSets(texts, similarity.shingle_words)
            is_link[pairs] = (
                shingle_sets.jaccard(left[pairs] - offset, right[pairs] - offset)
                >= similarity.threshold
            )
        left, right = left[is_link], right[is_link]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = _union_components(roots, labels[left], labels[right])
    yield pa.record_batch(
        {"node": nodes, "root": ids[roots[labels]], "linked": link_counts}
    ).filter(link_counts > 0)


def _candidate_pairs(
    similarity: SimilaritySettings, tiles: pa.Table, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of row pairs that first match in their tile's band and pass pruning, ordered by left row."""
    signatures = np.frombuffer(
        b"".join(tiles["signature"].to_pylist()), VALUE_TYPE
    ).reshape(len(tiles), -1)
    keys = _band_keys(signatures, similarity)
    band = tiles["band"].to_numpy()
    is_high = tiles["is_high"].to_numpy()

    # In a single-block tile, pair each row with the rows after it. Otherwise, cross join the low and high blocks.
    tile_end = np.repeat(bounds[1:], np.diff(bounds))
    n_high = np.repeat(np.add.reduceat(is_high, bounds[:-1]), np.diff(bounds))
    is_single_block = tiles["low_block"].to_numpy() == tiles["high_block"].to_numpy()
    n_pairs = np.where(
        is_single_block, tile_end - np.arange(len(tiles)) - 1, n_high * ~is_high
    )
    for start, end in chunk_by_weight(n_pairs, _PAIR_BATCH_SIZE):
        counts = n_pairs[start:end]
        left = np.repeat(np.arange(start, end), counts)
        right = expand_ranges(tile_end[start:end] - counts, counts)
        unmatched = np.arange(len(left))
        first_band = np.full(len(left), -1)
        for band_index, key in enumerate(keys):
            is_match = key[left[unmatched]] == key[right[unmatched]]
            first_band[unmatched[is_match]] = band_index
            unmatched = unmatched[~is_match]
            if not len(unmatched):
                break
        is_first_band = first_band == band[left]
        yield similarity.plausible(
            signatures, left[is_first_band], right[is_first_band]
        )


def _band_keys(signatures: np.ndarray, similarity: SimilaritySettings) -> np.ndarray:
    """Dictionary-encode the bands so that rows with equal band values get the same integer key."""
    band_type = pa.binary(similarity.band_values * VALUE_TYPE.itemsize)
    bands = pa.Array.from_buffers(
        band_type,
        len(signatures) * similarity.n_bands,
        [None, pa.py_buffer(signatures)],
    )
    return (
        bands.dictionary_encode()
        .indices.to_numpy()
        .reshape(len(signatures), -1)
        .T.copy()
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the sets of linked labels and return the updated ``roots``, the smallest label in each label's set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
