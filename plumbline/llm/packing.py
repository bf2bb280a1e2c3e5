"""Pack documents into training sequences with best-fit decreasing bin packing.

Documents longer than a sequence are first split into full-window chunks and a remainder. Chunks are then
placed longest first, each into the open sequence with the smallest remaining capacity that fits it,
found with a segment tree over the capacities (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024).

Best fit depends only on lengths, and chunks of equal length are interchangeable. It therefore runs on the
length histogram, updating whole ranges of sequences at once, and the plan size is bounded by the
sequence length regardless of corpus size. Spark numbers the chunks of each length and joins them
to the plan on those numbers. The result is equivalent to one sequential pass over all chunks.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
    when,
)

from plumbline.functions.text import unique_column_name
from plumbline.llm.batches import bytes_udf
from plumbline.llm.numbering import number_rows
from plumbline.llm.staging import stored
from plumbline.llm.token_ids import ID_BYTES, TokenIds, pack_ids


class Placement(NamedTuple):
    """Assigns ``n_pieces`` equal-length chunks to consecutive sequences, ``per_sequence`` each, from ``offset``."""

    length: int
    first_piece: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def chunk_documents(
    docs: DataFrame,
    tokenizer: TokenIds,
    window: int,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split the ids into full-window chunks and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the packed ``ids``; other columns
    are ignored. A null or empty text produces one chunk containing only the end id. Duplicate rows
    produce duplicate chunks.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end_token = pack_ids([end_id])
    chunk_bytes = window * ID_BYTES

    def encode_and_chunk(data: bytes) -> list[bytes]:
        ids = tokenizer_bc.value.of(data) + end_token
        return [
            ids[start : start + chunk_bytes]
            for start in range(0, len(ids), chunk_bytes)
        ]

    chunks = bytes_udf(docs.sparkSession, encode_and_chunk, pa.list_(pa.binary()))(text)
    return (
        docs.select(col(doc_id).alias("doc_id"), chunks.alias("pieces"))
        .selectExpr(
            "doc_id",
            "pieces",
            f"(size(pieces) - 1L) * {window} + length(element_at(pieces, -1)) DIV {ID_BYTES} AS doc_tokens",
        )
        # A plain explode makes Spark add a filter for empty arrays, which would tokenise everything again.
        .selectExpr(
            "doc_id", "doc_tokens", "posexplode_outer(pieces) AS (position, ids)"
        )
        .selectExpr(
            "*",
            f"position * {window}L AS start",
            f"length(ids) DIV {ID_BYTES} AS length",
        )
        .select("doc_id", "start", "length", "doc_tokens", "ids")
    )


def pack_chunks(chunks: DataFrame, window: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both 0-based and without gaps, to the output of :func:`chunk_documents`.

    All other columns pass through one shuffle, so drop the ids if only the layout is needed.
    Ties between chunks of equal length are broken by a hash of ``doc_id`` and ``start``, which
    makes the result independent of the partitioning. Empty input produces an empty result.
    """
    chunks = stored(chunks.drop("sequence_id", "offset"), "pieces")
    has_valid_length = col("length").between(1, window)
    histogram = dict(
        chunks.groupBy(when(has_valid_length, col("length"))).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {window}"
        )

    rank_col = unique_column_name("_rank", chunks.columns)
    plan_col = unique_column_name("_step", chunks.columns)
    placements = pa.array(
        best_fit_decreasing(histogram, window),
        pa.struct(dict.fromkeys(Placement._fields, pa.int64())),
    )
    plan = chunks.sparkSession.createDataFrame(pa.table({plan_col: placements}))
    index = col(rank_col) - col(plan_col).first_piece
    join_condition = (
        (col("length") == col(plan_col).length)
        & (index >= 0)
        & (index < col(plan_col).n_pieces)
    )
    layout_cols = {
        "sequence_id": col(plan_col).first_sequence
        + call_function("div", index, col(plan_col).per_sequence),
        "offset": col(plan_col).offset
        + index % col(plan_col).per_sequence * col("length"),
    }
    ranked = number_rows(chunks, "length", ["doc_id", "start"], rank_col)
    return (
        ranked.join(broadcast(plan), join_condition)
        .withColumns(layout_cols)
        .drop(rank_col, plan_col)
    )


def assemble_sequences(packed: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate chunks into sequences, returning ``sequence_id``, padded ``ids`` and chunk start ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "ids")))
    concatenated = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, window * ID_BYTES, lit(pack_ids([pad_id])))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id", padded.alias("ids"), col("parts.offset").alias("offsets")
    )


def best_fit_decreasing(
    histogram: Mapping[int, int], window: int
) -> Iterator[Placement]:
    """Generate a packing plan from a histogram of chunk lengths.

    Each length splits off at most two ranges of sequences, and a sequence holds fewer than
    sqrt(2 * window) distinct lengths. The plan therefore has fewer than 3 * window ** 1.5 placements.
    """
    sequences, n_sequences = _OpenSequences(window), 0
    for length in sorted(histogram, reverse=True):
        n_placed = 0
        while n_remaining := histogram[length] - n_placed:
            capacity = sequences.tightest(length)
            if capacity is None:
                capacity = window
                n_new = -(-n_remaining // (window // length))
                sequences.add(capacity, range(n_sequences, n_sequences + n_new))
                n_sequences += n_new
            # A sequence that just received a chunk remains the best fit for as long as another one fits.
            candidates = sequences.take(capacity)
            per_sequence = min(capacity // length, n_remaining)
            filled = candidates[: n_remaining // per_sequence]
            yield Placement(
                length,
                n_placed,
                len(filled) * per_sequence,
                filled.start,
                per_sequence,
                window - capacity,
            )
            sequences.add(capacity, candidates[len(filled) :])
            sequences.add(capacity - per_sequence * length, filled)
            n_placed += len(filled) * per_sequence


class _OpenSequences:
    """Sequence id ranges indexed by remaining capacity. Each segment tree node stores its subtree's maximum."""

    def __init__(self, window: int) -> None:
        self._n_leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._n_leaves)
        self._ranges: dict[int, list[range]] = defaultdict(list)

    def tightest(self, length: int) -> int | None:
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._n_leaves

    def add(self, capacity: int, ids: range) -> None:
        if capacity and ids:
            self._ranges[capacity].append(ids)
            self._update(capacity)

    def take(self, capacity: int) -> range:
        ids = self._ranges[capacity].pop()
        self._update(capacity)
        return ids

    def _update(self, capacity: int) -> None:
        node = self._n_leaves + capacity
        self._tree[node] = capacity if self._ranges[capacity] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])
