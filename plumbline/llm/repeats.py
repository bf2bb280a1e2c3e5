"""Exact substring deduplication, using interval expansion on Burrows-Wheeler transforms.

A suffix array over the whole corpus does not fit in one task. However, a window of text can only match
windows with the same :mod:`anchor <plumbline.llm.anchors>`, so the index can be partitioned:

1. Split each text into segments by anchor. Segments whose anchor occurs once contain no repeats.
2. Assign each remaining anchor to a bucket (``home``), identified by a byte range of one text that
   contains it. All anchors of a shared passage get the same bucket, so its segments merge back into
   one region per text.
3. Shuffle each bucket's regions to one task, where :mod:`~plumbline.llm.bwt` finds their repeats.
   Hashes are only used for partitioning; removal is always decided by comparing the actual bytes.
4. Defer hot anchors, which have too much text for one task. Their identical segments are deduplicated
   into one piece with a copy count, and these pieces go through the same steps with longer anchors.
   In the final pass the anchor is the whole window and all its segments are equal, so no task ever
   holds a group that grows with the corpus.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    expr,
    inline,
    lit,
    sha2,
    shiftleft,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from plumbline.functions.text import unique_column_name
from plumbline.llm.anchors import segments
from plumbline.llm.batches import (
    byte_chunks,
    map_batches,
    map_groups,
    add_library_to_worker_path,
    to_utf8_bytes,
)
from plumbline.llm.bwt import find_repeat_starts
from plumbline.llm.ragged import chunk_by_weight, expand_ranges, run_starts
from plumbline.llm.sieve import KeyPrefilter
from plumbline.llm.staging import stored, stored_briefly
from plumbline.llm.units import Bytes, Unit
from plumbline.operators.joins import join_on, lookup

_BUCKET_BYTES = 2048
_BLOCK_BYTES = 1 << 19
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    doc_id: str = "doc_id",
    text: str = "text",
    anchor_bytes: int = 256 * 1024,
    unit: Unit = Bytes,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one text. Substrings are
    matched against the original input and never cross document boundaries. Every row is returned with
    three additional columns, which replace any existing columns with the same names:

    ``spans``
        The maximal removed ranges, as byte offsets ``(start, stop)`` in ascending order.
    ``kept_bytes``
        The remaining UTF-8 bytes. A span boundary may split a multi-byte character.
    ``kept_text``
        The remaining bytes decoded as text, with partial characters dropped.

    With :class:`~plumbline.llm.units.Words` as ``unit``, substrings are sequences of ``min_length`` whole words,
    regardless of whitespace. Each extends from the start of its first word to the end of its last.

    Null text is treated as empty. Each row is a separate document regardless of its id, so duplicate rows
    count as repeats of each other. Empty input produces empty output. ``docs`` is scanned up to four times
    and must be deterministic. ``anchor_bytes`` limits the text searched per anchor and only affects performance.
    """
    if min_length < 1:
        raise ValueError("The length of a repeat has to be at least 1")
    # The content hash distinguishes different texts that share an id.
    doc_key = struct(
        col(doc_id).alias("id"), xxhash64(to_utf8_bytes(text)).alias("content")
    )
    pieces = docs.select(
        doc_key.alias("piece"),
        to_utf8_bytes(text).alias("data"),
        lit(1).alias("copies"),
    )
    gram_sizes = sorted(
        {unit.first_gram(min_length), min_length - min_length // 16, min_length}
    )
    spans = _find_repeat_spans(
        pieces.where(F.length("data") >= min_length),
        min_length,
        unit,
        gram_sizes,
        anchor_bytes,
    )
    spans = stored(_merge_spans(spans), "repeated-spans")

    key_col = unique_column_name("_piece", docs.columns)
    prefilter = KeyPrefilter(spans.select("piece"))
    keyed_docs = docs.withColumn(key_col, doc_key).drop("spans")
    candidates = join_on(
        prefilter.possible(keyed_docs, key_col),
        spans.withColumnRenamed("piece", key_col),
        [key_col],
        "left",
    )
    empty_spans = array().cast(_SPANS_TYPE)
    add_library_to_worker_path(docs.sparkSession)
    cleaned_docs = candidates.withColumn(
        "spans", coalesce("spans", empty_spans)
    ).withColumns(
        {
            "kept_bytes": _remove_spans(text, as_text=False),
            "kept_text": _remove_spans(text, as_text=True),
        }
    )
    passthrough_cols = {
        "spans": empty_spans,
        "kept_bytes": to_utf8_bytes(text),
        "kept_text": coalesce(text, lit("")),
    }
    return cleaned_docs.unionByName(
        prefilter.impossible(keyed_docs, key_col).withColumns(passthrough_cols)
    ).drop(key_col)


def _find_repeat_spans(
    pieces: DataFrame,
    length: int,
    unit: Unit,
    gram_sizes: Sequence[int],
    anchor_bytes: int,
) -> DataFrame:
    """Return ``(piece, start, stop)`` rows covering all repeats in the ``(piece, data, copies)`` input."""
    if not gram_sizes:
        full_regions = pieces.select(
            "piece",
            lit(0).alias("first"),
            xxhash64("data").alias("home"),
            "data",
            "copies",
        )
        return _search(full_regions, length, unit)

    candidate_regions = stored(
        _find_candidate_regions(pieces, length, unit, gram_sizes[0], anchor_bytes),
        "requests",
    )
    candidate_pieces = (
        KeyPrefilter(candidate_regions.select("piece"))
        .possible(pieces, "piece")
        .join(candidate_regions, "piece")
    )
    regions = candidate_pieces.select("piece", "data", "copies", inline("regions"))
    regions = regions.selectExpr(
        "piece",
        "first",
        "home",
        "substring(data, first + 1, n_bytes) AS data",
        "copies",
    )
    if candidate_regions.where(
        exists("regions", lambda region: region.home.isNull())
    ).isEmpty():
        return _search(regions, length, unit)

    regions = stored(regions, "regions")
    # A single window repeats entirely or not at all, so windows differing only in whitespace can be deduplicated too.
    data = unit.canonical(col("data")) if gram_sizes[0] == length else col("data")
    hot_regions = regions.where("home IS NULL").withColumns(
        {"data": data, "spacing": F.length("data") - F.length(data)}
    )
    hot_regions = hot_regions.withColumn("digest", unhex(sha2("data", 256)))
    distinct_pieces = hot_regions.groupBy(col("digest").alias("piece"), "data").agg(
        F.sum("copies").alias("copies")
    )
    piece_spans = stored(
        _merge_spans(
            _find_repeat_spans(
                stored(distinct_pieces, "pieces"),
                length,
                unit,
                gram_sizes[1:],
                anchor_bytes,
            )
        ),
        "piece-spans",
    )
    relative_spans = lookup(
        hot_regions.drop("data"),
        piece_spans.withColumnRenamed("piece", "digest"),
        ["digest"],
        "inner",
    )
    relative_spans = relative_spans.select("piece", "first", "spacing", inline("spans"))
    absolute_spans = relative_spans.selectExpr(
        "piece", "first + start", "first + stop + spacing"
    )
    return _search(regions.where("home IS NOT NULL"), length, unit).union(
        absolute_spans
    )


def _find_candidate_regions(
    pieces: DataFrame, length: int, unit: Unit, gram: int, anchor_bytes: int
) -> DataFrame:
    """Return each piece's ``regions`` that may contain a repeat. Segments of hot anchors get a null ``home``."""
    schema = _schema_with_long_fields(
        pieces, "first", "stride", "overlap", "anchor", "occurrences"
    )
    segmented = map_batches(
        pieces, partial(segments, length=length, gram=gram, unit=unit), schema
    )
    # Taking the minimum bucket id selects the same piece for all anchors shared by the same set of pieces.
    bucket_id = shiftleft(xxhash64("piece"), 20) + expr(f"first DIV {_BUCKET_BYTES}")
    n_bytes = col("stride") + col("overlap")
    anchor_bucket = when(F.sum(n_bytes) <= anchor_bytes, F.min(bucket_id))
    with stored_briefly(segmented, "segments") as staged_segments:
        anchors = staged_segments.groupBy("anchor").agg(
            F.sum("occurrences").alias("n"), anchor_bucket.alias("home")
        )
        shared_anchors = stored(anchors.where("n > 1").drop("n"), "shared-anchors")
        shared_segments = stored(
            KeyPrefilter(shared_anchors.select("anchor")).possible(
                staged_segments.drop("occurrences"), "anchor"
            ),
            "shared-segments",
        )
    bucketed_segments = (
        lookup(shared_segments, shared_anchors, ["anchor"], "inner")
        .repartition("piece")
        .distinct()
    )

    # Gaps and islands: the offset minus the running sum of strides is constant across consecutive segments.
    preceding_strides = F.sum("stride").over(
        Window.partitionBy("piece", "home").orderBy("first")
    ) - col("stride")
    run_id = col("first") - when(col("home").isNull(), 0).otherwise(preceding_strides)
    return (
        bucketed_segments.withColumn("run", run_id)
        .groupBy("piece", "home", "run")
        .agg(
            F.min("first").alias("first"),
            (F.max(col("first") + n_bytes) - F.min("first")).alias("n_bytes"),
        )
        .groupBy("piece")
        .agg(collect_list(struct("first", "n_bytes", "home")).alias("regions"))
    )


def _search(regions: DataFrame, length: int, unit: Unit) -> DataFrame:
    schema = _schema_with_long_fields(regions, "start", "stop")
    return map_groups(
        regions,
        ["home"],
        partial(_search_buckets, length, unit),
        schema,
        order=["data"],
    )


def _search_buckets(
    length: int, unit: Unit, regions: pa.Table, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Find repeats in complete buckets of regions sorted by ``data``, one block of buckets at a time."""
    texts = np.array(regions["data"].to_pylist(), object)
    distinct_rows = np.union1d(run_starts(texts), bounds[:-1])
    sizes = np.array([len(text) for text in texts[distinct_rows]])
    copies = np.add.reduceat(regions["copies"].to_numpy(), distinct_rows)
    n_rows = np.diff(distinct_rows, append=len(regions))
    bucket_bounds = np.searchsorted(distinct_rows, bounds)
    for low, high in chunk_by_weight(
        np.add.reduceat(sizes, bucket_bounds[:-1]), _BLOCK_BYTES
    ):
        block = np.arange(bucket_bounds[low], bucket_bounds[high])
        units = unit(texts[distinct_rows[block]])
        offsets = units.bounds[:-1]
        ends = units.bounds[1:]
        # Windows that would cross into the next region get zero weight.
        weights = np.repeat(np.minimum(copies[block], 2), ends - offsets)
        weights[expand_ranges(ends - length + 1, np.full(len(block), length - 1))] = 0
        is_repeated = find_repeat_starts(units.symbols(), weights, length)

        # Merge consecutive windows only if they overlap; single-word windows have whitespace between them.
        starts = (
            np.union1d(run_starts(is_repeated), offsets)
            if length > 1
            else np.arange(len(weights))
        )
        stops = np.append(starts[1:], len(weights))[is_repeated[starts]] + (length - 1)
        starts = starts[is_repeated[starts]]
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        starts = units.start(text_indices, starts)
        stops = units.stop(text_indices, stops - 1)
        counts = n_rows[block[text_indices]]
        row_indices = expand_ranges(distinct_rows[block[text_indices]], counts)
        region_offsets = regions["first"].to_numpy()[row_indices]
        span_cols = {
            "start": np.repeat(starts, counts) + region_offsets,
            "stop": np.repeat(stops, counts) + region_offsets,
        }
        yield from pa.table(
            {"piece": regions["piece"].take(row_indices), **span_cols}
        ).to_batches()


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per piece."""
    window_spec = Window.partitionBy("piece").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_stop, lit(True)))
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy("piece", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("piece")
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    )


def _remove_spans(text: str, as_text: bool) -> Column:
    """Return each row's text with the byte ranges in ``spans`` removed."""

    def strip_spans(data: bytes, spans: list[dict]) -> bytes | str:
        starts = [0, *(span["stop"] for span in spans)]
        stops = [*(span["start"] for span in spans), len(data)]
        parts = (data[start:stop] for start, stop in zip(starts, stops))
        return (
            "".join(part.decode(errors="ignore") for part in parts)
            if as_text
            else b"".join(parts)
        )

    @arrow_udf("string" if as_text else "binary")
    def strip_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for data, spans in batches:
            for start, stop in byte_chunks(data):
                yield pa.array(
                    map(
                        strip_spans,
                        data[start:stop].to_pylist(),
                        spans[start:stop].to_pylist(),
                    )
                )

    return strip_spans_udf(to_utf8_bytes(text), "spans")


def _schema_with_long_fields(pieces: DataFrame, *names: str) -> StructType:
    return StructType(
        [pieces.schema["piece"], *(StructField(name, LongType()) for name in names)]
    )
