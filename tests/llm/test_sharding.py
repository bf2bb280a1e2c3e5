"""Tests that shards are balanced, co-locate duplicates and assign contiguous slots to their documents."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import Row
from pyspark.sql.functions import length, lit, size, split

from plumbline.llm.queries import balanced_shards
from plumbline.llm.sharding import assign_shards, place, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, sample
from tests.support import collect_sorted, sample_data_dir, session_without_broadcasts


def skew_ratio(manifest: list[Row], column: str | None) -> float:
    loads = Counter()
    for row in manifest:
        loads[row.shard] += row[column] if column else 1
    return max(loads.values()) / min(loads.values())


def assert_contiguous_slots(manifest: list[Row]) -> None:
    sizes = Counter(row.shard for row in manifest)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in manifest) == expected


def test_placement_prefers_shards_with_capacity_in_required_dimensions():
    residual_capacity = np.array([[1.0, 0.9, 0.1], [1.0, 0.1, 0.9]])
    assert place(
        np.array([[0.1, 0.0, 0.5], [0.1, 0.5, 0.0]]), residual_capacity
    ).tolist() == [1, 0]
    assert place(
        np.array([[0.5, 0.9, 0.0]]), np.array([[0.4, 1.0, 1.0], [0.6, 0.0, 0.0]])
    ).tolist() == [1]


def test_sample_is_balanced_in_all_dimensions(spark):
    texts = {
        row["doc_id"]: row["text"].encode() for row in sample("documents", "sf0.1")
    }
    manifest = balanced_shards(spark, sample_data_dir("sf0.1")).collect()
    metadata = sorted(
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
        for row in manifest
    )
    assert metadata == sorted(
        (i, len(text) + 16, zlib.crc32(text), "bytes", None)
        for i, text in texts.items()
    )
    assert {row.shard for row in manifest} == set(range(40))
    assert len({(texts[row.doc_id], row.shard) for row in manifest}) == len(
        set(texts.values())
    )
    assert skew_ratio(manifest, "size") < 1.002
    assert skew_ratio(manifest, "n_tokens") < 1.05 and skew_ratio(manifest, None) < 1.25
    assert_contiguous_slots(manifest)


def test_duplicate_group_is_split_only_if_larger_than_shard(spark):
    texts = [generate_text(0, 20)] * 1500 + [
        generate_text(seed // 2, 5 + seed // 2 % 30) for seed in range(2, 4500)
    ]
    docs = documents(session_without_broadcasts(spark), texts)
    manifest = assign_shards(docs, 6, size(split("text", " "))).collect()
    shards_by_text = defaultdict(set)
    for row in manifest:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert [
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    ] == [texts[0]]
    assert skew_ratio(manifest, "size") < 1.01
    assert sorted(manifest) == sorted(
        assign_shards(docs.coalesce(1), 6, size(split("text", " "))).collect()
    )


def test_edge_case_rows_are_written_to_assigned_shards(spark, tmp_path):
    docs = documents(spark, [*EDGE_CASE_TEXTS, generate_text(0, 50_000)]).withColumns(
        {"group": lit("mine"), "slot": lit(-1)}
    )
    docs = docs.union(docs.where("doc_id = 3"))
    manifest = assign_shards(docs, 4, length("text"))
    assert collect_sorted(
        manifest.where("doc_id = 0"), "size", "n_tokens", "text_crc32"
    ) == [(16, 0, 0)]
    assert_contiguous_slots(manifest.collect())
    write_shards(docs, manifest, str(tmp_path / "shards"))
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(output_df, "doc_id", "shard", "slot") == collect_sorted(
        manifest, "doc_id", "shard", "slot"
    )
    assert collect_sorted(output_df, "doc_id", "text", "group") == collect_sorted(
        docs, "doc_id", "text", "group"
    )


def test_empty_table(spark):
    assert collect_sorted(assign_shards(documents(spark, []), 4, lit(1))) == []
