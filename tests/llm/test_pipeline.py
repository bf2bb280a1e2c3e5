"""Tests for the corpus pipeline: each stage on synthetic cases, and end to end on the sample data."""

from pyspark.sql.functions import lit

from corpus_pipeline import (
    STAGES,
    cut_repeated_passages,
    drop_low_quality,
    drop_near_duplicates,
    pack_sequences,
    run,
)
from tests.llm.corpus import replace_random_words, generate_text, sample
from tests.support import collect_sorted, make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = "id", "row", "spans", "kept", "kept_text", "class_id", "_word", "_bits"


def make_documents(spark, texts: list[tuple[int, str | None]]):
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(i, text, None, "web", text and len(text) or None) for i, text in texts],
    )
    return docs.withColumns({name: lit("mine") for name in CLASHING})


def assert_keeps(stage, docs, expected_ids: list[int]) -> None:
    filtered_df = stage(docs.sparkSession, docs, "")
    rows_by_id = {row[0]: row for row in collect_sorted(docs)}
    assert filtered_df.dtypes == docs.dtypes and collect_sorted(filtered_df) == [
        rows_by_id[i] for i in expected_ids
    ]


def test_quality_stage_drops_only_low_quality_documents(spark):
    low_quality_texts = [
        None,
        "",
        "too short",
        "buy now " * 50,
        " | ".join(generate_text(1, 60).upper().split()),
    ]
    texts = [
        *enumerate(low_quality_texts),
        *((i, generate_text(i, 100)) for i in (10, 11, 12, 12)),
        (13, generate_text(13, 20_000)),
    ]
    assert_keeps(drop_low_quality, make_documents(spark, texts), [10, 11, 12, 12, 13])


def test_quality_stage_scores_rows_with_duplicate_or_null_ids_independently(
    either_spark,
):
    clean_rows = [
        (None, generate_text(0, 100)),
        (1, generate_text(1, 100)),
        (2, generate_text(2, 100)),
    ]
    docs = make_documents(
        either_spark,
        [*clean_rows, (None, "too short"), (1, "buy now " * 50), (2, None)],
    )
    filtered_df = drop_low_quality(
        either_spark, docs.withColumn("_identity", lit("mine")), ""
    )
    assert (
        collect_sorted(filtered_df.where("_identity = 'mine'"), "doc_id", "text")
        == clean_rows
    )


def test_near_duplicate_stage_keeps_one_document_per_cluster(spark):
    text = generate_text(0, 20_000)
    other_text = generate_text(1, 200)
    texts = [
        (5, text),
        (3, replace_random_words(text, 0, 20)),
        (4, text),
        (6, other_text),
        (6, other_text),
        (7, None),
        (8, ""),
    ]
    assert_keeps(drop_near_duplicates, make_documents(spark, texts), [3, 6, 7])


def test_passage_stage_removes_repeats_over_fifty_words(spark):
    passage = generate_text(0, 51)
    unique_text = generate_text(1, 20_000)
    texts = [
        (1, f"A{passage}B"),
        (2, f"é{passage}ß"),
        (3, passage),
        (4, unique_text),
        (5, None),
        (6, ""),
        (7, "x"),
        (7, "x"),
    ]
    docs = make_documents(spark, texts)
    cleaned = cut_repeated_passages(spark, docs, "")
    assert cleaned.dtypes == docs.dtypes
    assert collect_sorted(
        cleaned.where("spans = 'mine' AND row = 'mine'"), "doc_id", "text", "n_chars"
    ) == [
        (1, "AB", 2),
        (2, "éß", 2),
        (4, unique_text, len(unique_text)),
        (5, None, None),
        (6, "", None),
        *[(7, "x", 1)] * 2,
    ]


def test_packing_stage_packs_every_row(spark):
    docs = make_documents(
        spark, [(1, None), (2, ""), (3, "the"), (3, "the"), (4, "a " * 5000)]
    )
    chunks = pack_sequences(spark, docs, "")
    assert collect_sorted(chunks, "doc_id", "length") == [
        (1, 1),
        (2, 1),
        (3, 2),
        (3, 2),
        (4, 905),
        (4, 2048),
        (4, 2048),
    ]


def test_every_stage_handles_empty_table(spark):
    assert [
        collect_sorted(stage(spark, make_documents(spark, []), ""))
        for _, stage in STAGES
    ] == [[]] * 4


def test_pipeline_packs_only_unique_high_quality_sample_documents(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in sample("documents", "sf0.001")}
    packed_ids = {
        doc_id for (doc_id,) in collect_sorted(run(spark, sample_dir), "doc_id")
    }
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.6 * len(texts)
    )
    assert packed_ids.isdisjoint(
        row["doc_id"] for row in sample("labels", "sf0.001") if not row["quality"]
    )
