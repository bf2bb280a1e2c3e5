"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages but the last preserve the document schema. Each output is checkpointed as Parquet in shared
storage and read back, so losing an executor never triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    exists,
    length,
    octet_length,
    size,
    struct,
    when,
    xxhash64,
)

from plumbline.functions.text import unique_column_name
from plumbline.llm.jaccard_join import deduplicate_by_similarity
from plumbline.llm.quality import score_quality
from plumbline.llm.queries import sequence_layout
from plumbline.llm.repeats import remove_repeats
from plumbline.llm.selection import exclude_ids
from plumbline.llm.staging import stored
from plumbline.sources.tables import Tables

# A 51-word passage is about 310 bytes; it only falls below this threshold if its words are unusually short.
PASSAGE_BYTES = 250


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Each row is scored on its own text, even if its ID is null or not unique. Passing rows are
    returned unchanged, including duplicates and any extra columns.
    """
    key_col = unique_column_name("_identity", docs.columns)
    keyed_df = docs.withColumn(
        key_col, struct("doc_id", xxhash64("text").alias("content"))
    )
    scores_df, _ = score_quality(keyed_df, doc_id=key_col)
    return exclude_ids(
        keyed_df, scores_df.where("NOT kept").select("doc_id"), key_col
    ).drop(key_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Null and empty texts are treated as duplicates of each other. Rows are also deduplicated by ID,
    and rows with a null ID are dropped. Extra columns are preserved.
    """
    return deduplicate_by_similarity(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages and update ``n_chars``.

    Documents whose entire text is removed, such as duplicate rows with long text, are dropped. Documents
    with no repeated passages are unchanged, including null and empty texts. Extra columns are preserved.
    """
    # Nest the input columns in a struct to avoid name collisions with the columns the operator adds.
    nested_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("row")
    )
    cleaned_df = remove_repeats(nested_df, PASSAGE_BYTES)
    has_repeats = size("spans") > 0
    updated_columns = {
        "text": when(col("text").isNotNull(), col("kept_text")),
        "n_chars": when(has_repeats, length("kept_text")).otherwise(
            col("row")["n_chars"]
        ),
    }
    is_fully_removed = exists(
        "spans", lambda span: span.stop - span.start == octet_length("text")
    )
    columns = [
        updated_columns.get(name, col("row")[name]).alias(name) for name in docs.columns
    ]
    return cleaned_df.where(~is_fully_removed).select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, returning one row per document segment.

    Null or empty text yields only the EOS token. Duplicate rows are each packed, and extra columns are ignored.
    """
    return sequence_layout(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    df = Tables(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        df = stored(stage(spark, df, sf_dir), name)
    return df
