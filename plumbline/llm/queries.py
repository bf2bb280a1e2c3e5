"""Queries that run the corpus operators with production settings on the tables in a data directory.

Each query takes a Spark session and the directory containing ``documents`` (doc_id, text), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding). Vocabularies are read from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size, struct, xxhash64

from plumbline.llm.batches import to_utf8_bytes
from plumbline.llm.bpe import ByteBpe, round_trip
from plumbline.llm.jaccard_join import similarity_classes
from plumbline.llm.main_text import common_layouts, extract_main_text, train_classifier
from plumbline.llm.neighbours import nearest_neighbours
from plumbline.llm.packing import chunk_documents, pack_chunks
from plumbline.llm.quality import score_quality
from plumbline.llm.repeats import remove_repeats
from plumbline.llm.sharding import assign_shards
from plumbline.llm.token_counts import WordPieces, count_tokens, token_counts
from plumbline.llm.token_ids import ID_BYTES, TokenIds
from plumbline.llm.units import Words
from plumbline.llm.url_filter import ALLOW, BLOCK, classify_urls
from plumbline.sources.literals import literal_table
from plumbline.sources.tables import Tables

REPEAT_BYTES = 400
REPEAT_WORDS = 51
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
N_SHARDS = 40
N_NEIGHBOURS = 5
QUERY_STRIDE = 50

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
# Spam, gambling and adult sites, listed under each top-level domain they rotate through.
BLOCKED_HOSTS = tuple(
    f"{site}.example.{domain}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for domain in ("com", "net", "org")
)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard >= 0.8 on five-word shingles)."""
    return similarity_classes(Tables(spark, data_dir)["documents"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and return per-document removal counts and a digest of the remainder.

    A passage of over 50 words is often shorter than 400 bytes, so the ``_by_words`` columns count the
    bytes and spans from a second, independent pass that removes all duplicated 51-word sequences.
    """
    n_bytes = length(to_utf8_bytes("text")).cast("long")
    # The content hash distinguishes different texts that share an id.
    doc_key = struct("doc_id", xxhash64(to_utf8_bytes("text")).alias("content"))
    docs = Tables(spark, data_dir)["documents"].select(
        "doc_id", "text", doc_key.alias("doc")
    )
    byte_stats = remove_repeats(docs, REPEAT_BYTES).select(
        "doc",
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    word_stats = remove_repeats(docs, REPEAT_WORDS, unit=Words).selectExpr(
        "doc",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed_by_words",
        "bigint(size(spans)) AS n_spans_by_words",
    )
    joined = byte_stats.join(
        word_stats.where("n_spans_by_words > 0").distinct(), "doc", "left"
    )
    return joined.drop("doc").fillna(0, ["n_removed_by_words", "n_spans_by_words"])


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 2048-token sequences and return each chunk's sequence id and offset."""
    return sequence_layout(Tables(spark, data_dir)["documents"], tokenizer_dir)


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute the :func:`packed_sequences` layout for ``docs``, replacing each chunk's token ids with a checksum."""
    tokenizer = TokenIds(_vocabulary_path("word_bpe_49k.json", tokenizer_dir))
    chunks = chunk_documents(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    packed = pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document a shard and slot across 40 shards of nearly equal byte size.

    ``law`` is ``bytes`` because assignment is by size, not by id, so ``grown_shard`` (for a 41st shard) is null.
    """
    n_tokens = token_counts(spark, _load_word_pieces(tokenizer_dir), "text").n_tokens
    manifest = assign_shards(Tables(spark, data_dir)["documents"], N_SHARDS, n_tokens)
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "n_tokens",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic signals, its posterior quality score, and whether it passes the filter."""
    scores, _ = score_quality(Tables(spark, data_dir)["documents"])
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scores.select("doc_id", *signal_cols, "base_failed", "kept", "quality")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    bpe = ByteBpe.from_file(_vocabulary_path("byte_bpe_50k.json", tokenizer_dir))
    return round_trip(Tables(spark, data_dir)["documents"], bpe).selectExpr(
        "doc_id",
        f"length(ids) DIV {ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the longest matching rule, falling back to the host blocklist."""
    rules = literal_table(spark, URL_RULES, "host string, path string, verdict string")
    blocklist = literal_table(spark, [(host,) for host in BLOCKED_HOSTS], "host string")
    classified = classify_urls(Tables(spark, data_dir)["pages"], rules, blocklist)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy word-piece tokens and unknown words in each document."""
    counts = count_tokens(
        Tables(spark, data_dir)["documents"], _load_word_pieces(tokenizer_dir)
    )
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest cosine neighbours of each vector whose id is divisible by 50."""
    vectors = Tables(spark, data_dir)["embeddings"]
    return nearest_neighbours(
        vectors, vectors.where(col("vec_id") % QUERY_STRIDE == 0), N_NEIGHBOURS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and other boilerplate."""
    extracted = extract_main_text(
        Tables(spark, data_dir)["pages"], train_classifier(common_layouts(spark))
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _load_word_pieces(tokenizer_dir: str | None) -> WordPieces:
    return WordPieces.from_sentencepiece(
        _vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )


def _vocabulary_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
