"""Tests for the streaming BPE encoder and decoder, using the ``tokenizers`` library as the reference."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from plumbline.llm.bpe import ByteBpe, decode, encode, sufficient_lookahead
from plumbline.llm.queries import bpe_round_trip
from plumbline.llm.token_ids import pack_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample,
    vocabulary,
)
from tests.support import collect_sorted

FRAGMENTS = [*"' s l re a é 1 ! = 🙂 <|endoftext|> <|end".split(), " ", "\n", " "]
run = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 2, 3, 140, 600])
)
runs_strategy = st.lists(run, max_size=12)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe.from_file(vocabulary("byte_bpe_50k.json"))


def split_into_chunks(sequence, chunk_size: int) -> list:
    return [
        sequence[start : start + chunk_size]
        for start in range(0, len(sequence), chunk_size)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.text() | runs_strategy.map("".join), st.sampled_from([1, 2, 7, 150, 10_000]))
def test_encode_stream_matches_reference_for_any_chunk_size(library, bpe, text, size):
    assert b"".join(bpe.encode_stream(split_into_chunks(text, size))) == pack_ids(
        library.encode(text).ids
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(94, 255) | st.integers(0, 50_300)),
    st.sampled_from([4, 8, 400]),
)
def test_decode_stream_matches_reference_for_arbitrary_ids(library, bpe, ids, size):
    assert "".join(
        bpe.decode_stream(split_into_chunks(pack_ids(ids), size))
    ) == library.decode(ids, skip_special_tokens=False)


def test_encodes_long_word_with_bounded_buffering(library, bpe):
    word = "".join(random.Random(0).choices("etaoinsh", k=20_000))
    emitted = b""
    for chunk_index, ids in enumerate(bpe.encode_stream(split_into_chunks(word, 100))):
        emitted += ids
        assert 100 * chunk_index - len(bpe.decode(emitted)) < 4 * bpe.lookahead
    assert emitted == pack_ids(library.encode(word).ids)


def test_lookahead_accounts_for_chained_merges():
    # Whether "abcd" starts with the token "ab" depends on whether an "e" follows it.
    assert (
        sufficient_lookahead([(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")])
        == 4
    )
    assert (
        sufficient_lookahead([(b"a", b"b"), (b"b", b"c"), (b"c", b"d"), (b"d", b"e")])
        == 1
    )
    with pytest.raises(ValueError, match="earlier"):
        sufficient_lookahead([(b"ab", b"a"), (b"a", b"b")])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(vocabulary("word_bpe_49k.json"))


def test_round_trip_matches_reference_on_sample_data(spark, sample_dir, library):
    expected = []
    for row in sample("documents", "sf0.001"):
        ids = library.encode(row["text"]).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_ids(ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted(bpe_round_trip(spark, sample_dir)) == sorted(expected)


def test_round_trip_handles_edge_cases(spark, library, bpe):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 40_000), "one"]
    docs_df = documents(spark, texts).withColumns({"ids": lit(0), "decoded": lit(0)})
    expected = [
        (i, pack_ids(library.encode(text or "").ids), text or "")
        for i, text in enumerate(texts)
    ]
    assert (
        collect_sorted(decode(encode(docs_df, bpe), bpe), "doc_id", "ids", "decoded")
        == expected
    )
    assert collect_sorted(decode(encode(documents(spark, []), bpe), bpe)) == []
