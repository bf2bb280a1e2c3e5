"""Tests for sequence packing, checked against the tokenizers library and sequential best-fit decreasing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from plumbline.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    chunk_documents,
    pack_chunks,
)
from plumbline.llm.queries import packed_sequences
from plumbline.llm.token_ids import ID_TYPE, TokenIds, pack_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample,
    vocabulary,
)
from tests.support import get_query_plan, collect_sorted, sample_data_dir, make_df


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(vocabulary("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def tokenizer() -> TokenIds:
    return TokenIds(vocabulary("word_bpe_49k.json"))


def sequential_best_fit(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=80))
def test_packing_plan_matches_sequential_best_fit(lengths):
    loads = Counter()
    for step in best_fit_decreasing(Counter(lengths), 16):
        for i in range(step.n_pieces):
            sequence_id = step.first_sequence + i // step.per_sequence
            assert (
                loads[sequence_id] == step.offset + i % step.per_sequence * step.length
            )
            loads[sequence_id] += step.length
    assert sorted(loads.values()) == sequential_best_fit(lengths, 16)
    assert sorted(loads) == list(range(len(loads)))


@settings(deadline=None, database=None, max_examples=300)
@given(st.text() | st.text("aZÉßÿµª×'s .,!?\ń İΣ"))
def test_per_word_encoding_matches_full_text_encoding(library, tokenizer, text):
    assert tokenizer.of(text.encode()) == pack_ids(
        library.encode(text, add_special_tokens=False).ids
    )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = vocabulary("byte_bpe_50k.json")
    text = "Two  words\n"
    assert TokenIds(path).of(text.encode()) == pack_ids(
        Tokenizer.from_file(path).encode(text).ids
    )


def test_sample_tokens_are_packed_exactly_once_by_best_fit(spark, library):
    ids_by_doc = {
        row["doc_id"]: [*library.encode(row["text"]).ids, 1]
        for row in sample("documents")
    }
    chunks = packed_sequences(spark, sample_data_dir("sf0.01")).collect()
    covered_tokens, loads = Counter(), Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            covered_tokens[chunk.doc_id],
            len(ids_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            pack_ids(ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length])
        )
        covered_tokens[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == loads[chunk.sequence_id]
        loads[chunk.sequence_id] += chunk.length
    assert covered_tokens == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert sorted(loads.values()) == sequential_best_fit(
        [chunk.length for chunk in chunks], 2048
    )


def test_edge_case_rows_round_trip_through_packing(either_spark, library, tokenizer):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 5000), "a " * 31, *["the same"] * 50]
    docs = documents(either_spark, texts).withColumns(
        {"pieces": lit(0), "length": lit("x")}
    )
    chunks = chunk_documents(
        docs.union(docs.where("doc_id = 3")), tokenizer, 32, end_id=1
    )
    packed = pack_chunks(
        chunks.withColumns({"_rank": lit("mine"), "offset": lit(-1)}), 32
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE).tolist()
        for row in assemble_sequences(packed, 32, 0).collect()
    }
    actual = defaultdict(list)
    for chunk in packed.where("_rank = 'mine'").orderBy("start").collect():
        actual[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
    expected = {
        i: [*library.encode(text or "").ids, 1] * (2 if i == 3 else 1)
        for i, text in enumerate(texts)
    }
    assert actual == expected and set(map(len, sequences.values())) == {32}


def test_packing_is_independent_of_partitioning(spark):
    chunks = make_df(
        spark,
        "doc_id long, start long, length long",
        [(i, 0, i % 7 + 1) for i in range(200)],
    )
    assert collect_sorted(pack_chunks(chunks.coalesce(1), 16)) == collect_sorted(
        pack_chunks(chunks.repartition(5), 16)
    )
    with pytest.raises(ValueError, match="length from 1 to 4"):
        pack_chunks(chunks, 4)


def test_texts_are_tokenised_once(spark, tokenizer):
    assert (
        get_query_plan(
            chunk_documents(documents(spark, ["a"]), tokenizer, 32, end_id=1), "simple"
        ).count("EvalPython")
        == 1
    )


def test_empty_table(spark, tokenizer):
    assert (
        collect_sorted(
            pack_chunks(
                chunk_documents(documents(spark, []), tokenizer, 32, end_id=1), 32
            )
        )
        == []
    )
