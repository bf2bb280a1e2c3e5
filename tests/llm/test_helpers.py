"""Tests for the helpers that limit shuffle, memory and storage usage, at and beyond their limits."""

from pathlib import Path
from urllib.parse import urlparse

from plumbline.llm import sieve, words
from plumbline.llm.numbering import number_rows
from plumbline.llm.selection import exclude_ids
from plumbline.llm.staging import stored, stored_briefly
from tests.support import collect_sorted


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000)
    prefilter = sieve.KeyPrefilter(df.where("id % 10 = 0"))
    candidates = prefilter.possible(df, "id")
    assert candidates.where("id % 10 = 0").count() == 2000 and candidates.count() < 2400
    assert prefilter.impossible(df, "id").count() == 20_000 - candidates.count()


def test_exclude_ids_is_correct_when_prefilter_is_over_capacity(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_MAX_WORDS", 1)
    df = spark.range(1000).toDF("doc_id")
    assert collect_sorted(exclude_ids(df, df.where("doc_id >= 3"))) == [
        (0,),
        (1,),
        (2,),
    ]


def test_cleanup_removes_only_temporary_table(spark):
    with stored_briefly(spark.range(3), "brief") as temp_df:
        temp_file = Path(urlparse(temp_df.inputFiles()[0]).path)
        derived_df = stored(temp_df.where("id > 1"), "lasting")
        assert temp_file.exists()
    assert not temp_file.exists() and collect_sorted(derived_df) == [(2,)]


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(words, "_MAX_REMEMBERED", 8)
    cache = words.WordCache(str.upper)
    keys = [f"w{number}" for number in range(100)] + ["long" * 100]
    assert [cache[word] for word in keys] == [word.upper() for word in keys]
    assert len(cache) <= 8 and "w0" in cache and keys[-1] not in cache


def test_row_numbers_are_contiguous_in_skewed_groups(either_spark):
    df = either_spark.range(1000).selectExpr(
        "id DIV 2 AS id", "if(id < 900, 0, id) AS group"
    )
    expected = [(0, number) for number in range(900)] + [
        (group, 0) for group in range(900, 1000)
    ]
    assert (
        collect_sorted(number_rows(df, "group", ["id"], "number"), "group", "number")
        == expected
    )
