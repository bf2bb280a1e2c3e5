"""Synthetic test texts and brute-force reference implementations of the corpus operators."""

import os
import random
import re
from collections import Counter
from collections.abc import Sequence
from itertools import groupby

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import sample_data_dir, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "it's we'll  they'RE ''s !'t  \n\n x  y  z\x1c\x85 \r\n",
    "Ünïcödé é İstanbul ΟΔΟΣ straße ǅ ½ ٣ ࢏\U00011de0 𝒜𝟘 \x00 end",
    "日本語のテキストには空白がありません。👩‍👩‍👧🙂",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|endoftex <|ENDOFTEXT|>",
    "x" * 3000 + " " * 2000 + "=" * 1500 + "7" * 900 + "é" * 700,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of random words, about a third of which are stop words."""
    rng = random.Random(seed)
    stop_words = "the of and to in a is".split()
    rare_words = (
        "".join(rng.choices("abcdefghiklmnoprstuéö", k=rng.randint(4, 9)))
        for _ in range(n_words)
    )
    return " ".join(
        rng.choice(stop_words) if rng.random() < 0.3 else word for word in rare_words
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with up to ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of the texts, with ``doc_id`` starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts)).repartition(
        3, "doc_id"
    )


def sample(table_name: str, scale_factor: str = "sf0.01") -> list[dict]:
    """Read a sample table as a list of row dicts."""
    return pq.read_table(
        f"{sample_data_dir(scale_factor)}/{table_name}.parquet"
    ).to_pylist()


def vocabulary(file_name: str) -> str:
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def expected_jaccard_clusters(
    texts: dict[int, str | None], threshold: float = 0.8
) -> list[tuple[int, int, int]]:
    """Return each document's id, connected component id and degree in the all-pairs Jaccard similarity graph."""
    words = {i: (text or "").encode().split() for i, text in texts.items()}
    shingles = {
        i: {tuple(w[start : start + 5]) for start in range(max(len(w) - 4, 1))}
        for i, w in words.items()
    }

    def is_near_duplicate(a: set, b: set) -> bool:
        return not a.isdisjoint(b) and len(a & b) / len(a | b) >= threshold

    neighbors = {
        i: [
            j
            for j in shingles
            if j != i and is_near_duplicate(shingles[i], shingles[j])
        ]
        for i in shingles
    }
    component_ids = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return [(i, component_ids[i], len(neighbors[i])) for i in sorted(shingles)]


def expected_byte_dedup(
    texts: Sequence[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's duplicate byte spans and remaining bytes, by counting all windows of ``length`` bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + length]
        for data in encoded_texts
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded_texts:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = [
            list(offsets)
            for is_duplicate, offsets in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            ([(offsets[0], offsets[-1] + 1) for offsets in spans], remaining_bytes)
        )
    return results


def expected_word_dedup(
    texts: Sequence[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Like :func:`expected_byte_dedup`, but for windows of ``length`` words."""
    encoded_texts = [(text or "").encode() for text in texts]
    windows_by_doc = [
        [tuple(w[start : start + length]) for start in range(len(w) - length + 1)]
        for w in map(bytes.split, encoded_texts)
    ]
    window_counts = Counter(
        window for doc_windows in windows_by_doc for window in doc_windows
    )
    results = []
    for data, doc_windows in zip(encoded_texts, windows_by_doc):
        words, duplicate_mask = list(re.finditer(rb"\S+", data)), bytearray(len(data))
        for window, first, last in zip(doc_windows, words, words[length - 1 :]):
            if window_counts[window] > 1:
                duplicate_mask[first.start() : last.end()] = b"\1" * (
                    last.end() - first.start()
                )
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results
