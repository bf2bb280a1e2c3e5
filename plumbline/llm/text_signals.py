"""Text quality signals, computed with built-in Spark functions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from plumbline.functions.text import unique_column_name

_SPACE = r"\x20\x09-\x0D"
_WINDOW = 5

# Each signal counts the matches of its pattern in the whole text.
_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_exclamations": r"!",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": rf"[^\p{{L}}\p{{M}}{_SPACE}]",
}
# Function words such as articles and prepositions are short and lowercase in most languages.
_FUNCTION_WORD = r" [\p{Ll}\p{Lo}]{1,3}(?= )"


def with_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the following counts, replacing columns with the same names. All are 0 for null or empty text.

    ``n_words``, ``word_chars``
        Words delimited by ASCII whitespace, and the total code points in them.
    ``n_symbols``, ``n_exclamations``, ``n_capitals``, ``n_non_letters``
        Characters in ``#*$%&|<>``, exclamation marks, uppercase letters, and non-letter characters in words.
    ``n_function_words``, ``n_distinct_words``
        Lowercase words of up to three letters surrounded by spaces, and distinct words.
    ``n_lines``, ``n_dup_lines``
        Non-blank lines, and those among them that duplicate an earlier line.
    ``n_repeat_words``
        Words covered by a 5-gram that occurs more than once, including its first occurrence.
    """
    temp_names = "_text", "_words", "_lines", "_repeats"
    text_col, words_col, lines_col, repeats_col = (
        unique_column_name(name, docs.columns) for name in temp_names
    )
    tokenized_docs = docs.withColumn(text_col, coalesce(text, lit(""))).withColumns(
        {
            words_col: regexp_extract_all(text_col, lit(f"[^{_SPACE}]+"), 0),
            lines_col: F.filter(
                split(text_col, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")
            ),
        }
    )
    signals = {
        "n_words": size(words_col),
        "word_chars": length(array_join(words_col, "")),
        **{
            name: regexp_count(text_col, lit(pattern))
            for name, pattern in _PATTERNS.items()
        },
        "n_function_words": regexp_count(text_col, lit(_FUNCTION_WORD)),
        "n_distinct_words": size(array_distinct(words_col)),
        "n_lines": size(lines_col),
        "n_dup_lines": size(lines_col) - size(array_distinct(lines_col)),
        "n_repeat_words": _count_covered_words(col(repeats_col)),
    }
    return (
        tokenized_docs.withColumn(repeats_col, _repeated_windows(col(words_col)))
        .withColumns({name: count.cast("long") for name, count in signals.items()})
        .drop(text_col, words_col, lines_col, repeats_col)
    )


def _repeated_windows(words: Column) -> Column:
    """Return the sorted start positions of n-grams that occur more than once, or null if there are none."""
    n_ngrams = size(words) - (_WINDOW - 1)
    positions = sequence(lit(0), n_ngrams - 1)

    def get_ngram(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(_WINDOW)]

    def build_entry(position: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(position)).alias("words"),
            position.alias("position"),
        )

    def find_duplicate_positions(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (entry.words == get(sorted_entries, index - 1).words) | (
                entry.words == get(sorted_entries, index + 1).words
            )

        return sort_array(F.filter(sorted_entries, is_duplicate).position)

    # Most texts have no duplicate n-gram hashes. Only those that do are sorted and compared exactly.
    may_repeat = (
        size(
            array_distinct(transform(positions, lambda pos: xxhash64(*get_ngram(pos))))
        )
        < n_ngrams
    )
    entries = transform(positions, build_entry)
    # Pass the sorted array to a lambda so it is evaluated once rather than once per entry.
    repeats = transform(array(sort_array(entries)), find_duplicate_positions)[0]
    return when(n_ngrams > 1, when(may_repeat, repeats))


def _count_covered_words(positions: Column) -> Column:
    # Each n-gram adds the words not covered by the previous one; ``least`` ignores the null gap for the first.
    increments = transform(
        positions,
        lambda pos, index: least(pos - get(positions, index - 1), lit(_WINDOW)),
    )
    return coalesce(
        aggregate(increments, lit(0), lambda acc, count: acc + count), lit(0)
    )
