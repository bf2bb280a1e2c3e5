"""Match URLs against host and path allowlists and blocklists, without joining pages to the lists.

Each URL is expanded into a few candidate lookup keys: its host suffixes combined with its path
prefixes, at the lengths that occur in the lists. The keys of all pages form the universe of a
:mod:`~plumbline.llm.bloom` cascade, which gives exact membership tests in a few bytes per entry.
Pages are classified map-side, so skew towards one host adds no cost. If the cascade is too large
to broadcast, classification falls back to a join that produces the same verdicts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    left,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from plumbline.functions.text import fold_case, unique_column_name
from plumbline.llm.bloom import Cascade, CascadeTooLarge
from plumbline.llm.staging import stored
from plumbline.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"
_BLOCKED_HOST = "host"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# This character cannot appear in a host or path, so it is safe to use as the key delimiter.
_SEPARATOR = "?"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame | None = None,
    url: str = "url",
    max_bytes: int = 128 * 1024**2,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page, replacing columns with the same names.

    The host follows the first ``://`` and has A-Z lowercased; the path ends before ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its host and
    all subdomains when its path is a prefix of the page's path. The longest matching rule wins, and
    ``block`` wins ties. If no rule matches, ``rule`` is null, and the page is blocked if its host equals
    or is a subdomain of a ``host`` in ``blocked_hosts``, and allowed otherwise.

    A null rule path is treated as empty; entries without a host or a valid verdict are ignored. Duplicate
    entries count once, duplicate pages are preserved, and any input may be empty. ``pages`` is scanned up
    to five times and must return the same URLs each time. The broadcast cascade is limited to
    ``max_bytes``, by default enough for about 25 million entries. Larger lists require shuffling the pages.
    """
    entries = _build_rule_entries(rules, blocked_hosts)
    # A shape is (kind, host depth, path length), so there are few to collect regardless of list size.
    shapes = (
        entries.select("kind", size(split("host", r"\.")), F.length("path"))
        .distinct()
        .collect()
    )
    parsed_pages = pages.withColumns(
        {
            "host": fold_case(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1)),
            "path": regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2),
        }
    )
    key_exprs = (
        _key(lit(kind), substring_index("host", ".", -depth), left("path", lit(length)))
        for kind, depth, length in sorted(shapes)
    )
    candidate_keys = array(*key_exprs).cast("array<binary>")
    rule_keys = entries.select(_key("kind", "host", "path").alias("key"))
    matches_col = unique_column_name("_fitting", parsed_pages.columns)
    try:
        cascade = Cascade.build(
            rule_keys,
            parsed_pages.select(explode(candidate_keys).alias("key")),
            max_bytes,
        )
    except CascadeTooLarge:
        matched = _join_matching_keys(
            parsed_pages,
            candidate_keys,
            rule_keys,
            max(length for _, _, length in shapes),
            matches_col,
        )
    else:
        matched = parsed_pages.withColumn(
            matches_col, cascade.members(pages.sparkSession, candidate_keys)
        )

    best_match = array_max(
        F.filter(matches_col, lambda entry: entry.kind != _BLOCKED_HOST)
    )
    verdict = coalesce(
        best_match.kind, when(size(matches_col) > 0, BLOCK).otherwise(ALLOW)
    )
    return (
        matched.withColumn(matches_col, transform(matches_col, _precedence_struct))
        .withColumns({"rule": best_match.rule, "verdict": verdict})
        .drop(matches_col)
    )


def _join_matching_keys(
    parsed_pages: DataFrame,
    candidate_keys: Column,
    rule_keys: DataFrame,
    prefix_length: int,
    matches_col: str,
) -> DataFrame:
    """Add each page's matching rule keys as ``matches_col``, with one lookup per distinct host and path prefix."""
    prefix_col = unique_column_name("_stem", parsed_pages.columns)
    path_prefix = left("path", lit(prefix_length))
    url_prefixes = stored(
        parsed_pages.select("host", path_prefix.alias("path")).distinct(), "url-stems"
    )
    matching_keys = lookup(
        url_prefixes.withColumn("key", explode(candidate_keys)),
        rule_keys.distinct(),
        ["key"],
        "left_semi",
    )
    # Each URL prefix has at most one key per shape, which bounds the collected list.
    keys_by_prefix = matching_keys.groupBy("host", col("path").alias(prefix_col)).agg(
        collect_list("key").alias(matches_col)
    )
    matched = lookup(
        parsed_pages.withColumn(prefix_col, path_prefix),
        stored(keys_by_prefix, "listed-stems"),
        ["host", prefix_col],
    )
    return matched.withColumn(matches_col, coalesce(matches_col, array())).drop(
        prefix_col
    )


def _build_rule_entries(rules: DataFrame, blocked_hosts: DataFrame | None) -> DataFrame:
    entries = rules.where(col("verdict").isin(ALLOW, BLOCK)).select(
        "verdict", "host", coalesce("path", lit(""))
    )
    if blocked_hosts is not None:
        entries = entries.union(
            blocked_hosts.select(lit(_BLOCKED_HOST), "host", lit(""))
        )
    entries = entries.toDF("kind", "host", "path").where(col("host") != "")
    return stored(entries.withColumn("host", fold_case("host")), "url-entries")


def _key(kind: Column | str, host: Column | str, path: Column | str) -> Column:
    return concat_ws(_SEPARATOR, kind, host, path).cast("binary")


def _precedence_struct(key: Column) -> Column:
    """Parse a key into a struct whose ordering ranks higher-precedence rules as greater."""
    parts = split(key.cast("string"), f"[{_SEPARATOR}]")
    rule = concat(parts[1], parts[2])
    return struct(
        F.length(rule).alias("length"), parts[0].alias("kind"), rule.alias("rule")
    )
