"""Baseline and candidate releases with a reformatted, a changed, a duplicate-key, a removed and an added rate."""

from plumbline.sources.tables import RATE_MEASURES
from tests.examples import FAIL, PASS

SERIES_KEY = ("GROUP", None, "WARD", "BED")
RESTYLED, CHANGED, AMBIGUOUS = (
    (1, *SERIES_KEY, year) for year in ("2019", "2020", "2021")
)
REMOVED, ADDED = ((book_id, *SERIES_KEY, "2019") for book_id in (2, 3))


def make_rate_row(key: tuple, **measures: str) -> tuple:
    return *key, *map(measures.get, RATE_MEASURES)


TABLES = {
    "rate_baseline": [
        make_rate_row(RESTYLED, lm_ac="1.4", lm_acpmpm="2"),
        make_rate_row(CHANGED, lm_ac="2.4"),
        make_rate_row(AMBIGUOUS, lm_ac="7"),
        make_rate_row(REMOVED, lm_ac="9"),
    ],
    "rate_candidate": [
        make_rate_row((1, *SERIES_KEY, " 2019 "), lm_ac="1.40", lm_acpmpm="2e0"),
        make_rate_row(CHANGED, lm_ac="2.5"),
        make_rate_row(AMBIGUOUS, lm_ac="7"),
        make_rate_row(AMBIGUOUS, lm_ac="n/a"),
        make_rate_row(ADDED, lm_ac="-0.5"),
    ],
}
EXPECTED = {
    "rate_book_comparison": (
        "true",
        [
            (1, 3, 4, ["lm_ac"], FAIL),
            (2, 1, 0, sorted(RATE_MEASURES), FAIL),
            (3, 0, 1, sorted(RATE_MEASURES), FAIL),
        ],
    ),
    "rate_difference_rows": (
        "measure = 'lm_ac'",
        [
            (*CHANGED, "lm_ac", 2, "baseline"),
            (*CHANGED, "lm_ac", 3, "candidate"),
            (*AMBIGUOUS, "lm_ac", None, "candidate"),
            (*REMOVED, "lm_ac", 9, "baseline"),
            (*ADDED, "lm_ac", -1, "candidate"),
        ],
    ),
    "rate_key_reconciliation": (
        "true",
        [
            (*RESTYLED, 1, 1, "unchanged", []),
            (*CHANGED, 1, 1, "changed", ["lm_ac"]),
            (*AMBIGUOUS, 1, 2, "ambiguous", []),
            (*REMOVED, 1, 0, "removed", []),
            (*ADDED, 0, 1, "added", []),
        ],
    ),
    "rate_normalized_table": (
        "bench_year = '2019'",
        [
            (*RESTYLED, None, None, 1, 2, *[None] * 6),
            (*ADDED, None, None, -1, None, *[None] * 6),
        ],
    ),
    "rate_release_merge": (
        "true",
        [
            (*make_rate_row(RESTYLED, lm_ac="1.40", lm_acpmpm="2e0"), "updated"),
            (*make_rate_row(CHANGED, lm_ac="2.5"), "updated"),
            (*make_rate_row(AMBIGUOUS, lm_ac="7"), "kept"),
            (*make_rate_row(REMOVED, lm_ac="9"), "kept"),
        ],
    ),
    "rate_table_comparison": (
        "measure IN ('lm_ac', 'wm_ac')",
        [("lm_ac", 2, 3, FAIL), ("wm_ac", 1, 1, FAIL)],
    ),
    "rate_tolerance_comparison": (
        "measure IN ('lm_ac', 'wm_ac')",
        [("lm_ac", 2, 1, 0, 0.1, FAIL), ("wm_ac", 2, 2, 0, None, PASS)],
    ),
    "rate_totals_reconciliation": (
        "book_id < 3",
        [
            (1, "WARD", "2019", 1, 1, 2, 2, PASS),
            (1, "WARD", "2020", 1, 1, None, None, PASS),
            (1, "WARD", "2021", 1, 2, None, None, FAIL),
            (2, "WARD", "2019", 1, 0, None, None, FAIL),
        ],
    ),
    "stream_rate_comparison": ("true", [(1, 0, 2, 2), (3, 1, 0, 0)]),
}
