"""One rate series with a duplicate year, an out-of-range year and values exactly at the tolerance boundaries."""

from tests.examples import FAIL, PASS
from tests.examples.releases import make_rate_row

SERIES_KEY = (1, "INDIVIDUAL", "", "WARD", "BED")

TABLES = {
    "rate_candidate": [
        make_rate_row(
            (*SERIES_KEY, "2019"),
            lm_aupt="120",
            lm_ac="100",
            lm_acpmpm="1.001",
            faclm_trd="1",
        ),
        make_rate_row(
            (*SERIES_KEY, "2020"),
            lm_aupt="1.2e2",
            lm_ac="112",
            lm_acpmpm="1.2",
            baclm_trd="-1.0001",
            wm_ac="5",
        ),
        make_rate_row((*SERIES_KEY, "2021")),
        make_rate_row((*SERIES_KEY, "2021")),
        make_rate_row((*SERIES_KEY, "2025"), lm_aupt="0.5"),
    ],
}
EXPECTED = {
    "blank_and_null_checks": (
        "true",
        [
            (1, "payer_blank", 5, 5, PASS),
            (1, "payer_given", 0, 0, FAIL),
            (1, "payer_null", 5, 0, FAIL),
            (1, "wm_all_null", 5, 4, FAIL),
        ],
    ),
    "rate_formula_checks": ("true", [(*SERIES_KEY, "2020", "lm", 1.2, 1.12)]),
    "rate_range_and_sign_checks": (
        "column_name IN ('bench_year', 'lm_aupt')",
        [
            (1, "bench_year", "whole_range", 5, 4, FAIL),
            (1, "lm_aupt", "non_negative", 5, 5, PASS),
            (1, "lm_aupt", "positive", 5, 3, FAIL),
        ],
    ),
    "rate_trend_continuity": (
        "trend IN ('aclm', 'uptlm')",
        [(1, "aclm", 1, 1, PASS), (1, "uptlm", 1, 0, FAIL)],
    ),
    "rate_year_coverage": ("true", [(*SERIES_KEY, [2022, 2023, 2024], [2021], 1)]),
}
