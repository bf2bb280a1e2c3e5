"""Six daily deliveries of ten records at 30-minute intervals, where the first few records have an invalid gender."""

from datetime import date
from math import sqrt

from tests.examples import DAY, FEB, HOUR, JAN

BAD_RECORD_COUNTS = {1: 1, 2: 1, 3: 1, 4: 0, 5: 2, 6: 5}
# Covers a branching resend chain, a reference to a missing manifest, a cycle and a reference into that cycle.
REPLACES = {1: None, 2: 1, 3: 2, 4: 1, 5: 99, 6: None, 7: 8, 8: 7, 9: 8}


def make_record(day: int, position: int) -> tuple:
    gender = "X" if position < BAD_RECORD_COUNTS[day] else "F"
    return (
        10 * day + position,
        day,
        "A1",
        "PARIS",
        gender,
        "40",
        "100",
        JAN + day * DAY + position * HOUR / 2,
        FEB,
    )


TABLES = {
    "distributor_rows": [
        make_record(day, position)
        for day in BAD_RECORD_COUNTS
        for position in range(10)
    ],
    "deliveries": [
        (day, "hub", None, JAN + day * DAY, 10, replaces_id, None)
        for day, replaces_id in REPLACES.items()
    ],
    "distributor_registry": [("A1", date(2025, 1, 1), None)],
}
EXPECTED = {
    "bad_share_anomalies": (
        "delivery_id >= 5",
        [
            (5, "hub", 0.2, 4, None, False),
            (6, "hub", 0.5, 5, 0.1 + 2 * sqrt(0.02 / 4) + 0.001, True),
        ],
    ),
    "failure_examples": (
        "true",
        [("hub", 6, rank, *make_record(6, 5 - rank)[:7], 10) for rank in (1, 2, 3)],
    ),
    "failure_streaks": ("true", [("hub", 6, 1, 3, 3, 4), ("hub", 16, 1, 6, 6, None)]),
    "resend_chain_resolution": (
        "true",
        [
            *[
                (1, 1, 0, 4, 3),
                (2, 1, 1, 4, 3),
                (3, 1, 2, 4, 3),
                (4, 1, 1, 4, 3),
                (5, 5, 0, 1, 5),
                (6, 6, 0, 1, 6),
            ],
            *[(delivery_id, None, None, None, None) for delivery_id in (7, 8, 9)],
        ],
    ),
    "stream_failure_bursts": (
        "true",
        [("hub", JAN + 6 * DAY, JAN + 6 * DAY + 2 * HOUR, 5, [6])],
    ),
}
