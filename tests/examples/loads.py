"""Late-arriving rows, a chain of resent deliveries and a distributor registry that changes over time."""

from datetime import date, datetime

EARLY = datetime(2025, 1, 10)
LATE = datetime(2025, 2, 20)
TABLES = {
    "distributor_rows": [
        (1, 1, "OLD", "PARIS", "F", "40", "100", EARLY, EARLY),
        (1, 1, "OLD", "PARIS", "F", "40", "100", EARLY, EARLY),
        (2, 1, "NEW", "INDIA", "M", "14.9", "5", EARLY, LATE),
        (3, 2, "NEW", "INDIA", "M", "30", "99999999999", None, LATE),
        (4, 9, "NONE", "paris", "F", "50", "7", LATE, LATE),
    ],
    "deliveries": [
        (1, "hub", date(2025, 1, 9), EARLY, 2, None, None),
        (2, "hub", date(2025, 1, 9), LATE, 3, 1, None),
        (3, "hub", date(2025, 1, 9), datetime(2025, 2, 21), 1, 2, None),
    ],
    "distributor_registry": [
        ("OLD", date(2024, 1, 1), date(2025, 3, 1)),
        ("NEW", date(2025, 3, 1), None),
    ],
}
EXPECTED = {
    "delivery_count_gate": (
        "true",
        [
            (1, 2, 3, 2, "complete"),
            (2, 3, 1, 1, "short"),
            (3, 1, 0, 0, "empty"),
            (9, None, 1, 1, "no_manifest"),
        ],
    ),
    "incremental_daily_metrics": (
        "rule_no = 0",
        [
            (None, 0, 1, 1, "Success", 1, 1),
            (EARLY.date(), 0, 2, 2, "Success", 3, 3),
            (LATE.date(), 0, 1, 0, "Failure", 4, 3),
        ],
    ),
    "report_history_upsert": (
        "rule_no >= 15",
        [
            ("hub", date(2025, 1, 9), 15, 2, 1, 1, "Success"),
            ("hub", date(2025, 1, 9), 16, 2, 0, 0, "Failure"),
        ],
    ),
    "registry_change_revalidation": (
        "true",
        [
            (1, 1, "OLD", [0], "recalled"),
            (2, 1, "NEW", [16], "held"),
            (3, 2, "NEW", [], "released"),
        ],
    ),
    "typed_load_reconciliation": (
        "result = 'Failure'",
        [(1, "age", 1, 1, "Failure"), (2, "salary", 1, 1, "Failure")],
    ),
    "clipped_salary_limits": ("true", [("hub", 2, 2, 0, 52.5, 5.0, 100.0)]),
    "stream_rule_totals": (
        "rule_no IN (4, 16)",
        [(4, 5, 4, 0.8, "Failure"), (16, 1, 0, 0.0, "Failure")],
    ),
}
