"""Eight records from three senders. Records 5, 6 and 7 are invalid, and record 1 is duplicated."""

from datetime import date
from decimal import Decimal

from tests.examples import FAIL, FEB, HOUR, JAN, PASS

HOUR_US = 3600 * 10**6
CONFIG = '{"fileName": "DISTRIBUTOR", "runMode": "LOCAL"}'
PAID_MINOR_ROW = (5, 2, "B1", " paris", "M", "14", "5")
UNDATED_ROW = (6, 9, "a1", "PARIS", "", None, "-1")
UNKNOWN = (7, 9, "A3", "paris", "M", "30", "n/a")

TABLES = {
    "distributor_rows": [
        (1, 1, "A1", "PARIS", "F", "40", "100", JAN, JAN + HOUR),
        (1, 1, "A1", "PARIS", "F", "40", "100", JAN, JAN + HOUR),
        (2, 1, "A2", "INDIA", "M", "07", "0", JAN, JAN + 25 * HOUR),
        (3, 2, "A1", "PARIS", "F", "40", "100", FEB, FEB + 2 * HOUR),
        (4, 2, "A1", "INDIA", "F", "42.9", "3e2", FEB, FEB - HOUR),
        (*PAID_MINOR_ROW, FEB, FEB + 3 * HOUR),
        (*UNDATED_ROW, None, FEB),
        (*UNKNOWN, FEB, FEB + 4 * HOUR),
        (8, 3, "A2", "INDIA", "M", "8.5", "0.0", None, FEB),
    ],
    "deliveries": [
        (1, "hub", date(2025, 1, 30), JAN, 2, None, None),
        (2, "hub", date(2025, 2, 1), FEB, 2, 1, None),
        (3, "solo", None, FEB, 1, 3, None),
    ],
    "distributor_registry": [
        ("A1", date(2025, 1, 1), date(2025, 1, 11)),
        ("A1", date(2025, 3, 1), None),
        ("A2", date(2025, 2, 1), None),
        ("A2", date(2025, 2, 1), None),
        ("B1", date(2024, 1, 1), FEB.date()),
    ],
    "allowed_values": [
        *[("states", state) for state in ("PARIS", "PARIS", "INDIA", "OKLAHOMA")],
        *[("genders", "M"), ("genders", "F"), ("ages", "7"), ("ages", "40")],
    ],
    "check_rules": [
        (
            1,
            "distributor_rows",
            "basics",
            "Error",
            "complete",
            "AGE",
            None,
            None,
            None,
            None,
            None,
            80,
        ),
        (
            2,
            "distributor_rows",
            "basics",
            "Warning",
            "listed",
            "state",
            "states",
            None,
            None,
            None,
            None,
            None,
        ),
        (
            3,
            "distributor_rows",
            "pay",
            "Error",
            "range",
            "salary",
            None,
            Decimal(0),
            Decimal(300),
            "gender",
            "F",
            None,
        ),
        (
            4,
            "orders",
            "basics",
            "Error",
            "complete",
            "o_custkey",
            None,
            None,
            None,
            None,
            None,
            None,
        ),
    ],
    "run_requests": [
        (1, 1, FEB, CONFIG),
        (2, 2, FEB, CONFIG),
        (3, 9, FEB, CONFIG),
        (4, 7, FEB, CONFIG),
        (5, 1, FEB, CONFIG[:-1]),
        (6, 1, FEB, CONFIG.replace("LOCAL", " local")),
        (7, 1, FEB, CONFIG.replace("DISTRIBUTOR", "distributor")),
    ],
}
EXPECTED = {
    "allowed_list_checks": (
        "sender = 'hub'",
        [
            ("hub", "ages", 6, 3, 3, 1, FAIL),
            ("hub", "genders", 6, 6, 0, 0, PASS),
            ("hub", "nothing", 6, 0, 3, 0, FAIL),
            ("hub", "states", 6, 5, 1, 1, FAIL),
        ],
    ),
    "arrival_timeliness_check": (
        "true",
        [
            (None, 2, 1, 0, 0, 4 * HOUR_US, FAIL),
            ("hub", 5, 0, 1, 1, 25 * HOUR_US, FAIL),
            ("solo", 1, 1, 0, 0, None, FAIL),
        ],
    ),
    "check_severity_status": (
        "true",
        [
            ("distributor_rows", "basics", 2, 1, 0, "Warning", "Warning"),
            ("distributor_rows", "pay", 1, 0, 0, "Success", "Warning"),
            ("orders", "basics", 1, 0, 1, "Error", "Error"),
        ],
    ),
    "cleanse_and_revalidate": (
        "rule_no IN (0, 2, 6, 7)",
        [
            (0, 2, 2, 0, 0, FAIL),
            (2, 2, 0, 2, 0, PASS),
            (6, 1, 0, 1, 0, PASS),
            (7, 0, 1, 0, 1, FAIL),
        ],
    ),
    "conflicting_attributes": ("true", [("A1", 3, 2, 1, 40, 42, "PARIS")]),
    "declared_suites_run": (
        "true",
        [
            (1, "distributor_rows", "basics", 9, 8, 8 / 9, PASS),
            (2, "distributor_rows", "basics", 9, 7, 7 / 9, FAIL),
            (3, "distributor_rows", "pay", 4, 4, 1.0, PASS),
            (4, "orders", "basics", None, None, None, FAIL),
        ],
    ),
    "distributor_master_upsert": (
        "true",
        [
            ("A1", "INDIA", "F", "42.9", "3e2", 4, FEB, JAN, 3),
            ("A2", "INDIA", "M", "07", "0", 2, JAN, JAN, 1),
        ],
    ),
    "duplicate_key_check": (
        "delivery_id < 3",
        [(1, 2, 2, 2, None, PASS), (2, 3, 2, 1, "A1", FAIL)],
    ),
    "failure_examples": (
        "true",
        [("hub", rule_no, 1, *PAID_MINOR_ROW, 1) for rule_no in (2, 4, 5, 16)],
    ),
    "foreign_key_containment": (
        "n_rows > 0",
        [("delivery_id", 9, 7, 1, FAIL), ("replaces_id", 3, 3, 0, PASS)],
    ),
    "multi_format_validation": (
        "rule_no = 7",
        [("csv", 7, 9, 8, FAIL), ("json", 7, 9, 9, PASS), ("parquet", 7, 9, 9, PASS)],
    ),
    "nearest_registered_id": ("true", [("A3", 2, "A1"), ("a1", 2, "A1")]),
    "publish_passing_deliveries": ("true", [(8, 3, None, "A2", "INDIA", "M", 8, 0)]),
    "registry_term_check": (
        "true",
        [
            (2, "A2", JAN.date(), date(2025, 2, 1), "not_yet"),
            (3, "A1", FEB.date(), date(2025, 3, 1), "between_terms"),
            (4, "A1", FEB.date(), date(2025, 3, 1), "between_terms"),
            (5, "B1", FEB.date(), None, "lapsed"),
        ],
    ),
    "repair_priority_order": (
        "step NOT IN (6, 7, 8)",
        [
            (1, 0, 0, 3),
            (2, 2, 0, 3),
            (3, 4, 1, 2),
            (4, 5, 0, 2),
            (5, 16, 1, 1),
            (9, 15, 1, 0),
        ],
    ),
    "resend_difference": ("true", [(2, 1, 1, 1, 2, False)]),
    "resumable_delivery_validation": (
        "rule_no = 16",
        [
            (1, 16, 1, 1, PASS),
            (2, 16, 1, 0, FAIL),
            (3, 16, 1, 1, PASS),
            (9, 16, 0, 0, FAIL),
        ],
    ),
    "row_quarantine": (
        "true",
        [
            (*PAID_MINOR_ROW, [2, 4, 5, 16]),
            (*UNDATED_ROW, [0, 6, 10, 12, 15]),
            (*UNKNOWN, [0, 2, 4]),
        ],
    ),
    "rule_cofailures": (
        "rule_a = 2 AND rule_b < 16",
        [
            (2, 0, 2, 2, 1, 1 / 3, False),
            (2, 4, 2, 2, 2, 1.0, True),
            (2, 5, 2, 1, 1, 0.5, False),
        ],
    ),
    "run_request_dispatch": (
        "true",
        [
            (1, 1, PASS, 0),
            (2, 2, FAIL, 4),
            (3, 9, FAIL, 8),
            (4, 7, "skipped", None),
            (5, 1, "bad_config", None),
            (6, 1, "unknown_mode", None),
            (7, 1, "unknown_file", None),
        ],
    ),
    "salary_distribution_drift": ("true", [("hub", 1, 3, 1 / 3, True)]),
    "segment_quality_rollup": (
        "grain IN ('sender', 'total')",
        [
            ("sender", None, None, 2, 2, 8, 1, 1.0),
            ("sender", "hub", None, 5, 1, 4, 1, 0.2),
            ("sender", "solo", None, 1, 0, 0, 0, 0.0),
            ("total", None, None, 8, 3, 12, 2, 0.375),
        ],
    ),
    "sender_quality_trend": (
        "true",
        [
            ("hub", date(2025, 1, 30), 1, 2, 0, 0.0),
            ("hub", date(2025, 1, 31), 0, 0, 0, 0.0),
            ("hub", date(2025, 2, 1), 1, 3, 1, 0.2),
        ],
    ),
    "stream_delivery_completion": (
        "true",
        [
            (1, "hub", 2, 0, JAN + 25 * HOUR, "clean"),
            (2, "hub", 3, 1, FEB + 2 * HOUR, "bad"),
            (3, "solo", 1, 0, FEB, "clean"),
        ],
    ),
    "stream_distributor_status": (
        "true",
        [("A1", 4, FEB, 0, "ok"), ("A2", 2, JAN, 0, "ok"), ("B1", 5, None, 1, "watch")],
    ),
    "stream_hourly_quality": ("true", [(JAN, 2, 0, 1, False), (FEB, 4, 2, 1, True)]),
    "text_hygiene_all_columns": (
        "column_name IN ('state', 'gender')",
        [
            ("distributor_rows", "gender", 9, 9, 1, 9, 9, PASS, PASS, PASS),
            ("distributor_rows", "state", 9, 9, 0, 7, 8, PASS, FAIL, FAIL),
        ],
    ),
    "top_offending_values": (
        "rule_no IN (2, 12)",
        [(2, 1, " paris", 1, 0.5), (2, 2, "paris", 1, 0.5), (12, 1, None, 1, 1.0)],
    ),
    "unregistered_distributors": (
        "true",
        [
            ("A3", 1, 1, FEB + 4 * HOUR, FEB + 4 * HOUR, "unknown"),
            ("a1", 1, 1, FEB, FEB, "format"),
        ],
    ),
    "worst_distributors": ("true", [(1, "B1", 1, 1, 2, FEB + 3 * HOUR)]),
}
