"""Three raw CSV files and three JSON messages that cover malformed input."""

from datetime import date

from tests.examples import FAIL, FEB, JAN, PASS

BODY = '{"DISTIBUTOR_ID": "A1", "STATE": "PARIS", "GENDER": "F", "AGE": 40, "SALARY": "100"}'

TABLES = {
    "landed_lines": [
        (1, 1, "  "),
        (1, 2, "salary,age,gender,state,DISTIBUTOR_ID,note"),
        (1, 3, '"1,200",40,F,PARIS,A1,x'),
        (1, 4, '0,"",M, INDIA'),
        (2, 1, "distibutor_id,state,state,gender,salary"),
        (2, 2, "A9,PARIS,INDIA,F,5,"),
        (3, 1, "distibutor_id,state,gender,age,salary"),
    ],
    "feed_messages": [
        (1, JAN, BODY),
        (1, JAN, BODY),
        (2, JAN, '{"state": "PARIS"}'),
        (3, FEB, BODY[:-1]),
    ],
    "distributor_registry": [("A1", date(2025, 1, 1), None)],
}
EXPECTED = {
    "csv_ingest_by_header": (
        "true",
        [
            (1, 3, "A1", "PARIS", "F", "40", "1,200", False),
            (1, 4, None, " INDIA", "M", None, "0", True),
            (2, 2, "A9", None, "F", None, "5", True),
        ],
    ),
    "csv_layout_audit": (
        "true",
        [
            (1, 1, 2, 1, 0, [], 1, "ragged"),
            (2, 0, 1, 0, 1, ["state", "age"], 0, "missing_columns"),
            (3, 0, 0, 0, 0, [], 0, "empty"),
        ],
    ),
    "json_feed_validation": (
        "rule_no = 3",
        [(JAN.date(), 3, 2, 1, FAIL, 0), (FEB.date(), 3, 0, 0, FAIL, 1)],
    ),
    "landed_files_validation": (
        "rule_no IN (1, 15)",
        [
            (1, 1, 2, 1, FAIL),
            (1, 15, 2, 2, PASS),
            (2, 1, None, None, FAIL),
            (2, 15, None, None, FAIL),
        ],
    ),
    "missing_column_isolation": (
        "rule_no IN (0, 3, 15, 16)",
        [
            (2, 0, True, 1, 0, FAIL),
            (2, 3, False, None, None, FAIL),
            (2, 15, True, 1, 1, PASS),
            (2, 16, False, None, None, FAIL),
        ],
    ),
    "stream_message_routing": (
        "true",
        [
            (1, "accepted", "A1", "PARIS", "F", "40", "100", []),
            (2, "quarantined", None, None, None, None, None, [1, 3, 7, 10, 12, 14]),
            (3, "corrupt", None, None, None, None, None, None),
        ],
    ),
}
