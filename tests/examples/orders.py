"""Three typed orders and four line items, including an order with no line items and an orphaned line item."""

from datetime import datetime

from tests.examples import FAIL, PASS

TABLES = {
    "customer": [(1,)],
    "part": [(1,)],
    "supplier": [(1,)],
    "orders": [
        (1, 1, "F", 300.5, datetime(2000, 1, 10)),
        (2, 7, "P", 50.0, datetime(2000, 6, 1)),
        (3, None, "O", float("nan"), None),
    ],
    "lineitem": [
        (1, 1, 1, 1.0, 100.25, 0.08, 0.0, "A", "F", datetime(2000, 1, 10)),
        (1, None, 1, 2.0, 200.25, -0.0, None, "R", "O", datetime(2000, 1, 9)),
        (2, 1, 1, 50.5, 60.0, 0.09, -0.01, "r", "F", datetime(2001, 1, 1)),
        (4, 1, 1, None, None, 0.0, 0.0, None, None, None),
    ],
}
EXPECTED = {
    "cross_table_order_checks": (
        "true",
        [
            (2000, "price_within_total", 3, 2, 1, FAIL),
            (2000, "ships_after_order", 3, 2, 1, FAIL),
            (2000, "status_agrees", 2, 1, 1, FAIL),
        ],
    ),
    "foreign_key_containment": (
        "column_name != 'replaces_id'",
        [
            ("delivery_id", 0, 0, 0, FAIL),
            ("l_orderkey", 4, 3, 1, FAIL),
            ("l_partkey", 4, 4, 0, PASS),
            ("l_suppkey", 4, 4, 0, PASS),
            ("o_custkey", 3, 2, 1, FAIL),
            ("o_orderkey", 3, 2, 1, FAIL),
        ],
    ),
    "order_totals_reconciliation": (
        "true",
        [
            (1, 301, 2, 301, "equal"),
            (2, 50, 1, 60, "different"),
            (3, None, 0, None, "no_lines"),
            (4, None, 1, None, "no_order"),
        ],
    ),
    "typed_table_suite": (
        "true",
        [
            *[
                (0, 4, 3, FAIL),
                (1, 4, 3, FAIL),
                (2, 4, 2, FAIL),
                (3, 4, 3, FAIL),
                (4, 4, 3, FAIL),
            ],
            *[
                (5, 4, 4, PASS),
                (6, 4, 2, FAIL),
                (7, 2, 1, FAIL),
                (8, 1, 1, PASS),
                (9, 0, 0, FAIL),
            ],
        ],
    ),
}
