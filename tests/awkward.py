"""Small synthetic input tables with far more edge cases than production data.

Keys are skewed: a third of the rows share a delivery, a sender, an id or a rate key. One record is heavily
duplicated, and every column that can hold null or malformed values frequently does.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from plumbline.plans.declared import RULE_KINDS
from plumbline.sources.tables import (
    FILE_COLUMNS,
    RATE_KEY_COLUMNS,
    RATE_MEASURES,
    SCHEMAS,
)
from tests.support import make_arrow_table

ALL_SCHEMAS = SCHEMAS | {
    "customer": "c_custkey bigint",
    "supplier": "s_suppkey bigint",
    "part": "p_partkey bigint",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_quantity double, l_extendedprice double, "
        "l_discount double, l_tax double, l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
}

START = datetime(2025, 1, 10)
IDS = [
    "HOUSE",
    *[f"DR-P{number}" for number in range(95, 125)],
    "DR-É7",
    "DR-😀",
    "dr-low ",
    "X" * 90,
]
MISTYPED_IDS = [
    "DR-P10",
    "DR-P1000",
    "DR-P1O0",
    "RD-P100",
    "dr-p100",
    " DR-P101 ",
    "DR-E7",
    "DR-",
    "DR-LOW",
    "X" * 91,
]
SENDERS = ["north", "North", "a/b=c", "", "süd 東", "s" * 300]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t",
    "\u00a0M",
    "paris",
    " PARIS",
    "M ",
    "a,b",
    'say "x"',
    "NULL",
    "é",
    "東京",
    "a\\b",
    "\\",
]
EDGE_CASE_NUMBERS = [
    *[
        "-1",
        "-0.5",
        "-0",
        "0.0",
        "+7",
        "7.",
        ".5",
        "07",
        " 42 ",
        "\t9",
        "14.9",
        "100.5",
        "101",
        "2.5",
        "-2.5",
    ],
    *[
        "1e1",
        "-4E-05",
        "NaN",
        "1,200",
        "forty",
        "٤٢",
        "-",
        ".",
        "9999999999",
        "10000000000",
        "-10000000000",
    ],
    *["0.49999999996", "-0.00000000004", "1" * 500],
]
# Near-minimum and near-maximum dates, the Gregorian cutover gap, a time just before the Unix epoch and a DST gap.
EDGE_CASE_TIMESTAMPS = [
    datetime(1, 1, 2),
    datetime(9999, 12, 30),
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 30),
]
EDGE_CASE_TIMESTAMPS += [datetime(2025, 3, 9, 2, 30)]
NAN = float("nan")


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every input table as Parquet, empty if no rows are given, and return the directory path."""
    for table_name, ddl in ALL_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(table_name, ())),
            output_dir / f"{table_name}.parquet",
            row_group_size=500,
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[Sequence]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    distributor_rows = _generate_distributor_rows(rng)
    baseline_rows = _generate_baseline_rates(rng)
    return {
        "distributor_rows": distributor_rows,
        "deliveries": _generate_deliveries(rng, distributor_rows),
        "distributor_registry": _generate_registry(rng),
        "landed_lines": _generate_landed_lines(rng),
        "feed_messages": _generate_feed_messages(rng),
        "run_requests": _generate_run_requests(rng),
        "rate_baseline": baseline_rows,
        "rate_candidate": _generate_candidate_rates(rng, baseline_rows),
        "allowed_values": _generate_allowed_values(),
        "check_rules": _generate_check_rules(rng),
        **_generate_order_tables(rng),
    }


def _generate_file_values(rng: Random, edge_case_prob: float) -> list[str | None]:
    age = rng.choice([9, 12, *range(20, 70, 5)])
    salary = (
        0
        if age < 15
        else rng.randrange(300, 900) * rng.choice([100] * 30 + [10_000, 1])
    )
    distributor_id = rng.choice(["HOUSE", *rng.choices(IDS, k=2)])
    base_values = [
        distributor_id,
        rng.choice(["PARIS", "INDIA", "OKLAHOMA"]),
        rng.choice("MF"),
        str(age),
        str(salary),
    ]
    edge_case_pools = [
        MISTYPED_IDS + EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS,
        *[EDGE_CASE_NUMBERS + EDGE_CASE_TEXTS[:3]] * 2,
    ]
    return [
        rng.choice(pool) if rng.random() < edge_case_prob else value
        for value, pool in zip(base_values, edge_case_pools)
    ]


def _generate_distributor_rows(rng: Random) -> list[Sequence]:
    record_ids = iter([-(2**63), 2**63 - 1, *range(-100, 5000)])
    rows, file_rows = [], []
    for delivery_id in range(1, 61):
        edge_case_prob = rng.choice([0, 0, 0.03, 0.3])
        if delivery_id % 10:
            n_rows = 500 if delivery_id == 21 else rng.choice([0, 1, 4, 12, 20, 40])
            file_rows = [
                _generate_file_values(rng, 0.1 if delivery_id == 21 else edge_case_prob)
                for _ in range(n_rows)
            ]
        sent_at = START + timedelta(hours=18 * delivery_id)
        for values in rng.sample(file_rows, len(file_rows)):
            recorded_at = sent_at + timedelta(
                minutes=rng.choice([0, 0, 30, 60, 91, 120, 240])
            )
            lag = timedelta(
                hours=rng.choice([-1, 0, 1, 3, 24, 200]),
                microseconds=rng.choice([0, 1]),
            )
            rows.append(
                [
                    next(record_ids),
                    delivery_id,
                    *values,
                    rng.choice([recorded_at] * 20 + [None]),
                    recorded_at + lag,
                ]
            )
    rows.append(
        [
            next(record_ids),
            21,
            "DR-P100",
            "two\nlines",
            "a\r\nb",
            "\n5",
            "7\n",
            START,
            START,
        ]
    )
    rows += rng.choices(rows, k=60) + [rows[40]] * 700
    edge_timestamp_rows = [
        [next(record_ids), 21, "HOUSE", "PARIS", "F", "40", "50000", ts, ts]
        for ts in EDGE_CASE_TIMESTAMPS
    ]
    return rng.sample(rows, len(rows)) + edge_timestamp_rows


def _generate_deliveries(
    rng: Random, distributor_rows: Sequence[Sequence]
) -> list[Sequence]:
    resend_chain = {delivery_id: delivery_id - 1 for delivery_id in range(2, 14)}
    replaced_ids = resend_chain | {
        14: 5,
        15: 15,
        16: 999,
        17: 18,
        18: 19,
        19: 17,
        20: 19,
        22: 21,
        23: 21,
        24: 21,
        30: 29,
        50: 41,
    }
    manifests = []
    for delivery_id in [*range(1, 41), *range(44, 66)]:
        n_records = len({row[0] for row in distributor_rows if row[1] == delivery_id})
        received_at = START + timedelta(hours=36 * (delivery_id // 2))
        business_date = rng.choice([received_at.date()] * 5 + [None, date(2025, 1, 20)])
        n_declared = (
            n_records - 100
            if delivery_id == 21
            else rng.choice(
                [n_records, n_records, n_records - 2, n_records + 1, 0, None]
            )
        )
        sender = rng.choice(["hub", rng.choice(SENDERS)])
        status = rng.choice(["accepted", "rejected", "Rejected", None])
        manifests.append(
            [
                delivery_id,
                sender,
                business_date,
                received_at,
                n_declared,
                replaced_ids.get(delivery_id),
                status,
            ]
        )
    return manifests


def _generate_registry(rng: Random) -> list[Sequence]:
    validity_periods = []
    for distributor_id in IDS + rng.choices(IDS, k=30) + ["HOUSE"] * 4:
        valid_from = START.date() + timedelta(days=rng.randrange(-10, 40))
        valid_to = rng.choice(
            [None, *[valid_from + timedelta(days=days) for days in (-1, 0, 1, 4, 9)]]
        )
        validity_periods.append([distributor_id, valid_from, valid_to])
    return validity_periods + validity_periods[:5]


def _generate_landed_lines(rng: Random) -> list[Sequence]:
    base_header = [column.upper() for column in FILE_COLUMNS]
    headers = [
        base_header,
        base_header[::-1],
        [*FILE_COLUMNS, "NOTE", ""],
        base_header[1:],
        [*base_header, "age"],
        [" AGE", *base_header[:3]],
    ]
    files = [
        ["", "  "],
        [",".join(base_header)],
        [";".join(base_header), "a;b;c;d;e"],
        ["\t", ","],
        ['"AGE","STATE"', '"",""'],
    ]
    for file_index, header in enumerate(headers * 3):
        lines = [" "] * (file_index % 2) + [",".join(header)]
        for _ in range(150 if file_index == 1 else rng.randrange(1, 25)):
            values = dict(
                zip(base_header, _generate_file_values(rng, file_index % 3 / 10))
            )
            fields = [
                (values.get(column.upper()) or "").replace('"', "") for column in header
            ]
            fields = [
                f'"{field}"' if "," in field or rng.random() < 0.1 else field
                for field in fields
            ]
            lines.append(
                ",".join(rng.choice([fields] * 9 + [fields[:2], [*fields, ""], [" "]]))
            )
        files.append(lines)
    lines = [
        [file_id, 3 * i - 4, text]
        for file_id, file_lines in enumerate(files)
        for i, text in enumerate(file_lines)
    ]
    return rng.sample(lines, len(lines))


def _generate_feed_messages(rng: Random) -> list[Sequence]:
    keys = [column.upper() for column in FILE_COLUMNS]
    payloads = [
        json.dumps(dict(zip(keys, _generate_file_values(rng, 0.1)))) for _ in range(150)
    ]
    payloads += [
        "{}",
        ' {"AGE": 7, "SALARY": 0}\n',
        '{"age": "7"}',
        '{"OLD": {"AGE": "7"}, "STATE": null}',
    ]
    corrupt_payloads = [None, "", "null", "5", "[]", "[{}]", "{} {}", "{},{}", "{}x"]
    corrupt_payloads += ["{'AGE': '7'}", '{"AGE": "7",}', '{"AGE": "']
    messages = [
        [i, START + timedelta(hours=i), payload]
        for i, payload in enumerate(payloads + corrupt_payloads * 4)
    ]
    return messages + rng.choices(messages, k=20) + [messages[3]] * 100


def _generate_run_requests(rng: Random) -> list[Sequence]:
    requests = []
    for request_id in range(200):
        run_mode = rng.choice(
            ["local", "local", "CLUSTER", "Local", " local", "test", None, 5]
        )
        file_name = rng.choice(
            ["DISTRIBUTOR"] * 6
            + ["distributor", "DISTRIBUTOR_1", None, ["DISTRIBUTOR"]]
        )
        payload = json.dumps({"fileName": file_name, "runMode": run_mode})
        config = rng.choice(
            [payload] * 12
            + [
                None,
                payload[:-1],
                payload + payload,
                f"[{payload}]",
                payload.upper(),
                "{}",
            ]
        )
        requests.append(
            [request_id, rng.choice([21, *rng.choices(range(70), k=2)]), START, config]
        )
    return requests


def _generate_rate_row(rng: Random, key: Sequence) -> list:
    base_values = ["12000", "0", "0.001", "0.0011", "1.5", "-0.0001", "12"]
    edge_case_prob = rng.choice([0, 0, 0.3])
    pools = [
        (
            EDGE_CASE_NUMBERS + [None, ""] * 5
            if rng.random() < edge_case_prob
            else base_values
        )
        for _ in RATE_MEASURES
    ]
    return [*key, *map(rng.choice, pools)]


def _generate_baseline_rates(rng: Random) -> list[Sequence]:
    rows = []
    for _ in range(60):
        series_key = [
            rng.choice([1, 1, 1, *range(2, 9)]),
            rng.choice(["INDIVIDUAL", "GROUP", " GROUP", None]),
            rng.choice([None, "", " ", "INSURED"]),
            rng.choice(["WARD", "WARD ", "ward", "O'X\\", None]),
            rng.choice(["A1", "B2", "C3"]),
        ]
        years = [
            *map(str, range(2019, 2025)),
            rng.choice([" 2020", "2021.5", "2018", "2e3", None, "9999999999"]),
        ]
        rows += [
            _generate_rate_row(rng, [*series_key, year])
            for year in rng.sample(years, rng.choice([4, 6, 7]))
        ]
    return (
        rows
        + rng.choices(rows, k=15)
        + [_generate_rate_row(rng, rows[0][:6]) for _ in range(150)]
    )


def _generate_candidate_rates(
    rng: Random, baseline_rows: Sequence[Sequence]
) -> list[Sequence]:
    """Copy book 2 unchanged, renumber book 3 to 9, and randomly keep, modify, duplicate or drop the other rows."""
    rows = []
    for row in baseline_rows:
        if row[0] in (2, 3):
            rows.append([{2: 2, 3: 9}[row[0]], *row[1:]])
        else:
            modified_row = [
                *row[:-1],
                rng.choice(["12.12", "12.121", "12.122", "1.2E1", None]),
            ]
            rows += rng.choice(
                [[row]] * 4
                + [
                    [modified_row],
                    [row, modified_row],
                    [row, row],
                    [],
                    [_generate_rate_row(rng, row[:6])],
                ]
            )
    return rows


def _generate_allowed_values() -> list[Sequence]:
    allowlists = {
        "states": ["PARIS", "INDIA", "PARIS", "OSLO"],
        "genders": "MF",
        "ages": map(str, range(50)),
    }
    edge_case_values = ["it's", "a\\b", "${path}", ""]
    return [
        [name, value]
        for name, values in (allowlists | {"odd": edge_case_values}).items()
        for value in values
    ]


def _generate_check_rules(rng: Random) -> list[Sequence]:
    rate_columns = RATE_KEY_COLUMNS + RATE_MEASURES[:6]
    columns_by_table = {
        "distributor_rows": FILE_COLUMNS,
        "rate_baseline": rate_columns,
        "rate_candidate": rate_columns,
    }
    rules = []
    for rule_id in range(150):
        table_name = rng.choice([*columns_by_table] * 9 + ["orders", "RATE_BASELINE"])
        column_names = [*columns_by_table.get(table_name, rate_columns)] * 3 + [
            "AGE",
            "LOB",
            "book_id",
            "missing",
        ]
        row_filter = [
            rng.choice(column_names),
            rng.choice(["PARIS", "12", "GROUP", "", "a\\b", None]),
        ]
        rules.append(
            [
                rule_id,
                table_name,
                rng.choice(["basics", "Basics", "it's"]),
                rng.choice(["Error", "Warning", "Warning", "warning"]),
                rng.choice([*RULE_KINDS, "unique"]),
                rng.choice(column_names),
                rng.choice(["states", "ages", "odd", "nothing", None]),
                rng.choice([Decimal("-0.5"), Decimal(0), Decimal(12), None]),
                rng.choice(
                    [Decimal("14.5"), Decimal(100), Decimal("9999999999.9999"), None]
                ),
                *rng.choice([[None, None], row_filter]),
                rng.choice([None, 0, 50, 90, 101]),
            ]
        )
    return rules


def _generate_order_tables(rng: Random) -> dict[str, list[Sequence]]:
    timestamps = [
        None,
        datetime(1999, 12, 31, 23, 59),
        datetime(2000, 1, 1),
        datetime(2001, 1, 1),
    ]
    amounts = [
        None,
        NAN,
        float("inf"),
        1e12,
        -2.5,
        0.495,
        1.005,
        100.0,
        100.0,
        200.0,
        5000.49,
    ]
    foreign_keys = [None, *range(12)]
    rates = [None, NAN, -0.0, 0.0, 0.08, 0.081, -0.01]
    order_pools = [foreign_keys, ["F", "O", "P", None], amounts, timestamps]
    lineitem_pools = [
        foreign_keys,
        foreign_keys,
        [None, NAN, 0.5, 1.0, 50.0, 50.5],
        amounts,
        rates,
        rates,
    ]
    lineitem_pools += [["A", "N", "R", "r", None], ["F", "O", None], timestamps]
    order_keys = [7] * 100 + rng.choices(range(5, 110), k=200)
    return {
        **{
            table_name: [[key] for key in range(10)]
            for table_name in ("customer", "supplier", "part")
        },
        "orders": [[key, *map(rng.choice, order_pools)] for key in range(100)],
        "lineitem": [[key, *map(rng.choice, lineitem_pools)] for key in order_keys],
    }
