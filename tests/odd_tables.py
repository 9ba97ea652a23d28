"""Generate small raw tables from pools of edge-case values. All data, including malformed text, is synthetic."""

import json
import math
import random
from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'comma, "quote" and \\ backslash\\',
    "two\nlines",
    "windows\r\nlines",
    "lone\rreturn",
    "\nedges\n",
    '"',
    "#hash",
    "null",
    "São João 🚗",
]
CUSTOMER_IDS = [None, -1, 0, 2**63 - 1, *range(1, 40)]
POLICY_IDS = [None, "", " ", "\t", "p1", " P1", *(f"P{i}" for i in range(50))]
CLAIM_IDS = [None, None, "", " ", "\t", "007", "c1", *(f"C{i}" for i in range(150))]
AMOUNTS = [
    None,
    *map(
        Decimal, "0 -0.01 0.01 0.05 8 -395 395 200 10000 10000.01 9999999999.99".split()
    ),
]
DAYS = [
    None,
    date(2018, 11, 4),
    date(2024, 2, 29),
    date(2024, 5, 1),
    date(2025, 3, 9),
    date(2025, 7, 1),
]
LOAD_TIMES = [
    None,
    datetime(2018, 11, 4, 0, 30),
    datetime(2024, 6, 1, 1, 2, 3, 456789),
    datetime(2025, 6, 29, 6),
    datetime(2025, 6, 30, 6),
]
CLAIM_STATUSES = [
    None,
    "",
    "paid",
    "PAID",
    " denied ",
    "denied",
    "Approved",
    "submitted",
    "FERMÉ",
]
POLICY_STATUSES = [
    None,
    "active",
    "active",
    "ACTIVE",
    " active",
    "cancelled",
    "expired",
]
AMOUNT_CELLS = [
    None,
    "",
    " ",
    "tbd",
    "1,250.00",
    "$5",
    "12d",
    "0x1p3",
    "-1",
    "-Infinity",
]
GOOD_AMOUNT_CELLS = [
    "0",
    "-0.0",
    " 395.004 ",
    "\t200\n",
    "8.005",
    "1.25e4",
    "+10000",
    "NaN",
    "Infinity",
    ".5",
]
DATE_CELLS = [
    "2025-3-7",
    "2025-02-30",
    "14/01/2025",
    "2025-07-02",
    " 2025-01-05",
    "2025-01-05\n",
    "+12025-01-05",
    " ",
]
PAYMENT_DATES = [
    None,
    "",
    "2025",
    "2025-3",
    "2025-3-1",
    " 2025-03-01 ",
    "2025-03-01T23:59:59",
    "2025-02-30",
    "soon",
]
PAYMENT_AMOUNTS = [
    -0.015,
    -3.0,
    0.0,
    0.005,
    0.01,
    0.02,
    1.005,
    2.675,
    56.5,
    123456789012.34,
]
FILE_NAMES = ["day 1+2%20.json", "_day=3/a.json", "día:4.json", "day5.json"]
BROKEN_JSON = [
    "",
    " \t",
    "EOF",
    '{"amount": 1',
    '{"amount": 1} x',
    "{}{}",
    "[{}]",
    "null",
    "7",
    "{'a': 1}",
    "{},{}",
]

POLICY_POOLS = {
    "policy_id": POLICY_IDS,
    "customer_id": CUSTOMER_IDS,
    "policy_type": [None, "auto", "HOME", " life", "SANTÉ"],
    "premium_amount": AMOUNTS,
    "coverage_amount": AMOUNTS,
    "start_date": DAYS,
    "end_date": DAYS,
    "status": POLICY_STATUSES,
    "created_at": DAYS,
    "loaded_at": LOAD_TIMES[:-1],
}
BANK_POOLS = {
    "transaction_id": [
        None,
        None,
        "",
        "none",
        "t1",
        "T1 ",
        *(f"T{i}" for i in range(150)),
    ],
    "customer_id": [None, "a", "A", "Ａ", "😀", *(f"A{i}" for i in range(25))],
    "amount": [None, *PAYMENT_AMOUNTS],
    "currency": [None, "BRL", "brl", "EUR", "USD", "USD"],
    "payment_method": [None, "card", "CARD", "instant"],
    "transaction_date": PAYMENT_DATES,
    "status": [None, "failed", "FAILED", *["completed"] * 5],
    "source_bank": [None, "north", "south"],
    "source_file": [f"file{i}" for i in range(60)],
}


def _random_json_object(pick: Callable, pools: dict[str, list]) -> dict:
    return {
        name: pick(values)
        for name, values in pools.items()
        if pick([True, True, True, False])
    }


def _random_api_body(pick: Callable) -> str | None:
    pools = {
        "claim_id": CLAIM_IDS[:9],
        "policy_id": POLICY_IDS[:9],
        "claim_date": [None, "2024-02-29", *DATE_CELLS],
        "claim_amount": [None, 7, -0.5, 1e3, 9999999999.99, 12345678.9],
        "description": TEXTS,
        "filed_by": CUSTOMER_IDS[:5],
    }
    claims = [
        pick([None, 5, [], *[_random_json_object(pick, pools)] * 9])
        for _ in range(pick(range(5)))
    ]
    body = json.dumps(
        {**_random_json_object(pick, {"count": [None, 0, 3]}), "claims": claims}
    )
    return pick(
        [
            None,
            body[:-1],
            f"{body} x",
            '{"claims": null}',
            '{"claims": {}}',
            pick(BROKEN_JSON),
            *[body] * 8,
        ]
    )


def _random_message(pick: Callable) -> str:
    pools = {
        "transaction_id": [None, "G1", "0042"],
        "customer_id": TEXTS,
        "amount": [None, 7, 0.1, 1e21],
        "currency": ["USD"],
        "status": ["true", "false"],
        "channel": [None],
        "fee_cents": [None, 0, 2**63 - 1],
        "memo": TEXTS,
        "source_file": ["not the file"],
        "odd name.x": [{"nested": [1]}, True],
    }
    return pick(
        [
            pick(BROKEN_JSON),
            *[
                json.dumps(
                    _random_json_object(pick, pools), ensure_ascii=pick([True, False])
                )
            ]
            * 3,
        ]
    )


def _random_metrics(pick: Callable) -> list | None:
    entries = [
        {
            "metric_name": pick([None, "rows", "Rows"]),
            "metric_value": pick([None, 1, 2, 3]),
        }
        for _ in range(3)
    ]
    return pick([None, [], [None], entries, entries])


def _random_quality_results(pick: Callable) -> list | None:
    pools = {
        "check_name": ["a", "b"],
        "passed": [True, True, False],
        "rows_checked": [0, 9],
        "rows_failed": [0, 2],
    }
    return pick(
        [
            None,
            [],
            [None],
            *(
                [_random_json_object(pick, pools) for _ in range(size)]
                for size in (1, 1, 2)
            ),
        ]
    )


# Table name -> (row count, {column name: value pool or value factory}).
TABLES = {
    "raw_customers": (
        60,
        {
            **dict.fromkeys(("first_name", "last_name", "email"), [*TEXTS, "\ttab"]),
            **dict.fromkeys(("date_of_birth", "created_at"), DAYS),
            "customer_id": CUSTOMER_IDS,
            "state_code": [None, "TX", "tx"],
            "loaded_at": LOAD_TIMES,
        },
    ),
    "raw_policies": (110, POLICY_POOLS),
    "raw_claims": (
        240,
        {
            "claim_id": CLAIM_IDS,
            "policy_id": [*POLICY_IDS, *["P7"] * 25],
            "claim_date": [*DAYS * 3, date(2025, 7, 2)],
            "claim_amount": AMOUNTS,
            "claim_type": [None, "", "Glass", " glass ", "DÉGÂT"],
            "claim_status": CLAIM_STATUSES,
            "description": TEXTS,
            "filed_by": [*CUSTOMER_IDS, *range(100, 300)],
            "created_at": DAYS,
            "loaded_at": [*LOAD_TIMES * 20, datetime(2025, 7, 1, 7, 0, 0, 1)],
            "arrived_on": [
                date(2024, 12, 31),
                *[date(2025, 5, 31)] * 4,
                *[date(2025, 6, 1)] * 60,
            ],
        },
    ),
    "policy_extracts": (
        240,
        {
            **POLICY_POOLS,
            "premium_amount": [None, *[Decimal(10)] * 5],
            "extracted_at": [
                datetime(2018, 11, 4),
                datetime(2024, 5, 1),
                datetime(2025, 3, 9, 0, 0, 0, 1),
            ],
        },
    ),
    "claim_feed": (
        400,
        {
            **dict.fromkeys(
                ("claim_type", "description", "filed_by", "created_at", "loaded_at"),
                TEXTS,
            ),
            "claim_id": CLAIM_IDS,
            "policy_id": POLICY_IDS,
            "claim_date": [*DATE_CELLS, *[None, "", "2024-02-29", "2025-07-01"] * 9],
            "claim_amount": [*AMOUNT_CELLS, *GOOD_AMOUNT_CELLS * 3],
            "claim_status": CLAIM_STATUSES,
            "delivered_on": [date(2025, 6, day) for day in range(21, 27)],
        },
    ),
    "claim_api_responses": (
        120,
        {
            **dict.fromkeys(("start_date", "end_date"), DAYS[1:]),
            "page_token": [f"page{i}" for i in range(50)],
            "http_status": [200, 200, 200, 500],
            "fetched_at": LOAD_TIMES[1:],
            "body": _random_api_body,
        },
    ),
    "bank_transactions": (240, BANK_POOLS),
    "transaction_updates": (
        80,
        {**BANK_POOLS, "transaction_id": [*BANK_POOLS["transaction_id"], *[None] * 9]},
    ),
    "gateway_transactions": (
        120,
        {
            **{
                name: [value for value in pool if value is not None]
                for name, pool in BANK_POOLS.items()
            },
            "amount": [*PAYMENT_AMOUNTS * 3, math.nan],
            "transaction_type": ["credit", "debit", "Debit", "transfer"],
        },
    ),
    "gateway_messages": (
        200,
        {"source_file": FILE_NAMES, "json_line": _random_message},
    ),
    "record_batches": (
        400,
        {
            "id": [None, -(2**63), *range(70)],
            "value": [None, 0, 1, 1, -(2**63), 2**63 - 1],
            "updated_at": [
                *TEXTS,
                "2025-01-01T00:00:00",
                "2025-01-01 00:00:01",
                "2025-01-01T00:00:00.5",
                "Ａ",
            ],
            "batch_date": [
                *[date(2025, 6, day) for day in (1, 2, 5)] * 20,
                date(2025, 6, 4),
            ],
        },
    ),
    "tracker_calls": (
        300,
        {
            "job_name": ["load", "Load"],
            "run_id": [f"run{i}" for i in range(30)],
            "call_type": [
                "init",
                "start",
                "start",
                "START",
                "metrics",
                "quality",
                "complete",
                "fail",
            ],
            "called_at": LOAD_TIMES[1:],
            "metrics": _random_metrics,
            "quality_results": _random_quality_results,
            "error_message": TEXTS,
        },
    ),
    "events": (
        60,
        {
            **dict.fromkeys(("event_type", "value", "props"), [None]),
            "ts": [
                *LOAD_TIMES * 4,
                *(datetime(2025, 1, day, 23, 59, 59) for day in range(1, 20)),
            ],
            "user_id": [None, None, 1, 2, 3],
        },
    ),
    "account_payments": (300, BANK_POOLS),
    "payment_disputes": (
        120,
        {
            "transaction_id": ["unknown", *BANK_POOLS["transaction_id"]],
            "reason": [None, "", "unauthorized", " Unauthorized ", "wrong_amount"],
            "opened_on": [None, date(2025, 3, 1)],
        },
    ),
}
_ROW_NUMBER_COLUMNS = ("arrival_no", "request_id", "call_id", "event_id", "dispute_id")
_TABLES_WITHOUT_REPLAYS = ("claim_api_responses", "gateway_messages")


def write_edge_case_tables(
    output_dir: Path, reference_dir: str, seed: int = 1, scale: float = 1
) -> str:
    """Write each raw table using its schema in ``reference_dir``. A scale of 0 produces empty tables."""
    rng = random.Random(seed)

    def sample_value(pool: list | Callable):
        return pool(rng.choice) if callable(pool) else rng.choice(pool)

    for table, (row_count, pools) in TABLES.items():
        schema = pq.ParquetDataset(f"{reference_dir}/{table}.parquet").schema
        rows = [
            {
                name: (
                    row_number
                    if name in _ROW_NUMBER_COLUMNS
                    else sample_value(pools[name])
                )
                for name in schema.names
            }
            for row_number in range(round(row_count * scale))
        ]
        if table not in _TABLES_WITHOUT_REPLAYS:
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)
