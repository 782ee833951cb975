"""A small e-commerce dataset covering edge cases. All names and text are synthetic.

User 7 is a hot key with a third of the rows. Timestamps include ties, exact tick and week
boundaries, and late arrivals. There are duplicate and null IDs, orphaned keys, and batches with
overlapping ``seq`` ranges.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import md5, utc

HOT_USER = 7
START = utc("2025-03-02 23:50:00")

NAMES = ["Ann", "Ann", "Bo", "Cy", "ann ", "", " ", None]
NAMES += ['Q"uo\\te', "Two\nlines\t", "Zoë", "x" * 3000]
CITIES = [
    "Avon",
    "Avon",
    "Avon",
    "avon",
    " Avon",
    "A  von",
    "Zug",
    "Zug",
    "Köln",
    "Köln",
]
CITIES += ["", "  ", None, "Ёлки", "𝔸", "Ａ"]
PRICES = ["10.00", "10.00", "20.50", "0.00", "-0.50", "300.00", "500.00", "1999.99"]
PRICES += ["99999.99", None]
STATUSES = ["completed", "completed", " Completed ", "CANCELLED", "refunded", "", None]

# Two order IDs whose hash keys share the same first eight hex digits.
COLLIDING_ORDERS = (25302, 82945)

# Synthetic, intentionally malformed lines.
EDGE_CASE_LINES = [
    "",
    " \t ",
    "upload interrupted",
    '{"user_id": 1, "user_name": "An',
    '{"user_id": 1, "price": "1.00"',
    '{"user_id": 1} trailing',
    '{"user_id": 1}{"user_id": 2}',
    '{"user_id": 1},{"user_id": 2}',
    '{"user_id": 1}] x',
    '[{"user_id": 1}]',
    "{'user_id': 1}",
    "null",
    "12",
    '"text"',
    "{}",
    ' {"user_city": "Zug", "price": "1.005"} ',
    '{"user_city":\n"Zug", "price": 2.675}',
    '{"user_id": "12", "user_city": 12, "price": "1e2"}',
    '{"user_id": 1.5, "user_city": true, "price": 1e2}',
    '{"user_id": 99999999999999999999, "user_city": {"a":[1,2]}, "price": 12345678901.5}',
    '{"user_id": -3, "user_name": ["x"], "price": "12,50", "channel": {"partner": 4}}',
    '{"User_City": "Avon", "PRICE": 5, "price": " 5", "channel": null}',
    '{"user_city": "K\\u00f6ln", "price": "-0.005", "product_name": null}',
    '{"user_city": "Köln", "price": true}',
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    loaded_messages = [
        _make_message(rng, seq, START, order_ids=range(1, 400))
        for seq in range(0, 450, 3)
    ]
    for message, order_id in zip(loaded_messages, COLLIDING_ORDERS):
        message["order_id"] = order_id
    staging_start = START + timedelta(days=14)
    staged_messages = loaded_messages[-5:] + [
        _make_message(
            rng,
            seq,
            staging_start + timedelta(minutes=batch * 4),
            order_ids=range(300, 600),
        )
        | {"batch_id": batch * 10}
        for seq in range(1000, 1400, 2)
        for batch in [min(3, 1 + (seq - 1000 + rng.randrange(40)) // 140)]
    ]
    vault = _make_vault_tables(rng, loaded_messages)
    return {
        "staging_orders": staged_messages,
        **vault,
        "mart_orders": _make_mart_rows(rng, loaded_messages),
        "archive_lines": _make_archive_rows(rng, loaded_messages),
        "history_requests": [
            {
                "request_id": i,
                "user_id": rng.choice([*range(1, 14), 99]),
                "requested_at": requested_at,
            }
            for i in range(40)
            for requested_at in [rng.choice(loaded_messages)["load_date"]]
        ],
    }


def _make_message(
    rng: random.Random, seq: int, base_time: datetime, order_ids: range
) -> dict:
    price = rng.choice(PRICES)
    user_ids = [*range(1, 10 + seq // 200), None]
    offset = timedelta(
        minutes=rng.randrange(14), microseconds=rng.choice([0, 0, 1, -1, 123_456])
    )
    return {
        "seq": seq,
        "order_id": rng.choice(
            [None, order_ids[-1]] if rng.random() < 0.15 else order_ids
        ),
        "user_id": HOT_USER if rng.random() < 1 / 3 else rng.choice(user_ids),
        "user_name": rng.choice(NAMES),
        "user_city": rng.choice(CITIES),
        "product_id": rng.choice([*range(1, 9 + seq // 400), None]),
        "product_name": rng.choice(["Prod_1", "Prod_2", "", None]),
        "product_category": rng.choice(["Electronics", "Toys", None]),
        "price": price and Decimal(price),
        "status": rng.choice(STATUSES),
        "load_date": base_time
        + offset
        - timedelta(days=rng.choice([0, 0, 0, 0, 1, 7, 21])),
        "batch_id": 10,
    }


def _get_first_per_key(messages: list[dict], business_key: str) -> list[dict]:
    return list({m[business_key]: m for m in reversed(messages)}.values())


def _make_vault_tables(
    rng: random.Random, messages: list[dict]
) -> dict[str, list[dict]]:
    keyed_rows = [
        m
        | {
            f"{entity}_hash_key": md5(m[f"{entity}_id"])
            for entity in ("user", "product", "order")
        }
        | {"record_source": "WEB", "quantity": 1, "final_price": m["price"]}
        | {"name": m["user_name"], "city": m["user_city"]}
        for m in messages
    ]
    # Give user 3 a second, invalid hash key with its own orders and satellite versions.
    for row in [row for row in keyed_rows if row["user_id"] == 3][::2]:
        row["user_hash_key"] = "wrong key"
    orders = _get_first_per_key(keyed_rows, "order_id")
    return {
        "hub_users": [
            row
            for row in _get_first_per_key(keyed_rows, "user_hash_key")
            if row["user_id"] != 4
        ],
        "hub_products": [
            row
            for row in _get_first_per_key(keyed_rows, "product_id")
            if row["product_id"] != 5
        ],
        "link_orders": [
            row for row in orders if row["seq"] < 10 or rng.random() < 0.95
        ],
        "sat_order_details": [row for row in orders if rng.random() < 0.95],
        "sat_users": [
            row for row in keyed_rows if row["user_id"] != 6 and rng.random() < 0.9
        ],
    }


def _make_mart_rows(rng: random.Random, messages: list[dict]) -> list[dict]:
    rows = [
        m
        | {"order_ref": md5(m["order_id"])[:8], "created_at": m["load_date"]}
        | {"product_name": m["product_id"] and f"Product_{m['product_id']}"}
        for m in _get_first_per_key(messages, "order_id")
        if m["load_date"] <= START + timedelta(minutes=10) and rng.random() < 0.9
    ]
    return rows + rows[:6] + rows[:1] * 40


def _make_archive_rows(rng: random.Random, messages: list[dict]) -> list[dict]:
    fields = ("user_id", "user_name", "user_city", "price", "product_name")
    lines = [
        json.dumps(
            {name: m[name] for name in fields},
            default=str,
            ensure_ascii=rng.random() < 0.5,
        )
        for m in messages
    ]
    return [
        {"file_name": f"backup_{rng.randrange(5):06d}.json", "line": line}
        for line in lines + lines[:30] + EDGE_CASE_LINES * 2
    ]
