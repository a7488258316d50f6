"""A small synthetic dataset with many ties, boundary values, nulls and outliers."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from tests.helpers import add_parquet_file
from tickflow.queries import dataset

SAMPLE_SYMBOLS = ["AAA"] * 5 + [
    "BBB",
    "BBB",
    " aaa ",
    "é",
    "e\u0301",
    "😀",
    "\uffff",
    "",
    None,
]
LISTINGS = [("AAA", "equity"), ("é", None), ("😀", "crypto"), ("Z", "equity")]
PRICES = [100.25, 100.5, 101.0, 99.75, 103.5] * 6 + [
    0.01,
    9e6,
    math.nan,
    math.inf,
    0.0,
    -4.0,
]
VOLUMES = [1, 2, 50, 100] * 12 + [None, 0, -3, 2**31 - 1, 2**31 - 1]
TRADE_IDS = [f"{n:08x}-aaaa-4bbb-8ccc-0123456789AB" for n in range(150)] + [
    "",
    None,
] * 10

# Day boundaries and the timestamps at which the replays pause.
BASE_TIMESTAMPS = [
    datetime(2025, 3, 4, tzinfo=UTC),
    datetime(2025, 3, 4, 16, tzinfo=UTC),
    datetime(2025, 3, 5, 16, tzinfo=UTC),
    datetime(2025, 3, 6, tzinfo=UTC),
    datetime(2025, 3, 6, 8, tzinfo=UTC),
]
TIME_OFFSETS = [
    -90,
    -60,
    -30.000001,
    -30,
    -0.000001,
    0,
    0.000001,
    14,
    15,
    29.999999,
    30,
    90,
    150.000001,
]
INGESTION_DELAYS = [0, 0, 0, 1, 1, 15, 45, 61, 4_000, 90_000, -20]
INVALID_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "keepalive",
    "17",
    "{}",
    "[]",
    '{"price": 2',
    '{"price": true}',
]


def write_dataset(data_dir):
    rng = random.Random(7)
    tables = {
        dataset.SILVER_TRADES: _generate_trades(rng, 500),
        dataset.OUTBOUND_TRADES: [row[:5] for row in _generate_trades(rng, 200)]
        + [(None,) * 5],
        dataset.BRONZE_TRADES: _generate_payloads(rng, 300),
        dataset.TRADE_MESSAGES: _generate_messages(rng),
        dataset.CONSUMER_COMMITS: _generate_commits(rng),
        dataset.GOLD_HISTORY: _generate_windows(rng),
        dataset.TRADE_REVIEWS: [
            (trade_id, rng.choice([0, 0, 1, None])) for trade_id in TRADE_IDS[:151]
        ],
        dataset.LISTED_SYMBOLS: LISTINGS,
        dataset.CLOCK_FAULT_TRADES: _generate_trades(rng, 300),
    }
    for table, rows in tables.items():
        for file_rows in (rows[::2], rows[1::2]):
            add_parquet_file(table.path(data_dir), table.schema, file_rows)


def _generate_trades(rng, count):
    rows = []
    for _ in range(count):
        event_time = rng.choice(BASE_TIMESTAMPS) + timedelta(
            seconds=rng.choice(TIME_OFFSETS)
        )
        ingested_at = event_time.replace(microsecond=0) + timedelta(
            seconds=rng.choice(INGESTION_DELAYS)
        )
        values = [
            rng.choice(choices)
            for choices in (TRADE_IDS, SAMPLE_SYMBOLS, PRICES, VOLUMES)
        ]
        rows.append((*values, None if rng.random() < 0.03 else event_time, ingested_at))
    return rows + rng.choices(rows, k=count // 5)


def _generate_payloads(rng, count):
    rows = []
    for trade_id, symbol, price, volume, event_time, ingested_at in _generate_trades(
        rng, count
    ):
        fields = {
            "trade_id": trade_id,
            "symbol": symbol,
            "price": price,
            "volume": volume,
        }
        fields["timestamp"] = event_time and event_time.isoformat().removesuffix(
            rng.choice(["+00:00", ""])
        )
        fields |= rng.choice(
            [{}] * 6
            + [
                {"venue": 17},
                {"price": str(price)},
                {"route": {"price": 1, "venue": "X"}},
            ]
        )
        payload = json.dumps(rng.choice([fields] * 12 + [[fields, 3, fields, None]]))
        rows.append(
            (
                rng.choice(INVALID_PAYLOADS) if rng.random() < 0.1 else payload,
                ingested_at,
            )
        )
    return rows + rows[:20]


def _generate_messages(rng):
    offsets = {0: 0, 1: 2**16 - 40, 2: 2**33}
    rows = [(5, 3, "trades", None, b"\xff junk", BASE_TIMESTAMPS[0])]
    for payload, ingested_at in _generate_payloads(rng, 400):
        partition = rng.choice([0, 1, 1, 2])
        offsets[partition] += rng.choice([1] * 20 + [2, 9, 200_000])
        value = None if payload is None else payload.encode()
        rows.append((offsets[partition], partition, "trades", None, value, ingested_at))
    return rows


def _generate_commits(rng):
    offsets = [0, 30, 2**16, 400_000, 2**33 + 20, 2**40]
    commit_keys = [
        (0, "silver"),
        (1, "silver"),
        (1, "Silver"),
        (2, "bronze"),
        (9, "archive"),
    ]
    return [
        (*key, rng.choice(offsets), rng.choice(BASE_TIMESTAMPS[:2]))
        for key in commit_keys * 3
    ]


def _generate_windows(rng):
    rows = []
    for midnight in (datetime(2025, 3, 2, tzinfo=UTC), BASE_TIMESTAMPS[0]):
        market_factor = 0.0
        for step in [*range(-40, 12), 21, 32, *range(60, 75)]:
            start = midnight + timedelta(seconds=30 * step)
            market_factor += rng.gauss(0, 1)
            for symbol_index, symbol in enumerate(dict.fromkeys(SAMPLE_SYMBOLS)):
                price = (
                    64.0
                    if symbol == ""
                    else 100 + market_factor + rng.gauss(0, 0.02 + symbol_index / 5)
                )
                price = rng.choice([price] * 60 + [math.nan, math.inf, -1.0])
                volume = rng.choice([10, 12, 30] * 5 + [None, 0, -5, 200, 2**40])
                if rng.random() < 0.9:
                    rows.append(
                        (start, start + timedelta(seconds=30), symbol, price, volume)
                    )
    return rows
