"""Boundary and tie-breaking tests for the queries, with hand-computed expected results."""

import math
from datetime import date

import pytest

from tests.helpers import (
    add_parquet_file,
    assert_rows_equal,
    message,
    make_trade,
    window,
)
from tickflow.queries import catalog, dataset

DAY = 86_400
MICROSECOND = 0.000001
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a named query on tables given as lists of rows."""

    def run_query(name, **tables):
        for table_name, rows in tables.items():
            table = getattr(dataset, table_name.upper())
            add_parquet_file(table.path(tmp_path), table.schema, rows)
        return catalog()[name](spark, str(tmp_path))

    return run_query


def make_message(offset, partition=0, time=0, price=10.0):
    """Build a topic message with the given offset and partition."""
    return offset, partition, *message(time, price)[2:]


def test_consumer_lag(query):
    messages = [make_message(2 * n, time=500 - n) for n in range(102)] + [
        make_message(7, 1, time=9)
    ]
    commits = [(0, "rewound", 900, 1), (0, "rewound", 2, 2), (0, "rewound", 2, 2)]
    commits += [
        (0, "tied", 3, 5),
        (0, "tied", 1, 5),
        (1, "tied", 8, 5),
        (9, "tied", 1, 5),
    ]
    assert_rows_equal(
        query("consumer_lag", trade_messages=messages, consumer_commits=commits),
        [
            ("rewound", 0, 203, 2, 101, 399, True),
            ("rewound", 1, 8, None, 1, 9, False),
            ("tied", 0, 203, 3, 100, 399, False),
            ("tied", 1, 8, 8, 0, None, False),
        ],
    )


def test_consumer_latency(query):
    messages = [
        make_message(5, time=10),
        make_message(6, time=30.5),
        make_message(10**6, time=3600 - MICROSECOND),
    ]
    messages += [make_message(10**6 + 1, time=3600), make_message(0, 1, time=0)]
    commits = [
        (0, "g", 5, 11),
        (0, "g", 6, 14),
        (0, "g", 7, 29),
        (0, "g", 7, 29),
        (0, "g", 0, 40),
    ]
    commits += [(0, "g", 10**6 + 1, 3601), (0, "jumps", 2**40, 0)]
    assert_rows_equal(
        query("consumer_latency", trade_messages=messages, consumer_commits=commits),
        [
            ("g", 0, 3, 1, (4 - 1.5 + 1.000001) / 3, 4),
            ("g", 3600, 0, 1, None, None),
            ("jumps", 0, 3, 1, -(10 + 30.5 + 3599.999999) / 3, -10),
            ("jumps", 3600, 1, 0, -3600, -3600),
        ],
    )


def test_consumer_rewinds(query):
    commits = [
        (0, "g", 9, 1),
        (0, "g", 9, 2),
        (0, "g", 3, 2),
        (0, "g", 8, DAY),
        (1, "g", 1, DAY),
    ]
    assert_rows_equal(
        query("consumer_rewinds", consumer_commits=commits), [("g", 0, DAY, 9, 8)]
    )


def test_layer_backlog(query):
    messages = [
        make_message(0, price=0),
        make_message(1),
        *(make_message(n, time=300 - MICROSECOND) for n in range(2, 27)),
    ]
    messages += [make_message(n, 1, time=300) for n in range(26)]
    commits = [
        (0, "silver", 99, 1),
        (0, "silver", 2, 2),
        (0, "silver", 1, 2),
        (1, "Silver", 99, 2),
    ]
    assert_rows_equal(
        query("layer_backlog", trade_messages=messages, consumer_commits=commits),
        [(0, 27, 1, 1, 25, False), (300, 26, 0, 0, 26, True)],
    )


def test_topic_offset_gaps(query):
    messages = [
        make_message(3),
        make_message(4, time=9),
        make_message(6, time=2),
        make_message(2**33, time=5),
    ]
    assert_rows_equal(
        query("topic_offset_gaps", trade_messages=[*messages, make_message(9, 1)]),
        [(0, 5, 5, 1, 9, 2), (0, 7, 2**33 - 1, 2**33 - 7, 2, 5)],
    )


def test_ingest_metrics(query):
    trades = [
        make_trade(2, ingested=0),
        make_trade(50, ingested=60 - MICROSECOND),
        make_trade(None, ingested=1),
    ]
    assert_rows_equal(
        query("ingest_metrics", silver_trades=[*trades, make_trade(None, ingested=60)]),
        [(0, 3, 0.05, (9.999999 - 2) / 2, 9.999999), (60, 1, 1 / 60, None, None)],
    )


def test_feed_outages(query):
    times = [0, 60, 120.000001, 120.000001, 130, 130.000001, DAY]
    assert_rows_equal(
        query("feed_outages", bronze_trades=[(None, time) for time in times]),
        [(60, 120.000001, 60.000001, 3), (130.000001, DAY, DAY - 130.000001, 1)],
    )


def test_layer_reconciliation(query):
    messages = [
        message(30 - MICROSECOND),
        message(30),
        message(0, timestamp=None),
        message(999, 0, 0),
    ]
    assert_rows_equal(
        query(
            "layer_reconciliation",
            trade_messages=[*messages, message(60, ingested=DAY)],
        ),
        [(FIRST, 4, 1, 3, 1, 1, 1), (SECOND, 1, 0, 1, 0, 0, 1)],
    )


def test_heavy_symbols(query):
    trades = [
        make_trade(0, symbol) for symbol in ["A"] * 97 + ["B"] * 2 + ["C"] + [None] * 5
    ]
    assert_rows_equal(
        query("approx_heavy_symbols", silver_trades=trades),
        [(FIRST, "A", 97, 100), (FIRST, "B", 2, 100)],
    )


def test_watermark_delay_tuning(query):
    first_batch = [
        make_trade(60, ingested=0),
        make_trade(0, ingested=60 - MICROSECOND),
        make_trade(None, ingested=0),
    ]
    second_batch = [
        make_trade(time, symbol, ingested=60)
        for time, symbol in [(0, "A"), (1, "A"), (30, None)]
    ]
    assert_rows_equal(
        query("watermark_delay_tuning", silver_trades=first_batch + second_batch),
        [(0, 3, 0.6, 2), (10, 2, 0.4, 1), (30, 2, 0.4, 1)]
        + [(delay, 0, 0, 0) for delay in (60, 300, 3600, DAY)],
    )


def test_silver_dedup(query):
    # The first row of each pair is kept. Its trade id names the tie-breaking column.
    pairs = [
        ("ingest", {"time": 9, "ingested": 0}, {"time": 0, "ingested": 1}),
        ("time", {"time": None, "price": 99}, {"time": 0}),
        (
            "price",
            {"time": 0, "price": math.inf, "volume": 9},
            {"time": 0, "price": math.nan},
        ),
        (
            "volume",
            {"time": 0, "volume": None, "symbol": "Z"},
            {"time": 0, "volume": -1},
        ),
        ("", {"time": 0, "symbol": "\uffff"}, {"time": 0, "symbol": "😀"}),
    ]
    retained = [make_trade(trade_id=trade_id, **first) for trade_id, first, _ in pairs]
    duplicates = [
        make_trade(trade_id=trade_id, **second) for trade_id, _, second in pairs
    ]
    null_id_trades = [make_trade(0, trade_id=None)] * 2
    assert_rows_equal(
        query("silver_dedup", silver_trades=duplicates + retained + null_id_trades),
        [(*row, 2) for row in retained] + [(*row, 1) for row in null_id_trades],
    )


def test_ohlc_bars(query):
    opening = [
        make_trade(0, "A", 1, 0, ingested=1),
        make_trade(0, "A", 6, 1),
        make_trade(0, "A", 5, None),
    ]
    closing = [make_trade(60 - MICROSECOND, "A", price, 1) for price in (3, 2)]
    others = [
        make_trade(60, "A", 7, -1),
        make_trade(1, None),
        make_trade(None),
        make_trade(1, "A", math.inf),
    ]
    assert_rows_equal(
        query("ohlc_bars", silver_trades=opening + closing + others),
        [(0, "A", 5, 6, 1, 3, 5, 3, 11 / 3), (60, "A", 7, 7, 7, 7, 1, 0, None)],
    )


def test_top_symbols_hourly(query):
    trades = [make_trade(0, symbol, math.nan, 1) for symbol in "aFEDC"] + [
        make_trade(3600 - MICROSECOND, "Z", 1, 5)
    ]
    ranked = [(0, rank, symbol, 1, 0.1) for rank, symbol in enumerate("CDEF", start=2)]
    assert_rows_equal(
        query(
            "top_symbols_hourly",
            silver_trades=[*trades, make_trade(3600), make_trade(0, volume=0)],
        ),
        [(0, 1, "Z", 5, 0.5), *ranked, (3600, 1, "A", 1, 1)],
    )


def test_trade_vs_last_window(query):
    trades = [
        make_trade(0, price=1),
        make_trade(29.999999, price=3),
        make_trade(30, price=8),
        make_trade(9 * DAY),
    ]
    assert_rows_equal(
        query("trade_vs_last_window", silver_trades=trades).drop("trade_id", "symbol"),
        [
            (1, 0, None, None, None),
            (3, 29.999999, None, None, None),
            (8, 30, 30, 2, 4),
            (10, 9 * DAY, 60, 8, 1.25),
        ],
    )


def test_guarded_gold(query):
    # With 17 prices of 10, 7 and 13 are exactly 3 standard deviations from the mean; with 18, more.
    at_threshold = [make_trade(0, "edge", price) for price in [7, 13] + [10] * 17]
    over_threshold = [
        make_trade(0, None, 7),
        make_trade(30, None, 13),
        make_trade(0, None),
    ] + [make_trade(None, None)] * 17
    assert_rows_equal(
        query(
            "guarded_gold",
            silver_trades=[
                *at_threshold,
                *over_threshold,
                make_trade(0, "edge", math.nan),
            ],
        ),
        [(*window(0, "edge", 10, 19), 19, 1), (*window(0, None), 1, 1)],
    )


def test_gold_gap_fill(query):
    stored = [
        window(DAY - 60, price=1),
        window(DAY + 240, price=2),
        window(DAY + 570, volume=None),
    ]
    filled = [(start, "A", 1, 0, True) for start in range(DAY - 30, DAY + 240, 30)]
    assert_rows_equal(
        query(
            "gold_gap_fill", gold_history=[*stored, window(DAY + 300, price=math.nan)]
        ),
        [(row[0], *row[2:], False) for row in stored] + filled,
    )


def test_gold_rolling_stats(query):
    windows = [
        window(DAY - 270, price=1),
        window(DAY, price=3),
        window(DAY + 30, price=3),
    ]
    assert_rows_equal(
        query("gold_rolling_stats", gold_history=windows),
        [
            (DAY - 270, "A", 1, 1, None, 1, 1),
            (DAY, "A", 2, 2, math.sqrt(2), 1, 3),
            (DAY + 30, "A", 2, 3, 0, 3, 3),
        ],
    )


def test_volume_spikes(query):
    def make_series(symbol, first_start, baseline_volume, last_volume):
        starts = [first_start, *range(DAY - 120, DAY, 30)]
        baseline = [window(start, symbol, 1, baseline_volume) for start in starts]
        return [*baseline, window(DAY, symbol, 1, last_volume)]

    large_volume = 3 * 10**18
    windows = [
        *make_series("spike", DAY - 600, 10, 31),
        *make_series("just three times", DAY - 600, 10, 30),
        *make_series("four in reach", DAY - 630, 10, 99),
        *make_series("huge spike", DAY - 600, large_volume, 3 * large_volume + 1),
        *make_series("huge", DAY - 600, large_volume, 3 * large_volume),
    ]
    assert_rows_equal(
        query("volume_spikes", gold_history=windows),
        [
            (DAY, "spike", 31, 5, 10),
            (DAY, "huge spike", 3 * large_volume + 1, 5, large_volume),
        ],
    )


def test_daily_risk_report(query):
    prices = {0: 4, 30: 8, 60: math.inf, 9000: 2, DAY - 30: 4, DAY: 1}
    assert_rows_equal(
        query(
            "daily_risk_report",
            gold_history=[window(t, price=p) for t, p in prices.items()],
        ),
        [(FIRST, "A", 4, math.sqrt(6) * math.log(2), 0.75), (SECOND, "A", 1, None, 0)],
    )


def test_daily_top_movers(query):
    last_prices = {**dict.fromkeys("aEDCB", 20), "Z": 30, "flat": 10, "down": 5}
    windows = [window(0, symbol) for symbol in last_prices]
    windows += [
        window(DAY - 30, symbol, price) for symbol, price in last_prices.items()
    ]
    tied = [
        (FIRST, "up", rank, symbol, 10, 20, 2)
        for rank, symbol in enumerate("BCDE", start=2)
    ]
    assert_rows_equal(
        query("daily_top_movers", gold_history=windows),
        [
            (FIRST, "up", 1, "Z", 10, 30, 3),
            *tied,
            (FIRST, "down", 1, "down", 10, 5, 0.5),
        ],
    )
