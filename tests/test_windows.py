"""Tests for batch window aggregations and the reports built on them."""

from datetime import date

from tests.helpers import (
    assert_rows_equal,
    at,
    get_physical_plan,
    silver,
    make_trade,
    window,
)
from tickflow.operators import reports, windows
from tickflow.queries.dataset import SILVER_TRADES

TRADES = [
    make_trade(0, "A", 10, 1),
    make_trade(29.999999, "A", 20, 9),
    make_trade(30, "A", 40, 2),
    make_trade(30, "A", 40, 2),
    make_trade(59, "A", 70, None),
    make_trade(10, "B", 100, None),
    make_trade(10, None, 5, -3),
    make_trade(None, "A", 999, 9),
    make_trade(86_399, "B", 200, 4),
    make_trade(86_400, "B", 300, 6),
]


def test_gold_aggregates_by_window_and_symbol(spark):
    assert_rows_equal(
        windows.to_gold(silver(spark, TRADES)),
        [
            window(0, "A", 15, 10),
            window(0, "B", 100, None),
            window(0, None, 5, -3),
            window(30, "A", 50, 4),
            window(86_370, "B", 200, 4),
            window(86_400, "B", 300, 6),
        ],
    )


def test_daily_report(spark):
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    assert_rows_equal(
        reports.daily_report(windows.to_gold(silver(spark, TRADES))),
        [
            (first_day, "A", 2, 14, 32.5, 15, 50),
            (first_day, "B", 2, 4, 150, 100, 200),
            (first_day, None, 1, -3, 5, 5, 5),
            (second_day, "B", 1, 6, 300, 300, 300),
        ],
    )


def test_freshness(spark):
    assert_rows_equal(
        reports.freshness(windows.to_gold(silver(spark, TRADES)), at(60)),
        [("A", 60, 0, False), ("B", 86_430, 2, True), (None, 30, 0, False)],
    )


def test_session_gap_boundary_is_inclusive(spark):
    trades = silver(spark, [make_trade(0), make_trade(60), make_trade(120.000001)])
    assert_rows_equal(
        windows.sessionize(trades, 60),
        [("A", 0, 120, 2, 2), ("A", 120.000001, 180.000001, 1, 1)],
    )


def test_gold_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, data_dir
):
    plan = get_physical_plan(windows.to_gold(SILVER_TRADES.read(spark, data_dir)))
    assert plan.count("Exchange") == 1 and "partial_avg" in plan
    assert "trade_id" not in plan and "ingest_timestamp" not in plan
