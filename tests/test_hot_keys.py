"""Tests for handling skewed keys and tables that are too large to broadcast."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows_equal,
    collect_rows,
    gold,
    get_physical_plan,
    collect_shuffle_metrics,
    silver,
    make_trade,
    window,
)
from tickflow.operators import per_trade, series
from tickflow.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join
from tickflow.session import overridden


@pytest.mark.parametrize(
    ("limit", "join"), [("100000", "BroadcastHash"), ("1000", "SortMerge")]
)
def test_lookup_join_broadcasts_only_within_size_limit(spark, limit, join):
    df = spark.createDataFrame([(None,), ("",), ("a",), ("b",)], "key string")
    lookup_df = spark.createDataFrame(
        [(None, "n"), ("a", "x" * 2_000)], "key string, value string"
    )
    with overridden(spark, {BROADCAST_LIMIT_SETTING: limit}):
        joined_df = lookup_join(df, lookup_df, ["key"])
    assert_rows_equal(
        joined_df, [(None, "n"), ("", None), ("a", "x" * 2_000), ("b", None)]
    )
    assert join in get_physical_plan(joined_df)


def test_shuffled_lookup_join_splits_skewed_partition(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 90_000, numPartitions=8).select(
        key, F.md5(F.hex("id")).alias("text")
    )
    settings = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with overridden(spark, settings):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        counts = collect_rows(joined_df, "count")
    assert (counts.count((30_000,)), counts.count((1,))) == (30_000, 60_000)
    assert "skew=true" in get_physical_plan(joined_df)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    top_df = series.top_n_per_group(df, ["key"], [F.desc("id")], 1, "rank")
    assert_rows_equal(top_df, [(98, 0, 1), (99, 1, 1)])
    assert "row_number(), 1, Partial" in get_physical_plan(top_df)


def test_blocked_series_carries_values_across_empty_blocks(spark):
    rows = [
        ("a", 1, 5),
        ("a", 2, 3),
        ("a", 35, 9),
        ("a", 90, 1),
        (None, 36, 2),
        (None, 50, 4),
    ]
    df = spark.createDataFrame(rows, "key string, time int, value int")
    blocked_series = series.BlockedSeries(["key"], "time", F.floor(F.col("time") / 10))
    for aggregate, expected_values in [
        (series.previous, [None, 5, 3, 9, None, 2]),
        (series.earlier_max, [None, 5, 5, 9, None, 2]),
        (series.earlier_sum, [None, 5, 8, 17, None, 2]),
        (series.running_sum, [5, 8, 17, 18, 2, 6]),
    ]:
        expected_rows = [
            (*row, result) for row, result in zip(rows, expected_values, strict=True)
        ]
        assert_rows_equal(
            blocked_series.scan(df, result=aggregate("value")).drop("block"),
            expected_rows,
        )


def test_lookback_derives_sort_key_after_single_shuffle(spark):
    rows = [window(start, symbol) for start in (-30, 0) for symbol in ("A", None)]
    lagged_df = series.with_lookback(
        gold(spark, rows), 30, lambda spec: {"before": F.lag("window_start").over(spec)}
    )
    expected = [("A", -30, None), ("A", 0, -30), (None, -30, None), (None, 0, -30)]
    assert_rows_equal(
        collect_rows(lagged_df, "symbol", "window_start", "before"), expected
    )
    after_shuffle, before_shuffle = get_physical_plan(lagged_df).split("Exchange")
    assert "AS _micros" in after_shuffle and "AS _micros" not in before_shuffle


@pytest.fixture(scope="module")
def burst():
    """Return trades around midnight, a third sharing a timestamp after an extreme price outlier."""
    rng = random.Random(3)
    times = [86_400 + rng.randrange(-400, 400) / 4 for _ in range(200)] + [86_370] * 100
    rows = [
        make_trade(t, rng.choice("AAB"), rng.uniform(9, 11), rng.randint(1, 9))
        for t in times
    ]
    return [*rows, make_trade(86_310, "A", 1e200)]


@pytest.mark.parametrize("seconds", [1, 2, 30, 45])
def test_trailing_average_matches_brute_force(spark, burst, seconds):
    expected = []
    for trade_id, symbol, price, _, time, _ in burst:
        prices = [
            p
            for _, s, p, _, t, _ in burst
            if s == symbol and time - seconds < t <= time
        ]
        expected.append(
            (trade_id, symbol, price, time, len(prices), sum(prices) / len(prices))
        )
    assert_rows_equal(
        per_trade.trailing_average(silver(spark, burst), seconds), expected
    )


@pytest.mark.parametrize("seconds", [1, 7, 30])
def test_trailing_average_handles_edge_cases_at_bucket_boundaries(spark, seconds):
    # Synthetic data: missing and duplicate IDs, blank symbols, and timestamps near the Unix epoch.
    rng = random.Random(5)
    boundaries = [
        start + n * seconds for start in (0, -1_704_067_200) for n in range(-12, 12)
    ]
    ids, symbols = [None, "", "t"], ["A", "A ", ""]
    rows = [
        make_trade(
            boundary + offset, symbol, rng.uniform(9, 11), trade_id=rng.choice(ids)
        )
        for boundary in boundaries
        for offset in (-0.25, 0, 0.25)
        for symbol in rng.sample(symbols, 2)
    ]
    rows += rows[::5]
    invalid_rows = [make_trade(None), make_trade(0, None)]
    invalid_rows += [
        make_trade(0, price=price) for price in (None, 0.0, -1.0, math.nan, math.inf)
    ]
    expected = []
    for trade_id, symbol, price, _, time, _ in rows:
        prices = [
            p for _, s, p, _, t, _ in rows if s == symbol and time - seconds < t <= time
        ]
        expected.append(
            (trade_id, symbol, price, time, len(prices), sum(prices) / len(prices))
        )
    assert_rows_equal(
        per_trade.trailing_average(silver(spark, rows + invalid_rows), seconds),
        expected,
    )
    assert_rows_equal(
        per_trade.trailing_average(silver(spark, invalid_rows), seconds), []
    )


def test_trailing_average_ignores_extra_columns(spark):
    trades_df = silver(spark, [make_trade(0), make_trade(5, price=20.0)]).withColumn(
        "weight", F.lit(7)
    )
    averages_df = per_trade.trailing_average(trades_df)
    assert_rows_equal(
        collect_rows(averages_df, "trailing_count", "trailing_avg_price"),
        [(1, 10.0), (2, 15.0)],
    )


def make_uniform_trades(spark, seconds, trades_per_second):
    """Generate evenly spaced trades for a single symbol."""
    return spark.range(seconds * trades_per_second).select(
        F.hex("id").alias("trade_id"),
        F.lit("A").alias("symbol"),
        F.lit(10.0).alias("price"),
        F.timestamp_seconds(F.col("id") / trades_per_second).alias("trade_timestamp"),
    )


def test_trailing_average_limits_shuffle_overhead(spark):
    averages_df = per_trade.trailing_average(make_uniform_trades(spark, 600, 50))
    assert 30_000 < sum(collect_shuffle_metrics(averages_df)) < 1.25 * 30_000


def test_trailing_average_distributes_short_burst_across_partitions(spark):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        averages_df = per_trade.trailing_average(make_uniform_trades(spark, 30, 100))
        partition_ids = collect_rows(
            averages_df.withColumn("task", F.spark_partition_id()), "task"
        )
    assert (
        len(partition_ids) == 3_000
        and max(map(partition_ids.count, set(partition_ids))) < 1_500
    )


def test_running_vwap_matches_brute_force(spark, burst):
    expected = []
    for row in burst:
        symbol, time, midnight = row[1], row[4], row[4] // 86_400 * 86_400
        price_volumes = [
            (p, v)
            for _, s, p, v, t, _ in burst
            if s == symbol and midnight <= t <= time
        ]
        volume = sum(v for _, v in price_volumes)
        expected.append(
            (*row[:5], volume, sum(p * v for p, v in price_volumes) / volume)
        )
    assert_rows_equal(per_trade.running_vwap(silver(spark, burst)), expected)
