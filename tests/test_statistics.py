"""Tests comparing the distributed statistics with pure Python reference implementations."""

import itertools
import math
import random
import statistics
import tracemalloc
from collections import defaultdict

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
from tickflow.operators import clipping, correlation, market, smoothing
from tickflow.operators.components import connected_components
from tickflow.operators.history import compute_log_returns
from tickflow.operators.joins import BROADCAST_LIMIT_SETTING
from tickflow.queries import quality
from tickflow.queries.dataset import SILVER_TRADES
from tickflow.session import overridden


def reference_sigma_clip(symbol_prices):
    prices_by_symbol = defaultdict(list)
    for symbol, price in symbol_prices:
        if math.isfinite(price):
            prices_by_symbol[symbol].append(price)
    for symbol, prices in prices_by_symbol.items():
        total = len(prices)
        for iteration in itertools.count():
            mean = statistics.fmean(prices)
            stddev = statistics.stdev(prices) if len(prices) > 1 else None
            inliers = [p for p in prices if not stddev or abs(p - mean) <= 3 * stddev]
            if len(inliers) == len(prices):
                yield symbol, len(inliers), total - len(
                    inliers
                ), mean, stddev, iteration
                break
            prices = inliers


@pytest.mark.parametrize("max_cells", [2**20, 8])
def test_sigma_clipping_is_exact_regardless_of_max_cells(spark, max_cells):
    rng = random.Random(5)
    prices = [("A", rng.gauss(100, 1) + rng.expovariate(1)) for _ in range(600)]
    prices += [
        ("A", 1e4),
        ("A", 300.0),
        ("A", -50.0),
        ("A", math.nan),
        ("B", math.inf),
        ("C", 7.0),
    ]
    prices += [(None, 0.1)] * 40 + [(None, 9.0)]
    trades = silver(spark, [make_trade(0, symbol, price) for symbol, price in prices])
    assert_rows_equal(
        clipping.clipped_baseline(trades, max_cells=max_cells),
        reference_sigma_clip(prices),
    )


def test_sigma_clipping_matches_reference_on_full_table(spark, data_dir):
    prices = collect_rows(SILVER_TRADES.read(spark, data_dir), "symbol", "price")
    assert_rows_equal(
        quality.clipped_price_baseline(spark, data_dir), reference_sigma_clip(prices)
    )


def test_medians_match_reference(spark):
    rng = random.Random(2)
    groups = {"one": [5.0], "far": [1.0, 1e6], "tied": [2.0, 2.0, 2.0, 9.0]}
    groups["even"] = [1.0, 1.0, 3.0, 3.0]
    groups |= {
        f"close{n}": [100 + rng.random() / 5 for _ in range(n)] for n in (50, 51)
    }
    trades = [
        make_trade(0, symbol, price)
        for symbol, prices in groups.items()
        for price in prices
    ]
    assert_rows_equal(
        market.daily_summary(silver(spark, trades)).select("symbol", "median_price"),
        [(symbol, statistics.median(prices)) for symbol, prices in groups.items()],
    )


def test_emas_match_recurrence_across_chunks_days_and_gaps(spark):
    rng = random.Random(4)
    series = {
        "dense": [
            (30 * n, 1e250 if n == 7 else rng.uniform(90, 110)) for n in range(14_000)
        ],
        "sparse": [(200_010 * n, rng.uniform(1, 2)) for n in range(60)],
        "single": [(0, 3.0)],
    }
    expected = []
    for symbol, points in series.items():
        fast_ema = slow_ema = points[0][1]
        for start, price in points:
            fast_ema = 2 / 13 * price + 11 / 13 * fast_ema
            slow_ema = 2 / 27 * price + 25 / 27 * slow_ema
            expected.append((start, symbol, fast_ema, slow_ema))
    rows = [
        window(start, symbol, price)
        for symbol in series
        for start, price in series[symbol]
    ]
    assert_rows_equal(smoothing.compute_price_emas(gold(spark, rows)), expected)


@pytest.mark.parametrize(("block_symbols", "slice_windows"), [(128, 16_384), (2, 9)])
def test_correlation_is_independent_of_tile_size(spark, block_symbols, slice_windows):
    rng = random.Random(6)
    prices = {
        symbol: {
            n: rng.uniform(99, 101)
            for n in range(2_850, 2_920)
            if rng.random() < density
        }
        for symbol, density in {
            "A": 1,
            "b": 0.9,
            "😀": 0.8,
            "\uffff": 0.75,
            "rare": 0.3,
        }.items()
    }
    prices["flat"] = dict.fromkeys(range(2_850, 2_920), 5.0)
    # Returns have zero variance over the windows shared with other symbols, but not overall.
    prices["doubling"] = {n: 2.0 ** (n - 2_880) for n in range(2_850, 2_920)} | {
        2_920: 1.0
    }
    log_returns = {
        symbol: {n: math.log(p[n] / p[n - 1]) for n in p if n - 1 in p}
        for symbol, p in prices.items()
    }
    expected = []
    for a, b in itertools.combinations(sorted(log_returns), 2):
        shared_windows = log_returns[a].keys() & log_returns[b].keys()
        if len(shared_windows) >= 30:
            x = [log_returns[a][n] for n in shared_windows]
            y = [log_returns[b][n] for n in shared_windows]
            has_variance = len(set(x)) > 1 and len(set(y)) > 1
            expected.append(
                (
                    a,
                    b,
                    len(shared_windows),
                    statistics.correlation(x, y) if has_variance else None,
                )
            )
    rows = [
        window(30 * n, symbol, p)
        for symbol in prices
        for n, p in prices[symbol].items()
    ]
    result = correlation.pairwise_correlations(
        gold(spark, rows), 30, block_symbols, slice_windows
    )
    assert_rows_equal(result, expected)


def test_correlation_over_thousands_of_windows(spark):
    rng = random.Random(7)
    starts = range(0, 7_500, 3)
    ratios = {
        "dense": {n: rng.uniform(0.9, 1.1) for n in starts},
        "flat": dict.fromkeys(starts, 1.1),
        "rare": {n: rng.uniform(0.9, 1.1) for n in starts[:3]},
        "steady": {n: rng.uniform(2, 2.001) for n in starts if rng.random() < 0.5},
    }
    expected = []
    for a, b in itertools.combinations(ratios, 2):
        shared_windows = ratios[a].keys() & ratios[b].keys()
        if len(shared_windows) >= 3:
            x, y = (
                [math.log(ratios[symbol][n]) for n in shared_windows]
                for symbol in (a, b)
            )
            has_variance = "flat" not in (a, b)
            expected.append(
                (
                    a,
                    b,
                    len(shared_windows),
                    statistics.correlation(x, y) if has_variance else None,
                )
            )
    rows = [
        window(30 * (n + offset), symbol, price)
        for symbol in ratios
        for n, ratio in ratios[symbol].items()
        for offset, price in enumerate([1.0, ratio])
    ]
    assert_rows_equal(
        correlation.pairwise_correlations(gold(spark, rows), min_shared=3), expected
    )


def test_tile_peak_memory_does_not_scale_with_window_count(spark):
    def measure_peak_bytes(num_windows):
        history = spark.range(16 * num_windows).select(
            F.timestamp_seconds(F.floor(F.col("id") / 16) * 30).alias("window_start"),
            (F.col("id") % 16).cast("string").alias("symbol"),
            (F.rand(9) + 100).alias("moving_avg_price"),
        )
        tile = correlation._build_tiles(history, 30, 128, 16_384).toArrow()
        assert correlation._tile_moments(tile)["n"].to_pylist() == [
            num_windows - 1
        ] * math.comb(16, 2)
        tracemalloc.start()
        try:
            correlation._tile_moments(tile)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(12_000) < 2 * measure_peak_bytes(2_000)


@pytest.mark.parametrize("block_symbols", [128, 1])
def test_correlation_handles_invalid_and_duplicate_rows(spark, block_symbols):
    # Synthetic edge cases: empty and null symbols, duplicate windows and invalid prices.
    rng = random.Random(10)
    prices = {
        s: {n: rng.uniform(9, 11) for n in range(-20, 20)}
        for s in ("", "A", "A ", None)
    }
    prices["A"] |= {-9: math.nan, -3: math.inf, 5: 0.0, 11: None}
    rows = [window(30 * n + 0.25, s, p) for s in prices for n, p in prices[s].items()]
    rows += [*rows[::3], (None, None, "A", 10.0, 1), window(0, "once")]
    log_returns = {}
    for symbol in ("", "A", "A "):
        p = {
            n: price
            for n, price in prices[symbol].items()
            if price and math.isfinite(price)
        }
        log_returns[symbol] = {n: math.log(p[n] / p[n - 1]) for n in p if n - 1 in p}
    expected = []
    for a, b in itertools.combinations(log_returns, 2):
        shared_windows = log_returns[a].keys() & log_returns[b].keys()
        x, y = ([log_returns[symbol][n] for n in shared_windows] for symbol in (a, b))
        expected.append((a, b, len(shared_windows), statistics.correlation(x, y)))
    assert_rows_equal(
        correlation.pairwise_correlations(gold(spark, rows), 30, block_symbols),
        expected,
    )
    assert_rows_equal(
        correlation.pairwise_correlations(gold(spark, rows[-2:]), 30, block_symbols), []
    )


def random_history(spark, num_symbols, num_windows):
    """Generate random Gold prices with about 10% of each symbol's windows missing."""
    row_ids = spark.range(num_symbols * num_windows, numPartitions=2).where(
        F.rand(11) < 0.9
    )
    return row_ids.select(
        F.timestamp_seconds(F.floor(F.col("id") / num_symbols) * 30).alias(
            "window_start"
        ),
        (F.col("id") % num_symbols).cast("string").alias("symbol"),
        (F.rand(21) + 100).alias("moving_avg_price"),
    )


@pytest.mark.parametrize(("limit", "fits"), [("100000", True), ("100", False)])
def test_correlation_symbol_filter_avoids_shuffle_within_broadcast_limit(
    spark, limit, fits
):
    settings = {
        BROADCAST_LIMIT_SETTING: limit,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings):
        tiles = correlation._build_tiles(random_history(spark, 8, 100), 30, 128, 16_384)
        assert (collect_shuffle_metrics(tiles) == []) == fits
        assert ("Broadcast" in get_physical_plan(tiles)) == fits
        assert len(collect_rows(tiles, "symbol")) == 8


def test_tile_shuffle_is_smaller_than_raw_timestamps_and_returns(spark):
    prices = random_history(spark, 16, 2_000)
    _, tile_shuffle_bytes = collect_shuffle_metrics(
        correlation.pairwise_correlations(prices), "shuffleBytesWritten"
    )
    assert tile_shuffle_bytes < (8 + 8) * compute_log_returns(prices).count()


@pytest.mark.parametrize(
    ("block_symbols", "copies"), [(20, 3), (12, 4), (9, 6), (3, 14)]
)
def test_tiling_computes_each_pair_once_with_bounded_replication(
    spark, block_symbols, copies
):
    prices = random_history(spark, 70, 120)
    expected = collect_rows(correlation.pairwise_correlations(prices))
    assert len(expected) == math.comb(70, 2)
    tiled = correlation.pairwise_correlations(prices, block_symbols=block_symbols)
    assert collect_shuffle_metrics(tiled) == [len(expected), 70 * copies]
    assert_rows_equal(tiled, expected)


def test_connected_components_on_chain_clique_and_star(spark):
    chain = random.Random(8).sample(range(60), 60)
    edges = [*itertools.pairwise(chain), *itertools.permutations(range(100, 105), 2)]
    edges += [(209, n) for n in range(200, 210)]
    components = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    nodes = [*range(1, 60), *range(101, 105), *range(201, 210)]
    assert_rows_equal(components, [(node, node // 100 * 100) for node in nodes])
