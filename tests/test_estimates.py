"""Tests comparing sketch estimates and samples with exact results."""

import math
from collections import Counter

from tests.helpers import bronze, connect_duckdb, collect_rows, silver, make_trade
from tickflow.operators import refine, rejects, sketches
from tickflow.queries import market, monitoring, quality
from tickflow.queries.dataset import BRONZE_TRADES


def assert_within_rank_error(estimates, exact, probabilities, rank_error):
    groups = dict(collect_rows(exact.to_arrow_table()))
    rows = collect_rows(estimates)
    assert {row[0] for row in rows} == groups.keys()
    for key, count, *quantiles in rows:
        values = groups[key]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip(probabilities, quantiles, strict=True):
            min_rank = max(1, math.floor((probability - rank_error) * count))
            max_rank = min(count, math.ceil((probability + rank_error) * count) + 1)
            assert values[min_rank - 1] <= quantile <= values[max_rank - 1]


def test_latency_percentiles(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""SELECT date_trunc('hour', ingest_timestamp),
                  list_sort(list((epoch_us(ingest_timestamp) - epoch_us(trade_timestamp)) / 1e6))
           FROM silver_trades WHERE trade_timestamp IS NOT NULL GROUP BY ALL""")
    estimates = monitoring.approx_latency_percentiles(spark, data_dir)
    assert_within_rank_error(estimates, exact, (0.5, 0.95, 0.99), 0.002)


def test_price_quantiles(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""SELECT symbol, list_sort(list(price))
           FROM silver_trades WHERE isfinite(price) GROUP BY ALL""")
    estimates = market.approx_price_quantiles(spark, data_dir)
    assert_within_rank_error(estimates, exact, (0.01, 0.25, 0.5, 0.75, 0.99), 0.005)


def test_distinct_trades(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT grain, CASE grain WHEN 'hour' THEN date_trunc('hour', ingest_timestamp)
                                    WHEN 'day' THEN date_trunc('day', ingest_timestamp) END,
                  count(*), count(DISTINCT trade_id)
           FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM silver_trades)
           WHERE trade_id IS NOT NULL GROUP BY ALL"""
    )
    expected = {row[:3]: row[3] for row in collect_rows(exact.to_arrow_table())}
    actual = {
        row[:3]: row[3]
        for row in collect_rows(monitoring.approx_distinct_trades(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[key] - exact_count) <= max(2, 0.05 * exact_count)
        for key, exact_count in expected.items()
    )


def test_rollup_deduplicates_ids_and_counts_empty_string_id(spark):
    trades = [
        make_trade(0, trade_id=""),
        make_trade(3_600, trade_id=""),
        make_trade(1),
        make_trade(2, trade_id=None),
    ]
    estimates = sketches.estimate_distinct_trades(
        sketches.hourly_id_sketches(silver(spark, trades))
    )
    expected = {
        ("hour", 0, 2, 2),
        ("hour", 3_600, 1, 1),
        ("day", 0, 3, 2),
        ("all", None, 3, 2),
    }
    assert set(collect_rows(estimates)) == expected


def test_sample_is_subset_of_dead_letters_and_independent_of_partitioning(
    spark, data_dir
):
    dead_letters = refine.to_dead_letters(BRONZE_TRADES.read(spark, data_dir))
    population = Counter(collect_rows(dead_letters))
    reason_counts = Counter(reason for _, _, reason in population.elements())
    sampled_rows = collect_rows(quality.dead_letter_sample(spark, data_dir))
    assert (
        Counter((payload, time, reason) for reason, _, payload, time, _ in sampled_rows)
        <= population
    )
    assert sorted(
        (reason, row_number, size) for reason, row_number, _, _, size in sampled_rows
    ) == [
        (reason, n + 1, size)
        for reason, size in sorted(reason_counts.items())
        for n in range(min(20, size))
    ]
    assert set(collect_rows(rejects.sample(dead_letters.repartition(7)))) == set(
        sampled_rows
    )


def test_duplicate_dead_letters_are_sampled_uniformly(spark):
    # Synthetic data: one payload makes up 30% of the malformed rows; the three blank rows are identical.
    unique_df = bronze(spark, [f"junk {n}" for n in range(2_800)])
    repeated_df = bronze(spark, ["keepalive"] * 1_200 + [""] * 3)
    duplicates_df = repeated_df.selectExpr("raw_payload", "timestamp_seconds(0)")
    sampled_df = rejects.sample(
        refine.to_dead_letters(unique_df.union(duplicates_df)), size=500
    )
    payload_counts = Counter(
        payload for (payload,) in collect_rows(sampled_df, "raw_payload")
    )
    assert payload_counts[""] == 3
    assert 115 <= payload_counts["keepalive"] <= 185
