"""Tests for model accuracy on held-out data and the absence of data leakage."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows_equal,
    at,
    connect_duckdb,
    collect_rows,
    make_df,
    gold,
    silver,
    make_trade,
    window,
)
from tickflow.models import bad_prices, clusters, forecasts
from tickflow.queries import learning
from tickflow.queries.common_sql import PRICED_WINDOWS
from tickflow.queries.dataset import GOLD_HISTORY, SILVER_TRADES, TRADE_REVIEWS
from tickflow.queries.learning import TRADES_TRAINED_UNTIL, WINDOWS_TRAINED_UNTIL
from tickflow.schemas import PRICE_LABEL_SCHEMA, SILVER


def area_under_curve(labels, scores):
    labels = np.asarray(labels, dtype=bool)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(scope="module")
def scored(spark, data_dir):
    return learning.bad_price_classifier(spark, data_dir).toArrow()


def test_classifier_detects_bad_prices_in_holdout_set(spark, data_dir, scored):
    trades_df = SILVER_TRADES.read(spark, data_dir)
    holdout_df = trades_df.where(F.col("ingest_timestamp") >= TRADES_TRAINED_UNTIL)
    assert_rows_equal(scored.select(SILVER.names), collect_rows(holdout_df))
    scored_pdf = scored.to_pandas()
    labeled_pdf = scored_pdf.merge(
        TRADE_REVIEWS.read(spark, data_dir).dropna().toPandas()
    )
    assert scored_pdf.score.between(0, 1).all()
    assert area_under_curve(labeled_pdf.bad_price, labeled_pdf.score) >= 0.9


def test_scores_are_independent_of_holdout_labels_and_partitioning(
    spark, data_dir, scored, tmp_path
):
    is_training = F.col("ingest_timestamp") < TRADES_TRAINED_UNTIL
    trades_df = bad_prices.with_price_features(
        SILVER_TRADES.read(spark, data_dir).repartition(5)
    )
    labels_df = TRADE_REVIEWS.read(spark, data_dir).join(
        trades_df.where(is_training), "trade_id", "semi"
    )
    bad_prices.train(trades_df.where(is_training), labels_df, f"{tmp_path}/model")
    assert_rows_equal(
        bad_prices.score(trades_df.where(~is_training), f"{tmp_path}/model"),
        collect_rows(scored),
    )


def test_invalid_rows_are_scored_with_single_class_labels(spark, tmp_path):
    rows = [
        make_trade(0),
        make_trade(None, None, 5, None, None),
        make_trade(1, price=math.nan, trade_id="n"),
    ]
    trades_df = bad_prices.with_price_features(
        silver(spark, [*rows, make_trade(2, "B", -1, trade_id="m")])
    )
    bad_prices.train(
        trades_df, make_df(spark, PRICE_LABEL_SCHEMA, [("t", 0)]), f"{tmp_path}/model"
    )
    scores = collect_rows(bad_prices.score(trades_df, f"{tmp_path}/model"), "score")
    assert len(scores) == 4 and all(0 <= score <= 1 for (score,) in scores)


def test_volume_forecast_outperforms_naive_baseline(spark, data_dir):
    result = learning.volume_forecast(spark, data_dir).toArrow()
    expected = connect_duckdb(data_dir).sql(
        f"""SELECT window_start, symbol, total_volume,
                   lag(total_volume) OVER (PARTITION BY symbol ORDER BY window_start) AS previous
            FROM gold_history WHERE symbol IS NOT NULL AND total_volume >= 0
            QUALIFY previous IS NOT NULL AND window_start >= '{WINDOWS_TRAINED_UNTIL}'"""
    )
    assert_rows_equal(
        result.drop_columns("forecast_volume"), collect_rows(expected.to_arrow_table())
    )
    forecast_pdf = result.to_pandas()

    def mean_absolute_log_error(forecast):
        return (np.log1p(forecast) - np.log1p(forecast_pdf.total_volume)).abs().mean()

    assert forecast_pdf.forecast_volume.between(0, 2**63).all()
    assert mean_absolute_log_error(
        forecast_pdf.forecast_volume
    ) <= 0.9 * mean_absolute_log_error(forecast_pdf.previous_volume)


def test_direction_model_outperforms_random_baseline(spark, data_dir):
    result = learning.price_direction_model(spark, data_dir).toArrow()
    expected = connect_duckdb(data_dir).sql(
        f"""SELECT a.window_start, a.symbol, a.price > b.price
            FROM {PRICED_WINDOWS} a JOIN {PRICED_WINDOWS} b
              ON a.symbol = b.symbol AND a.window_start = b.window_end
            WHERE a.window_start >= '{WINDOWS_TRAINED_UNTIL}'"""
    )
    assert_rows_equal(
        result.drop_columns("up_probability"), collect_rows(expected.to_arrow_table())
    )
    forecast_pdf = result.to_pandas()
    assert forecast_pdf.up_probability.between(0, 1).all()
    assert area_under_curve(forecast_pdf.went_up, forecast_pdf.up_probability) >= 0.7


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_volume, forecasts.forecast_direction]
)
def test_forecast_has_no_leakage_from_current_or_future_windows(
    spark, data_dir, forecast
):
    windows_df = GOLD_HISTORY.read(spark, data_dir)
    baseline_df = forecast(windows_df, WINDOWS_TRAINED_UNTIL)
    window_starts = sorted(baseline_df.toArrow()["window_start"].to_pylist())
    cutoff = window_starts[len(window_starts) // 2]
    factor = F.when(F.col("window_start") >= cutoff, 7).otherwise(1)
    metric_columns = "moving_avg_price", "total_volume"
    perturbed_df = windows_df.withColumns(
        {name: F.col(name) * factor for name in metric_columns}
    )

    def collect_predictions(forecast_df):
        through_cutoff_df = forecast_df.where(
            F.col("window_start") < cutoff + timedelta(seconds=1)
        )
        return collect_rows(
            through_cutoff_df, "window_start", "symbol", forecast_df.columns[-1]
        )

    assert_rows_equal(
        collect_predictions(forecast(perturbed_df, WINDOWS_TRAINED_UNTIL)),
        collect_predictions(baseline_df),
    )


def test_dominant_mean_reverting_symbol_does_not_bias_trending_symbol_forecasts(spark):
    rng = random.Random(9)
    rows = [window(30 * n, "busy", rng.uniform(99, 101)) for n in range(-9_000, 500)]
    for symbol in "ABC":
        price, drift = 100.0, 0.0
        for n in range(-1_000, 500):
            drift = 0.7 * drift + rng.gauss(0, 0.001)
            price *= 1 + drift
            rows.append(window(30 * n, symbol, price))
    forecast_pdf = (
        forecasts.forecast_direction(gold(spark, rows), at(0)).toArrow().to_pandas()
    )
    for _, symbol_pdf in forecast_pdf.groupby("symbol"):
        assert area_under_curve(symbol_pdf.went_up, symbol_pdf.up_probability) >= 0.62


def test_forecasts_fall_back_to_baseline_without_training_data(spark):
    windows_df = gold(
        spark, [window(0, volume=8), window(30, price=11, volume=0), window(30, None)]
    )
    assert_rows_equal(
        forecasts.forecast_volume(windows_df, at(0)), [(30, "A", 0, 8, 8)]
    )
    assert_rows_equal(
        forecasts.forecast_direction(windows_df, at(0)), [(30, "A", True, 0.5)]
    )


def test_clusters_have_low_variance_and_are_independent_of_partitioning(
    spark, data_dir
):
    result = learning.symbol_clusters(spark, data_dir).toArrow()
    expected = connect_duckdb(data_dir).sql(
        """SELECT symbol, count(*), avg(volume), avg(price) FROM silver_trades
           WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0 AND volume > 0
           GROUP BY ALL HAVING count(*) >= 10"""
    )
    assert_rows_equal(
        result.drop_columns("cluster_id"), collect_rows(expected.to_arrow_table())
    )
    clusters_pdf = result.to_pandas()
    log_features = np.log(clusters_pdf[["trade_count", "avg_volume", "avg_price"]])
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = features - features.groupby(clusters_pdf.cluster_id).transform("mean")
    assert set(clusters_pdf.cluster_id) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.55 * (features**2).sum().sum()
    repartitioned_df = SILVER_TRADES.read(spark, data_dir).repartition(5)
    assert_rows_equal(clusters.cluster_symbols(repartitioned_df), collect_rows(result))


def test_identical_features_leave_no_empty_clusters(spark):
    trades_df = silver(spark, [make_trade(0, f"S{n}", 0.1) for n in range(25)] * 10)
    assert set(collect_rows(clusters.cluster_symbols(trades_df), "cluster_id")) == {
        (n,) for n in range(5)
    }
