"""A bad-price classifier trained on manually labeled trades.

It uses a price's distance from its symbol's daily median, which is robust to outliers, and from
the hourly mean, which tracks intraday drift.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.prices import is_tradable
from tickflow.functions.times import HOUR, floor_time, utc_date
from tickflow.models import linear
from tickflow.operators.joins import lookup_join, materialize_with_join_hint
from tickflow.operators.medians import BAND_DENSITY, find_median_bands, price_band
from tickflow.operators.quality import normalized_symbol
from tickflow.schemas import SILVER
from tickflow.sources.scratch import materialize

# Distances are in natural log units and are capped at this value.
_MAX_DISTANCE = math.log(100)
_DISTANCE_SCALE = 0.01


def with_price_features(silver: DataFrame) -> DataFrame:
    """Add the daily and hourly reference price features, which do not depend on labels.

    Features are computed from counts per narrow price band, so summation order cannot affect them.
    A misspelled symbol shares the daily median of its normalized ticker.
    """
    timestamp = F.coalesce("trade_timestamp", "ingest_timestamp")
    trades = silver.withColumns(
        {"hour": floor_time(timestamp, HOUR), "band": price_band()}
    )
    priced_trades = trades.where(is_tradable() & F.col("symbol").isNotNull())
    band_counts = materialize(
        priced_trades.groupBy("symbol", "hour", "band").agg(
            F.count("*").alias("trades")
        )
    )
    daily_keys = {"ticker": normalized_symbol(), "day": utc_date("hour")}
    hourly_stats = band_counts.groupBy("symbol", "hour").agg(
        (F.sum(F.col("band") * F.col("trades")) / F.sum("trades")).alias("hour_band"),
        F.sum("trades").alias("hour_trades"),
    )
    median_bands = find_median_bands(
        band_counts.withColumns(daily_keys), list(daily_keys)
    )
    daily_medians = median_bands.groupBy(*daily_keys).agg(
        F.avg("band").alias("day_band")
    )
    features = (
        hourly_stats.withColumns(daily_keys)
        .join(daily_medians, list(daily_keys))
        .drop(*daily_keys)
    )
    return lookup_join(trades, features, ["symbol", "hour"])


def train(trades: DataFrame, labels: DataFrame, model_path: str) -> None:
    """Fit the model on the labeled ``trades``, which must have price features, and save it."""
    examples = trades.join(
        materialize_with_join_hint(labels.where(F.col("bad_price").isNotNull())),
        "trade_id",
    )
    linear.fit(examples, _feature_columns(), F.col("bad_price") == 1, "binomial").save(
        model_path
    )


def score(trades: DataFrame, model_path: str) -> DataFrame:
    """Return the Silver columns and bad-price probability of ``trades`` with price features."""
    probability = linear.predict(
        linear.LinearModel.load(model_path), _feature_columns()
    )
    return trades.select(*SILVER.names, probability.alias("score"))


def _feature_columns() -> list[Column]:
    illiquidity = 1 / F.sqrt(F.coalesce("hour_trades", F.lit(1)))
    return [
        _scaled_log_distance("day_band"),
        _scaled_log_distance("hour_band"),
        illiquidity,
    ]


def _scaled_log_distance(reference_band_col: str) -> Column:
    distance = F.coalesce(
        F.abs(F.col("band") - F.col(reference_band_col)) / BAND_DENSITY, F.lit(0.0)
    )
    capped = F.when(is_tradable(), F.least(distance, F.lit(_MAX_DISTANCE))).otherwise(
        _MAX_DISTANCE
    )
    return F.log1p(capped / _DISTANCE_SCALE)
