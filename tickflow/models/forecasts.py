"""Forecasts for a symbol's next Gold window.

Both models are trained on the windows before ``split`` and score the remaining windows. Their
features come from earlier windows only.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickflow.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    seconds_between,
    utc_date,
)
from tickflow.models import linear
from tickflow.operators import history
from tickflow.operators.series import earlier_sum, previous, with_lookback
from tickflow.operators.windows import WINDOW_SECONDS

_RECENT_WINDOWS = 4
# The logarithm of the largest volume that a BIGINT can hold.
_MAX_LOG_VOLUME = 43.6

_RETURN_LAGS = (1, 2, 3)
_MOMENTUM_SECONDS = 5 * MINUTE
_PERSISTENCE_SECONDS = 20 * MINUTE
_LOOKBACK_SECONDS = _PERSISTENCE_SECONDS + _MOMENTUM_SECONDS
# Returns saturate at about this magnitude, so a bad price counts as an ordinary move.
_LARGE_RETURN = 0.001


def forecast_volume(gold: DataFrame, split: datetime) -> DataFrame:
    """Forecast volume from the symbol's expanding mean log volume and recent deviations from it."""
    window_start = F.col("window_start")
    level = F.col("level")
    features = [F.col("recent_excess"), F.log1p("previous_volume") - level]
    training_df = _build_volume_examples(gold.where(window_start < split))
    model = linear.fit(training_df, features, F.col("log_volume") - level, "gaussian")

    # Earlier days only contribute running totals. Filtering by block keeps them out of the shuffle.
    scoring_df = _build_volume_examples(gold).where(
        F.col("block") >= utc_date(F.lit(split))
    )
    log_forecast = F.least(
        level + linear.predict(model, features), F.lit(_MAX_LOG_VOLUME)
    )
    return scoring_df.where(window_start >= split).select(
        "window_start",
        "symbol",
        "total_volume",
        "previous_volume",
        F.greatest(F.expm1(log_forecast), F.lit(0.0)).alias("forecast_volume"),
    )


def forecast_direction(gold: DataFrame, split: datetime) -> DataFrame:
    """Estimate the probability that the price rises from the symbol's lagged returns.

    Some symbols trend and others mean-revert. An interaction term between the last return and the
    symbol's recent return persistence keeps one active symbol from setting the sign for all.
    """
    window_start = F.col("window_start")
    lagged_returns = [F.col(f"move_{lag}") for lag in _RETURN_LAGS]
    features = [*lagged_returns, lagged_returns[0] * F.col("persistence")]
    training_df = _build_direction_examples(gold.where(window_start < split))
    model = linear.fit(training_df, features, F.col("went_up"), "binomial")

    scoring_df = _build_direction_examples(
        gold.where(window_start >= split - timedelta(seconds=_LOOKBACK_SECONDS))
    )
    return scoring_df.where(window_start >= split).select(
        "window_start",
        "symbol",
        "went_up",
        linear.predict(model, features).alias("up_probability"),
    )


def _build_volume_examples(gold: DataFrame) -> DataFrame:
    """Build historical volume features for every window after its symbol's first.

    ``level`` is the mean log volume of all earlier windows. ``recent_excess`` measures how far the
    last few windows of the same day exceed it.
    """
    series = history.symbol_time_series()
    valid_windows = gold.where(
        F.col("symbol").isNotNull() & (F.col("total_volume") >= 0)
    )
    scanned = series.scan(
        valid_windows.withColumns(
            {"log_volume": F.log1p("total_volume"), "one": F.lit(1)}
        ),
        previous_volume=previous("total_volume"),
        earlier_total=earlier_sum("log_volume"),
        earlier_windows=earlier_sum("one"),
    )
    level = F.col("earlier_total") / F.col("earlier_windows")
    recent_frame = series.in_block.rowsBetween(-_RECENT_WINDOWS, -1)
    excess = F.sum("log_volume").over(recent_frame) - level * F.count(
        "log_volume"
    ).over(recent_frame)
    features = {
        "level": level,
        "recent_excess": F.coalesce(excess / _RECENT_WINDOWS, F.lit(0.0)),
    }
    return scanned.withColumns(features).where(F.col("previous_volume").isNotNull())


def _build_direction_examples(gold: DataFrame) -> DataFrame:
    """Build the ``went_up`` label and features for each window that directly follows another."""

    def build_columns(spec: WindowSpec) -> dict[str, Column]:
        def lagged_price(lag: int) -> Column:
            return F.lag("price", lag).over(spec)

        def lag_seconds(lag: int) -> Column:
            return seconds_between(
                F.lag("window_start", lag).over(spec), "window_start"
            )

        def lagged_return(lag: int) -> Column:
            bounded_return = F.tanh(
                F.log(lagged_price(lag) / lagged_price(lag + 1)) / _LARGE_RETURN
            )
            return F.coalesce(
                F.when(lag_seconds(lag + 1) <= _MOMENTUM_SECONDS, bounded_return),
                F.lit(0.0),
            )

        persistence_frame = spec.rangeBetween(
            -_PERSISTENCE_SECONDS * MICROS_PER_SECOND, 0
        )
        lag_product_sum = F.sum(lagged_return(1) * lagged_return(2)).over(
            persistence_frame
        )
        return {
            "gap": lag_seconds(1),
            "went_up": F.col("price") > lagged_price(1),
            "persistence": lag_product_sum / (_PERSISTENCE_SECONDS / WINDOW_SECONDS),
            **{f"move_{lag}": lagged_return(lag) for lag in _RETURN_LAGS},
        }

    windows = with_lookback(
        history.filter_priced_windows(gold), _LOOKBACK_SECONDS, build_columns
    )
    return windows.where(F.col("gap") == WINDOW_SECONDS)
