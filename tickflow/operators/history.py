"""Per-symbol Gold time series: rolling statistics, gap filling, spikes, returns and jumps."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickflow.functions.prices import is_tradable
from tickflow.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    seconds_between,
    add_seconds,
    utc_date,
)
from tickflow.operators.series import BlockedSeries, previous, with_lookback
from tickflow.operators.windows import WINDOW_SECONDS


def filter_priced_windows(gold: DataFrame) -> DataFrame:
    """Keep windows with a symbol and a finite, positive mean price, renamed to ``price``."""
    valid_windows = gold.where(
        F.col("symbol").isNotNull() & is_tradable("moving_avg_price")
    )
    return valid_windows.withColumnRenamed("moving_avg_price", "price")


def symbol_time_series() -> BlockedSeries:
    """Define a per-symbol series ordered by window start and partitioned into daily blocks."""
    return BlockedSeries(["symbol"], "window_start", utc_date("window_start"))


def rolling_stats(gold: DataFrame, lookback_seconds: int = 5 * MINUTE) -> DataFrame:
    """Compute rolling price statistics over windows started in the last ``lookback_seconds``."""
    aggregates = {
        "window_count": F.count("*"),
        "rolling_mean": F.avg("price"),
        "rolling_stddev": F.stddev_samp("price"),
        "rolling_min": F.min("price"),
        "rolling_max": F.max("price"),
    }

    def rolling_columns(spec: WindowSpec) -> dict[str, Column]:
        frame = spec.rangeBetween(1 - lookback_seconds * MICROS_PER_SECOND, 0)
        return {name: aggregate.over(frame) for name, aggregate in aggregates.items()}

    stats = with_lookback(
        filter_priced_windows(gold), lookback_seconds, rolling_columns
    )
    return stats.select("window_start", "symbol", *aggregates)


def fill_gaps(gold: DataFrame, max_gap_seconds: int = 5 * MINUTE) -> DataFrame:
    """Forward-fill gaps of up to ``max_gap_seconds`` with the last price and zero volume."""
    gap = seconds_between("previous_start", "window_start")
    num_missing = F.when(
        gap <= max_gap_seconds, F.ceil(gap / WINDOW_SECONDS) - 1
    ).otherwise(0)
    is_filled = F.col("step") > 0

    def fill_column(fill_value: Column, column: str) -> Column:
        return F.when(is_filled, fill_value).otherwise(F.col(column))

    filled_start = add_seconds("previous_start", F.col("step") * WINDOW_SECONDS)
    return (
        with_lookback(
            filter_priced_windows(gold), max_gap_seconds, _previous_window_columns
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), num_missing)))
        .select(
            fill_column(filled_start, "window_start").alias("window_start"),
            "symbol",
            fill_column(F.col("previous_price"), "price").alias("moving_avg_price"),
            fill_column(F.lit(0), "total_volume").alias("total_volume"),
            is_filled.alias("is_filled"),
        )
    )


def volume_spikes(
    gold: DataFrame,
    factor: int = 3,
    lookback_seconds: int = 10 * MINUTE,
    min_windows: int = 5,
) -> DataFrame:
    """Find windows exceeding ``factor`` times the mean volume of the prior ``lookback_seconds``."""
    # Cast to decimal because sums and multiples of a long can overflow.
    volume = F.col("total_volume").cast("decimal(38,0)")

    def baseline_columns(spec: WindowSpec) -> dict[str, Column]:
        frame = spec.rangeBetween(-lookback_seconds * MICROS_PER_SECOND, -1)
        return {
            "baseline_windows": F.count("*").over(frame),
            "baseline_total": F.sum(volume).over(frame),
        }

    active_windows = gold.where(
        F.col("symbol").isNotNull() & (F.col("total_volume") > 0)
    )
    num_windows = F.col("baseline_windows")
    baseline_total = F.col("baseline_total")
    return (
        with_lookback(active_windows, lookback_seconds, baseline_columns)
        .where(
            (num_windows >= min_windows)
            & (volume * num_windows > factor * baseline_total)
        )
        .withColumn("baseline_volume", baseline_total.cast("double") / num_windows)
        .select(
            "window_start",
            "symbol",
            "total_volume",
            "baseline_windows",
            "baseline_volume",
        )
    )


def compute_log_returns(gold: DataFrame) -> DataFrame:
    """Compute ``log_return`` for each window that directly follows another of the same symbol."""
    return (
        with_lookback(
            filter_priced_windows(gold), WINDOW_SECONDS, _previous_window_columns
        )
        .where(add_seconds("previous_start", WINDOW_SECONDS) == F.col("window_start"))
        .withColumn("log_return", F.log(F.col("price") / F.col("previous_price")))
        .select("window_start", "symbol", "log_return")
    )


def detect_price_jumps(avg_prices: DataFrame, threshold: float) -> DataFrame:
    """Find relative ``avg_price`` changes over ``threshold`` from the symbol's previous window."""
    lagged = symbol_time_series().scan(
        avg_prices,
        previous_start=previous("window_start"),
        previous_price=previous("avg_price"),
    )
    relative_change = F.col("avg_price") / F.col("previous_price") - 1
    return lagged.where(F.abs(relative_change) > threshold).drop("block")


def _previous_window_columns(spec: WindowSpec) -> dict[str, Column]:
    return {
        "previous_start": F.lag("window_start").over(spec),
        "previous_price": F.lag("price").over(spec),
    }
