"""Market statistics per symbol and period, aggregated from Silver trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.prices import is_tradable
from tickflow.functions.times import HOUR, MINUTE, floor_time, utc_date
from tickflow.operators.medians import median_price
from tickflow.operators.series import top_n_per_group
from tickflow.sources.scratch import materialize


def filter_priced_trades(silver: DataFrame) -> DataFrame:
    """Keep trades with a symbol, a trade timestamp and a finite, positive price."""
    return _filter_with_symbol_and_time(silver).where(is_tradable())


def ohlc_bars(silver: DataFrame, bar_seconds: int = MINUTE) -> DataFrame:
    """Compute OHLC bars per symbol, with volume and volume-weighted average price (VWAP)."""
    sort_key = F.struct("trade_timestamp", "ingest_timestamp", "price")
    volume = F.sum(_volume_weight())
    vwap = F.try_divide(F.sum(F.col("price") * _volume_weight()), volume)
    # Clamp VWAP so rounding error cannot push it outside the bar's price range.
    clamped_vwap = F.least(F.greatest(vwap, F.min("price")), F.max("price"))
    return (
        filter_priced_trades(silver)
        .groupBy(
            floor_time("trade_timestamp", bar_seconds).alias("bar_start"), "symbol"
        )
        .agg(
            F.min(sort_key)["price"].alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max(sort_key)["price"].alias("close_price"),
            F.count("*").alias("trade_count"),
            volume.alias("traded_volume"),
            F.when(volume > 0, clamped_vwap).alias("vwap"),
        )
    )


def daily_summary(silver: DataFrame) -> DataFrame:
    """Compute trade count, mean, exact median, volume, turnover and VWAP per symbol and day."""
    keys = ["trade_date", "symbol"]
    price_levels = materialize(
        filter_priced_trades(silver)
        .groupBy(utc_date("trade_timestamp").alias("trade_date"), "symbol", "price")
        .agg(F.count("*").alias("trades"), F.sum(_volume_weight()).alias("volume"))
    )
    totals = price_levels.groupBy(*keys).agg(
        F.sum("trades").alias("trade_count"),
        (F.sum(F.col("price") * F.col("trades")) / F.sum("trades")).alias("avg_price"),
        F.sum("volume").alias("traded_volume"),
        F.sum(F.col("price") * F.col("volume")).alias("turnover"),
    )
    return totals.join(median_price(price_levels, keys), keys).select(
        *keys,
        "trade_count",
        "avg_price",
        "median_price",
        "traded_volume",
        "turnover",
        F.try_divide("turnover", "traded_volume").alias("vwap"),
    )


def top_symbols(silver: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` symbols by volume in each hour, with their share of hourly volume."""
    volumes = materialize(
        _filter_with_symbol_and_time(silver)
        .where(F.col("volume") > 0)
        .groupBy(floor_time("trade_timestamp", HOUR).alias("hour_start"), "symbol")
        .agg(F.sum("volume").alias("traded_volume"))
    )
    hourly_totals = volumes.groupBy("hour_start").agg(
        F.sum("traded_volume").alias("hour_volume")
    )
    order_by = [F.desc("traded_volume"), "symbol"]
    return (
        top_n_per_group(volumes, ["hour_start"], order_by, n, "volume_rank")
        .join(hourly_totals, "hour_start")
        .withColumn("volume_share", F.col("traded_volume") / F.col("hour_volume"))
        .select("hour_start", "volume_rank", "symbol", "traded_volume", "volume_share")
    )


def latest_prices(silver: DataFrame) -> DataFrame:
    """Return each symbol's latest price by event time, not arrival, for batch or streaming input."""
    latest_trade = F.max(F.struct("trade_timestamp", "ingest_timestamp", "price"))
    return (
        filter_priced_trades(silver)
        .groupBy("symbol")
        .agg(
            latest_trade["price"].alias("last_price"),
            latest_trade["trade_timestamp"].alias("last_trade_time"),
            F.count("*").alias("trade_count"),
        )
    )


def _filter_with_symbol_and_time(silver: DataFrame) -> DataFrame:
    return silver.where(
        F.col("symbol").isNotNull() & F.col("trade_timestamp").isNotNull()
    )


def _volume_weight() -> Column:
    """Return the volume as a weight, treating null and negative values as 0."""
    return F.greatest("volume", F.lit(0))
