"""Market metrics that require trade-level Silver data."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import market, per_trade, sketches
from tickflow.queries.dataset import SILVER_TRADES


def ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLC bars with volume and volume-weighted average price (VWAP)."""
    return market.ohlc_bars(SILVER_TRADES.read(spark, data_dir))


def daily_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics not derivable from Gold: trade count, mean, median and turnover."""
    return market.daily_summary(SILVER_TRADES.read(spark, data_dir))


def top_symbols_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five symbols by volume per hour, with their share of the total."""
    return market.top_symbols(SILVER_TRADES.read(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per symbol, giving price bands that are robust to outliers."""
    return sketches.price_quantiles(SILVER_TRADES.read(spark, data_dir))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative volume and VWAP at each trade, per symbol and day."""
    return per_trade.running_vwap(SILVER_TRADES.read(spark, data_dir))


def trailing_price_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 30-second mean price at each trade, per symbol."""
    return per_trade.trailing_average(SILVER_TRADES.read(spark, data_dir))


def trade_vs_last_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's price with the mean of its symbol's last completed window."""
    return per_trade.compare_to_last_window(SILVER_TRADES.read(spark, data_dir))
