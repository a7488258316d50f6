"""Reports and time series from the stored Gold windows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import correlation, history, reports, smoothing
from tickflow.plans import reporting
from tickflow.queries.dataset import GOLD_HISTORY, LISTED_SYMBOLS
from tickflow.sources.scratch import new_run_dir

LAST_REPORT_AT = datetime(2025, 3, 4, tzinfo=UTC)


def gold_freshness(
    spark: SparkSession, data_dir: str, since: datetime = LAST_REPORT_AT
) -> DataFrame:
    """Check whether each symbol has new Gold windows since the last report."""
    return reports.freshness(GOLD_HISTORY.read(spark, data_dir), since)


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that Gold has data, then write the end-of-day report per day and symbol."""
    report_path = f"{new_run_dir(spark)}/report"
    reporting.write_daily_report(spark, GOLD_HISTORY.path(data_dir), report_path).log()
    return reporting.report_table(report_path).read_or_empty(spark)


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily volume by symbol, by asset class and overall."""
    listings_df = LISTED_SYMBOLS.read(spark, data_dir)
    return reports.volume_rollup(GOLD_HISTORY.read(spark, data_dir), listings_df)


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's five biggest gainers and losers."""
    return reports.top_movers(GOLD_HISTORY.read(spark, data_dir))


def daily_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report realized volatility and maximum drawdown per symbol and day."""
    return reports.daily_risk(GOLD_HISTORY.read(spark, data_dir))


def gold_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling five-minute price mean, standard deviation and range per symbol."""
    return history.rolling_stats(GOLD_HISTORY.read(spark, data_dir))


def gold_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each symbol's prices with a fast and a slow exponential moving average."""
    return smoothing.compute_price_emas(GOLD_HISTORY.read(spark, data_dir))


def gold_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill prices across short gaps in Gold to get a regular time series for charts."""
    return history.fill_gaps(GOLD_HISTORY.read(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag windows with more than three times the symbol's recent average volume."""
    return history.volume_spikes(GOLD_HISTORY.read(spark, data_dir))


def symbol_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of 30-second returns for each pair of symbols."""
    return correlation.pairwise_correlations(GOLD_HISTORY.read(spark, data_dir))


def comoving_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components, using strongly correlated pairs as edges."""
    return correlation.find_correlated_groups(GOLD_HISTORY.read(spark, data_dir))
