"""Monitoring queries for feed latency, completeness and consumer lag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickflow.functions.times import DAY, HOUR, MINUTE
from tickflow.operators import lateness, messages, monitoring, offsets, sketches
from tickflow.plans import reporting
from tickflow.queries.dataset import (
    BRONZE_TRADES,
    CONSUMER_COMMITS,
    SILVER_TRADES,
    TRADE_MESSAGES,
)
from tickflow.sources.scratch import new_run_dir

CANDIDATE_DELAYS = (0, 10, 30, MINUTE, 5 * MINUTE, HOUR, DAY)


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure throughput and delivery latency per ingest minute."""
    return monitoring.ingest_metrics(SILVER_TRADES.read(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery latency per ingest hour."""
    return sketches.latency_percentiles(SILVER_TRADES.read(spark, data_dir))


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trade IDs per hour, per day and overall from stored hourly sketches."""
    output_path = f"{new_run_dir(spark)}/id_sketches"
    sketch_table = reporting.write_id_sketches(
        spark, SILVER_TRADES.path(data_dir), output_path
    )
    return sketches.estimate_distinct_trades(sketch_table.read(spark))


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential hot keys: symbols with at least 2% of a day's traffic."""
    return monitoring.find_heavy_hitters(SILVER_TRADES.read(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect Bronze ingestion gaps longer than a minute and measure the burst after each."""
    return monitoring.detect_outages(BRONZE_TRADES.read(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts: rejected, missing event time, in an open window or in Gold."""
    return monitoring.reconcile_row_counts(
        messages.to_bronze(TRADE_MESSAGES.read(spark, data_dir))
    )


def layer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze messages not yet processed by Silver, per five-minute window."""
    commits_df = CONSUMER_COMMITS.read(spark, data_dir)
    return offsets.compute_backlog(TRADE_MESSAGES.read(spark, data_dir), commits_df)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag per consumer group and topic partition."""
    commits_df = CONSUMER_COMMITS.read(spark, data_dir)
    return offsets.consumer_lag(TRADE_MESSAGES.read(spark, data_dir), commits_df)


def consumer_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure latency from message arrival to offset commit, per consumer group and hour."""
    commits_df = CONSUMER_COMMITS.read(spark, data_dir)
    return offsets.consumer_latency(TRADE_MESSAGES.read(spark, data_dir), commits_df)


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List consumer offset rewinds, which explain lag spikes and duplicate rows."""
    return offsets.detect_rewinds(CONSUMER_COMMITS.read(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the topic, which indicate message loss."""
    return offsets.find_offset_gaps(TRADE_MESSAGES.read(spark, data_dir))


def late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List late trades that a Gold stream with a one-minute trigger would silently drop."""
    return lateness.find_late_trades(SILVER_TRADES.read(spark, data_dir))


def gold_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed and corrected values for Gold rows left wrong or missing by late trades."""
    return lateness.compute_window_corrections(SILVER_TRADES.read(spark, data_dir))


def watermark_delay_tuning(
    spark: SparkSession, data_dir: str, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count dropped trades and affected Gold rows for each candidate watermark delay."""
    return lateness.evaluate_watermark_delays(
        SILVER_TRADES.read(spark, data_dir), delays
    )
