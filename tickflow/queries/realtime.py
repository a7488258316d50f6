"""Streaming queries for sliding and session windows, live tables, alerts and quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.plans.reporting import report_table
from tickflow.plans.screening import write_baseline
from tickflow.queries.dataset import CLOCK_FAULT_TRADES, GOLD_HISTORY, SILVER_TRADES
from tickflow.queries.feed import RESTART_AT
from tickflow.schemas import GOLD_WITH_COUNT_SCHEMA, GOLD, SESSION_SCHEMA
from tickflow.sources.scratch import new_run_dir
from tickflow.sources.tables import BatchTable, Table
from tickflow.streaming import alerts, live, reports, resends, screening, stages
from tickflow.streaming.gate import GATE_RESULT_SCHEMA, DeliveryGate
from tickflow.streaming.replay import build_delivery_filters, replay, replay_by_date
from tickflow.streaming.runtime import Sink, wait


def stream_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a moving average over two-minute windows that slide every 30 seconds."""
    sink = Sink.under(new_run_dir(spark), "sliding_gold")
    wait(stages.start_sliding_gold(SILVER_TRADES.stream(spark, data_dir), sink))
    return Table(sink.path, GOLD_WITH_COUNT_SCHEMA).read(spark)


def stream_dedup_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Gold aggregates after deduplicating resent trades."""
    sink = Sink.under(new_run_dir(spark), "deduplicated_gold")
    wait(resends.start_deduplicated_gold(SILVER_TRADES.stream(spark, data_dir), sink))
    return Table(sink.path, GOLD_WITH_COUNT_SCHEMA).read(spark)


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit per-symbol session windows, each closed by a one-minute inactivity gap."""
    sink = Sink.under(new_run_dir(spark), "sessions")
    wait(stages.start_sessions(SILVER_TRADES.stream(spark, data_dir), sink))
    return Table(sink.path, SESSION_SCHEMA).read(spark)


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a symbol's average price moves more than 2% between consecutive closed windows."""
    sink = Sink.under(new_run_dir(spark), "price_jumps")
    wait(alerts.start_price_jumps(SILVER_TRADES.stream(spark, data_dir), sink))
    return (
        BatchTable(sink.path, alerts.PRICE_JUMP_SCHEMA)
        .read_or_empty(spark)
        .drop("batch_id")
    )


def stream_gold_live(
    spark: SparkSession, data_dir: str, cutoff: datetime = RESTART_AT
) -> DataFrame:
    """Maintain a live Gold table, including open windows, across a restart."""
    sink = Sink.under(new_run_dir(spark), "live_gold")
    replay(
        spark,
        SILVER_TRADES.table(data_dir),
        build_delivery_filters("ingest_timestamp", cutoff),
        lambda silver: wait(live.start_live_gold(silver, sink)),
    )
    return (
        live.get_live_gold_table(sink.path)
        .read(spark)
        .select(GOLD_WITH_COUNT_SCHEMA.names)
    )


def stream_latest_price(
    spark: SparkSession, data_dir: str, cutoff: datetime = RESTART_AT
) -> DataFrame:
    """Track the latest trade per symbol, without regressing on late data or a restart."""
    sink = Sink.under(new_run_dir(spark), "latest_prices")
    replay(
        spark,
        SILVER_TRADES.table(data_dir),
        build_delivery_filters("ingest_timestamp", cutoff),
        lambda silver: wait(live.start_latest_prices(silver, sink)),
    )
    return (
        live.get_latest_price_table(sink.path)
        .read(spark)
        .select(live.LATEST_PRICE_SCHEMA.names)
    )


def stream_outlier_quarantine(
    spark: SparkSession, data_dir: str, cutoff: datetime = RESTART_AT
) -> DataFrame:
    """Screen trades ingested at or after ``cutoff`` against a baseline of earlier trades."""
    run_dir = new_run_dir(spark)
    baseline_path = f"{run_dir}/baseline"
    sink = Sink.under(run_dir, "kept")
    quarantine_path = f"{run_dir}/quarantine"
    write_baseline(spark, SILVER_TRADES.path(data_dir), baseline_path, before=cutoff)
    incoming_df = SILVER_TRADES.stream(spark, data_dir).where(
        F.col("ingest_timestamp") >= cutoff
    )
    wait(
        screening.start_outlier_quarantine(
            incoming_df, baseline_path, sink, quarantine_path
        )
    )
    accepted_df, quarantined_df = (
        Table(path, screening.SCREENED_SCHEMA).read(spark)
        for path in (sink.path, quarantine_path)
    )
    return accepted_df.union(quarantined_df)


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each ingest date as one delivery, block those that fail, and return the gate log."""
    gate = DeliveryGate.under(new_run_dir(spark))
    replay_by_date(
        spark, SILVER_TRADES.table(data_dir), "ingest_timestamp", gate.deliver
    )
    return gate.log.read_or_empty(spark).select(GATE_RESULT_SCHEMA.names)


def stream_clock_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Gold without future-dated trades, which would advance the watermark too early."""
    run_dir = new_run_dir(spark)
    gold_sink = Sink.under(run_dir, "gold")
    quarantine_sink = Sink.under(run_dir, "ahead_of_clock")
    wait(
        *screening.start_clock_guard(
            CLOCK_FAULT_TRADES.stream(spark, data_dir), gold_sink, quarantine_sink
        )
    )
    return Table(gold_sink.path, GOLD).read(spark)


def stream_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily report incrementally by overwriting dates that have new Gold windows."""
    sink = Sink.under(new_run_dir(spark), "report")
    gold_table = GOLD_HISTORY.table(data_dir)
    wait(reports.start_report_refresh(gold_table.stream(spark), gold_table.path, sink))
    return report_table(sink.path).read_or_empty(spark)
