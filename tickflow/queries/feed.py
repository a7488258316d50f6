"""Queries that publish trades and stream them through the Bronze, Silver and Gold layers."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import messages, outliers
from tickflow.plans import publishing, reporting
from tickflow.queries.dataset import (
    BRONZE_TRADES,
    GOLD_HISTORY,
    OUTBOUND_TRADES,
    SILVER_TRADES,
    TRADE_MESSAGES,
)
from tickflow.schemas import BRONZE, DEAD_LETTER_SCHEMA, GOLD, SILVER
from tickflow.sources.object_store import ObjectStore
from tickflow.sources.scratch import new_run_dir
from tickflow.sources.tables import Table
from tickflow.sources.topics import FolderTopic, KafkaTopic
from tickflow.streaming import recovery, stages
from tickflow.streaming.day_close import DayClose
from tickflow.streaming.gate import DeliveryGate
from tickflow.streaming.lake import Lake
from tickflow.streaming.progress import BATCH_PROGRESS_SCHEMA, recording_progress
from tickflow.streaming.replay import build_delivery_filters, replay, replay_by_date
from tickflow.streaming.runtime import CONTINUOUS, Sink, running, wait

_log = logging.getLogger(__name__)

# Default ingest-time cutoffs for replays. Each falls mid-window, leaving that window open.
RESTART_AT = datetime(2025, 3, 5, 16, 0, 15, tzinfo=UTC)
DELIVERY_CUTOFFS = (
    datetime(2025, 3, 4, 16, 0, 15, tzinfo=UTC),
    datetime(2025, 3, 6, 8, 0, 15, tzinfo=UTC),
)


def publish_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each outbound trade as a keyless JSON message and return the parsed messages."""
    topic = FolderTopic(f"{new_run_dir(spark)}/topic")
    publishing.publish_trades(spark, OUTBOUND_TRADES.path(data_dir), topic)
    return messages.parse_messages(topic.read(spark))


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish outbound trades as a stream, checkpointed so that no file is sent twice."""
    sink = Sink.under(new_run_dir(spark), "topic")
    topic = FolderTopic(sink.path)
    wait(
        stages.start_publisher(
            OUTBOUND_TRADES.stream(spark, data_dir), topic, sink.checkpoint
        )
    )
    return messages.parse_messages(topic.read(spark))


def stream_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages into the append-only Bronze table without validation."""
    sink = Sink.under(new_run_dir(spark), "bronze")
    wait(stages.start_bronze(TRADE_MESSAGES.stream(spark, data_dir), sink))
    return Table(sink.path, BRONZE).read(spark)


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze into typed Silver trades, dropping those without a positive price."""
    sink = Sink.under(new_run_dir(spark), "silver")
    wait(stages.start_silver(BRONZE_TRADES.stream(spark, data_dir), sink))
    return Table(sink.path, SILVER).read(spark)


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze into Silver and a dead-letter table; return rejected rows with reasons."""
    run_dir = new_run_dir(spark)
    bronze_df = BRONZE_TRADES.stream(spark, data_dir)
    errors = Table(f"{run_dir}/errors", DEAD_LETTER_SCHEMA)
    wait(
        stages.start_silver_with_errors(
            bronze_df, Sink.under(run_dir, "silver"), errors=errors.path
        )
    )
    return errors.read(spark)


def stream_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Silver into mean price and total volume per symbol and closed 30-second window."""
    sink = Sink.under(new_run_dir(spark), "gold")
    wait(stages.start_gold(SILVER_TRADES.stream(spark, data_dir), sink))
    return _read_gold(spark, sink)


def stream_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run messages through Bronze, Silver and Gold as three chained streams."""
    lake = Lake.under(new_run_dir(spark))
    lake.run(TRADE_MESSAGES.stream(spark, data_dir))
    return _read_gold(spark, lake.gold)


def stream_validated_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all layers day by day, storing rejected rows and building Gold from valid trades only.

    The quality gate checks each daily batch, then individual price outliers are filtered out.
    """
    run_dir = new_run_dir(spark)
    quality_gate = DeliveryGate.under(
        f"{run_dir}/gate", deviations=outliers.STDDEV_THRESHOLD
    )
    lake = replace(Lake.under(run_dir), errors=f"{run_dir}/errors", gate=quality_gate)
    replay_by_date(
        spark, TRADE_MESSAGES.table(data_dir), "message_timestamp", lake.deliver
    )
    return _read_gold(spark, lake.gold)


def stream_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all layers day by day, writing each daily report once, after its last window closes."""
    run_dir = new_run_dir(spark)
    day_close = DayClose(Lake.under(run_dir), f"{run_dir}/report", f"{run_dir}/closes")
    source = TRADE_MESSAGES.table(data_dir)
    replay_by_date(
        spark, source, "message_timestamp", lambda df, day: day_close.run(df, day).log()
    )
    return day_close.report.read_or_empty(spark)


def stream_gold_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume Gold from Silver after checkpoint loss, without duplicating stored windows."""
    sink = Sink.under(new_run_dir(spark), "gold")
    recovery.salvage_gold(spark, GOLD_HISTORY.path(data_dir), sink.path)
    wait(recovery.start_resumed_gold(SILVER_TRADES.stream(spark, data_dir), sink))
    return recovery.read_with_origin(spark, sink.path)


def stream_restart(
    spark: SparkSession, data_dir: str, cutoff: datetime = RESTART_AT
) -> DataFrame:
    """Stop all three stages at ``cutoff`` and restart them without data loss or duplicates."""
    lake = Lake.under(new_run_dir(spark))
    replay(
        spark,
        TRADE_MESSAGES.table(data_dir),
        build_delivery_filters("message_timestamp", cutoff),
        lake.run,
    )
    return _read_gold(spark, lake.gold)


def stream_late_data(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Build Gold over several runs, including late trades only if their window is still open."""
    sink = Sink.under(new_run_dir(spark), "gold")
    replay(
        spark,
        SILVER_TRADES.table(data_dir),
        build_delivery_filters("ingest_timestamp", *cutoffs),
        lambda silver_df: wait(stages.start_gold(silver_df, sink)),
    )
    return _read_gold(spark, sink)


def publish_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbound trades, stream them through all layers and write the daily report."""
    run_dir = new_run_dir(spark)
    topic = FolderTopic(f"{run_dir}/topic")
    lake = Lake.under(run_dir)
    report_path = f"{run_dir}/report"
    publishing.publish_trades(spark, OUTBOUND_TRADES.path(data_dir), topic)
    lake.run(topic.stream(spark))
    reporting.write_daily_report(spark, lake.gold.path, report_path).log()
    return reporting.report_table(report_path).read_or_empty(spark)


def stream_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three stages concurrently until caught up and return metrics per micro-batch."""
    run_dir = new_run_dir(spark)
    metrics_table = Table(f"{run_dir}/metrics", BATCH_PROGRESS_SCHEMA)
    stage_queries = Lake.under(run_dir).start(
        TRADE_MESSAGES.stream(spark, data_dir), CONTINUOUS
    )
    with recording_progress(spark, metrics_table.path), running(
        stage_queries
    ) as active_queries:
        for query in active_queries:
            query.processAllAvailable()
    return metrics_table.read_or_empty(spark)


def broker_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish outbound trades and ingest the topic into Bronze from the earliest offset.

    Uses the broker in ``spark.tickflow.kafka.servers``, falling back to a directory if unset.
    """
    run_dir = new_run_dir(spark)
    topic = KafkaTopic.from_session(spark)
    if topic is None:
        _log.warning(
            "spark.tickflow.kafka.servers is not set, so a folder serves as the topic"
        )
        topic = FolderTopic(f"{run_dir}/topic")
    sink = Sink.under(run_dir, "bronze")
    publishing.publish_trades(spark, OUTBOUND_TRADES.path(data_dir), topic)
    wait(stages.start_bronze(topic.stream(spark), sink))
    return Table(sink.path, BRONZE).read(spark)


def object_store_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three stages with a separate bucket for each layer's table and checkpoint.

    Uses the buckets in ``spark.tickflow.store.buckets`` at ``spark.tickflow.store.endpoint``,
    falling back to directories if no endpoint is set.
    """
    if store := ObjectStore.from_session(spark):
        lake = Lake.in_buckets(spark, store)
    else:
        _log.warning(
            "spark.tickflow.store.endpoint is not set, so folders serve as the buckets"
        )
        lake = Lake.under(new_run_dir(spark))
    lake.run(TRADE_MESSAGES.stream(spark, data_dir))
    return _read_gold(spark, lake.gold)


def _read_gold(spark: SparkSession, sink: Sink) -> DataFrame:
    return Table(sink.path, GOLD).read_or_empty(spark)
