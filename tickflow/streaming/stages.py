"""Streaming pipeline stages. Each reads a stream, writes its table and has its own checkpoint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.operators import refine, windows
from tickflow.operators.messages import encode, to_bronze
from tickflow.operators.windows import DEFAULT_WINDOW_CONFIG, WindowConfig
from tickflow.schemas import DEAD_LETTER_SCHEMA, SILVER
from tickflow.sources.tables import BatchTable
from tickflow.sources.topics import FolderTopic, Topic
from tickflow.streaming.batches import start_routed_writes
from tickflow.streaming.runtime import DRAIN, TriggerConfig, Sink, start, start_append

# Sessions are shuffled by symbol alone, so merge them locally first to limit skew from hot symbols.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

SLIDING_WINDOW = WindowConfig(seconds=120, slide_seconds=30)


def start_publisher(
    trades: DataFrame, topic: Topic, checkpoint: str, pace: TriggerConfig = DRAIN
) -> StreamingQuery:
    """Publish trades as they arrive, one message per trade."""
    if isinstance(topic, FolderTopic):
        Sink(topic.path, checkpoint).require_paired(trades.sparkSession)
    return start(
        trades, topic.stream_writer(encode(trades)), "publisher", checkpoint, pace
    )


def start_bronze(
    messages: DataFrame, sink: Sink, pace: TriggerConfig = DRAIN
) -> StreamingQuery:
    """Ingest all of a topic's messages without validation, so downstream tables can be rebuilt."""
    return start_append(to_bronze(messages), "bronze", sink, pace)


def start_silver(
    bronze: DataFrame, sink: Sink, pace: TriggerConfig = DRAIN
) -> StreamingQuery:
    """Parse Bronze payloads and append the trades that have a positive price."""
    return start_append(refine.to_silver(bronze), "silver", sink, pace)


def start_silver_with_errors(
    bronze: DataFrame, sink: Sink, pace: TriggerConfig = DRAIN, *, errors: str
) -> StreamingQuery:
    """Parse each Bronze payload once and route it to Silver, or to ``errors`` with a reason."""
    is_valid = F.col("reason").isNull()
    routes = (BatchTable(sink.path, SILVER), is_valid), (
        BatchTable(errors, DEAD_LETTER_SCHEMA),
        ~is_valid,
    )
    trades = refine.with_trade_columns(bronze, explained=True)
    trades = trades.withColumn("raw_payload", F.when(~is_valid, F.col("raw_payload")))
    return start_routed_writes(trades, "silver", routes, sink.checkpoint, pace)


def start_dead_letters(
    bronze: DataFrame, sink: Sink, pace: TriggerConfig = DRAIN
) -> StreamingQuery:
    """Append the rows that Silver rejects. If started later, it backfills from all of Bronze."""
    return start_append(refine.to_dead_letters(bronze), "errors", sink, pace)


def start_gold(
    silver: DataFrame,
    sink: Sink,
    pace: TriggerConfig = DRAIN,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> StreamingQuery:
    """Append each window once, when it closes. Late trades for a closed window are dropped."""
    return start_append(windows.to_gold(silver, windowing), "gold", sink, pace)


def start_sliding_gold(
    silver: DataFrame,
    sink: Sink,
    pace: TriggerConfig = DRAIN,
    windowing: WindowConfig = SLIDING_WINDOW,
) -> StreamingQuery:
    """Append moving averages and trade counts over sliding windows."""
    return start_append(
        windows.to_gold_with_counts(silver, windowing), "sliding_gold", sink, pace
    )


def start_sessions(
    silver: DataFrame, sink: Sink, pace: TriggerConfig = DRAIN, gap_seconds: int = 60
) -> StreamingQuery:
    """Append each session window once its symbol has had no trades for ``gap_seconds``."""
    sessions = windows.sessionize(silver, gap_seconds)
    return start_append(sessions, "sessions", sink, pace, _LOCAL_SESSION_MERGE_CONF)
