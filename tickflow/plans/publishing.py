"""Batch publishing of a trades table to a topic."""

from pyspark.sql import SparkSession

from tickflow.operators import messages
from tickflow.schemas import TRADE_SCHEMA
from tickflow.sources.tables import Table
from tickflow.sources.topics import Topic


def publish_trades(spark: SparkSession, trades: str, topic: Topic) -> None:
    """Publish one message per trade, in parallel across tasks.

    Topics are append-only, so a rerun publishes duplicates. ``stages.start_publisher`` uses a
    checkpoint to publish only new trades.
    """
    topic.publish(messages.encode(Table(trades, TRADE_SCHEMA).read(spark)))
