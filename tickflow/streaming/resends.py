"""A Gold stream that deduplicates resent trades."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickflow.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    WindowConfig,
    to_deduplicated_gold,
)
from tickflow.streaming.runtime import DRAIN, TriggerConfig, Sink, start_append


def start_deduplicated_gold(
    silver: DataFrame,
    sink: Sink,
    pace: TriggerConfig = DRAIN,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> StreamingQuery:
    """Append closed windows, deduplicating trades that differ only in ingest time.

    Spark keeps each open window's distinct trades in state and evicts them when the window closes.
    """
    return start_append(
        to_deduplicated_gold(silver, windowing), "deduplicated_gold", sink, pace
    )
