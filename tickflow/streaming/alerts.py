"""Alerts on price jumps between a symbol's consecutive closed windows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.operators import history, market, windows
from tickflow.schemas import schema
from tickflow.sources.scratch import cached
from tickflow.sources.tables import BatchTable
from tickflow.streaming.batches import BatchStateStore, start_foreach_batch
from tickflow.streaming.runtime import DRAIN, TriggerConfig, Sink

_WINDOW_AVG_SCHEMA = schema(
    window_start="timestamp", symbol="string", avg_price="double"
)
PRICE_JUMP_SCHEMA = schema(
    _WINDOW_AVG_SCHEMA, previous_start="timestamp", previous_price="double"
)


@dataclass(frozen=True)
class PriceJumpDetector:
    """Compares each newly closed window with the symbol's previous one, within and across batches.

    Each symbol's latest window is stored in a table under the checkpoint directory rather than in
    per-key state, so a symbol's backlog of windows need not be processed by a single task.
    """

    sink: Sink
    threshold: float

    @property
    def alerts(self) -> BatchTable:
        return BatchTable(self.sink.path, PRICE_JUMP_SCHEMA)

    @property
    def last_windows(self) -> BatchStateStore:
        return BatchStateStore(
            f"{self.sink.checkpoint}/last_windows", _WINDOW_AVG_SCHEMA
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write alerts for this micro-batch's closed windows and save each symbol's latest window."""
        with cached(batch_df) as closed_windows:
            avg_prices = closed_windows.unionByName(
                self.last_windows.received(batch_df.sparkSession, batch_id)
            )
            latest_windows = avg_prices.groupBy("symbol").agg(
                F.max("window_start").alias("window_start"),
                F.max_by("avg_price", "window_start").alias("avg_price"),
            )
            self.last_windows.hand_on(latest_windows, batch_id)
            if not closed_windows.isEmpty():
                self.alerts.append_once(
                    history.detect_price_jumps(avg_prices, self.threshold), batch_id
                )


def start_price_jumps(
    silver: DataFrame, sink: Sink, pace: TriggerConfig = DRAIN, threshold: float = 0.02
) -> StreamingQuery:
    """Start a stream that alerts on relative price moves above ``threshold`` between closed windows."""
    sink.require_paired(silver.sparkSession)
    gold = windows.to_gold(market.filter_priced_trades(silver))
    avg_prices = gold.withColumnRenamed("moving_avg_price", "avg_price").select(
        _WINDOW_AVG_SCHEMA.names
    )
    detector = PriceJumpDetector(sink, threshold)
    return start_foreach_batch(
        avg_prices, "price_jumps", detector.handle, sink.checkpoint, pace
    )
