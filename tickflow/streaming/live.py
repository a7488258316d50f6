"""Tables maintained by streaming upserts as trades arrive.

Spark keeps the running aggregates in state and emits each changed row in full. Upserting full rows
is idempotent, so a replayed micro-batch does not double-count.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.times import HOUR, floor_time
from tickflow.operators import market, windows
from tickflow.operators.windows import DEFAULT_WINDOW_CONFIG, WindowConfig
from tickflow.plans.merges import WINDOW_KEY, upsert
from tickflow.schemas import GOLD_WITH_COUNT_SCHEMA, schema
from tickflow.sources.versioned import VersionedTable
from tickflow.streaming.batches import start_foreach_batch
from tickflow.streaming.runtime import DRAIN, TriggerConfig, Sink

LATEST_PRICE_SCHEMA = schema(
    symbol="string",
    last_price="double",
    last_trade_time="timestamp",
    trade_count="long",
)

# Determines the partition layout, so it cannot change once the table has rows.
_NUM_SYMBOL_BUCKETS = 4


def get_live_gold_table(path: str) -> VersionedTable:
    """Return the ``start_live_gold`` table at ``path``, partitioned by hour in epoch seconds."""
    return VersionedTable(
        path, schema(GOLD_WITH_COUNT_SCHEMA, window_hour="long"), "window_hour"
    )


def get_latest_price_table(path: str) -> VersionedTable:
    """Return the ``start_latest_prices`` table at ``path``."""
    return VersionedTable(path, schema(LATEST_PRICE_SCHEMA, bucket="integer"), "bucket")


def start_live_gold(
    silver: DataFrame,
    sink: Sink,
    pace: TriggerConfig = DRAIN,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> StreamingQuery:
    """Upsert Gold windows, including open ones, rewriting only the affected hourly partitions."""
    sink.require_paired(silver.sparkSession)
    gold = windows.to_gold_with_counts(silver, windowing)
    gold_with_hour = gold.withColumn(
        "window_hour", F.unix_seconds(floor_time("window_start", HOUR))
    )
    batch_handler = partial(_upsert_batch, get_live_gold_table(sink.path), WINDOW_KEY)
    return start_foreach_batch(
        gold_with_hour, "live_gold", batch_handler, sink.checkpoint, pace, mode="update"
    )


def start_latest_prices(
    silver: DataFrame, sink: Sink, pace: TriggerConfig = DRAIN
) -> StreamingQuery:
    """Upsert each symbol's latest trade. Nothing is dropped as late; state is one row per symbol."""
    sink.require_paired(silver.sparkSession)
    bucket = F.pmod(F.hash("symbol"), F.lit(_NUM_SYMBOL_BUCKETS))
    latest_prices = market.latest_prices(silver).withColumn("bucket", bucket)
    batch_handler = partial(
        _upsert_batch, get_latest_price_table(sink.path), ["symbol"]
    )
    return start_foreach_batch(
        latest_prices,
        "latest_prices",
        batch_handler,
        sink.checkpoint,
        pace,
        mode="update",
    )


def _upsert_batch(
    table: VersionedTable, keys: Sequence[str], batch: DataFrame, batch_id: int
) -> None:
    upsert(table, batch, keys, f"batch-{batch_id}")
