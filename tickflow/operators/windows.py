"""Silver to Gold: aggregations per symbol and event-time window.

In streaming mode, a window is emitted and its state evicted once the watermark passes its end. In
batch mode, the watermark has no effect and every window is emitted. All metrics are partially
aggregated before the shuffle, which mitigates skew from hot symbols.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.times import floor_time, add_seconds
from tickflow.schemas import GOLD, TRADE_SCHEMA

WINDOW_SECONDS = 30
WATERMARK_DELAY_SECONDS = 30


@dataclass(frozen=True)
class WindowConfig:
    """Epoch-aligned windows of length ``seconds``: tumbling, or sliding if ``slide_seconds`` is set.

    The watermark lags the maximum trade time across all symbols by ``delay_seconds``.
    """

    seconds: int = WINDOW_SECONDS
    delay_seconds: int = WATERMARK_DELAY_SECONDS
    slide_seconds: int | None = None

    def window(self) -> Column:
        slide = self.slide_seconds or self.seconds
        return F.window(
            "trade_timestamp", f"{self.seconds} seconds", f"{slide} seconds"
        )


DEFAULT_WINDOW_CONFIG = WindowConfig()


def window_start(timestamp: Column | str = "trade_timestamp") -> Column:
    """Return the start of the default Gold window containing ``timestamp``."""
    return floor_time(timestamp, WINDOW_SECONDS)


def window_end(timestamp: Column | str = "trade_timestamp") -> Column:
    """Return the end of the default Gold window containing ``timestamp``."""
    return add_seconds(window_start(timestamp), WINDOW_SECONDS)


def to_gold(
    silver: DataFrame, config: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Compute unweighted mean price and total volume per window and symbol, duplicates included."""
    return to_gold_with_counts(silver, config).select(GOLD.names)


def to_gold_with_counts(
    silver: DataFrame,
    config: WindowConfig = DEFAULT_WINDOW_CONFIG,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Build Gold with a trade count to support rollups, plus any ``extra`` aggregates."""
    grouped = _with_watermark(silver, config.delay_seconds).groupBy(
        config.window(), "symbol"
    )
    return _flatten_window(grouped.agg(*_gold_aggregates(), *extra))


def to_deduplicated_gold(
    silver: DataFrame, config: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Build Gold with trade counts, deduplicating rows that differ only in ingest time.

    Uses an aggregation because streaming ``dropDuplicates`` would shuffle all duplicates of a trade
    to one task, and would drop a trade behind the watermark even if its window is still open.
    """
    grouped_by_trade = _with_watermark(silver, config.delay_seconds).groupBy(
        config.window(), *TRADE_SCHEMA.names[:-1], F.unix_micros("trade_timestamp")
    )
    return _flatten_window(
        grouped_by_trade.count().groupBy("window", "symbol").agg(*_gold_aggregates())
    )


def to_gold_by_window_size(silver: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Build Gold with trade counts for several window sizes (in seconds) in a single pass."""
    pre_aggregated = (
        silver.where(F.col("trade_timestamp").isNotNull())
        .groupBy(
            floor_time("trade_timestamp", math.gcd(*sizes)).alias("start"), "symbol"
        )
        .agg(
            F.sum("price").alias("prices"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("trades"),
        )
    )
    rollup_windows = F.array(
        *[
            F.struct(F.lit(size), floor_time("start", size).alias("start"))
            for size in sizes
        ]
    )
    return (
        pre_aggregated.select(
            "*", F.inline(rollup_windows).alias("window_seconds", "window_start")
        )
        .withColumn("window_end", add_seconds("window_start", F.col("window_seconds")))
        .groupBy("window_seconds", "window_start", "window_end", "symbol")
        .agg(
            (F.sum("prices") / F.sum("trades")).alias("moving_avg_price"),
            F.sum("volume").alias("total_volume"),
            F.sum("trades").alias("trade_count"),
        )
    )


def sessionize(
    silver: DataFrame, gap_seconds: int, delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Aggregate trades into sessions per symbol, each ending ``gap_seconds`` after its last trade."""
    return (
        _with_watermark(silver, delay_seconds)
        .groupBy(
            "symbol", F.session_window("trade_timestamp", f"{gap_seconds} seconds")
        )
        .agg(*_gold_aggregates())
        .select(
            "symbol",
            F.col("session_window.start").alias("session_start"),
            F.col("session_window.end").alias("session_end"),
            "trade_count",
            "total_volume",
        )
    )


def _with_watermark(silver: DataFrame, delay_seconds: int) -> DataFrame:
    timestamped = silver.where(F.col("trade_timestamp").isNotNull())
    return timestamped.withWatermark("trade_timestamp", f"{delay_seconds} seconds")


def _gold_aggregates() -> list[Column]:
    return [
        F.avg("price").alias("moving_avg_price"),
        F.sum("volume").alias("total_volume"),
        F.count("price").alias("trade_count"),
    ]


def _flatten_window(df: DataFrame) -> DataFrame:
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return df.select(*bounds, *df.drop("window").columns)
