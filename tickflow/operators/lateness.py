"""Late-data analysis that simulates the Gold stream's watermark over stored Silver trades."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.times import MINUTE, floor_time, add_seconds, utc_date
from tickflow.operators.joins import lookup_join
from tickflow.operators.series import BlockedSeries, earlier_max
from tickflow.operators.windows import WATERMARK_DELAY_SECONDS, window_end, window_start
from tickflow.schemas import SILVER
from tickflow.sources.scratch import materialize


def find_late_trades(
    silver: DataFrame,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
    batch_seconds: int = MINUTE,
) -> DataFrame:
    """Return the trades whose window had already closed when their micro-batch started."""
    trades = _assign_batches(silver, batch_seconds)
    return (
        _with_high_water_mark(trades, _summarize_batches(trades))
        .where(_is_late(delay_seconds))
        .select(
            *SILVER.names,
            "window_end",
            add_seconds("high_water", -delay_seconds).alias("watermark"),
        )
    )


def compute_window_corrections(
    silver: DataFrame,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
    batch_seconds: int = MINUTE,
) -> DataFrame:
    """Return both the complete and the streamed aggregates for windows with late trades.

    The streamed price is null if every trade is late, in which case the window is absent from Gold.
    """
    trades = _assign_batches(silver, batch_seconds)
    is_on_time = ~_is_late(delay_seconds).eqNullSafe(True)
    return (
        _with_high_water_mark(trades, _summarize_batches(trades))
        .groupBy(window_start().alias("window_start"), "window_end", "symbol")
        .agg(
            F.avg("price").alias("moving_avg_price"),
            F.sum("volume").alias("total_volume"),
            F.avg(F.when(is_on_time, F.col("price"))).alias("streamed_price"),
            F.sum(F.when(is_on_time, F.col("volume"))).alias("streamed_volume"),
            F.count_if(~is_on_time).alias("late_trades"),
        )
        .where(F.col("late_trades") > 0)
    )


def evaluate_watermark_delays(
    silver: DataFrame, delays: Sequence[int], batch_seconds: int = MINUTE
) -> DataFrame:
    """Count the dropped trades and affected Gold rows for each candidate delay in seconds."""
    trades = _assign_batches(silver, batch_seconds)
    batches = _summarize_batches(trades)
    late_per_window = (
        _with_high_water_mark(trades, batches)
        .where(_is_late(min(delays)))
        .groupBy("window_end", "symbol")
        .agg(*[F.count_if(_is_late(delay)).alias(f"late_{delay}") for delay in delays])
    )
    delay_metrics = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.coalesce(F.sum(f"late_{delay}"), F.lit(0)).alias("late_trades"),
            F.count_if(F.col(f"late_{delay}") > 0).alias("affected_windows"),
        )
        for delay in delays
    ]
    late_share = F.try_divide("late_trades", batches.agg(F.sum("size")).scalar())
    return (
        late_per_window.agg(F.array(*delay_metrics).alias("costs"))
        .select(F.inline("costs"))
        .select(
            "delay_seconds",
            "late_trades",
            late_share.alias("late_share"),
            "affected_windows",
        )
    )


def _assign_batches(silver: DataFrame, batch_seconds: int) -> DataFrame:
    return silver.where(F.col("trade_timestamp").isNotNull()).withColumns(
        {
            "batch": floor_time("ingest_timestamp", batch_seconds),
            "window_end": window_end(),
        }
    )


def _summarize_batches(trades: DataFrame) -> DataFrame:
    max_event_time = F.max("trade_timestamp").alias("latest")
    return materialize(
        trades.groupBy("batch").agg(max_event_time, F.count("*").alias("size"))
    )


def _with_high_water_mark(trades: DataFrame, batches: DataFrame) -> DataFrame:
    """Add ``high_water``, the maximum event time across all earlier batches."""
    high_water_marks = BlockedSeries([], "batch", utc_date("batch")).scan(
        batches, high_water=earlier_max("latest")
    )
    return lookup_join(
        trades, high_water_marks.select("batch", "high_water"), ["batch"]
    )


def _is_late(delay_seconds: int) -> Column:
    return F.col("window_end") <= add_seconds("high_water", -delay_seconds)
