"""Per-trade metrics computed from preceding trades.

A symbol's trades are sorted only within one-second slices, and each slice is seeded with the totals
of the preceding full slices, so a hot symbol spreads over many tasks. Every window frame over
trades starts at a slice boundary: Spark sums those in linear time, whereas it recomputes a sliding
frame for each row.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickflow.functions.times import (
    MICROS_PER_SECOND,
    floor_time,
    micros_into_period,
    add_seconds,
    utc_date,
)
from tickflow.operators.joins import lookup_join
from tickflow.operators.market import filter_priced_trades
from tickflow.operators.series import (
    BlockedSeries,
    previous,
    running_sum,
    with_lookback,
)
from tickflow.operators.windows import WINDOW_SECONDS, window_end

_SLICE_SECONDS = 1

# All slices in a bucket (the "lane" column) go to one task. Only the last one is shuffled twice.
_SLICES_PER_BUCKET = 10


def running_vwap(silver: DataFrame) -> DataFrame:
    """Return each trade with its symbol's cumulative volume and VWAP for the UTC day."""
    trades = (
        filter_priced_trades(silver)
        .where(F.col("volume") > 0)
        .withColumn("amount", F.col("price") * F.col("volume"))
        .withColumn("day", utc_date("trade_timestamp"))
    )
    daily_series = BlockedSeries(["symbol", "day"], "trade_timestamp", _slice_start())
    totals = {
        "total_weight": running_sum("volume"),
        "total_amount": running_sum("amount"),
    }
    return daily_series.scan(trades, **totals).select(
        "trade_id",
        "symbol",
        "price",
        "volume",
        "trade_timestamp",
        F.col("total_weight").alias("running_volume"),
        (F.col("total_amount") / F.col("total_weight")).alias("running_vwap"),
    )


def trailing_average(silver: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Return each trade with its symbol's trade count and mean price over the last ``seconds``."""
    return _trailing_totals(filter_priced_trades(silver), seconds).select(
        "trade_id",
        "symbol",
        "price",
        "trade_timestamp",
        F.col("total_weight").alias("trailing_count"),
        (F.col("total_amount") / F.col("total_weight")).alias("trailing_avg_price"),
    )


def compare_to_last_window(silver: DataFrame) -> DataFrame:
    """Divide each trade's price by the mean of its symbol's last completed window, however old."""
    trades = filter_priced_trades(silver).withColumn("window_end", window_end())
    means = trades.groupBy("symbol", "window_end").agg(F.avg("price").alias("mean"))
    history = BlockedSeries(["symbol"], "window_end", utc_date("window_end"))
    references = history.scan(
        means, reference_end=previous("window_end"), reference_price=previous("mean")
    )
    return lookup_join(
        trades, references.drop("mean", "block"), ["symbol", "window_end"]
    ).select(
        "trade_id",
        "symbol",
        "price",
        "trade_timestamp",
        "reference_end",
        "reference_price",
        (F.col("price") / F.col("reference_price")).alias("price_ratio"),
    )


def _slice_start() -> Column:
    return floor_time("trade_timestamp", _SLICE_SECONDS)


def _trailing_totals(trades: DataFrame, seconds: int) -> DataFrame:
    """Compute each trade's trailing count and price sum over the last ``seconds``.

    The window has three parts: the current slice up to the trade, the preceding full slices, and
    the tail of the oldest slice. Each price is replicated to the slice ``seconds`` later to supply
    that tail. The full slices are pre-aggregated into one row at offset -1. Nothing is subtracted,
    so an extreme price leaves no rounding error once it falls out of the window.
    """
    is_trade = F.col("weight").isNull()
    is_replica = F.col("lent_price").isNotNull()
    offset = F.when(
        is_trade, micros_into_period("trade_timestamp", _SLICE_SECONDS)
    ).otherwise(-1)
    trade_time = F.timestamp_micros(F.unix_micros("window_start") + F.col("offset"))

    slice_spec = Window.partitionBy("lane", "symbol", "window_start")
    prefix_frame = slice_spec.orderBy("offset")
    suffix_frame = slice_spec.orderBy(F.desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    prefix_totals = {
        "total_weight": F.sum(F.coalesce("weight", F.lit(1))).over(prefix_frame),
        "total_amount": F.sum("price").over(prefix_frame),
    }
    suffix_totals = {
        "total_weight": F.count("lent_price").over(suffix_frame),
        "total_amount": F.coalesce(F.sum("lent_price").over(suffix_frame), F.lit(0)),
    }
    return (
        _repartition_by_bucket(trades, _full_slice_totals(trades, seconds), seconds)
        .withColumns({"window_start": _slice_start(), "offset": offset})
        .withColumns(prefix_totals)
        .where(F.col("offset") >= 0)
        .withColumn("lent_price", F.explode(F.array(F.lit(None), "price")))
        .withColumn("trade_id", F.when(~is_replica, F.col("trade_id")))
        .withColumn(
            "window_start",
            add_seconds("window_start", is_replica.cast("int") * seconds),
        )
        .where(_bucket_key("window_start", seconds) == F.col("lane"))
        .withColumns(
            {name: F.col(name) + subtotal for name, subtotal in suffix_totals.items()}
        )
        .where(~is_replica)
        .withColumn("trade_timestamp", trade_time)
    )


def _full_slice_totals(trades: DataFrame, seconds: int) -> DataFrame:
    """For each slice, aggregate the full slices that start less than ``seconds`` before it.

    ``weight`` is the trade count and ``price`` is the sum of the prices. Slices with no trades in
    that lookback range are omitted.
    """

    def sum_preceding_slices(spec: WindowSpec) -> dict[str, Column]:
        frame = spec.rangeBetween(1 - seconds * MICROS_PER_SECOND, -1)
        return {name: F.sum(name).over(frame) for name in ("weight", "price")}

    slices = trades.groupBy("symbol", _slice_start().alias("window_start")).agg(
        F.count("*").alias("weight"), F.sum("price").alias("price")
    )
    return (
        with_lookback(slices, seconds, sum_preceding_slices)
        .where(F.col("weight").isNotNull())
        .withColumnRenamed("window_start", "trade_timestamp")
    )


def _bucket_key(slice_start: Column | str, seconds: int) -> Column:
    """Return a partition key that co-locates a short run of slices spaced ``seconds`` apart.

    Each slice in the run replicates its prices to the next.
    """
    period = floor_time(slice_start, _SLICES_PER_BUCKET * seconds)
    return F.unix_micros(period) + micros_into_period(slice_start, seconds)


def _repartition_by_bucket(
    trades: DataFrame, slice_totals: DataFrame, seconds: int
) -> DataFrame:
    """Union trades with slice totals and repartition by symbol and bucket (``lane``).

    Trades in a bucket's last slice are also copied, without their ids, to the next bucket, so
    replicating prices needs no further shuffle.
    """
    start, shift = _slice_start(), F.col("ahead")
    is_last_slice = _bucket_key(start, seconds) != _bucket_key(
        add_seconds(start, seconds), seconds
    )
    shifts = F.when(is_last_slice, F.lit([0, seconds])).otherwise(F.lit([0]))
    bucket = _bucket_key(add_seconds(start, shift), seconds)
    return (
        trades.select("trade_id", "symbol", "price", "trade_timestamp")
        .withColumn("ahead", F.explode(shifts))
        .withColumn("trade_id", F.when(shift == 0, F.col("trade_id")))
        .unionByName(
            slice_totals.withColumn("ahead", F.lit(0)), allowMissingColumns=True
        )
        .repartition("symbol", bucket)
        .withColumn("lane", bucket)
    )
