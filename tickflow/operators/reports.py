"""End-of-day reports from Gold. A window belongs to the UTC day on which it starts."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.times import utc_date
from tickflow.operators.history import filter_priced_windows
from tickflow.operators.series import top_n_per_group
from tickflow.schemas import schema

DAILY_REPORT_SCHEMA = schema(
    report_date="date",
    symbol="string",
    window_count="long",
    total_volume="long",
    avg_window_price="double",
    min_window_price="double",
    max_window_price="double",
)


def freshness(gold: DataFrame, since: datetime) -> DataFrame:
    """Return each symbol's latest window end and the number of windows ending after ``since``."""
    new_windows = F.count_if(F.col("window_end") > since)
    return gold.groupBy("symbol").agg(
        F.max("window_end").alias("latest_window_end"),
        new_windows.alias("new_windows"),
        (new_windows > 0).alias("has_new_data"),
    )


def daily_report(gold: DataFrame) -> DataFrame:
    """Compute window count, volume, and mean, min and max window price per day and symbol.

    Gold has no trade counts, so this mean weights windows equally. ``market.daily_summary`` gives
    the mean over trades.
    """
    return (
        _with_report_date(gold)
        .groupBy("report_date", "symbol")
        .agg(
            F.count("*").alias("window_count"),
            F.sum("total_volume").alias("total_volume"),
            F.avg("moving_avg_price").alias("avg_window_price"),
            F.min("moving_avg_price").alias("min_window_price"),
            F.max("moving_avg_price").alias("max_window_price"),
        )
    )


def volume_rollup(gold: DataFrame, listings: DataFrame) -> DataFrame:
    """Roll up each day's window count and volume by symbol, by asset class and overall."""
    keys = ["report_date", "asset_class", "symbol"]
    grain = F.get(F.lit(["symbol", "asset_class", "day"]), F.bit_count(F.grouping_id()))
    return (
        daily_report(gold)
        .join(listings, "symbol", "left")
        .fillna({"asset_class": "unknown"})
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            grain.alias("grain"),
            F.sum("window_count").alias("window_count"),
            F.sum("total_volume").alias("total_volume"),
        )
        .select(
            "report_date",
            "grain",
            "asset_class",
            "symbol",
            "window_count",
            "total_volume",
        )
    )


def top_movers(gold: DataFrame, n: int = 5) -> DataFrame:
    """Return each day's top ``n`` gainers and losers, measured from first window to last."""
    ratio = F.col("price_ratio")
    price_changes = (
        _with_report_date(filter_priced_windows(gold))
        .groupBy("report_date", "symbol")
        .agg(
            F.min_by("price", "window_start").alias("first_price"),
            F.max_by("price", "window_start").alias("last_price"),
        )
        .withColumn("price_ratio", F.col("last_price") / F.col("first_price"))
        .where(ratio != 1)
        .withColumn("direction", F.when(ratio > 1, "up").otherwise("down"))
    )
    keys = ["report_date", "direction"]
    largest_change_first = [F.when(ratio > 1, -ratio).otherwise(ratio), "symbol"]
    return top_n_per_group(
        price_changes, keys, largest_change_first, n, "mover_rank"
    ).select(*keys, "mover_rank", "symbol", "first_price", "last_price", "price_ratio")


def daily_risk(gold: DataFrame) -> DataFrame:
    """Compute realized volatility and maximum drawdown per day and symbol.

    Each symbol has at most 2,880 windows to sort per day, regardless of trading activity.
    """
    daily_spec = Window.partitionBy("report_date", "symbol").orderBy("window_start")
    window_metrics = _with_report_date(filter_priced_windows(gold)).withColumns(
        {
            "log_return": F.log(F.col("price") / F.lag("price").over(daily_spec)),
            "drawdown": 1 - F.col("price") / F.max("price").over(daily_spec),
        }
    )
    return window_metrics.groupBy("report_date", "symbol").agg(
        F.count("*").alias("window_count"),
        F.sqrt(F.sum(F.col("log_return") * F.col("log_return"))).alias(
            "realized_volatility"
        ),
        F.max("drawdown").alias("max_drawdown"),
    )


def _with_report_date(gold: DataFrame) -> DataFrame:
    return gold.withColumn("report_date", utc_date("window_start"))
