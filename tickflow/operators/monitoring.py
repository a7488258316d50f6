"""Feed health metrics: throughput, latency, outages, heavy hitters and row count reconciliation."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.prices import is_accepted
from tickflow.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
    seconds_between,
    add_seconds,
    utc_date,
)
from tickflow.operators import refine
from tickflow.operators.joins import lookup_join
from tickflow.operators.series import BlockedSeries, previous
from tickflow.operators.windows import WATERMARK_DELAY_SECONDS, window_end
from tickflow.schemas import PAYLOAD_SCHEMA, select_fields
from tickflow.sources.scratch import materialize


def ingest_metrics(silver: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Compute row count, throughput and trade-to-broker latency per ingest window."""
    latency = micros_between("trade_timestamp", "ingest_timestamp")
    return silver.groupBy(
        floor_time("ingest_timestamp", seconds).alias("window_start")
    ).agg(
        F.count("*").alias("row_count"),
        (F.count("*") / seconds).alias("rows_per_second"),
        (F.avg(latency) / MICROS_PER_SECOND).alias("avg_latency_seconds"),
        (F.max(latency) / MICROS_PER_SECOND).alias("max_latency_seconds"),
    )


def detect_outages(
    bronze: DataFrame, max_gap_seconds: int = MINUTE, burst_seconds: int = 10
) -> DataFrame:
    """Find ingest gaps longer than ``max_gap_seconds`` and count the rows in the burst after each.

    Such a gap cannot fit within one period of that length, so only the first and last arrival of
    each period need to be sorted.
    """
    arrivals = bronze.select(F.col("kafka_ingest_time").alias("time"))
    periods = arrivals.groupBy(floor_time("time", max_gap_seconds).alias("period")).agg(
        F.min("time").alias("resumed_at"), F.max("time").alias("last_arrival")
    )
    outages = (
        BlockedSeries([], "period", utc_date("period"))
        .scan(materialize(periods), silent_from=previous("last_arrival"))
        .withColumn("silent_seconds", seconds_between("silent_from", "resumed_at"))
        .where(F.col("silent_seconds") > max_gap_seconds)
        .select("silent_from", "resumed_at", "silent_seconds")
    )
    burst_end = add_seconds("resumed_at", burst_seconds)
    slots = F.array(
        floor_time("resumed_at", burst_seconds), floor_time(burst_end, burst_seconds)
    )
    candidates = lookup_join(
        arrivals.withColumn("slot", floor_time("time", burst_seconds)),
        outages.withColumn("slot", F.explode(slots)),
        ["slot"],
    )
    in_burst = candidates.where(
        (F.col("time") >= F.col("resumed_at")) & (F.col("time") < burst_end)
    )
    return in_burst.groupBy(*outages.columns).agg(F.count("*").alias("burst_rows"))


def find_heavy_hitters(
    silver: DataFrame, min_share: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Return the symbols that account for at least ``min_share`` of an ingest day's rows.

    Counts are exact because partial aggregation makes them no more expensive than a sketch.
    """
    counts = materialize(
        silver.where(F.col("symbol").isNotNull())
        .groupBy(utc_date("ingest_timestamp").alias("ingest_date"), "symbol")
        .agg(F.count("*").alias("estimated_rows"))
    )
    daily_totals = counts.groupBy("ingest_date").agg(
        F.sum("estimated_rows").alias("day_rows")
    )
    is_heavy = (
        F.col("estimated_rows") * min_share.denominator
        >= F.col("day_rows") * min_share.numerator
    )
    return counts.join(daily_totals, "ingest_date").where(is_heavy)


def reconcile_row_counts(
    bronze: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Count rows per ingest day by status: rejected, no event time, closed window or open window."""
    trade_time = F.when(is_accepted(), F.col("trade_timestamp"))
    groups = materialize(
        refine.with_trade_columns(
            bronze, select_fields(PAYLOAD_SCHEMA, "price", "timestamp")
        )
        .groupBy(
            utc_date("ingest_timestamp").alias("ingest_date"),
            is_accepted().alias("accepted"),
            window_end(trade_time).alias("window_end"),
        )
        .agg(F.count("*").alias("size"), F.max(trade_time).alias("latest"))
    )
    watermark = groups.agg(add_seconds(F.max("latest"), -delay_seconds)).scalar()
    accepted = F.col("accepted")
    closed = F.col("closed")

    def count_rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("size")).otherwise(0))

    return (
        groups.withColumn("closed", F.col("window_end") <= watermark)
        .groupBy("ingest_date")
        .agg(
            F.sum("size").alias("bronze_rows"),
            count_rows(~accepted).alias("rejected_rows"),
            count_rows(accepted).alias("silver_rows"),
            count_rows(accepted & closed.isNull()).alias("untimed_rows"),
            count_rows(closed).alias("closed_rows"),
            count_rows(~closed).alias("open_rows"),
        )
    )
