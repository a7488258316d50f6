"""Approximate aggregations using bounded-size sketches, merged before and after the shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.prices import is_finite
from tickflow.functions.times import DAY, HOUR, floor_time, seconds_between
from tickflow.schemas import schema

ID_SKETCH_SCHEMA = schema(hour_start="timestamp", row_count="long", sketch="binary")


def latency_percentiles(silver: DataFrame, accuracy: int = 2_500) -> DataFrame:
    """Estimate latency percentiles per ingest hour, with rank error up to about 1 / ``accuracy``."""
    latency = seconds_between("trade_timestamp", "ingest_timestamp")
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    return (
        silver.where(F.col("trade_timestamp").isNotNull())
        .groupBy(floor_time("ingest_timestamp", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            *_approx_quantile_columns(latency, quantiles, accuracy),
        )
    )


def price_quantiles(silver: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate finite price quantiles per symbol, with rank error up to about 1 / ``accuracy``."""
    quantiles = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    return (
        silver.where(is_finite("price"))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("trade_count"),
            *_approx_quantile_columns(F.col("price"), quantiles, accuracy),
        )
    )


def _approx_quantile_columns(
    column: Column, quantiles: Mapping[str, float], accuracy: int
) -> list[Column]:
    estimates = F.percentile_approx(column, list(quantiles.values()), accuracy)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def hourly_id_sketches(silver: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of trade ids for each ingest hour.

    At 14 bits a sketch takes at most 16 KB and has a standard error of 0.8%. Ids are hashed first
    because the sketch would otherwise ignore empty strings.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("trade_id"), precision_bits)
    return (
        silver.where(F.col("trade_id").isNotNull())
        .groupBy(floor_time("ingest_timestamp", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_distinct_trades(hourly_sketches: DataFrame) -> DataFrame:
    """Roll up sketches into row counts and distinct id estimates per hour, per day and overall."""
    aggregates = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_trades"),
    ]

    def aggregate_by(grain: str, seconds: int) -> DataFrame:
        period = floor_time("hour_start", seconds).alias("period_start")
        return hourly_sketches.groupBy(F.lit(grain).alias("grain"), period).agg(
            *aggregates
        )

    overall = hourly_sketches.select(
        F.lit("all"), F.lit(None).cast("timestamp"), *aggregates
    )
    return aggregate_by("hour", HOUR).union(aggregate_by("day", DAY)).union(overall)
