"""Exponential moving averages (EMAs) over each symbol's full history, without a sequential scan.

An EMA is linear in its inputs: it equals the decayed EMA at the start of a chunk of rows plus a
weighted sum within the chunk. Chunks can therefore be aggregated independently, and only one row
per chunk is needed to compute their initial EMAs.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickflow.functions.times import DAY, floor_time
from tickflow.operators.history import filter_priced_windows

# Limits each row_number partition to one block: at most 23,040 windows of 30 seconds.
_BLOCK_SECONDS = 8 * DAY
# Small enough to keep the weights within a chunk well clear of floating-point underflow.
_CHUNK_ROWS = 256
_CHUNK_KEYS = ["symbol", "block", "run"]


def compute_price_emas(
    gold: DataFrame, fast_span: int = 12, slow_span: int = 26
) -> DataFrame:
    """Compute fast and slow price EMAs per symbol, both seeded with the symbol's first price.

    A span of n gives the latest price a weight of 2 / (n + 1). Time gaps are ignored.
    """
    decays = {
        "ema_fast": _decay_factor(fast_span),
        "ema_slow": _decay_factor(slow_span),
    }
    chunked = _assign_chunks(filter_priced_windows(gold), decays)
    step = F.col("step")
    running_window = (
        Window.partitionBy(*_CHUNK_KEYS)
        .orderBy(step)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def compute_ema(name: str, decay: float) -> Column:
        weighted_sum = F.sum(name).over(running_window) / F.pow(
            decay, _CHUNK_ROWS - step
        )
        return (F.col(f"start_{name}") * F.pow(decay, step) + weighted_sum).alias(name)

    seeded = chunked.join(_initial_chunk_emas(chunked, decays), _CHUNK_KEYS, "left")
    return seeded.select(
        "window_start", "symbol", *[compute_ema(*item) for item in decays.items()]
    )


def _assign_chunks(windows: DataFrame, decays: Mapping[str, float]) -> DataFrame:
    """Add each row's chunk (``run``), 1-based ``step`` and contribution to each end-of-chunk EMA."""
    block_window = Window.partitionBy("symbol", "block").orderBy("window_start")
    index = F.col("index")
    remaining_steps = _CHUNK_ROWS - F.col("step")
    contributions = {
        name: (1 - decay) * F.col("price") * F.pow(decay, remaining_steps)
        for name, decay in decays.items()
    }
    return (
        windows.withColumn("block", floor_time("window_start", _BLOCK_SECONDS))
        .withColumn("index", F.row_number().over(block_window) - 1)
        .withColumns(
            {"run": F.floor(index / _CHUNK_ROWS), "step": index % _CHUNK_ROWS + 1}
        )
        .withColumns(contributions)
    )


def _initial_chunk_emas(chunked: DataFrame, decays: Mapping[str, float]) -> DataFrame:
    """Compute each chunk's initial EMAs from all preceding rows of the same symbol."""
    size = F.count("*")
    weighted_sums = [
        (F.sum(name) / F.pow(d, _CHUNK_ROWS - size)).alias(name)
        for name, d in decays.items()
    ]
    symbol_window = Window.partitionBy("symbol").orderBy("block", "run")
    chunks = (
        chunked.groupBy(*_CHUNK_KEYS)
        .agg(
            size.alias("size"),
            F.min_by("price", "step").alias("first_price"),
            *weighted_sums,
        )
        .withColumn("end", F.sum("size").over(symbol_window))
        .withColumn("seed", F.first("first_price").over(symbol_window))
    )
    chunk_end_window = Window.partitionBy("symbol").orderBy("end")
    initial_emas = [
        _ema_before_chunk(name, d, chunk_end_window).alias(f"start_{name}")
        for name, d in decays.items()
    ]
    return chunks.select(*_CHUNK_KEYS, *initial_emas)


def _ema_before_chunk(
    sum_col: str, decay: float, chunk_end_window: WindowSpec
) -> Column:
    # Beyond this many rows, weights underflow to exactly 0 in double precision.
    lookback = math.ceil(math.log(math.ulp(0.0)) / math.log(decay)) + 2 * _CHUNK_ROWS
    prior_chunks = F.collect_list(F.struct("end", sum_col)).over(
        chunk_end_window.rangeBetween(-lookback, -1)
    )
    rows_before = F.col("end") - F.col("size")
    return F.aggregate(
        prior_chunks,
        F.col("seed") * F.pow(decay, rows_before),
        lambda acc, chunk: acc
        + chunk[sum_col] * F.pow(decay, rows_before - chunk["end"]),
    )


def _decay_factor(span: int) -> float:
    if span < 2:
        raise ValueError("an average needs a span of at least 2")
    return 1 - 2 / (span + 1)
