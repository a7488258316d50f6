"""Ordered window calculations that avoid shuffling a key's entire history to a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickflow.functions.times import DAY, floor_time, add_seconds


class Scan(NamedTuple):
    """A prefix scan over the ``source`` column of a ``BlockedSeries``."""

    source: str
    # Aggregates a block to a single value, given the names of the value and order columns.
    summary: Callable[[str, str], Column]
    # Computes each block's carry-in value from the summaries of the key's preceding blocks.
    across: Callable[[str, WindowSpec], Column]
    # Computes each row's result within a block, whose first row holds the carry-in value.
    within: Callable[[str, WindowSpec], Column]


def previous(source: str) -> Scan:
    """Build a scan for the preceding row's value. The sort key must be unique."""
    return Scan(source, F.max_by, _lag, _lag)


def earlier_max(source: str) -> Scan:
    """Build a scan for the maximum over all preceding rows. The sort key must be unique."""
    return Scan(source, lambda value, _: F.max(value), _max_before, _max_before)


def earlier_sum(source: str) -> Scan:
    """Build a scan for the sum over all preceding rows. The sort key must be unique."""
    return Scan(source, lambda value, _: F.sum(value), _sum_before, _sum_before)


def running_sum(source: str) -> Scan:
    """Build a scan for the cumulative sum, including the current row and any ties."""
    return earlier_sum(source)._replace(
        within=lambda value, spec: F.sum(value).over(spec)
    )


def running_min(source: str) -> Scan:
    """Build a scan for the cumulative minimum, including the current row and any ties."""
    return Scan(
        source,
        lambda value, _: F.min(value),
        lambda value, spec: F.min(value).over(preceding_frame(spec)),
        lambda value, spec: F.min(value).over(spec),
    )


@dataclass(frozen=True)
class BlockedSeries:
    """Rows sorted by ``order`` within ``keys`` and split into blocks for parallel processing.

    Each block is aggregated to one summary row, and only the summaries are sorted per key. The
    carry-in from preceding blocks is then prepended to each block as an extra row. ``order`` must
    not be null, and ``block`` must be non-decreasing in ``order``.
    """

    keys: Sequence[str]
    order: str
    block: Column

    @property
    def in_block(self) -> WindowSpec:
        """The per-block window spec. Using it on the output of ``scan`` needs no extra shuffle."""
        return Window.partitionBy(*self.keys, "block").orderBy(
            F.asc_nulls_first(self.order)
        )

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add a column per scan, plus ``block``. Filters on ``block`` run before the shuffle."""
        sources = {name: F.col(scan.source) for name, scan in scans.items()}
        blocked = df.withColumns({"block": self.block, **sources})
        summaries = blocked.groupBy(*self.keys, "block").agg(
            *[
                scan.summary(name, self.order).alias(name)
                for name, scan in scans.items()
            ]
        )
        across_blocks = Window.partitionBy(*self.keys).orderBy("block")
        carry_in = {
            name: scan.across(name, across_blocks) for name, scan in scans.items()
        }
        results = {
            name: scan.within(name, self.in_block) for name, scan in scans.items()
        }
        return (
            blocked.unionByName(
                summaries.withColumns(carry_in), allowMissingColumns=True
            )
            .withColumns(results)
            .where(F.col(self.order).isNotNull())
        )


def preceding_frame(spec: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current one."""
    return spec.rowsBetween(Window.unboundedPreceding, -1)


def _lag(value: str, spec: WindowSpec) -> Column:
    return F.lag(value).over(spec)


def _max_before(value: str, spec: WindowSpec) -> Column:
    return F.max(value).over(preceding_frame(spec))


def _sum_before(value: str, spec: WindowSpec) -> Column:
    return F.sum(value).over(preceding_frame(spec))


def with_lookback(
    windows: DataFrame,
    seconds: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window functions over Gold rows that look back at most ``seconds`` within a symbol.

    ``build_columns`` receives a window spec ordered by ``window_start`` in epoch microseconds.
    History is split into blocks of at least a day, and rows near the end of a block are replicated
    to the next block.
    """
    block_seconds = max(DAY, seconds)
    source_block = floor_time("window_start", block_seconds)
    target_block = floor_time(add_seconds("window_start", seconds), block_seconds)
    blocks = F.when(source_block == target_block, F.array(source_block)).otherwise(
        F.array(source_block, target_block)
    )
    spec = Window.partitionBy("symbol", "_block").orderBy("_micros")
    return (
        windows.withColumn("_block", F.explode(blocks))
        # Repartition before deriving _micros to avoid shuffling two copies of the timestamp.
        .repartition("symbol", "_block")
        .withColumn("_micros", F.unix_micros("window_start"))
        .withColumns(build_columns(spec))
        .where(F.col("_block") == source_block)
        .drop("_block", "_micros")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies this limit both before and after the shuffle, so no task receives an entire group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(F.col(rank_column) <= n)
