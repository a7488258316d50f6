"""Replay a stored table as a sequence of deliveries, to test how arrival order affects a stream.

No data is copied. The stream is a union of file sources over the same table, each filtered to one
delivery. The checkpoint tracks processed files per source, so unpausing a source makes the table
appear as new input again. Predicate pushdown skips row groups outside the delivery's time range.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import overridden
from tickflow.sources.tables import Table, get_distinct_dates


def build_delivery_filters(
    time_column: str, first_cutoff: datetime, *other_cutoffs: datetime
) -> list[Column]:
    """Return one filter per delivery, split at the cutoffs. The last is open-ended and includes nulls."""
    column = F.col(time_column)
    cutoffs = sorted([first_cutoff, *other_cutoffs])
    range_filters = [
        (column >= start) & (column < end) for start, end in pairwise(cutoffs)
    ]
    return [
        column < cutoffs[0],
        *range_filters,
        (column >= cutoffs[-1]) | column.isNull(),
    ]


def replay(
    spark: SparkSession,
    table: Table,
    delivery_filters: Sequence[Column],
    run_query: Callable[[DataFrame], None],
) -> None:
    """Call ``run_query`` once per delivery filter, with a stream whose new input is that delivery.

    ``run_query`` should process all available input using the same checkpoint on every call, so
    that each delivery is also a restart.
    """
    active_sources = [
        table.stream(spark).where(condition) for condition in delivery_filters
    ]
    paused_sources = [
        table.stream(spark, paused=True).where(condition)
        for condition in delivery_filters[1:]
    ]
    # Each delivery covers only part of the table, so add enough partitions to still use every core.
    min_partitions = len(delivery_filters) * spark.sparkContext.defaultParallelism
    with overridden(spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}):
        for index in range(len(delivery_filters)):
            run_query(
                reduce(
                    DataFrame.union,
                    active_sources[: index + 1] + paused_sources[index:],
                )
            )


def replay_by_date(
    spark: SparkSession,
    table: Table,
    time_column: str,
    run_query: Callable[[DataFrame, date], None],
) -> None:
    """Replay one delivery per UTC date of ``time_column``, in order, passing the date to ``run_query``."""
    if days := get_distinct_dates(table.read(spark), time_column):
        cutoffs = [
            datetime(day.year, day.month, day.day, tzinfo=UTC) for day in days[1:]
        ]
        delivery_filters = (
            build_delivery_filters(time_column, *cutoffs) if cutoffs else [F.lit(True)]
        )
        day_iter = iter(days)
        replay(spark, table, delivery_filters, lambda df: run_query(df, next(day_iter)))
