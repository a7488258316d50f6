"""Recover a Gold table after checkpoint loss."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.operators.windows import DEFAULT_WINDOW_CONFIG, WindowConfig, to_gold
from tickflow.schemas import GOLD
from tickflow.sources.files import Location
from tickflow.sources.tables import (
    BatchTable,
    Table,
    validate_disjoint_paths,
    with_date_partition,
)
from tickflow.streaming.batches import start_foreach_batch
from tickflow.streaming.runtime import DRAIN, TriggerConfig, Sink

ORIGIN_STORED = "stored"
ORIGIN_RESUMED = "resumed"


def salvage_gold(spark: SparkSession, gold: str, target: str) -> BatchTable:
    """Copy the finished windows of a Gold table into one that a new checkpoint can carry on.

    The commit log of the old table belongs to the lost checkpoint, so nothing can be added to it.
    The copy has none, and so survives further losses as it is. A rerun changes nothing.
    """
    validate_disjoint_paths(spark, gold, target)
    table = _table(target)
    if ORIGIN_STORED not in table.partitions(spark) and Location(
        spark, target
    ).has_match("[^_.]*"):
        raise ValueError(f"{target} is in use")
    windows, date_column = with_date_partition(Table(gold, GOLD).read(spark))
    table.append_once(
        windows.hint("rebalance", date_column), ORIGIN_STORED, by_date=True
    )
    return table


def start_resumed_gold(
    silver: DataFrame,
    sink: Sink,
    pace: TriggerConfig = DRAIN,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> StreamingQuery:
    """Resume a recovered Gold table, appending windows that start at or after its last window end.

    A new checkpoint records that resume point and takes ownership of the table. Later runs resume
    from the checkpoint as usual.
    """
    spark = silver.sparkSession
    table = _table(sink.path)
    if windowing.slide_seconds:
        raise ValueError(
            "only windows that do not overlap can be resumed where the last one ends"
        )
    if not Location(spark, sink.path).has_match(
        f"{table.partition_by}={ORIGIN_STORED}"
    ):
        raise ValueError(f"{sink.path} is not a salvaged Gold table")
    resume_marker = Location(spark, f"{sink.checkpoint}/_resumed")
    if sink.has_started(spark):
        sink.require_paired(spark)
    else:
        resume_micros = (
            table.read(spark).agg(F.unix_micros(F.max("window_end"))).first()[0]
        )
        resume_marker.write_text(json.dumps([sink.pair(spark), resume_micros]))
    pair_id, resume_micros = json.loads(resume_marker.read_text())

    def filter_from_resume_point(df: DataFrame, time_column: str) -> DataFrame:
        return (
            df
            if resume_micros is None
            else df.where(
                F.col(time_column) >= F.timestamp_micros(F.lit(resume_micros))
            )
        )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        windows = filter_from_resume_point(batch, "window_start")
        if not table.append_once(windows, f"{pair_id}-{batch_id}", by_date=True):
            # Force evaluation: Spark commits a batch's state only if the batch is computed.
            batch.write.format("noop").mode("overwrite").save()

    gold = to_gold(filter_from_resume_point(silver, "trade_timestamp"), windowing)
    return start_foreach_batch(gold, "gold", append_batch, sink.checkpoint, pace)


def read_with_origin(spark: SparkSession, path: str) -> DataFrame:
    """Read a recovered Gold table, adding each window's ``origin``: 'stored' or 'resumed'."""
    origin = F.when(F.col("delivery") == ORIGIN_STORED, ORIGIN_STORED).otherwise(
        ORIGIN_RESUMED
    )
    return _table(path).read(spark).select(*GOLD.names, origin.alias("origin"))


def _table(path: str) -> BatchTable:
    return BatchTable(path, GOLD, named=True)
