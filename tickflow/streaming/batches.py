"""Helpers for ``foreachBatch`` streams. After a crash, the last micro-batch is replayed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickflow.session import overridden
from tickflow.sources.scratch import cached
from tickflow.sources.tables import (
    BatchTable,
    Table,
    create_empty_df,
    validate_disjoint_paths,
)
from tickflow.streaming.runtime import TriggerConfig, Sink, start

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def start_foreach_batch(
    df: DataFrame,
    stage: str,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: TriggerConfig,
    mode: str = "append",
) -> StreamingQuery:
    """Start a stream that calls ``handler`` with each micro-batch and its ID.

    Spark disables adaptive query execution (AQE) for stateful streams. The setting is restored for
    the handler, whose joins and writes need AQE to split skewed partitions and coalesce small ones.
    """
    aqe_conf = {_AQE_ENABLED_KEY: df.sparkSession.conf.get(_AQE_ENABLED_KEY)}

    def handle_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        with overridden(batch_df.sparkSession, aqe_conf):
            handler(batch_df, batch_id)

    writer = df.writeStream.outputMode(mode).foreachBatch(handle_with_aqe)
    return start(df, writer, stage, checkpoint, trigger)


def start_routed_writes(
    df: DataFrame,
    stage: str,
    routes: Sequence[tuple[BatchTable, Column]],
    checkpoint: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Cache each micro-batch and write the rows matching each table's condition exactly once."""
    validate_disjoint_paths(df.sparkSession, *(table.path for table, _ in routes))
    for table, _ in routes:
        Sink(table.path, checkpoint).require_paired(df.sparkSession)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for table, condition in routes:
                table.append_once(batch_df.where(condition), batch_id, by_date=True)

    return start_foreach_batch(df, stage, route_batch, checkpoint, trigger)


@dataclass(frozen=True)
class BatchStateStore:
    """State carried between micro-batches, stored under the stream's checkpoint directory.

    Writes alternate between two tables, so a replayed batch can still read its input state.
    """

    path: str
    schema: StructType

    def received(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Load the state saved by the batch before ``batch_id``."""
        if batch_id == 0:
            return create_empty_df(spark, self.schema)
        return self._written_by(batch_id - 1).read(spark)

    def hand_on(self, state_df: DataFrame, batch_id: int) -> None:
        """Save ``state_df`` for the batch after ``batch_id``. Must be called for every batch."""
        self._written_by(batch_id).overwrite(state_df)

    def _written_by(self, batch_id: int) -> Table:
        return Table(f"{self.path}/{'odd' if batch_id % 2 else 'even'}", self.schema)
