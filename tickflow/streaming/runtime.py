"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickflow.session import is_local, overridden
from tickflow.sources.files import Location
from tickflow.sources.tables import (
    RATE_LIMITED_MARKER,
    WRITE_OPTIONS,
    WRITE_CONF,
    with_date_partition,
)

# RocksDB is slower than the on-heap state store, but supports window state larger than memory,
# which the first batch over a long backlog may need. It is the default on a cluster.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Marker file written to both a table and its checkpoint, containing the same random pair ID.
_PAIR_MARK = "_pair"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    With ``until_drained``, the query processes all available input and stops. Otherwise it triggers
    a micro-batch every ``interval_seconds`` until stopped.
    """

    until_drained: bool = True
    interval_seconds: int = 0


DRAIN = TriggerConfig()
CONTINUOUS = TriggerConfig(until_drained=False)


@dataclass(frozen=True)
class Sink:
    """An output table and the checkpoint of the query that writes it. Always reset them together."""

    path: str
    checkpoint: str

    @classmethod
    def under(cls, root: str, name: str) -> "Sink":
        """Create a sink for table ``name`` in ``root``, with its checkpoint in ``root/checkpoints``."""
        root = root.rstrip("/")
        return cls(f"{root}/{name}", f"{root}/checkpoints/{name}")

    def require_paired(self, spark: SparkSession) -> None:
        """Pair an unused table and checkpoint, or raise if either is in use and they do not match.

        Streaming to another writer's table would hide the existing rows, or skip new batches as
        already committed.
        """
        table = Location(spark, self.path)
        checkpoint = Location(spark, self.checkpoint)
        table_pair_id = _read_marker(table)
        checkpoint_pair_id = _read_marker(checkpoint)
        if self.has_started(spark):
            if table_pair_id != checkpoint_pair_id:
                raise ValueError(
                    f"{self.checkpoint} is in use, but not for the table {self.path}"
                )
        elif table_pair_id not in ("", checkpoint_pair_id) or table.has_match(
            "{[^_.]*,_spark_metadata}"
        ):
            raise ValueError(
                f"{self.path} is in use, but not by a stream at {self.checkpoint}"
            )
        else:
            self.pair(spark)

    def has_started(self, spark: SparkSession) -> bool:
        """Return whether a query has ever been started with this checkpoint."""
        return Location(spark, f"{self.checkpoint}/metadata").exists()

    def pair(self, spark: SparkSession) -> str:
        """Make this checkpoint the table's exclusive owner and return the pair ID."""
        pair_id = _read_marker(Location(spark, self.checkpoint)) or uuid4().hex
        for folder in (self.checkpoint, self.path):
            Location(spark, f"{folder}/{_PAIR_MARK}").write_text(pair_id)
        return pair_id


def is_rate_limited(df: DataFrame) -> bool:
    """Return whether the stream has a source that limits the input per micro-batch."""
    return f"SubqueryAlias {RATE_LIMITED_MARKER}" in _get_analyzed_plan(df)


def start(
    df: DataFrame,
    writer: DataStreamWriter,
    stage: str,
    checkpoint: str,
    trigger: TriggerConfig,
    conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start the ``writer`` for ``df`` as ``stage@checkpoint``, applying ``conf`` to this query only."""
    if is_rate_limited(df) and "EventTimeWatermark" in _get_analyzed_plan(df):
        raise ValueError(
            f"{stage} has a watermark, so a cap on its batches would drop trades"
        )
    if trigger.until_drained:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.interval_seconds} seconds")
    with overridden(
        df.sparkSession, {**_get_default_stream_conf(df.sparkSession), **(conf or {})}
    ):
        return writer.start(
            queryName=f"{stage}@{checkpoint}", checkpointLocation=checkpoint
        )


def start_append(
    df: DataFrame,
    stage: str,
    sink: Sink,
    trigger: TriggerConfig = DRAIN,
    conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once. Readers see only committed batches.

    The table is partitioned by UTC date, unless the query has already written it unpartitioned.
    """
    sink.require_paired(df.sparkSession)
    table, (dated_df, date_column) = Location(
        df.sparkSession, sink.path
    ), with_date_partition(df)
    if table.has_match("batch_id=*"):
        raise ValueError(f"{sink.path} is in use by a stream of another kind")
    if table.has_match(f"{date_column}=*") or not table.has_match("part-*"):
        writer = dated_df.writeStream.partitionBy(date_column)
    else:
        writer = df.writeStream
    writer = (
        writer.outputMode("append")
        .format("parquet")
        .options(path=sink.path, **WRITE_OPTIONS)
    )
    return start(df, writer, stage, sink.checkpoint, trigger, conf)


@contextmanager
def running(starting: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Yield the started queries and stop them all on exit, including on error."""
    with ExitStack() as stack:
        queries = []
        for query in starting:
            stack.callback(query.stop)
            queries.append(query)
        yield queries


def wait(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    with running(queries) as active:
        while active:
            active = [query for query in active if not query.awaitTermination(1)]


def _read_marker(folder: Location) -> str:
    marker = folder / _PAIR_MARK
    return marker.read_text() if marker.exists() else ""


def _get_analyzed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().analyzed().toString()


def _get_default_stream_conf(spark: SparkSession) -> dict[str, str]:
    """Return streaming defaults for the config keys that the session has not set.

    The state partition count is fixed when a query first starts, and every batch commits a file per
    partition. The count is therefore based on the number of cores, with the shuffle partition count
    as a minimum on a cluster, which may scale up later.
    """
    defaults, num_partitions = dict(WRITE_CONF), spark.sparkContext.defaultParallelism
    if not is_local(spark):
        defaults |= STATE_ON_DISK
        num_partitions = max(num_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS)))
    defaults[_SHUFFLE_PARTITIONS] = str(num_partitions)
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
