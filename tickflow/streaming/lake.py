"""The Bronze, Silver and Gold pipeline. Each stage reads the previous stage's output table."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickflow.operators.windows import DEFAULT_WINDOW_CONFIG, WindowConfig
from tickflow.schemas import BRONZE, SILVER
from tickflow.sources.files import Location
from tickflow.sources.object_store import ObjectStore
from tickflow.sources.tables import Table
from tickflow.streaming import stages
from tickflow.streaming.gate import DeliveryGate
from tickflow.streaming.runtime import (
    DRAIN,
    TriggerConfig,
    Sink,
    is_rate_limited,
    running,
    wait,
)

LAYERS = ("bronze", "silver", "gold")

# The default table names within each layer's bucket or directory.
TRADES_TABLE = "financial_trades"
METRICS_TABLE = "financial_metrics"


@dataclass(frozen=True)
class Lake:
    """Table and checkpoint locations for each layer, plus the Gold window configuration.

    If ``errors`` is set, Silver writes rejected payloads to that dead-letter table. If ``gate`` is
    set, Gold reads only the trades that the gate releases. Choose both before the first run.

    ``max_files`` limits the Bronze files per Silver micro-batch. Gold always reads all available
    input, so the limit does not affect its output.
    """

    bronze: Sink
    silver: Sink
    gold: Sink
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
    max_files: int | None = None
    errors: str | None = None
    gate: DeliveryGate | None = None

    @classmethod
    def at(cls, bronze_root: str, silver_root: str, gold_root: str) -> "Lake":
        """Create a lake with a separate bucket or directory for each layer."""
        return cls(
            Sink.under(bronze_root, TRADES_TABLE),
            Sink.under(silver_root, TRADES_TABLE),
            Sink.under(gold_root, METRICS_TABLE),
        )

    @classmethod
    def under(cls, root: str) -> "Lake":
        """Create a lake with all layers under one directory."""
        return cls.at(*(f"{root.rstrip('/')}/{layer}" for layer in LAYERS))

    @classmethod
    def in_buckets(
        cls,
        spark: SparkSession,
        store: ObjectStore,
        buckets: Sequence[str] | None = None,
    ) -> "Lake":
        """Create a lake in three existing S3-compatible buckets, by default from the session config."""
        buckets = buckets or get_layer_buckets(spark)
        return cls.at(*(store.attach(spark, bucket) for bucket in buckets))

    def start(
        self, messages: DataFrame, trigger: TriggerConfig
    ) -> Iterator[StreamingQuery]:
        """Start the stages one at a time, upstream first, so each one's source directory exists."""
        if not trigger.until_drained and (self.max_files or is_rate_limited(messages)):
            raise ValueError(
                "capped stages would feed a running Gold a backlog bit by bit, and make trades"
                " late; drain the backlog with the cap, and then run without it"
            )
        yield from self._start_upstream(messages, trigger)
        yield self._start_gold(messages.sparkSession, trigger)

    def run(self, messages: DataFrame, trigger: TriggerConfig = DRAIN) -> None:
        """Stream a topic's messages through Bronze, Silver and Gold.

        Depending on ``trigger``, the stages are drained sequentially or run concurrently until
        stopped. Each resumes from its checkpoint, if it has one.
        """
        if trigger.until_drained:
            for query in self.start(messages, trigger):
                wait(query)
        else:
            with running(self.start(messages, trigger)) as queries:
                wait(*queries)

    def deliver(self, messages: DataFrame, day: date) -> None:
        """Drain the messages and mark the UTC ``day`` complete, so the gate does not wait for more."""
        for query in self._start_upstream(messages, DRAIN):
            wait(query)
        if self.gate:
            self.gate.close(messages.sparkSession, day)
        wait(self._start_gold(messages.sparkSession, DRAIN))

    @property
    def gold_source(self) -> Table:
        """Gold's input table: the gate's released trades if there is a gate, otherwise Silver."""
        return Table(self.gate.sink.path if self.gate else self.silver.path, SILVER)

    def _start_upstream(
        self, messages: DataFrame, trigger: TriggerConfig
    ) -> Iterator[StreamingQuery]:
        spark = messages.sparkSession
        # If its source changed, Gold would treat processed trades as new and double-count them.
        gate_marker = Location(spark, f"{self.gold.checkpoint}/_gated")
        if self.gold.has_started(spark) and gate_marker.exists() != bool(self.gate):
            raise ValueError(
                f"{self.gold.path} is in use, so no gate can be added or removed"
            )
        if self.gate:
            gate_marker.write_text("")
        yield stages.start_bronze(messages, self.bronze, trigger)
        bronze = Table(self.bronze.path, BRONZE).stream(spark, self.max_files)
        if self.errors:
            yield stages.start_silver_with_errors(
                bronze, self.silver, trigger, errors=self.errors
            )
        else:
            yield stages.start_silver(bronze, self.silver, trigger)
        if self.gate:
            yield self.gate.start(
                Table(self.silver.path, SILVER).stream(spark), trigger
            )

    def _start_gold(
        self, spark: SparkSession, trigger: TriggerConfig
    ) -> StreamingQuery:
        return stages.start_gold(
            self.gold_source.stream(spark), self.gold, trigger, self.windowing
        )


def get_layer_buckets(spark: SparkSession) -> list[str]:
    """The buckets of Bronze, Silver and Gold in ``spark.tickflow.store.buckets``, with commas.

    Each can be followed by a folder, as in ``lake/bronze``. The default is the layers' names.
    """
    buckets = spark.conf.get("spark.tickflow.store.buckets", ",".join(LAYERS)).split(
        ","
    )
    if len(buckets) != len(LAYERS):
        raise ValueError("spark.tickflow.store.buckets must name three buckets")
    return [bucket.strip() for bucket in buckets]
