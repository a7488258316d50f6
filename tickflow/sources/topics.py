"""Message topics backed by Kafka or by a Parquet directory with the same schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickflow.schemas import MESSAGE_SCHEMA
from tickflow.sources.tables import RATE_LIMITED_MARKER, Table

# The topic that producers publish to by default.
DEFAULT_TOPIC = "financial_trades"

KAFKA_FORMAT = "kafka"
_KAFKA_READING = {
    "startingOffsets": "earliest",
    # Split a hot partition into offset ranges so that multiple tasks can read it in parallel.
    "maxRecordsPerPartition": "1000000",
}


class Topic(Protocol):
    """A message log. Publishing sends the ``message_value`` column without a key."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages in ``MESSAGE_SCHEMA``, starting from the earliest on the first run."""

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages."""

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of messages."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector, for example ``kafka.security.protocol``.
    Publishing has at-least-once semantics: a retried task can produce duplicate messages.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    max_messages: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_session(cls, spark: SparkSession) -> "KafkaTopic | None":
        """The topic in the settings ``spark.tickflow.kafka.servers`` and ``.topic``, if any."""
        servers = spark.conf.get("spark.tickflow.kafka.servers", None)
        name = spark.conf.get("spark.tickflow.kafka.topic", DEFAULT_TOPIC)
        return cls(servers, name) if servers else None

    def read_options(self) -> dict[str, str]:
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.max_messages)}
            if self.max_messages
            else {}
        )
        return {
            "subscribe": self.name,
            **_KAFKA_READING,
            **rate_limit,
            **self._client(),
        }

    def write_options(self) -> dict[str, str]:
        return {"topic": self.name, **self._client()}

    def stream(self, spark: SparkSession) -> DataFrame:
        messages = from_kafka(
            spark.readStream.load(format=KAFKA_FORMAT, **self.read_options())
        )
        return messages.alias(RATE_LIMITED_MARKER) if self.max_messages else messages

    def publish(self, messages: DataFrame) -> None:
        to_kafka(messages).write.save(
            format=KAFKA_FORMAT, mode="append", **self.write_options()
        )

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(messages)
            .writeStream.format(KAFKA_FORMAT)
            .options(**self.write_options())
        )

    def _client(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return records.select(
        F.col("offset").alias("message_offset"),
        F.col("partition").cast("long").alias("partition_id"),
        "topic",
        F.col("key").alias("message_key"),
        F.col("value").alias("message_value"),
        F.col("timestamp").alias("message_timestamp"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to keyless records, which the Kafka sink distributes across partitions."""
    return messages.select(F.col("message_value").alias("value"))


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet directory of messages, used as a topic archive or as a feed without a broker.

    Published messages are timestamped. The broker-assigned partition and offset fields stay null.
    """

    path: str
    max_files: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return Table(self.path, MESSAGE_SCHEMA).read(spark)

    def stream(self, spark: SparkSession) -> DataFrame:
        return Table(self.path, MESSAGE_SCHEMA).stream(spark, self.max_files)

    def publish(self, messages: DataFrame) -> None:
        Table(self.path, MESSAGE_SCHEMA).append(_to_timestamped_messages(messages))

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            _to_timestamped_messages(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )


def _to_timestamped_messages(messages: DataFrame) -> DataFrame:
    populated_columns = {
        "message_value": F.col("message_value"),
        "message_timestamp": F.timestamp_millis(F.unix_millis(F.current_timestamp())),
    }
    return messages.select(
        [
            populated_columns.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name)
            for f in MESSAGE_SCHEMA
        ]
    )
