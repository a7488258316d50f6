"""Tests for Kafka topics, using a fake file-backed connector.

The broker address is a placeholder; no connection is made.
"""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import datasource

from tests.helpers import (
    add_parquet_file,
    append_and_read_stream,
    assert_rows_equal,
    collect_rows,
    make_df,
    make_trade,
)
from tickflow.operators import refine
from tickflow.plans.publishing import publish_trades
from tickflow.schemas import BRONZE, MESSAGE_SCHEMA, TRADE_SCHEMA, schema
from tickflow.session import overridden
from tickflow.sources import topics
from tickflow.sources.tables import Table
from tickflow.sources.topics import KafkaTopic, from_kafka, to_kafka
from tickflow.streaming import stages
from tickflow.streaming.runtime import Sink, wait

SERVERS = "broker.invalid:9092"

KAFKA_RECORD_SCHEMA = schema(
    key="binary",
    value="binary",
    topic="string",
    partition="integer",
    offset="long",
    timestamp="timestamp",
    timestampType="integer",
)


def make_fake_kafka_source(log_dir):
    """Build a data source with Kafka's options and schema. Each topic is a file, one value per line.

    The classes are defined locally so they are pickled by value for Spark's Python workers.
    """

    def get_log_path(options, topic_option):
        assert options["kafka.bootstrap.servers"] == SERVERS
        return Path(log_dir, options[topic_option])

    class Writer(datasource.DataSourceWriter, datasource.DataSourceStreamWriter):
        def __init__(self, write_schema, options):
            assert write_schema.names == ["value"]
            self.log = get_log_path(options, "topic")

        def write(self, rows):
            with self.log.open("ab") as log_file:
                log_file.write(b"".join(row.value + b"\n" for row in rows))
            return datasource.WriterCommitMessage()

        def commit(self, *_):
            pass

    class Reader(datasource.DataSourceStreamReader):
        def __init__(self, options):
            assert options["startingOffsets"] == "earliest"
            self.log = get_log_path(options, "subscribe")

        def initialOffset(self):
            return {"offset": 0}

        def latestOffset(self):
            return {"offset": len(self.log.read_bytes().splitlines())}

        def partitions(self, start, end):
            return [datasource.InputPartition(range(start["offset"], end["offset"]))]

        def read(self, partition):
            values = self.log.read_bytes().splitlines()
            now = datetime.now(UTC)
            return (
                (None, values[offset], self.log.name, 0, offset, now, 0)
                for offset in partition.value
            )

    class FakeKafkaSource(datasource.DataSource):
        def schema(self):
            return KAFKA_RECORD_SCHEMA

        def writer(self, schema, overwrite):
            return Writer(schema, self.options)

        streamWriter = writer

        def streamReader(self, schema):
            return Reader(self.options)

    return FakeKafkaSource


@pytest.fixture
def topic(spark, tmp_path, monkeypatch):
    fake_source = make_fake_kafka_source(tmp_path)
    spark.dataSource.register(fake_source)
    monkeypatch.setattr(topics, "KAFKA_FORMAT", fake_source.name())
    return KafkaTopic(SERVERS, "ticks")


def test_bronze_ingests_published_trades_exactly_once_from_earliest_offset(
    spark, tmp_path, topic
):
    batch_trades = [make_trade(0)[:5], make_trade(1.5, "é")[:5]]
    stream_trades = [make_trade(None, None, -1.0)[:5]]
    sink = Sink.under(str(tmp_path), "bronze")

    publish_trades(
        spark, add_parquet_file(tmp_path / "table", TRADE_SCHEMA, batch_trades), topic
    )
    wait(stages.start_bronze(topic.stream(spark), sink))
    input_stream = append_and_read_stream(
        spark, tmp_path / "stream", stream_trades, TRADE_SCHEMA
    )
    wait(stages.start_publisher(input_stream, topic, f"{tmp_path}/publisher"))
    wait(stages.start_bronze(topic.stream(spark), sink))

    parsed_df = refine.parse_bronze(Table(sink.path, BRONZE).read(spark))
    assert_rows_equal(
        parsed_df.select(TRADE_SCHEMA.names), batch_trades + stream_trades
    )


def test_read_and_write_options():
    topic = KafkaTopic(SERVERS, "ticks", 500, {"kafka.security.protocol": "SSL"})
    client_options = {
        "kafka.bootstrap.servers": SERVERS,
        "kafka.security.protocol": "SSL",
    }
    read_options = {
        "subscribe": "ticks",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.read_options() == client_options | read_options | {
        "maxRecordsPerPartition": "1000000"
    }
    assert topic.write_options() == client_options | {"topic": "ticks"}


def test_topic_from_settings(spark):
    assert KafkaTopic.from_session(spark) is None
    with overridden(spark, {"spark.tickflow.kafka.servers": SERVERS}):
        assert KafkaTopic.from_session(spark) == KafkaTopic(SERVERS)


def test_records_map_to_messages_and_back(spark):
    messages_df = from_kafka(
        make_df(spark, KAFKA_RECORD_SCHEMA, [(b"k", b"v", "ticks", 2, 2**40, 5, 0)])
    )
    assert messages_df.schema == MESSAGE_SCHEMA
    assert collect_rows(messages_df) == [(2**40, 2, "ticks", b"k", b"v", 5)]
    assert to_kafka(messages_df).toArrow().to_pylist() == [{"value": b"v"}]
