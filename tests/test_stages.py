"""Tests for the streaming stages: watermarks, restarts and continuous execution."""

import json
import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    add_parquet_file,
    append_and_read_stream,
    assert_rows_equal,
    at,
    collect_rows,
    remove_last_commit,
    message,
    make_trade,
    window,
)
from tickflow.cli.streams import STAGES
from tickflow.operators import lateness, outliers, windows
from tickflow.plans.publishing import publish_trades
from tickflow.queries import feed
from tickflow.queries.dataset import TRADE_MESSAGES
from tickflow.schemas import (
    BRONZE,
    DEAD_LETTER_SCHEMA,
    GOLD,
    MESSAGE_SCHEMA,
    SESSION_SCHEMA,
    SILVER,
)
from tickflow.session import overridden
from tickflow.sources.object_store import ObjectStore
from tickflow.sources.tables import Table
from tickflow.sources.topics import FolderTopic
from tickflow.streaming import recovery, runtime, screening, stages
from tickflow.streaming.batches import start_foreach_batch
from tickflow.streaming.gate import DeliveryGate
from tickflow.streaming.lake import Lake, get_layer_buckets
from tickflow.streaming.progress import BATCH_PROGRESS_SCHEMA, recording_progress
from tickflow.streaming.replay import build_delivery_filters, replay
from tickflow.streaming.runtime import CONTINUOUS, Sink, running, start_append, wait

# Pairs of (delivered trades, windows finalized by that delivery).
DELIVERIES = [
    (
        [(0, "A", 10, 1), (29.999999, "A", 20, 3), (10, "B", 100, 5), (30, "A", 40, 2)],
        [],
    ),
    ([(5, "A", 30, 6), (60, "A", 50, 4)], [(0, "A", 20, 10), (0, "B", 100, 5)]),
    ([(7, "A", 1000, 100)], []),
    ([(8, "A", 2000, 200), (100, "B", 200, 7)], [(30, "A", 40, 2)]),
    ([(101, "B", 300, 1)], []),
    ([(65, "A", 70, 6)], []),
    ([(300, "B", 1, 1)], [(60, "A", 60, 10), (90, "B", 250, 8)]),
]


@pytest.mark.parametrize(
    "local", [True, False], ids=["state on the heap", "state on disk"]
)
def test_late_trades_only_update_open_windows(spark, tmp_path, monkeypatch, local):
    monkeypatch.setattr(runtime, "is_local", lambda _: local)
    sink = Sink.under(str(tmp_path), "gold")
    expected = []
    for trades, closed_windows in DELIVERIES:
        silver = append_and_read_stream(
            spark, tmp_path / "silver", [make_trade(*row) for row in trades]
        )
        wait(stages.start_gold(silver, sink))
        expected += [window(*row) for row in closed_windows]
        assert_rows_equal(Table(sink.path, GOLD).read(spark), expected)
    assert any(Path(sink.checkpoint).rglob("*.delta" if local else "*.changelog"))


def test_writes_are_exactly_once_across_restarts_and_crashes(spark, tmp_path):
    lake = Lake.under(str(tmp_path))
    error_sink = Sink.under(str(tmp_path), "errors")

    def process_messages(*messages):
        lake.run(
            append_and_read_stream(spark, tmp_path / "topic", messages, MESSAGE_SCHEMA)
        )
        wait(
            stages.start_dead_letters(
                Table(lake.bronze.path, BRONZE).stream(spark), error_sink
            )
        )

    process_messages(message(1, 10), message(2, -1))
    # Simulate a crash: leave orphan files from incomplete batches and remove the last commits.
    add_parquet_file(lake.bronze.path, BRONZE, [('{"price": 999}', 0)])
    add_parquet_file(lake.silver.path, SILVER, [make_trade(3, price=999)])
    for sink in (lake.bronze, lake.silver, lake.gold, error_sink):
        remove_last_commit(sink.checkpoint)
    process_messages(message(4, 20), message(60, 30))
    lake.run(FolderTopic(f"{tmp_path}/topic").stream(spark))

    bronze = Table(lake.bronze.path, BRONZE).read(spark)
    assert_rows_equal(bronze.select("kafka_ingest_time"), [(1,), (2,), (4,), (60,)])
    assert_rows_equal(
        Table(lake.silver.path, SILVER).read(spark).select("price"),
        [(10,), (20,), (30,)],
    )
    assert collect_rows(
        Table(error_sink.path, DEAD_LETTER_SCHEMA).read(spark), "reason"
    ) == [("non_positive_price",)]
    assert_rows_equal(Table(lake.gold.path, GOLD).read(spark), [window(0, "A", 15, 2)])


def test_running_stages_process_new_messages_and_report_progress(spark, tmp_path):
    lake = Lake.under(str(tmp_path))
    metrics = Table(f"{tmp_path}/metrics", BATCH_PROGRESS_SCHEMA)
    topic = FolderTopic(add_parquet_file(tmp_path / "topic", MESSAGE_SCHEMA, []))
    with (
        recording_progress(spark, metrics.path),
        running(lake.start(topic.stream(spark), CONTINUOUS)) as queries,
    ):
        for messages in (
            [message(1, 10), message(60, 20)],
            [message(2, 99), message(61, 0)],
        ):
            add_parquet_file(topic.path, MESSAGE_SCHEMA, messages)
            for query in queries:
                query.processAllAvailable()
    assert not spark.streams.active
    assert_rows_equal(Table(lake.gold.path, GOLD).read(spark), [window(0, "A", 10, 1)])
    totals = metrics.read(spark).groupBy("stage").sum("input_rows", "dropped_late_rows")
    assert_rows_equal(totals, [("bronze", 4, 0), ("silver", 4, 0), ("gold", 3, 1)])


def test_progress_metrics_count_all_topic_messages(spark, data_dir):
    metrics = feed.stream_progress_metrics(spark, data_dir)
    row_counts = dict(collect_rows(metrics.groupBy("stage").sum("input_rows")))
    assert (
        row_counts["bronze"]
        == row_counts["silver"]
        == TRADE_MESSAGES.read(spark, data_dir).count()
    )
    assert 0 < row_counts["gold"] < row_counts["silver"]


def start_publisher(trades, sink):
    return stages.start_publisher(trades, FolderTopic(sink.path), sink.checkpoint)


def start_gate(silver, sink):
    return DeliveryGate(sink, f"{sink.path} quarantine", f"{sink.path} log").start(
        silver
    )


def start_silver_with_errors(bronze, sink):
    return stages.start_silver_with_errors(bronze, sink, errors=f"{sink.path} errors")


def start_clock_guard(silver, sink):
    return next(screening.start_clock_guard(silver, sink, sink))


def start_screen(silver, sink):
    baseline_path = add_parquet_file(
        f"{sink.path} baseline", outliers.BASELINE_SCHEMA, []
    )
    return screening.start_outlier_quarantine(
        silver, baseline_path, sink, f"{sink.path} quarantine"
    )


# Exclude start_resumed_gold: its purpose is to attach a new checkpoint to an existing table.
STAGE_LAUNCHERS = {
    **{
        name: stage
        for name, stage in STAGES.items()
        if recovery.start_resumed_gold not in stage
    },
    "silver-and-errors": (BRONZE, start_silver_with_errors),
    "bronze": (MESSAGE_SCHEMA, stages.start_bronze),
    "publisher": (SILVER, start_publisher),
    "delivery-gate": (SILVER, start_gate),
    "clock-guard": (SILVER, start_clock_guard),
    "screen": (SILVER, start_screen),
}


@pytest.mark.parametrize("name", STAGE_LAUNCHERS)
def test_rejects_mismatched_table_and_checkpoint(spark, tmp_path, name):
    schema, start_stage = STAGE_LAUNCHERS[name]
    rows = {"trade_id": [make_trade(0), make_trade(90)], "raw_payload": [("{}", 0)]}
    source = append_and_read_stream(
        spark, tmp_path / "in", rows.get(schema.names[0], [message(0)]), schema
    )
    (tmp_path / "table").mkdir()
    wait(start_stage(source, Sink(f"{tmp_path}/table", f"{tmp_path}/checkpoint")))
    for table, checkpoint in [("table", "new checkpoint"), ("new table", "checkpoint")]:
        with pytest.raises(ValueError, match="in use"):
            start_stage(source, Sink(f"{tmp_path}/{table}", f"{tmp_path}/{checkpoint}"))


def test_rejects_mixing_batch_and_streaming_writes_to_a_topic(spark, tmp_path):
    trades = append_and_read_stream(
        spark, tmp_path / "trades", [make_trade(0), make_trade(1)]
    )
    batch_topic = FolderTopic(f"{tmp_path}/published")
    stream_sink = Sink.under(str(tmp_path), "topic")
    publish_trades(spark, f"{tmp_path}/trades", batch_topic)
    wait(start_publisher(trades, stream_sink))
    for checkpoint in (f"{tmp_path}/new", stream_sink.checkpoint):
        with pytest.raises(ValueError, match="in use"):
            stages.start_publisher(trades, batch_topic, checkpoint)
    with pytest.raises(ValueError, match="belongs to a stream"):
        publish_trades(spark, f"{tmp_path}/trades", FolderTopic(stream_sink.path))
    assert (
        batch_topic.read(spark).count()
        == FolderTopic(stream_sink.path).read(spark).count()
        == 2
    )


def test_max_files_does_not_change_gold_for_out_of_order_files(spark, tmp_path):
    for time in (600, 300, 0, 150):
        topic = FolderTopic(
            add_parquet_file(tmp_path / "topic", MESSAGE_SCHEMA, [message(time)]),
            max_files=1,
        )
    lake = replace(Lake.under(str(tmp_path)), max_files=1)
    lake.run(topic.stream(spark))
    assert_rows_equal(
        Table(lake.gold.path, GOLD).read(spark), [window(0), window(150), window(300)]
    )

    for pipeline, source in [
        (lake, FolderTopic(topic.path)),
        (Lake.under(str(tmp_path)), topic),
    ]:
        with pytest.raises(ValueError, match="drain the backlog"):
            pipeline.run(source.stream(spark), CONTINUOUS)


@pytest.mark.parametrize(
    "name",
    "gold sliding-gold dedup-gold live-gold sessions price-jumps clock-guard delivery-gate".split(),
)
def test_event_time_stages_reject_max_files(spark, tmp_path, name):
    silver = Table(add_parquet_file(tmp_path / "in", SILVER, []), SILVER).stream(
        spark, max_files=1
    )
    with pytest.raises(ValueError, match="a cap on"):
        STAGE_LAUNCHERS[name][1](silver, Sink.under(str(tmp_path), "out"))


def test_layers_are_partitioned_by_utc_date_and_checkpoints_keep_checksums(
    spark, tmp_path
):
    lake = Lake.under(str(tmp_path))
    messages = [message(86_399, ingested=86_400), message(3 * 86_400)]
    lake.run(
        append_and_read_stream(spark, tmp_path / "topic", messages, MESSAGE_SCHEMA)
    )
    ingest_partitions = ["ingest_date=2024-01-02", "ingest_date=2024-01-04"]
    layout = {
        lake.bronze: ingest_partitions,
        lake.silver: ingest_partitions,
        lake.gold: ["window_date=2024-01-01"],
    }
    for sink, partitions in layout.items():
        assert sorted(path.name for path in Path(sink.path).glob("*=*")) == partitions
    assert any(Path(lake.gold.checkpoint).rglob("[0-9]*.delta.crc"))


def test_existing_unpartitioned_table_stays_unpartitioned(spark, tmp_path):
    sink = Sink.under(str(tmp_path), "out")
    silver = append_and_read_stream(spark, tmp_path / "in", [make_trade(0)])
    writer = silver.writeStream.trigger(availableNow=True)
    wait(writer.start(sink.path, "parquet", checkpointLocation=sink.checkpoint))
    wait(
        start_append(
            append_and_read_stream(spark, tmp_path / "in", [make_trade(1)]),
            "copy",
            sink,
        )
    )
    assert_rows_equal(spark.read.parquet(sink.path), [make_trade(0), make_trade(1)])


def test_buckets_are_configurable(spark):
    store = ObjectStore("https://store.invalid")
    settings = {"spark.tickflow.store.buckets": "raw, lake/clean, lake/metrics"}
    with overridden(
        spark, {**settings, **store.settings("raw"), **store.settings("lake")}
    ):
        assert (
            Lake.in_buckets(spark, store).silver.path
            == "s3a://lake/clean/financial_trades"
        )
    assert get_layer_buckets(spark) == ["bronze", "silver", "gold"]


def test_max_files_limits_micro_batch_size(spark, tmp_path):
    for price in (1, 2, 3):
        source_path = add_parquet_file(
            tmp_path / "bronze", BRONZE, [(json.dumps({"price": price}), 0)]
        )
    bronze = Table(source_path, BRONZE).stream(spark, max_files=1)
    query = stages.start_silver(bronze, Sink.under(str(tmp_path), "out"))
    wait(query)
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]


def test_query_failure_stops_other_queries(spark, tmp_path):
    def fail_batch(batch, batch_id):
        raise RuntimeError("made-up failure")

    trades = append_and_read_stream(spark, tmp_path / "silver", [make_trade(0)])
    healthy_query = stages.start_gold(
        trades, Sink.under(str(tmp_path), "gold"), CONTINUOUS
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        wait(
            healthy_query,
            start_foreach_batch(
                trades, "failing", fail_batch, f"{tmp_path}/failing", CONTINUOUS
            ),
        )
    assert not healthy_query.isActive


def test_late_trade_merges_two_open_sessions(spark, tmp_path):
    sink = Sink.under(str(tmp_path), "sessions")
    for trades in [make_trade(0), make_trade(80)], [
        make_trade(55),
        make_trade(170, "B"),
    ]:
        wait(
            stages.start_sessions(
                append_and_read_stream(spark, tmp_path / "in", trades), sink
            )
        )
    assert_rows_equal(
        Table(sink.path, SESSION_SCHEMA).read(spark), [("A", 0, 140, 3, 3)]
    )


@pytest.mark.parametrize("stored_as", ["file", "folder", "streamed table"])
def test_replay_emits_each_row_once_in_delivery_order(spark, tmp_path, stored_as):
    trades = [make_trade(time) for time in (25, 9.999999, None, 10, 20, 10)]
    paths = {"file": f"{tmp_path}/in/part-00000.parquet", "folder": f"{tmp_path}/in"}
    staging_sink = Sink.under(str(tmp_path), "streamed")
    output_sink = Sink.under(str(tmp_path), "out")
    wait(
        start_append(
            append_and_read_stream(spark, paths["folder"], trades), "copy", staging_sink
        )
    )
    row_counts = []

    def process_stream(stream):
        wait(start_append(stream, "copy", output_sink))
        row_counts.append(Table(output_sink.path, SILVER).read(spark).count())

    table = Table(paths.get(stored_as, staging_sink.path), SILVER)
    replay(
        spark,
        table,
        build_delivery_filters("trade_timestamp", at(10), at(11), at(20)),
        process_stream,
    )
    assert row_counts == [1, 3, 3, 6]
    assert_rows_equal(Table(output_sink.path, SILVER).read(spark), trades)


def test_lateness_report_matches_streaming_output(spark, tmp_path):
    rng = random.Random(11)
    trades = [make_trade(event_time, ingested=239) for event_time in (600, None)]
    for ingest_time in range(240):
        event_time = ingest_time - rng.choice([0, 0, 0, 30, 60, 100])
        trades.append(
            make_trade(
                event_time,
                rng.choice(["A", None]),
                rng.uniform(9, 11),
                ingested=ingest_time,
            )
        )
    table = Table(add_parquet_file(tmp_path / "silver", SILVER, trades), SILVER)
    sink = Sink.under(str(tmp_path), "gold")
    cutoffs = map(at, (60, 120, 180))
    replay(
        spark,
        table,
        build_delivery_filters("ingest_timestamp", *cutoffs),
        lambda silver: wait(stages.start_gold(silver, sink)),
    )

    batch_windows = {
        row[:3]: row[3:] for row in collect_rows(windows.to_gold(table.read(spark)))
    }
    streamed_windows = {
        row[:3]: row[5:7]
        for row in collect_rows(lateness.compute_window_corrections(table.read(spark)))
    }
    expected = [
        (*key, *metrics)
        for key, metrics in (batch_windows | streamed_windows).items()
        if metrics[0]
    ]
    assert streamed_windows
    assert_rows_equal(
        Table(sink.path, GOLD).read(spark), [row for row in expected if row[0] < 600]
    )
