"""Tests for the quality gate before Gold, standalone and in a lake with a dead-letter table."""

from dataclasses import replace
from datetime import date

import pytest

from tests.helpers import (
    add_parquet_file,
    append_and_read_stream,
    assert_rows_equal,
    crash_after_each_write,
    remove_last_commit,
    message,
    make_trade,
    window,
)
from tickflow.schemas import BRONZE, DEAD_LETTER_SCHEMA, GOLD, MESSAGE_SCHEMA, SILVER
from tickflow.sources.tables import Table
from tickflow.streaming import stages
from tickflow.streaming.gate import DeliveryGate
from tickflow.streaming.lake import Lake
from tickflow.streaming.runtime import CONTINUOUS, Sink, running, wait

DAY = 86_400
FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))


def read_gate_log(spark, gate):
    return gate.log.read(spark).drop("delivery")


def count_quarantine_reasons(spark, gate):
    return gate.quarantine.read(spark).groupBy("reason").count()


def make_validated_lake(base_dir):
    gate = DeliveryGate.under(f"{base_dir}/gate", deviations=3)
    return replace(Lake.under(str(base_dir)), errors=f"{base_dir}/errors", gate=gate)


def test_gate_releases_only_passing_deliveries_to_gold(spark, tmp_path):
    gate = DeliveryGate.under(f"{tmp_path}/gate")
    gold_sink = Sink.under(str(tmp_path), "gold")

    def make_daily_trades(day_offset, valid_count):
        return [make_trade(day_offset * DAY)] * valid_count + [
            make_trade(day_offset * DAY, volume=0)
        ]

    for trades, last_day in [
        (make_daily_trades(0, 19), FIRST),
        (make_daily_trades(1, 18) + make_daily_trades(2, 30), THIRD),
    ]:
        silver_stream = append_and_read_stream(spark, tmp_path / "in", trades)
        gate.deliver(silver_stream, last_day)
        remove_last_commit(gate.sink.checkpoint)
        gate.deliver(silver_stream, last_day)
        wait(
            stages.start_gold(
                Table(gate.released.path, SILVER).stream(spark), gold_sink
            )
        )
    expected = [
        (FIRST, 20, 1, True, 19),
        (SECOND, 19, 1, False, 0),
        (THIRD, 31, 1, True, 30),
    ]
    assert_rows_equal(read_gate_log(spark, gate), expected)
    assert (gate.released.read(spark).count(), gate.quarantine.read(spark).count()) == (
        49,
        21,
    )
    assert_rows_equal(Table(gold_sink.path, GOLD).read(spark), [window(0, volume=19)])


def test_failing_date_across_three_batches_is_evaluated_once_and_fully_quarantined(
    spark, tmp_path
):
    gate = DeliveryGate.under(f"{tmp_path}/gate", grace_seconds=60)

    def ingest_batch(*trades):
        wait(gate.start(append_and_read_stream(spark, tmp_path / "in", trades)))

    ingest_batch(*[make_trade(0)] * 20)
    ingest_batch(make_trade(1, None), make_trade(DAY + 59.999))
    assert_rows_equal(read_gate_log(spark, gate), [])
    ingest_batch(make_trade(2, volume=0), make_trade(DAY + 60))
    ingest_batch(make_trade(3))
    assert_rows_equal(read_gate_log(spark, gate), [(FIRST, 22, 2, False, 0)])
    assert_rows_equal(gate.released.read(spark), [])
    assert_rows_equal(
        count_quarantine_reasons(spark, gate),
        [
            ("failed_delivery", 20),
            ("missing_symbol", 1),
            ("bad_volume", 1),
            ("after_verdict", 1),
        ],
    )


def test_crash_between_writes_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    lake = make_validated_lake(tmp_path)
    messages = [message(0, price) for price in (9, 11) * 10] + [
        message(60),
        message(0, 500),
    ]
    messages += [message(0, 9e9, volume=0), message(0, -1), message(0, "10")]
    topic = append_and_read_stream(spark, tmp_path / "topic", messages, MESSAGE_SCHEMA)
    assert crash_after_each_write(monkeypatch, lambda: lake.deliver(topic, FIRST)) == 7

    assert Table(lake.bronze.path, BRONZE).read(spark).count() == 25
    assert Table(lake.silver.path, SILVER).read(spark).count() == 23
    errors_df = Table(lake.errors, DEAD_LETTER_SCHEMA).read(spark).select("reason")
    assert_rows_equal(errors_df, [("non_positive_price",), ("missing_price",)])
    assert_rows_equal(
        count_quarantine_reasons(spark, lake.gate),
        [("bad_volume", 1), ("price_outlier", 1)],
    )
    assert_rows_equal(read_gate_log(spark, lake.gate), [(FIRST, 23, 1, True, 21)])
    assert_rows_equal(Table(lake.gold.path, GOLD).read(spark), [window(0, volume=20)])


def test_validated_lake_runs_stages_concurrently_from_empty_directories(
    spark, tmp_path
):
    lake = make_validated_lake(tmp_path)
    with running(
        lake.start(
            append_and_read_stream(spark, tmp_path / "topic", [], MESSAGE_SCHEMA),
            CONTINUOUS,
        )
    ) as queries:
        for messages in (
            [message(0), message(1, 0)],
            [message(60)],
            [message(2 * DAY)],
        ):
            add_parquet_file(tmp_path / "topic", MESSAGE_SCHEMA, messages)
            for query in queries:
                query.processAllAvailable()
    assert_rows_equal(read_gate_log(spark, lake.gate), [(FIRST, 2, 0, True, 2)])
    assert_rows_equal(Table(lake.gold.path, GOLD).read(spark), [window(0)])


@pytest.mark.parametrize("safeguard", ["errors", "gate"])
@pytest.mark.parametrize("step", [1, -1], ids=["removed", "added"])
def test_existing_lake_rejects_validation_config_changes(
    spark, tmp_path, safeguard, step
):
    lake = make_validated_lake(tmp_path)
    topic = append_and_read_stream(spark, tmp_path / "in", [message(0)], MESSAGE_SCHEMA)
    initial_lake, reconfigured_lake = [lake, replace(lake, **{safeguard: None})][::step]
    initial_lake.run(topic)
    with pytest.raises(ValueError, match="in use"):
        reconfigured_lake.run(topic)
