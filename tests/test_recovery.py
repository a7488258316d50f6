"""Tests for recovering the Gold stream after checkpoint loss."""

import pytest

from tests.helpers import (
    add_parquet_file,
    append_and_read_stream,
    assert_rows_equal,
    crash_after_each_write,
    make_trade,
    window,
)
from tickflow.schemas import GOLD
from tickflow.sources.tables import Table
from tickflow.streaming import recovery, stages
from tickflow.streaming.runtime import Sink, wait


def test_recovery_preserves_stored_windows_and_appends_later_windows_exactly_once(
    spark, tmp_path, monkeypatch
):
    old_sink = Sink.under(str(tmp_path), "lost")
    sink = Sink.under(str(tmp_path), "gold")
    wait(
        stages.start_gold(
            append_and_read_stream(
                spark, tmp_path / "in", [make_trade(0), make_trade(30), make_trade(60)]
            ),
            old_sink,
        )
    )

    def recover(silver_stream, sink):
        recovery.salvage_gold(spark, old_sink.path, sink.path)
        wait(recovery.start_resumed_gold(silver_stream, sink))

    silver_stream = append_and_read_stream(
        spark,
        tmp_path / "in",
        [make_trade(1, price=99), make_trade(29.999999, "B"), make_trade(90)],
    )
    assert (
        crash_after_each_write(monkeypatch, lambda: recover(silver_stream, sink)) == 3
    )
    expected = [(*window(0), "stored"), (*window(30), "resumed")]
    assert_rows_equal(recovery.read_with_origin(spark, sink.path), expected)

    recover(
        append_and_read_stream(
            spark, tmp_path / "in", [make_trade(61, price=20), make_trade(120)]
        ),
        sink,
    )
    expected.append((*window(60, "A", 15, 2), "resumed"))
    recover(silver_stream, Sink(sink.path, f"{tmp_path}/third checkpoint"))
    assert_rows_equal(recovery.read_with_origin(spark, sink.path), expected)
    with pytest.raises(ValueError, match="in use"):
        recover(silver_stream, sink)


def test_empty_table_resumes_from_beginning(spark, tmp_path):
    sink = Sink.under(str(tmp_path), "gold")
    recovery.salvage_gold(
        spark, add_parquet_file(tmp_path / "old", GOLD, []), sink.path
    )
    wait(
        recovery.start_resumed_gold(
            append_and_read_stream(
                spark, tmp_path / "in", [make_trade(0), make_trade(60)]
            ),
            sink,
        )
    )
    assert_rows_equal(Table(sink.path, GOLD).read(spark), [window(0)])


def test_recovery_rejects_unrelated_target_tables(spark, tmp_path):
    old_path, unrelated_path = (
        add_parquet_file(tmp_path / name, GOLD, [window(0)])
        for name in ("old", "other")
    )
    with pytest.raises(ValueError, match="in use"):
        recovery.salvage_gold(spark, old_path, unrelated_path)
    sink = Sink(unrelated_path, f"{tmp_path}/checkpoint")
    with pytest.raises(ValueError, match="not a salvaged"):
        recovery.start_resumed_gold(
            append_and_read_stream(spark, tmp_path / "in", []), sink
        )
