"""Tests for reports on a date-partitioned Gold table and for the lake's daily close."""

import re
from datetime import date

from tests.helpers import (
    add_parquet_file,
    append_and_read_stream,
    assert_rows_equal,
    crash_after_each_write,
    list_data_files,
    message,
    get_physical_plan,
    window,
)
from tickflow.plans import reporting
from tickflow.schemas import GOLD, MESSAGE_SCHEMA
from tickflow.sources.tables import Table
from tickflow.streaming.day_close import DayClose
from tickflow.streaming.lake import Lake
from tickflow.streaming.replay import replay_by_date
from tickflow.streaming.runtime import Sink, start_append, wait

DAY = 86_400


def january(day):
    return date(2024, 1, day)


def make_day_close(root_dir):
    return DayClose(
        Lake.under(str(root_dir)), f"{root_dir}/report", f"{root_dir}/closes"
    )


def read_report(spark, day_close):
    return day_close.report.read_or_empty(spark).select(
        "report_date", "total_volume", "reported_on"
    )


def test_daily_report_prunes_other_dates(spark, tmp_path):
    windows = [window(DAY - 30), window(DAY), window(2 * DAY - 30), window(2 * DAY)]
    sink = Sink.under(str(tmp_path), "gold")
    wait(
        start_append(
            append_and_read_stream(spark, tmp_path / "flat", windows, GOLD),
            "copy",
            sink,
        )
    )
    for path, filter_pattern in [
        (sink.path, r"PartitionFilters: \[[^]]*window_date"),
        (f"{tmp_path}/flat", r"PushedFilters: \[[^]]*GreaterThanOrEqual\(window_start"),
    ]:
        df = Table(path, GOLD).read_days(spark, january(2), january(2))
        assert_rows_equal(df.select(GOLD.names), windows[1:3])
        assert re.search(filter_pattern, get_physical_plan(df))

    for day in (1, 3):
        # Corrupt the other partitions so that the report fails if it reads them.
        list_data_files(f"{sink.path}/window_date={january(day)}")[0].write_bytes(
            b"not Parquet"
        )
    assert reporting.write_daily_report(
        spark, sink.path, f"{tmp_path}/report", january(2)
    ).ok


def test_day_is_reported_when_watermark_reaches_end_of_day(spark, tmp_path):
    day_close = make_day_close(tmp_path)

    def ingest_and_close(day, *event_times):
        messages = [message(time, ingested=(day - 1) * DAY) for time in event_times]
        return day_close.run(
            append_and_read_stream(spark, tmp_path / "topic", messages, MESSAGE_SCHEMA),
            january(day),
        ).ok

    assert ingest_and_close(1, 0, DAY + 29.999999)
    assert_rows_equal(read_report(spark, day_close), [])
    assert ingest_and_close(2, DAY - 1, DAY + 30)
    first_report_files = list_data_files(
        f"{day_close.report_path}/report_date={january(1)}"
    )
    # Day 3 has no trades, and the late trade for the already closed day 1 is dropped.
    assert not ingest_and_close(4, DAY - 2, 3 * DAY + 30)
    assert ingest_and_close(4)
    assert_rows_equal(
        read_report(spark, day_close),
        [(january(1), 2, january(2)), (january(2), 2, january(4))],
    )
    assert (
        list_data_files(f"{day_close.report_path}/report_date={january(1)}")
        == first_report_files
    )


def test_day_close_recovers_after_crash(spark, tmp_path, monkeypatch):
    day_close = make_day_close(tmp_path)
    crashed_days = set()
    messages = [message(day * DAY + 60) for day in range(3)]
    topic = Table(
        add_parquet_file(tmp_path / "topic", MESSAGE_SCHEMA, messages), MESSAGE_SCHEMA
    )

    def crash_once_then_close(df, day):
        if day not in crashed_days:
            crashed_days.add(day)
            day_close.lake.deliver(df, day)
            raise RuntimeError("made-up crash")
        assert day_close.run(df, day).ok

    crash_after_each_write(
        monkeypatch,
        lambda: replay_by_date(
            spark, topic, "message_timestamp", crash_once_then_close
        ),
    )
    assert_rows_equal(
        read_report(spark, day_close),
        [(january(1), 1, january(2)), (january(2), 1, january(3))],
    )
