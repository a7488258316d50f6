"""Tests for ``foreachBatch`` and two-sink streams, including idempotency on batch replay."""

import math
from datetime import date
from pathlib import Path

from tests.helpers import (
    add_parquet_file,
    append_and_read_stream,
    assert_rows_equal,
    list_data_files,
    remove_last_commit,
    make_trade,
    window,
)
from tickflow.plans.reporting import report_table
from tickflow.plans.screening import write_baseline
from tickflow.schemas import GOLD_WITH_COUNT_SCHEMA, GOLD, SILVER
from tickflow.sources.tables import BatchTable, Table
from tickflow.streaming import alerts, live, reports, resends, screening
from tickflow.streaming.runtime import Sink, wait

DAY = 86_400


def deliver_with_crashes(spark, base_dir, deliveries, process_stream, *checkpoints):
    """Process each delivery, then remove its last commit and rerun to simulate crash recovery."""
    for trades in deliveries:
        source = append_and_read_stream(spark, base_dir / "in", trades)
        process_stream(source)
        for checkpoint in checkpoints:
            remove_last_commit(checkpoint)
        process_stream(source)


def run_with_crashes(spark, base_dir, deliveries, start_stage):
    """Run a single-sink stage with a simulated crash after each delivery and return the sink."""
    sink = Sink.under(str(base_dir), "out")
    deliver_with_crashes(
        spark,
        base_dir,
        deliveries,
        lambda silver: wait(start_stage(silver, sink)),
        sink.checkpoint,
    )
    return sink


def test_deduplicates_across_restarts_and_evicts_expired_state(spark, tmp_path):
    null_id_trade = make_trade(2, price=30, volume=None, trade_id=None)
    deliveries = [
        [make_trade(1), null_id_trade],
        [
            make_trade(1, ingested=9),
            make_trade(1, price=20),
            null_id_trade,
            make_trade(90),
        ],
        [make_trade(3, price=99), make_trade(90)],
    ]
    sink = run_with_crashes(
        spark, tmp_path, deliveries, resends.start_deduplicated_gold
    )
    assert_rows_equal(
        Table(sink.path, GOLD_WITH_COUNT_SCHEMA).read(spark),
        [(*window(0, "A", 20, 2), 3)],
    )
    query = resends.start_deduplicated_gold(
        append_and_read_stream(spark, tmp_path / "in", [make_trade(500)]), sink
    )
    wait(query)
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 1


def test_trade_behind_watermark_is_counted_once_in_open_window(spark, tmp_path):
    deliveries = [
        [make_trade(1), make_trade(55)],
        [make_trade(1), make_trade(2, price=20)],
        [make_trade(60)],
    ]
    sink = run_with_crashes(
        spark, tmp_path, deliveries, resends.start_deduplicated_gold
    )
    assert_rows_equal(
        Table(sink.path, GOLD_WITH_COUNT_SCHEMA).read(spark),
        [(*window(0, "A", 15, 2), 2)],
    )


def test_live_gold_rewrites_only_affected_partitions_with_one_file_each(
    spark, tmp_path
):
    sink = Sink.under(str(tmp_path), "live")

    def process_and_list_files(trades):
        wait(
            live.start_live_gold(
                append_and_read_stream(spark, tmp_path / "in", trades), sink
            )
        )
        files = live.get_live_gold_table(sink.path).read(spark).inputFiles()
        return sorted(files, key=lambda path: Path(path).parent.name)

    before = process_and_list_files(
        [make_trade(time, symbol) for time in (3599, 3600) for symbol in "ABCDEFGH"]
    )
    after = process_and_list_files([make_trade(3601)])
    assert len(before) == 2 and after[0] == before[0] and before[1] not in after


def test_live_gold_has_no_duplicate_windows(spark, tmp_path):
    deliveries = [
        [make_trade(0), make_trade(DAY, None, 10), make_trade(DAY, "B")],
        [make_trade(1, price=99), make_trade(DAY + 1, None, 20)],
    ]
    sink = run_with_crashes(spark, tmp_path, deliveries, live.start_live_gold)
    assert_rows_equal(
        live.get_live_gold_table(sink.path).read(spark).drop("window_hour"),
        [(*window(0), 1), (*window(DAY, None, 15, 2), 2), (*window(DAY, "B"), 1)],
    )


def test_late_trade_does_not_overwrite_latest_price(spark, tmp_path):
    deliveries = [
        [make_trade(DAY, "A", 1), make_trade(5, "B", 3), make_trade(5, "C", 7)],
        [
            make_trade(0, "A", 2),
            make_trade(5, "B", 2, ingested=6),
            make_trade(9, "C", math.nan),
        ],
    ]
    sink = run_with_crashes(spark, tmp_path, deliveries, live.start_latest_prices)
    assert_rows_equal(
        live.get_latest_price_table(sink.path)
        .read(spark)
        .select(live.LATEST_PRICE_SCHEMA.names),
        [("A", 1, DAY, 2), ("B", 2, 5, 2), ("C", 7, 5, 1)],
    )


def test_detects_price_jumps_across_restarts(spark, tmp_path):
    deliveries = [
        [
            make_trade(0, "A", 100),
            make_trade(30, "A", 101),
            make_trade(0, "B", 50),
            make_trade(90, "C"),
        ],
        [
            make_trade(3 * DAY, "A", 110),
            make_trade(3 * DAY + 30, "A", 100),
            make_trade(4 * DAY, "C"),
        ],
        [
            make_trade(5 * DAY, "B", 40),
            make_trade(5 * DAY, "A", 101),
            make_trade(6 * DAY, "C"),
        ],
    ]
    sink = run_with_crashes(spark, tmp_path, deliveries, alerts.start_price_jumps)
    assert_rows_equal(
        BatchTable(sink.path, alerts.PRICE_JUMP_SCHEMA).read(spark).drop("batch_id"),
        [
            (3 * DAY, "A", 110, 30, 101),
            (3 * DAY + 30, "A", 100, 3 * DAY, 110),
            (5 * DAY, "B", 40, 0, 50),
        ],
    )


def test_accepted_and_quarantined_trades_are_written_exactly_once(spark, tmp_path):
    history_path = add_parquet_file(
        tmp_path / "history", SILVER, [make_trade(0, price=p) for p in (9, 10, 11)]
    )
    baseline_path = f"{tmp_path}/baseline"
    write_baseline(spark, history_path, baseline_path)
    accepted_sink = Sink.under(str(tmp_path), "kept")
    quarantine_path = f"{tmp_path}/held"
    deliver_with_crashes(
        spark,
        tmp_path,
        [
            [make_trade(1, price=13), make_trade(1, price=13.01)],
            [make_trade(2, "B"), make_trade(2, price=math.inf)],
        ],
        lambda silver: wait(
            screening.start_outlier_quarantine(
                silver, baseline_path, accepted_sink, quarantine_path
            )
        ),
        accepted_sink.checkpoint,
    )

    def read_verdicts(path):
        return (
            Table(path, screening.SCREENED_SCHEMA)
            .read(spark)
            .select("price", "verdict")
        )

    assert_rows_equal(
        read_verdicts(accepted_sink.path), [(13, "ok"), (10, "no_baseline")]
    )
    assert_rows_equal(
        read_verdicts(quarantine_path), [(13.01, "outlier"), (math.inf, "non_finite")]
    )


def test_future_dated_trade_does_not_advance_watermark(spark, tmp_path):
    gold_sink = Sink.under(str(tmp_path), "gold")
    quarantine_sink = Sink.under(str(tmp_path), "held")
    future_trade = make_trade(DAY, "B", ingested=2)
    deliver_with_crashes(
        spark,
        tmp_path,
        [
            [make_trade(11, ingested=1), future_trade, make_trade(None)],
            [make_trade(20, price=20), make_trade(60)],
        ],
        lambda silver: wait(
            *screening.start_clock_guard(silver, gold_sink, quarantine_sink)
        ),
        gold_sink.checkpoint,
        quarantine_sink.checkpoint,
    )
    assert_rows_equal(Table(gold_sink.path, GOLD).read(spark), [window(0, "A", 15, 2)])
    assert_rows_equal(Table(quarantine_sink.path, SILVER).read(spark), [future_trade])


def test_report_refresh_rewrites_only_affected_date_partitions(spark, tmp_path):
    gold_path = f"{tmp_path}/gold"
    sink = Sink.under(str(tmp_path), "report")

    def process_windows(*windows):
        wait(
            reports.start_report_refresh(
                append_and_read_stream(spark, gold_path, windows, GOLD), gold_path, sink
            )
        )

    def list_files_for_days_2_to_4():
        return [
            list_data_files(f"{sink.path}/report_date=2024-01-0{day}")
            for day in (2, 3, 4)
        ]

    process_windows(*(window(day * DAY) for day in range(4)))
    original_files = list_files_for_days_2_to_4()
    process_windows(window(30), window(4 * DAY))
    remove_last_commit(sink.checkpoint)
    process_windows()
    assert_rows_equal(
        report_table(sink.path).read(spark).select("report_date", "window_count"),
        [(date(2024, 1, day), 2 if day == 1 else 1) for day in range(1, 6)],
    )
    assert all(original_files) and list_files_for_days_2_to_4() == original_files
