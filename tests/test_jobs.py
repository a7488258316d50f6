"""Tests for batch job output, idempotency and validation."""

import math
from datetime import date
from pathlib import Path

import pytest

from tests.helpers import (
    add_parquet_file,
    assert_rows_equal,
    list_data_files,
    connect_duckdb,
    collect_rows,
    make_trade,
    window,
)
from tickflow.plans import compaction, rebuild, reporting, screening
from tickflow.queries import layers
from tickflow.schemas import (
    BRONZE,
    DEAD_LETTER_SCHEMA,
    GOLD,
    LISTING_SCHEMA,
    SILVER,
    schema,
)
from tickflow.sources.tables import Table

DAY = 86_400

# Synthetic payloads: valid, accepted but failing strict validation, repairable, and unrepairable.
PAYLOADS = [
    '{"trade_id": "0123abcd-0000-4000-8000-00000000ABCD", "symbol": "A", "price": 2, "volume": 100,'
    ' "timestamp": "2024-01-01T00:00:01", "venue": "X"}',
    '{"trade_id": "x", "symbol": "A", "price": 4, "volume": 101,'
    ' "timestamp": "2024-01-01T00:00:02"}',
    '{"price": "8"}',
    "oops",
]


@pytest.fixture
def bronze(tmp_path):
    return add_parquet_file(
        tmp_path / "bronze", BRONZE, [(payload, 0) for payload in PAYLOADS]
    )


def test_daily_report_rerun_overwrites_only_target_date(spark, tmp_path):
    gold_path = add_parquet_file(tmp_path / "gold", GOLD, [window(0), window(DAY)])
    report_path = f"{tmp_path}/report"
    assert reporting.write_daily_report(spark, gold_path, report_path).ok
    add_parquet_file(gold_path, GOLD, [window(DAY - 30), window(DAY + 30)])
    assert reporting.write_daily_report(
        spark, gold_path, report_path, date(2024, 1, 1)
    ).ok
    assert_rows_equal(
        reporting.report_table(report_path)
        .read(spark)
        .select("report_date", "window_count"),
        [(date(2024, 1, 1), 2), (date(2024, 1, 2), 1)],
    )


def test_no_report_is_written_without_data(spark, tmp_path):
    gold_path = f"{tmp_path}/gold"
    report_path = f"{tmp_path}/report"
    assert not reporting.write_daily_report(spark, gold_path, report_path).ok
    assert not reporting.write_daily_report(
        spark, add_parquet_file(gold_path, GOLD, []), report_path
    ).ok
    add_parquet_file(gold_path, GOLD, [window(0)])
    assert not reporting.write_daily_report(
        spark, gold_path, report_path, date(2024, 1, 2)
    ).ok
    assert not Path(report_path).exists()


def test_rebuild_is_idempotent(spark, tmp_path, bronze):
    bronze_files = list_data_files(bronze)
    silver_path, gold_path, report_path = (
        f"{tmp_path}/{name}" for name in ("silver", "gold", "report")
    )
    for _ in range(2):
        table = rebuild.rebuild_layers(
            spark, bronze, silver_path, gold_path, report_path
        )
    assert Table(silver_path, SILVER).read(spark).count() == 2
    assert_rows_equal(Table(gold_path, GOLD).read(spark), [window(0, "A", 3, 201)])
    assert_rows_equal(table.read(spark), [(date(2024, 1, 1), "A", 1, 201, 3, 3, 3)])
    assert list_data_files(bronze) == bronze_files


def test_silver_with_added_columns_is_readable_with_original_schema(
    spark, tmp_path, bronze
):
    table = rebuild.rebuild_silver(
        spark, bronze, f"{tmp_path}/silver", schema(venue="string")
    )
    assert_rows_equal(
        Table(table.path, SILVER).read(spark),
        collect_rows(table.read(spark).drop("venue")),
    )


def test_rejects_are_recovered_or_dead_lettered(spark, tmp_path, bronze):
    errors_table = Table(f"{tmp_path}/errors", DEAD_LETTER_SCHEMA)
    for _ in range(2):
        recovered_table = rebuild.recover_rejects(
            spark, bronze, f"{tmp_path}/recovered", errors_table.path
        )
    assert collect_rows(recovered_table.read(spark), "price", "repair") == [
        (8, "quoted_price")
    ]
    assert collect_rows(errors_table.read(spark)) == [("oops", 0, "malformed_json")]


def test_strict_silver_contains_only_conforming_trades(spark, tmp_path, bronze):
    listings_path = add_parquet_file(tmp_path / "listed", LISTING_SCHEMA, [("A", None)])
    silver_path = f"{tmp_path}/silver"
    rejected_table = screening.enforce_format(
        spark, bronze, listings_path, silver_path, f"{tmp_path}/refused"
    )
    all_rules_failed = ("trade_id,symbol,price,volume,timestamp",)
    assert collect_rows(Table(silver_path, SILVER).read(spark), "price") == [(2,)]
    failures_df = rejected_table.read(spark).select("failed_rules")
    assert_rows_equal(
        failures_df, [("trade_id,volume",), all_rules_failed, all_rules_failed]
    )


def test_quarantine_separates_outliers_from_valid_trades(spark, tmp_path):
    def make_trades(symbol, normal_count, extreme_count):
        return [make_trade(0, symbol, 100)] * normal_count + [
            make_trade(0, symbol, 10_000)
        ] * extreme_count

    # With ten prices, none can be over three standard deviations from the mean; with eleven, one can.
    valid_trades = (
        make_trades(None, 10, 0) + make_trades("B", 9, 1) + make_trades("D", 0, 1)
    )
    valid_trades += [make_trade(0, "C", 0.1)] * 3_001
    outliers = [
        make_trade(0, None, 10_000),
        make_trade(0, "B", math.nan),
        make_trade(0, "E", math.inf),
    ]
    for file_index in range(3):
        silver_path = add_parquet_file(
            tmp_path / "silver", SILVER, (valid_trades + outliers)[file_index::3]
        )
    table = screening.quarantine_outliers(
        spark, silver_path, f"{tmp_path}/kept", f"{tmp_path}/held"
    )
    assert_rows_equal(Table(f"{tmp_path}/kept", SILVER).read(spark), valid_trades)
    assert_rows_equal(table.read(spark).select(SILVER.names), outliers)


def test_gated_gold_is_built_only_within_error_tolerance(spark, tmp_path):
    trades = [make_trade(0, trade_id=str(n)) for n in range(99)] + [
        make_trade(0, trade_id=None)
    ]
    silver_path = add_parquet_file(tmp_path / "silver", SILVER, trades)
    summary_path = f"{tmp_path}/summary"
    assert screening.build_gated_gold(
        spark, silver_path, summary_path, f"{tmp_path}/gold"
    ).ok
    assert_rows_equal(
        Table(f"{tmp_path}/gold", GOLD).read(spark), [window(0, volume=100)]
    )

    add_parquet_file(silver_path, SILVER, [make_trade(0, trade_id=None, price=500)])
    result = screening.build_gated_gold(
        spark, silver_path, summary_path, f"{tmp_path}/blocked"
    )
    assert not result.ok and result.message.endswith("missing_trade_id, price_outlier")
    assert not (tmp_path / "blocked").exists()


def test_compaction_preserves_rows_and_respects_max_file_rows(spark, tmp_path):
    trades = [make_trade(0)] * 9 + [
        make_trade(DAY),
        make_trade(DAY + 1),
        make_trade(None),
    ]
    for row in trades:
        silver_path = add_parquet_file(tmp_path / "silver", SILVER, [row])
    for _ in range(2):
        table = compaction.compact_silver(
            spark, silver_path, f"{tmp_path}/compact", max_file_rows=5
        )
    assert_rows_equal(table.read(spark).select(SILVER.names), trades)
    assert_rows_equal(
        compaction.summarize_daily_partitions(table.read(spark)).select(
            "trade_date", "row_count", "file_count"
        ),
        [(date(2024, 1, 1), 9, 2), (date(2024, 1, 2), 2, 1), (None, 1, 1)],
    )
    assert len(list_data_files(silver_path)) == len(trades)


def test_full_table_compaction_matches_reference_sql(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(
        """SELECT trade_timestamp::DATE, count(*), sum(volume)::BIGINT, min(trade_timestamp),
                  max(trade_timestamp)
           FROM silver_trades GROUP BY ALL"""
    )
    summary_df = layers.silver_compaction(spark, data_dir).drop("file_count")
    assert_rows_equal(summary_df, collect_rows(expected.to_arrow_table()))


@pytest.mark.parametrize("target", ["bronze", "bronze/inside", ".", "other/../bronze"])
def test_job_rejects_overlapping_input_and_output_paths(
    spark, tmp_path, bronze, target
):
    with pytest.raises(ValueError, match="overlap"):
        rebuild.rebuild_silver(spark, bronze, f"{tmp_path}/{target}")


@pytest.mark.parametrize("target", ["home", "home/notes.txt"])
def test_job_does_not_overwrite_unrelated_files(spark, tmp_path, bronze, target):
    notes_path = tmp_path / "home" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.touch()
    with pytest.raises(ValueError, match="holds notes.txt"):
        rebuild.rebuild_silver(spark, bronze, f"{tmp_path}/{target}")
    assert notes_path.is_file()
