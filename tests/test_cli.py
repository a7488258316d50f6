"""Tests for the CLI, run in-process with the test Spark session."""

import inspect
import os
import signal
import time
from datetime import date
from threading import Thread

import pytest

from tests.helpers import (
    add_parquet_file,
    assert_rows_equal,
    collect_rows,
    message,
    make_trade,
    window,
)
from tickflow.cli import jobs, main, streams
from tickflow.plans.reporting import report_table
from tickflow.schemas import BRONZE, GOLD, MESSAGE_SCHEMA, SILVER, TRADE_SCHEMA


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, replacing ``@`` with ``tmp_path``."""
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_end_to_end_from_trades_to_report(spark, tmp_path, run, capsys):
    add_parquet_file(
        tmp_path / "trades",
        TRADE_SCHEMA,
        [make_trade(0)[:5], make_trade(50, price=20)[:5], make_trade(65)[:5]],
    )
    report_command = (
        "report --gold @/lake/gold/financial_metrics --report @/report --day"
    )
    assert run("publish --trades @/trades --folder @/topic") == 0
    assert run("lake --folder @/topic --root @/lake --drain --window 60 --delay 5") == 0
    assert run(f"{report_command} 2024-01-01") == 0
    assert run(f"{report_command} 2024-01-02") == 1
    assert "no report was written" in capsys.readouterr().err
    report_df = report_table(f"{tmp_path}/report").read(spark)
    assert_rows_equal(report_df, [(date(2024, 1, 1), "A", 1, 2, 15, 15, 15)])


@pytest.mark.parametrize(
    "number", [signal.SIGINT, signal.SIGTERM], ids=["Ctrl-C", "termination"]
)
def test_lake_stops_gracefully_on_signal_and_resumes(spark, tmp_path, run, number):
    def send_signal_after_start():
        while not spark.streams.active:
            time.sleep(0.05)
        os.kill(os.getpid(), number)

    add_parquet_file(
        tmp_path / "trades", TRADE_SCHEMA, [make_trade(0)[:5], make_trade(60)[:5]]
    )
    assert (
        run("publisher --source @/trades --folder @/topic --checkpoint @/sent --drain")
        == 0
    )
    Thread(target=send_signal_after_start, daemon=True).start()
    assert run("lake --folder @/topic --root @/lake") == 0
    assert not spark.streams.active
    assert run("lake --folder @/topic --root @/lake --drain") == 0
    gold = spark.read.parquet(f"{tmp_path}/lake/gold/financial_metrics")
    assert_rows_equal(gold, [(*window(0), date(2024, 1, 1))])


def test_single_stage_writes_output_and_metrics(spark, tmp_path, run):
    add_parquet_file(tmp_path / "bronze", BRONZE, [('{"price": 1}', 0), ("{}", 0)])
    assert (
        run(
            "silver --source @/bronze --table @/out --checkpoint @/c --drain --metrics @/m"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1
    assert collect_rows(spark.read.parquet(f"{tmp_path}/m"), "stage", "input_rows") == [
        ("silver", 2)
    ]


def test_new_fields_option_accepts_ddl(spark, tmp_path):
    bronze_path = add_parquet_file(
        tmp_path / "bronze", BRONZE, [('{"price": 1, "hops": 3}', 0)]
    )
    path_args = ["--bronze", bronze_path, "--silver", f"{tmp_path}/silver"]
    assert main(["rebuild-silver", *path_args, "--new-fields", "hops INT"]) == 0
    assert collect_rows(spark.read.parquet(f"{tmp_path}/silver"), "hops") == [(3,)]


def test_failed_quality_gate_returns_nonzero_exit_code(tmp_path, run):
    add_parquet_file(tmp_path / "silver", SILVER, [make_trade(0, symbol=None)])
    assert run("gated-gold --silver @/silver --summary @/summary --gold @/gold") == 1


def test_query_writes_result_to_output_path(spark, tmp_path, run):
    add_parquet_file(
        tmp_path / "silver_trades.parquet", SILVER, [make_trade(0), make_trade(30)]
    )
    assert run("query gold_windows_30s --data @ --output @/out") == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2


def test_query_cutoff_is_configurable(spark, tmp_path, run):
    add_parquet_file(
        tmp_path / "gold_history.parquet", GOLD, [window(0), window(30), window(60)]
    )
    assert (
        run("query gold_freshness --data @ --at 2024-01-01T00:00:30 --output @/out")
        == 0
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out"), "new_windows") == [(2,)]
    with pytest.raises(SystemExit, match="no cutoff"):
        run("query gold_ema --data @ --at 2024-01-01")


def test_quality_checks_chain_from_silver_to_report(spark, tmp_path, run):
    baseline_trades = [make_trade(0, price=price) for price in (9, 10, 11)]
    later_trades = [
        make_trade(1, price=500),
        make_trade(9_000, ingested=2),
        make_trade(60),
    ]
    add_parquet_file(tmp_path / "silver", SILVER, baseline_trades + later_trades)
    for command in [
        "baseline --silver @/silver --baseline @/baseline --before 2024-01-01T00:00:01",
        "screen --source @/silver --baseline @/baseline --root @/screen --drain",
        "delivery-gate --source @/screen/kept --root @/gate --day 2024-01-01",
        "clock-guard --source @/gate/released --root @/guard --drain",
        "live-report --source @/guard/gold --table @/report --checkpoint @/c --drain",
    ]:
        assert run(command) == 0
    report_df = report_table(f"{tmp_path}/report").read(spark)
    assert_rows_equal(report_df, [(date(2024, 1, 1), "A", 1, 3, 10, 10, 10)])


def test_close_day_with_all_checks_and_custom_table_paths(spark, tmp_path, run):
    messages = [message(0), message(1, -1), message(86_430, ingested=86_399)]
    add_parquet_file(tmp_path / "topic", MESSAGE_SCHEMA, messages)
    lake_args = "--folder @/topic --root @/lake --errors @/e --gate @/g --gate-log @/v --deviations 3"
    assert (
        run(f"close-day {lake_args} --day 2024-01-01 --report @/report --log @/log")
        == 0
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/e"), "reason") == [
        ("non_positive_price",)
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/v"), "released_rows") == [(2,)]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/report"), "window_count") == [
        (1,)
    ]


def test_gold_is_salvaged_and_resumed(spark, tmp_path, run):
    add_parquet_file(tmp_path / "old", GOLD, [window(0)])
    add_parquet_file(
        tmp_path / "silver", SILVER, [make_trade(0), make_trade(30), make_trade(90)]
    )
    assert run("salvage-gold --gold @/old --target @/gold") == 0
    assert (
        run("resume-gold --source @/silver --table @/gold --checkpoint @/c --drain")
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/gold").select(GOLD.names),
        [window(0), window(30)],
    )


@pytest.mark.parametrize("name", jobs.JOBS)
def test_every_job_parameter_has_cli_option(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    help_text = capsys.readouterr().out.replace("-", "_")
    parameters = list(inspect.signature(jobs.JOBS[name]).parameters)[1:]
    assert all(f"__{parameter} " in help_text for parameter in parameters)


@pytest.mark.parametrize("command", [[], *[[name] for name in streams.STAGES]], ids=str)
def test_help_does_not_require_spark_session(command):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])


def test_accepts_stage_specific_options(spark, tmp_path, run):
    add_parquet_file(
        tmp_path / "in", SILVER, [make_trade(0), make_trade(20), make_trade(500)]
    )
    assert (
        run(
            "sessions --source @/in --table @/t --checkpoint @/c --drain --gap-seconds 5"
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/t").select("session_end"), [(5,), (25,)]
    )
