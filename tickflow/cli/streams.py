"""Streaming CLI commands. Queries run until stopped or, with ``--drain``, until caught up."""

import inspect
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from datetime import date
from functools import partial
from threading import Event, Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickflow.cli.options import (
    Commands,
    CommandHandler,
    add_parameters,
    get_arguments,
    setting,
)
from tickflow.operators.windows import DEFAULT_WINDOW_CONFIG, WindowConfig
from tickflow.plans.outcome import JobOutcome
from tickflow.plans.publishing import publish_trades
from tickflow.schemas import BRONZE, GOLD, SILVER, TRADE_SCHEMA
from tickflow.sources.tables import Table
from tickflow.sources.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic
from tickflow.streaming import (
    alerts,
    live,
    recovery,
    reports,
    resends,
    screening,
    stages,
)
from tickflow.streaming.day_close import DayClose
from tickflow.streaming.gate import DeliveryGate
from tickflow.streaming.lake import Lake
from tickflow.streaming.progress import recording_progress
from tickflow.streaming.runtime import TriggerConfig, Sink, wait

# Table-to-table streaming stages: command name -> (source schema, start function).
STAGES = {
    "silver": (BRONZE, stages.start_silver),
    "silver-and-errors": (BRONZE, stages.start_silver_with_errors),
    "errors": (BRONZE, stages.start_dead_letters),
    "gold": (SILVER, stages.start_gold),
    "resume-gold": (SILVER, recovery.start_resumed_gold),
    "sliding-gold": (SILVER, stages.start_sliding_gold),
    "dedup-gold": (SILVER, resends.start_deduplicated_gold),
    "live-gold": (SILVER, live.start_live_gold),
    "sessions": (SILVER, stages.start_sessions),
    "latest-prices": (SILVER, live.start_latest_prices),
    "price-jumps": (SILVER, alerts.start_price_jumps),
}

_STOP_POLL_SECONDS = 0.2
_RATE_LIMIT_HELP = "refused wherever it could make waiting trades late"


def add_commands(commands: Commands) -> None:
    def add_stream_command(
        name: str, doc_source: object, run: CommandHandler, *option_groups: Callable
    ) -> ArgumentParser:
        command = commands.add(name, doc_source, partial(_run_supervised, run))
        for add_options in (*option_groups, _add_trigger_options):
            add_options(command)
        return command

    publish = commands.add("publish", publish_trades, _run_publish)
    publish.set_defaults(max_files=None)
    _add_topic_options(publish)
    publish.add_argument("--trades", required=True, help="the table of trades")
    publisher = add_stream_command(
        "publisher",
        stages.start_publisher,
        _run_publisher,
        _add_source_option,
        _add_topic_options,
    )
    publisher.add_argument(
        "--checkpoint", required=True, help="where to note what has been sent"
    )

    lake_options = _add_topic_options, _add_lake_options, _add_window_options
    add_stream_command("lake", Lake.run, _run_lake, *lake_options, _add_day_option)
    close_day = add_stream_command(
        "close-day",
        DayClose.run,
        _close_day,
        *lake_options,
        partial(_add_day_option, required=True),
    )
    close_day.add_argument("--report", required=True, help="the table of daily reports")
    close_day.add_argument(
        "--log", required=True, help="the table that notes each close"
    )

    add_stream_command(
        "bronze",
        stages.start_bronze,
        _run_bronze,
        _add_topic_options,
        _add_sink_options,
    )
    for name, (schema, start) in STAGES.items():
        stage = add_stream_command(
            name,
            start,
            partial(_run_stage, schema, start),
            _add_source_option,
            _add_sink_options,
        )
        add_parameters(stage, start, after="pace")
        if windowing_param := inspect.signature(start).parameters.get("windowing"):
            _add_window_options(stage, windowing_param.default)
    add_stream_command(
        "live-report",
        reports.start_report_refresh,
        _run_live_report,
        _add_source_option,
        _add_sink_options,
    )

    quality_options = _add_source_option, _add_root_option
    screen = add_stream_command(
        "screen",
        screening.start_outlier_quarantine,
        _run_outlier_quarantine,
        *quality_options,
    )
    screen.add_argument(
        "--baseline", required=True, help="a table written by the baseline job"
    )
    clock_guard = add_stream_command(
        "clock-guard", screening.start_clock_guard, _run_clock_guard, *quality_options
    )
    add_parameters(clock_guard, screening.start_clock_guard, after="pace")
    add_stream_command(
        "delivery-gate",
        DeliveryGate,
        _run_delivery_gate,
        *quality_options,
        _add_deviations_option,
        _add_day_option,
    )


def _run_supervised(
    run: CommandHandler, spark: SparkSession, args: Namespace
) -> object:
    with (
        recording_progress(spark, args.metrics) if args.metrics else nullcontext(),
        (
            nullcontext()
            if args.drain or vars(args).get("day")
            else _stop_on_signals(spark)
        ),
    ):
        return run(spark, args)


@contextmanager
def _stop_on_signals(spark: SparkSession) -> Iterator[None]:
    """Stop active streaming queries on SIGINT or SIGTERM so that the block exits normally."""
    finished = Event()

    def stop_streams() -> None:
        while not finished.wait(_STOP_POLL_SECONDS):
            for query in spark.streams.active:
                query.stop()

    def handle_signal(*_: object) -> None:
        # The signal interrupts an in-flight Spark call, so this thread cannot make another one.
        Thread(target=stop_streams, daemon=True).start()

    previous_handlers = {
        signum: signal.signal(signum, handle_signal)
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        finished.set()
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _run_publish(spark: SparkSession, args: Namespace) -> None:
    publish_trades(spark, args.trades, _build_topic(args))


def _run_publisher(spark: SparkSession, args: Namespace) -> None:
    trades_df = _read_source_stream(spark, args, TRADE_SCHEMA)
    wait(
        stages.start_publisher(
            trades_df, _build_topic(args), args.checkpoint, _build_trigger(args)
        )
    )


def _run_lake(spark: SparkSession, args: Namespace) -> None:
    if args.day:
        _build_lake(args).deliver(_build_topic(args).stream(spark), args.day)
    else:
        _build_lake(args).run(_build_topic(args).stream(spark), _build_trigger(args))


def _close_day(spark: SparkSession, args: Namespace) -> JobOutcome:
    return DayClose(_build_lake(args), args.report, args.log).run(
        _build_topic(args).stream(spark), args.day
    )


def _run_bronze(spark: SparkSession, args: Namespace) -> None:
    wait(
        stages.start_bronze(
            _build_topic(args).stream(spark), _build_sink(args), _build_trigger(args)
        )
    )


def _run_stage(
    schema: StructType, start: Callable, spark: SparkSession, args: Namespace
) -> None:
    options = get_arguments(args, start, after="pace")
    if "window" in args:
        options["windowing"] = _build_windowing(args)
    wait(
        start(
            _read_source_stream(spark, args, schema),
            _build_sink(args),
            _build_trigger(args),
            **options,
        )
    )


def _run_live_report(spark: SparkSession, args: Namespace) -> None:
    gold_df = _read_source_stream(spark, args, GOLD)
    wait(
        reports.start_report_refresh(
            gold_df, args.source, _build_sink(args), _build_trigger(args)
        )
    )


def _run_outlier_quarantine(spark: SparkSession, args: Namespace) -> None:
    outputs = Sink.under(args.root, "kept"), f"{args.root}/quarantine"
    silver_df = _read_source_stream(spark, args, SILVER)
    wait(
        screening.start_outlier_quarantine(
            silver_df, args.baseline, *outputs, _build_trigger(args)
        )
    )


def _run_clock_guard(spark: SparkSession, args: Namespace) -> None:
    sinks = Sink.under(args.root, "gold"), Sink.under(args.root, "ahead_of_clock")
    silver_df = _read_source_stream(spark, args, SILVER)
    wait(
        *screening.start_clock_guard(
            silver_df, *sinks, _build_trigger(args), args.tolerance_seconds
        )
    )


def _run_delivery_gate(spark: SparkSession, args: Namespace) -> None:
    gate = DeliveryGate.under(args.root, deviations=args.deviations)
    if args.day:
        gate.deliver(_read_source_stream(spark, args, SILVER), args.day)
    else:
        wait(gate.start(_read_source_stream(spark, args, SILVER), _build_trigger(args)))


def _add_lake_options(command: ArgumentParser) -> None:
    root_group = command.add_mutually_exclusive_group(required=True)
    root_group.add_argument("--root", help="one folder for all layers")
    root_group.add_argument("--roots", nargs=3, metavar=("BRONZE", "SILVER", "GOLD"))
    command.add_argument(
        "--errors", help="a table for the payloads that Silver rejects"
    )
    command.add_argument(
        "--gate", help="a folder for a quality gate between Silver and Gold"
    )
    command.add_argument(
        "--quarantine", help="the gate's quarantine table, if not in its folder"
    )
    command.add_argument(
        "--gate-log", help="the gate's table of verdicts, if not in its folder"
    )
    _add_deviations_option(command)


def _build_lake(args: Namespace) -> Lake:
    lake = Lake.under(args.root) if args.root else Lake.at(*args.roots)
    lake = replace(
        lake,
        max_files=args.max_files,
        windowing=_build_windowing(args),
        errors=args.errors,
    )
    if not args.gate:
        if args.quarantine or args.gate_log or args.deviations:
            raise SystemExit("--quarantine, --gate-log and --deviations need --gate")
        return lake
    gate = DeliveryGate.under(args.gate, deviations=args.deviations)
    path_overrides = {"quarantine_path": args.quarantine, "log_path": args.gate_log}
    return replace(
        lake,
        gate=replace(
            gate, **{key: path for key, path in path_overrides.items() if path}
        ),
    )


def _add_deviations_option(command: ArgumentParser) -> None:
    help_text = "let the gate quarantine prices this many standard deviations from their day's mean"
    command.add_argument("--deviations", type=float, help=help_text)


def _add_day_option(command: ArgumentParser, required: bool = False) -> None:
    help_text = "drain the input, which completes this UTC date, like 2025-01-31"
    command.add_argument(
        "--day", type=date.fromisoformat, required=required, help=help_text
    )


def _add_topic_options(command: ArgumentParser) -> None:
    backend_group = command.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    backend_group.add_argument(
        "--folder", help="a Parquet folder of messages, in place of a broker"
    )
    command.add_argument("--topic", default=DEFAULT_TOPIC, help="default: %(default)s")
    command.add_argument(
        "--max-messages",
        type=int,
        help=f"the most Kafka messages in one batch; {_RATE_LIMIT_HELP}",
    )
    command.add_argument(
        "--kafka-option", action="append", default=[], type=setting, metavar="KEY=VALUE"
    )


def _build_topic(args: Namespace) -> Topic:
    if args.folder:
        return FolderTopic(args.folder, args.max_files)
    return KafkaTopic(
        args.kafka, args.topic, args.max_messages, dict(args.kafka_option)
    )


def _add_source_option(command: ArgumentParser) -> None:
    command.add_argument("--source", required=True, help="the table to read")


def _read_source_stream(
    spark: SparkSession, args: Namespace, schema: StructType
) -> DataFrame:
    return Table(args.source, schema).stream(spark, args.max_files)


def _add_sink_options(command: ArgumentParser) -> None:
    command.add_argument("--table", required=True, help="the table to write")
    command.add_argument(
        "--checkpoint", required=True, help="the checkpoint of that table"
    )


def _build_sink(args: Namespace) -> Sink:
    return Sink(args.table, args.checkpoint)


def _add_root_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--root", required=True, help="the folder for tables and checkpoints"
    )


def _add_trigger_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--drain", action="store_true", help="stop when waiting input is done"
    )
    command.add_argument(
        "--interval", type=int, default=0, help="seconds between batches"
    )
    command.add_argument(
        "--max-files", type=int, help=f"the most files in one batch; {_RATE_LIMIT_HELP}"
    )
    command.add_argument("--metrics", help="a table in which to record every batch")


def _build_trigger(args: Namespace) -> TriggerConfig:
    return TriggerConfig(args.drain, args.interval)


def _add_window_options(
    command: ArgumentParser, default: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> None:
    for option, seconds, help_text in [
        ("--window", default.seconds, "the length of a window"),
        ("--delay", default.delay_seconds, "how long a window waits for late trades"),
        ("--slide", default.slide_seconds, "the step between overlapping windows"),
    ]:
        help_text += " (default: %(default)s)"
        command.add_argument(
            option, type=int, default=seconds, metavar="SECONDS", help=help_text
        )


def _build_windowing(args: Namespace) -> WindowConfig:
    return WindowConfig(args.window, args.delay, args.slide)
