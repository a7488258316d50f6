"""CLI commands for batch jobs and named queries."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tickflow import queries
from tickflow.cli.options import Commands, add_parameters, get_arguments, instant
from tickflow.plans import compaction, merges, rebuild, reporting, screening
from tickflow.streaming import recovery

JOBS = {
    "report": reporting.write_daily_report,
    "id-sketches": reporting.write_id_sketches,
    "rebuild": rebuild.rebuild_layers,
    "rebuild-silver": rebuild.rebuild_silver,
    "recover": rebuild.recover_rejects,
    "gated-gold": screening.build_gated_gold,
    "guarded-gold": screening.build_guarded_gold,
    "quarantine": screening.quarantine_outliers,
    "baseline": screening.write_baseline,
    "strict": screening.enforce_format,
    "compact": compaction.compact_silver,
    "salvage-gold": recovery.salvage_gold,
    "store-silver": merges.store_silver,
    "store-gold": merges.store_gold,
    "merge-silver": merges.merge_silver,
    "merge-gold": merges.merge_gold,
}


def add_commands(commands: Commands) -> None:
    for name, job in JOBS.items():
        add_parameters(commands.add(name, job, partial(_job, job)), job, after="spark")

    query_parser = commands.add("query", _query, _query)
    query_parser.add_argument(
        "name", choices=queries.catalog(), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument("--data", required=True, help="the dataset folder")
    query_parser.add_argument(
        "--at", type=instant, help="the cutoff time, for a query that has one"
    )
    query_parser.add_argument(
        "--output", help="a new Parquet folder for the whole result"
    )


def _job(job: Callable, spark: SparkSession, args: Namespace) -> object:
    options = get_arguments(args, job, after="spark")
    # Parsing DDL requires a SparkSession, which does not exist yet during argument parsing.
    if options.get("new_fields"):
        options["new_fields"] = StructType.fromDDL(options["new_fields"])
    return job(spark, **options)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a dataset and show the first rows or write the full result."""
    query = queries.catalog()[args.name]
    cutoff_kwargs = {_get_cutoff_parameter(query): args.at} if args.at else {}
    result = query(spark, args.data, **cutoff_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _get_cutoff_parameter(query: queries.Query) -> str:
    for name, parameter in inspect.signature(query).parameters.items():
        if isinstance(parameter.default, datetime):
            return name
    raise SystemExit(f"{query.__name__} has no cutoff for --at to set")
