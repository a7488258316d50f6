"""Run a stream, a batch job or a query. Exits with status 1 if a job fails data validation."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickflow.cli import jobs, streams
from tickflow.cli.options import Commands
from tickflow.plans.outcome import JobOutcome
from tickflow.session import build_session
from tickflow.sources.object_store import ObjectStore
from tickflow.streaming.lake import get_layer_buckets


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = ArgumentParser(prog="tickflow", description=__doc__)
    commands = Commands(parser)
    streams.add_commands(commands)
    jobs.add_commands(commands)
    args = parser.parse_args(argv)

    result = args.run(_session(args), args)
    if not isinstance(result, JobOutcome):
        return 0
    print(result.message, file=sys.stdout if result.ok else sys.stderr)
    return 0 if result.ok else 1


def _session(args: Namespace) -> SparkSession:
    """Get or create a SparkSession and set up bucket access if an object store is configured."""
    app_name = f"tickflow-{args.command}"
    spark = SparkSession.getActiveSession() or build_session(app_name, dict(args.conf))
    if store := ObjectStore.from_session(spark):
        for bucket in args.bucket or get_layer_buckets(spark):
            store.attach(spark, bucket)
    return spark
