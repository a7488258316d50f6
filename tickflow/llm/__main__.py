"""Run one corpus query on a dataset folder, and write its whole result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickflow.llm.queries import CATALOG
from tickflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m tickflow.llm", description=__doc__)
    parser.add_argument("name", choices=CATALOG, metavar="NAME", help="%(choices)s")
    parser.add_argument("--data", required=True, help="the dataset folder")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"tickflow-{args.name}")
    CATALOG[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
