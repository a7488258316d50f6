"""Predefined queries. Each takes a SparkSession and a dataset directory, and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir`` and return the written
data. Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL for the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickflow.queries import (
    feed,
    history,
    layers,
    learning,
    market,
    monitoring,
    quality,
    realtime,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in (
            feed,
            realtime,
            layers,
            quality,
            monitoring,
            market,
            history,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
