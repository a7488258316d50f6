"""Test data builders and assertion helpers. Test rows specify timestamps as offsets in seconds."""

import json
import math
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import TimestampType

from tickflow.queries import dataset
from tickflow.schemas import BRONZE, GOLD, SILVER
from tickflow.sources.tables import BatchTable, Table

BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)
INPUT_TABLES = [
    value for value in vars(dataset).values() if isinstance(value, dataset.InputTable)
]


def at(seconds):
    """Return the timestamp ``seconds`` after ``BASE_TIME``. Non-numeric values pass through."""
    return (
        BASE_TIME + timedelta(seconds=seconds)
        if isinstance(seconds, int | float)
        else seconds
    )


def make_trade(time, symbol="A", price=10.0, volume=1, trade_id="t", ingested=None):
    """Build a Silver row. The ingestion time defaults to the trade time."""
    return (
        trade_id,
        symbol,
        price,
        volume,
        time,
        (time or 0) if ingested is None else ingested,
    )


def window(start, symbol="A", price=10.0, volume=1):
    """Build a Gold row for a 30-second window."""
    return start, start + 30, symbol, price, volume


def message(time, price=10.0, ingested=None, **fields):
    """Build a topic message with a trade payload. Its timestamp defaults to the trade time."""
    trade = {"trade_id": "t", "symbol": "A", "price": price, "volume": 1}
    payload = json.dumps({**trade, "timestamp": at(time).isoformat(), **fields})
    return (
        None,
        None,
        None,
        None,
        payload.encode(),
        time if ingested is None else ingested,
    )


def make_arrow_table(schema, rows):
    columns = {
        field.name: [
            at(row[i]) if field.dataType == TimestampType() else row[i] for row in rows
        ]
        for i, field in enumerate(schema)
    }
    return pa.table(columns, schema=to_arrow_schema(schema))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, list(rows)), schema)


def silver(spark, rows):
    return make_df(spark, SILVER, rows)


def gold(spark, rows):
    return make_df(spark, GOLD, rows)


def bronze(spark, payloads):
    """Build a Bronze DataFrame, using each payload's index as its ingestion time."""
    return make_df(spark, BRONZE, [(payload, i) for i, payload in enumerate(payloads)])


def add_parquet_file(directory, schema, rows):
    """Atomically add a Parquet file, as an upstream writer would, and return the directory path."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(directory.iterdir())):05}.parquet"
    pq.write_table(make_arrow_table(schema, list(rows)), directory / f".{filename}")
    (directory / f".{filename}").rename(directory / filename)
    return str(directory)


def append_and_read_stream(spark, directory, rows, schema=SILVER):
    """Add one file to a directory and return a streaming DataFrame over that directory."""
    return Table(add_parquet_file(directory, schema, rows), schema).stream(spark)


def list_data_files(directory):
    return sorted(Path(directory).glob("*.parquet"))


def remove_last_commit(checkpoint_dir):
    """Delete a checkpoint's latest commit to simulate a crash just after the last batch was written."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()


def crash_after_each_write(monkeypatch, job):
    """Rerun ``job`` until it completes, crashing after each new batch. Return the crash count."""
    append_once = BatchTable.append_once

    def append_and_crash(*args, **kwargs):
        if append_once(*args, **kwargs):
            raise RuntimeError("made-up crash")
        return False

    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "append_once", append_and_crash)
        for crash_count in count():
            try:
                job()
                return crash_count
            except (RuntimeError, StreamingQueryException) as error:
                assert "made-up crash" in str(error) and crash_count < 50


def collect_rows(result, *columns):
    """Collect a DataFrame or Arrow table as tuples, with timestamps as seconds since ``BASE_TIME``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return [tuple(map(_normalize_value, row)) for row in zip(*values, strict=True)]


def assert_rows_equal(actual, expected):
    """Compare rows in any order: floats to nine digits, NaN equal to NaN, everything else exactly."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected), f"{actual[:5]} ... against {expected[:5]} ..."
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(df, data_dir, sql):
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_rows(expected))


def get_physical_plan(df):
    """Return a DataFrame's physical plan, which is the final adaptive plan once it has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_shuffle_metrics(df, metric="shuffleRecordsWritten"):
    """Collect a DataFrame and return ``metric`` for each shuffle in its plan, in top-down order."""

    def iter_metrics(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply(metric).value()
        elif node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_metrics(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_metrics(node.plan())
        for i in range(node.children().size()):
            yield from iter_metrics(node.children().apply(i))

    df.toArrow()
    return list(iter_metrics(df._jdf.queryExecution().executedPlan()))


class _ExactSeconds(float):
    """A timestamp in seconds that, unlike other floats, is compared without tolerance."""


def _normalize_value(value):
    return (
        _ExactSeconds((value - BASE_TIME).total_seconds())
        if isinstance(value, datetime)
        else value
    )


def _values_match(got, wanted):
    if type(got) is float and isinstance(wanted, int | float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _row_sort_key(row):
    def value_sort_key(value):
        if isinstance(value, int | float):
            # The irrational offset keeps decimal prices away from rounding boundaries.
            return (
                (1, round(value + math.pi * 1e-8, 6), "")
                if value == value
                else (2, 0, "")
            )
        return (0 if value is None else 3, 0, str(value))

    return [value_sort_key(value) for value in row]
