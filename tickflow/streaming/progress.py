"""Record streaming query progress in a monitoring table, one row per query and micro-batch."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import Any
from uuid import UUID

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import listener

from tickflow.schemas import schema
from tickflow.sources.tables import Table

BATCH_PROGRESS_SCHEMA = schema(
    stage="string",
    batch_id="long",
    started_at="timestamp",
    input_rows="long",
    rows_per_second="double",
    duration_ms="long",
    watermark="timestamp",
    state_rows="long",
    dropped_late_rows="long",
)

_LAST_EVENTS_TIMEOUT_SECONDS = 60


@contextmanager
def recording_progress(
    spark: SparkSession, path: str, flush_seconds: float = 60
) -> Iterator[None]:
    """Append progress metrics for queries run within this context to the table at ``path``.

    Rows are buffered and flushed every ``flush_seconds`` and on exit, to limit small files.
    ``dropped_late_rows`` is Spark's own metric, measured after partial aggregation: late trades for
    the same window and symbol count as one. Use ``operators.lateness`` to find individual trades.
    """
    recorder = _ProgressRecorder(
        spark, Table(path, BATCH_PROGRESS_SCHEMA), flush_seconds
    )
    spark.streams.addListener(recorder)
    try:
        yield
    finally:
        recorder.close()
        spark.streams.removeListener(recorder)


class _ProgressRecorder(listener.StreamingQueryListener):
    def __init__(self, spark: SparkSession, table: Table, flush_seconds: float) -> None:
        self._session = spark
        self._table = table
        self._flush_seconds = flush_seconds
        self._flushed_at = time.monotonic()
        self._rows: list[dict[str, Any]] = []
        self._runs: set[UUID] = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        with self._changed:
            self._runs.add(event.runId)

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        with self._changed:
            if progress.runId in self._runs and "addBatch" in progress.durationMs:
                self._rows.append(_progress_to_row(progress))
            if time.monotonic() - self._flushed_at >= self._flush_seconds:
                self._flush()

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        with self._changed:
            self._runs.discard(event.runId)
            self._changed.notify_all()

    def close(self) -> None:
        """Wait for the final events, which arrive after the queries stop, then flush the buffer."""
        with self._changed:
            self._changed.wait_for(lambda: not self._runs, _LAST_EVENTS_TIMEOUT_SECONDS)
            self._flush()

    def _flush(self) -> None:
        if self._rows:
            arrow_table = pa.Table.from_pylist(
                self._rows, to_arrow_schema(BATCH_PROGRESS_SCHEMA)
            )
            self._table.append(self._session.createDataFrame(arrow_table).coalesce(1))
        self._rows = []
        self._flushed_at = time.monotonic()


def _progress_to_row(progress: listener.StreamingQueryProgress) -> dict[str, Any]:
    watermark = progress.eventTime.get("watermark")
    return {
        "stage": (progress.name or "").partition("@")[0],
        "batch_id": progress.batchId,
        "started_at": datetime.fromisoformat(progress.timestamp),
        "input_rows": progress.numInputRows,
        "rows_per_second": progress.processedRowsPerSecond,
        "duration_ms": progress.batchDuration,
        "watermark": datetime.fromisoformat(watermark) if watermark else None,
        "state_rows": sum(state.numRowsTotal for state in progress.stateOperators),
        "dropped_late_rows": sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ),
    }
