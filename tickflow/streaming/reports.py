"""Refresh the daily report incrementally from a Gold stream, instead of polling for new files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickflow.plans.reporting import refresh_report_partitions
from tickflow.sources.tables import get_distinct_dates, validate_disjoint_paths
from tickflow.streaming.batches import start_foreach_batch
from tickflow.streaming.runtime import DRAIN, TriggerConfig, Sink


def start_report_refresh(
    new_windows: DataFrame, gold: str, sink: Sink, pace: TriggerConfig = DRAIN
) -> StreamingQuery:
    """Overwrite a day's report partition whenever new windows for that day stream in from ``gold``.

    Affected days are recomputed from the table, so the query is stateless and safe to replay or
    restart with a new checkpoint.
    """
    validate_disjoint_paths(new_windows.sparkSession, gold, sink.path)

    def refresh_affected_days(batch: DataFrame, _batch_id: int) -> None:
        if days := get_distinct_dates(batch, "window_start"):
            refresh_report_partitions(batch.sparkSession, gold, sink.path, days)

    window_starts = new_windows.select("window_start")
    return start_foreach_batch(
        window_starts, "report", refresh_affected_days, sink.checkpoint, pace
    )
