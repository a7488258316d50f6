"""Row-level data quality checks on the stream between Silver and Gold."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.times import seconds_between
from tickflow.operators import outliers
from tickflow.schemas import SILVER, schema
from tickflow.sources.tables import BatchTable, Table
from tickflow.streaming.batches import start_routed_writes
from tickflow.streaming.runtime import DRAIN, TriggerConfig, Sink, start_append
from tickflow.streaming.stages import start_gold

SCREENED_SCHEMA = schema(SILVER, verdict="string")


def start_outlier_quarantine(
    silver: DataFrame,
    baseline: str,
    kept: Sink,
    quarantine: str,
    pace: TriggerConfig = DRAIN,
) -> StreamingQuery:
    """Check each trade once against a stored baseline and route it to ``kept`` or ``quarantine``.

    The baseline is read at query start. Drain the stream before replacing it, so that a replayed
    micro-batch is classified the same way as on its first attempt.
    """
    baseline_df = Table(baseline, outliers.BASELINE_SCHEMA).read(silver.sparkSession)
    is_quarantined = outliers.is_quarantined()
    routes = (BatchTable(kept.path, SCREENED_SCHEMA), ~is_quarantined), (
        BatchTable(quarantine, SCREENED_SCHEMA),
        is_quarantined,
    )
    trades = outliers.flag_outliers(silver, baseline_df).select(SCREENED_SCHEMA.names)
    return start_routed_writes(trades, "screen", routes, kept.checkpoint, pace)


def start_clock_guard(
    silver: DataFrame,
    gold: Sink,
    held: Sink,
    pace: TriggerConfig = DRAIN,
    tolerance_seconds: int = 10,
) -> Iterator[StreamingQuery]:
    """Start Gold, diverting trades timestamped too far after their ingest time to ``held``.

    The watermark follows the latest trade time, so one producer with a fast clock would close every
    symbol's windows early, and trades from all other producers would be dropped as late.
    """
    clock_skew_seconds = seconds_between("ingest_timestamp", "trade_timestamp")
    is_future_dated = (clock_skew_seconds > tolerance_seconds).eqNullSafe(True)
    yield start_gold(silver.where(~is_future_dated), gold, pace)
    yield start_append(silver.where(is_future_dated), "ahead_of_clock", held, pace)
