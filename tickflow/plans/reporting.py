"""Jobs that write the reporting tables: the daily report and hourly trade id sketches."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import reports, sketches
from tickflow.plans.outcome import JobOutcome
from tickflow.schemas import GOLD, SILVER
from tickflow.sources.tables import Table, validate_disjoint_paths


def report_table(path: str) -> Table:
    """Return the daily report table at ``path``, partitioned by report date."""
    return Table(path, reports.DAILY_REPORT_SCHEMA, "report_date")


def write_daily_report(
    spark: SparkSession,
    gold: str,
    report: str,
    day: date | None = None,
    last_day: date | None = None,
) -> JobOutcome:
    """Write the report for one UTC ``day``, for ``day`` through ``last_day``, or for all of Gold.

    Only the partitions for reported dates are overwritten. The empty-input check looks for rows
    because a stream writes files even when no window has closed.
    """
    source = Table(gold, GOLD)
    validate_disjoint_paths(spark, source.path, report)
    last_day = last_day or day
    windows = source.read_days(spark, day, last_day)
    period = f"from {day or 'the first day'} to {last_day or 'the last'}"
    if windows.isEmpty():
        return JobOutcome(
            False, f"{gold} has no windows {period}; no report was written"
        )
    report_table(report).overwrite_partitions(build_report_rows(windows))
    return JobOutcome(True, f"wrote the report {period} in {report}")


def refresh_report_partitions(
    spark: SparkSession, gold: str, report: str, days: Collection[date]
) -> None:
    """Recompute and overwrite the report partitions for ``days`` from the current Gold data."""
    windows = Table(gold, GOLD).read_days(spark, min(days), max(days))
    filtered_windows = windows.where(F.col("window_date").isin(*days))
    report_table(report).overwrite_partitions(build_report_rows(filtered_windows))


def build_report_rows(windows: DataFrame) -> DataFrame:
    """Build the daily report from ``windows``, rebalanced by date to avoid small files."""
    return reports.daily_report(windows).hint("rebalance", "report_date")


def write_id_sketches(spark: SparkSession, silver: str, target: str) -> Table:
    """Write hourly trade id sketches, which merge into distinct count estimates for longer periods."""
    source = Table(silver, SILVER)
    table = Table(target, sketches.ID_SKETCH_SCHEMA)
    validate_disjoint_paths(spark, source.path, target)
    table.overwrite(sketches.hourly_id_sketches(source.read(spark)))
    return table
