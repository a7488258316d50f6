"""Daily close: run the lake one day at a time and report each day once, after it is finalized."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.times import DAY, add_seconds, utc_date
from tickflow.operators.reports import DAILY_REPORT_SCHEMA
from tickflow.plans.outcome import JobOutcome
from tickflow.plans.reporting import build_report_rows
from tickflow.schemas import GOLD, schema
from tickflow.sources.tables import (
    BatchTable,
    Table,
    get_distinct_dates,
    validate_disjoint_paths,
)
from tickflow.streaming.lake import Lake

DAY_CLOSE_SCHEMA = schema(closed_on="date", finished_through="date")

_ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class DayClose:
    """Daily close job that reports finalized days.

    A day is finalized once the watermark reaches its end, which closes all its windows. Each close
    writes one row to ``log`` as its last step, so a rerun retries an interrupted close and skips a
    completed one.
    """

    lake: Lake
    report_path: str
    log_path: str

    def __post_init__(self) -> None:
        if DAY % self.lake.windowing.seconds or self.lake.windowing.slide_seconds:
            raise ValueError("a day can be closed only if no window spans midnight")

    @property
    def report(self) -> Table:
        return Table(
            self.report_path,
            schema(DAILY_REPORT_SCHEMA, reported_on="date"),
            "report_date",
        )

    @property
    def log(self) -> BatchTable:
        return BatchTable(self.log_path, DAY_CLOSE_SCHEMA, named=True)

    def run(self, messages: DataFrame, day: date) -> JobOutcome:
        """Process one UTC day's messages through the lake and report any newly finalized days.

        Returns a failed outcome if a newly finalized day has no windows. The other days are still
        reported.
        """
        spark = messages.sparkSession
        validate_disjoint_paths(
            spark, self.lake.gold.path, self.report_path, self.log_path
        )
        last_closed, last_reported = (
            self.log.read_or_empty(spark)
            .agg(*map(F.max, DAY_CLOSE_SCHEMA.names))
            .first()
        )
        if last_closed and day <= last_closed:
            return JobOutcome(True, f"{day} has been closed already")

        self.lake.deliver(messages, day)
        last_finalized = self._last_finished_day(spark, ingested_from=last_closed)
        outcome = JobOutcome(True, f"the messages of {day} finish no further day")
        if last_finalized and (last_reported is None or last_finalized > last_reported):
            outcome = self._report(
                spark, last_reported and last_reported + _ONE_DAY, last_finalized, day
            )
        log_entry = (
            spark.range(1)
            .select(F.lit(day), F.lit(last_finalized).cast("date"))
            .toDF(*DAY_CLOSE_SCHEMA.names)
        )
        self.log.append_once(log_entry.coalesce(1), day.isoformat())
        return outcome

    def _last_finished_day(
        self, spark: SparkSession, ingested_from: date | None
    ) -> date | None:
        trades = self.lake.gold_source.read_days(spark, ingested_from, None)
        watermark = add_seconds(
            F.max("trade_timestamp"), -self.lake.windowing.delay_seconds
        )
        return trades.agg(utc_date(add_seconds(watermark, -DAY))).first()[0]

    def _report(
        self,
        spark: SparkSession,
        start_date: date | None,
        end_date: date,
        run_date: date,
    ) -> JobOutcome:
        windows = Table(self.lake.gold.path, GOLD).read_days(
            spark, start_date, end_date
        )
        days = get_distinct_dates(windows, "window_start")
        if days:
            report_df = build_report_rows(windows).withColumn(
                "reported_on", F.lit(run_date)
            )
            self.report.overwrite_partitions(report_df)
        # Days before the start of the feed do not count as missing.
        missing_count = (
            (end_date - (start_date or min(days, default=end_date + _ONE_DAY))).days
            + 1
            - len(days)
        )
        message = f"of the days finished up to {end_date}, {len(days)} were reported"
        return JobOutcome(
            not missing_count, f"{message} and {missing_count} have no windows"
        )
