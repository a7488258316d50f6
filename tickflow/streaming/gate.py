"""Data quality gate between Silver and Gold that validates each day's trades as a whole."""

from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.times import DAY, MINUTE, add_seconds, utc_date
from tickflow.operators import outliers, quality
from tickflow.schemas import SILVER, schema
from tickflow.sources.tables import BatchTable, Table, validate_disjoint_paths
from tickflow.streaming.batches import start_foreach_batch
from tickflow.streaming.runtime import DRAIN, TriggerConfig, Sink, is_rate_limited, wait

QUARANTINE_SCHEMA = schema(SILVER, reason="string")
GATE_RESULT_SCHEMA = schema(
    ingest_date="date",
    row_count="long",
    bad_rows="long",
    passed="boolean",
    released_rows="long",
)

# Quarantine reasons other than a violation of the standard quality rules.
FAILED_DELIVERY = "failed_delivery"
PRICE_OUTLIER = "price_outlier"
AFTER_VERDICT = "after_verdict"


@dataclass(frozen=True)
class DeliveryGate:
    """Releases each delivery's valid trades, unless its invalid fraction exceeds ``tolerance``.

    A delivery is all trades with the same UTC ingest date, across any number of micro-batches. They
    are staged until the date is complete: either a trade arrives that was ingested
    ``grace_seconds`` after the date ended, or the caller closes it. Trades that arrive after their
    date has been validated are quarantined.

    If ``deviations`` is set, a price that many standard deviations from the mean of its symbol's
    valid trades in the delivery is also quarantined. The Gold stage can stream from ``sink``.
    """

    sink: Sink
    quarantine_path: str
    log_path: str
    tolerance: Fraction = Fraction(5, 100)
    deviations: float | None = None
    grace_seconds: int = 5 * MINUTE

    @classmethod
    def under(cls, root: str, **options: object) -> "DeliveryGate":
        """Create a gate with its three tables and its checkpoint under ``root``."""
        return cls(
            Sink.under(root, "released"),
            f"{root}/quarantine",
            f"{root}/gate_log",
            **options,
        )

    @property
    def released(self) -> BatchTable:
        return BatchTable(self.sink.path, SILVER, named=True)

    @property
    def quarantine(self) -> BatchTable:
        return BatchTable(self.quarantine_path, QUARANTINE_SCHEMA, named=True)

    @property
    def log(self) -> BatchTable:
        return BatchTable(self.log_path, GATE_RESULT_SCHEMA, named=True)

    def start(
        self, silver: DataFrame, trigger: TriggerConfig = DRAIN
    ) -> StreamingQuery:
        """Start a query that stages Silver trades and validates each date once it is complete."""
        if is_rate_limited(silver):
            raise ValueError(
                "a cap on the gate's batches would close dates with trades waiting"
            )
        paths = self.sink.path, self.quarantine_path, self.log_path
        validate_disjoint_paths(silver.sparkSession, *paths)
        for path in paths:
            Sink(path, self.sink.checkpoint).require_paired(silver.sparkSession)
        return start_foreach_batch(
            silver, "gate", self._take_in, self.sink.checkpoint, trigger
        )

    def deliver(self, silver: DataFrame, day: date) -> None:
        """Process all available input, then close the dates up to and including ``day``."""
        wait(self.start(silver))
        self.close(silver.sparkSession, day)

    def close(self, spark: SparkSession, end_date: date) -> None:
        """Validate the staged dates through ``end_date``. Drain the gate's stream first."""
        for day in sorted(
            set(self._held.partitions(spark)).difference(self.log.partitions(spark))
        ):
            if day <= end_date.isoformat():
                self._judge(spark, day)

    @property
    def _held(self) -> Table:
        staging_schema = schema(SILVER, delivery="string", batch_id="long")
        return Table(f"{self.sink.checkpoint}/held", staging_schema, "delivery")

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Quarantine a micro-batch's late trades, stage the rest and validate completed dates.

        Every write is idempotent, and validation writes the released table before its other
        outputs. The late-trade write comes first, even when empty, so a replayed batch that already
        triggered validation cannot misclassify its own trades as late.
        """
        ingest_date = utc_date("ingest_timestamp").cast("string")
        max_ingest_time = F.max("ingest_timestamp")
        last_complete_date = utc_date(
            add_seconds(max_ingest_time, -DAY - self.grace_seconds)
        )
        cutoff_by_date = dict(
            batch.groupBy(ingest_date).agg(last_complete_date).dropna().collect()
        )
        pending_dates = sorted(
            cutoff_by_date.keys() - self.released.partitions(batch.sparkSession)
        )

        is_on_time = ingest_date.isin(pending_dates).eqNullSafe(True)
        late_trades = batch.where(~is_on_time).withColumn(
            "reason", F.lit(AFTER_VERDICT)
        )
        self.quarantine.append_once(late_trades, f"stragglers-{batch_id}")
        on_time_trades = batch.where(is_on_time).withColumns(
            {"delivery": ingest_date, "batch_id": F.lit(batch_id)}
        )
        self._held.overwrite_partitions(on_time_trades, "batch_id")
        if cutoff_by_date:
            self.close(batch.sparkSession, max(cutoff_by_date.values()))

    def _judge(self, spark: SparkSession, day: str) -> None:
        trades = self._held.read_partition(spark, day)
        is_invalid = quality.violates_any_rule()
        row_count, invalid_count = trades.agg(
            F.count("*"), F.count_if(is_invalid)
        ).first()
        passed = invalid_count <= self.tolerance * row_count

        reasons = [
            F.when(rule.violated, name)
            for name, rule in quality.standard_rules().items()
        ]
        if not passed:
            reasons.append(F.lit(FAILED_DELIVERY))
        elif self.deviations is not None:
            # Store the baseline so a retry after a crash between writes cannot reclassify a trade.
            baseline_table = BatchTable(
                f"{self.sink.checkpoint}/baselines",
                outliers.BASELINE_SCHEMA,
                named=True,
            )
            baseline_table.append_once(
                outliers.baseline(trades.where(~is_invalid)), day
            )
            trades = outliers.flag_outliers(
                trades, baseline_table.read_partition(spark, day), self.deviations
            )
            reasons.append(F.when(outliers.is_quarantined(), PRICE_OUTLIER))
        trades = trades.withColumn("reason", F.coalesce(*reasons))

        self.released.append_once(
            trades.where(F.col("reason").isNull()), day, by_date=True
        )
        self.quarantine.append_once(trades.where(F.col("reason").isNotNull()), day)
        result_columns = [
            *map(F.lit, (date.fromisoformat(day), row_count, invalid_count, passed)),
            F.count("*"),
        ]
        log_entry = self.released.read_partition(spark, day).agg(*result_columns)
        self.log.append_once(
            log_entry.toDF(*GATE_RESULT_SCHEMA.names).to(GATE_RESULT_SCHEMA), day
        )
