"""Data quality jobs that exclude invalid trades from Gold and quarantine them for inspection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import outliers, quality, windows
from tickflow.operators.outliers import STDDEV_THRESHOLD
from tickflow.plans.outcome import JobOutcome
from tickflow.schemas import (
    BRONZE,
    GOLD_WITH_COUNT_SCHEMA,
    GOLD,
    LISTING_SCHEMA,
    SILVER,
    schema,
)
from tickflow.sources.scratch import materialize
from tickflow.sources.tables import Table, validate_disjoint_paths

QUARANTINE_SCHEMA = schema(
    SILVER, reason="string", mean_price="double", stddev_price="double"
)
RULE_SUMMARY_SCHEMA = schema(
    rule_name="string", violations="long", checked_rows="long", passed="boolean"
)


def write_baseline(
    spark: SparkSession, silver: str, baseline: str, before: datetime | None = None
) -> None:
    """Write price statistics for trades ingested ``before`` a cutoff, to detect later outliers."""
    validate_disjoint_paths(spark, silver, baseline)
    trades = Table(silver, SILVER).read(spark)
    if before is not None:
        trades = trades.where(F.col("ingest_timestamp") < before)
    Table(baseline, outliers.BASELINE_SCHEMA).overwrite(outliers.baseline(trades))


def quarantine_outliers(
    spark: SparkSession,
    silver: str,
    kept: str,
    quarantine: str,
    deviations: float = STDDEV_THRESHOLD,
) -> Table:
    """Split Silver into valid trades and price outliers, and return the quarantine table."""
    flagged = _flag_silver_outliers(spark, silver, deviations, kept, quarantine)
    Table(kept, SILVER).overwrite(flagged.where(~outliers.is_quarantined()))
    return _write_quarantine(flagged, quarantine)


def build_guarded_gold(
    spark: SparkSession,
    silver: str,
    gold: str,
    quarantine: str,
    deviations: float = STDDEV_THRESHOLD,
) -> Table:
    """Quarantine the price outliers, build Gold from the rest, and return the Gold table."""
    flagged = _flag_silver_outliers(spark, silver, deviations, gold, quarantine)
    _write_quarantine(flagged, quarantine)
    table = Table(gold, schema(GOLD_WITH_COUNT_SCHEMA, quarantined_count="long"))
    table.overwrite(outliers.to_filtered_gold(flagged))
    return table


def build_gated_gold(
    spark: SparkSession, silver: str, summary: str, gold: str
) -> JobOutcome:
    """Write a data quality summary, and build Gold only if Silver passes every rule."""
    source = Table(silver, SILVER)
    summary_table = Table(summary, RULE_SUMMARY_SCHEMA)
    validate_disjoint_paths(spark, source.path, summary, gold)
    # Reusing one DataFrame pins the file listing, so Gold is built from exactly the validated rows.
    trades = source.read(spark)
    summary_table.overwrite(quality.check_rules(trades))
    failed_rules = sorted(
        rule.rule_name
        for rule in summary_table.read(spark).collect()
        if not rule.passed
    )
    if failed_rules:
        return JobOutcome(
            False, f"Gold was not written; failed rules: {', '.join(failed_rules)}"
        )
    Table(gold, GOLD).overwrite(windows.to_gold(trades))
    return JobOutcome(True, f"all rules passed; wrote Gold to {gold}")


def enforce_format(
    spark: SparkSession, bronze: str, listings: str, silver: str, quarantine: str
) -> Table:
    """Write the trades that match the producer's exact format, and return the quarantine table."""
    source = Table(bronze, BRONZE)
    validate_disjoint_paths(spark, source.path, listings, silver, quarantine)
    validated = quality.validate_format(
        source.read(spark), Table(listings, LISTING_SCHEMA).read(spark)
    )
    is_valid = F.col("failed_rules") == ""
    # Parsing dominates the cost, so materialize for both writes. Only rejects need the raw payload.
    df = materialize(
        validated.withColumn("raw_payload", F.when(~is_valid, F.col("raw_payload")))
    )
    Table(silver, SILVER).overwrite(df.where(is_valid))
    quarantine_table = Table(quarantine, schema(BRONZE, failed_rules="string"))
    quarantine_table.overwrite(df.where(~is_valid))
    return quarantine_table


def _flag_silver_outliers(
    spark: SparkSession, silver: str, deviations: float, *targets: str
) -> DataFrame:
    source = Table(silver, SILVER)
    validate_disjoint_paths(spark, source.path, *targets)
    trades = source.read(spark)
    return outliers.flag_outliers(trades, outliers.baseline(trades), deviations)


def _write_quarantine(flagged: DataFrame, path: str) -> Table:
    table = Table(path, QUARANTINE_SCHEMA)
    quarantined = flagged.where(outliers.is_quarantined())
    table.overwrite(quarantined.withColumnRenamed("verdict", "reason"))
    return table
