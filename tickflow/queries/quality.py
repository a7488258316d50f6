"""Data quality queries: rejected payloads, outliers, validation rules and profiling."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import clipping, quality, refine, rejects, versions
from tickflow.plans import rebuild, screening
from tickflow.queries.dataset import BRONZE_TRADES, LISTED_SYMBOLS, SILVER_TRADES
from tickflow.sources.scratch import new_run_dir
from tickflow.sources.tables import Table


def dead_letter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payload rejection rates by ingest hour and reason."""
    return rejects.hourly_reject_rates(BRONZE_TRADES.read(spark, data_dir))


def dead_letter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 rejected payloads per reason for manual inspection."""
    return rejects.sample(refine.to_dead_letters(BRONZE_TRADES.read(spark, data_dir)))


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected trades that have a string-encoded price or are wrapped in an array."""
    run_dir = new_run_dir(spark)
    bronze_path = BRONZE_TRADES.path(data_dir)
    return rebuild.recover_rejects(
        spark, bronze_path, f"{run_dir}/recovered", f"{run_dir}/errors"
    ).read(spark)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift (new keys and changed value types) in raw payloads per day."""
    return quality.schema_drift(BRONZE_TRADES.read(spark, data_dir))


def silver_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the producer's full data contract and return rejected rows with their violations."""
    run_dir = new_run_dir(spark)
    input_paths = (BRONZE_TRADES.path(data_dir), LISTED_SYMBOLS.path(data_dir))
    return screening.enforce_format(
        spark, *input_paths, f"{run_dir}/silver", f"{run_dir}/refused"
    ).read(spark)


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each Silver column per ingest day."""
    return quality.profile_columns(SILVER_TRADES.read(spark, data_dir))


def repeated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count copied, resent and revised trade IDs to help choose a deduplication strategy."""
    return versions.classify_duplicates(SILVER_TRADES.read(spark, data_dir))


def unlisted_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traded symbols that are not listed and suggest a likely ticker match for each."""
    listings_df = LISTED_SYMBOLS.read(spark, data_dir)
    return quality.find_unlisted_symbols(
        SILVER_TRADES.read(spark, data_dir), listings_df
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine trades priced more than three standard deviations from their symbol's mean."""
    run_dir = new_run_dir(spark)
    silver_path = SILVER_TRADES.path(data_dir)
    table = screening.quarantine_outliers(
        spark, silver_path, f"{run_dir}/kept", f"{run_dir}/quarantine"
    )
    return table.read(spark)


def guarded_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine price outliers, then build Gold and report the exclusions per window."""
    run_dir = new_run_dir(spark)
    silver_path = SILVER_TRADES.path(data_dir)
    table = screening.build_guarded_gold(
        spark, silver_path, f"{run_dir}/gold", f"{run_dir}/quarantine"
    )
    return table.read(spark)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each quality rule, and build Gold only if all rules pass."""
    run_dir = new_run_dir(spark)
    silver_path = SILVER_TRADES.path(data_dir)
    summary_table = Table(f"{run_dir}/summary", screening.RULE_SUMMARY_SCHEMA)
    screening.build_gated_gold(
        spark, silver_path, summary_table.path, f"{run_dir}/gold"
    ).log()
    return summary_table.read(spark)


def clipped_price_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sigma-clip prices until convergence so that extreme outliers cannot mask smaller ones."""
    return clipping.clipped_baseline(SILVER_TRADES.read(spark, data_dir))
