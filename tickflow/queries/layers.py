"""Batch queries for Bronze, Silver and Gold: backfills, replays, merges and maintenance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickflow.functions.times import DAY, HOUR, MINUTE
from tickflow.operators import messages, refine, versions, windows
from tickflow.plans import compaction, merges, rebuild
from tickflow.queries.dataset import (
    BRONZE_TRADES,
    GOLD_HISTORY,
    OUTBOUND_TRADES,
    SILVER_TRADES,
    TRADE_MESSAGES,
)
from tickflow.schemas import GOLD, SILVER, schema
from tickflow.sources.scratch import new_run_dir


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the messages for the outbound trades without publishing them."""
    return messages.parse_messages(
        messages.encode(OUTBOUND_TRADES.read(spark, data_dir))
    )


def bronze_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archived messages to Bronze rows in one batch."""
    return messages.to_bronze(TRADE_MESSAGES.read(spark, data_dir))


def silver_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Bronze payloads into typed columns without filtering any rows."""
    return refine.parse_bronze(BRONZE_TRADES.read(spark, data_dir))


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert Bronze to Silver trades in one batch, dropping rejected rows."""
    return refine.to_silver(BRONZE_TRADES.read(spark, data_dir))


def gold_windows_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all Gold windows in one batch, including those a stream would leave open."""
    return windows.to_gold(SILVER_TRADES.read(spark, data_dir))


def gold_windows_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Silver into one-hour windows with the standard Gold schema."""
    return windows.to_gold(
        SILVER_TRADES.read(spark, data_dir), windows.WindowConfig(seconds=HOUR)
    )


def gold_windows_by_size(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (5 * MINUTE, HOUR, DAY)
) -> DataFrame:
    """Compute Gold aggregates and trade counts for each window size in ``sizes`` (seconds)."""
    return windows.to_gold_by_window_size(SILVER_TRADES.read(spark, data_dir), sizes)


def silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by trade ID, keeping the first ingested row and an occurrence count."""
    return versions.deduplicate_keep_first(SILVER_TRADES.read(spark, data_dir))


def replay_bronze_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver, Gold and the daily report from the Bronze archive."""
    run_dir = new_run_dir(spark)
    output_paths = f"{run_dir}/silver", f"{run_dir}/gold", f"{run_dir}/report"
    return rebuild.rebuild_layers(
        spark, BRONZE_TRADES.path(data_dir), *output_paths
    ).read(spark)


def replay_new_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver with an extended schema to backfill ``venue``, which producers added later."""
    bronze_path = BRONZE_TRADES.path(data_dir)
    silver_path = f"{new_run_dir(spark)}/silver"
    return rebuild.rebuild_silver(
        spark, bronze_path, silver_path, schema(venue="string")
    ).read(spark)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new Bronze trades into Silver by trade ID, keeping the latest version."""
    run_dir = new_run_dir(spark)
    bronze_path = BRONZE_TRADES.path(data_dir)
    merge_id = BRONZE_TRADES.name
    store = merges.store_silver(
        spark, SILVER_TRADES.path(data_dir), f"{run_dir}/silver"
    )
    merges.merge_silver(
        spark, bronze_path, store.path, f"{run_dir}/unidentified", merge_id
    )
    return merges.with_merge_action(store.read(spark), merge_id).select(
        *SILVER.names, "merge_action"
    )


def gold_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute windows from Silver, including late trades, and upsert them into Gold."""
    merge_id = SILVER_TRADES.name
    store = merges.store_gold(
        spark, GOLD_HISTORY.path(data_dir), f"{new_run_dir(spark)}/gold"
    )
    merges.merge_gold(spark, SILVER_TRADES.path(data_dir), store.path, merge_id)
    return merges.with_merge_action(store.read(spark), merge_id).select(
        *GOLD.names, "merge_action"
    )


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Silver, partitioning by trade date, and return a summary of each partition."""
    output_path = f"{new_run_dir(spark)}/silver"
    table = compaction.compact_silver(spark, SILVER_TRADES.path(data_dir), output_path)
    return compaction.summarize_daily_partitions(table.read(spark))
