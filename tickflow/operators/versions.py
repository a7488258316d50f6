"""Deduplication and version selection for rows that share a trade id.

Rows are selected by min/max over structs, which order nulls lowest and NaN highest. Unlike a
ranking window, this allows partial aggregation before the shuffle, so a placeholder id with many
rows does not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.times import seconds_between, utc_date
from tickflow.operators.joins import can_broadcast
from tickflow.schemas import SILVER


def deduplicate_keep_first(silver: DataFrame) -> DataFrame:
    """Keep the earliest ingested row per id with a ``copies`` count. All null-id rows are kept."""
    record = F.struct(
        "ingest_timestamp", "trade_timestamp", "price", "volume", "symbol"
    )
    deduplicated = (
        silver.where(F.col("trade_id").isNotNull())
        .groupBy("trade_id")
        .agg(F.min(record).alias("first"), F.count("*").alias("copies"))
        .select("trade_id", "first.*", "copies")
    )
    null_id_rows = silver.where(F.col("trade_id").isNull()).select(SILVER.names)
    return null_id_rows.withColumn("copies", F.lit(1).cast("long")).unionByName(
        deduplicated
    )


def classify_duplicates(silver: DataFrame) -> DataFrame:
    """Summarize duplicated trade ids by first ingest date and duplicate type.

    An id is 'revised' if its rows differ in trade fields, 'resent' if only their ingest times
    differ, and 'copied' if they are identical. ``longest_seconds`` is the maximum time between an
    id's first and last ingestion.
    """
    trade_fields = F.struct("symbol", "price", "volume", "trade_timestamp")
    first_seen = F.min("ingest_timestamp")
    last_seen = F.max("ingest_timestamp")
    kind = F.when(F.min(trade_fields) != F.max(trade_fields), "revised").when(
        first_seen < last_seen, "resent"
    )
    return (
        silver.where(F.col("trade_id").isNotNull())
        .groupBy("trade_id")
        .agg(
            utc_date(first_seen).alias("ingest_date"),
            kind.otherwise("copied").alias("repeat_kind"),
            (F.count("*") - 1).alias("extra_rows"),
            seconds_between(first_seen, last_seen).alias("seconds"),
        )
        .where(F.col("extra_rows") > 0)
        .groupBy("ingest_date", "repeat_kind")
        .agg(
            F.count("*").alias("trade_ids"),
            F.sum("extra_rows").alias("extra_rows"),
            F.max("seconds").alias("longest_seconds"),
        )
    )


def get_latest_versions(silver: DataFrame) -> DataFrame:
    """Return the most recently ingested row per trade id. Rows with a null id are dropped."""
    record = F.struct(
        "ingest_timestamp", "price", "volume", "trade_timestamp", "symbol"
    )
    return (
        silver.where(F.col("trade_id").isNotNull())
        .groupBy("trade_id")
        .agg(F.max(record).alias("last"))
        .select("trade_id", "last.*")
        .select(SILVER.names)
    )


def get_newer_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each id's latest incoming version if it was ingested after all its ``existing`` rows.

    ``stored_days`` lists the UTC ingest dates of those rows, and is null for a new id. For a small
    increment, a broadcast semi join filters ``existing`` so that unmatched rows are not shuffled.
    """
    if can_broadcast(incoming_ids := incoming.select("trade_id")):
        existing = existing.join(
            incoming_ids.hint("broadcast"), "trade_id", "left_semi"
        )
    ingest_history = existing.groupBy("trade_id").agg(
        F.collect_set(utc_date("ingest_timestamp")).alias("stored_days"),
        F.max("ingest_timestamp").alias("last_stored"),
    )
    last_stored = F.col("last_stored")
    return (
        get_latest_versions(incoming)
        .join(ingest_history, "trade_id", "left")
        .where(last_stored.isNull() | (F.col("ingest_timestamp") > last_stored))
    )
