"""Compaction of small files from the Silver stream into a table partitioned by trade date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.times import utc_date
from tickflow.schemas import SILVER, schema
from tickflow.sources.tables import Table, validate_disjoint_paths

# About 250 MB of Parquet.
MAX_ROWS_PER_FILE = 5_000_000


def compact_silver(
    spark: SparkSession,
    silver: str,
    target: str,
    max_file_rows: int = MAX_ROWS_PER_FILE,
) -> Table:
    """Overwrite ``target`` with a compacted copy of ``silver`` and verify that row counts match.

    Rebalancing writes a small partition as a single file and splits a large one across many tasks.
    """
    source = Table(silver, SILVER)
    validate_disjoint_paths(spark, source.path, target)
    trades = source.read(spark).withColumn("trade_date", utc_date("trade_timestamp"))
    table = Table(target, schema(SILVER, trade_date="date"), "trade_date")
    table.overwrite(trades.hint("rebalance", "trade_date"), max_file_rows)
    source_count = trades.count()
    target_count = table.read(spark).count()
    if target_count != source_count:
        raise RuntimeError(
            f"{target} holds {target_count} rows, but {silver} has {source_count}"
        )
    return table


def summarize_daily_partitions(compacted: DataFrame) -> DataFrame:
    """Summarize row count, volume, time range and file count per trade date.

    ``compacted`` must be a direct read of a compacted table, so that ``_metadata`` is available.
    """
    return (
        compacted.withColumn("file", F.col("_metadata.file_name"))
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("volume").alias("total_volume"),
            F.min("trade_timestamp").alias("first_trade"),
            F.max("trade_timestamp").alias("last_trade"),
            F.count_distinct("file").alias("file_count"),
        )
    )
