"""Upserts into versioned Silver and Gold tables. Only affected date partitions are rewritten.

Merges are idempotent: rerunning with the same merge id, after either a crash or a success, produces
the same table. Audit columns record the id and action of the merge that last wrote each row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.times import utc_date
from tickflow.operators import refine, versions, windows
from tickflow.operators.joins import null_safe_join, null_safe_anti_join
from tickflow.schemas import BRONZE, GOLD, SILVER, schema
from tickflow.sources.scratch import materialize
from tickflow.sources.tables import Table, validate_disjoint_paths
from tickflow.sources.versioned import VersionedTable

WINDOW_KEY = ("window_start", "symbol")

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

_AUDIT_COLUMNS = {"merge_id": "string", "merge_action": "string"}


def versioned_silver_table(path: str) -> VersionedTable:
    """Return a Silver table that supports merges. New versions go to the latest ingest partitions."""
    return VersionedTable(
        path, schema(SILVER, **_AUDIT_COLUMNS, ingest_date="date"), "ingest_date"
    )


def versioned_gold_table(path: str) -> VersionedTable:
    """Return a Gold table that supports merges."""
    return VersionedTable(
        path, schema(GOLD, **_AUDIT_COLUMNS, window_date="date"), "window_date"
    )


def store_silver(spark: SparkSession, silver: str, store: str) -> VersionedTable:
    """Copy an unversioned Silver table into a new versioned table at ``store``."""
    return _populate_table(
        spark, Table(silver, SILVER), versioned_silver_table(store), "ingest_timestamp"
    )


def store_gold(spark: SparkSession, gold: str, store: str) -> VersionedTable:
    """Copy an unversioned Gold table into a new versioned table at ``store``."""
    return _populate_table(
        spark, Table(gold, GOLD), versioned_gold_table(store), "window_start"
    )


def merge_silver(
    spark: SparkSession, bronze: str, store: str, unidentified: str, merge_id: str
) -> VersionedTable:
    """Upsert the valid trades from ``bronze`` into ``store``, keeping the latest version per id.

    A version replaces all existing rows for its id if it was ingested after all of them. Trades
    with a null id cannot be matched and are written to ``unidentified``, partitioned by merge id.
    """
    table = versioned_silver_table(store)
    validate_disjoint_paths(spark, bronze, store, unidentified)
    if table.version(spark).change_id == merge_id:
        return table

    incoming = materialize(refine.to_silver(Table(bronze, BRONZE).read(spark)))
    Table(
        unidentified, schema(SILVER, merge_id="string"), "merge_id"
    ).overwrite_partitions(
        incoming.where(F.col("trade_id").isNull()).withColumn(
            "merge_id", F.lit(merge_id)
        )
    )
    changes = materialize(versions.get_newer_versions(incoming, table.read(spark)))
    was_stored = F.col("stored_days").isNotNull()
    ingest_date = utc_date("ingest_timestamp")
    upserts = _with_audit_columns(changes, merge_id, was_stored).withColumn(
        "ingest_date", ingest_date
    )

    dates = _collect_partition_dates(
        changes,
        F.explode(F.array_append(F.coalesce("stored_days", F.array()), ingest_date)),
    )
    unchanged = null_safe_anti_join(
        table.read(spark, dates), changes.where(was_stored).select("trade_id")
    )
    merged = unchanged.union(upserts.select(unchanged.columns))
    table.commit(spark, table.stage(merged), merge_id, replaced=dates)
    return table


def merge_gold(
    spark: SparkSession, silver: str, store: str, merge_id: str
) -> VersionedTable:
    """Recompute all windows from ``silver``, including late trades, and upsert into ``store``."""
    table = versioned_gold_table(store)
    validate_disjoint_paths(spark, silver, store)
    if table.version(spark).change_id == merge_id:
        return table

    gold = windows.to_gold(Table(silver, SILVER).read(spark))
    incoming = materialize(gold).withColumn("window_date", utc_date("window_start"))
    existing = table.read(
        spark, _collect_partition_dates(incoming, F.col("window_date"))
    )
    table.commit(
        spark, table.stage(_merge_windows(incoming, existing, merge_id)), merge_id
    )
    return table


def with_merge_action(df: DataFrame, merge_id: str) -> DataFrame:
    """Set ``merge_action`` to the action the given merge took on each row of a versioned table."""
    action = F.when(F.col("merge_id") == merge_id, F.col("merge_action")).otherwise(
        KEPT
    )
    return df.withColumn("merge_action", action)


def upsert(
    table: VersionedTable, changes: DataFrame, keys: Sequence[str], change_id: str
) -> None:
    """Idempotently upsert ``changes``, replacing existing rows that match on ``keys``.

    The keys must be unique in ``changes`` and determine a row's partition. ``changes`` is evaluated
    exactly once, so it can be a micro-batch from a stateful stream.
    """
    spark = changes.sparkSession
    staged = table.stage(changes)
    affected_partitions = staged.partitions(spark)
    if not affected_partitions:
        return
    if (
        overlapping_partitions := table.version(spark).slots.keys()
        & affected_partitions
    ):
        incoming = staged.read(spark).where(
            F.col(table.partition_by).cast("string").isin(overlapping_partitions)
        )
        existing = table.read(spark, overlapping_partitions)
        unchanged = null_safe_join(existing, incoming.select(*keys), keys, "left_anti")
        staged.append(unchanged.hint("rebalance", table.partition_by))
    table.commit(spark, staged, change_id)


def _merge_windows(
    incoming: DataFrame, existing: DataFrame, merge_id: str
) -> DataFrame:
    """Return one row per window and symbol, preferring the incoming row over the existing one."""
    keys = [*WINDOW_KEY, "window_date"]
    values = F.struct(*[name for name in existing.columns if name not in keys])
    inserts = _with_audit_columns(incoming, merge_id, was_stored=F.lit(False))
    joined = null_safe_join(
        inserts.select(*keys, values.alias("new")),
        existing.select(*keys, values.alias("old")),
        keys,
        "full",
    )
    new, old = F.col("new"), F.col("old")
    updated = new.withField("merge_action", F.lit(UPDATED))
    merged_values = F.when(old.isNull(), new).otherwise(F.coalesce(updated, old))
    return joined.withColumn("chosen", merged_values).select(*keys, "chosen.*")


def _with_audit_columns(df: DataFrame, merge_id: str, was_stored: Column) -> DataFrame:
    action = F.when(was_stored, UPDATED).otherwise(INSERTED)
    return df.withColumns({"merge_id": F.lit(merge_id), "merge_action": action})


def _collect_partition_dates(df: DataFrame, date_col: Column) -> set[str]:
    """Collect the distinct values of ``date_col``, one for each partition to rewrite."""
    dates = (
        df.select(date_col.alias("day")).distinct().select(F.col("day").cast("string"))
    )
    return {row.day for row in dates.collect()}


def _populate_table(
    spark: SparkSession, source: Table, target: VersionedTable, timestamp_col: str
) -> VersionedTable:
    validate_disjoint_paths(spark, source.path, target.path)
    change_id = f"copy of {source.path}"
    version = target.version(spark)
    if version.change_id not in (None, change_id):
        raise ValueError(
            f"{target.path} is in use; a copy would undo '{version.change_id}'"
        )
    null_audit_columns = {name: F.lit(None).cast("string") for name in _AUDIT_COLUMNS}
    df = source.read(spark).withColumns(
        {**null_audit_columns, target.partition_by: utc_date(timestamp_col)}
    )
    target.commit(spark, target.stage(df), change_id, replaced=version.slots)
    return target
