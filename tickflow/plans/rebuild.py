"""Jobs that reprocess the Bronze archive, which retains every raw payload for replay."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tickflow.operators import refine, rejects, reports, windows
from tickflow.operators.joins import null_safe_anti_join
from tickflow.plans.reporting import report_table
from tickflow.schemas import (
    BRONZE,
    DEAD_LETTER_SCHEMA,
    GOLD,
    PAYLOAD_SCHEMA,
    SILVER,
    schema,
)
from tickflow.sources.scratch import materialize
from tickflow.sources.tables import Table, validate_disjoint_paths


def rebuild_silver(
    spark: SparkSession, bronze: str, silver: str, new_fields: StructType | None = None
) -> Table:
    """Overwrite ``silver`` with the valid trades, parsing any ``new_fields`` from their payloads.

    New fields come after the standard columns, so readers of the base Silver schema are unaffected.
    """
    source = Table(bronze, BRONZE)
    validate_disjoint_paths(spark, source.path, silver)
    trades = refine.to_silver(
        source.read(spark), StructType([*PAYLOAD_SCHEMA, *(new_fields or ())])
    )
    table = Table(silver, trades.schema)
    table.overwrite(trades)
    return table


def rebuild_layers(
    spark: SparkSession, bronze: str, silver: str, gold: str, report: str
) -> Table:
    """Rebuild Silver, Gold and the daily report, including late trades and emitting all windows."""
    validate_disjoint_paths(spark, bronze, silver, gold, report)
    gold_table = Table(gold, GOLD)
    daily_report_table = report_table(report)
    gold_table.overwrite(
        windows.to_gold(rebuild_silver(spark, bronze, silver).read(spark))
    )
    daily_report_table.overwrite(
        reports.daily_report(gold_table.read(spark)).hint("rebalance", "report_date")
    )
    return daily_report_table


def recover_rejects(
    spark: SparkSession, bronze: str, recovered: str, errors: str
) -> Table:
    """Write trades repaired from rejects to ``recovered`` and unrecoverable rejects to ``errors``.

    ``bronze`` may also be a dead-letter table, which has the same columns and is far smaller.
    """
    source = Table(bronze, BRONZE)
    validate_disjoint_paths(spark, source.path, recovered, errors)
    dead_letters = materialize(refine.to_dead_letters(source.read(spark)))
    trades = materialize(rejects.repair_dead_letters(dead_letters))
    table = Table(recovered, schema(SILVER, repair="string"))
    table.overwrite(trades)
    unrecoverable = null_safe_anti_join(
        dead_letters, trades.select("raw_payload").distinct()
    )
    Table(errors, DEAD_LETTER_SCHEMA).overwrite(unrecoverable)
    return table
