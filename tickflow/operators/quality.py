"""Data quality: rules for the pre-Gold quality gate, strict format validation and profiling."""

import string
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickflow.functions.json_text import explode_fields, truncate_values
from tickflow.functions.prices import is_tradable
from tickflow.functions.times import utc_date
from tickflow.operators import outliers, refine
from tickflow.operators.joins import lookup_join
from tickflow.schemas import PAYLOAD_SCHEMA, TRADE_SCHEMA

ONE_PERCENT = Fraction(1, 100)

# The producer's format: a UUID as trade id, and a volume from 1 to 100.
UUID_PATTERN = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"
VOLUME_RANGE = (1, 100)


class QualityRule(NamedTuple):
    """A predicate that is true for violating rows, and the fraction of rows allowed to match it."""

    violated: Column
    tolerance: Fraction = Fraction(0)


def standard_rules() -> dict[str, QualityRule]:
    """Return the default row-level rules.

    A small share of missing fields is tolerated. Invalid prices are not, as they distort Gold.
    """
    return {
        "missing_trade_id": QualityRule(F.col("trade_id").isNull(), ONE_PERCENT),
        "missing_symbol": QualityRule(F.col("symbol").isNull(), ONE_PERCENT),
        "missing_time": QualityRule(F.col("trade_timestamp").isNull(), ONE_PERCENT),
        "bad_volume": QualityRule(
            F.col("volume").isNull() | (F.col("volume") <= 0), ONE_PERCENT
        ),
        "bad_price": QualityRule(~is_tradable()),
    }


def violates_any_rule() -> Column:
    """Return whether a Silver row violates any of the standard rules."""
    return F.greatest(*[rule.violated for rule in standard_rules().values()])


def is_within_tolerance(count: Column, total: Column, tolerance: Fraction) -> Column:
    """Return whether ``count`` is at most ``tolerance`` of ``total``, compared without rounding."""
    return count * tolerance.denominator <= total * tolerance.numerator


def check_rules(
    silver: DataFrame,
    rules: Mapping[str, QualityRule] | None = None,
    duplicate_tolerance: Fraction = ONE_PERCENT,
    outlier_tolerance: Fraction = Fraction(0),
) -> DataFrame:
    """Return violation counts and pass/fail results for row rules, outliers and duplicate ids."""
    row_rules = {
        **(standard_rules() if rules is None else rules),
        "price_outlier": QualityRule(
            F.col("verdict") == outliers.OUTLIER, outlier_tolerance
        ),
    }
    results = [
        _rule_result(name, F.count_if(r.violated), r.tolerance)
        for name, r in row_rules.items()
    ]
    flagged = outliers.flag_outliers(silver, outliers.baseline(silver))
    row_checks = flagged.agg(F.array(*results).alias("rules"))
    duplicates = F.count("trade_id") - F.count_distinct("trade_id")
    id_check = silver.agg(
        F.array(_rule_result("repeated_trade_id", duplicates, duplicate_tolerance))
    )
    return row_checks.union(id_check).select(F.inline("rules"))


def _rule_result(name: str, violations: Column, tolerance: Fraction) -> Column:
    return F.struct(
        F.lit(name).alias("rule_name"),
        violations.alias("violations"),
        F.count("*").alias("checked_rows"),
        is_within_tolerance(violations, F.count("*"), tolerance).alias("passed"),
    )


def validate_format(bronze: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the Silver columns and ``failed_rules``: comma-separated rule names, or '' if valid."""
    listed = listings.select("symbol", F.lit(True).alias("_listed")).distinct()
    checks = {
        "trade_id": F.col("trade_id").rlike(UUID_PATTERN),
        "symbol": F.col("_listed"),
        "price": is_tradable(),
        "volume": F.col("volume").between(*VOLUME_RANGE),
        "timestamp": F.col("trade_timestamp").isNotNull(),
    }
    failures = [F.when(~check.eqNullSafe(True), name) for name, check in checks.items()]
    trades = lookup_join(refine.with_trade_columns(bronze), listed, ["symbol"])
    return trades.withColumn("failed_rules", F.concat_ws(",", *failures)).drop(
        "_listed"
    )


def profile_columns(silver: DataFrame) -> DataFrame:
    """Compute null count, exact distinct count and top value frequency per ingest day and field."""
    fields = TRADE_SCHEMA.names
    grouped_field = F.coalesce(
        *[F.when(F.grouping(name) == 0, name) for name in fields]
    )
    has_value = F.greatest(*[F.col(name).isNotNull() for name in fields])
    non_null_count = F.when(has_value, F.col("copies")).otherwise(0)
    return (
        silver.withColumn("ingest_date", utc_date("ingest_timestamp"))
        .groupingSets(
            [["ingest_date", name] for name in fields], "ingest_date", *fields
        )
        .agg(grouped_field.alias("column_name"), F.count("*").alias("copies"))
        .groupBy("ingest_date", "column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.col("copies") - non_null_count).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.max(non_null_count).alias("top_value_rows"),
        )
    )


def schema_drift(bronze: DataFrame) -> DataFrame:
    """Report each top-level payload key and its observed JSON types per ingest day."""
    payload_shapes = bronze.groupBy(
        utc_date("kafka_ingest_time").alias("ingest_date"),
        truncate_values(F.col("raw_payload")).alias("skeleton"),
    ).agg(
        F.count("*").alias("payloads"), F.min("kafka_ingest_time").alias("first_seen")
    )
    expected = {
        f.name: "string" if f.dataType == StringType() else "number"
        for f in PAYLOAD_SCHEMA
    }
    type_map = F.map_from_arrays(F.lit(list(expected)), F.lit(list(expected.values())))
    return (
        explode_fields(payload_shapes, F.col("skeleton"))
        .groupBy("ingest_date", "field_name", "json_type")
        .agg(
            F.sum("payloads").alias("payload_count"),
            F.min("first_seen").alias("first_seen"),
        )
        .withColumn(
            "is_expected", F.col("json_type").eqNullSafe(type_map[F.col("field_name")])
        )
    )


def normalized_symbol() -> Column:
    """Return the symbol with surrounding spaces trimmed and ASCII letters uppercased."""
    return F.translate(F.trim("symbol"), string.ascii_lowercase, string.ascii_uppercase)


def find_unlisted_symbols(silver: DataFrame, listings: DataFrame) -> DataFrame:
    """Find traded symbols that are not listed, with any listing they match after normalization."""
    traded = silver.groupBy("symbol").agg(
        F.count("*").alias("trade_count"),
        F.min("ingest_timestamp").alias("first_seen"),
        F.max("ingest_timestamp").alias("last_seen"),
    )
    listed = listings.select(F.col("symbol").alias("likely_symbol"))
    unlisted = traded.join(listings, "symbol", "left_anti")
    return unlisted.join(listed, normalized_symbol() == F.col("likely_symbol"), "left")
