"""Join helpers that tolerate skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tickflow.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.tickflow.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Per-row overhead in a broadcast hash table: header, key copy and slot.
_ROW_OVERHEAD_BYTES = 64


def lookup_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``lookup_df`` to a large ``df`` using null-safe equality on ``keys``."""
    return null_safe_join(df, materialize_with_join_hint(lookup_df), keys, "left")


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join ``df`` against ``keys_df`` on all of its columns, using null-safe equality."""
    return null_safe_join(
        df, materialize_with_join_hint(keys_df), keys_df.columns, "left_anti"
    )


def materialize_with_join_hint(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a join hint based on its measured size.

    A small table is broadcast, which avoids shuffling the other side. Otherwise both sides are
    shuffled for a sort-merge join, and adaptive query execution (AQE) splits skewed partitions.
    AQE alone would only learn the size after the shuffle.
    """
    df = materialize(df)
    return df.hint("broadcast" if can_broadcast(df) else "merge")


def can_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the session's broadcast limit."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
    row_bytes = reduce(
        add, map(_estimate_field_bytes, df.schema), F.lit(_ROW_OVERHEAD_BYTES)
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping one column per join key."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(
        field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
    ):
        return 8 + F.coalesce(
            F.octet_length(F.col(field.name).cast("string")), F.lit(0)
        )
    return F.lit(8)
