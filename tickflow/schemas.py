"""Explicit schemas for the trade feed. No schema is inferred, and all fields are nullable."""

from pyspark.sql.types import StructType


def schema(base: StructType | None = None, /, **column_types: str) -> StructType:
    """Build a schema from the optional ``base`` fields followed by ``column="type"`` arguments."""
    result = StructType(list(base or ()))
    for name, type_name in column_types.items():
        result.add(name, type_name)
    return result


def select_fields(base: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields of ``base``."""
    return StructType([base[name] for name in names])


_TRADE_FIELDS = schema(
    trade_id="string", symbol="string", price="double", volume="integer"
)

# Schemas for a trade before publishing and for its JSON payload.
TRADE_SCHEMA = schema(_TRADE_FIELDS, trade_timestamp="timestamp")
PAYLOAD_SCHEMA = schema(_TRADE_FIELDS, timestamp="string")

MESSAGE_SCHEMA = schema(
    message_offset="long",
    partition_id="long",
    topic="string",
    message_key="binary",
    message_value="binary",
    message_timestamp="timestamp",
)

BRONZE = schema(raw_payload="string", kafka_ingest_time="timestamp")
DEAD_LETTER_SCHEMA = schema(BRONZE, reason="string")
SILVER = schema(TRADE_SCHEMA, ingest_timestamp="timestamp")
GOLD = schema(
    window_start="timestamp",
    window_end="timestamp",
    symbol="string",
    moving_avg_price="double",
    total_volume="long",
)
GOLD_WITH_COUNT_SCHEMA = schema(GOLD, trade_count="long")
SESSION_SCHEMA = schema(
    symbol="string",
    session_start="timestamp",
    session_end="timestamp",
    trade_count="long",
    total_volume="long",
)

OFFSET_COMMIT_SCHEMA = schema(
    partition_id="long",
    consumer_group="string",
    next_offset="long",
    committed_at="timestamp",
)
PRICE_LABEL_SCHEMA = schema(trade_id="string", bad_price="integer")
LISTING_SCHEMA = schema(symbol="string", asset_class="string")
