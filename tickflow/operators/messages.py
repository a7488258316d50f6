"""Convert trades to messages and messages to Bronze rows. Supports both batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.json_text import with_parsed_object
from tickflow.functions.prices import is_finite
from tickflow.functions.times import format_instant
from tickflow.schemas import PAYLOAD_SCHEMA


def encode(trades: DataFrame) -> DataFrame:
    """Serialize each trade, valid or not, as a keyless UTF-8 JSON message with all five fields."""
    wire_timestamp = format_instant("trade_timestamp").alias("timestamp")
    fields = F.struct("trade_id", "symbol", "price", "volume", wire_timestamp)
    text = F.to_json(fields, {"ignoreNullFields": "false"})
    # Spark quotes NaN and Infinity. Strip the quotes so they are not read as strings.
    unquoted = F.regexp_replace(text, r',"price":"([^"]+)"', r',"price":$1')
    return trades.select(
        F.lit(None).cast("binary").alias("message_key"),
        F.when(~is_finite("price"), unquoted)
        .otherwise(text)
        .cast("binary")
        .alias("message_value"),
    )


def to_bronze(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one Bronze row per message: its decoded value, timestamp and ``extra_columns``."""
    return messages.select(
        _decode_value().alias("raw_payload"),
        F.col("message_timestamp").alias("kafka_ingest_time"),
        *extra_columns,
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Return each message's payload and its five parsed fields, leaving the timestamp as sent."""
    payloads = messages.select(_decode_value().alias("payload"))
    parsed = with_parsed_object(payloads, "fields", F.col("payload"), PAYLOAD_SCHEMA)
    return parsed.select("payload", "fields.*").withColumnRenamed(
        "timestamp", "wire_timestamp"
    )


def _decode_value() -> Column:
    """Decode the value, replacing invalid UTF-8 with U+FFFD since Parquet readers may reject it."""
    return F.make_valid_utf8(F.col("message_value").cast("string"))
