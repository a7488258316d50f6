"""Bronze to Silver: parse payloads, filter trades and add reject reasons, in batch or streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickflow.functions.json_text import (
    add_pushdown_barrier,
    is_unquoted_number,
    with_parsed_object,
)
from tickflow.functions.prices import is_accepted, is_finite
from tickflow.functions.times import parse_instant
from tickflow.schemas import DEAD_LETTER_SCHEMA, PAYLOAD_SCHEMA, SILVER, select_fields

NON_POSITIVE_PRICE = "non_positive_price"
EMPTY_PAYLOAD = "empty_payload"
MALFORMED_JSON = "malformed_json"
MISSING_PRICE = "missing_price"


def with_trade_columns(
    bronze: DataFrame,
    fields: StructType = PAYLOAD_SCHEMA,
    payload: str = "raw_payload",
    explained: bool = False,
) -> DataFrame:
    """Add the Silver columns, and any extra ``fields``, parsed from the JSON in ``payload``.

    A missing or mistyped field is null, as is every field of a payload that is not a single JSON
    object. Invalid payloads never raise an error. If ``explained`` is true, also add the ``reason``
    column described in ``with_reject_reason``.
    """
    parsed = with_parsed_object(bronze, "_trade", F.col(payload), fields)
    values = {name: F.col("_trade")[name] for name in fields.names}
    if fields["price"] == PAYLOAD_SCHEMA["price"]:
        values["price"] = _unquoted_price(payload)
    timestamps = {
        "trade_timestamp": parse_instant(F.col("timestamp")),
        "ingest_timestamp": F.col("kafka_ingest_time"),
    }
    if explained:
        values["_is_object"] = F.col("_trade").isNotNull()
    flattened = add_pushdown_barrier(parsed.withColumns(values).drop("_trade"), *values)
    if explained:
        reason = _reject_reason(payload, "price", F.col("_is_object"))
        flattened = flattened.withColumn("reason", reason).drop("_is_object")
    return flattened.withColumns(timestamps).drop("timestamp")


def parse_bronze(bronze: DataFrame, fields: StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Parse every Bronze row into Silver columns, then any ``fields`` not in ``PAYLOAD_SCHEMA``."""
    extra_columns = [name for name in fields.names if name not in PAYLOAD_SCHEMA.names]
    return with_trade_columns(bronze, fields).select(*SILVER.names, *extra_columns)


def to_silver(bronze: DataFrame, fields: StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Return parsed trades with an accepted price, without further validation or deduplication."""
    return parse_bronze(bronze, fields).where(is_accepted())


def with_reject_reason(bronze: DataFrame) -> DataFrame:
    """Add ``reason``: why Silver rejects the row, or null if it is accepted."""
    parsed = with_parsed_object(
        bronze, "_trade", F.col("raw_payload"), select_fields(PAYLOAD_SCHEMA, "price")
    )
    reason = _reject_reason("raw_payload", "_price", F.col("_trade").isNotNull())
    priced = parsed.withColumn("_price", _unquoted_price("raw_payload"))
    return add_pushdown_barrier(priced, "_trade", "_price").select(
        *bronze.columns, reason.alias("reason")
    )


def to_dead_letters(bronze: DataFrame) -> DataFrame:
    """Return exactly the Bronze rows that ``to_silver`` drops, each with its reject reason."""
    return (
        with_reject_reason(bronze)
        .where(F.col("reason").isNotNull())
        .select(DEAD_LETTER_SCHEMA.names)
    )


def _reject_reason(payload: str, price: str, is_object: Column) -> Column:
    is_blank = F.coalesce(F.btrim(payload, F.lit(" \t\r\n")), F.lit("")) == ""
    return (
        F.when(is_accepted(price), F.lit(None).cast("string"))
        .when(F.col(price).isNotNull(), NON_POSITIVE_PRICE)
        .when(is_blank, EMPTY_PAYLOAD)
        .when(~is_object, MALFORMED_JSON)
        .otherwise(MISSING_PRICE)
    )


def _unquoted_price(payload: str) -> Column:
    """Return the parsed price, or null if it was quoted in the payload.

    Spark parses the strings "NaN" and "Infinity" as numbers, so non-finite prices are rechecked.
    """
    price = F.col("_trade.price")
    price_if_unquoted = F.when(is_unquoted_number(F.col(payload), "price"), price)
    return F.when(~is_finite(price), price_if_unquoted).otherwise(price)
