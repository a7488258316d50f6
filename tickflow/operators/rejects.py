"""Analysis of the payloads that Silver rejects: reject rates, sampling and repair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickflow.functions.json_text import explode_objects
from tickflow.functions.prices import is_accepted
from tickflow.functions.times import HOUR, floor_time
from tickflow.operators import refine
from tickflow.operators.series import top_n_per_group
from tickflow.schemas import BRONZE, DEAD_LETTER_SCHEMA, PAYLOAD_SCHEMA, SILVER
from tickflow.sources.scratch import materialize

_STRING_PRICE_SCHEMA = StructType(
    [
        StructField(f.name, StringType()) if f.name == "price" else f
        for f in PAYLOAD_SCHEMA
    ]
)
_DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"


def hourly_reject_rates(bronze: DataFrame) -> DataFrame:
    """Count rejected rows per ingest hour and reason, with their share of the hour's rows."""
    hourly_total = F.sum("rejected_rows").over(Window.partitionBy("hour_start"))
    return (
        refine.with_reject_reason(bronze)
        .groupBy(floor_time("kafka_ingest_time", HOUR).alias("hour_start"), "reason")
        .agg(
            F.count("*").alias("rejected_rows"),
            F.min("kafka_ingest_time").alias("first_seen"),
            F.max("kafka_ingest_time").alias("last_seen"),
        )
        .withColumn("reject_share", F.col("rejected_rows") / hourly_total)
        .where(F.col("reason").isNotNull())
        .select(
            "hour_start",
            "reason",
            "rejected_rows",
            "reject_share",
            "first_seen",
            "last_seen",
        )
    )


def sample(dead_letters: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Draw a deterministic uniform sample of up to ``size`` rows per reason, without replacement.

    Each row gets an exponentially distributed sort key (``arrival``), and the smallest keys are
    selected. Keys come from content hashes, so partitioning and task retries cannot change them.
    Duplicate rows are counted, and only their ``size`` smallest keys are generated.
    """
    distinct = materialize(dead_letters.groupBy(*DEAD_LETTER_SCHEMA.names).count())
    totals = distinct.groupBy("reason").agg(F.sum("count").alias("reason_rows"))
    copies = F.sequence(F.lit(1), F.least(F.col("count"), F.lit(size)))
    candidates = distinct.withColumn("copy", F.explode(copies)).withColumn(
        "arrival", _exponential_order_statistic(seed)
    )
    sampled = top_n_per_group(
        candidates, ["reason"], ["arrival", *BRONZE.names], size, "sample_no"
    )
    return sampled.join(totals, "reason").select(
        "reason", "sample_no", *BRONZE.names, "reason_rows"
    )


def _exponential_order_statistic(seed: int) -> Column:
    """Return the n-th smallest of ``count`` exponential variates, where n is the ``copy`` column.

    Each gap between successive values is an exponential variate divided by the number remaining.
    """

    def add_next_gap(acc: Column, rank: Column) -> Column:
        bits = F.xxhash64(F.lit(seed), *BRONZE.names, rank)
        uniform = (F.shiftrightunsigned(bits, 11) + 1) / 2**53
        return acc - F.log(uniform) / (F.col("count") - rank + 1)

    return F.aggregate(F.sequence(F.lit(1), F.col("copy")), F.lit(0.0), add_next_gap)


def repair_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Recover trades from dead letters that have a quoted price or are wrapped in an array.

    Each row has the Silver columns, the ``repair`` type and the original ``raw_payload``.
    """
    without_price = dead_letters.where(F.col("reason") == refine.MISSING_PRICE)
    price = F.col("price")
    quoted = refine.with_trade_columns(without_price, _STRING_PRICE_SCHEMA).withColumn(
        "price", F.when(price.rlike(_DECIMAL_PATTERN), price.try_cast("double"))
    )
    malformed = dead_letters.where(F.col("reason") == refine.MALFORMED_JSON)
    elements = explode_objects(malformed, "element", F.col("raw_payload"))
    wrapped = refine.with_trade_columns(elements, payload="element")

    def select_accepted(trades: DataFrame, repair_type: str) -> DataFrame:
        accepted = trades.where(is_accepted())
        return accepted.select(
            *SILVER.names, F.lit(repair_type).alias("repair"), "raw_payload"
        )

    return select_accepted(quoted, "quoted_price").union(
        select_accepted(wrapped, "array_wrapped")
    )
