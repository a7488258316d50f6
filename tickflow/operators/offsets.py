"""Topic offset monitoring: consumer lag and missing messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
    utc_date,
)
from tickflow.operators import refine
from tickflow.operators.joins import lookup_join
from tickflow.operators.messages import to_bronze
from tickflow.operators.series import BlockedSeries, previous, running_min
from tickflow.sources.scratch import materialize

# Each task sorts blocks of 16,384 offsets, regardless of the size of the topic partition.
_OFFSET_BLOCK_BITS = 14


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per consumer group and partition.

    After a rewind, the latest offset is not the highest one.
    """
    latest = F.max(F.struct("committed_at", "next_offset"))["next_offset"]
    return commits.groupBy("consumer_group", "partition_id").agg(
        latest.alias("committed_offset")
    )


def consumer_lag(
    messages: DataFrame, commits: DataFrame, threshold: int = 100
) -> DataFrame:
    """Count unread messages per consumer group and partition, flagging lag above ``threshold``.

    Committed offsets split each partition into segments. Messages are counted once per segment,
    regardless of the number of groups, and a group's lag is the total size of its unread segments.
    """
    latest_commits = materialize(get_latest_commits(commits))
    boundaries = latest_commits.groupBy("partition_id").agg(
        F.collect_set("committed_offset").alias("cuts")
    )
    segment_start = F.array_max(
        F.filter("cuts", lambda offset: offset <= F.col("message_offset"))
    )
    segments = (
        lookup_join(messages, boundaries, ["partition_id"])
        .withColumn("segment_start", segment_start)
        .groupBy("partition_id", "segment_start")
        .agg(
            F.count("*").alias("size"),
            F.max("message_offset").alias("last_offset"),
            F.min("message_timestamp").alias("oldest"),
        )
    )
    # A consumer group also has lag on partitions where it has never committed.
    consumer_groups = latest_commits.agg(F.collect_set("consumer_group")).scalar()
    committed_offset = F.col("committed_offset")
    unread = committed_offset.isNull() | (F.col("segment_start") >= committed_offset)
    return (
        segments.withColumn("all_readers", consumer_groups)
        .withColumn("consumer_group", F.explode("all_readers"))
        .join(latest_commits, ["consumer_group", "partition_id"], "left")
        .groupBy("consumer_group", "partition_id")
        .agg(
            (F.max("last_offset") + 1).alias("end_offset"),
            F.max(committed_offset).alias("committed_offset"),
            F.sum(F.when(unread, F.col("size")).otherwise(0)).alias("lag_messages"),
            F.min(F.when(unread, F.col("oldest"))).alias("oldest_unread"),
        )
        .withColumn("falling_behind", F.col("lag_messages") > threshold)
    )


def consumer_latency(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute message-to-commit latency per consumer group and message hour.

    A message counts as consumed at the group's earliest commit above its offset, regardless of
    later rewinds. Messages and commits are therefore scanned together in descending offset order,
    with a running minimum of the commit time.
    """
    keys = ["consumer_group", "partition_id"]
    groups = (
        commits.select("consumer_group").distinct().agg(F.collect_set("consumer_group"))
    )
    message_rows = messages.withColumn("readers", groups.scalar()).select(
        F.explode("readers").alias("consumer_group"),
        "partition_id",
        F.bitwise_not("message_offset").alias("depth"),
        "message_timestamp",
    )
    last_consumed = F.try_subtract("next_offset", F.lit(1))
    commit_rows = commits.select(
        *keys, F.bitwise_not(last_consumed).alias("depth"), "committed_at"
    ).dropna()
    scanned = BlockedSeries(
        keys, "depth", F.shiftright("depth", _OFFSET_BLOCK_BITS)
    ).scan(
        message_rows.unionByName(
            commit_rows.groupBy(*keys, "depth").agg(
                F.min("committed_at").alias("committed_at")
            ),
            allowMissingColumns=True,
        ),
        finished_at=running_min("committed_at"),
    )

    latency = micros_between("message_timestamp", "finished_at")
    finished_count = F.count("finished_at")
    total_latency = F.sum(latency.cast("decimal(38,0)")).cast("double")
    return (
        scanned.where(F.col("message_timestamp").isNotNull())
        .groupBy(
            "consumer_group", floor_time("message_timestamp", HOUR).alias("hour_start")
        )
        .agg(
            finished_count.alias("finished_messages"),
            (F.count("*") - finished_count).alias("unfinished_messages"),
            (F.try_divide(total_latency, finished_count) / MICROS_PER_SECOND).alias(
                "avg_wait_seconds"
            ),
            (F.max(latency) / MICROS_PER_SECOND).alias("max_wait_seconds"),
        )
    )


def detect_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits that lowered a consumer group's offset on a partition, causing reprocessing."""
    keys = ["consumer_group", "partition_id"]
    offsets = commits.groupBy(*keys, "committed_at").agg(
        F.max("next_offset").alias("to_offset")
    )
    return (
        BlockedSeries(keys, "committed_at", utc_date("committed_at"))
        .scan(offsets, from_offset=previous("to_offset"))
        .where(F.col("to_offset") < F.col("from_offset"))
        .select(*keys, "committed_at", "from_offset", "to_offset")
    )


def compute_backlog(
    messages: DataFrame,
    commits: DataFrame,
    group_id: str = "silver",
    seconds: int = 5 * MINUTE,
    threshold: int = 25,
) -> DataFrame:
    """Count a consumer group's accepted, rejected and unread messages per ingest window."""
    offsets = get_latest_commits(
        commits.where(F.col("consumer_group") == group_id)
    ).drop("consumer_group")
    classified = refine.with_reject_reason(
        to_bronze(messages, "partition_id", "message_offset")
    )
    processed = F.col("message_offset") < F.col("committed_offset")
    return (
        lookup_join(classified, offsets, ["partition_id"])
        .groupBy(floor_time("kafka_ingest_time", seconds).alias("window_start"))
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(processed & F.col("reason").isNull()).alias("silver_rows"),
            F.count_if(processed & F.col("reason").isNotNull()).alias("rejected_rows"),
            (F.count("*") - F.count_if(processed)).alias("backlog"),
        )
        .withColumn("falling_behind", F.col("backlog") > threshold)
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in each partition."""
    series = BlockedSeries(
        ["partition_id"],
        "message_offset",
        F.shiftright("message_offset", _OFFSET_BLOCK_BITS),
    )
    with_previous = series.scan(
        messages,
        offset_before=previous("message_offset"),
        time_before=previous("message_timestamp"),
    )
    missing_count = F.col("message_offset") - F.col("offset_before") - 1
    return with_previous.where(missing_count > 0).select(
        "partition_id",
        (F.col("offset_before") + 1).alias("first_missing"),
        (F.col("message_offset") - 1).alias("last_missing"),
        missing_count.alias("missing_count"),
        "time_before",
        F.col("message_timestamp").alias("time_after"),
    )
