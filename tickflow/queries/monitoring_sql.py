"""DuckDB SQL equivalents of the ``monitoring`` queries."""

from tickflow.queries.common_sql import (
    LANDED_MESSAGES,
    SILVER_COLUMNS,
    WINDOW,
    WINDOW_END,
    parsed_bronze_sql,
    high_water_mark_sql,
)

_LATEST_COMMITS = """(
    SELECT consumer_group, partition_id,
           last(next_offset ORDER BY committed_at, next_offset) AS committed_offset
    FROM consumer_commits GROUP BY ALL)"""

_HIGH_WATER_BY_MINUTE = high_water_mark_sql(
    "silver_trades", "date_trunc('minute', ingest_timestamp)"
)

INGEST_METRICS = """
SELECT date_trunc('minute', ingest_timestamp) AS window_start, count(*) AS row_count,
       count(*) / 60 AS rows_per_second,
       avg(epoch_us(ingest_timestamp) - epoch_us(trade_timestamp)) / 1e6 AS avg_latency_seconds,
       max(epoch_us(ingest_timestamp) - epoch_us(trade_timestamp)) / 1e6 AS max_latency_seconds
FROM silver_trades GROUP BY ALL"""

APPROX_HEAVY_SYMBOLS = """
SELECT ingest_date, symbol, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY ingest_date))::BIGINT AS day_rows
FROM (SELECT *, ingest_timestamp::DATE AS ingest_date FROM silver_trades WHERE symbol IS NOT NULL)
GROUP BY ingest_date, symbol QUALIFY estimated_rows * 50 >= day_rows"""

FEED_OUTAGES = """
WITH silences AS (
    SELECT lag(kafka_ingest_time) OVER (ORDER BY kafka_ingest_time) AS silent_from,
           kafka_ingest_time AS resumed_at,
           (epoch_us(resumed_at) - epoch_us(silent_from)) / 1e6 AS silent_seconds
    FROM bronze_trades QUALIFY silent_seconds > 60
)
SELECT silences.*, count(*) AS burst_rows
FROM silences JOIN bronze_trades
  ON kafka_ingest_time >= resumed_at AND kafka_ingest_time < resumed_at + INTERVAL 10 SECOND
GROUP BY ALL"""

LAYER_RECONCILIATION = f"""
SELECT ingest_timestamp::DATE AS ingest_date, count(*) AS bronze_rows,
       count(reason) AS rejected_rows, count(*) - count(reason) AS silver_rows,
       count(*) FILTER (reason IS NULL AND trade_timestamp IS NULL) AS untimed_rows,
       count(*) FILTER (reason IS NULL AND {WINDOW_END} <= watermark) AS closed_rows,
       count(*) FILTER (reason IS NULL AND {WINDOW_END} > watermark) AS open_rows
FROM (
    SELECT *, max(trade_timestamp) FILTER (reason IS NULL) OVER () - INTERVAL 30 SECOND AS watermark
    FROM {parsed_bronze_sql(LANDED_MESSAGES)})
GROUP BY ALL"""

LAYER_BACKLOG = f"""
SELECT *, bronze_rows - silver_rows - rejected_rows AS backlog, backlog > 25 AS falling_behind
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, kafka_ingest_time) AS window_start,
        count(*) AS bronze_rows,
        count(*) FILTER (message_offset < committed_offset AND reason IS NULL) AS silver_rows,
        count(reason) FILTER (message_offset < committed_offset) AS rejected_rows
    FROM {parsed_bronze_sql(LANDED_MESSAGES)}
    LEFT JOIN (FROM {_LATEST_COMMITS} WHERE consumer_group = 'silver') USING (partition_id)
    GROUP BY ALL)"""

CONSUMER_LAG = f"""
WITH readings AS (
    SELECT *, coalesce(message_offset >= committed_offset, true) AS unread
    FROM (SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM consumer_commits))
              AS consumer_group
          FROM trade_messages)
    LEFT JOIN {_LATEST_COMMITS} USING (consumer_group, partition_id)
)
SELECT consumer_group, partition_id, max(message_offset) + 1 AS end_offset, committed_offset,
       count(*) FILTER (unread) AS lag_messages,
       min(message_timestamp) FILTER (unread) AS oldest_unread,
       count(*) FILTER (unread) > 100 AS falling_behind
FROM readings GROUP BY ALL"""

CONSUMER_LATENCY = """
WITH waits AS (
    SELECT consumer_group, message_timestamp, (epoch_us((
        SELECT min(committed_at) FROM consumer_commits c
        WHERE c.consumer_group = m.consumer_group AND c.partition_id = m.partition_id
          AND c.next_offset > m.message_offset)) - epoch_us(message_timestamp)) AS micros
    FROM (SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM consumer_commits))
              AS consumer_group
          FROM trade_messages) m
)
SELECT consumer_group, date_trunc('hour', message_timestamp) AS hour_start,
       count(micros) AS finished_messages, count(*) - count(micros) AS unfinished_messages,
       avg(micros) / 1e6 AS avg_wait_seconds, max(micros) / 1e6 AS max_wait_seconds
FROM waits GROUP BY ALL"""

CONSUMER_REWINDS = """
SELECT consumer_group, partition_id, committed_at,
       lag(max(next_offset)) OVER (PARTITION BY consumer_group, partition_id ORDER BY committed_at)
           AS from_offset,
       max(next_offset) AS to_offset
FROM consumer_commits GROUP BY consumer_group, partition_id, committed_at
QUALIFY to_offset < from_offset"""

TOPIC_OFFSET_GAPS = """
SELECT partition_id, lag(message_offset) OVER w + 1 AS first_missing,
       message_offset - 1 AS last_missing, message_offset - first_missing AS missing_count,
       lag(message_timestamp) OVER w AS time_before, message_timestamp AS time_after
FROM trade_messages WINDOW w AS (PARTITION BY partition_id ORDER BY message_offset)
QUALIFY missing_count > 0"""

LATE_TRADES = f"""
SELECT {SILVER_COLUMNS}, {WINDOW_END} AS window_end, high_water - INTERVAL 30 SECOND AS watermark
FROM {_HIGH_WATER_BY_MINUTE} WHERE window_end <= watermark"""

GOLD_CORRECTIONS = f"""
SELECT window_start, window_end, symbol, avg(price) AS moving_avg_price,
       sum(volume)::BIGINT AS total_volume, avg(price) FILTER (NOT late) AS streamed_price,
       (sum(volume) FILTER (NOT late))::BIGINT AS streamed_volume,
       count(*) FILTER (late) AS late_trades
FROM (
    SELECT *, {WINDOW} AS window_start, {WINDOW_END} AS window_end,
           coalesce(window_end <= high_water - INTERVAL 30 SECOND, false) AS late
    FROM {_HIGH_WATER_BY_MINUTE})
GROUP BY ALL HAVING late_trades > 0"""

WATERMARK_DELAY_TUNING = f"""
SELECT delay_seconds, count(*) FILTER (late) AS late_trades,
       count(*) FILTER (late) / nullif(count(trade_timestamp), 0) AS late_share,
       count(DISTINCT (window_end, symbol)) FILTER (late) AS affected_windows
FROM (
    SELECT *, {WINDOW_END} AS window_end,
           window_end <= high_water - to_seconds(delay_seconds) AS late
    FROM (SELECT *, unnest([0, 10, 30, 60, 300, 3600, 86400]) AS delay_seconds FROM {_HIGH_WATER_BY_MINUTE}))
GROUP BY delay_seconds"""
