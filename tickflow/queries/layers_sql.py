"""DuckDB SQL equivalents of the ``layers`` queries."""

from tickflow.queries.common_sql import (
    LANDED_MESSAGES,
    SILVER_COLUMNS,
    accepted_trades_sql,
    parsed_bronze_sql,
    report,
    windows,
)

BRONZE_ENVELOPE = f"SELECT raw_payload, kafka_ingest_time FROM {LANDED_MESSAGES}"

SILVER_PARSE = f"SELECT {SILVER_COLUMNS} FROM {parsed_bronze_sql('bronze_trades')}"

SILVER_CLEAN = f"SELECT * FROM {accepted_trades_sql('bronze_trades')}"

GOLD_WINDOWS_30S = windows("silver_trades")

GOLD_WINDOWS_BY_SIZE = """
SELECT window_seconds, window_start, window_start + to_seconds(window_seconds) AS window_end,
       symbol, avg(price) AS moving_avg_price, sum(volume)::BIGINT AS total_volume,
       count(*) AS trade_count
FROM (
    SELECT *, time_bucket(to_seconds(window_seconds), trade_timestamp) AS window_start
    FROM (SELECT *, unnest([300, 3600, 86400]) AS window_seconds FROM silver_trades)
    WHERE trade_timestamp IS NOT NULL)
GROUP BY ALL"""

GOLD_WINDOWS_1H = f"""
SELECT * EXCLUDE (window_seconds, trade_count) FROM ({GOLD_WINDOWS_BY_SIZE})
WHERE window_seconds = 3600"""

SILVER_DEDUP = """
SELECT *, if(trade_id IS NULL, 1, count(*) OVER (PARTITION BY trade_id)) AS copies
FROM silver_trades
QUALIFY trade_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY trade_id ORDER BY ingest_timestamp, trade_timestamp NULLS FIRST, price,
                                   volume NULLS FIRST, symbol NULLS FIRST)"""

REPLAY_BRONZE_TO_REPORT = report(windows(accepted_trades_sql("bronze_trades")))

REPLAY_NEW_FIELD = f"""
SELECT {SILVER_COLUMNS}, doc ->> 'venue' AS venue FROM {parsed_bronze_sql("bronze_trades")} WHERE price > 0"""

SILVER_UPSERT = f"""
WITH latest AS (
    FROM {accepted_trades_sql("bronze_trades")} WHERE trade_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY trade_id ORDER BY ingest_timestamp DESC, price DESC, volume DESC NULLS LAST,
                                       trade_timestamp DESC NULLS LAST, symbol DESC NULLS LAST)
), winners AS (
    FROM latest l WHERE NOT EXISTS (
        FROM silver_trades s
        WHERE s.trade_id = l.trade_id AND s.ingest_timestamp >= l.ingest_timestamp)
)
SELECT *, if(EXISTS (FROM silver_trades s WHERE s.trade_id = w.trade_id), 'updated', 'inserted')
    AS merge_action
FROM winners w
UNION ALL
SELECT *, 'kept' FROM silver_trades ANTI JOIN winners USING (trade_id)"""

GOLD_BACKFILL_MERGE = f"""
WITH both_versions AS (
    SELECT *, true AS is_fresh FROM ({GOLD_WINDOWS_30S}) UNION ALL SELECT *, false FROM gold_history
)
SELECT * EXCLUDE (is_fresh),
       CASE WHEN count(*) OVER w = 2 THEN 'updated' WHEN is_fresh THEN 'inserted' ELSE 'kept' END
           AS merge_action
FROM both_versions WINDOW w AS (PARTITION BY window_start, symbol)
QUALIFY is_fresh OR count(*) OVER w = 1"""
