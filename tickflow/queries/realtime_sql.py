"""DuckDB SQL equivalents of the queries in ``realtime``."""

from tickflow.queries.common_sql import (
    PRICED_TRADES,
    RESTART_AT,
    SILVER_COLUMNS,
    WINDOW,
    on_time_by_cutoffs_sql,
    report,
    outlier_flags_sql,
    windows,
)

STREAM_SLIDING_AVERAGE = f"""
SELECT {WINDOW} - to_seconds(30 * step) AS window_start,
       window_start + INTERVAL 2 MINUTE AS window_end, symbol, avg(price) AS moving_avg_price,
       sum(volume)::BIGINT AS total_volume, count(*) AS trade_count
FROM (SELECT *, unnest(range(4)) AS step FROM silver_trades)
WHERE window_end <= (SELECT max(trade_timestamp) FROM silver_trades) - INTERVAL 30 SECOND
GROUP BY ALL"""

STREAM_DEDUP_GOLD = windows(
    "(SELECT DISTINCT trade_id, symbol, price, volume, trade_timestamp FROM silver_trades)",
    closed_only=True,
    counted=True,
)

STREAM_TRADING_SESSIONS = """
WITH marked AS (
    SELECT *, coalesce(epoch_us(trade_timestamp) - lag(epoch_us(trade_timestamp))
        OVER (PARTITION BY symbol ORDER BY trade_timestamp) > 60000000, true) AS opens
    FROM silver_trades WHERE trade_timestamp IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY symbol ORDER BY trade_timestamp) AS number
    FROM marked
)
SELECT symbol, min(trade_timestamp) AS session_start,
       max(trade_timestamp) + INTERVAL 60 SECOND AS session_end, count(*) AS trade_count,
       sum(volume)::BIGINT AS total_volume
FROM numbered GROUP BY symbol, number
HAVING session_end + INTERVAL 30 SECOND
    <= (SELECT date_trunc('millisecond', max(trade_timestamp)) FROM marked)"""

STREAM_PRICE_JUMPS = f"""
SELECT window_start, symbol, moving_avg_price AS avg_price,
       lag(window_start) OVER w AS previous_start, lag(moving_avg_price) OVER w AS previous_price
FROM ({windows(PRICED_TRADES, closed_only=True)})
WINDOW w AS (PARTITION BY symbol ORDER BY window_start)
QUALIFY avg_price / previous_price NOT BETWEEN 0.98 AND 1.02"""

STREAM_GOLD_LIVE = windows(
    on_time_by_cutoffs_sql("silver_trades", RESTART_AT), counted=True
)

STREAM_LATEST_PRICE = f"""
SELECT symbol, last(price ORDER BY trade_timestamp, ingest_timestamp, price) AS last_price,
       max(trade_timestamp) AS last_trade_time, count(*) AS trade_count
FROM {PRICED_TRADES} GROUP BY symbol"""

_TRADES_BEFORE_CUTOFF = f"(FROM silver_trades WHERE ingest_timestamp < {RESTART_AT})"
_TRADES_AFTER_RESTART = f"(FROM silver_trades WHERE ingest_timestamp >= {RESTART_AT})"

STREAM_OUTLIER_QUARANTINE = f"SELECT {SILVER_COLUMNS}, verdict FROM {outlier_flags_sql(_TRADES_AFTER_RESTART, _TRADES_BEFORE_CUTOFF)}"

STREAM_QUALITY_GATE = """
SELECT *, bad_rows * 20 <= row_count AS passed,
       CASE WHEN passed THEN row_count - bad_rows ELSE 0 END AS released_rows
FROM (
    SELECT ingest_timestamp::DATE AS ingest_date, count(*) AS row_count,
        count(*) FILTER (
            trade_id IS NULL OR symbol IS NULL OR volume IS NULL OR trade_timestamp IS NULL
            OR volume <= 0 OR NOT isfinite(price) OR price <= 0) AS bad_rows
    FROM silver_trades GROUP BY ALL)"""

STREAM_CLOCK_GUARD = windows(
    "(FROM clock_fault_trades WHERE trade_timestamp <= ingest_timestamp + INTERVAL 10 SECOND)",
    closed_only=True,
)

STREAM_DAILY_REPORT = report("FROM gold_history")
