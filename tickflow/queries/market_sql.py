"""DuckDB SQL equivalents of the ``market`` queries."""

from tickflow.queries.common_sql import PRICED_TRADES, windows

OHLC_BARS = f"""
SELECT date_trunc('minute', trade_timestamp) AS bar_start, symbol,
       first(price ORDER BY trade_timestamp, ingest_timestamp, price) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY trade_timestamp, ingest_timestamp, price) AS close_price,
       count(*) AS trade_count,
       coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS traded_volume,
       sum(price * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap
FROM {PRICED_TRADES} GROUP BY ALL"""

DAILY_TRADE_SUMMARY = f"""
SELECT trade_timestamp::DATE AS trade_date, symbol, count(*) AS trade_count,
       avg(price) AS avg_price, median(price) AS median_price,
       coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS traded_volume,
       coalesce(sum(price * volume) FILTER (volume > 0), 0) AS turnover,
       sum(price * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap
FROM {PRICED_TRADES} GROUP BY ALL"""

TOP_SYMBOLS_HOURLY = """
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY traded_volume DESC, symbol))::INTEGER
           AS volume_rank,
       symbol, traded_volume,
       traded_volume / sum(traded_volume) OVER (PARTITION BY hour_start) AS volume_share
FROM (
    SELECT date_trunc('hour', trade_timestamp) AS hour_start, symbol,
           sum(volume)::BIGINT AS traded_volume
    FROM silver_trades WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL AND volume > 0
    GROUP BY ALL)
QUALIFY volume_rank <= 5"""

RUNNING_VWAP = f"""
SELECT trade_id, symbol, price, volume, trade_timestamp,
       (sum(volume) OVER w)::BIGINT AS running_volume,
       sum(price * volume) OVER w / sum(volume) OVER w AS running_vwap
FROM {PRICED_TRADES} WHERE volume > 0
WINDOW w AS (PARTITION BY symbol, trade_timestamp::DATE ORDER BY trade_timestamp)"""

TRAILING_PRICE_AVERAGE = f"""
SELECT trade_id, symbol, price, trade_timestamp, count(*) OVER w AS trailing_count,
       avg(price) OVER w AS trailing_avg_price
FROM {PRICED_TRADES}
WINDOW w AS (PARTITION BY symbol ORDER BY epoch_us(trade_timestamp)
             RANGE BETWEEN 29999999 PRECEDING AND CURRENT ROW)"""

TRADE_VS_LAST_WINDOW = f"""
SELECT trade_id, t.symbol, price, trade_timestamp, window_end AS reference_end,
       moving_avg_price AS reference_price, price / moving_avg_price AS price_ratio
FROM {PRICED_TRADES} t ASOF LEFT JOIN ({windows(PRICED_TRADES)}) w
  ON t.symbol = w.symbol AND t.trade_timestamp >= w.window_end"""
