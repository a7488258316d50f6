"""DuckDB SQL equivalents of the ``history`` queries."""

from tickflow.queries.common_sql import PRICED_WINDOWS, report

GOLD_FRESHNESS = """
SELECT symbol, max(window_end) AS latest_window_end,
       count(*) FILTER (window_end > '2025-03-04 00:00:00+00') AS new_windows,
       new_windows > 0 AS has_new_data
FROM gold_history GROUP BY symbol"""

DAILY_REPORT = report("FROM gold_history")

VOLUME_ROLLUP = """
SELECT report_date,
       CASE grouping(asset_class, symbol) WHEN 0 THEN 'symbol' WHEN 1 THEN 'asset_class'
            ELSE 'day' END AS grain,
       asset_class, symbol, count(*) AS window_count, sum(total_volume)::BIGINT AS total_volume
FROM (
    SELECT window_start::DATE AS report_date, coalesce(asset_class, 'unknown') AS asset_class,
           symbol, total_volume
    FROM gold_history LEFT JOIN listed_symbols USING (symbol))
GROUP BY report_date, ROLLUP (asset_class, symbol)"""

DAILY_TOP_MOVERS = f"""
WITH moves AS (
    SELECT report_date, symbol, arg_min(price, window_start) AS first_price,
           arg_max(price, window_start) AS last_price, last_price / first_price AS price_ratio,
           if(price_ratio > 1, 'up', 'down') AS direction
    FROM {PRICED_WINDOWS} GROUP BY report_date, symbol
)
SELECT report_date, direction,
       (row_number() OVER (PARTITION BY report_date, direction
            ORDER BY if(direction = 'up', -price_ratio, price_ratio), symbol))::INTEGER
           AS mover_rank,
       symbol, first_price, last_price, price_ratio
FROM moves WHERE price_ratio <> 1 QUALIFY mover_rank <= 5"""

DAILY_RISK_REPORT = f"""
SELECT report_date, symbol, count(*) AS window_count, sqrt(sum(step * step)) AS realized_volatility,
       max(drawdown) AS max_drawdown
FROM (
    SELECT *, ln(price / lag(price) OVER w) AS step, 1 - price / max(price) OVER w AS drawdown
    FROM {PRICED_WINDOWS} WINDOW w AS (PARTITION BY report_date, symbol ORDER BY window_start))
GROUP BY ALL"""

GOLD_ROLLING_STATS = f"""
SELECT window_start, symbol, count(*) OVER w AS window_count, avg(price) OVER w AS rolling_mean,
       stddev_samp(price) OVER w AS rolling_stddev, min(price) OVER w AS rolling_min,
       max(price) OVER w AS rolling_max
FROM {PRICED_WINDOWS}
WINDOW w AS (PARTITION BY symbol ORDER BY epoch_us(window_start)
             RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW)"""

GOLD_EMA = f"""
SELECT window_start, symbol,
       list_reduce(prices, lambda level, p: 2 / 13 * p + 11 / 13 * level) AS ema_fast,
       list_reduce(prices, lambda level, p: 2 / 27 * p + 25 / 27 * level) AS ema_slow
FROM (
    SELECT *, list(price) OVER (PARTITION BY symbol ORDER BY window_start) AS prices
    FROM {PRICED_WINDOWS})"""

GOLD_GAP_FILL = f"""
SELECT window_start + to_seconds(step) AS window_start, symbol, moving_avg_price,
       if(step > 0, 0, total_volume) AS total_volume, step > 0 AS is_filled
FROM (
    SELECT *, unnest(range(0, if(gap <= 300, gap, 1), 30)) AS step
    FROM (
        SELECT *, date_diff('second', window_start,
            lead(window_start) OVER (PARTITION BY symbol ORDER BY window_start)) AS gap
        FROM {PRICED_WINDOWS}))"""

VOLUME_SPIKES = """
SELECT window_start, symbol, total_volume, count(*) OVER w AS baseline_windows,
       avg(total_volume) OVER w AS baseline_volume
FROM gold_history WHERE symbol IS NOT NULL AND total_volume > 0
WINDOW w AS (PARTITION BY symbol ORDER BY epoch_us(window_start)
             RANGE BETWEEN 600000000 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_windows >= 5 AND total_volume * baseline_windows > 3 * sum(total_volume) OVER w"""

SYMBOL_CORRELATION = f"""
WITH steps AS (
    SELECT a.symbol, a.window_start, ln(a.price / b.price) AS step
    FROM {PRICED_WINDOWS} a JOIN {PRICED_WINDOWS} b
      ON a.symbol = b.symbol AND a.window_start = b.window_start + INTERVAL 30 SECOND
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_windows,
       CASE WHEN min(a.step) < max(a.step) AND min(b.step) < max(b.step)
            THEN corr(a.step, b.step) END AS correlation
FROM steps a JOIN steps b ON a.window_start = b.window_start AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol HAVING count(*) >= 30"""

COMOVING_SYMBOL_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS one, unnest([symbol_b, symbol_a]) AS other
    FROM ({SYMBOL_CORRELATION}) WHERE correlation >= 0.7
), reachable(symbol, reached) AS (
    SELECT DISTINCT symbol, symbol FROM {PRICED_WINDOWS}
    UNION
    SELECT symbol, other FROM reachable JOIN links ON reached = one
)
SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size
FROM reachable GROUP BY symbol"""
