"""DuckDB SQL equivalents of the queries in ``quality``."""

from tickflow.queries.common_sql import (
    SILVER_COLUMNS,
    WINDOW,
    WINDOW_END,
    parsed_bronze_sql,
    outlier_flags_sql,
)

_PARSED_BRONZE = parsed_bronze_sql("bronze_trades")
_FLAGGED_TRADES = outlier_flags_sql("silver_trades", "silver_trades")

DEAD_LETTER_RATES = f"""
SELECT hour_start, reason, count(*) AS rejected_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS reject_share,
       min(kafka_ingest_time) AS first_seen, max(kafka_ingest_time) AS last_seen
FROM (SELECT *, date_trunc('hour', kafka_ingest_time) AS hour_start FROM {_PARSED_BRONZE})
GROUP BY hour_start, reason QUALIFY reason IS NOT NULL"""

DEAD_LETTER_REPLAY = rf"""
WITH elements AS (
    SELECT unnest(json_extract(try_cast(raw_payload AS JSON), '$[*]'))::VARCHAR AS raw_payload,
           kafka_ingest_time
    FROM bronze_trades
), repaired AS (
    SELECT {SILVER_COLUMNS}, 'array_wrapped' AS repair FROM {parsed_bronze_sql("elements")}
    UNION ALL
    SELECT trade_id, symbol, try_cast(doc ->> 'price' AS DOUBLE), volume, trade_timestamp,
           ingest_timestamp, 'quoted_price'
    FROM {_PARSED_BRONZE}
    WHERE json_type(doc, '$.price') = 'VARCHAR'
      AND regexp_full_match(doc ->> 'price', '[0-9]+(\.[0-9]+)?')
)
SELECT * FROM repaired WHERE price > 0"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH fields AS (
    SELECT kafka_ingest_time, field_name,
        CASE json_type(doc -> field_name)
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
    FROM (SELECT kafka_ingest_time, doc, unnest(json_keys(doc)) AS field_name FROM {_PARSED_BRONZE})
)
SELECT kafka_ingest_time::DATE AS ingest_date, field_name, json_type, count(*) AS payload_count,
       min(kafka_ingest_time) AS first_seen,
       (field_name IN ('trade_id', 'symbol', 'timestamp') AND json_type = 'string')
           OR (field_name IN ('price', 'volume') AND json_type = 'number') AS is_expected
FROM fields GROUP BY ALL"""

SILVER_STRICT = f"""
SELECT raw_payload, kafka_ingest_time, concat_ws(',',
    if(regexp_full_match(trade_id, '(?i)[0-9a-f]{{8}}-([0-9a-f]{{4}}-){{3}}[0-9a-f]{{12}}'),
       NULL, 'trade_id'),
    if(symbol IN (SELECT symbol FROM listed_symbols), NULL, 'symbol'),
    if(isfinite(price) AND price > 0, NULL, 'price'),
    if(volume BETWEEN 1 AND 100, NULL, 'volume'),
    if(trade_timestamp IS NOT NULL, NULL, 'timestamp')) AS failed_rules
FROM {_PARSED_BRONZE} WHERE failed_rules <> ''"""

SILVER_PROFILE = " UNION ALL ".join(
    f"""
    SELECT ingest_date, '{name}' AS column_name, sum(n)::BIGINT AS row_count,
           coalesce(sum(n) FILTER ({name} IS NULL), 0)::BIGINT AS null_count,
           count({name}) AS distinct_count,
           coalesce(max(n) FILTER ({name} IS NOT NULL), 0) AS top_value_rows
    FROM (SELECT ingest_timestamp::DATE AS ingest_date, {name}, count(*) AS n
          FROM silver_trades GROUP BY ALL)
    GROUP BY ingest_date"""
    for name in ("trade_id", "symbol", "price", "volume", "trade_timestamp")
)

REPEATED_TRADES = """
SELECT ingest_date, repeat_kind, count(*) AS trade_ids, sum(n - 1)::BIGINT AS extra_rows,
       max(seconds) AS longest_seconds
FROM (
    SELECT min(ingest_timestamp)::DATE AS ingest_date, count(*) AS n,
           (max(epoch_us(ingest_timestamp)) - min(epoch_us(ingest_timestamp))) / 1e6 AS seconds,
           CASE WHEN count(DISTINCT (symbol, price, volume, trade_timestamp)) > 1 THEN 'revised'
                WHEN seconds > 0 THEN 'resent' ELSE 'copied' END AS repeat_kind
    FROM silver_trades WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING n > 1)
GROUP BY ALL"""

UNLISTED_SYMBOLS = """
SELECT t.symbol, count(*) AS trade_count, min(ingest_timestamp) AS first_seen,
       max(ingest_timestamp) AS last_seen, l.symbol AS likely_symbol
FROM (FROM silver_trades ANTI JOIN listed_symbols USING (symbol)) t
LEFT JOIN listed_symbols l ON l.symbol = translate(
    trim(t.symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
GROUP BY ALL"""

PRICE_OUTLIERS = f"""
SELECT {SILVER_COLUMNS}, verdict AS reason, mean_price, stddev_price FROM {_FLAGGED_TRADES}
WHERE verdict IN ('non_finite', 'outlier')"""

GUARDED_GOLD = f"""
SELECT {WINDOW} AS window_start, {WINDOW_END} AS window_end, symbol,
       avg(price) FILTER (kept) AS moving_avg_price,
       (sum(volume) FILTER (kept))::BIGINT AS total_volume, count(*) FILTER (kept) AS trade_count,
       count(*) FILTER (NOT kept) AS quarantined_count
FROM (SELECT *, verdict IN ('ok', 'no_baseline') AS kept FROM {_FLAGGED_TRADES})
WHERE trade_timestamp IS NOT NULL GROUP BY ALL HAVING trade_count > 0"""

QUALITY_GATE = f"""
WITH counts AS (
    SELECT count(*) AS checked_rows, count(*) - count(trade_id) AS missing_trade_id,
           count(*) - count(symbol) AS missing_symbol,
           count(*) - count(trade_timestamp) AS missing_time,
           count(*) FILTER (volume IS NULL OR volume <= 0) AS bad_volume,
           count(trade_id) - count(DISTINCT trade_id) AS repeated_trade_id,
           count(*) FILTER (NOT isfinite(price) OR price <= 0) AS bad_price,
           count(*) FILTER (verdict = 'outlier') AS price_outlier
    FROM {_FLAGGED_TRADES}
)
SELECT rule_name, violations, checked_rows,
       if(rule_name LIKE '%price%', violations = 0, violations * 100 <= checked_rows) AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule_name VALUE violations)"""
