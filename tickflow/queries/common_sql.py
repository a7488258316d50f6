"""DuckDB SQL fragments shared by the reference queries. They assume a UTC session time zone."""

WINDOW = "time_bucket(INTERVAL 30 SECOND, trade_timestamp)"
WINDOW_END = f"{WINDOW} + INTERVAL 30 SECOND"
SILVER_COLUMNS = "trade_id, symbol, price, volume, trade_timestamp, ingest_timestamp"
RESTART_AT = "TIMESTAMPTZ '2025-03-05 16:00:15+00'"

LANDED_MESSAGES = """(
    SELECT coalesce(try(decode(message_value)),
                    replace(decode(message_value, 'replace'), '?', chr(65533))) AS raw_payload,
           message_timestamp AS kafka_ingest_time, partition_id, message_offset
    FROM trade_messages)"""

PRICED_TRADES = """(
    FROM silver_trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL AND isfinite(price) AND price > 0)"""

PRICED_WINDOWS = """(
    SELECT *, moving_avg_price AS price, window_start::DATE AS report_date FROM gold_history
    WHERE symbol IS NOT NULL AND isfinite(moving_avg_price) AND moving_avg_price > 0)"""


def parsed_bronze_sql(bronze: str) -> str:
    """Build SQL that adds the Silver columns, parsed JSON object and reject reason to ``bronze``."""
    return rf"""(
    SELECT *,
        CASE WHEN price > 0 THEN NULL
             WHEN price IS NOT NULL THEN 'non_positive_price'
             WHEN regexp_full_match(coalesce(raw_payload, ''), '[ \t\r\n]*') THEN 'empty_payload'
             WHEN doc IS NULL THEN 'malformed_json'
             ELSE 'missing_price' END AS reason
    FROM (
        SELECT *, doc ->> 'trade_id' AS trade_id, doc ->> 'symbol' AS symbol,
            CASE WHEN json_type(doc, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 THEN try_cast(doc ->> 'price' AS DOUBLE) END AS price,
            CASE WHEN json_type(doc, '$.volume') IN ('BIGINT', 'UBIGINT')
                 THEN try_cast(doc ->> 'volume' AS INTEGER) END AS volume,
            CASE WHEN regexp_matches(doc ->> 'timestamp', '^\d{{4}}-\d\d-\d\d')
                 THEN try_cast(regexp_replace(doc ->> 'timestamp', '(T[0-9:.]+)$', '\1Z')
                               AS TIMESTAMPTZ) END AS trade_timestamp,
            kafka_ingest_time AS ingest_timestamp
        FROM (SELECT *, CASE WHEN json_type(try_cast(raw_payload AS JSON)) = 'OBJECT'
                             THEN try_cast(raw_payload AS JSON) END AS doc
              FROM {bronze})))"""


def accepted_trades_sql(bronze: str) -> str:
    """Build SQL that selects the valid trades in ``bronze`` as Silver rows."""
    return f"(SELECT {SILVER_COLUMNS} FROM {parsed_bronze_sql(bronze)} WHERE price > 0)"


def windows(silver: str, closed_only: bool = False, counted: bool = False) -> str:
    """Build SQL for all Gold windows of ``silver``, or only those closed by the final watermark."""
    closed_filter = (
        "QUALIFY window_end <= max(max(trade_timestamp)) OVER () - INTERVAL 30 SECOND"
    )
    return f"""
    SELECT window_start, window_end, symbol, avg(price) AS moving_avg_price,
           sum(volume)::BIGINT AS total_volume {", count(*) AS trade_count" if counted else ""}
    FROM (SELECT *, {WINDOW} AS window_start, {WINDOW_END} AS window_end FROM {silver})
    WHERE trade_timestamp IS NOT NULL
    GROUP BY window_start, window_end, symbol {closed_filter if closed_only else ""}"""


def high_water_mark_sql(silver: str, batch_expr: str) -> str:
    """Build SQL that adds the maximum trade time of all prior batches, ordered by ``batch_expr``."""
    return f"""(
    SELECT *, max(trade_timestamp) OVER (
        ORDER BY {batch_expr} GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
    FROM {silver})"""


def on_time_by_cutoffs_sql(silver: str, *cutoffs: str) -> str:
    """Build SQL that drops late rows, with ``silver`` split into batches at ingest ``cutoffs``."""
    cutoff_flags = [f"(ingest_timestamp >= {cutoff})::INTEGER" for cutoff in cutoffs]
    return on_time_by_batch_sql(silver, " + ".join(cutoff_flags))


def on_time_by_batch_sql(silver: str, batch_expr: str) -> str:
    """Build SQL that drops late rows, with ``silver`` arriving in ``batch_expr`` order."""
    return f"""(
    FROM {high_water_mark_sql(silver, batch_expr)}
    WHERE high_water IS NULL OR {WINDOW_END} > high_water - INTERVAL 30 SECOND)"""


def report(gold: str) -> str:
    """Build SQL that aggregates ``gold`` into the daily report."""
    return f"""
    SELECT window_start::DATE AS report_date, symbol, count(*) AS window_count,
           sum(total_volume)::BIGINT AS total_volume, avg(moving_avg_price) AS avg_window_price,
           min(moving_avg_price) AS min_window_price, max(moving_avg_price) AS max_window_price
    FROM ({gold}) GROUP BY ALL"""


def outlier_flags_sql(trades: str, baseline_trades: str) -> str:
    """Build SQL that adds per-symbol baseline statistics and an outlier ``verdict`` to ``trades``."""
    return f"""(
    SELECT t.*, mean_price, stddev_price,
        CASE WHEN NOT isfinite(price) THEN 'non_finite'
             WHEN coalesce(stddev_price, 0) = 0 THEN 'no_baseline'
             WHEN abs(price - mean_price) > 3 * stddev_price THEN 'outlier'
             ELSE 'ok' END AS verdict
    FROM {trades} t LEFT JOIN (
        SELECT symbol, avg(price) AS mean_price, stddev_samp(price) AS stddev_price
        FROM {baseline_trades} WHERE isfinite(price) GROUP BY symbol
    ) b ON t.symbol IS NOT DISTINCT FROM b.symbol)"""
