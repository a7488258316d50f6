"""DuckDB SQL equivalents of the ``feed`` queries."""

from tickflow.queries.common_sql import (
    LANDED_MESSAGES,
    RESTART_AT,
    accepted_trades_sql,
    on_time_by_cutoffs_sql,
    on_time_by_batch_sql,
    parsed_bronze_sql,
    report,
    windows,
)

STREAM_BRONZE = f"SELECT raw_payload, kafka_ingest_time FROM {LANDED_MESSAGES}"

STREAM_SILVER = f"SELECT * FROM {accepted_trades_sql('bronze_trades')}"

DEAD_LETTERS = f"""
SELECT raw_payload, kafka_ingest_time, reason FROM {parsed_bronze_sql("bronze_trades")}
WHERE reason IS NOT NULL"""

STREAM_GOLD = windows("silver_trades", closed_only=True)

STREAM_ALL_LAYERS = windows(accepted_trades_sql(LANDED_MESSAGES), closed_only=True)

OBJECT_STORE_LAYERS = STREAM_ALL_LAYERS

_INGEST_DATE = "ingest_timestamp::DATE"

_VALIDATED = f"""(
    FROM (
        SELECT *, trade_id IS NULL OR symbol IS NULL OR trade_timestamp IS NULL
                  OR coalesce(volume, 0) <= 0 OR NOT isfinite(price) AS is_bad
        FROM {accepted_trades_sql(LANDED_MESSAGES)}
        WINDOW delivery AS (PARTITION BY {_INGEST_DATE})
        QUALIFY NOT is_bad AND 20 * sum(is_bad::INTEGER) OVER delivery <= count(*) OVER delivery)
    WINDOW peers AS (PARTITION BY {_INGEST_DATE}, symbol)
    QUALIFY min(price) OVER peers = max(price) OVER peers
         OR abs(price - avg(price) OVER peers) <= 3 * stddev_samp(price) OVER peers)"""

STREAM_VALIDATED_LAYERS = windows(
    on_time_by_batch_sql(_VALIDATED, _INGEST_DATE), closed_only=True
)

STREAM_DAY_CLOSE = f"""
WITH deliveries AS MATERIALIZED (
    SELECT {_INGEST_DATE} AS day, max(trade_timestamp) - INTERVAL 30 SECOND AS watermark
    FROM {accepted_trades_sql(LANDED_MESSAGES)} GROUP BY day
), reports AS (
    SELECT *, (SELECT min(day) FROM deliveries WHERE watermark::DATE > report_date) AS reported_on
    FROM ({report(windows(on_time_by_batch_sql(accepted_trades_sql(LANDED_MESSAGES), _INGEST_DATE)))})
)
FROM reports WHERE reported_on IS NOT NULL"""

STREAM_GOLD_RECOVERY = f"""
SELECT *, 'stored' AS origin FROM gold_history
UNION ALL
SELECT *, 'resumed' FROM ({STREAM_GOLD})
WHERE window_start >= (SELECT coalesce(max(window_end), '-infinity') FROM gold_history)"""

STREAM_RESTART = windows(
    on_time_by_cutoffs_sql(accepted_trades_sql(LANDED_MESSAGES), RESTART_AT),
    closed_only=True,
)

STREAM_LATE_DATA = windows(
    on_time_by_cutoffs_sql(
        "silver_trades", "'2025-03-04 16:00:15+00'", "'2025-03-06 08:00:15+00'"
    ),
    closed_only=True,
)

PUBLISH_TO_REPORT = report(
    windows("(FROM outbound_trades WHERE price > 0 OR isnan(price))", closed_only=True)
)
