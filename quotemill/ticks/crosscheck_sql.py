"""DuckDB reference queries for the exact (non-approximate) tick batch jobs. Used only by the tests."""

from quotemill.plans.crosscheck_sql import finite_or_null_sql, build_gold_sql

ISO_TIMESTAMP_PATTERN = (
    r"'\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?'"
)
DAY_WINDOW_SPEC = "PARTITION BY symbol, date ORDER BY tick_timestamp, tick_id"

PARSED_MESSAGES = f"""(
    SELECT * EXCLUDE (doc), doc ->> '$.symbol' AS symbol,
        CASE WHEN json_type(doc, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN {finite_or_null_sql("TRY_CAST(doc ->> '$.price' AS DOUBLE)")} END AS price,
        CASE WHEN regexp_full_match(doc ->> '$.timestamp', {ISO_TIMESTAMP_PATTERN}) THEN
            CASE WHEN regexp_matches(doc ->> '$.timestamp', 'T.*[Z+-]')
                THEN make_timestamp(epoch_us(TRY_CAST(doc ->> '$.timestamp' AS TIMESTAMPTZ)))
                ELSE TRY_CAST(doc ->> '$.timestamp' AS TIMESTAMP) END END AS tick_timestamp,
        symbol IS NOT NULL AND price IS NOT NULL AND tick_timestamp IS NOT NULL AS ok
    FROM (SELECT *, TRY_CAST(TRY(decode(value)) AS JSON) AS doc FROM tick_messages))"""
MESSAGE_TICKS = f"(FROM {PARSED_MESSAGES} WHERE ok)"

COMPLETE_TICKS = """(
    SELECT *, CAST(tick_timestamp AS DATE) AS date FROM price_ticks
    WHERE symbol IS NOT NULL AND tick_timestamp IS NOT NULL AND isfinite(price))"""
POSITIVE_TICKS = f"(FROM {COMPLETE_TICKS} WHERE price > 0)"


def build_sliding_windows_sql(ticks_sql: str) -> str:
    """Build SQL that explodes each tick into three rows, with the `window_end` of each sliding window containing it."""
    return f"""(
    SELECT *, time_bucket(INTERVAL 10 SECONDS, tick_timestamp) + to_seconds(unnest([10, 20, 30])) AS window_end
    FROM {ticks_sql})"""


PARSED_MESSAGES_SQL = (
    f"SELECT message_id, symbol, price, tick_timestamp, ok FROM {PARSED_MESSAGES}"
)

LATE_TICKS = f"""(
    SELECT *, (max(epoch_us(tick_timestamp)) OVER (ORDER BY message_id) - epoch_us(tick_timestamp)) / 1e6 AS lateness
    FROM {MESSAGE_TICKS})"""

LATENESS_SQL = f"""
SELECT symbol, count(*) AS n_ticks, count(*) FILTER (lateness > 0) AS n_behind,
    count(*) FILTER (lateness > 60) AS n_over_minute, max(lateness) AS max_lateness_seconds
FROM {LATE_TICKS} GROUP BY symbol"""

WATERMARK_OPTIONS_SQL = f"""
SELECT watermark_seconds, count(*) AS n_ticks, count(*) FILTER (lateness > watermark_seconds) AS n_at_risk,
    100 * n_at_risk / n_ticks AS at_risk_pct
FROM (SELECT lateness, unnest([0, 10, 30, 60, 120, 300, 900, 1800, 3600]) AS watermark_seconds FROM {LATE_TICKS})
GROUP BY watermark_seconds"""

DEAD_LETTER_REASONS_SQL = f"""
SELECT date_trunc('hour', arrived_at) AS hour_start,
    CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
         WHEN TRY(decode(value)) IS NULL THEN 'not_utf8'
         WHEN json_type(TRY_CAST(TRY(decode(value)) AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
         WHEN symbol IS NULL THEN 'bad_symbol'
         WHEN price IS NULL THEN 'bad_price'
         ELSE 'bad_timestamp' END AS reason,
    count(*) AS n_messages, min(message_id) AS first_message_id
FROM {PARSED_MESSAGES} WHERE NOT ok GROUP BY 1, 2"""

SLIDING_MEANS_SQL = f"""
SELECT symbol, window_end AS tick_timestamp, count(*) AS n_ticks, avg(price) AS rolling_avg
FROM {build_sliding_windows_sql(COMPLETE_TICKS)} GROUP BY symbol, window_end"""

TIME_WEIGHTED_MEANS_SQL = f"""
WITH spans AS (
    SELECT symbol, price, tick_timestamp AS since, lead(tick_timestamp) OVER ({DAY_WINDOW_SPEC}) AS until
    FROM {POSITIVE_TICKS}),
pieces AS (
    SELECT *, epoch_us(least(until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(since, hour_start)) AS micros
    FROM (SELECT *, unnest(range(date_trunc('hour', since), until, INTERVAL 1 HOUR)) AS hour_start FROM spans))
SELECT symbol, hour_start, sum(micros) / 1e6 AS covered_seconds, sum(price * micros) / sum(micros) AS weighted_avg
FROM pieces GROUP BY 1, 2 HAVING sum(micros) > 0"""

REALIZED_VOLATILITY_SQL = f"""
WITH ticks AS {POSITIVE_TICKS},
closes AS (
    FROM ticks QUALIFY 1 = row_number() OVER (
        PARTITION BY symbol, time_bucket(INTERVAL 5 MINUTES, tick_timestamp)
        ORDER BY tick_timestamp DESC, tick_id DESC))
SELECT symbol, date, n_ticks, n_buckets, tick_volatility, bucket_volatility
FROM (
    SELECT symbol, date, count(*) AS n_ticks, 100 * sqrt(sum(move * move)) AS tick_volatility
    FROM (SELECT *, ln(price / lag(price) OVER ({DAY_WINDOW_SPEC})) AS move FROM ticks) GROUP BY 1, 2)
JOIN (
    SELECT symbol, date, count(*) AS n_buckets, 100 * sqrt(sum(move * move)) AS bucket_volatility
    FROM (SELECT *, ln(price / lag(price) OVER ({DAY_WINDOW_SPEC})) AS move FROM closes) GROUP BY 1, 2)
USING (symbol, date)"""

PRICE_OUTLIERS_SQL = f"""
SELECT tick_id, symbol, tick_timestamp, price, median(price) OVER earlier AS median_price
FROM {COMPLETE_TICKS}
WINDOW earlier AS ({DAY_WINDOW_SPEC} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 3 AND median_price > 0 AND abs(price - median_price) > 0.1 * median_price + 1e-9"""

DAILY_BARS = f"""(
    SELECT symbol, date, first(price ORDER BY tick_timestamp, tick_id) AS open, max(price) AS high, min(price) AS low,
        last(price ORDER BY tick_timestamp, tick_id) AS close, count(*) AS volume
    FROM {POSITIVE_TICKS} GROUP BY 1, 2)"""

DAILY_GOLD_SQL = f"SELECT * FROM {build_gold_sql(DAILY_BARS)}"

DAILY_RECONCILIATION_SQL = f"""
SELECT t.symbol, t.date, count(*) AS n_ticks, last(price ORDER BY tick_timestamp, tick_id) AS last_price,
    q.symbol IS NOT NULL AS has_quote,
    CASE WHEN isfinite(low) AND isfinite(high) THEN count(*) FILTER (price < low OR price > high) END AS n_outside,
    CASE WHEN isfinite(close) AND close > 0 THEN (last_price / close - 1) * 100 END AS close_gap_pct
FROM {COMPLETE_TICKS} t LEFT JOIN stored_prices q ON q.symbol = t.symbol AND q.date = t.date
GROUP BY t.symbol, t.date, q.symbol, low, high, close"""

DAILY_CONTEXT_SQL = f"""
WITH quotes AS (
    SELECT symbol, date AS prior_date, close AS prior_close,
        avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING) AS prior_avg_20
    FROM stored_prices WHERE isfinite(close) AND close > 0)
SELECT tick_id, t.symbol, price, prior_date, prior_close, prior_avg_20, (price / prior_close - 1) * 100 AS change_pct
FROM {COMPLETE_TICKS} t ASOF LEFT JOIN quotes q ON t.symbol = q.symbol AND t.date > q.prior_date"""
