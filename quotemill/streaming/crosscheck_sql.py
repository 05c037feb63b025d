"""DuckDB reference queries for the expected output of each stream on recorded input. Used only by tests."""

from quotemill.plans.crosscheck_sql import (
    RESPONSE_QUOTES,
    LATEST_CORRECTIONS,
    QUOTE_COLUMNS,
    STORED,
    build_gold_sql,
)
from quotemill.ticks.crosscheck_sql import (
    MESSAGE_TICKS,
    PARSED_MESSAGES,
    build_sliding_windows_sql,
)

LIVE_MEANS_SQL = f"""
SELECT symbol, avg(price) AS rolling_avg, window_end AS tick_timestamp
FROM {build_sliding_windows_sql(MESSAGE_TICKS)} GROUP BY symbol, window_end"""

TICKS_WITH_LATE_FLAG = f"""(
WITH ticks AS (SELECT *, date_trunc('hour', arrived_at) AS delivery FROM {MESSAGE_TICKS}),
watermarks AS (
    SELECT delivery,
        max(max(tick_timestamp)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 1 MINUTE AS watermark
    FROM ticks GROUP BY delivery)
SELECT *, coalesce(window_end <= watermark, false) AS late
FROM {build_sliding_windows_sql("ticks")} JOIN watermarks USING (delivery))"""

LIVE_MEANS_AFTER_RESTARTS_SQL = f"""
SELECT symbol, avg(price) AS rolling_avg, window_end AS tick_timestamp
FROM {TICKS_WITH_LATE_FLAG} WHERE NOT late GROUP BY symbol, window_end"""

DROPPED_TICKS_SQL = f"SELECT message_id, symbol, tick_timestamp, price, window_end FROM {TICKS_WITH_LATE_FLAG} WHERE late"

REPAIRED_WINDOWS_SQL = f"""
SELECT symbol, window_end AS tick_timestamp, count(*) AS n_ticks, count(*) FILTER (late) AS n_late,
    avg(price) FILTER (NOT late) AS old_avg, avg(price) AS rolling_avg
FROM {TICKS_WITH_LATE_FLAG} GROUP BY symbol, window_end HAVING n_late > 0"""

INTRADAY_MART_SQL = f"""
WITH live AS (
    SELECT symbol, CAST(tick_timestamp AS DATE) AS date, count(*) AS n_ticks,
        last(price ORDER BY tick_timestamp, message_id) AS close
    FROM {MESSAGE_TICKS} WHERE price > 0 GROUP BY ALL),
history AS (
    FROM {STORED} UNION ALL BY NAME FROM live l ANTI JOIN stored_prices s ON s.symbol = l.symbol AND s.date >= l.date)
SELECT symbol, date, n_ticks, close, daily_return_pct, moving_avg_7, moving_avg_20, rolling_volatility_20, price_change
FROM {build_gold_sql("history")} WHERE n_ticks > 0"""

RECENT_MEANS_SQL = f"""
SELECT message_id, symbol, tick_timestamp, price, CAST(count(*) OVER recent AS INTEGER) AS n_ticks,
    avg(price) OVER recent AS rolling_avg
FROM {MESSAGE_TICKS} WINDOW recent AS (PARTITION BY symbol ORDER BY message_id ROWS 9 PRECEDING)"""

PRICE_ALERTS_SQL = f"""
WITH closes AS (
    SELECT symbol, arg_max(close, date) AS base_close FROM stored_prices
    WHERE isfinite(close) AND close > 0 GROUP BY symbol)
SELECT message_id, symbol, tick_timestamp, price, base_close, (price / base_close - 1) * 100 AS change_pct,
    CASE WHEN change_pct > 2 + 1e-9 THEN 'above' WHEN change_pct < -2 - 1e-9 THEN 'below' END AS side
FROM {MESSAGE_TICKS} JOIN closes USING (symbol)
QUALIFY side IS NOT NULL AND side IS DISTINCT FROM lag(side) OVER (PARTITION BY symbol ORDER BY message_id)"""

TICK_ARCHIVE_SQL = f"""
SELECT DISTINCT symbol, tick_timestamp, price, CAST(tick_timestamp AS DATE) AS tick_date FROM {MESSAGE_TICKS}"""

MINUTE_BARS_SQL = f"""
SELECT symbol, minutes, time_bucket(to_minutes(minutes), tick_timestamp) AS bar_start,
    first(price ORDER BY tick_timestamp, message_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY tick_timestamp, message_id) AS close, count(*) AS n_ticks
FROM (SELECT *, unnest([1, 5]) AS minutes FROM {MESSAGE_TICKS}) GROUP BY 1, 2, 3"""

QUOTE_BOARD_SQL = f"""
SELECT symbol, message_id, tick_timestamp, price, count(*) OVER (PARTITION BY symbol) AS n_ticks
FROM {MESSAGE_TICKS}
QUALIFY 1 = row_number() OVER (PARTITION BY symbol ORDER BY tick_timestamp DESC, message_id DESC)"""

TICKS_WITH_MEANS_SQL = f"""
SELECT message_id, t.symbol, price, m.tick_timestamp AS window_end, rolling_avg
FROM {MESSAGE_TICKS} t JOIN ({LIVE_MEANS_SQL}) m
    ON m.symbol = t.symbol AND m.tick_timestamp = time_bucket(INTERVAL 10 SECONDS, t.tick_timestamp)"""

FEED_SESSIONS_SQL = f"""
WITH pauses AS (
    SELECT *, tick_timestamp - lag(tick_timestamp) OVER (PARTITION BY symbol ORDER BY tick_timestamp) AS pause
    FROM {MESSAGE_TICKS}),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 SECONDS) OVER (PARTITION BY symbol ORDER BY tick_timestamp) AS spell
    FROM pauses)
SELECT symbol, min(tick_timestamp) AS first_tick, max(tick_timestamp) AS last_tick, count(*) AS n_ticks,
    avg(price) AS mean_price
FROM numbered GROUP BY symbol, spell"""

FEED_HEALTH_SQL = f"""
SELECT date_trunc('minute', arrived_at) AS minute_start, count(*) AS n_messages,
    CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS n_bytes, count(*) FILTER (NOT ok) AS n_bad,
    count(*) FILTER (ok AND delay > 60) AS n_delayed, max(delay) FILTER (ok) AS max_delay_seconds
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(tick_timestamp)) / 1e6 AS delay FROM {PARSED_MESSAGES})
GROUP BY 1"""

INGESTED_QUOTES_SQL = f"""
SELECT {QUOTE_COLUMNS}, response_id FROM {RESPONSE_QUOTES}
QUALIFY response_id = max(response_id) OVER (PARTITION BY symbol, date)"""

CORRECTED_QUOTES_SQL = f"""
WITH winners AS {LATEST_CORRECTIONS}
SELECT {QUOTE_COLUMNS}, correction_id FROM winners
UNION ALL SELECT {QUOTE_COLUMNS}, NULL FROM stored_prices ANTI JOIN winners USING (symbol, date)"""
