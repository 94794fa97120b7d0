"""DuckDB reference queries for the jobs that process recorded trades and polls."""

from lonepine.plans.common_sql import (
    BAR_FROM_TRADES_SQL,
    CANONICAL_SYMBOL_SQL,
    CLEAN_BARS_SQL,
    CLEAN_POLLS_SQL,
    IS_COMPLETE_SQL,
    PRICED_TRADES_SQL,
    count_where,
    interval_start,
    utc_date,
)

REQUESTED_BARS_SQL = f"""
WITH requests AS (
    SELECT DISTINCT {CANONICAL_SYMBOL_SQL} AS symbol, coalesce(lookback, '1d') AS lookback,
           coalesce(bar_interval, '60m') AS bar_interval
    FROM watchlist
), dated AS (
    SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY {utc_date("ts")} DESC) AS days_back
    FROM {PRICED_TRADES_SQL}
)
SELECT symbol, lookback, bar_interval, {interval_start("ts", "width")} AS bar_start,
       {BAR_FROM_TRADES_SQL}
FROM requests
JOIN (VALUES ('1d', 1), ('2d', 2), ('5d', 5), ('max', NULL)) l(lookback, reach) USING (lookback)
JOIN (VALUES ('5m', 5), ('15m', 15), ('60m', 60), ('1d', 1440)) i(bar_interval, width)
    USING (bar_interval)
JOIN dated USING (symbol)
WHERE symbol <> '' AND (reach IS NULL OR days_back <= reach)
GROUP BY symbol, lookback, bar_interval, bar_start"""

DAILY_BARS_FROM_POLLS_SQL = f"""
SELECT symbol, {utc_date("ts")} AS bar_date, first(open ORDER BY ts) AS open, max(high) AS high,
       min(low) AS low, last(close ORDER BY ts) AS close, sum(volume)::BIGINT AS volume,
       sum(dividends) AS dividends, max(stock_splits) AS stock_splits, count(*) AS hourly_bars
FROM (
    SELECT * FROM {CLEAN_POLLS_SQL}
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY polled_at DESC, poll_id DESC) = 1)
GROUP BY symbol, bar_date"""

POLL_COVERAGE_SQL = f"""
WITH delivered AS (
    SELECT poll_id, count(*) AS got, {count_where(f"NOT {IS_COMPLETE_SQL}")} AS incomplete
    FROM (SELECT DISTINCT * FROM poll_bars) GROUP BY poll_id
), attempts AS (
    SELECT *, {utc_date("polled_at")} AS poll_date, {count_where("error_text IS NULL")} OVER (
        PARTITION BY symbol, {utc_date("polled_at")} ORDER BY polled_at, poll_id) AS successes
    FROM poll_log LEFT JOIN delivered USING (poll_id)
), with_runs AS (
    SELECT *, count(error_text) OVER (PARTITION BY symbol, poll_date, successes) AS run_length
    FROM attempts
)
SELECT symbol, poll_date, count(*) AS polls, count(error_text) AS failed,
       {count_where("error_text IS NULL AND got IS NULL")} AS empty_polls,
       coalesce(sum(got), 0)::BIGINT AS bars,
       coalesce(sum(incomplete), 0)::BIGINT AS incomplete_bars,
       max(run_length) AS longest_failure_run
FROM with_runs GROUP BY symbol, poll_date"""

PRICE_DRIFT_SQL = f"""
WITH prices AS (
    SELECT symbol, open AS x, false AS live FROM {CLEAN_BARS_SQL}
    UNION ALL SELECT symbol, price, true FROM {PRICED_TRADES_SQL}
), totals AS (
    SELECT symbol, min(x) FILTER (WHERE NOT live) AS lo, max(x) FILTER (WHERE NOT live) AS hi,
           {count_where("NOT live")} AS history_rows, {count_where("live")} AS live_rows
    FROM prices GROUP BY symbol HAVING history_rows > 0 AND live_rows > 0
), bins AS (
    SELECT symbol, history_rows, live_rows,
           CASE WHEN x < lo THEN 0 WHEN x > hi THEN 21 WHEN lo = hi THEN 1
                ELSE least(20, 1 + floor(20 * (x - lo) / (hi - lo))) END AS bin_no,
           {count_where("NOT live")} AS in_history, {count_where("live")} AS in_live
    FROM prices JOIN totals USING (symbol) GROUP BY ALL
)
SELECT symbol, history_rows, live_rows,
       sum(in_live * (bin_no = 0)::INT)::BIGINT AS below_range,
       sum(in_live * (bin_no = 21)::INT)::BIGINT AS above_range,
       sum(abs(in_history / history_rows - in_live / live_rows)) / 2 AS distance
FROM bins GROUP BY ALL"""
