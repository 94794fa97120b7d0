"""DuckDB reference queries for the history jobs."""

from lonepine.plans.common_sql import BAR_VALUES_SQL, CANONICAL_SYMBOL_SQL

_NUMBER_PATTERN = r"'(-?[0-9]+(\.[0-9]+)?)?'"

_VALIDATED_LINES = rf"""(
    WITH numbered AS (
        SELECT file_id, symbol, generate_subscripts(string_split(body, chr(10)), 1) AS line_no,
               regexp_replace(unnest(string_split(body, chr(10))), '\r$', '') AS line
        FROM history_files
    ), split AS (
        SELECT *, string_split(line, ',') AS f FROM numbered
        WHERE line <> '' AND NOT starts_with(line, 'Date,')
    ), timed AS (
        SELECT *, CASE WHEN NOT starts_with(f[1], '0000') AND regexp_full_match(f[1],
                '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d[+-]((0\d|1[0-7]):[0-5]\d|18:00)')
            THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S%z') END AS ts
        FROM split
    )
    SELECT *, CASE
        WHEN len(f) <> 8 THEN 'wrong number of fields'
        WHEN ts IS NULL THEN 'bad date'
        WHEN NOT regexp_full_match(f[2], {_NUMBER_PATTERN}) THEN 'bad open'
        WHEN NOT regexp_full_match(f[3], {_NUMBER_PATTERN}) THEN 'bad high'
        WHEN NOT regexp_full_match(f[4], {_NUMBER_PATTERN}) THEN 'bad low'
        WHEN NOT regexp_full_match(f[5], {_NUMBER_PATTERN}) THEN 'bad close'
        WHEN NOT regexp_full_match(f[6], '[0-9]{{0,18}}') THEN 'bad volume'
        WHEN NOT regexp_full_match(f[7], {_NUMBER_PATTERN}) THEN 'bad dividends'
        WHEN NOT regexp_full_match(f[8], {_NUMBER_PATTERN}) THEN 'bad stock_splits' END AS reason
    FROM timed)"""

LOADED_BARS_SQL = f"""
SELECT file_id, line_no::INT AS line_no, symbol, ts,
       try_cast(f[2] AS DOUBLE) AS open, try_cast(f[3] AS DOUBLE) AS high,
       try_cast(f[4] AS DOUBLE) AS low, try_cast(f[5] AS DOUBLE) AS close,
       try_cast(f[6] AS BIGINT) AS volume, try_cast(f[7] AS DOUBLE) AS dividends,
       try_cast(f[8] AS DOUBLE) AS stock_splits
FROM {_VALIDATED_LINES} WHERE reason IS NULL"""

REJECTED_LINE_COUNTS_SQL = f"""
SELECT symbol, reason, count(*) AS lines, count(DISTINCT file_id) AS files
FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL GROUP BY symbol, reason"""

REFRESHED_HISTORY_SQL = f"""
WITH stored AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY bar_id DESC) = 1
), downloaded AS (
    SELECT * FROM bar_updates
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, update_id DESC) = 1
)
SELECT symbol, ts, {BAR_VALUES_SQL},
       CASE WHEN bar_id IS NULL THEN 'inserted' ELSE 'updated' END AS origin, fetched_at
FROM downloaded LEFT JOIN (SELECT symbol, ts, bar_id FROM stored) USING (symbol, ts)
UNION ALL
SELECT symbol, ts, {BAR_VALUES_SQL}, 'kept', NULL
FROM stored ANTI JOIN downloaded USING (symbol, ts)"""

REQUESTED_HISTORY_SQL = f"""
SELECT * FROM daily_bars
WHERE symbol <> '' AND symbol IN (SELECT {CANONICAL_SYMBOL_SQL} FROM watchlist)"""

PRICE_SERIES_SQL = """
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY ts, bar_id) AS seq, bar_id, ts, open
FROM daily_bars ORDER BY symbol, seq"""

LATEST_BARS_SQL = f"""
SELECT symbol, bar_id, ts, {BAR_VALUES_SQL} FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, bar_id DESC) = 1"""
