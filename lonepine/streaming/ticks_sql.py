"""DuckDB reference queries for the expected output of the trade feed jobs."""

from lonepine.plans.common_sql import (
    BAR_FROM_TRADES_SQL,
    PRICED_TRADES_SQL,
    interval_start,
    label,
    mean_paths,
)
from lonepine.plans.intraday_sql import REQUESTED_BARS_SQL

_ON_TIME_TRADES = f"""(
    SELECT * FROM {PRICED_TRADES_SQL} WHERE epoch_us(reported_at) - epoch_us(ts) <= 3600000000)"""


def _hourly_bars(trades: str) -> str:
    return f"""(
        SELECT symbol, {interval_start("ts", "60")} AS bar_start, {BAR_FROM_TRADES_SQL}
        FROM {trades} GROUP BY symbol, bar_start)"""


HOURLY_BARS_SQL = f"SELECT * FROM {_hourly_bars(PRICED_TRADES_SQL)}"

_VALID_TIME_TRADES = f"""(
    SELECT * FROM {_ON_TIME_TRADES} WHERE epoch_us(ts) - epoch_us(reported_at) <= 300000000)"""

CLOSED_BARS_SQL = f"""
WITH clocks AS (
    SELECT symbol, ts AS reached FROM {_VALID_TIME_TRADES}
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 3
)
SELECT bars.* FROM {_hourly_bars(_VALID_TIME_TRADES)} bars JOIN clocks USING (symbol)
WHERE epoch_us(bar_start) + 2 * 3600000000 <= epoch_us(reached)"""

SCORED_REQUESTS_SQL = f"""
WITH bars AS ({REQUESTED_BARS_SQL})
SELECT symbol, lookback, bar_interval, bar_start, open,
       bar_start = max(bar_start) OVER (PARTITION BY symbol, lookback, bar_interval) AS is_newest,
       raw_score, {label("raw_score >= 0.5")} AS anomaly_label
FROM bars LEFT JOIN {mean_paths("bars", "main")} USING (symbol, open)"""

SCORED_BARS_SQL = f"""
WITH bars AS {_hourly_bars(_ON_TIME_TRADES)}
SELECT symbol, bar_start, open, trades, raw_score, {label("raw_score >= 0.5")} AS anomaly_label
FROM bars LEFT JOIN {mean_paths("bars", "main")} USING (symbol, open)"""

PRICE_PROFILE_SQL = """
SELECT symbol, count(x) AS n, count(*) - count(x) AS missing_rows, avg(x) AS mean,
       stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value, max(ts) AS last_ts
FROM (SELECT *, CASE WHEN isfinite(price) THEN price END AS x FROM trade_ticks) GROUP BY symbol"""
