"""DuckDB reference queries for the expected output of the poll scoring jobs."""

from lonepine.plans.common_sql import (
    CLEAN_POLLS_SQL,
    HISTORY_RANGES_SQL,
    count_where,
    label,
    mean_paths,
    utc_date,
)

_SCORED_POLLS = f"""(
    SELECT *, {label("raw_score >= 0.5")} AS anomaly_label
    FROM {CLEAN_POLLS_SQL} JOIN {mean_paths(CLEAN_POLLS_SQL, "main")} USING (symbol, open))"""

POLLS_ON_BOTH_SCALES_SQL = f"""
SELECT poll_id, symbol, ts, open, raw_score, anomaly_label,
       CASE WHEN lo = hi THEN 0
            WHEN lo < hi THEN least(1, greatest(0, (raw_score - lo) / (hi - lo)))
       END AS scaled_score,
       {label("scaled_score >= 0.5")} AS scaled_label
FROM {_SCORED_POLLS} LEFT JOIN {HISTORY_RANGES_SQL} USING (symbol)"""

NEWEST_BAR_SCORES_SQL = f"""
SELECT DISTINCT poll_id, symbol, polled_at, ts, open, raw_score, anomaly_label
FROM {_SCORED_POLLS}
JOIN (SELECT poll_id, max(ts) AS ts FROM poll_bars GROUP BY poll_id) USING (poll_id, ts)"""

STORED_POLL_COUNTS_SQL = f"""
SELECT symbol, {utc_date("polled_at")} AS poll_date, count(DISTINCT poll_id) AS polls,
       count(*) AS stored_rows, count(DISTINCT ts) AS distinct_bars,
       {count_where("raw_score >= 0.5")} AS flagged_rows, max(raw_score) AS max_raw_score
FROM (SELECT DISTINCT * FROM {_SCORED_POLLS}) GROUP BY symbol, poll_date"""

FIRST_ALERTS_SQL = f"""
SELECT symbol, ts, poll_id, polled_at, open, least(1, (raw_score - lo) / (hi - lo)) AS scaled_score
FROM {_SCORED_POLLS} JOIN {HISTORY_RANGES_SQL} USING (symbol)
WHERE hi > lo AND (raw_score - lo) / (hi - lo) >= 0.5
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY polled_at, poll_id) = 1"""
