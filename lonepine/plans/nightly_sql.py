"""DuckDB reference query for the nightly job."""

from lonepine.plans.common_sql import IS_CLEAN_SQL, main_labels
from lonepine.plans.history_sql import REFRESHED_HISTORY_SQL


def _opens_and_labels(table_name: str) -> str:
    labelled = main_labels(f"(FROM {table_name} WHERE {IS_CLEAN_SQL})", "symbol, ts")
    return f"""(
        SELECT symbol, ts, open AS {table_name}_open, anomaly_label AS {table_name}_label
        FROM {table_name} LEFT JOIN {labelled} USING (symbol, ts))"""


ALERT_OUTCOMES_SQL = f"""
WITH old AS (FROM daily_bars QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, ts)),
     new AS ({REFRESHED_HISTORY_SQL})
SELECT symbol, ts, old_open, new_open, old_label, new_label,
       CASE WHEN old_label = new_label THEN 'standing'
            WHEN new_label = -1 THEN 'raised' ELSE 'withdrawn' END AS outcome
FROM {_opens_and_labels("new")} LEFT JOIN {_opens_and_labels("old")} USING (symbol, ts)
WHERE old_label = -1 OR new_label = -1"""
