"""DuckDB reference queries for the expected output of the poll ingestion jobs."""

from lonepine.plans.common_sql import BAR_VALUES_SQL, CLEAN_POLLS_SQL, IS_COMPLETE_SQL

COMPLETE_OPENS_SQL = f"""
SELECT poll_id, symbol, polled_at, ts, open FROM poll_bars WHERE {IS_COMPLETE_SQL}"""

CURRENT_BARS_SQL = f"""
SELECT symbol, ts, poll_id, polled_at, {BAR_VALUES_SQL} FROM {CLEAN_POLLS_SQL}
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY polled_at DESC, poll_id DESC) = 1"""
