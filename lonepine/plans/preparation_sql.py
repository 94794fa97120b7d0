"""DuckDB reference queries for the data preparation jobs."""

from lonepine.plans.common_sql import (
    BAR_VALUES_SQL,
    CLEAN_BARS_SQL,
    IS_COMPLETE_SQL,
    count_where,
)

COMPLETE_BARS_SQL = f"SELECT * FROM daily_bars WHERE {IS_COMPLETE_SQL}"

FEATURE_TABLE_SQL = (
    f"SELECT bar_id, symbol, ts, open, close, high, low FROM {CLEAN_BARS_SQL}"
)

MISSING_VALUES_SQL = f"""
WITH cells AS (
    SELECT *, x IS NULL OR isnan(x) AS missing,
           sum((x IS NULL OR isnan(x))::INT) OVER (PARTITION BY bar_id) AS gaps
    FROM (SELECT * REPLACE (volume::DOUBLE AS volume) FROM daily_bars)
    UNPIVOT INCLUDE NULLS (x FOR feature IN ({BAR_VALUES_SQL}))
)
SELECT symbol, feature, count(*) AS n,
       {count_where("x IS NULL")} AS null_rows,
       {count_where("isnan(x)")} AS nan_rows,
       {count_where("isinf(x)")} AS infinite_rows,
       {count_where("missing AND gaps = 1")} AS sole_cause_rows,
       {count_where("gaps > 0")} AS dropped_rows
FROM cells GROUP BY symbol, feature"""
