"""DuckDB SQL fragments shared by the jobs' reference queries.

These are deliberately unoptimized: every tree is traversed node by node for every value.
"""

BAR_VALUES_SQL = "open, high, low, close, volume, dividends, stock_splits"

IS_CLEAN_SQL = """(isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    AND volume IS NOT NULL AND isfinite(dividends) AND isfinite(stock_splits))"""

IS_COMPLETE_SQL = """coalesce(NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close)
    OR volume IS NULL OR isnan(dividends) OR isnan(stock_splits)), false)"""

CLEAN_BARS_SQL = f"(SELECT * FROM daily_bars WHERE {IS_CLEAN_SQL})"
CLEAN_POLLS_SQL = f"(SELECT * FROM poll_bars WHERE {IS_CLEAN_SQL})"
PRICED_TRADES_SQL = "(SELECT DISTINCT * FROM trade_ticks WHERE isfinite(price))"

CANONICAL_SYMBOL_SQL = """translate(trim(symbol, ' '),
    'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"""

BAR_FROM_TRADES_SQL = """first(price ORDER BY ts, tick_id) AS open, max(price) AS high,
    min(price) AS low, last(price ORDER BY ts, tick_id) AS close,
    sum(coalesce(quantity, 0))::BIGINT AS volume, count(*) AS trades"""


def utc_date(ts: str) -> str:
    return f"make_timestamp(epoch_us({ts}))::DATE"


def interval_start(ts: str, minutes: str) -> str:
    return f"to_timestamp(floor(epoch_us({ts}) / ({minutes} * 60e6)) * {minutes} * 60)"


def label(is_anomaly: str) -> str:
    return f"CASE WHEN {is_anomaly} THEN -1 WHEN NOT ({is_anomaly}) THEN 1 END"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def min_max_scaled(expr: str, partition_by: str = "symbol") -> str:
    low, high = (
        f"{agg}({expr}) OVER (PARTITION BY {partition_by})" for agg in ("min", "max")
    )
    return f"({expr} - {low}) / CASE WHEN {high} = {low} THEN 1 ELSE {high} - {low} END"


def leaf_correction_sql(size: str) -> str:
    """Return SQL for the expected extra path length in a leaf of ``size`` rows (0 if missing)."""
    return f"""CASE WHEN {size} >= 2
        THEN 2 * (ln({size} - 1) + 0.5772156649) - 2 * ({size} - 1) / {size} ELSE 0 END"""


def tree_paths(rows: str, forest: str, features: str = "open") -> str:
    """Return SQL for each tree's terminal node per distinct symbol and ``features`` in ``rows``."""
    return f"""(
        WITH RECURSIVE nodes AS (SELECT * FROM saved_trees WHERE forest = '{forest}'),
        walk AS (
            SELECT symbol, {features}, tree_no, 1::BIGINT AS node_no, 0 AS depth
            FROM (SELECT DISTINCT symbol, {features} FROM {rows})
            JOIN (SELECT DISTINCT symbol, tree_no FROM nodes) USING (symbol)
            UNION ALL
            SELECT symbol, {features}, tree_no,
                   2 * node_no + ([{features}][feature_no + 1] >= threshold)::INT, depth + 1
            FROM walk JOIN nodes USING (symbol, tree_no, node_no)
            WHERE threshold IS NOT NULL
        )
        SELECT symbol, {features}, tree_no, node_no AS end_node, depth,
               depth + {leaf_correction_sql("node_size")} AS path_length
        FROM walk LEFT JOIN nodes USING (symbol, tree_no, node_no)
        WHERE threshold IS NULL)"""


def mean_paths(rows: str, forest: str, features: str = "open") -> str:
    """Return SQL for the mean path length and raw score per distinct symbol and ``features``."""
    return f"""(
        SELECT symbol, {features},
               list_avg(list(path_length ORDER BY path_length)) AS avg_path_length,
               pow(2, -avg_path_length) AS raw_score
        FROM {tree_paths(rows, forest, features)}
        GROUP BY symbol, {features})"""


def main_labels(rows: str, columns: str) -> str:
    """Return SQL for ``columns``, per-symbol scaled score and label of rows with a main forest."""
    return f"""(
        SELECT *, {label("anomaly_score >= 0.5")} AS anomaly_label
        FROM (
            SELECT {columns}, avg_path_length, raw_score,
                   {min_max_scaled("raw_score")} AS anomaly_score
            FROM {rows} JOIN {mean_paths(rows, "main")} USING (symbol, open)))"""


def baseline_labels(rows: str, columns: str) -> str:
    """Return SQL for ``columns`` and the baseline label of rows with a baseline forest."""
    return f"""(
        SELECT {columns}, {label("avg_path_length < cutoff - 1e-9")} AS baseline_label
        FROM (
            SELECT *, quantile_cont(avg_path_length, 0.01) OVER (PARTITION BY symbol) AS cutoff
            FROM {rows} JOIN {mean_paths(rows, "baseline")} USING (symbol, open)))"""


MAIN_LABELS_SQL = main_labels(CLEAN_BARS_SQL, "bar_id, symbol, ts, open")
BASELINE_LABELS_SQL = baseline_labels(CLEAN_BARS_SQL, "bar_id")

HISTORY_RANGES_SQL = f"""(
    SELECT symbol, min(raw_score) AS lo, max(raw_score) AS hi
    FROM {mean_paths(CLEAN_BARS_SQL, "main")}
    GROUP BY symbol)"""
