"""DuckDB reference queries for the jobs that score with saved forests."""

from lonepine.plans.common_sql import (
    CLEAN_BARS_SQL,
    CLEAN_POLLS_SQL,
    HISTORY_RANGES_SQL,
    IS_CLEAN_SQL,
    MAIN_LABELS_SQL,
    PRICED_TRADES_SQL,
    count_where,
    label,
    mean_paths,
    min_max_scaled,
    tree_paths,
    leaf_correction_sql,
    utc_date,
)

FOREST_SHAPES_SQL = f"""
WITH judged AS (
    SELECT n.*,
           (n.node_no > 1 AND parent.threshold IS NULL) OR (n.threshold IS NOT NULL
               AND n.node_size <> coalesce(l.node_size, 0) + coalesce(r.node_size, 0)) AS faulty
    FROM saved_trees n
    LEFT JOIN saved_trees parent ON (parent.symbol, parent.forest, parent.tree_no, parent.node_no)
        = (n.symbol, n.forest, n.tree_no, n.node_no // 2)
    LEFT JOIN saved_trees l ON (l.symbol, l.forest, l.tree_no, l.node_no)
        = (n.symbol, n.forest, n.tree_no, 2 * n.node_no)
    LEFT JOIN saved_trees r ON (r.symbol, r.forest, r.tree_no, r.node_no)
        = (n.symbol, n.forest, n.tree_no, 2 * n.node_no + 1)
)
SELECT symbol, forest, count(DISTINCT tree_no)::INT AS trees, count(*) AS nodes,
       {count_where("threshold IS NULL")} AS leaves, floor(log2(max(node_no)))::INT AS max_depth,
       (count(DISTINCT tree_no) FILTER (WHERE faulty))::INT AS broken_trees,
       broken_trees = 0 AS sound
FROM judged GROUP BY symbol, forest"""

PATH_LENGTHS_SQL = f"""
SELECT bar_id, tree_no, symbol, end_node, depth, path_length
FROM {CLEAN_BARS_SQL} JOIN {tree_paths(CLEAN_BARS_SQL, "main")} USING (symbol, open)"""

TRADE_SCORES_SQL = f"""
SELECT tick_id, symbol, price, avg_path_length, raw_score
FROM (SELECT DISTINCT tick_id, symbol, price FROM trade_ticks)
LEFT JOIN {mean_paths(PRICED_TRADES_SQL, "main", "price")} USING (symbol, price)"""

LABELLED_BARS_SQL = f"""
SELECT bar_id, b.symbol, b.ts, b.open, avg_path_length, raw_score, anomaly_score, anomaly_label
FROM daily_bars b LEFT JOIN {MAIN_LABELS_SQL} USING (bar_id)"""

_CLEAN_UPDATES = f"(SELECT DISTINCT * FROM bar_updates WHERE {IS_CLEAN_SQL})"

LABELLED_UPDATES_SQL = f"""
SELECT *, {label("anomaly_score >= 0.5")} AS anomaly_label
FROM (
    SELECT update_id, symbol, ts, avg_path_length, {min_max_scaled("raw_score")} AS anomaly_score
    FROM {_CLEAN_UPDATES} JOIN {mean_paths(_CLEAN_UPDATES, "wide", "open, high, low, close")}
        USING (symbol, open, high, low, close))"""

_PRICES = "open, high, low, close"

_CONTRIBUTIONS = ", ".join(
    f"coalesce(sum(saved) FILTER (feature_no = {feature_no}), 0) / trees AS credit_{price}"
    for feature_no, price in enumerate(_PRICES.split(", "))
)

# The node numbers on a path are the binary prefixes of the terminal node's number.
PRICE_CONTRIBUTIONS_SQL = f"""
WITH wide AS (SELECT * FROM saved_trees WHERE forest = 'wide'),
flagged AS (
    SELECT * FROM {CLEAN_BARS_SQL} JOIN {mean_paths(CLEAN_BARS_SQL, "wide", _PRICES)}
        USING (symbol, {_PRICES})
    QUALIFY {min_max_scaled("raw_score")} >= 0.5
), steps AS (
    SELECT bar_id, symbol, tree_no, end_node >> unnest(range(depth)) AS node_no
    FROM flagged JOIN {tree_paths("flagged", "wide", _PRICES)} USING (symbol, {_PRICES})
), savings AS (
    SELECT bar_id, parent.feature_no,
           {leaf_correction_sql("parent.node_size")} - {leaf_correction_sql("child.node_size")} - 1 saved
    FROM steps s
    JOIN wide parent
        ON (parent.symbol, parent.tree_no, parent.node_no) = (s.symbol, s.tree_no, s.node_no // 2)
    LEFT JOIN wide child
        ON (child.symbol, child.tree_no, child.node_no) = (s.symbol, s.tree_no, s.node_no)
)
SELECT bar_id, symbol, ts, avg_path_length, {_CONTRIBUTIONS}
FROM flagged LEFT JOIN savings USING (bar_id)
JOIN (SELECT symbol, count(DISTINCT tree_no) AS trees FROM wide GROUP BY symbol) USING (symbol)
GROUP BY bar_id, symbol, ts, avg_path_length, trees"""

TOP_ANOMALIES_SQL = f"""
SELECT symbol, row_number() OVER (
           PARTITION BY symbol ORDER BY round(avg_path_length, 6), ts, bar_id)::INT AS place,
       bar_id, ts, open, avg_path_length
FROM {MAIN_LABELS_SQL} QUALIFY place <= 10"""

EPISODES_SQL = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY normal_so_far)::INT AS episode_no,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS bars,
       min(open) AS min_open, max(open) AS max_open
FROM (
    SELECT *, {count_where("anomaly_label = 1")}
        OVER (PARTITION BY symbol ORDER BY ts, bar_id) AS normal_so_far
    FROM {MAIN_LABELS_SQL})
WHERE anomaly_label = -1 GROUP BY symbol, normal_so_far"""

FLAGGED_SHARE_BY_DAY_SQL = f"""
SELECT {utc_date("ts")} AS bar_date, count(DISTINCT symbol) AS symbols,
       count(DISTINCT symbol) FILTER (WHERE anomaly_label = -1) AS flagged_symbols,
       100 * flagged_symbols / symbols AS flagged_pct
FROM {MAIN_LABELS_SQL} GROUP BY bar_date"""

_INTERVAL_STARTS = """(
    SELECT symbol, threshold AS x FROM saved_trees WHERE forest = 'main' AND threshold IS NOT NULL
    UNION SELECT symbol, '-infinity'::DOUBLE FROM saved_trees)"""

ALERTING_BANDS_SQL = f"""
WITH steps AS (
    SELECT symbol, x, lead(x) OVER (PARTITION BY symbol ORDER BY x) AS next_x,
           hi > lo AND (raw_score - lo) / (hi - lo) >= 0.5 AS alerts
    FROM {mean_paths(_INTERVAL_STARTS, "main", "x")} JOIN {HISTORY_RANGES_SQL} USING (symbol)
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY quiet_so_far)::INT AS band_no,
       nullif(min(x), '-infinity'::DOUBLE) AS price_from, last(next_x ORDER BY x) AS price_to
FROM (
    SELECT *, {count_where("NOT alerts")} OVER (PARTITION BY symbol ORDER BY x) AS quiet_so_far
    FROM steps)
WHERE alerts GROUP BY symbol, quiet_so_far"""

TIMELINE_SQL = f"""
SELECT symbol, ts, open, NULL::BIGINT AS poll_id, 'history' AS status FROM daily_bars
UNION ALL
SELECT symbol, ts, open, poll_id,
       CASE WHEN raw_score >= 0.5 THEN 'anomaly' WHEN raw_score < 0.5 THEN 'normal'
            ELSE 'unscored' END
FROM {CLEAN_POLLS_SQL} LEFT JOIN {mean_paths(CLEAN_POLLS_SQL, "main")} USING (symbol, open)"""
