"""DuckDB reference queries for the detector comparison jobs."""

from lonepine.plans.common_sql import (
    BASELINE_LABELS_SQL,
    CLEAN_BARS_SQL,
    MAIN_LABELS_SQL,
    PRICED_TRADES_SQL,
    baseline_labels,
    count_where,
    main_labels,
    min_max_scaled,
    tree_paths,
)

_BOTH_LABELS = f"{MAIN_LABELS_SQL} JOIN {BASELINE_LABELS_SQL} USING (bar_id)"

BARS_WITH_BASELINE_SQL = f"""
SELECT b.*, baseline_label AS anomaly_label
FROM daily_bars b LEFT JOIN {BASELINE_LABELS_SQL} USING (bar_id)"""

FIRST_LABELLED_BARS_SQL = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY ts, bar_id)::INT AS seq,
       bar_id, ts, open, anomaly_label
FROM ({BARS_WITH_BASELINE_SQL}) QUALIFY seq <= 20"""

FLAGGED_BARS_SQL = f"""
SELECT bar_id, 'main' AS detector, symbol, ts, open FROM {MAIN_LABELS_SQL} WHERE anomaly_label = -1
UNION ALL
SELECT bar_id, 'baseline', symbol, ts, open
FROM ({BARS_WITH_BASELINE_SQL}) WHERE anomaly_label = -1"""

LABEL_PAIRS_SQL = f"""
SELECT bar_id, symbol, anomaly_label, baseline_label, anomaly_label = baseline_label AS agrees
FROM {_BOTH_LABELS}"""

AGREEMENT_SQL = f"""
SELECT symbol, count(*) AS n, {count_where("anomaly_label = baseline_label")} AS matching,
       n - matching AS differing, 100 * matching / n AS matching_pct,
       100 * differing / n AS differing_pct
FROM {MAIN_LABELS_SQL} LEFT JOIN {BASELINE_LABELS_SQL} USING (bar_id) GROUP BY symbol"""

CONFUSION_SQL = f"""
SELECT symbol, {count_where("anomaly_label = -1 AND baseline_label = -1")} AS both_flagged,
       {count_where("anomaly_label = -1 AND baseline_label = 1")} AS main_only,
       {count_where("anomaly_label = 1 AND baseline_label = -1")} AS baseline_only,
       {count_where("anomaly_label = 1 AND baseline_label = 1")} AS neither,
       both_flagged / nullif(both_flagged + main_only, 0) AS flag_precision,
       both_flagged / nullif(both_flagged + baseline_only, 0) AS flag_recall
FROM {_BOTH_LABELS} GROUP BY symbol"""

FLAGS_BY_THRESHOLD_SQL = f"""
SELECT symbol, cutoff_pct, {count_where("anomaly_score >= cutoff_pct / 100")} AS flagged,
       {count_where("anomaly_score >= cutoff_pct / 100 AND baseline_label = -1")} AS both_flagged,
       100 * {count_where("(anomaly_score >= cutoff_pct / 100) = (baseline_label = -1)")}
           / count(*) AS matching_pct
FROM (SELECT *, unnest(range(5, 100, 5))::INT AS cutoff_pct FROM {_BOTH_LABELS})
GROUP BY symbol, cutoff_pct"""

FLAGS_BY_TREE_COUNT_SQL = f"""
WITH running AS (
    SELECT symbol, open, (count(*) OVER w)::INT AS trees,
           list_avg(list_sort(list(path_length) OVER w)) AS mean_length
    FROM {tree_paths(CLEAN_BARS_SQL, "main")}
    WINDOW w AS (PARTITION BY symbol, open ORDER BY tree_no)
), flags AS (
    SELECT *, {min_max_scaled("pow(2, -mean_length)", "symbol, trees")} >= 0.5 AS flag FROM running
), with_final AS (
    SELECT *, arg_max(flag, trees) OVER (PARTITION BY symbol, open) AS final_flag FROM flags
)
SELECT symbol, trees, {count_where("flag")} AS flagged,
       {count_where("flag <> final_flag")} AS changed, avg(mean_length) AS mean_path
FROM with_final JOIN {CLEAN_BARS_SQL} USING (symbol, open) GROUP BY symbol, trees"""

BOX_AND_FOREST_FLAGS_SQL = f"""
WITH boxed AS (
    SELECT *, quantile_cont(open, 0.25) OVER w AS q1, quantile_cont(open, 0.75) OVER w AS q3
    FROM {MAIN_LABELS_SQL} WINDOW w AS (PARTITION BY symbol)
), flags AS (
    SELECT symbol, anomaly_label = -1 AS by_forest,
           open NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS by_box
    FROM boxed
)
SELECT symbol, {count_where("by_forest AND by_box")} AS both_flagged,
       {count_where("by_forest AND NOT by_box")} AS forest_only,
       {count_where("by_box AND NOT by_forest")} AS box_only,
       {count_where("NOT by_forest AND NOT by_box")} AS neither
FROM flags GROUP BY symbol"""

_KNOWN_FAULTS = {
    "bars": f"""(
        SELECT *, bar_id IN (SELECT bar_id FROM bar_faults) AS faulty FROM {CLEAN_BARS_SQL})""",
    "ticks": f"""(
        SELECT symbol, price AS open, tick_id IN (SELECT tick_id FROM tick_faults) AS faulty
        FROM {PRICED_TRADES_SQL})""",
}
_DETECTORS = {
    "main": (main_labels, "anomaly_label"),
    "baseline": (baseline_labels, "baseline_label"),
}

DETECTED_FAULTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, symbol, '{detector}' AS detector, count(*) AS n,
           {count_where("faulty")} AS faults, {count_where(f"{label_column} = -1")} AS flagged,
           {count_where(f"faulty AND {label_column} = -1")} AS caught,
           caught / nullif(flagged, 0) AS flag_precision, caught / nullif(faults, 0) AS flag_recall
    FROM {build_labels_sql(rows, "symbol, faulty")} GROUP BY symbol"""
    for source, rows in _KNOWN_FAULTS.items()
    for detector, (build_labels_sql, label_column) in _DETECTORS.items()
)
