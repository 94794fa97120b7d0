"""DuckDB reference queries for the profiling jobs."""

from lonepine.plans.common_sql import BAR_VALUES_SQL, CLEAN_BARS_SQL

_PRICE_NAMES = "['open', 'close', 'high', 'low']"

_FINITE_PRICE_BARS = """(SELECT * FROM daily_bars
    WHERE isfinite(open) AND isfinite(close) AND isfinite(high) AND isfinite(low))"""

_STATISTICS = """count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value"""


def _cells(bars: str, features: str = "open, close, high, low") -> str:
    """Build SQL that unpivots to one row per bar and feature, with ``x`` null if not finite."""
    return f"""(
        SELECT bar_id, symbol, ts, feature, CASE WHEN isfinite(v) THEN v END AS x
        FROM (SELECT * REPLACE (volume::DOUBLE AS volume) FROM {bars})
        UNPIVOT INCLUDE NULLS (v FOR feature IN ({features})))"""


def _binned(bars: str) -> str:
    return f"""(
        SELECT *, least(20, 1 + floor(20 * (x - lo) / (hi - lo)))::INT AS bin_no
        FROM {_cells(bars)} JOIN (
            SELECT symbol, feature, min(x) - 0.5 * (min(x) = max(x))::INT AS lo,
                   max(x) + 0.5 * (min(x) = max(x))::INT AS hi
            FROM {_cells(bars)} GROUP BY symbol, feature) USING (symbol, feature)
        WHERE x IS NOT NULL)"""


def _z_score(price: str) -> str:
    return f"""CASE WHEN min({price}) OVER w = max({price}) OVER w THEN 0
        ELSE ({price} - avg({price}) OVER w) / stddev_pop({price}) OVER w END AS z_{price}"""


_MARKED_PRICES = f"""(
    SELECT *, CASE WHEN x < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
                   WHEN x > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
    FROM {_cells("daily_bars")}
    JOIN (SELECT symbol, feature, {_STATISTICS} FROM {_cells("daily_bars")} GROUP BY ALL)
        USING (symbol, feature)
    WHERE x IS NOT NULL)"""

BAR_STATISTICS_SQL = f"""
SELECT symbol, feature, {_STATISTICS} FROM {_cells("daily_bars", BAR_VALUES_SQL)} GROUP BY ALL"""

LINE_ITEM_STATISTICS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS feature, {_STATISTICS}
    FROM (SELECT {name} AS x FROM lineitem WHERE isfinite({name}))"""
    for name in ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
)

CORRELATIONS_SQL = f"""
WITH cells AS {_cells(CLEAN_BARS_SQL, BAR_VALUES_SQL)}
SELECT a.symbol, a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b USING (bar_id) GROUP BY ALL"""

HISTOGRAMS_SQL = f"""
WITH binned AS {_binned("daily_bars")},
bins AS (
    SELECT *, unnest(range(1, 21))::INT AS bin_no
    FROM (SELECT DISTINCT symbol, feature, lo, hi FROM binned)
)
SELECT symbol, feature, bin_no, bins.lo + (bin_no - 1) * (bins.hi - bins.lo) / 20 AS bin_from,
       bins.lo + bin_no * (bins.hi - bins.lo) / 20 AS bin_to, count(x) AS n
FROM bins LEFT JOIN binned USING (symbol, feature, bin_no) GROUP BY ALL"""

PAIR_DENSITIES_SQL = f"""
WITH binned AS {_binned(_FINITE_PRICE_BARS)}
SELECT a.symbol, a.feature AS feature_a, b.feature AS feature_b,
       a.bin_no AS bin_a, b.bin_no AS bin_b, count(*) AS n
FROM binned a JOIN binned b USING (bar_id)
WHERE list_position({_PRICE_NAMES}, a.feature) <= list_position({_PRICE_NAMES}, b.feature)
GROUP BY ALL"""

BOX_STATISTICS_SQL = f"""
SELECT symbol, feature, n, q1, median, q3,
       least(q1, min(x) FILTER (WHERE side IS NULL)) AS whisker_low,
       greatest(q3, max(x) FILTER (WHERE side IS NULL)) AS whisker_high, count(side) AS outliers
FROM {_MARKED_PRICES} GROUP BY symbol, feature, n, q1, median, q3"""

BOX_OUTLIERS_SQL = f"""
SELECT bar_id, feature, symbol, ts, x AS price, side FROM {_MARKED_PRICES} WHERE side IS NOT NULL"""

CORE_RANGES_SQL = f"""
WITH RECURSIVE trimmed AS (
    SELECT symbol, count(*) AS n, 0 AS rounds, list(open) AS opens
    FROM {CLEAN_BARS_SQL} GROUP BY symbol
    UNION ALL
    SELECT symbol, n, rounds + 1, inside FROM (
        SELECT *, list_filter(opens, lambda x:
            x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9) AS inside
        FROM (
            SELECT *, list_aggregate(opens, 'quantile_cont', 0.25) AS q1,
                   list_aggregate(opens, 'quantile_cont', 0.75) AS q3
            FROM trimmed))
    WHERE len(inside) < len(opens)
)
SELECT symbol, n, rounds, len(opens) AS kept, list_min(opens) AS min_open,
       list_max(opens) AS max_open
FROM trimmed QUALIFY rounds = max(rounds) OVER (PARTITION BY symbol)"""

Z_SCORES_SQL = f"""
SELECT bar_id, symbol, ts,
       {_z_score("open")}, {_z_score("close")}, {_z_score("high")}, {_z_score("low")}
FROM {_FINITE_PRICE_BARS} WINDOW w AS (PARTITION BY symbol)"""

PROFILE_SUMMARY_SQL = f"""
SELECT symbol, feature, s.n, mean, stddev, s.median, fullest_bin_rows, outliers, corr_with_open
FROM ({BAR_STATISTICS_SQL}) s
JOIN ({BOX_STATISTICS_SQL}) USING (symbol, feature)
JOIN (SELECT symbol, feature, max(n) AS fullest_bin_rows FROM ({HISTOGRAMS_SQL}) GROUP BY ALL)
    USING (symbol, feature)
LEFT JOIN (
    SELECT symbol, feature_a AS feature, correlation AS corr_with_open
    FROM ({CORRELATIONS_SQL}) WHERE feature_b = 'open') USING (symbol, feature)"""

EMBEDDING_CORRELATIONS_SQL = """
WITH cells AS (
    SELECT vec_id, unnest(range(64))::INT AS place, unnest(embedding)::DOUBLE AS x
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
)
SELECT a.place AS feature_a, b.place AS feature_b, count(*) AS n,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b USING (vec_id) GROUP BY a.place, b.place"""
