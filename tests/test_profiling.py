"""Profiling tests for results that cannot be expressed in SQL, plus hand-computed cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lonepine.operators import boxes, components, histograms, summary
from lonepine.operators.cleaning import filter_finite
from lonepine.operators.quantiles import unpivot_features, quantiles
from lonepine.plans import profiling, profiling_sql, saved_scoring
from lonepine.plans.common_sql import PRICED_TRADES_SQL, mean_paths
from lonepine.sources.results import ResultFolder
from lonepine.sources.tables import BAR_VALUES, PRICES, SYMBOL, read_table
from tests.support import (
    NO_BROADCAST_CONF,
    SMALL_TASKS_CONF,
    assert_matches_sql,
    assert_same_rows,
    to_sorted_pandas,
    run_sql,
)


def column(spark, values):
    return spark.createDataFrame([(float(x),) for x in values], "x double")


def assert_near_rank(estimate, values, probability):
    assert values.min() - 1e-9 <= estimate <= values.max() + 1e-9
    assert (values < estimate - 1e-9).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (probability - 0.001) * len(values) - 1


def test_box_plot_statistics_match_hand_computed_values(spark):
    df = column(spark, [1, 2, 3, 4, 5, 100])
    marked_df = boxes.mark_outliers(df, quantiles(df, [], ["x"]), [], "x")
    assert tuple(boxes.box_statistics(marked_df, [], "x").first()) == (
        6,
        2.25,
        3.5,
        4.75,
        1,
        5,
        1,
    )


def test_last_bin_includes_maximum(spark):
    bins = to_sorted_pandas(
        histograms.histogram(column(spark, range(21)), [], ["x"]), "bin_no"
    )
    assert list(bins.n) == [1] * 19 + [2]


def test_constant_column_histogram_has_unit_range(spark):
    bins = to_sorted_pandas(
        histograms.histogram(column(spark, [7, 7, 7]), [], ["x"]), "bin_no"
    )
    assert (bins.bin_from[0], bins.bin_to[19], bins.n[10], bins.n.sum()) == (
        6.5,
        7.5,
        3,
        3,
    )


def test_describe_handles_empty_table(spark):
    stats_df = summary.describe(column(spark, []), [], ["x"])
    assert [tuple(row) for row in stats_df.collect()] == [("x", 0, *[None] * 7)]


def test_collinear_points_have_one_principal_component(spark):
    df = column(spark, [1, 2, 3]).selectExpr("x", "2 * x as y")
    projected = to_sorted_pandas(components.project(df, [], ["x", "y"]), "x")
    assert list(projected.pc1) == pytest.approx([-(3**0.5), 0, 3**0.5])
    assert list(projected.pc2) == [0, 0, 0]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_pca_matches_numpy_svd(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    bars = run_sql("SELECT * FROM daily_bars ORDER BY bar_id", data_dir).to_pandas()
    bars = bars[np.isfinite(bars[list(PRICES)]).all(axis=1)]
    projected = to_sorted_pandas(profiling.pca_project(spark, data_dir), "bar_id")
    all_components = to_sorted_pandas(
        profiling.pca_components(spark, data_dir), "component"
    )
    outliers = to_sorted_pandas(profiling.pca_outliers(spark, data_dir), "bar_id")
    assert list(projected.bar_id) == list(bars.bar_id) and len(outliers) > 0
    for symbol, group in bars.groupby("symbol"):
        prices = group[list(PRICES)].to_numpy()
        z = (prices - prices.mean(0)) / np.where(
            np.ptp(prices, 0) > 0, prices.std(0), np.inf
        )
        _, singular_values, axes = np.linalg.svd(
            z / np.sqrt(len(z)), full_matrices=False
        )
        variances = singular_values[:2][singular_values[:2] ** 2 >= 1e-9] ** 2
        axes = axes[: len(variances)]
        for axis in axes:
            axis *= np.sign(next(x for x in axis if abs(x) >= abs(axis).max() - 1e-9))
        pc_scores = z @ axes.T

        symbol_components = all_components[all_components.symbol == symbol]
        np.testing.assert_allclose(symbol_components.eigenvalue, variances, atol=1e-10)
        np.testing.assert_allclose(
            symbol_components.variance_share * (singular_values**2).sum(),
            variances,
            atol=1e-10,
        )
        np.testing.assert_allclose(
            symbol_components[[f"load_{p}" for p in PRICES]], axes, atol=1e-7
        )
        coordinates = projected[projected.symbol == symbol][["pc1", "pc2"]]
        padded_scores = np.pad(pc_scores, ((0, 0), (0, 2 - len(axes))))
        np.testing.assert_allclose(coordinates, padded_scores, atol=1e-7)
        distances = (pc_scores**2 / variances).sum(axis=1)
        symbol_outliers = outliers[outliers.symbol == symbol]
        assert list(symbol_outliers.bar_id) == list(group.bar_id[distances > 9.21])
        np.testing.assert_allclose(
            symbol_outliers.distance_sq, distances[distances > 9.21], rtol=1e-6
        )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approximate_statistics_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ticks = run_sql("SELECT * FROM trade_ticks", data_dir).to_pandas()
    stats = profiling.describe_approx(spark, data_dir).collect()
    assert len(stats) == 2 * ticks.symbol.nunique()
    for row in stats:
        values = ticks[ticks.symbol == row.symbol][row.feature]
        values = values[np.isfinite(values)]
        exact_stats = np.array(
            [row.n, row.mean, row.stddev, row.min_value, row.max_value], dtype=float
        )
        expected = values.agg(["count", "mean", "std", "min", "max"])
        np.testing.assert_allclose(exact_stats, expected, atol=1e-12)
        for name, probability in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            if row.n:
                assert_near_rank(row[name], values, probability)
            else:
                assert row[name] is None


def test_outlier_counts_are_exact_for_approximate_iqr_fences(spark, odd_dir):
    ticks = run_sql(
        "SELECT * FROM trade_ticks WHERE isfinite(price)", odd_dir
    ).to_pandas()
    daily_prices = dict(
        list(ticks.groupby(["symbol", ticks.ts.dt.tz_convert("UTC").dt.date]).price)
    )
    outlier_counts = profiling.box_outliers_approx(spark, odd_dir).collect()
    assert len(outlier_counts) == len(daily_prices)
    for row in outlier_counts:
        prices = daily_prices[row.symbol, row.trade_date]
        margin = 1.5 * (row.q3 - row.q1) + 1e-9
        assert_near_rank(row.q1, prices, 0.25)
        assert_near_rank(row.q3, prices, 0.75)
        expected = (
            len(prices),
            (prices < row.q1 - margin).sum(),
            (prices > row.q3 + margin).sum(),
        )
        assert (row.n, row.low_outliers, row.high_outliers) == expected


def test_contamination_cutoff_flags_about_one_percent_of_trades(spark, odd_dir):
    mean_paths_sql = mean_paths(PRICED_TRADES_SQL, "baseline", "price")
    ticks = run_sql(
        f"FROM trade_ticks JOIN {mean_paths_sql} USING (symbol, price)", odd_dir
    ).to_pandas()
    cutoffs = saved_scoring.contamination_approx(spark, odd_dir).collect()
    assert sorted(row.symbol for row in cutoffs) == sorted(ticks.symbol.unique())
    for row in cutoffs:
        path_lengths = ticks[ticks.symbol == row.symbol].avg_path_length
        assert_near_rank(row.path_cutoff, path_lengths, 0.01)
        assert (row.n, row.flagged) == (
            len(path_lengths),
            (path_lengths < row.path_cutoff - 1e-9).sum(),
        )


def test_report_writes_all_profile_tables(spark, odd_dir, tmp_path):
    profiling.profile_report(spark, odd_dir, tmp_path)
    sql_by_table = {
        "statistics": profiling_sql.BAR_STATISTICS_SQL,
        "histograms": profiling_sql.HISTOGRAMS_SQL,
        "pair_densities": profiling_sql.PAIR_DENSITIES_SQL,
        "correlations": profiling_sql.CORRELATIONS_SQL,
        "boxes": profiling_sql.BOX_STATISTICS_SQL,
        "box_outliers": profiling_sql.BOX_OUTLIERS_SQL,
    }
    for name, sql in sql_by_table.items():
        assert_matches_sql(spark.read.parquet(f"{tmp_path}/{name}"), sql, odd_dir)
    assert {"bar_id", "pc1", "pc2"} <= set(
        spark.read.parquet(f"{tmp_path}/projections").columns
    )


def test_profile_tables_share_input_scans(spark, odd_dir, tmp_path):
    bars = read_table(spark, odd_dir, "daily_bars")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = bars.mapInArrow(count_rows, bars.schema)
    profiling.write_profile(instrumented_df, ResultFolder(spark, tmp_path, {}))
    assert 0 < rows_read.value <= 7 * bars.count()


@pytest.mark.parametrize(
    ("kept", "settings"),
    [
        ("true", {}),
        ("true", SMALL_TASKS_CONF | NO_BROADCAST_CONF),
        ("isnan(open)", {}),
        ("false", {}),
    ],
    ids=["all", "crowded", "unpriced", "empty"],
)
def test_shared_scan_results_match_standalone_operators(
    spark, odd_dir, tmp_path, configure, kept, settings
):
    edge_case_cols = {
        "symbol": F.nullif("symbol", F.lit("CALM")),
        "open": F.when(F.col("symbol") == "hot", float("nan")).otherwise(F.col("open")),
    }
    bars = (
        read_table(spark, odd_dir, "daily_bars").withColumns(edge_case_cols).where(kept)
    )
    bars = bars.union(bars.where("bar_id % 3 = 0"))
    keys = profiling.FEATURE_KEYS
    prices = unpivot_features(bars, SYMBOL, PRICES)
    marked_df = boxes.mark_outliers(
        prices, quantiles(bars, SYMBOL, PRICES), keys, "value"
    )
    projected_df = components.project(filter_finite(bars, PRICES), SYMBOL, PRICES)
    expected_tables = {
        "statistics": summary.describe(bars, SYMBOL, BAR_VALUES),
        "histograms": histograms.histogram(bars, SYMBOL, PRICES),
        "pair_densities": histograms.pair_density(bars, SYMBOL, PRICES),
        "projections": projected_df.drop(*BAR_VALUES),
        "boxes": boxes.box_statistics(marked_df, keys, "value"),
    }
    configure(settings)
    written_tables = profiling.write_profile(bars, ResultFolder(spark, tmp_path, {}))
    for name, expected in expected_tables.items():
        assert_same_rows(written_tables[name], expected)
