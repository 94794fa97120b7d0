"""Test that every deterministic job matches its reference SQL."""

import pytest

from lonepine.plans import (
    comparison,
    comparison_sql,
    history,
    history_sql,
    intraday,
    intraday_sql,
    nightly,
    nightly_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    saved_scoring,
    saved_scoring_sql,
)
from lonepine.streaming import (
    polls,
    polls_sql,
    requests,
    scoring,
    scoring_sql,
    ticks,
    ticks_sql,
)
from tests.support import (
    NO_BROADCAST_CONF,
    SMALL_TASKS_CONF,
    assert_same_rows,
    run_selected_jobs,
    run_sql,
    session_settings,
)

JOBS_WITH_SQL = [
    (history.history_load, history_sql.LOADED_BARS_SQL),
    (history.history_rejects, history_sql.REJECTED_LINE_COUNTS_SQL),
    (history.history_refresh, history_sql.REFRESHED_HISTORY_SQL),
    (history.bars_history, history_sql.REQUESTED_HISTORY_SQL),
    (history.price_series, history_sql.PRICE_SERIES_SQL),
    (history.latest_bar, history_sql.LATEST_BARS_SQL),
    (preparation.drop_incomplete, preparation_sql.COMPLETE_BARS_SQL),
    (preparation.select_features, preparation_sql.FEATURE_TABLE_SQL),
    (preparation.missing_value_report, preparation_sql.MISSING_VALUES_SQL),
    (intraday.bars_period_interval, intraday_sql.REQUESTED_BARS_SQL),
    (intraday.polls_to_daily_bars, intraday_sql.DAILY_BARS_FROM_POLLS_SQL),
    (intraday.poll_health, intraday_sql.POLL_COVERAGE_SQL),
    (intraday.live_drift, intraday_sql.PRICE_DRIFT_SQL),
    (profiling.describe_bars, profiling_sql.BAR_STATISTICS_SQL),
    (profiling.describe_whole_table, profiling_sql.LINE_ITEM_STATISTICS_SQL),
    (profiling.correlation_matrix, profiling_sql.CORRELATIONS_SQL),
    (profiling.embedding_correlations, profiling_sql.EMBEDDING_CORRELATIONS_SQL),
    (profiling.price_histogram, profiling_sql.HISTOGRAMS_SQL),
    (profiling.pair_density, profiling_sql.PAIR_DENSITIES_SQL),
    (profiling.box_stats, profiling_sql.BOX_STATISTICS_SQL),
    (profiling.box_outliers, profiling_sql.BOX_OUTLIERS_SQL),
    (profiling.trim_until_stable, profiling_sql.CORE_RANGES_SQL),
    (profiling.standardize, profiling_sql.Z_SCORES_SQL),
    (profiling.profile_report, profiling_sql.PROFILE_SUMMARY_SQL),
    (saved_scoring.forest_audit, saved_scoring_sql.FOREST_SHAPES_SQL),
    (saved_scoring.path_lengths, saved_scoring_sql.PATH_LENGTHS_SQL),
    (saved_scoring.tick_anomaly_scores, saved_scoring_sql.TRADE_SCORES_SQL),
    (saved_scoring.model_transform, saved_scoring_sql.LABELLED_BARS_SQL),
    (saved_scoring.wide_model_transform, saved_scoring_sql.LABELLED_UPDATES_SQL),
    (saved_scoring.explain_anomalies, saved_scoring_sql.PRICE_CONTRIBUTIONS_SQL),
    (saved_scoring.top_anomalies, saved_scoring_sql.TOP_ANOMALIES_SQL),
    (saved_scoring.anomaly_episodes, saved_scoring_sql.EPISODES_SQL),
    (saved_scoring.anomaly_share_by_day, saved_scoring_sql.FLAGGED_SHARE_BY_DAY_SQL),
    (saved_scoring.alert_price_bands, saved_scoring_sql.ALERTING_BANDS_SQL),
    (saved_scoring.train_test_overlay, saved_scoring_sql.TIMELINE_SQL),
    (comparison.attach_labels, comparison_sql.BARS_WITH_BASELINE_SQL),
    (comparison.labelled_preview, comparison_sql.FIRST_LABELLED_BARS_SQL),
    (comparison.filter_anomalies, comparison_sql.FLAGGED_BARS_SQL),
    (comparison.align_labels, comparison_sql.LABEL_PAIRS_SQL),
    (comparison.label_agreement, comparison_sql.AGREEMENT_SQL),
    (comparison.detector_confusion, comparison_sql.CONFUSION_SQL),
    (comparison.threshold_sweep, comparison_sql.FLAGS_BY_THRESHOLD_SQL),
    (comparison.tree_count_convergence, comparison_sql.FLAGS_BY_TREE_COUNT_SQL),
    (comparison.box_versus_forest, comparison_sql.BOX_AND_FOREST_FLAGS_SQL),
    (comparison.detection_quality, comparison_sql.DETECTED_FAULTS_SQL),
    (nightly.alerts_refresh, nightly_sql.ALERT_OUTCOMES_SQL),
    (requests.stream_watchlist, ticks_sql.SCORED_REQUESTS_SQL),
    (polls.stream_ingest, polls_sql.COMPLETE_OPENS_SQL),
    (polls.stream_bar_upsert, polls_sql.CURRENT_BARS_SQL),
    (scoring.stream_score, scoring_sql.POLLS_ON_BOTH_SCALES_SQL),
    (scoring.stream_latest, scoring_sql.NEWEST_BAR_SCORES_SQL),
    (scoring.stream_sink, scoring_sql.STORED_POLL_COUNTS_SQL),
    (scoring.stream_first_alerts, scoring_sql.FIRST_ALERTS_SQL),
    (ticks.stream_bars, ticks_sql.HOURLY_BARS_SQL),
    (ticks.stream_closed_bars, ticks_sql.CLOSED_BARS_SQL),
    (ticks.stream_ticks_to_scores, ticks_sql.SCORED_BARS_SQL),
    (ticks.stream_running_profile, ticks_sql.PRICE_PROFILE_SQL),
]

parametrize_jobs = pytest.mark.parametrize(
    ("job", "sql"), JOBS_WITH_SQL, ids=[job.__name__ for job, _ in JOBS_WITH_SQL]
)


@pytest.fixture(scope="module")
def realistic_results(request, spark, sample_dir):
    return run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    non_utc_conf = {"spark.sql.session.timeZone": "America/St_Johns"}
    with session_settings(spark, SMALL_TASKS_CONF | NO_BROADCAST_CONF | non_utc_conf):
        return run_selected_jobs(request, spark, odd_dir)


@parametrize_jobs
def test_matches_sql_on_realistic_tables(realistic_results, sample_dir, job, sql):
    assert_same_rows(realistic_results[job].result(), run_sql(sql, sample_dir))


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_split_groups(odd_results, odd_dir, job, sql):
    expected = run_sql(sql, odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(odd_results[job].result(), expected)
