"""Streaming jobs produce the same result regardless of arrival order, restarts and failures."""

import shutil
from datetime import timedelta
from itertools import count
from pathlib import Path
from threading import Event

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lonepine.operators.forest.params import ForestParams
from lonepine.plans.common import read_clean_bars, load_saved_forests
from lonepine.plans.common_sql import CLEAN_POLLS_SQL, IS_COMPLETE_SQL
from lonepine.sources.files import SharedPath
from lonepine.sources.forest_store import ForestStore
from lonepine.sources.tables import stream_table
from lonepine.sources.versioned import VersionedTable
from lonepine.streaming import (
    polls,
    polls_sql,
    requests,
    scoring,
    scoring_sql,
    ticks,
    ticks_sql,
)
from lonepine.streaming.monitor import live_monitor
from lonepine.streaming.retraining import score_and_retrain, stream_retrain
from tests.forest_checks import assert_path_lengths_near_expected
from tests.odd_tables import SESSION_START, write_table
from tests.plain_forest import reference_mean_path_lengths, trees_from_nodes
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_same_rows,
    read_clean_bars_pandas,
    to_sorted_pandas,
    count_rows_on_disk,
    run_sql,
)

DISTINCT_POLLED_BARS = f"SELECT DISTINCT poll_id, ts, symbol FROM {CLEAN_POLLS_SQL}"


def deliver_in_batches(source_dir, data_dir, table, pieces=2, order=None):
    """Copy the tables, writing `table` one file per iteration (in random row order by default)."""
    shutil.copytree(
        source_dir, data_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    landing_dir = Path(data_dir, f"{table}.parquet")
    rows = rows.sort_by(order) if order else rows
    landing_dir.mkdir()
    for batch_id, indices in enumerate(
        np.array_split(np.arange(rows.num_rows), pieces)
    ):
        pq.write_table(rows.take(indices), landing_dir / "_arriving")
        (landing_dir / "_arriving").rename(landing_dir / f"{batch_id}.parquet")
        yield batch_id


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (polls.stream_ingest, "poll_bars", polls_sql.COMPLETE_OPENS_SQL),
        (polls.stream_bar_upsert, "poll_bars", polls_sql.CURRENT_BARS_SQL),
        (scoring.stream_score, "poll_bars", scoring_sql.POLLS_ON_BOTH_SCALES_SQL),
        (scoring.stream_latest, "poll_bars", scoring_sql.NEWEST_BAR_SCORES_SQL),
        (scoring.stream_first_alerts, "poll_bars", scoring_sql.FIRST_ALERTS_SQL),
        (scoring.stream_sink, "poll_bars", scoring_sql.STORED_POLL_COUNTS_SQL),
        (requests.stream_watchlist, "trade_ticks", ticks_sql.SCORED_REQUESTS_SQL),
        (ticks.stream_bars, "trade_ticks", ticks_sql.HOURLY_BARS_SQL),
        (ticks.stream_running_profile, "trade_ticks", ticks_sql.PRICE_PROFILE_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restart_between_batches_does_not_change_result(
    spark, odd_dir, tmp_path, job, table, sql
):
    for _ in deliver_in_batches(odd_dir, tmp_path / "in", table):
        result = job(spark, tmp_path / "in", tmp_path / "out")
    assert_matches_sql(result, sql, odd_dir)


def test_failure_after_any_commit_creates_no_duplicates(
    spark, odd_dir, tmp_path, monkeypatch
):
    def run_job():
        return ticks.stream_ticks_to_scores(spark, tmp_path / "in", tmp_path / "out")

    def commit_and_fail(path, staging_path, original_adopt=SharedPath.adopt):
        original_adopt(path, staging_path)
        raise OSError("made-up failure")

    feed = deliver_in_batches(odd_dir, tmp_path / "in", "trade_ticks")
    next(feed)
    run_job()
    next(feed)
    monkeypatch.setattr(SharedPath, "adopt", commit_and_fail)
    for failures in count():
        try:
            result = run_job()
            break
        except StreamingQueryException as error:
            assert "made-up failure" in str(error) and failures < 3
    assert failures == 3
    assert_matches_sql(result, ticks_sql.SCORED_BARS_SQL, odd_dir)

    reason_counts = (
        spark.read.parquet(f"{tmp_path}/out/quarantine").groupBy("reason").count()
    )
    expected_sql = """
        SELECT if(isfinite(price), 'reported too late', 'no finite price') AS reason,
               count(*) AS count
        FROM trade_ticks
        WHERE isfinite(price) IS NOT TRUE OR epoch(reported_at) - epoch(ts) > 3600
        GROUP BY reason"""
    assert_matches_sql(reason_counts, expected_sql, odd_dir)


def test_closed_bars_are_published_once(spark, odd_dir, tmp_path):
    row_counts = []
    for _ in deliver_in_batches(
        odd_dir, tmp_path / "in", "trade_ticks", order="reported_at"
    ):
        result = ticks.stream_closed_bars(spark, tmp_path / "in", tmp_path / "out")
        row_counts.append(result.count())
    assert 0 < row_counts[0] < row_counts[1]
    assert_matches_sql(result, ticks_sql.CLOSED_BARS_SQL, odd_dir)


@pytest.mark.parametrize(
    "order", [None, [("ts", "descending")]], ids=["shuffled", "newest first"]
)
def test_no_trade_is_lost_when_bars_close_out_of_order(spark, odd_dir, tmp_path, order):
    data_dir = tmp_path / "in"
    output = tmp_path / "out"
    future_tick = (10**6, "HOT", SESSION_START + timedelta(365), SESSION_START, 50.0, 1)
    for batch_id in deliver_in_batches(odd_dir, data_dir, "trade_ticks", order=order):
        write_table(
            data_dir / f"trade_ticks.parquet/early-{batch_id}.parquet",
            "trade_ticks",
            [future_tick],
        )
        published = to_sorted_pandas(ticks.stream_closed_bars(spark, data_dir, output))
    open_bars = to_sorted_pandas(VersionedTable(spark, f"{output}/open/bars").read())
    quarantined = to_sorted_pandas(
        spark.read.parquet(f"{output}/quarantine")
    ).drop_duplicates("tick_id")
    trade_count = run_sql("SELECT DISTINCT tick_id FROM trade_ticks", data_dir).num_rows
    assert (
        published.trades.sum() + open_bars.trades.sum() + len(quarantined)
        == trade_count
    )
    assert (
        not pd.concat([published, open_bars]).duplicated(["symbol", "bar_start"]).any()
    )
    assert quarantined.set_index("tick_id").reason[10**6] == "dated after its report"
    assert len(published) == run_sql(ticks_sql.CLOSED_BARS_SQL, odd_dir).num_rows


def test_new_days_evict_bars_outside_lookback_window(spark, odd_dir, tmp_path):
    data_dir = tmp_path / "in"
    output = tmp_path / "out"
    for _ in deliver_in_batches(odd_dir, data_dir, "trade_ticks", order="ts"):
        latest_bars = requests.stream_watchlist(
            spark, data_dir, output, newest_only=True
        )
        stored_bars = VersionedTable(spark, f"{output}/requested_bars").read()
        assert_matches_sql(stored_bars, ticks_sql.SCORED_REQUESTS_SQL, data_dir)
    assert_same_rows(latest_bars, stored_bars.where("is_newest"))


@pytest.mark.parametrize(
    ("job", "table", "row", "written"),
    [
        (
            scoring.stream_latest,
            "poll_bars",
            (999, "HOT", SESSION_START, SESSION_START, *[1] * 7),
            1,
        ),
        (
            ticks.stream_bars,
            "trade_ticks",
            (999, "HOT", SESSION_START, SESSION_START, 50.0, 1),
            2,
        ),
    ],
    ids=["a poll", "a trade and its bar"],
)
def test_new_row_is_written_incrementally(
    spark, odd_dir, tmp_path, job, table, row, written
):
    data_dir = tmp_path / "in"
    output = tmp_path / "out"
    next(deliver_in_batches(odd_dir, data_dir, table, pieces=1))
    job(spark, data_dir, output)
    initial_count = count_rows_on_disk(output)
    write_table(data_dir / f"{table}.parquet/more.parquet", table, [row])
    job(spark, data_dir, output)
    assert count_rows_on_disk(output) == initial_count + written


def test_stopped_job_resumes_remaining_input(spark, odd_dir, tmp_path):
    list(deliver_in_batches(odd_dir, tmp_path / "in", "poll_bars", pieces=3))
    poll_stream = stream_table(
        spark, tmp_path / "in", "poll_bars", maxFilesPerTrigger="1"
    )
    forests = load_saved_forests(spark, odd_dir, "main")
    job = scoring.store_scored_polls(poll_stream, forests, tmp_path / "out")
    partial_count = job.step().count()
    expected_count = sum(
        run_sql(scoring_sql.STORED_POLL_COUNTS_SQL, odd_dir)["stored_rows"].to_pylist()
    )
    assert 0 < partial_count < job.catch_up().count() == expected_count


def test_sink_stops_after_one_file_and_finishes_after_restart(spark, odd_dir, tmp_path):
    list(deliver_in_batches(odd_dir, tmp_path / "in", "poll_bars", pieces=3))
    result = scoring.stream_sink(spark, tmp_path / "in", tmp_path / "out")
    assert_matches_sql(result, scoring_sql.STORED_POLL_COUNTS_SQL, odd_dir)
    table = VersionedTable(spark, f"{tmp_path}/out/scored_polls")
    assert table.version == 2 and 0 < table.read(1).count() < table.read().count() / 2


def test_restart_without_new_input_commits_nothing(spark, odd_dir, tmp_path):
    for _ in range(2):
        result = scoring.stream_sink(spark, odd_dir, tmp_path)
        assert len(list(tmp_path.glob("scored_polls/versions/[0-9]*.json"))) == 1
    assert_matches_sql(result, scoring_sql.STORED_POLL_COUNTS_SQL, odd_dir)


def test_running_ingest_reports_dropped_row_count(spark, odd_dir, tmp_path):
    job = polls.ingest_polls(stream_table(spark, odd_dir, "poll_bars"), tmp_path)
    (query,) = job.start("1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    incomplete_count = run_sql(
        f"FROM poll_bars WHERE NOT {IS_COMPLETE_SQL}", odd_dir
    ).num_rows
    assert (
        query.recentProgress[0].observedMetrics["cleaning"].dropped_rows
        == incomplete_count
    )
    assert polls.dropped_rows(spark, tmp_path) == incomplete_count


def test_monitor_reuses_forests_after_restart(spark, odd_dir, tmp_path):
    data_dir = tmp_path / "in"
    output = tmp_path / "out"
    all_history = pq.read_table(f"{odd_dir}/daily_bars.parquet")
    for _ in deliver_in_batches(odd_dir, data_dir, "poll_bars"):
        scored = to_sorted_pandas(
            live_monitor(spark, data_dir, output), "poll_id", "ts"
        )
        pq.write_table(all_history.slice(0, 5), data_dir / "daily_bars.parquet")

    history = dict(list(read_clean_bars_pandas(odd_dir).groupby("symbol").open))
    polled = run_sql(
        f"{DISTINCT_POLLED_BARS} ORDER BY poll_id, ts", odd_dir
    ).to_pandas()
    assert list(scored.poll_id) == list(polled.poll_id[polled.symbol.isin(history)])
    assert scored.groupby(["symbol", "open"]).avg_path_length.nunique().eq(1).all()
    for symbol, rows in scored.groupby("symbol"):
        assert_path_lengths_near_expected(
            rows.avg_path_length, history[symbol], rows.open, 512
        )
    np.testing.assert_allclose(scored.raw_score, 2**-scored.avg_path_length)
    assert list(scored.anomaly_label == -1) == list(scored.raw_score >= 0.5)

    timeline = spark.read.parquet(f"{output}/timeline")
    assert timeline.where("status = 'history'").count() == all_history.num_rows
    assert timeline.where("status in ('normal', 'anomaly')").count() == len(scored)
    failed_polls_sql = "FROM poll_log WHERE error_text IS NOT NULL"
    assert_matches_sql(
        spark.read.parquet(f"{output}/failed_polls"), failed_polls_sql, odd_dir
    )


def test_scoring_continues_during_retraining_then_uses_new_model(
    spark, odd_dir, tmp_path, monkeypatch
):
    feed = deliver_in_batches(odd_dir, tmp_path / "in", "poll_bars", pieces=3)
    next(feed)
    polled = stream_table(spark, tmp_path / "in", "poll_bars")
    job = score_and_retrain(
        polled, read_clean_bars(spark, odd_dir), tmp_path, ForestParams(20, 64)
    )
    save_started, allow_save = Event(), Event()

    def blocking_save(*args, original_save=ForestStore.save):
        save_started.set()
        assert allow_save.wait(300)
        original_save(*args)

    monkeypatch.setattr(ForestStore, "save", blocking_save)
    scorer, trainer = job.start("0 seconds")
    try:
        assert save_started.wait(300)
        next(feed)
        scorer.processAllAvailable()
        scored_during_retrain = to_sorted_pandas(job.result())
        assert (
            len(scored_during_retrain)
            == run_sql(DISTINCT_POLLED_BARS, tmp_path / "in").num_rows
        )
        assert set(scored_during_retrain.model_version) == {1}
        allow_save.set()
        while not (trainer.awaitTermination(1) or trainer.lastProgress):
            pass
        trainer.stop()
        next(feed)
        scorer.processAllAvailable()
    finally:
        allow_save.set()
        scorer.stop()
        trainer.stop()

    scored = to_sorted_pandas(job.result(), "poll_id", "ts")
    polled = run_sql(f"{DISTINCT_POLLED_BARS} ORDER BY poll_id, ts", odd_dir)
    assert list(scored.poll_id) == polled["poll_id"].to_pylist()
    assert set(scored.model_version) == {1, 2}
    new_symbol_rows = scored[scored.symbol == "NEW"]
    assert list(new_symbol_rows.anomaly_label.isna()) == list(
        new_symbol_rows.model_version == 1
    )

    store = ForestStore(spark, f"{tmp_path}/forests")
    for version, batch in scored.dropna().groupby("model_version"):
        nodes = to_sorted_pandas(store.load(version).nodes())
        ranges = to_sorted_pandas(store.catalog(version)).set_index("symbol")
        for symbol, rows in batch.groupby("symbol"):
            raw_scores = 2 ** -reference_mean_path_lengths(
                trees_from_nodes(nodes[nodes.symbol == symbol]), rows.open
            )
            low = ranges.min_raw_score[symbol]
            high = ranges.max_raw_score[symbol]
            expected = (
                np.clip((raw_scores - low) / (high - low), 0, 1) if high > low else 0
            )
            np.testing.assert_allclose(rows.anomaly_score, expected, atol=1e-9)


def test_retraining_processes_new_files_after_restart(
    spark, odd_dir, tmp_path, configure
):
    configure(NO_BROADCAST_CONF)
    for _ in deliver_in_batches(odd_dir, tmp_path / "in", "poll_bars"):
        scored = stream_retrain(
            spark, tmp_path / "in", tmp_path / "out", ForestParams(5, 16)
        )
    assert_matches_sql(
        scored.select("poll_id", "ts", "symbol"), DISTINCT_POLLED_BARS, odd_dir
    )
    assert ForestStore(spark, f"{tmp_path}/out/forests").version == 3
