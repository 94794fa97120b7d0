"""Symbol and date filters are pushed down to scans; long key lists fall back to an equivalent join."""

import re
import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lonepine.functions.times import utc_date
from lonepine.operators import pruning
from lonepine.operators.bars import get_last_trading_days
from lonepine.operators.pruning import filter_date_range, filter_by_keys, filter_since
from lonepine.plans import history, history_sql, intraday, intraday_sql
from lonepine.session import PREDICATE_KEYS
from lonepine.sources.tables import (
    DATE_PARTITION_COLUMN,
    latest_partition_date,
    read_table,
)
from lonepine.streaming.requests import stream_watchlist
from tests.odd_tables import SESSION_START, write_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    run_sql,
    collect_scan_metrics,
)


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})


def test_prunes_partitions_to_requested_symbols(spark, odd_dir, tmp_path):
    bars = spark.read.parquet(f"{odd_dir}/daily_bars.parquet")
    bars.write.partitionBy("symbol").parquet(f"{tmp_path}/daily_bars.parquet")
    requests = [
        (1, " calm", None, None),
        (2, "a/b é", None, None),
        (3, "unknown", None, None),
    ]
    write_table(tmp_path / "watchlist.parquet", "watchlist", requests)
    result = history.bars_history(spark, tmp_path)
    assert re.search(
        r"PartitionFilters: \[symbol#\d+ IN \(A/B é,CALM", physical_plan(result)
    )
    assert collect_scan_metrics(result) == {"files": 2, "rows": 140 + 25}
    assert_same_rows(result, bars.filter("symbol in ('CALM', 'A/B é')"))


def test_pushes_down_earliest_requested_date_per_symbol(spark, tmp_path):
    ticks = [
        (
            n,
            symbol,
            SESSION_START + timedelta(n % 200 // 5, n % 5),
            SESSION_START,
            1.0 + n,
            1,
        )
        for n, symbol in enumerate(sorted("ABCD" * 200))
    ]
    path = tmp_path / "trade_ticks.parquet"
    write_table(path, "trade_ticks", ticks)
    pq.write_table(pq.read_table(path), path, row_group_size=5)
    requests = [(1, "A", "2d", "5m"), (2, "A", None, "1d"), (3, "B", "max", None)]
    write_table(
        tmp_path / "watchlist.parquet", "watchlist", [*requests, (4, "C", "5d", None)]
    )
    bars = intraday.bars_period_interval(spark, tmp_path)
    pushed_filters = re.search(
        r"trade_ticks.*PushedFilters: (.*)", physical_plan(bars)
    )[1]
    assert "And(EqualTo(symbol,A),GreaterThanOrEqual(ts," in pushed_filters
    assert collect_scan_metrics(bars, "tick_id")["rows"] == 5 * (2 + 40 + 5)
    assert_matches_sql(bars, intraday_sql.REQUESTED_BARS_SQL, tmp_path)


def corrupt_files(files):
    """Overwrite the files with invalid data so that reading any of them fails."""
    assert files
    for file in files:
        file.write_bytes(b"made-up damage")


def write_partitioned_by_date(df, path):
    df.withColumn(DATE_PARTITION_COLUMN, utc_date("ts")).write.partitionBy(
        DATE_PARTITION_COLUMN
    ).parquet(str(path))


@pytest.mark.parametrize("most_keys", ["10", "1"], ids=["short list", "long list"])
def test_prunes_old_date_partitions(spark, tmp_path, configure, most_keys):
    configure(
        {PREDICATE_KEYS: most_keys, "spark.sql.session.timeZone": "Pacific/Auckland"}
    )
    days = [(symbol, day) for symbol in "AB" for day in range(30)] + [("C", 90_000)]
    ticks = [
        (n, s, SESSION_START + timedelta(day), SESSION_START, 1.0, 1)
        for n, (s, day) in enumerate(days)
    ]
    write_table(tmp_path / "trade_ticks.parquet", "trade_ticks", ticks)
    requests = [(1, "A", "5d", "5m"), (2, "B", "2d", None)]
    write_table(tmp_path / "watchlist.parquet", "watchlist", requests)
    partitioned_dir = tmp_path / "by-day"
    write_partitioned_by_date(
        read_table(spark, tmp_path, "trade_ticks"),
        partitioned_dir / "trade_ticks.parquet",
    )
    shutil.copy(tmp_path / "watchlist.parquet", partitioned_dir)
    corrupt_files(sorted(partitioned_dir.glob("trade_ticks.parquet/*/*.parquet"))[:15])

    assert (
        latest_partition_date(spark, partitioned_dir, "trade_ticks")
        == (SESSION_START + timedelta(29)).date()
    )
    assert latest_partition_date(spark, tmp_path, "trade_ticks") is None
    bars = intraday.bars_period_interval(spark, partitioned_dir)
    assert collect_scan_metrics(bars, "tick_id")["files"] == 5 + 1
    assert_matches_sql(bars, intraday_sql.REQUESTED_BARS_SQL, tmp_path)


def test_history_date_range_prunes_partitions(spark, tmp_path):
    midnight = SESSION_START.replace(hour=0, minute=0)
    bars = [
        (n, "A", midnight + timedelta(n / 2), *[1.0] * 4, 1, 0.0, 0.0)
        for n in range(20)
    ]
    write_table(tmp_path / "daily_bars.parquet", "daily_bars", bars)
    write_partitioned_by_date(
        read_table(spark, tmp_path, "daily_bars"),
        tmp_path / "by-day/daily_bars.parquet",
    )
    start_date, end_date = ((midnight + timedelta(days)).date() for days in (2, 4))
    for data_dir, expected_files in (tmp_path, 1), (tmp_path / "by-day", 3):
        result = history.bars_history(spark, data_dir, ["a"], start_date, end_date)
        assert collect_scan_metrics(result)["files"] == expected_files
        assert_matches_sql(
            result, "FROM daily_bars WHERE bar_id BETWEEN 4 AND 9", tmp_path
        )
    with pytest.raises(ValueError, match="ends before it begins"):
        filter_date_range(result, "ts", end_date, start_date)


def test_watchlist_reads_only_requested_forests(spark, tmp_path):
    write_table(
        tmp_path / "trade_ticks.parquet",
        "trade_ticks",
        [(1, "A", *[SESSION_START] * 2, 1.0, 1)],
    )
    leaves = [(symbol, "main", 0, 1, -1, None, 1) for symbol in "ABC"]
    write_table(tmp_path / "leaves", "saved_trees", leaves)
    trees_path = tmp_path / "saved_trees.parquet"
    spark.read.parquet(f"{tmp_path}/leaves").write.partitionBy("symbol").parquet(
        str(trees_path)
    )
    corrupt_files([*trees_path.glob("symbol=[BC]/*.parquet")])
    scored = stream_watchlist(spark, tmp_path, symbols=["a"])
    assert scored.select("symbol", "raw_score").collect() == [("A", 1.0)]


@pytest.mark.parametrize("days_off", [-100, 0, 12, 100])
def test_scans_old_trades_only_for_symbols_with_too_few_recent_days(
    spark, tmp_path, days_off
):
    day_counts = {"BUSY": 60, "GONE": 20, "LATE": 48}
    days = [
        (symbol, day)
        for symbol, num_days in day_counts.items()
        for day in range(num_days)
    ]
    ticks = [
        (n, s, SESSION_START + timedelta(day), SESSION_START, 1.0, 1)
        for n, (s, day) in enumerate(days)
    ]
    path = tmp_path / "trade_ticks.parquet"
    write_table(path, "trade_ticks", ticks)
    pq.write_table(pq.read_table(path), path, row_group_size=1)
    write_table(
        tmp_path / "watchlist.parquet",
        "watchlist",
        [(0, s, "5d", None) for s in day_counts],
    )
    as_of = (SESSION_START + timedelta(60 + days_off)).date()
    bars = intraday.bars_period_interval(
        spark, tmp_path, [*day_counts], "5d", as_of=as_of
    )
    assert_matches_sql(bars, intraday_sql.REQUESTED_BARS_SQL, tmp_path)
    if days_off == 0:
        lookbacks = spark.createDataFrame(
            [(symbol, 5) for symbol in day_counts], ["symbol", "days"]
        )
        result = get_last_trading_days(
            read_table(spark, tmp_path, "trade_ticks"), lookbacks, as_of
        )
        assert collect_scan_metrics(result, "price")["rows"] == 20 + 46


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (history.bars_history, history_sql.REQUESTED_HISTORY_SQL),
        (intraday.bars_period_interval, intraday_sql.REQUESTED_BARS_SQL),
    ],
    ids=["history", "intraday bars"],
)
def test_long_key_list_falls_back_to_join(spark, odd_dir, configure, job, sql):
    configure({PREDICATE_KEYS: "2"})
    result = job(spark, odd_dir)
    assert "In(symbol" not in physical_plan(result)
    assert_matches_sql(result, sql, odd_dir)


def test_empty_watchlist_skips_scan(spark, odd_dir, tmp_path):
    shutil.copy(f"{odd_dir}/daily_bars.parquet", tmp_path)
    write_table(tmp_path / "watchlist.parquet", "watchlist", [(1, " ", None, None)])
    result = history.bars_history(spark, tmp_path)
    assert "FileScan" not in physical_plan(result)
    assert_same_rows(result, run_sql("FROM daily_bars LIMIT 0", tmp_path))


@pytest.mark.parametrize(
    "extra", ["", "x" * 300], ids=["as a predicate", "too long for one"]
)
def test_filter_by_keys_handles_arbitrary_strings(spark, extra):
    # Synthetic keys that would break an IN list if not escaped correctly.
    keys = ["it's", "\\", "') OR true --", "${env:HOME}", "é\n", None, extra]
    df = spark.createDataFrame(
        [(key,) for key in [*keys, "other", "IT'S"]], "`a key` string"
    )
    result = filter_by_keys(df, df.limit(len(keys)), "a key")
    assert {row[0] for row in result.collect()} == set(keys)
    assert ("Join" in physical_plan(result)) == bool(extra)


def test_filter_since_is_exact_when_start_times_exceed_predicate_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(pruning, "MOST_START_TIMES", 3)
    df = spark.range(100).selectExpr(
        "id % 10 as key", "timestamp_seconds(id - 50) as at"
    )
    start_times = spark.range(8).selectExpr(
        "id as key", "timestamp_seconds(id * 11 - 50) as since"
    )
    expected = df.filter(
        (F.col("key") < 8) & (F.unix_seconds("at") >= F.col("key") * 11 - 50)
    )
    assert_same_rows(filter_since(df, start_times, "key", "at"), expected)
