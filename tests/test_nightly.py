"""The nightly job labels bars without unnecessary intermediate materialization."""

import pytest
from pyspark.sql import functions as F

from lonepine.operators.labels import detect
from lonepine.operators.skew import tally
from lonepine.plans import nightly, nightly_sql
from lonepine.plans.common import load_saved_forests
from lonepine.session import ROWS_PER_TASK
from lonepine.sources import scratch
from lonepine.sources.tables import SYMBOL, read_table
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_same_rows,
    count_rows_on_disk,
)


@pytest.fixture
def stored_bars(monkeypatch):
    """Record each table of bars materialized to scratch storage."""
    tables = []
    original_register = scratch._registered

    def register_spy(df, folder):
        if "ts" in df.columns and "open" in df.columns:
            tables.append(df)
        return original_register(df, folder)

    monkeypatch.setattr(scratch, "_registered", register_spy)
    return tables


@pytest.mark.parametrize(("task_rows", "expected"), [("5000", 0), ("500", 2)])
def test_initial_run_materializes_bars_only_if_a_symbol_is_skewed(
    spark, odd_dir, configure, stored_bars, write_plans, task_rows, expected
):
    configure(NO_BROADCAST_CONF | {ROWS_PER_TASK: task_rows})
    alerts = nightly.alerts_refresh(spark, odd_dir)
    assert len(stored_bars) == expected
    assert "".join(write_plans).count("ReadSchema: struct<bar_id:bigint") == 1
    assert_matches_sql(alerts, nightly_sql.ALERT_OUTCOMES_SQL, odd_dir)


def test_subsequent_run_materializes_bars_once(
    spark, odd_dir, tmp_path, configure, stored_bars
):
    configure(NO_BROADCAST_CONF)
    nightly.alerts_refresh(spark, odd_dir, tmp_path)
    initial_row_count = count_rows_on_disk(tmp_path)
    stored_bars.clear()
    alerts = nightly.alerts_refresh(spark, odd_dir, tmp_path)
    assert (len(stored_bars), count_rows_on_disk(tmp_path)) == (1, initial_row_count)
    assert_matches_sql(alerts, nightly_sql.ALERT_OUTCOMES_SQL, odd_dir)


@pytest.mark.parametrize("kept", ["true", "open is null", "false"])
def test_precomputed_group_sizes_do_not_change_labels(
    spark, odd_dir, as_on_a_cluster, kept
):
    def nullify_calm_symbol(df):
        return df.withColumn("symbol", F.nullif("symbol", F.lit("CALM")))

    forests = load_saved_forests(spark, odd_dir, "main")
    forests.source = nullify_calm_symbol(forests.source)
    bars = nullify_calm_symbol(read_table(spark, odd_dir, "daily_bars")).filter(
        "bar_id % 2 = 0"
    )
    duplicated_df = bars.union(bars)
    filtered_df = duplicated_df.filter(kept)
    sizes = tally(duplicated_df, SYMBOL)
    assert_same_rows(
        detect(filtered_df, forests, sizes=sizes),
        detect(filtered_df, forests),
        tolerance=0,
    )
