"""Nightly job that incrementally updates the scored history and its alerts from new downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lonepine.functions.scores import is_flagged
from lonepine.functions.values import all_of, is_finite
from lonepine.operators.bars import (
    BAR_KEY,
    normalize_bar_versions,
    current_versions,
    filter_by_symbols,
)
from lonepine.operators.forest.model import Forests
from lonepine.operators.forest.params import Features
from lonepine.operators.forest.scoring import group_sizes, materialize_for_scoring
from lonepine.operators.labels import detect
from lonepine.operators.skew import WEIGHT, union_all
from lonepine.plans.common import load_main_forests
from lonepine.sources.scratch import (
    materialize,
    materialize_in_parent_scope,
    output_folder,
    scratch_scope,
)
from lonepine.sources.tables import BAR_VALUES, read_table
from lonepine.sources.versioned import PartitionSpec, VersionedTable

SYMBOL_LAYOUT = PartitionSpec("hash", "symbol")
OLD_VALUE_COLUMNS = ("old_open", "old_label")


def alerts_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Upsert downloads into ``scored_history`` and return bars flagged before or after the update.

    A new extreme value shifts its symbol's score range, so all bars of updated symbols are
    rescored; other symbols are skipped. The table is initialized from the daily bars, whose opens
    and labels are preserved as ``old_open`` and ``old_label``. Raised and withdrawn alerts are
    stored in ``alert_changes``.
    """
    output_path = output_folder(spark, output_dir, "alerts-refresh")
    forests = load_main_forests(spark, data_dir, model_dir, Features(("clean_open",)))
    daily_bars = normalize_bar_versions(read_table(spark, data_dir, "daily_bars"))
    initial_bars = current_versions(daily_bars)
    schema = f"{initial_bars.schema.toDDL()}, label int, old_open double, old_label int"
    history = VersionedTable.create(
        spark, f"{output_path}/scored_history", schema, SYMBOL_LAYOUT, BAR_KEY
    )
    with scratch_scope():
        bar_counts = None
        if history.version == 0:
            # The first run scores twice, so pack the forests and count the bars once for reuse.
            forests = forests.stored()
            bar_counts = group_sizes(daily_bars, forests)
            old_values = {"old_open": F.col("open"), "old_label": F.col("label")}
            history.put(
                _label_bars(initial_bars, forests, bar_counts).withColumns(old_values)
            )
        _rescore_updated_symbols(
            history, read_table(spark, data_dir, "bar_updates"), forests, bar_counts
        )

        alerts = materialize_in_parent_scope(_build_alerts(history.read()))
        changes = materialize(alerts.filter("outcome <> 'standing'"))
        changes_table = VersionedTable.create(
            spark, f"{output_path}/alert_changes", alerts.schema, SYMBOL_LAYOUT, BAR_KEY
        )
        existing = changes_table.read()
        changes_table.put(
            changes.subtract(existing),
            removed=existing.join(changes, list(BAR_KEY), "left_anti"),
        )
    return alerts


def _rescore_updated_symbols(
    history: VersionedTable,
    updates: DataFrame,
    forests: Forests,
    bar_counts: DataFrame | None,
) -> None:
    """Rescore the updated symbols and upsert the bars that were revised or relabelled.

    ``bar_counts``, if given, is an upper bound on the number of stored bars per symbol.
    """
    if bar_counts is None:
        symbols = materialize(updates.select("symbol").distinct())
    else:
        symbols = bar_counts = materialize(_estimate_updated_sizes(updates, bar_counts))
    stored_bars = filter_by_symbols(history.read_near(symbols), symbols)
    rescored = _label_bars(_merge_updates(stored_bars, updates), forests, bar_counts)
    history.put(rescored.filter("is_revised or label is distinct from stored_label"))


def _estimate_updated_sizes(updates: DataFrame, bar_counts: DataFrame) -> DataFrame:
    """Estimate the bar count of each updated symbol, assuming every update is an insert."""
    increments = updates.select(
        "symbol", F.lit(1).alias(WEIGHT), F.lit(True).alias("is_updated")
    )
    return (
        union_all([bar_counts, increments])
        .groupBy("symbol")
        .agg(F.sum(WEIGHT).alias(WEIGHT), F.bool_or("is_updated").alias("is_updated"))
        .filter("is_updated")
        .drop("is_updated")
    )


def _merge_updates(stored_bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the current version of each bar, with ``stored_label`` and ``is_revised`` columns.

    Stored values are carried through the merge to detect changes without rereading the table.
    """
    version = F.struct("fetched_at", "update_id")
    existing = stored_bars.withColumns(
        {"stored_download": version, "stored_label": F.col("label")}
    )
    merged = current_versions(
        existing.unionByName(normalize_bar_versions(updates), allowMissingColumns=True),
        carried=["stored_download", "stored_label", *OLD_VALUE_COLUMNS],
    )
    # A bar with a null timestamp never matches the old history, so clear its old values.
    old_values = {
        name: F.when(F.col("ts").isNotNull(), F.col(name)) for name in OLD_VALUE_COLUMNS
    }
    old_values_cleared = (
        F.col("ts").isNull() & F.coalesce(*OLD_VALUE_COLUMNS).isNotNull()
    )
    is_revised = ~version.eqNullSafe(F.col("stored_download")) | old_values_cleared
    return merged.withColumns({"is_revised": is_revised, **old_values}).drop(
        "stored_download"
    )


def _label_bars(
    bars: DataFrame, forests: Forests, bar_counts: DataFrame | None
) -> DataFrame:
    clean_open = F.when(all_of(map(is_finite, BAR_VALUES)), F.col("open"))
    rows = materialize_for_scoring(
        bars.withColumn("clean_open", clean_open), forests, bar_counts
    )
    labelled = detect(
        rows,
        forests,
        sizes=group_sizes(rows, forests) if bar_counts is None else bar_counts,
    )
    return labelled.select(*bars.columns, F.col("anomaly_label").alias("label"))


def _build_alerts(history: DataFrame) -> DataFrame:
    was_flagged = is_flagged("old_label")
    now_flagged = is_flagged("label")
    outcome = (
        F.when(was_flagged & now_flagged, "standing")
        .when(now_flagged, "raised")
        .otherwise("withdrawn")
    )
    return history.filter(was_flagged | now_flagged).select(
        *BAR_KEY,
        "old_open",
        F.col("open").alias("new_open"),
        "old_label",
        F.col("label").alias("new_label"),
        outcome.alias("outcome"),
    )
