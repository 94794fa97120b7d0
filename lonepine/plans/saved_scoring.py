"""Scoring jobs that use the saved forests, or those a training job wrote to ``model_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lonepine.functions.scores import is_flagged, raw_score
from lonepine.ml import IsolationForestModel
from lonepine.operators import alerts
from lonepine.operators.agreement import count_where
from lonepine.operators.cleaning import drop_invalid_rows, is_clean, filter_finite
from lonepine.operators.forest.audit import audit_forests
from lonepine.operators.forest.params import Features
from lonepine.operators.forest.scoring import (
    feature_contributions,
    materialize_for_scoring,
    score,
    score_repeated_values,
    apply_score_specs,
    tree_paths,
)
from lonepine.operators.labels import detect, flag_shortest_paths, label_unscaled
from lonepine.operators.ordering import first_n_rows
from lonepine.operators.polls import build_combined_timeline, polled_opens
from lonepine.operators.skew import WEIGHT, tally
from lonepine.plans.common import (
    BAR_ID_COLUMNS,
    BAR_ORDER,
    MAIN_RESULT_COLUMNS,
    read_clean_bars,
    read_clean_opens,
    history_score_ranges,
    load_main_forests,
    load_saved_forests,
)
from lonepine.sources.tables import SYMBOL, read_table

TRADE_PRICE = Features(("price",))


def forest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and depth of each saved forest and validate the structure of its trees."""
    return audit_forests(
        read_table(spark, data_dir, "saved_trees"), ["symbol", "forest"]
    )


def path_lengths(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each clean bar's terminal node and path length in each tree of the main forest."""
    bars = read_clean_opens(spark, data_dir)
    paths = tree_paths(bars, load_main_forests(spark, data_dir, model_dir))
    return paths.select(
        "bar_id", "tree_no", "symbol", "end_node", "depth", "path_length"
    )


def tick_anomaly_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each trade's raw score with its symbol's main forest, or null if unscorable."""
    ticks = read_table(spark, data_dir, "trade_ticks")
    trades = ticks.select("tick_id", "symbol", "price").distinct()
    forests = load_main_forests(spark, data_dir, model_dir, TRADE_PRICE)
    scored = score_repeated_values(materialize_for_scoring(trades, forests), forests)
    return scored.select(
        *trades.columns, "avg_path_length", raw_score().alias("raw_score")
    )


def model_transform(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score and label all daily bars. Invalid bars are retained with null scores."""
    bars = read_table(spark, data_dir, "daily_bars")
    clean_open = F.when(is_clean(bars), F.col("open")).alias("clean_open")
    forests = load_main_forests(spark, data_dir, model_dir, Features(("clean_open",)))
    model = IsolationForestModel(forests)
    return model.transform(bars.select(*BAR_ID_COLUMNS, "open", clean_open)).drop(
        "clean_open"
    )


def wide_model_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label bar updates using the forests trained on all four price columns."""
    forests = load_saved_forests(spark, data_dir, "wide")
    id_columns = ["update_id", "symbol", "ts"]
    updates = drop_invalid_rows(read_table(spark, data_dir, "bar_updates"))
    updates = updates.select(*id_columns, *forests.features.columns).distinct()
    labelled = detect(materialize_for_scoring(updates, forests), forests)
    return labelled.select(*id_columns, *MAIN_RESULT_COLUMNS).filter(
        "avg_path_length is not null"
    )


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions for each bar flagged by a four-price forest.

    Contributions are reductions in path length and sum to the expected path length minus the
    bar's actual path length. They require a second tree traversal, run only for flagged bars.
    """
    forests = load_saved_forests(spark, data_dir, "wide")
    price_columns = forests.features.columns
    labelled = detect(
        read_clean_bars(spark, data_dir).select(*BAR_ID_COLUMNS, *price_columns),
        forests,
    )
    flagged = labelled.filter(is_flagged()).select(
        *BAR_ID_COLUMNS, "avg_path_length", *price_columns
    )
    return apply_score_specs(
        materialize_for_scoring(flagged, forests), feature_contributions(forests)
    ).drop(*price_columns)


def top_anomalies(
    spark: SparkSession, data_dir: str, count: int = 10, model_dir: str | None = None
) -> DataFrame:
    """Return the ``count`` most anomalous bars per symbol, ranking near-ties oldest first."""
    bars = read_clean_opens(spark, data_dir, "ts")
    scored = score(bars, load_main_forests(spark, data_dir, model_dir)).dropna(
        subset="avg_path_length"
    )
    with_sort_key = scored.withColumn("rough_path", F.round("avg_path_length", 6))
    top_bars = first_n_rows(
        with_sort_key, SYMBOL, ["rough_path", *BAR_ORDER], count, "place"
    )
    return top_bars.select("symbol", "place", "bar_id", "ts", "open", "avg_path_length")


def anomaly_episodes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Merge consecutive flagged bars into episodes so a sustained anomaly is reviewed once."""
    return alerts.find_alert_episodes(
        _labelled_bars(spark, data_dir, model_dir), SYMBOL, BAR_ORDER, "open"
    )


def anomaly_share_by_day(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the daily share of flagged symbols to separate market moves from isolated errors."""
    return alerts.flagged_share_by_day(_labelled_bars(spark, data_dir, model_dir))


def alert_price_bands(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the per-symbol price ranges in which a new bar would trigger an alert."""
    forests = load_main_forests(spark, data_dir, model_dir)
    score_ranges = history_score_ranges(read_clean_opens(spark, data_dir), forests)
    return alerts.compute_alert_bands(forests, score_ranges)


def train_test_overlay(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Combine historical bars and scored polled bars into a single timeline."""
    polled = polled_opens(read_table(spark, data_dir, "poll_bars"))
    scored = label_unscaled(
        score_repeated_values(polled, load_main_forests(spark, data_dir, model_dir))
    )
    return build_combined_timeline(read_table(spark, data_dir, "daily_bars"), scored)


def contamination_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the path length cutoff that flags about 1% of each symbol's trades, and count them.

    To avoid ranking trades, each distinct price is scored once and the cutoff is taken from a
    histogram of path lengths. The histogram's size is bounded by the forest's threshold count.
    """
    ticks = filter_finite(read_table(spark, data_dir, "trade_ticks"), ["price"])
    forests = load_saved_forests(spark, data_dir, "baseline", TRADE_PRICE)
    scored_prices = score(tally(ticks, ["symbol", "price"]), forests).dropna(
        subset="avg_path_length"
    )
    histogram = tally(
        scored_prices,
        ["symbol", F.col("avg_path_length").alias("baseline_path")],
        WEIGHT,
    )
    return (
        flag_shortest_paths(histogram, forests, weight=WEIGHT)
        .groupBy("symbol")
        .agg(
            F.sum(WEIGHT).alias("n"),
            F.min("cutoff").alias("path_cutoff"),
            count_where(is_flagged("baseline_label"), WEIGHT).alias("flagged"),
        )
    )


def _labelled_bars(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    bars = read_clean_opens(spark, data_dir, "ts")
    labelled = detect(bars, load_main_forests(spark, data_dir, model_dir))
    return labelled.select(*bars.columns, "anomaly_label").dropna(
        subset="anomaly_label"
    )
