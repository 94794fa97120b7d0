"""Jobs that compare the saved main forests with the saved baseline and rule-based detectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lonepine.functions.scores import is_flagged, label_when, threshold_label
from lonepine.operators import agreement, labels
from lonepine.operators.bars import deduplicate_trades
from lonepine.operators.boxes import mark_outliers
from lonepine.operators.forest.scoring import (
    mean_path,
    running_means,
    apply_score_specs,
)
from lonepine.operators.ordering import first_n_rows
from lonepine.operators.quantiles import quantiles
from lonepine.operators.skew import WEIGHT, tally
from lonepine.plans.common import (
    BAR_ORDER,
    MAIN_PATH_RANGE,
    read_clean_opens,
    load_main_forests,
    load_saved_forests,
)
from lonepine.session import run_concurrently
from lonepine.sources.scratch import materialize
from lonepine.sources.tables import SYMBOL, read_table

THRESHOLDS_PCT = tuple(range(5, 100, 5))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily bars with their baseline label, which is null for invalid bars."""
    return _with_baseline_labels(
        spark, data_dir, read_table(spark, data_dir, "daily_bars")
    )


def labelled_preview(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return each symbol's first ``count`` bars, with baseline labels based on its full history."""
    first_bars = first_n_rows(
        read_table(spark, data_dir, "daily_bars"), SYMBOL, BAR_ORDER, count, "seq"
    )
    labelled = _with_baseline_labels(spark, data_dir, first_bars)
    return labelled.select("symbol", "seq", "bar_id", "ts", "open", "anomaly_label")


def filter_anomalies(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the timestamp and opening price of the bars flagged by each detector."""
    bars = read_clean_opens(spark, data_dir, "ts")
    anomalies = agreement.anomalies_by_detector(
        _label_with_both_detectors(spark, data_dir, model_dir, bars)
    )
    return anomalies.select("bar_id", "detector", "symbol", "ts", "open")


def align_labels(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return both labels and an agreement flag for each bar labelled by both detectors."""
    label_pairs = agreement.mark_agreement(
        _label_with_both_detectors(spark, data_dir, model_dir)
    )
    return label_pairs.select(
        "bar_id", "symbol", "anomaly_label", "baseline_label", "agrees"
    )


def label_agreement(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute agreement with the baseline per symbol. Missing baseline labels are mismatches."""
    labelled = _label_with_both_detectors(spark, data_dir, model_dir).dropna(
        subset="avg_path_length"
    )
    counts = agreement.agreement(labelled, SYMBOL)
    return counts.select(
        "symbol", "n", "matching", "differing", "matching_pct", "differing_pct"
    )


def detector_confusion(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the confusion matrix, precision and recall against the baseline.

    Agreement alone is misleading because it stays high even when no anomalies are detected.
    """
    return agreement.confusion_matrix(
        _label_with_both_detectors(spark, data_dir, model_dir), SYMBOL
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute anomaly counts and baseline agreement for score thresholds from 5% to 95%."""
    relabelled = (
        _label_with_both_detectors(spark, data_dir, model_dir)
        .dropna(subset=["avg_path_length", "baseline_path"])
        .groupBy("symbol", "anomaly_score", "baseline_label")
        .agg(F.count("*").alias(WEIGHT))
        .withColumn("cutoff_pct", F.explode(F.lit(list(THRESHOLDS_PCT))))
        .withColumn(
            "anomaly_label", threshold_label("anomaly_score", F.col("cutoff_pct") / 100)
        )
    )
    counts = agreement.agreement(relabelled, ["symbol", "cutoff_pct"], WEIGHT)
    return counts.select(
        "symbol", "cutoff_pct", "flagged", "both_flagged", "matching_pct"
    )


def tree_count_convergence(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """For each N, count labels that differ between the first N trees and the full main forest."""
    opens = tally(read_clean_opens(spark, data_dir), ["symbol", "open"])
    running_paths = materialize(
        running_means(opens, load_main_forests(spark, data_dir, model_dir)).drop("open")
    )
    with_final_path = running_paths.withColumn(
        "final_path", F.element_at("running_means", -1)
    )
    partial_forests = (
        labels.label_path_columns(
            with_final_path, SYMBOL, {"final_label": "final_path"}
        )
        .select("symbol", WEIGHT, "final_label", F.posexplode("running_means"))
        .selectExpr(
            "symbol",
            WEIGHT,
            "final_label",
            "pos + 1 as trees",
            "col as avg_path_length",
        )
    )
    label_changed = F.col("anomaly_label") != F.col("final_label")
    group_keys = ["symbol", "trees"]
    return (
        labels.label_path_columns(
            partial_forests, group_keys, {"anomaly_label": "avg_path_length"}
        )
        .groupBy(*group_keys)
        .agg(
            agreement.count_where(is_flagged(), WEIGHT).alias("flagged"),
            agreement.count_where(label_changed, WEIGHT).alias("changed"),
            agreement.weighted_mean("avg_path_length", WEIGHT).alias("mean_path"),
        )
    )


def box_versus_forest(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare the main forest's anomalies with the outliers from the box-plot (IQR) rule."""
    opens = read_clean_opens(spark, data_dir)
    labelled, quartiles = run_concurrently(
        spark,
        lambda: labels.detect(opens, load_main_forests(spark, data_dir, model_dir)),
        lambda: quantiles(opens, SYMBOL, ["open"]),
    )
    with_outlier_flags = mark_outliers(labelled, quartiles, SYMBOL, "open")
    label_pairs = with_outlier_flags.withColumn(
        "baseline_label", label_when(F.col("side").isNotNull())
    )
    return agreement.confusion_matrix(label_pairs, SYMBOL).selectExpr(
        "symbol",
        "both_flagged",
        "main_only as forest_only",
        "baseline_only as box_only",
        "neither",
    )


def detection_quality(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute both detectors' precision and recall against reported bar and trade faults.

    Two detectors can agree and both be wrong, so fault reports serve as independent ground truth.
    """

    def join_faults(
        rows: DataFrame, faults_table: str, join_key: str, source: str
    ) -> DataFrame:
        faults = read_table(spark, data_dir, faults_table).select(
            join_key, F.lit(True).alias("faulty")
        )
        joined = rows.join(faults.distinct(), join_key, "left")
        return joined.select(F.lit(source).alias("source"), "symbol", "open", "faulty")

    trades = deduplicate_trades(read_table(spark, data_dir, "trade_ticks"))
    rows = join_faults(
        read_clean_opens(spark, data_dir), "bar_faults", "bar_id", "bars"
    ).union(
        join_faults(
            trades.withColumnRenamed("price", "open"), "tick_faults", "tick_id", "ticks"
        )
    )
    faulty = F.col("faulty")
    flagged = is_flagged("label")
    conditions = {
        "n": F.lit(True),
        "faults": faulty,
        "flagged": flagged,
        "caught": faulty & flagged,
    }
    return (
        _label_with_both_detectors(
            spark, data_dir, model_dir, tally(rows, rows.columns), WEIGHT, ["source"]
        )
        .withColumnsRenamed({"anomaly_label": "main", "baseline_label": "baseline"})
        .unpivot(
            ["source", "symbol", "faulty", WEIGHT],
            ["main", "baseline"],
            "detector",
            "label",
        )
        .dropna(subset="label")
        .groupBy("source", "symbol", "detector")
        .agg(
            *(
                agreement.count_where(condition, WEIGHT).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn("flag_precision", F.try_divide("caught", "flagged"))
        .withColumn("flag_recall", F.try_divide("caught", "faults"))
    )


def _label_with_both_detectors(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    rows: DataFrame | None = None,
    weight: str | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Label ``rows`` (default: the clean opening prices) with both detectors in one pass."""
    main = load_main_forests(spark, data_dir, model_dir)
    baseline = load_saved_forests(spark, data_dir, "baseline")
    run_concurrently(spark, lambda: main.broadcast, lambda: baseline.broadcast)
    rows = read_clean_opens(spark, data_dir) if rows is None else rows
    scored = materialize(
        apply_score_specs(rows, mean_path(baseline, "baseline_path"), mean_path(main))
    )
    scored = labels.flag_shortest_paths(
        scored, baseline, weight=weight, spans=MAIN_PATH_RANGE, within=within
    )
    return labels.label_by_path_range(scored, F.col("main_span"))


def _with_baseline_labels(
    spark: SparkSession, data_dir: str, bars: DataFrame
) -> DataFrame:
    baseline = load_saved_forests(spark, data_dir, "baseline")
    scored = apply_score_specs(
        read_clean_opens(spark, data_dir), mean_path(baseline, "baseline_path")
    )
    labelled = labels.flag_shortest_paths(materialize(scored), baseline)
    bar_labels = labelled.selectExpr("bar_id", "baseline_label as anomaly_label")
    return agreement.attach_labels(bars, bar_labels, ["bar_id"])
