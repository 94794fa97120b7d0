"""Tune the main detector's hyperparameters and persist the best model."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lonepine.functions.values import percentage
from lonepine.ml import AgreementEvaluator, IsolationForest, OnePassCrossValidator
from lonepine.ml.stage import fit_and_save_if_absent
from lonepine.plans.common import (
    MAIN_PARAMS,
    read_clean_opens,
    per_symbol_training_set,
    fit_and_label_baseline,
)
from lonepine.plans.evaluation import ParamGrid
from lonepine.session import run_concurrently
from lonepine.sources.results import ResultFolder
from lonepine.sources.scratch import output_folder

PARAM_COLUMNS = ("trees", "subsample")
FOLD_METRIC_COLUMNS = ("n", "mean_path", "flagged", "baseline_flagged", "matching")


def tune_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: ParamGrid = ParamGrid(),
    seed: int = MAIN_PARAMS.seed,
    folds: int = 3,
) -> DataFrame:
    """Select the tree count and sample size by cross-validated agreement with the baseline.

    Returns one row per symbol, fold and parameter combination, omitting symbols whose bars all
    fall in one fold. The combination with the most matching labels overall is marked ``chosen``,
    with ties broken by fewer trees, then smaller sample size. The detector is refit on all bars
    with those parameters and saved as ``model`` for use by the scoring jobs. Counts and
    percentages for each combination are written to ``totals``.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    settings = {"input": str(data_dir), "seed": seed, "folds": folds, **asdict(grid)}
    results = ResultFolder(spark, output_folder(spark, output_dir, "tuning"), settings)
    bars = read_clean_opens(spark, data_dir).withColumn(
        "fold", F.pmod("bar_id", F.lit(folds))
    )

    detector = IsolationForest(groupCols=["symbol"], seed=seed, allowEmpty=True)
    params_by_column = dict(
        zip(PARAM_COLUMNS, (detector.numTrees, detector.sampleSize))
    )
    sorted_param_maps = (
        ParamGridBuilder()
        .addGrid(detector.numTrees, sorted(grid.tree_counts))
        .addGrid(detector.sampleSize, sorted(grid.sample_sizes))
        .build()
    )
    validator = OnePassCrossValidator(
        estimator=detector,
        estimatorParamMaps=sorted_param_maps,
        evaluator=AgreementEvaluator(metricName="matching"),
        numFolds=folds,
        foldCol="fold",
    )

    def cross_validate() -> DataFrame:
        report = validator.report(
            fit_and_label_baseline(per_symbol_training_set(bars), seed)
        )
        param_values = {
            name: [param_map[param] for param_map in sorted_param_maps]
            for name, param in params_by_column.items()
        }
        param_exprs = {
            name: F.get(F.lit(values), "setting")
            for name, values in param_values.items()
        }
        return report.filter("mean_path is not null").withColumns(param_exprs)

    report = results.table("folds", cross_validate)
    best_index = int(validator.metrics(report).sum(axis=0).argmax())
    report = report.withColumn("chosen", F.col("setting") == best_index)
    run_concurrently(
        spark,
        lambda: results.table("totals", lambda: _aggregate_fold_metrics(report)),
        lambda: fit_and_save_if_absent(
            results.path / "model",
            lambda: detector.fit(bars, sorted_param_maps[best_index]),
        ),
    )
    return report.select(
        "symbol", "fold", *PARAM_COLUMNS, *FOLD_METRIC_COLUMNS, "chosen"
    )


def _aggregate_fold_metrics(report: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in ("n", "matching", "differing"))
    percentages = {
        f"{name}_pct": percentage(name, "n") for name in ("matching", "differing")
    }
    return (
        report.groupBy(*PARAM_COLUMNS, "chosen").agg(*counts).withColumns(percentages)
    )
