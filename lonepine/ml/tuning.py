"""Single-pass cross-validation of the main detector's tree count and sample size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lonepine.operators.agreement import weighted_mean
from lonepine.operators.forest.params import ForestParams
from lonepine.operators.forest.scoring import (
    ScoreSpec,
    mean_paths_by_tree_count,
    apply_score_specs,
)
from lonepine.operators.forest.training import TrainingSet
from lonepine.operators.labels import label_path_columns
from lonepine.operators.skew import WEIGHT, tally
from lonepine.sources.scratch import materialize, scratch_scope

TUNABLE_PARAMS = ("numTrees", "sampleSize", "seed")
LABELLING_PARAMS = ("scaling", "scaleWithinCols", "threshold")


class OnePassCrossValidator(CrossValidator):
    """A ``CrossValidator`` for an ``IsolationForest`` and an ``AgreementEvaluator``.

    Produces the same metrics and best model as Spark's implementation. Instead of scoring the
    dataset once per fold and param map, it shuffles each group's distinct rows once, then trains
    and applies all of the group's forests in the same task. Requires ``foldCol``, default labelling
    params, and param maps that vary only ``numTrees``, ``sampleSize`` and ``seed``.
    """

    def report(self, dataset: DataFrame) -> DataFrame:
        """Return the evaluator's counts and ``mean_path`` for the held-out rows.

        The result has one row per group, fold and ``setting`` (the param map index).
        """
        param_grid = self._settings()
        evaluator = self.getEvaluator()
        fold_col = self.getFoldCol()
        keys = [*self.getEstimator().getOrDefault("groupCols"), fold_col]
        path_cols = {f"_label_{n}": f"_path_{n}" for n in range(len(param_grid))}
        labelled_df = label_path_columns(
            self._held_out_paths(dataset, param_grid), keys, path_cols
        )

        # Pre-aggregate rows with identical labels before exploding to one row per param map.
        agg_df = labelled_df.groupBy(*keys, evaluator.getLabelCol(), *path_cols).agg(
            F.sum(WEIGHT).alias(WEIGHT),
            *(
                weighted_mean(path_col, WEIGHT).alias(path_col)
                for path_col in path_cols.values()
            ),
        )
        results = (
            F.struct(
                F.lit(index).alias("setting"),
                F.col(label_col).alias(evaluator.getPredictionCol()),
                F.col(path_col).alias("_path"),
            )
            for index, (label_col, path_col) in enumerate(path_cols.items())
        )
        scored_weight = F.when(F.col("_path").isNotNull(), F.col(WEIGHT))
        df = agg_df.select("*", F.inline(F.array(*results))).withColumn(
            "_scored", scored_weight
        )
        mean_path = weighted_mean("_path", "_scored").alias("mean_path")
        return evaluator.counts(df, [*keys, "setting"], WEIGHT, mean_path)

    def metrics(self, report_df: DataFrame) -> np.ndarray:
        """Compute a metric matrix of shape (folds, param maps) from the output of :meth:`report`."""
        metrics = np.zeros((self.getNumFolds(), len(self.getEstimatorParamMaps())))
        agg_df = report_df.groupBy(self.getFoldCol(), "setting").agg(
            self.getEvaluator().metric()
        )
        for fold, param_index, metric in agg_df.collect():
            metrics[fold, param_index] = metric
        return metrics

    def _fit(self, dataset: DataFrame) -> CrossValidatorModel:
        with scratch_scope():
            metrics = self.metrics(self.report(dataset))
        means = metrics.mean(axis=0)
        stddevs = metrics.std(axis=0)
        best_model = self.getEstimator().fit(
            dataset, self.getEstimatorParamMaps()[means.argmax()]
        )
        cv_model = CrossValidatorModel(
            best_model, means.tolist(), stdMetrics=stddevs.tolist()
        )
        return self._copyValues(cv_model)

    def _settings(self) -> list[ForestParams]:
        detector = self.getEstimator()
        param_maps = self.getEstimatorParamMaps()
        defaults = type(detector)()
        overrides = {param.name for param_map in param_maps for param in param_map}
        overrides |= {
            n
            for n in LABELLING_PARAMS
            if detector.getOrDefault(n) != defaults.getOrDefault(n)
        }
        if not self.getFoldCol() or not overrides <= set(TUNABLE_PARAMS):
            raise ValueError(
                f"set foldCol and change only {TUNABLE_PARAMS}, or use a CrossValidator"
            )
        return [detector.copy(param_map).forest_params() for param_map in param_maps]

    def _held_out_paths(
        self, dataset: DataFrame, param_grid: Sequence[ForestParams]
    ) -> DataFrame:
        """The weighted distinct rows, with a path per setting from forests of the other folds."""
        detector = self.getEstimator()
        folds = range(self.getNumFolds())
        keys = detector.getOrDefault("groupCols")
        df = detector.with_feature_array(dataset)
        features = detector.features_of(df)
        fold_col = self.getFoldCol()
        base_cols = [*keys, fold_col, self.getEvaluator().getLabelCol()]
        weighted_df = tally(
            df.withColumn(fold_col, self._checked_fold()),
            [*base_cols, *features.columns],
        )
        weights = {
            f"_trains_{n}": (F.col(fold_col) != n).cast("long") * F.col(WEIGHT)
            for n in folds
        }
        first_weight, *other_weights = weights
        training = TrainingSet(
            weighted_df.withColumns(weights), keys, features, first_weight
        )
        specs = (
            spec
            for n, fold_training in enumerate(
                [training, *map(training.reweighted, other_weights)]
            )
            for spec in _score_with_shared_forests(
                fold_training, param_grid, f"_fold_{n}"
            )
        )
        out_of_fold_paths = (
            F.array(*(f"_fold_{n}_{param_grid.index(params)}" for n in folds))[
                F.col(fold_col)
            ]
            for params in param_grid
        )
        path_cols = (
            path.alias(f"_path_{index}") for index, path in enumerate(out_of_fold_paths)
        )
        return materialize(
            apply_score_specs(training.rows, *specs).select(
                *base_cols, WEIGHT, *path_cols
            )
        )

    def _checked_fold(self) -> Column:
        fold = F.col(self.getFoldCol()).cast("int")
        max_fold = self.getNumFolds() - 1
        range_error = F.raise_error(f"fold numbers must lie from 0 to {max_fold}")
        return F.when(fold.between(0, max_fold), fold).otherwise(range_error)


def _score_with_shared_forests(
    training: TrainingSet, param_grid: Sequence[ForestParams], prefix: str
) -> Iterator[ScoreSpec]:
    """Yield one score spec per sample size and seed, reusing forest prefixes across tree counts."""
    tree_counts_by_params: dict[ForestParams, dict[str, int]] = {}
    for params in param_grid:
        output_col = f"{prefix}_{param_grid.index(params)}"
        tree_counts_by_params.setdefault(replace(params, trees=1), {})[output_col] = (
            params.trees
        )
    for params, tree_counts in tree_counts_by_params.items():
        largest_params = replace(params, trees=max(tree_counts.values()))
        yield mean_paths_by_tree_count(training.fit(largest_params), tree_counts)
