"""The standard isolation forest as an Estimator and a Model that stores per-group score cutoffs."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lonepine.functions.scores import label_when, raw_score
from lonepine.ml.stage import ForestModel, ForestStage, param
from lonepine.operators.forest.scoring import baseline_paths, apply_score_specs
from lonepine.operators.labels import DEFAULT_CONTAMINATION, cutoffs
from lonepine.operators.skew import skew_aware_join
from lonepine.sources.scratch import (
    materialize,
    materialize_in_parent_scope,
    scratch_scope,
)

BASELINE_COLUMNS = ("avg_path_length", "anomaly_score", "cutoff", "anomaly_label")


class _BaselineStage(ForestStage):
    variant = "standard"

    contamination = param(
        "contamination",
        "the share of each group's training rows to flag",
        TypeConverters.toFloat,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            numTrees=100, sampleSize=256, contamination=DEFAULT_CONTAMINATION
        )


class BaselineForest(Estimator, _BaselineStage):
    """Fits a standard isolation forest and an anomaly score cutoff for each group.

    The cutoff is the exact, linearly interpolated ``1 - contamination`` quantile of the training
    scores.

    >>> baseline = BaselineForest(groupCols=["symbol"], contamination=0.01)
    """

    def __init__(self, **params: Any):
        super().__init__()
        self.setParams(**params)

    def _fit(self, dataset: DataFrame) -> BaselineForestModel:
        params = self.forest_params()
        contamination = self.getOrDefault("contamination")
        if not 0 < contamination < 1:
            raise ValueError("contamination must lie between 0 and 1")
        training = self._training_set(dataset)
        forests = self._grow(training, params)
        keys = training.keys
        with scratch_scope():
            scored = apply_score_specs(training.rows, baseline_paths(forests))
            scores = materialize(
                scored.select(*keys, raw_score("relative_path").alias("_score"))
            )
            sample_size = F.least(F.count("_score"), F.lit(params.sample_size)).cast(
                "int"
            )
            sample_sizes = scores.groupBy(*keys).agg(sample_size.alias("sample_size"))
            group_cutoffs = skew_aware_join(
                cutoffs(scores, forests, "_score", 1 - contamination),
                sample_sizes,
                keys,
            )
            group_cutoffs = materialize_in_parent_scope(
                group_cutoffs.filter("sample_size > 0")
            )
        return self._copyValues(BaselineForestModel(forests, group_cutoffs))


class BaselineForestModel(ForestModel, _BaselineStage):
    """Appends ``avg_path_length``, ``anomaly_score``, ``cutoff`` and ``anomaly_label``.

    A row is flagged if its score is strictly above its group's cutoff. Rows are scored
    independently, so streaming DataFrames are supported. All four columns are null for untrained
    groups.
    """

    learned_name = "cutoffs"

    @property
    def cutoffs(self) -> DataFrame:
        """Each trained group's ``cutoff``, and the ``sample_size`` of its trees."""
        return self._learned

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dataset = dataset.drop(*BASELINE_COLUMNS)
        score_spec = baseline_paths(self.forests, "avg_path_length", "_relative_path")
        scored = apply_score_specs(self.with_feature_array(dataset), score_spec)
        return (
            skew_aware_join(
                scored, self.cutoffs.drop("sample_size"), self.forests.keys, "left"
            )
            .withColumn("anomaly_score", raw_score("_relative_path"))
            .withColumn(
                "anomaly_label", label_when(F.col("anomaly_score") > F.col("cutoff"))
            )
            .select(*dataset.columns, *BASELINE_COLUMNS)
        )
