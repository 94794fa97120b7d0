"""The main detector as an Estimator and a Model."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from threading import Lock
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.param import Param, TypeConverters
from pyspark.sql import DataFrame

from lonepine.functions.scores import DEFAULT_THRESHOLD
from lonepine.ml.stage import ForestModel, ForestStage, param
from lonepine.operators.forest.model import Forests
from lonepine.operators.forest.params import ForestParams
from lonepine.operators.forest.scoring import materialize_for_scoring, score
from lonepine.operators.forest.training import TrainingSet
from lonepine.operators.labels import (
    SCORE_COLUMNS,
    detect,
    label_unscaled,
    scale_scores,
    score_ranges,
)
from lonepine.sources.scratch import materialize

SCALINGS = ("batch", "train", "none")


class _DetectorStage(ForestStage):
    scaling = param(
        "scaling",
        "scale scores by their range in the transformed rows ('batch'), "
        "in the training rows ('train') or not at all ('none')",
        TypeConverters.toString,
    )
    scaleWithinCols = param(
        "scaleWithinCols",
        "further columns within which 'batch' scaling takes its range",
        TypeConverters.toListString,
    )
    threshold = param(
        "threshold", "the lowest score that is flagged", TypeConverters.toFloat
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            numTrees=200,
            sampleSize=512,
            scaling="batch",
            scaleWithinCols=[],
            threshold=DEFAULT_THRESHOLD,
        )

    def _scaling(self) -> str:
        scaling = self.getOrDefault("scaling")
        if scaling not in SCALINGS:
            raise ValueError(f"scaling must be one of {SCALINGS}, not {scaling!r}")
        return scaling


class IsolationForest(Estimator, _DetectorStage):
    """Fits an isolation forest for each group. Rows without finite features are left out.

    >>> detector = IsolationForest(featureCols=["open"], groupCols=["symbol"], numTrees=100)
    """

    def __init__(self, **params: Any):
        super().__init__()
        self.setParams(**params)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict[Param, Any]]
    ) -> Iterator[tuple[int, IsolationForestModel]]:
        """Fit a model for each map, as tuning does, growing each tree only once.

        A smaller forest is the start of a larger one, so maps that differ only in ``numTrees`` or
        in how they label share the largest forest among them. Several threads may draw models.
        """
        detectors = [self.copy(changes) for changes in paramMaps]
        most_trees = {}
        for detector in sorted(detectors, key=lambda each: each.forest_params().trees):
            most_trees[detector._growth()] = detector.forest_params()
        grown, lock = {}, Lock()

        def fit(number: int) -> tuple[int, IsolationForestModel]:
            detector = detectors[number]
            growth = detector._growth()
            with lock:
                if growth not in grown:
                    training = detector._training_set(dataset)
                    grown[growth] = training, detector._grow(
                        training, most_trees[growth]
                    )
            training, forests = grown[growth]
            return number, detector._model(
                training, forests.first(detector.forest_params().trees)
            )

        return map(fit, range(len(detectors)))

    def _fit(self, dataset: DataFrame) -> IsolationForestModel:
        self._scaling()
        params = self.forest_params()
        training = self._training_set(dataset)
        return self._model(training, self._grow(training, params))

    def _growth(self) -> tuple[str, ForestParams]:
        """Everything that decides the trees, apart from how many there are."""
        names = ("featureCols", "vectorSize", "groupCols", "allowEmpty")
        inputs = [
            self.getOrDefault(name) if self.isDefined(name) else None for name in names
        ]
        return repr(inputs), replace(self.forest_params(), trees=1)

    def _model(self, training: TrainingSet, forests: Forests) -> IsolationForestModel:
        ranges = None
        if self._scaling() == "train":
            scored = score(
                materialize_for_scoring(training.rows.distinct(), forests), forests
            )
            ranges = materialize(score_ranges(scored, forests.keys))
        return self._copyValues(IsolationForestModel(forests, ranges))


class IsolationForestModel(ForestModel, _DetectorStage):
    """Appends ``avg_path_length``, ``raw_score``, ``anomaly_score`` and ``anomaly_label``.

    They are null for rows without a forest or without usable features.
    """

    learned_name = "training_ranges"

    @property
    def training_ranges(self) -> DataFrame | None:
        """Each group's range of raw scores in training, if it was fitted with scaling 'train'."""
        return self._learned

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaling = self._scaling()
        threshold = self.getOrDefault("threshold")
        dataset = dataset.drop(*SCORE_COLUMNS)
        rows = self.with_feature_array(dataset)
        if scaling == "batch":
            if rows.isStreaming:
                raise ValueError(
                    "a stream has no range of its own; use scaling 'train' or 'none'"
                )
            labelled = detect(
                rows, self.forests, self.getOrDefault("scaleWithinCols"), threshold
            )
        elif scaling == "train":
            if self.training_ranges is None:
                raise ValueError("this model was not fitted with scaling 'train'")
            scored = score(rows, self.forests)
            labelled = scale_scores(
                scored, self.training_ranges, self.forests.keys, threshold
            )
        else:
            labelled = label_unscaled(score(rows, self.forests), threshold)
            labelled = labelled.withColumn("anomaly_score", labelled["raw_score"])
        return labelled.select(*dataset.columns, *SCORE_COLUMNS)
