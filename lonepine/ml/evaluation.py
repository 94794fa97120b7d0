"""Agreement between two columns of anomaly labels, as an Evaluator."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lonepine.functions.values import percentage
from lonepine.ml.stage import param
from lonepine.operators.agreement import agreement


class AgreementEvaluator(
    Evaluator,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """How well the labels in ``predictionCol`` follow those in ``labelCol``; -1 is an anomaly.

    A row that lacks either label does not match. A detector that flags nothing still matches
    nearly always, so 'f1' is often the better guide. A metric that is undefined counts as 0.
    """

    metricName = param(
        "metricName",
        "'matching' rows, their share 'matching_pct', or the flags' 'precision', 'recall' or 'f1'",
        TypeConverters.toString,
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(
            labelCol="baseline_label",
            predictionCol="anomaly_label",
            metricName="matching_pct",
        )
        self._set(**params)

    def counts(
        self,
        labelled: DataFrame,
        by: Sequence[str],
        weight: str | None = None,
        *further: Column,
    ) -> DataFrame:
        """Per value of the columns ``by``, the counts that every metric follows from."""
        names = {
            "anomaly_label": self.getPredictionCol(),
            "baseline_label": self.getLabelCol(),
        }
        renamed = labelled.withColumns(
            {usual: F.col(own) for usual, own in names.items()}
        )
        return agreement(renamed, by, weight, *further)

    def metric(self) -> Column:
        """The metric as an aggregate over rows of :meth:`counts`."""
        matching, both, flagged, wanted = map(
            F.sum, ("matching", "both_flagged", "flagged", "baseline_flagged")
        )
        metrics = {
            "matching": matching,
            "matching_pct": percentage(matching, F.sum("n")),
            "precision": F.try_divide(both, flagged),
            "recall": F.try_divide(both, wanted),
            "f1": F.try_divide(2 * both, flagged + wanted),
        }
        name = self.getOrDefault("metricName")
        if name not in metrics:
            raise ValueError(f"metricName must be one of {[*metrics]}, not {name!r}")
        return F.coalesce(metrics[name].cast("double"), F.lit(0.0))

    def _evaluate(self, dataset: DataFrame) -> float:
        return self.counts(dataset, []).agg(self.metric()).first()[0]
