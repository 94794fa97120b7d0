"""``pyspark.ml`` components for both anomaly detectors, agreement evaluation and tuning."""

from lonepine.ml.baseline import BaselineForest, BaselineForestModel
from lonepine.ml.detector import IsolationForest, IsolationForestModel
from lonepine.ml.evaluation import AgreementEvaluator
from lonepine.ml.tuning import OnePassCrossValidator

__all__ = [
    "AgreementEvaluator",
    "BaselineForest",
    "BaselineForestModel",
    "IsolationForest",
    "IsolationForestModel",
    "OnePassCrossValidator",
]
