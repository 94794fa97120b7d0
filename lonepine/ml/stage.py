"""Feature handling, training and persistence shared by both detectors' pipeline stages."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lonepine.operators.cleaning import require_numeric
from lonepine.operators.forest.model import Forests, StoredForests
from lonepine.operators.forest.params import Features, ForestParams
from lonepine.operators.forest.training import TrainingSet
from lonepine.session import small_arrow_batches
from lonepine.sources.files import SharedPath
from lonepine.sources.scratch import scratch_scope

ARRAY_COLUMN = "_features"


def param(name: str, doc: str, converter: Any) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=converter)


def fit_and_save_if_absent(path: SharedPath, fit_fn: Callable[[], MLWritable]) -> None:
    """Fit a model and save it atomically, unless ``path`` already exists."""
    if not path.exists():
        staging_path = path.draft()
        with scratch_scope():
            fit_fn().save(str(staging_path))
        path.adopt(staging_path)


class ForestStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base pipeline stage that defines the forest training params."""

    variant = "minmax"

    featureCols = param(
        "featureCols",
        "numeric columns, or one array or vector column",
        TypeConverters.toListString,
    )
    vectorSize = param(
        "vectorSize",
        "the length of a usable feature vector; if unset, all vectors must be equally long",
        TypeConverters.toInt,
    )
    groupCols = param(
        "groupCols", "each group gets its own forest", TypeConverters.toListString
    )
    numTrees = param("numTrees", "trees per forest", TypeConverters.toInt)
    sampleSize = param("sampleSize", "rows drawn for each tree", TypeConverters.toInt)
    seed = param("seed", "source of all random choices", TypeConverters.toInt)
    allowEmpty = param(
        "allowEmpty",
        "without any usable row, give a model that scores nothing instead of failing",
        TypeConverters.toBoolean,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(featureCols=["open"], groupCols=[], seed=42, allowEmpty=False)

    def setParams(self, **params: Any) -> Params:
        """Set params by name."""
        return self._set(**params)

    def forest_params(self) -> ForestParams:
        param_values = map(self.getOrDefault, ("numTrees", "sampleSize", "seed"))
        return ForestParams(*param_values, self.variant)

    def with_feature_array(self, df: DataFrame) -> DataFrame:
        """Check the feature columns. A vector is copied to a plain array column."""
        feature_cols = self.getOrDefault("featureCols")
        if len(feature_cols) == 1 and feature_cols[0] in df.columns:
            vector = F.col(feature_cols[0])
            data_type = df.schema[feature_cols[0]].dataType
            if isinstance(data_type, VectorUDT):
                array_expr = F.when(vector.isNotNull(), vector_to_array(vector))
                return df.withColumn(ARRAY_COLUMN, array_expr)
            if isinstance(data_type, ArrayType):
                return df.withColumn(ARRAY_COLUMN, vector)
        require_numeric(df, feature_cols)
        return df

    def features_of(self, df: DataFrame) -> Features:
        """Infer the feature spec of a DataFrame returned by :meth:`with_feature_array`."""
        if ARRAY_COLUMN not in df.columns:
            return Features(tuple(self.getOrDefault("featureCols")))
        if self.isSet("vectorSize"):
            return Features((ARRAY_COLUMN,), self.getOrDefault("vectorSize"))
        size = F.array_size(ARRAY_COLUMN)
        min_size, max_size = df.agg(F.min(size), F.max(size)).first()
        if min_size != max_size:
            raise ValueError(
                f"vectors have {min_size} to {max_size} numbers; set vectorSize"
            )
        return Features((ARRAY_COLUMN,), max_size or 1)

    def _training_set(self, dataset: DataFrame) -> TrainingSet:
        df = self.with_feature_array(dataset)
        keys = self.getOrDefault("groupCols")
        features = self.features_of(df)
        return TrainingSet(df.select(*keys, *features.columns), keys, features)

    def _grow(self, training: TrainingSet, params: ForestParams) -> StoredForests:
        forests = training.fit(params).stored()
        if not self.getOrDefault("allowEmpty") and forests.source.isEmpty():
            raise ValueError(
                "cannot fit an isolation forest: no row has usable features"
            )
        return forests


class ForestModel(Model, ForestStage):
    """Base model holding fitted forests and an optional table of per-group training statistics."""

    # Subdirectory of a saved model that stores the training statistics.
    learned_name: str

    def __init__(self, forests: Forests, stats_df: DataFrame | None = None):
        super().__init__()
        self.forests, self._learned = forests, stats_df
        self._setDefault(
            featureCols=list(forests.features.columns), groupCols=list(forests.keys)
        )

    def write(self) -> MLWriter:
        return _ModelWriter(self, self._learned)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, model: ForestModel, stats_df: DataFrame | None):
        super().__init__()
        self._model, self._learned = model, stats_df

    def saveImpl(self, path: str) -> None:
        forests = self._model.forests
        with small_arrow_batches(forests.source.sparkSession):
            forests.nodes().write.parquet(f"{path}/nodes")
        if self._learned is not None:
            self._learned.write.parquet(f"{path}/{self._model.learned_name}")
        spec = {
            "keys": forests.keys,
            "columns": forests.features.columns,
            "vector_size": forests.features.vector_size,
            "standard": forests.standard,
        }
        DefaultParamsWriter.saveMetadata(
            self._model, path, self.sparkSession, {"forests": spec}
        )


class _ModelReader(MLReader):
    def __init__(self, kind: type[ForestModel]):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> ForestModel:
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        if not metadata["class"].endswith(f".{self._kind.__name__}"):
            raise ValueError(
                f"{path} holds a {metadata['class']}, not a {self._kind.__name__}"
            )
        spec = metadata["forests"]
        features = Features(tuple(spec["columns"]), spec["vector_size"])
        nodes_df = spark.read.parquet(f"{path}/nodes")
        forests = Forests(nodes_df, spec["keys"], features, spec["standard"])
        stats_path = SharedPath(spark, path) / self._kind.learned_name
        stats_df = spark.read.parquet(str(stats_path)) if stats_path.exists() else None
        model = self._kind(forests, stats_df)._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
