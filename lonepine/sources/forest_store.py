"""Model store that persists each symbol's current forest as a node table."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lonepine.operators.forest.growth import NODE_FIELDS
from lonepine.operators.forest.model import Forests
from lonepine.operators.forest.params import Features
from lonepine.operators.skew import skew_aware_join
from lonepine.session import small_arrow_batches
from lonepine.sources.files import SharedPath
from lonepine.sources.tables import SYMBOL
from lonepine.sources.versioned import PartitionSpec, VersionedTable

# Per-forest metadata. It is stored on the root nodes so it is updated atomically with the forest.
SETTING_TYPES = {
    "trees": "int",
    "sample_size": "int",
    "seed": "bigint",
    "min_raw_score": "double",
    "max_raw_score": "double",
}


class ForestStore:
    """A versioned store of forests that share a feature set. Each forest is replaced in full.

    ``features`` and ``standard`` define a new store; an existing one reads them from its metadata.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        features: Features | None = None,
        standard: bool = False,
    ):
        metadata_path = SharedPath(spark, f"{path}/model.json")
        if not metadata_path.exists():
            if features is None:
                raise FileNotFoundError(f"{path} holds no forests")
            metadata_path.write_json({**asdict(features), "standard": standard})
        metadata = metadata_path.read_json()
        self.features = Features(tuple(metadata["columns"]), metadata["vector_size"])
        self.standard = metadata["standard"]
        settings_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in SETTING_TYPES.items()
        )
        schema = f"symbol string, {NODE_FIELDS}, settings struct<{settings_ddl}>"
        self._table = VersionedTable.create(
            spark, path, schema, PartitionSpec("hash", "symbol"), SYMBOL
        )

    @property
    def version(self) -> int:
        """The current version, equal to the number of committed saves."""
        return self._table.version

    def save(self, forests: Forests, settings_df: DataFrame | None = None) -> None:
        """Upsert forests by symbol, with optional per-symbol settings from ``settings_df``."""
        if (forests.features, forests.standard) != (self.features, self.standard):
            raise ValueError(
                "this store holds forests of another kind or on other features"
            )
        nodes = forests.nodes()
        if settings_df is not None:
            nodes = skew_aware_join(nodes, settings_df, SYMBOL)
        params = asdict(forests.params) if forests.params else {}
        setting_cols = (
            (F.col(name) if name in nodes.columns else F.lit(params.get(name)))
            .cast(data_type)
            .alias(name)
            for name, data_type in SETTING_TYPES.items()
        )
        root_settings = F.when(F.col("node_no") == 1, F.struct(*setting_cols))
        with small_arrow_batches(nodes.sparkSession):
            self._table.put(nodes.withColumn("settings", root_settings), grouped=True)

    def load(self, version: int | None = None, after: int = 0) -> Forests:
        """Load a snapshot at ``version`` (default: latest). Later saves do not affect it.

        Forests last saved at or before version ``after`` are skipped without being read.
        """
        return Forests(
            self._table.read(version, after), SYMBOL, self.features, self.standard
        )

    def catalog(self, version: int | None = None, after: int = 0) -> DataFrame:
        """Return one row of settings for each forest that :meth:`load` would return."""
        roots = self._table.read(version, after).filter("node_no = 1")
        return roots.select("symbol", "settings.*").distinct()
