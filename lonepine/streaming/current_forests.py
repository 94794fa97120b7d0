"""Cache a store's latest forests for scoring while a training job continues to save new ones.

Preparing forests means broadcasting them or staging them on shared storage, which takes time
proportional to their size and invalidates the worker caches. The full store is therefore loaded
once as a base layer, and symbols retrained since then are loaded as an overlay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lonepine.operators.forest.model import Forests
from lonepine.operators.polls import score_batch_normalized
from lonepine.operators.skew import skew_aware_join, union_all
from lonepine.sources.forest_store import ForestStore
from lonepine.sources.scratch import drop_materialized, materialize, outside_scopes
from lonepine.sources.tables import SYMBOL


@dataclass(frozen=True)
class ForestLayer:
    """The forests saved within a range of store versions, with their score ranges."""

    version: int
    symbols: int
    forests: Forests
    ranges: DataFrame

    @classmethod
    def load(cls, store: ForestStore, version: int, after: int = 0) -> ForestLayer:
        with outside_scopes():
            catalog = store.catalog(version, after)
            ranges = materialize(
                catalog.select("symbol", "min_raw_score", "max_raw_score")
            )
            forests = store.load(version, after).for_many_batches()
        return cls(version, ranges.count(), forests, ranges)

    def score(self, df: DataFrame) -> DataFrame:
        return score_batch_normalized(df, self.forests, self.ranges)

    def release(self) -> None:
        self.forests.release()
        drop_materialized(self.ranges)


class CurrentForests:
    """A base snapshot of the store (``settled``) plus an overlay of newer forests (``retrained``).

    The full store is reloaded once the overlay exceeds ``max_retrained_ratio`` of the base symbol
    count. The ratio affects only how much is loaded, never which forest scores a row.
    """

    def __init__(self, store: ForestStore, max_retrained_ratio: float = 0.25):
        self._store = store
        self._retrained_share = max_retrained_ratio
        self.settled: ForestLayer | None = None
        self.retrained: ForestLayer | None = None

    def refresh(self) -> int:
        """Load the latest version and return its number. Earlier queries must have finished."""
        version = self._store.version
        if self.settled and version == (self.retrained or self.settled).version:
            return version
        if self._little_changed(version):
            layers = self.settled, ForestLayer.load(
                self._store, version, self.settled.version
            )
            stale_layers = [self.retrained]
        else:
            layers = ForestLayer.load(self._store, version), None
            stale_layers = [self.settled, self.retrained]
        self.settled, self.retrained = layers
        for layer in filter(None, stale_layers):
            layer.release()
        return version

    def score(self, df: DataFrame) -> DataFrame:
        """Score ``df`` with the last refreshed version. Rows without a forest are kept unscored."""
        if self.retrained is None:
            return self.settled.score(df)
        df, retrained_symbols = materialize(df), self.retrained.ranges
        layer_joins = (self.retrained, "left_semi"), (self.settled, "left_anti")
        return union_all(
            layer.score(skew_aware_join(df, retrained_symbols, SYMBOL, how))
            for layer, how in layer_joins
        )

    def _little_changed(self, version: int) -> bool:
        if self.settled is None:
            return False
        retrained_count = self._store.catalog(
            version, after=self.settled.version
        ).count()
        return retrained_count <= self._retrained_share * self.settled.symbols
