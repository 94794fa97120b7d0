"""Forest hyperparameters and feature column definitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lonepine.functions.values import all_of, is_finite

VARIANTS = ("minmax", "standard")


@dataclass(frozen=True)
class ForestParams:
    """Isolation forest hyperparameters.

    ``minmax``, the main detector, keeps splitting nodes whose rows are identical, so frequent
    values get long paths. ``standard`` is the published algorithm, which makes such nodes leaves.
    """

    trees: int = 100
    sample_size: int = 256
    seed: int = 42
    variant: str = "minmax"

    def __post_init__(self) -> None:
        for name in ("trees", "sample_size", "seed"):
            value = getattr(self, name)
            if isinstance(value, bool) or not isinstance(value, int):
                raise ValueError(f"{name} must be a whole number, not {value!r}")
        if self.trees < 1 or self.sample_size < 1:
            raise ValueError("trees and sample_size must be at least 1")
        if self.variant not in VARIANTS:
            raise ValueError(f"variant must be one of {VARIANTS}, not {self.variant!r}")

    @property
    def standard(self) -> bool:
        return self.variant == "standard"


@dataclass(frozen=True)
class Features:
    """Numeric columns, or a single array column with expected length ``vector_size``."""

    columns: tuple[str, ...]
    vector_size: int | None = None

    def __post_init__(self) -> None:
        if not self.columns or (
            self.vector_size is not None and len(self.columns) != 1
        ):
            raise ValueError(
                "features are one or more numeric columns, or exactly one vector"
            )

    @classmethod
    def of(cls, features: Features | Sequence[str]) -> Features:
        return features if isinstance(features, Features) else cls(tuple(features))

    @property
    def width(self) -> int:
        return self.vector_size or len(self.columns)

    def usable(self) -> Column:
        """Return a predicate for rows whose features are all present and finite."""
        if self.vector_size is None:
            return all_of(is_finite(name) for name in self.columns)
        vector = F.col(self.columns[0])
        has_valid_size = vector.isNotNull() & (F.size(vector) == self.vector_size)
        return has_valid_size & F.forall(vector, is_finite)

    def array(self) -> Column:
        """Return all features as a single array of doubles."""
        vector = F.col(self.columns[0]) if self.vector_size else F.array(*self.columns)
        return vector.cast("array<double>")

    def matrix(self, table: pa.Table) -> np.ndarray:
        """Return a (rows, features) matrix of doubles, with NaN for missing values."""
        if self.vector_size is None:
            return np.column_stack([_doubles(table[name]) for name in self.columns])
        vectors = table[self.columns[0]]
        has_valid_size = pc.equal(
            pc.list_value_length(vectors), self.vector_size
        ).fill_null(False)
        values = _doubles(pc.list_flatten(vectors.filter(has_valid_size)))
        points = np.full((table.num_rows, self.vector_size), np.nan)
        points[has_valid_size.to_numpy()] = values.reshape(-1, self.vector_size)
        return points


def _doubles(column: pa.ChunkedArray) -> np.ndarray:
    return column.cast(pa.float64(), safe=False).to_numpy()
