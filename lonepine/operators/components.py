"""Per-group standardization (z-scores) and principal component analysis.

Spark aggregates each group's moments and computes the projection. NumPy is only used for the
eigendecomposition of the small correlation matrices. All feature values must be finite. Features
are numeric columns or a single vector column, whose outputs are arrays instead of scalars.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lonepine.functions.values import TOLERANCE
from lonepine.operators.forest.params import Features
from lonepine.operators.skew import skew_aware_join
from lonepine.operators.summary import is_wide, moments

# Squared Mahalanobis distance exceeded by 1% of points from a bivariate normal distribution.
OUTLIER_DISTANCE_SQ = 9.21

AXES_TYPE = (
    "array<struct<eigenvalue double, variance_share double, loadings array<double>>>"
)


def standardize(
    df: DataFrame, keys: Sequence[str], features: Features | Sequence[str]
) -> DataFrame:
    """Add ``z_<column>`` using the group's population standard deviation (0 if constant)."""
    features = Features.of(features)
    group_stats = moments(df, keys, features).select(*keys, "means", "deviations")

    def z_score(value: Column, index: Column | int) -> Column:
        return _safe_divide(value - F.col("means")[index], F.col("deviations")[index])

    z_scores = (
        (
            F.transform(name, z_score)
            if features.vector_size
            else z_score(F.col(name), index)
        )
        for index, name in enumerate(features.columns)
    )
    z_columns = (z.alias(f"z_{name}") for z, name in zip(z_scores, features.columns))
    return skew_aware_join(df, group_stats, keys).select(*df.columns, *z_columns)


def principal_components(
    df: DataFrame,
    keys: Sequence[str],
    features: Features | Sequence[str],
    num_components: int = 2,
) -> DataFrame:
    """Return one row per group and ``component`` of non-zero variance, with ``load_<column>``."""
    features, loadings = Features.of(features), F.col("axis.loadings")
    axes = _with_principal_axes(
        moments(df, keys, features), features, num_components
    ).select(*keys, F.posexplode("axes").alias("place", "axis"))
    return axes.where("axis.eigenvalue > 0").select(
        *keys,
        (F.col("place") + 1).alias("component"),
        "axis.eigenvalue",
        "axis.variance_share",
        *(
            (loadings if features.vector_size else loadings[i]).alias(f"load_{name}")
            for i, name in enumerate(features.columns)
        ),
    )


def project(
    df: DataFrame,
    keys: Sequence[str],
    features: Features | Sequence[str],
    num_components: int = 2,
    known_moments: DataFrame | None = None,
) -> DataFrame:
    """Project the z-scores onto the group's top components, adding ``pc1``, ``pc2``, ...

    ``distance_sq`` is the squared Mahalanobis distance from the mean along those components.
    Pass precomputed :func:`moments` as ``known_moments`` to scan ``df`` only once.
    """
    features = Features.of(features)
    moments_df = moments(df, keys, features) if known_moments is None else known_moments
    model = _with_principal_axes(moments_df, features, num_components)
    project_axis = _project_with_arrays if is_wide(features) else _project_with_columns
    constants = {}
    coordinates = {}
    distance_sq = F.lit(0.0)
    for index in range(num_components):
        name = f"pc{index + 1}"
        axis = F.col("axes")[index]
        coordinates[name], axis_constants = project_axis(
            features, axis["loadings"], name
        )
        constants |= axis_constants | {
            f"_{name}_precision": _safe_divide(F.lit(1.0), axis["eigenvalue"])
        }
        distance_sq += F.pow(name, 2) * F.col(f"_{name}_precision")
    projected = skew_aware_join(
        df, model.withColumns(constants).select(*keys, *constants), keys
    )
    projected = projected.withColumns(coordinates)
    return projected.select(*df.columns, *coordinates, distance_sq.alias("distance_sq"))


def _project_with_columns(
    features: Features, loadings: Column, name: str
) -> tuple[Column, dict]:
    """Return the projection expression and the per-group constants it references.

    Scaling and rotation are combined into one coefficient per feature to reduce per-row work.
    """
    constants, terms = {}, []
    for i, feature in enumerate(features.columns):
        constants[f"_mean{i}"] = F.col("means")[i]
        constants[f"_{name}_{i}"] = _safe_divide(loadings[i], F.col("deviations")[i])
        terms.append((F.col(feature) - F.col(f"_mean{i}")) * F.col(f"_{name}_{i}"))
    return sum(terms), constants


def _project_with_arrays(
    features: Features, loadings: Column, name: str
) -> tuple[Column, dict]:
    """Like :func:`_project_with_columns`, but the plan size is independent of the feature count."""
    constants = {
        "_means": F.col("means"),
        f"_{name}": F.zip_with(loadings, "deviations", _safe_divide),
    }
    terms = F.transform(
        features.array(), lambda x, i: (x - F.get("_means", i)) * F.get(f"_{name}", i)
    )
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term), constants


def _safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide, returning 0 when the divisor is 0 (e.g. for a constant feature)."""
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def _with_principal_axes(
    moments_df: DataFrame, features: Features, num_components: int
) -> DataFrame:
    width = features.width
    if not 1 <= num_components <= width:
        raise ValueError(
            f"{width} features have no {num_components} principal components"
        )

    @F.pandas_udf(AXES_TYPE)
    def compute_axes(matrices: pd.Series) -> pd.Series:
        return matrices.map(
            lambda flat: _top_eigenvectors(flat.reshape(width, width), num_components)
        )

    covariances = F.transform("correlations", lambda corr: F.coalesce(corr, F.lit(0.0)))
    return moments_df.withColumn("axes", compute_axes(covariances))


def _top_eigenvectors(covariances: np.ndarray, num_components: int) -> list[dict]:
    """Return the top eigenvectors in descending order of eigenvalue.

    Signs are normalized so that the largest-magnitude loading (the first, on ties) is positive.
    A zero-variance eigenvector is arbitrary, so it is returned as all zeros.
    """
    eigenvalues, vectors = np.linalg.eigh(covariances)
    axes = []
    for eigenvalue, vector in zip(eigenvalues[::-1][:num_components], vectors.T[::-1]):
        if eigenvalue < TOLERANCE:
            eigenvalue = 0.0
            share = 0.0
            loadings = np.zeros_like(vector)
        else:
            max_idx = np.argmax(abs(vector) >= abs(vector).max() - TOLERANCE)
            share = eigenvalue / np.trace(covariances)
            loadings = vector * np.sign(vector[max_idx])
        axes.append(
            {"eigenvalue": eigenvalue, "variance_share": share, "loadings": loadings}
        )
    return axes
