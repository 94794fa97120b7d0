"""Summary statistics and correlations of numeric columns, per group."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lonepine.functions.values import is_finite
from lonepine.operators.forest.params import Features
from lonepine.operators.gram import gram_covariances
from lonepine.operators.quantiles import QUARTILES, quantiles

# Up to this many columns, Spark's built-in aggregates are faster than computing a Gram matrix.
MAX_NARROW_FEATURES = 8


def basic_statistics(value: Column) -> list[Column]:
    """Return mergeable aggregates for count, mean, sample standard deviation, min and max."""
    # Merging partial aggregates can give a constant column a nonzero stddev due to rounding.
    is_non_constant = (F.min(value) < F.max(value)).cast("int")
    return [
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        (F.stddev_samp(value) * is_non_constant).alias("stddev"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def describe(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    accuracy: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute count, mean, stddev, min, max and quartiles over each feature's finite values.

    Quartiles are exact by default. With ``accuracy``, they are approximated and all statistics
    are computed in a single pass. ``sizes`` is forwarded to :func:`quantiles`.
    """
    stats = quantiles(
        rows, keys, features, accuracy=accuracy, further=basic_statistics, sizes=sizes
    )
    return stats.select(
        *keys, "feature", "n", "mean", "stddev", "min_value", *QUARTILES, "max_value"
    )


def is_wide(features: Features) -> bool:
    return features.vector_size is not None or features.width > MAX_NARROW_FEATURES


def moments(
    rows: DataFrame, keys: Sequence[str], features: Features | Sequence[str]
) -> DataFrame:
    """Compute ``n`` and the ``means`` and ``deviations`` (population stddev) arrays per group.

    Feature values must be finite. ``correlations`` is the Pearson matrix in row-major order, with
    null for constant features. Narrow feature sets also get ``minima`` and ``maxima``.
    """
    features = Features.of(features)
    compute_covariances = (
        gram_covariances if is_wide(features) else _aggregated_covariances
    )

    def to_correlation(covariance: Column, flat_index: Column) -> Column:
        row, column = _row_and_column(flat_index, features.width)
        ratio = F.try_divide(
            covariance, F.get("deviations", row) * F.get("deviations", column)
        )
        clamped = F.when(
            (row == column) | (F.abs(ratio) > 1), F.signum(ratio)
        ).otherwise(ratio)
        return F.when(is_finite(ratio), clamped)

    correlations = F.transform("covariances", to_correlation)
    return (
        compute_covariances(rows, keys, features)
        .withColumn("correlations", correlations)
        .drop("covariances")
    )


def correlation_matrix(
    rows: DataFrame, keys: Sequence[str], features: Features | Sequence[str]
) -> DataFrame:
    """Return one correlation per group and ordered feature pair. Feature values must be finite.

    Scalar features are identified by column name and vector elements by zero-based index.
    """
    features = Features.of(features)
    cells = moments(rows, keys, features).select(
        *keys, "n", F.posexplode("correlations").alias("_cell", "correlation")
    )
    feature_a, feature_b = (
        index if features.vector_size else F.get(F.lit(list(features.columns)), index)
        for index in _row_and_column(F.col("_cell"), features.width)
    )
    pair = feature_a.alias("feature_a"), feature_b.alias("feature_b")
    return cells.select(*keys, *pair, "n", "correlation")


def _row_and_column(flat_index: Column, width: int) -> tuple[Column, Column]:
    return (flat_index / width).cast("int"), flat_index % width


def _aggregated_covariances(
    rows: DataFrame, keys: Sequence[str], features: Features
) -> DataFrame:
    names, covariances = features.columns, {}
    for a, b in combinations_with_replacement(names, 2):
        covariances[a, b] = covariances[b, a] = (
            F.var_pop(a) if a == b else F.covar_pop(a, b)
        )
    stddevs = (
        F.when(F.min(name) < F.max(name), F.sqrt(covariances[name, name])).otherwise(
            0.0
        )
        for name in names
    )
    aggregated = rows.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.array(*map(F.avg, names)).alias("means"),
        F.array(*stddevs).alias("deviations"),
        F.array(*(F.min(name).cast("double") for name in names)).alias("minima"),
        F.array(*(F.max(name).cast("double") for name in names)).alias("maxima"),
        F.array(*(covariances[pair] for pair in product(names, repeat=2))).alias(
            "covariances"
        ),
    )
    return aggregated.filter("n > 0")
