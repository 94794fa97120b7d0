"""Row filtering, feature selection and data quality counts for model input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lonepine.functions.values import (
    all_of,
    is_finite,
    is_missing,
    seeded_hash,
    hash_to_uniform,
)

FLOAT_TYPES = ("float", "double")
FINITE, INFINITE, NAN, NULL = range(4)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column. Infinite values are kept."""
    return df.filter(is_complete(df))


def is_complete(df: DataFrame) -> Column:
    return all_of(
        ~is_missing(name) if dtype in FLOAT_TYPES else F.col(name).isNotNull()
        for name, dtype in df.dtypes
    )


def drop_invalid_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null, NaN or infinity in any column, including non-feature columns."""
    return df.filter(is_clean(df))


def is_clean(df: DataFrame) -> Column:
    return all_of(
        is_finite(name) if dtype in FLOAT_TYPES else F.col(name).isNotNull()
        for name, dtype in df.dtypes
    )


def filter_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows whose ``columns`` are all finite. Other columns are not checked."""
    return df.filter(all_of(is_finite(name) for name in columns))


def require_numeric(df: DataFrame, features: Sequence[str]) -> None:
    """Raise a ValueError unless ``features`` names one or more numeric columns."""
    if not features:
        raise ValueError("name at least one feature column")
    for name in features:
        if name not in df.columns:
            raise ValueError(
                f"unknown feature column {name!r}; the table has {df.columns}"
            )
        if not isinstance(df.schema[name].dataType, NumericType):
            raise ValueError(f"feature column {name!r} is not numeric")


def select_features(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Drop rows that are invalid in any column, then select keys and features cast to double."""
    require_numeric(df, features)
    return drop_invalid_rows(df).select(
        *keys, *(F.col(name).cast("double") for name in features)
    )


def assign_split(
    df: DataFrame, id_columns: Sequence[str], train_share: float = 0.8, seed: int = 42
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test') that depends only on the row's id and the seed."""
    if not 0 < train_share < 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    draw = hash_to_uniform(seeded_hash(seed, F.lit("split"), *id_columns))
    return df.withColumn("split", F.when(draw < train_share, "train").otherwise("test"))


def cleaning_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``all_rows``, ``clean_rows`` and ``dropped_rows`` per group."""
    clean_count = F.count_if(is_clean(df))
    return df.groupBy(*keys).agg(
        F.count("*").alias("all_rows"),
        clean_count.alias("clean_rows"),
        (F.count("*") - clean_count).alias("dropped_rows"),
    )


def count_missing_values(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Count nulls, NaNs and infinities per group and feature.

    ``sole_cause_rows`` counts the rows in which this is the only missing feature.
    """

    def classify_value(name: str) -> Column:
        return (
            F.when(F.col(name).isNull(), NULL)
            .when(F.isnan(name), NAN)
            .when(is_finite(name), FINITE)
            .otherwise(INFINITE)
        )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    # There are few distinct missing-value patterns, so aggregate by pattern before unpivoting.
    patterns = df.groupBy(
        *keys, *(classify_value(name).alias(name) for name in features)
    ).count()
    missing_count = sum(F.col(name).isin(NULL, NAN).cast("int") for name in features)
    state = F.col("state")
    return (
        patterns.withColumn("gaps", missing_count)
        .unpivot([*keys, "count", "gaps"], list(features), "feature", "state")
        .groupBy(*keys, "feature")
        .agg(
            F.sum("count").alias("n"),
            count_where(state == NULL).alias("null_rows"),
            count_where(state == NAN).alias("nan_rows"),
            count_where(state == INFINITE).alias("infinite_rows"),
            count_where(state.isin(NULL, NAN) & (F.col("gaps") == 1)).alias(
                "sole_cause_rows"
            ),
            count_where(F.col("gaps") > 0).alias("dropped_rows"),
        )
    )
