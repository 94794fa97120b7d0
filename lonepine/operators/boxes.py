"""Box plot statistics and outlier detection using the 1.5 * IQR rule (Tukey's fences)."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lonepine.functions.values import TOLERANCE, is_finite
from lonepine.operators.quantiles import QUARTILES, span_bin
from lonepine.operators.skew import (
    skew_aware_join,
    find_skewed_groups,
    map_groups,
    materialize_small_table,
    split_skewed,
    union_all,
)
from lonepine.sources.scratch import materialize

IQR_MULTIPLIER = 1.5

# Stop trimming and refine after interpolating in this many bins, to bound task growth per pass.
MAX_ESTIMATED_SPANS = 48

Number = TypeVar("Number", float, Column)

TRIM_FIELDS = "n bigint, rounds int, kept bigint, min_value double, max_value double, guessed array<double>"


def mark_outliers(
    df: DataFrame,
    stats_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Join group quartiles from ``stats_df`` and add ``side``: 'low', 'high' or null for inliers.

    Any ``extra_cols`` of ``stats_df`` are included in the same join.
    """
    lower_bound, upper_bound = _iqr_bounds(F.col("q1"), F.col("q3"))
    side = F.when(F.col(value_col) < lower_bound, "low").when(
        F.col(value_col) > upper_bound, "high"
    )
    return skew_aware_join(
        df, stats_df.select(*keys, *QUARTILES, *extra_cols), keys
    ).withColumn("side", side)


def box_statistics(
    marked_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute box plot statistics from :func:`mark_outliers`. Whiskers never end inside the box."""
    inlier_value = F.when(F.col("side").isNull(), F.col(value_col))
    return marked_df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        *(F.min(name).alias(name) for name in QUARTILES),
        F.least(F.min("q1"), F.min(inlier_value)).alias("whisker_low"),
        F.greatest(F.min("q3"), F.max(inlier_value)).alias("whisker_high"),
        F.count("side").alias("outliers"),
    )


def merge_box_statistics(partial_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial :func:`box_statistics` results into one row per group."""
    return partial_df.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *(F.min(name).alias(name) for name in (*QUARTILES, "whisker_low")),
        F.max("whisker_high").alias("whisker_high"),
        F.sum("outliers").alias("outliers"),
    )


def trim_outliers_iteratively(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Remove each group's outliers and recompute its quartiles until no outliers remain.

    Returns ``n``, the number of ``rounds`` that removed outliers, and the number of finite values
    ``kept`` along with their ``min_value`` and ``max_value``.

    A non-skewed group is trimmed in one task. For a skewed group, the task receives a histogram
    instead and reports which bins required interpolation. Those bins are refined until the result
    is exact, which takes a few passes regardless of the number of trimming rounds.
    """
    if not keys:
        return trim_outliers_iteratively(
            df.withColumn("_all", F.lit(0)), ["_all"], value_col
        ).drop("_all")
    values_df = df.filter(is_finite(value_col)).select(
        *keys, F.col(value_col).cast("double").alias("value")
    )
    non_skewed_df, skewed_df = split_skewed(
        values_df, keys, find_skewed_groups(values_df, keys)
    )
    singleton_bins_df = non_skewed_df.selectExpr(
        *keys, "value as low", "value as high", "1 as rows"
    )
    result_dfs = [map_groups(singleton_bins_df, keys, _trim_group, TRIM_FIELDS)]
    if skewed_df is not None:
        result_dfs += _trim_on_spans(skewed_df, keys)
    return union_all(result_dfs).drop("guessed")


def _iqr_bounds(q1: Number, q3: Number) -> tuple[Number, Number]:
    """Return the inclusive lower and upper bounds for inliers."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin - TOLERANCE, q3 + margin + TOLERANCE


def _trim_on_spans(values_df: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    bin_aggs = [
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.count("*").alias("rows"),
    ]
    coarse_bins_df = values_df.groupBy(*keys).agg(*bin_aggs)
    retained_bins_df = coarse_bins_df.limit(0)
    while True:
        refined_bins_df = (
            skew_aware_join(values_df, coarse_bins_df, keys)
            .filter(value.between(low, high))
            .groupBy(
                *keys, low.alias("_span"), span_bin(value, low, high).alias("_bin")
            )
            .agg(*bin_aggs)
        )
        bins_df = materialize(
            retained_bins_df.unionByName(refined_bins_df.drop("_span", "_bin"))
        )
        result_df = materialize(map_groups(bins_df, keys, _trim_group, TRIM_FIELDS))
        yield result_df.filter("size(guessed) = 0")
        inexact_df = materialize_small_table(
            result_df.filter("size(guessed) > 0").select(*keys, "guessed")
        )
        if inexact_df is None:
            return
        bins_df = skew_aware_join(bins_df, inexact_df, keys)
        is_coarse = F.array_contains("guessed", low)
        coarse_bins_df = bins_df.filter(is_coarse).drop("guessed")
        retained_bins_df = bins_df.filter(~is_coarse).drop("guessed")


def _trim_group(spans: pa.Table) -> pa.Table:
    """Trim one group's outliers. ``guessed`` lists the lower bounds of bins that need refining."""
    spans = spans.sort_by("low")
    low, high, counts = (spans[name].to_numpy() for name in ("low", "high", "rows"))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    coarse_bins = set()

    def get_value_at_rank(rank: int) -> float:
        idx = np.searchsorted(offsets, rank, "right") - 1
        if low[idx] == high[idx]:
            return low[idx]
        coarse_bins.add(low[idx])
        return np.interp(
            rank, [offsets[idx], offsets[idx + 1] - 1], [low[idx], high[idx]]
        )

    def get_rank(bound: float, side: str) -> int:
        idx = np.searchsorted(high, bound, side)
        if idx == np.searchsorted(low, bound, side):
            return offsets[idx]
        coarse_bins.add(low[idx])
        return int(
            np.interp(
                bound, [low[idx], high[idx]], [offsets[idx] + 1, offsets[idx + 1] - 1]
            )
        )

    def get_quantile(fraction: float) -> float:
        position = start + fraction * (end - start - 1)
        lower = get_value_at_rank(math.floor(position))
        upper = get_value_at_rank(math.ceil(position))
        return lower + (upper - lower) * (position % 1)

    start, end, rounds = 0, offsets[-1], 0
    while True:
        lower_bound, upper_bound = _iqr_bounds(get_quantile(0.25), get_quantile(0.75))
        inlier_range = max(start, get_rank(lower_bound, "left")), min(
            end, get_rank(upper_bound, "right")
        )
        if (
            inlier_range == (start, end)
            or inlier_range[0] >= inlier_range[1]
            or len(coarse_bins) >= MAX_ESTIMATED_SPANS
        ):
            break
        (start, end), rounds = inlier_range, rounds + 1
    result = {
        "n": offsets[-1],
        "rounds": rounds,
        "kept": end - start,
        "min_value": get_value_at_rank(start),
        "max_value": get_value_at_rank(end - 1),
    }
    return pa.Table.from_pylist([result | {"guessed": sorted(coarse_bins)}])
