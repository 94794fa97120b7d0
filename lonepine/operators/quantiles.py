"""Exact per-group quantiles for groups of any size.

Non-skewed groups are collected into arrays and sorted. Skewed groups use iterative histogram
refinement, starting from a single span (value range). Each pass splits the unresolved spans into
bins and keeps only those containing a target rank, until each holds one distinct value. A pass
shuffles only counts and narrows the candidate rows by a factor of thousands.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lonepine.functions.values import finite_or_null, is_finite
from lonepine.operators.skew import (
    skew_aware_join,
    skewed_groups_from_sizes,
    find_skewed_groups,
    materialize_small_table,
    split_skewed,
    union_all,
)
from lonepine.session import rows_per_task
from lonepine.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
BINS_PER_SPLIT = 4096
SPAN_COLUMNS = ("_low", "_high", "_rows")

Measures = Callable[[Column], list[Column]]


def unpivot_features(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per finite value, with ``id_cols``, ``feature`` and ``value``."""
    feature_cols = [F.col(name).cast("double").alias(name) for name in features]
    return df.unpivot(list(id_cols), feature_cols, "feature", "value").filter(
        is_finite("value")
    )


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    fractions: Mapping[str, float] = QUARTILES,
    accuracy: int | None = None,
    further: Measures = lambda value: [],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute quantiles per group and ``feature``, with one column per entry in ``fractions``.

    Non-finite values are ignored. Quantiles are exact and linearly interpolated unless ``accuracy``
    is set, which uses a single-pass sketch with a relative rank error of at most ``1 / accuracy``.
    ``further`` can supply additional per-feature aggregates to compute alongside the quantiles.
    Passing ``sizes`` (row counts by ``keys``) skips the scan that detects skewed groups.
    """
    values_df = df.select(
        *keys, *(finite_or_null(name).alias(name) for name in features)
    )

    def aggregate_features(input_df: DataFrame, build_aggs: Measures) -> DataFrame:
        summaries = (
            F.struct(
                F.lit(name).alias("feature"),
                *further(F.col(name)),
                *build_aggs(F.col(name)),
            )
            for name in features
        )
        aggregated = input_df.groupBy(*keys).agg(F.array(*summaries).alias("_all"))
        return aggregated.select(*keys, F.inline_outer("_all"))

    def approximate_quantiles(value: Column) -> list[Column]:
        percentiles = F.percentile_approx(value, list(fractions.values()), accuracy)
        return [percentiles[i].alias(name) for i, name in enumerate(fractions)]

    def compute_by_sorting(input_df: DataFrame) -> DataFrame:
        sorted_values = aggregate_features(
            input_df, lambda v: [F.sort_array(F.collect_list(v)).alias("_sorted")]
        )
        quantile_exprs = {
            name: _quantile_from_sorted(fraction)
            for name, fraction in fractions.items()
        }
        return sorted_values.withColumns(quantile_exprs).drop("_sorted")

    if accuracy:
        return aggregate_features(values_df, approximate_quantiles)
    skew_threshold = max(1, rows_per_task(df.sparkSession) // len(features))
    if sizes is None:
        skewed_groups = find_skewed_groups(values_df, keys, skew_threshold)
    else:
        skewed_groups = skewed_groups_from_sizes(sizes, keys, skew_threshold)
    non_skewed_df, skewed_df = split_skewed(values_df, keys, skewed_groups)
    if skewed_df is None:
        return compute_by_sorting(non_skewed_df)
    feature_keys = [*keys, "feature"]
    spans = materialize(aggregate_features(skewed_df, _span_aggregates))
    refined = _quantiles_by_refinement(
        unpivot_features(skewed_df, keys, features),
        spans.select(*feature_keys, *SPAN_COLUMNS),
        fractions,
    )
    skewed_quantiles = skew_aware_join(
        spans.drop(*SPAN_COLUMNS), refined, feature_keys, "left"
    )
    return (
        skewed_quantiles.unionByName(compute_by_sorting(non_skewed_df))
        if keys
        else skewed_quantiles
    )


def span_bin(value: Column, low: Column, high: Column) -> Column:
    """Assign order-preserving bins within a span. ``high`` gets its own bin to guarantee a split."""
    # Halve the operands so the subtractions cannot overflow.
    scaled = F.coalesce(
        F.try_divide(value / 2 - low / 2, high / 2 - low / 2), F.lit(0.0)
    )
    return F.when(value == high, BINS_PER_SPLIT + 1).otherwise(
        F.floor(scaled * BINS_PER_SPLIT)
    )


def _quantile_from_sorted(fraction: float) -> Column:
    position = (F.size("_sorted") - 1) * fraction
    lower, upper = (
        F.get("_sorted", round_func(position).cast("int"))
        for round_func in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position % 1)


def _quantiles_by_refinement(
    values_df: DataFrame, spans: DataFrame, fractions: Mapping[str, float]
) -> DataFrame:
    keys = spans.drop(*SPAN_COLUMNS).columns
    spans = spans.withColumns(
        {"_below": F.lit(0).cast("long"), "_total": F.col("_rows")}
    )
    resolved_spans = []
    while spans is not None:
        subspans = materialize(
            _split_spans(values_df, spans, keys, list(fractions.values()))
        )
        resolved_spans.append(subspans.filter("_low = _high"))
        spans = materialize_small_table(subspans.filter("_low < _high"))
    quantile_exprs = (
        _quantile_from_spans(fraction).alias(name)
        for name, fraction in fractions.items()
    )
    return union_all(resolved_spans).groupBy(*keys).agg(*quantile_exprs)


def _span_aggregates(value: Column) -> list[Column]:
    return [
        agg_func(value).alias(name)
        for agg_func, name in zip((F.min, F.max, F.count), SPAN_COLUMNS)
    ]


def _split_spans(
    values_df: DataFrame, spans: DataFrame, keys: Sequence[str], fractions: list[float]
) -> DataFrame:
    value = F.col("value")
    low = F.col("_low")
    high = F.col("_high")
    is_small_span = F.col("_rows") <= min(
        BINS_PER_SPLIT, rows_per_task(values_df.sparkSession)
    )
    bin_no = F.when(is_small_span, value).otherwise(span_bin(value, low, high))
    cumulative_rows = F.sum("_rows").over(
        Window.partitionBy(*keys, "_below").orderBy("_bin")
    )
    return (
        skew_aware_join(values_df, spans, keys)
        .filter(value.between(low, high))
        .groupBy(*keys, "_below", "_total", bin_no.alias("_bin"))
        .agg(*_span_aggregates(value))
        .withColumn("_below", F.col("_below") + cumulative_rows - F.col("_rows"))
        .filter(
            F.exists(
                F.lit(fractions),
                lambda fraction: _contains_adjacent_rank(_quantile_position(fraction)),
            )
        )
        .drop("_bin")
    )


def _quantile_position(fraction: Column | float) -> Column:
    return (F.col("_total") - 1) * fraction


def _contains_adjacent_rank(position: Column) -> Column:
    """Check whether a span contains the rank at the floor or ceiling of ``position``."""
    return (position > F.col("_below") - 1) & (
        position < F.col("_below") + F.col("_rows")
    )


def _quantile_from_spans(fraction: float) -> Column:
    adjacent_value = F.when(
        _contains_adjacent_rank(_quantile_position(fraction)), F.col("_low")
    )
    lower = F.min(adjacent_value)
    upper = F.max(adjacent_value)
    return lower + (upper - lower) * F.max(_quantile_position(fraction) % 1)
