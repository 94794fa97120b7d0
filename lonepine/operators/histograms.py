"""Equal-width histograms for single features, feature pairs and drift between two tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lonepine.functions.values import bin_number, finite_or_null
from lonepine.operators.cleaning import filter_finite
from lonepine.operators.quantiles import unpivot_features
from lonepine.operators.skew import skew_aware_join

DEFAULT_BINS = 20

# The bin number and the bounds of the full range being binned.
BIN_COLUMNS = ("bin_no", "_low", "_high")


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    bins: int = DEFAULT_BINS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute a histogram of finite values per group and feature, including empty bins.

    Each histogram covers its own value range. ``df`` is not scanned if ``counts`` provides a
    precomputed ``n`` per group, ``feature`` and ``BIN_COLUMNS``.
    """
    feature_keys = [*keys, "feature"]
    if counts is None:
        low = F.col("range.low")
        high = F.col("range.high")
        ranges = _feature_ranges(df, keys, features, "").unpivot(
            list(keys), None, "feature", "range"
        )
        counts = (
            skew_aware_join(unpivot_features(df, keys, features), ranges, feature_keys)
            .groupBy(
                *feature_keys,
                bin_number(F.col("value"), low, high, bins).alias("bin_no"),
            )
            .agg(
                F.count("*").alias("n"),
                F.min(low).alias("_low"),
                F.max(high).alias("_high"),
            )
        )
    count_maps = counts.groupBy(*feature_keys, "_low", "_high").agg(
        F.map_from_entries(F.collect_list(F.struct("bin_no", "n"))).alias("_counts")
    )
    bin_no = F.col("bin_no")
    start = F.col("_low")
    width = F.col("_high") - F.col("_low")
    return count_maps.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    ).select(
        *feature_keys,
        "bin_no",
        (start + (bin_no - 1) * width / bins).alias("bin_from"),
        (start + bin_no * width / bins).alias("bin_to"),
        F.coalesce(F.try_element_at("_counts", bin_no), F.lit(0)).alias("n"),
    )


def with_bins(
    df: DataFrame, value_col: str, min_col: str, max_col: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Add ``BIN_COLUMNS`` for each finite value, using its group's min and max columns."""
    bounds = _range(F.col(min_col), F.col(max_col))
    bin_no = bin_number(F.col(value_col), bounds["low"], bounds["high"], bins)
    return df.withColumns(
        {"bin_no": bin_no, "_low": bounds["low"], "_high": bounds["high"]}
    )


def pair_density(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    bins: int = DEFAULT_BINS,
    extremes: DataFrame | None = None,
) -> DataFrame:
    """Compute a 2D histogram for each feature pair, omitting empty cells.

    Only rows where all features are finite are counted. The input is scanned only once if
    ``extremes`` provides each group's ``minima`` and ``maxima`` over those rows.
    """
    df = filter_finite(df, features)
    binned = skew_aware_join(
        df, _feature_ranges(df, keys, features, "_range", extremes), keys
    ).select(
        *keys,
        *(
            bin_number(
                F.col(f), F.col(f"{f}_range.low"), F.col(f"{f}_range.high"), bins
            ).alias(f)
            for f in features
        ),
    )
    pairs = (
        F.struct(
            F.lit(a).alias("feature_a"),
            F.lit(b).alias("feature_b"),
            F.col(a).alias("bin_a"),
            F.col(b).alias("bin_b"),
        )
        for a, b in combinations_with_replacement(features, 2)
    )
    # Pre-aggregate on the full grid so that cells, rather than input rows, are exploded per pair.
    return (
        binned.groupBy(*keys, *features)
        .count()
        .select(*keys, "count", F.inline(F.array(*pairs)))
        .groupBy(*keys, "feature_a", "feature_b", "bin_a", "bin_b")
        .agg(F.sum("count").alias("n"))
    )


def drift(
    history: DataFrame,
    live: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Measure drift between each group's historical and live values, from 0 (same) to 1 (disjoint).

    ``distance`` is the total variation distance over the historical bins, plus underflow and
    overflow bins for out-of-range live values. ``value_col`` must be finite in both tables.
    """
    value = F.col(value_col)
    low = F.col("_low")
    high = F.col("_high")
    ranges = history.groupBy(*keys).agg(
        F.min(value_col).alias("_low"), F.max(value_col).alias("_high")
    )
    combined = history.select(
        *keys, value_col, F.lit(False).alias("is_live")
    ).unionByName(live.select(*keys, value_col, F.lit(True).alias("is_live")))
    bin_no = (
        F.when(value < low, 0)
        .when(value > high, bins + 1)
        .otherwise(bin_number(value, low, high, bins))
    )

    def count_live_rows(target_bin: int) -> Column:
        return F.sum(F.when(F.col("bin_no") == target_bin, F.col("live")).otherwise(0))

    def add_abs_diff(acc: Column, counts: Column) -> Column:
        diff = counts["history"] / F.col("history_rows") - counts["live"] / F.col(
            "live_rows"
        )
        return acc + F.abs(diff)

    return (
        skew_aware_join(combined, ranges, keys)
        .groupBy(*keys, bin_no.alias("bin_no"))
        .agg(
            F.count_if(~F.col("is_live")).alias("history"),
            F.count_if("is_live").alias("live"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("history").alias("history_rows"),
            F.sum("live").alias("live_rows"),
            count_live_rows(0).alias("below_range"),
            count_live_rows(bins + 1).alias("above_range"),
            F.sort_array(F.collect_list(F.struct("history", "live"))).alias("_bins"),
        )
        .filter("history_rows > 0 and live_rows > 0")
        .withColumn(
            "distance",
            F.least(F.aggregate("_bins", F.lit(0.0), add_abs_diff) / 2, F.lit(1.0)),
        )
        .drop("_bins")
    )


def _feature_ranges(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    suffix: str,
    extremes: DataFrame | None = None,
) -> DataFrame:
    """Return each feature's range per group, using precomputed ``extremes`` if provided."""

    def lookup_range(index: int) -> Column:
        return _range(F.col("minima")[index], F.col("maxima")[index])

    def compute_range(name: str) -> Column:
        return _range(F.min(finite_or_null(name)), F.max(finite_or_null(name)))

    if extremes is not None:
        return extremes.select(
            *keys, *(lookup_range(i).alias(f + suffix) for i, f in enumerate(features))
        )
    return df.groupBy(*keys).agg(
        *(compute_range(name).alias(name + suffix) for name in features)
    )


def _range(min_value: Column, max_value: Column) -> Column:
    """Build a ``low``/``high`` struct, padding a zero-width range by 0.5 on each side."""
    margin = F.when(min_value == max_value, 0.5).otherwise(0.0)
    return F.struct(
        (min_value - margin).alias("low"), (max_value + margin).alias("high")
    )
