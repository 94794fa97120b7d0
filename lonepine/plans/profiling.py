"""Exploratory price profiling jobs that compute summary statistics and chart data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lonepine.functions.times import utc_date
from lonepine.functions.values import all_of, is_finite
from lonepine.operators import boxes, components, histograms, summary
from lonepine.operators.cleaning import drop_invalid_rows, filter_finite
from lonepine.operators.quantiles import unpivot_features, quantiles
from lonepine.operators.skew import WEIGHT
from lonepine.plans.common import (
    BAR_ID_COLUMNS,
    EMBEDDING,
    SKETCH_ACCURACY,
    read_clean_bars,
)
from lonepine.sources.results import ResultFolder
from lonepine.sources.scratch import materialize, output_folder
from lonepine.sources.tables import BAR_VALUES, PRICES, SYMBOL, read_table

FEATURE_KEYS = ("symbol", "feature")
MIN_MAX_COLUMNS = ("min_value", "max_value")
LINE_ITEM_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def describe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol summary statistics for the seven bar value columns."""
    return summary.describe(
        read_table(spark, data_dir, "daily_bars"), SYMBOL, BAR_VALUES
    )


def describe_whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for a large table with no grouping key to partition by."""
    return summary.describe(
        read_table(spark, data_dir, "lineitem"), [], LINE_ITEM_MEASURES
    )


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol trade statistics in a single pass, using approximate quartiles."""
    ticks = read_table(spark, data_dir, "trade_ticks")
    return summary.describe(ticks, SYMBOL, ["price", "quantity"], SKETCH_ACCURACY)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol Pearson correlations between the seven value columns of clean bars."""
    return summary.correlation_matrix(
        read_clean_bars(spark, data_dir), SYMBOL, BAR_VALUES
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol histograms of the four price columns, with 20 equal-width bins."""
    return histograms.histogram(
        read_table(spark, data_dir, "daily_bars"), SYMBOL, PRICES
    )


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20x20 histogram for each symbol and pair of price columns."""
    return histograms.pair_density(
        read_table(spark, data_dir, "daily_bars"), SYMBOL, PRICES
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per symbol and price column."""
    marked = _mark_price_outliers(read_table(spark, data_dir, "daily_bars"))
    return boxes.box_statistics(marked, FEATURE_KEYS, "value")


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices that fall outside their symbol's box plot whiskers."""
    return _select_price_outliers(
        _mark_price_outliers(read_table(spark, data_dir, "daily_bars"))
    )


def box_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trade price outliers per symbol and day, using approximate IQR fences."""
    group_keys = ["symbol", "trade_date"]
    ticks = filter_finite(read_table(spark, data_dir, "trade_ticks"), ["price"])
    prices = ticks.select("symbol", utc_date("ts").alias("trade_date"), "price")
    quartiles = quantiles(prices, group_keys, ["price"], accuracy=SKETCH_ACCURACY)
    return (
        boxes.mark_outliers(prices, quartiles, group_keys, "price")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n"),
            F.min("q1").alias("q1"),
            F.min("q3").alias("q3"),
            F.count_if(F.col("side") == "low").alias("low_outliers"),
            F.count_if(F.col("side") == "high").alias("high_outliers"),
        )
    )


def trim_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's open price range after trimming outliers until none remain."""
    trimmed = boxes.trim_outliers_iteratively(
        read_clean_bars(spark, data_dir), SYMBOL, "open"
    )
    return trimmed.withColumnsRenamed(
        {"min_value": "min_open", "max_value": "max_open"}
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the four price columns to per-symbol z-scores."""
    scaled = components.standardize(
        _read_finite_price_bars(spark, data_dir), SYMBOL, PRICES
    )
    return scaled.select(*BAR_ID_COLUMNS, *(f"z_{price}" for price in PRICES))


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each bar onto the first two principal components of its symbol's prices."""
    projected = components.project(
        _read_finite_price_bars(spark, data_dir), SYMBOL, PRICES
    )
    return projected.select(*BAR_ID_COLUMNS, "pc1", "pc2")


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first two principal components per symbol.

    If the first component explains all the variance, one price column is sufficient.
    """
    return components.principal_components(
        _read_finite_price_bars(spark, data_dir), SYMBOL, PRICES
    )


def pca_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that are outliers in the space of the first two principal components."""
    projected = components.project(
        _read_finite_price_bars(spark, data_dir), SYMBOL, PRICES
    )
    is_outlier = F.col("distance_sq") > components.OUTLIER_DISTANCE_SQ
    return projected.select(*BAR_ID_COLUMNS, "distance_sq").filter(is_outlier)


def embedding_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between the 64 embedding dimensions to find redundant ones."""
    return summary.correlation_matrix(
        _read_valid_embeddings(spark, data_dir), [], EMBEDDING
    )


def embedding_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid embedding onto the first two global principal components."""
    projected = components.project(
        _read_valid_embeddings(spark, data_dir), [], EMBEDDING
    )
    return projected.select("vec_id", "pc1", "pc2", "distance_sq")


def profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all daily bar profile tables and return a summary per symbol and price column."""
    folder = output_folder(spark, output_dir, "profile")
    results = ResultFolder(spark, folder, {"input": str(data_dir)})
    tables = write_profile(read_table(spark, data_dir, "daily_bars"), results)
    join_keys = list(FEATURE_KEYS)
    max_bin_counts = (
        tables["histograms"]
        .groupBy(join_keys)
        .agg(F.max("n").alias("fullest_bin_rows"))
    )
    open_correlations = (
        tables["correlations"]
        .filter("feature_b = 'open'")
        .selectExpr("symbol", "feature_a as feature", "correlation as corr_with_open")
    )
    return (
        tables["statistics"]
        .select(*join_keys, "n", "mean", "stddev", "median")
        .join(max_bin_counts, join_keys)
        .join(tables["boxes"].select(*join_keys, "outliers"), join_keys)
        .join(open_correlations, join_keys, "left")
    )


def write_profile(bars: DataFrame, results: ResultFolder) -> dict[str, DataFrame]:
    """Write any profile tables missing from ``results`` and return all profile tables by name."""
    finite_bars = filter_finite(bars, PRICES)

    def compute_statistics(moments: DataFrame) -> DataFrame:
        group_sizes = moments.groupBy(*SYMBOL).agg(F.sum("n").alias(WEIGHT))
        return summary.describe(bars, SYMBOL, BAR_VALUES, sizes=group_sizes)

    def compute_pair_densities(moments: DataFrame) -> DataFrame:
        return histograms.pair_density(
            bars, SYMBOL, PRICES, extremes=moments.filter("is_priced")
        )

    def compute_projections(moments: DataFrame) -> DataFrame:
        finite_moments = moments.filter("is_priced")
        return components.project(
            finite_bars, SYMBOL, PRICES, known_moments=finite_moments
        ).drop(*BAR_VALUES)

    tables = results.tables_from(
        lambda: _price_moments(bars),
        statistics=compute_statistics,
        pair_densities=compute_pair_densities,
        projections=compute_projections,
        correlations=lambda _: summary.correlation_matrix(
            drop_invalid_rows(bars), SYMBOL, BAR_VALUES
        ),
    )
    price_stats = tables["statistics"].filter(F.col("feature").isin(*PRICES))
    marked = _mark_price_outliers(bars, price_stats, MIN_MAX_COLUMNS)
    return tables | results.tables_from(
        lambda: _box_statistics_per_bin(marked),
        histograms=lambda bin_stats: histograms.histogram(
            bars, SYMBOL, PRICES, counts=bin_stats
        ),
        boxes=lambda bin_stats: boxes.merge_box_statistics(bin_stats, FEATURE_KEYS),
        box_outliers=lambda _: _select_price_outliers(marked),
    )


def _price_moments(bars: DataFrame) -> DataFrame:
    """Compute per-symbol moments, grouped by whether all four prices are finite.

    Groups with non-finite prices are included only for their row counts.
    """
    flagged = bars.withColumn("is_priced", all_of(map(is_finite, PRICES)))
    return materialize(summary.moments(flagged, [*SYMBOL, "is_priced"], PRICES))


def _box_statistics_per_bin(marked: DataFrame) -> DataFrame:
    """Compute per-bin box statistics, which roll up into both histograms and box plots."""
    binned = histograms.with_bins(marked, "value", *MIN_MAX_COLUMNS)
    return materialize(
        boxes.box_statistics(binned, [*FEATURE_KEYS, *histograms.BIN_COLUMNS], "value")
    )


def _read_finite_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_finite(read_table(spark, data_dir, "daily_bars"), PRICES)


def _read_valid_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings").filter(EMBEDDING.usable())


def _mark_price_outliers(
    bars: DataFrame,
    quartiles: DataFrame | None = None,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    prices = unpivot_features(bars, BAR_ID_COLUMNS, PRICES)
    if quartiles is None:
        quartiles = quantiles(bars, SYMBOL, PRICES)
    return boxes.mark_outliers(
        prices, quartiles, FEATURE_KEYS, "value", passthrough_columns
    )


def _select_price_outliers(marked: DataFrame) -> DataFrame:
    outliers = marked.filter("side is not null").withColumnRenamed("value", "price")
    return outliers.select("bar_id", "feature", "symbol", "ts", "price", "side")
