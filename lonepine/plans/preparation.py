"""Jobs that preprocess the daily bars for modelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lonepine.operators import cleaning
from lonepine.plans.common import BAR_ID_COLUMNS
from lonepine.sources.tables import BAR_VALUES, PRICES, SYMBOL, read_table


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bars that have no null or NaN in any column."""
    return cleaning.drop_incomplete(read_table(spark, data_dir, "daily_bars"))


def select_features(
    spark: SparkSession, data_dir: str, features: Sequence[str] = PRICES
) -> DataFrame:
    """Build the model feature table from the key and feature columns of each clean bar."""
    bars = read_table(spark, data_dir, "daily_bars")
    return cleaning.select_features(bars, BAR_ID_COLUMNS, features)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign about 80% of the bars to training and the rest to testing."""
    bars = read_table(spark, data_dir, "daily_bars").select(*BAR_ID_COLUMNS)
    return cleaning.assign_split(bars, ["bar_id"])


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and the bars that cleaning would drop, by symbol and column."""
    return cleaning.count_missing_values(
        read_table(spark, data_dir, "daily_bars"), SYMBOL, BAR_VALUES
    )
