"""Tests for data cleaning, train/test splitting and label agreement."""

from math import inf, nan, sqrt

import pytest
from pyspark.sql import functions as F

from lonepine.functions.scores import threshold_label
from lonepine.operators import agreement, cleaning
from lonepine.plans import preparation
from lonepine.sources.tables import read_table
from tests.support import assert_same_rows, to_sorted_pandas


def test_infinity_is_treated_as_invalid_but_not_missing(spark):
    values = [
        (1, 1.0, 1),
        (2, None, 1),
        (3, nan, 1),
        (4, 2.0, None),
        (5, inf, 1),
        (6, -inf, 1),
    ]
    df = spark.createDataFrame(values, "id int, x double, y int")
    assert list(to_sorted_pandas(cleaning.drop_incomplete(df), "id").id) == [1, 5, 6]
    assert list(to_sorted_pandas(cleaning.drop_invalid_rows(df), "id").id) == [1]


@pytest.mark.parametrize("features", [["opening"], ["symbol"], []])
def test_invalid_feature_columns_are_rejected(spark, odd_dir, features):
    with pytest.raises(ValueError, match="feature column"):
        preparation.select_features(spark, odd_dir, features)


def test_split_is_proportional_and_deterministic_per_bar(spark, sample_dir):
    split_df = preparation.train_test_split(spark, sample_dir)
    pdf = to_sorted_pandas(split_df)
    for _, group in [*pdf.groupby("symbol"), *pdf.groupby(pdf.ts.dt.year), (None, pdf)]:
        assert (
            abs((group.split == "train").sum() - 0.8 * len(group))
            <= 2 * sqrt(len(group)) + 2
        )
    subset_filter = F.col("bar_id") % 3 == 0
    resplit_df = cleaning.assign_split(
        split_df.drop("split").where(subset_filter).repartition(7), ["bar_id"]
    )
    assert_same_rows(resplit_df, split_df.where(subset_filter))


def test_anomaly_threshold_is_inclusive(spark):
    scores = spark.createDataFrame([(0.499999,), (0.5,), (None,)], "score double")
    assert [row[0] for row in scores.select(threshold_label("score")).collect()] == [
        1,
        -1,
        None,
    ]


def test_unmatched_label_counts_as_differing_but_is_not_paired(spark):
    predicted_df = spark.createDataFrame(
        enumerate([1, -1, 1, 1]), "id int, anomaly_label int"
    )
    baseline_df = spark.createDataFrame(
        enumerate([1, 1, 1]), "id int, baseline_label int"
    )
    labelled_df = agreement.attach_labels(predicted_df, baseline_df, ["id"])
    pairs = to_sorted_pandas(agreement.mark_agreement(labelled_df), "id")
    assert list(pairs.agrees) == [True, False, True]
    counts = agreement.agreement(labelled_df, []).first()
    assert (counts.matching, counts.differing, counts.matching_pct) == (2, 2, 50)


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_read_table_supports_non_parquet_formats(
    spark, sample_dir, tmp_path, file_format
):
    bars = read_table(spark, sample_dir, "daily_bars")
    bars.write.save(f"{tmp_path}/daily_bars.{file_format}", file_format)
    assert_same_rows(read_table(spark, tmp_path, "daily_bars", file_format), bars)
