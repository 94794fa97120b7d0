"""Check physical plans for shuffle counts, predicate pushdown, column pruning and repeated scans."""

import re

import pytest

from lonepine.operators.forest.params import ForestParams
from lonepine.operators.forest.scoring import mean_path, apply_score_specs
from lonepine.plans import history, preparation, profiling, saved_scoring
from lonepine.plans.common import read_clean_opens, per_symbol_training_set
from tests.support import physical_plan


def count_shuffles(plan):
    return len(re.findall(r"Exchange (hash|range|Single|RoundRobin)", plan))


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (preparation.select_features, 0),
        (preparation.train_test_split, 0),
        (history.bars_history, 0),
        (profiling.standardize, 0),
        (saved_scoring.path_lengths, 0),
        (saved_scoring.train_test_overlay, 0),
        (history.latest_bar, 1),
        (profiling.correlation_matrix, 1),
        (profiling.describe_approx, 1),
        (saved_scoring.top_anomalies, 1),
        (preparation.missing_value_report, 2),
        (saved_scoring.forest_audit, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_shuffle_counts(spark, odd_dir, job, expected):
    plan = physical_plan(job(spark, odd_dir))
    assert count_shuffles(plan) == expected
    assert not re.search("BatchEvalPython|Cartesian|NestedLoop", plan)


def test_cleaning_filters_are_pushed_down(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    pushed_filters = physical_plan(preparation.select_features(spark, odd_dir)).split(
        "PushedFilters"
    )[1]
    assert (
        "LessThan(open,Infinity)" in pushed_filters
        and "IsNotNull(volume)" in pushed_filters
    )


def test_prunes_unused_columns(spark, odd_dir):
    plan = physical_plan(saved_scoring.tick_anomaly_scores(spark, odd_dir))
    assert "ReadSchema: struct<tick_id:bigint,symbol:string,price:double>" in plan


def test_multiple_forests_train_and_score_in_one_scan(spark, odd_dir):
    training_set = per_symbol_training_set(read_clean_opens(spark, odd_dir))
    score_specs = (
        mean_path(training_set.fit(ForestParams(seed=n)), f"path_{n}") for n in range(3)
    )
    assert (
        physical_plan(apply_score_specs(training_set.rows, *score_specs)).count(
            "FileScan"
        )
        == 1
    )
