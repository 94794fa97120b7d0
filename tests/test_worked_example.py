"""Tests for jobs that use saved forests, against hand-computed results for one synthetic symbol.

The main forest's two trees give these path lengths:

    open   below 10   10 to 12   12 to 30   from 30
    paths    1, 2       3, 2       3, 3      2, 1

The historical open prices 5, 11, 15, 25, 35, 40 therefore have mean path lengths
1.5, 2.5, 3, 3, 1.5, 1.5 and scaled scores 1, 0.2265, 0, 0, 1, 1. The baseline's single tree
isolates only open prices below 8 at the root split.
"""

from datetime import timedelta
from math import nan

import pytest

from lonepine.plans import comparison, nightly, saved_scoring
from tests.odd_tables import SESSION_START, write_table
from tests.support import run_selected_jobs

MIDDLE_SCALED_SCORE = (2**-2.5 - 2**-3) / (2**-1.5 - 2**-3)


def make_tree_nodes(forest, tree_no, splits, feature=0):
    """Build a tree's node rows from a map of node ID to split threshold, with one sample per leaf."""

    def count_samples(node):
        return (
            count_samples(2 * node) + count_samples(2 * node + 1)
            if node in splits
            else 1
        )

    node_ids = {1, *(2 * node + side for node in splits for side in (0, 1))}
    return [
        (
            "X",
            forest,
            tree_no,
            n,
            feature if n in splits else -1,
            splits.get(n),
            count_samples(n),
        )
        for n in node_ids
    ]


def bar(day_offset, price):
    return (
        SESSION_START + timedelta(day_offset),
        price,
        price,
        price,
        price,
        1,
        0.0,
        0.0,
    )


@pytest.fixture(scope="module")
def worked_results(request, spark, tmp_path_factory):
    tables = {
        "saved_trees": make_tree_nodes("main", 0, {1: 10.0, 3: 30.0, 6: 20.0})
        + make_tree_nodes("main", 1, {1: 30.0, 2: 12.0, 5: 18.0})
        + make_tree_nodes("baseline", 0, {1: 8.0, 3: 22.0})
        + make_tree_nodes("wide", 0, {1: 10.0, 3: 30.0}, feature=3),
        "daily_bars": [
            (i, "X", *bar(i, x))
            for i, x in enumerate([5.0, 11.0, 15.0, 25.0, 35.0, 40.0, nan])
        ],
        "bar_updates": [
            (0, "X", SESSION_START, *bar(0, 16.0)),
            (1, "X", SESSION_START, *bar(9, 2.0)),
        ],
        "trade_ticks": [
            (i, "X", SESSION_START, SESSION_START, x, 1)
            for i, x in enumerate([4.0, 15.0, 15.0, None])
        ],
        "poll_bars": [(7, "X", SESSION_START, *bar(20, 5.0))],
        "bar_faults": [(0, 0, "mistyped"), (1, 0, None), (2, 2, "mistyped")],
        "tick_faults": [],
    }
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return run_selected_jobs(request, spark, str(data_dir))


# Expected column values for each job, with rows sorted by the listed columns.
EXPECTED = {
    saved_scoring.forest_audit: {
        "forest": ["baseline", "main", "wide"],
        "trees": [1, 2, 1],
        "nodes": [5, 14, 5],
    },
    saved_scoring.path_lengths: {
        "tree_no": [0] * 6 + [1] * 6,
        "bar_id": [0, 1, 2, 3, 4, 5] * 2,
        "end_node": [2, 12, 12, 13, 7, 7, 4, 4, 10, 11, 3, 3],
        "path_length": [1, 3, 3, 3, 2, 2, 2, 2, 3, 3, 1, 1],
    },
    saved_scoring.tick_anomaly_scores: {
        "tick_id": [0, 1, 2, 3],
        "raw_score": [2**-1.5, 0.125, 0.125, None],
    },
    saved_scoring.model_transform: {
        "bar_id": [0, 1, 2, 3, 4, 5, 6],
        "anomaly_score": [1, MIDDLE_SCALED_SCORE, 0, 0, 1, 1, None],
        "anomaly_label": [-1, 1, 1, 1, -1, -1, None],
    },
    saved_scoring.wide_model_transform: {
        "update_id": [0, 1],
        "avg_path_length": [2, 1],
        "anomaly_label": [1, -1],
    },
    saved_scoring.top_anomalies: {
        "place": [1, 2, 3, 4, 5, 6],
        "bar_id": [0, 4, 5, 1, 2, 3],
    },
    saved_scoring.anomaly_episodes: {
        "episode_no": [1, 2],
        "bars": [1, 2],
        "max_open": [5, 40],
    },
    saved_scoring.anomaly_share_by_day: {"flagged_pct": [0, 0, 0, 100, 100, 100]},
    saved_scoring.alert_price_bands: {
        "band_no": [1, 2],
        "price_from": [None, 30],
        "price_to": [10, None],
    },
    saved_scoring.train_test_overlay: {"status": ["history"] * 7 + ["normal"]},
    saved_scoring.contamination_approx: {
        "n": [3],
        "path_cutoff": [1.02],
        "flagged": [1],
    },
    comparison.attach_labels: {
        "bar_id": [0, 1, 2, 3, 4, 5, 6],
        "anomaly_label": [-1, 1, 1, 1, 1, 1, None],
    },
    comparison.labelled_preview: {
        "seq": [1, 2, 3, 4, 5, 6, 7],
        "anomaly_label": [-1, 1, 1, 1, 1, 1, None],
    },
    comparison.filter_anomalies: {
        "detector": ["baseline", "main", "main", "main"],
        "open": [5, 5, 35, 40],
    },
    comparison.align_labels: {
        "bar_id": [0, 1, 2, 3, 4, 5],
        "agrees": [True] * 4 + [False] * 2,
    },
    comparison.label_agreement: {"n": [6], "matching": [4], "differing_pct": [100 / 3]},
    comparison.detector_confusion: {
        "main_only": [2],
        "neither": [3],
        "flag_precision": [1 / 3],
        "flag_recall": [1],
    },
    comparison.threshold_sweep: {
        "cutoff_pct": list(range(5, 100, 5)),
        "flagged": [4] * 4 + [3] * 15,
    },
    comparison.tree_count_convergence: {
        "trees": [1, 2],
        "flagged": [1, 3],
        "changed": [2, 0],
        "mean_path": [14 / 6, 13 / 6],
    },
    comparison.box_versus_forest: {"forest_only": [3], "box_only": [0], "neither": [3]},
    comparison.detection_quality: {
        "source": ["bars", "bars", "ticks", "ticks"],
        "detector": ["baseline", "main"] * 2,
        "flag_precision": [1, 1 / 3, 0, 0],
        "flag_recall": [0.5, 0.5, None, None],
    },
    nightly.alerts_refresh: {
        "new_open": [2, 16, 35, 40],
        "outcome": ["raised", "withdrawn", "standing", "standing"],
    },
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_output_matches_hand_computed_values(worked_results, job):
    result = (
        worked_results[job]
        .result()
        .sort_by([(column, "ascending") for column in EXPECTED[job]])
    )
    for column, expected_values in EXPECTED[job].items():
        assert result[column].to_pylist() == pytest.approx(expected_values), column
