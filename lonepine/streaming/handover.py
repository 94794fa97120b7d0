"""Training and scoring pipeline whose runs share state only through a forest store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lonepine.operators.forest.params import ForestParams
from lonepine.operators.labels import label_unscaled, scale_scores, score_ranges
from lonepine.plans.common import MAIN_PARAMS, OPEN, load_main_forests
from lonepine.plans.saved_scoring import model_transform
from lonepine.plans.training import fit_forest
from lonepine.sources.forest_store import ForestStore
from lonepine.sources.results import ResultFolder
from lonepine.sources.scratch import output_folder
from lonepine.sources.tables import SYMBOL, stream_table
from lonepine.streaming.scoring import store_scored_polls


def model_handover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    params: ForestParams = MAIN_PARAMS,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save forests, then use the saved forests to score the history and live polls.

    If ``model_dir`` is set, training is skipped and an earlier run's forests are used. Scores are
    written to ``scored_history`` and ``scored_polls``, and their union is returned, scaled to the
    historical score range. As in the standalone jobs, historical bars are labelled by scaled score
    and live bars by raw score.
    """
    folder = output_folder(spark, output_dir, "handover")
    if model_dir is None:
        model_dir = folder
        if ForestStore(spark, f"{folder}/forests", OPEN).version == 0:
            fit_forest(spark, data_dir, folder, params)

    results = ResultFolder(
        spark, folder, {"input": str(data_dir), "model": str(model_dir)}
    )
    history_scores = results.table(
        "scored_history",
        lambda: model_transform(spark, data_dir, model_dir).dropna(subset="raw_score"),
    )
    polls = stream_table(spark, data_dir, "poll_bars")
    live_scores = store_scored_polls(
        polls, load_main_forests(spark, data_dir, model_dir), folder
    ).run(every)
    live_scores = label_unscaled(
        scale_scores(live_scores, score_ranges(history_scores, SYMBOL), SYMBOL)
    )

    score_cols = [
        "avg_path_length",
        "raw_score",
        "anomaly_score as scaled_score",
        "anomaly_label",
    ]
    common_cols = ["ts", "symbol", "open", *score_cols]
    return history_scores.selectExpr(
        "'history' as source", "bar_id as source_id", *common_cols
    ).union(
        live_scores.selectExpr("'live' as source", "poll_id as source_id", *common_cols)
    )
