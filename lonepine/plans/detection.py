"""Batch detection jobs that fit a model and score the same table."""

from __future__ import annotations

from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lonepine.functions.scores import is_flagged
from lonepine.operators.agreement import agreement, anomalies_by_detector
from lonepine.operators.bars import deduplicate_trades
from lonepine.operators.cleaning import drop_invalid_rows, cleaning_counts
from lonepine.operators.forest.params import Features, ForestParams
from lonepine.operators.forest.scoring import (
    baseline_paths,
    mean_path,
    score_and_persist_forests,
    apply_score_specs,
)
from lonepine.operators.labels import (
    flag_highest_scores,
    label_by_path_range,
    train_and_detect,
    train_and_detect_repeated,
)
from lonepine.operators.skew import union_all
from lonepine.plans.common import (
    BAR_ID_COLUMNS,
    EMBEDDING,
    MAIN_PARAMS,
    MAIN_RESULT_COLUMNS,
    MAIN_PATH_RANGE,
    OPEN,
    read_clean_bars,
    read_clean_opens,
    fresh_baseline,
    per_symbol_training_set,
    fit_and_label_baseline,
)
from lonepine.session import run_concurrently
from lonepine.sources.forest_store import ForestStore
from lonepine.sources.results import ResultFolder
from lonepine.sources.scratch import materialize, output_folder, scratch_scope
from lonepine.sources.tables import PRICES, SYMBOL, read_table


def train_and_score(
    spark: SparkSession, data_dir: str, params: ForestParams = MAIN_PARAMS
) -> DataFrame:
    """Detect anomalous event values using a single forest for the whole table."""
    events = drop_invalid_rows(read_table(spark, data_dir, "events")).select(
        "event_id", "value"
    )
    labelled = train_and_detect_repeated(events, [], Features(("value",)), params)
    return labelled.select(*events.columns, *MAIN_RESULT_COLUMNS)


def tick_detection(
    spark: SparkSession, data_dir: str, params: ForestParams = ForestParams()
) -> DataFrame:
    """Flag mistyped trade prices using one forest per symbol."""
    trades = materialize(
        deduplicate_trades(read_table(spark, data_dir, "trade_ticks"), ["ts"])
    )
    labelled = train_and_detect_repeated(trades, SYMBOL, Features(("price",)), params)
    return labelled.select(*trades.columns, *MAIN_RESULT_COLUMNS)


def multi_feature_detection(
    spark: SparkSession, data_dir: str, params: ForestParams = MAIN_PARAMS
) -> DataFrame:
    """Flag bars that are multivariate outliers across their OHLC prices."""
    bars = read_clean_bars(spark, data_dir).select(*BAR_ID_COLUMNS, *PRICES)
    labelled = train_and_detect(
        bars, SYMBOL, Features(PRICES), params, "bar_id", keep_features=False
    )
    return labelled.select(*BAR_ID_COLUMNS, *MAIN_RESULT_COLUMNS)


def vector_detection(
    spark: SparkSession, data_dir: str, params: ForestParams = ForestParams()
) -> DataFrame:
    """Flag anomalous embeddings. Vectors that are not 64 finite numbers are kept but not scored."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", EMBEDDING.usable().alias("usable"), "embedding"
    )
    labelled = train_and_detect(
        vectors, [], EMBEDDING, params, "vec_id", keep_features=False
    )
    return labelled.select("vec_id", "usable", *MAIN_RESULT_COLUMNS)


def contamination_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the most anomalous 1% of each symbol's bars using the standard isolation forest."""
    bars = read_clean_opens(spark, data_dir)
    return fit_and_label_baseline(
        per_symbol_training_set(bars), MAIN_PARAMS.seed
    ).selectExpr(
        *bars.columns,
        "baseline_path as avg_path_length",
        "baseline_score as anomaly_score",
        "cutoff",
        "baseline_label as anomaly_label",
    )


def remove_anomalies_and_refit(
    spark: SparkSession,
    data_dir: str,
    params: ForestParams = MAIN_PARAMS,
    passes: int = 3,
) -> DataFrame:
    """Iteratively drop flagged bars and refit, so extreme outliers do not mask milder ones."""
    remaining = read_clean_opens(spark, data_dir)
    pass_results = []
    for pass_index in range(passes):
        pass_params = replace(params, seed=params.seed + pass_index)
        labelled = train_and_detect(remaining, SYMBOL, OPEN, pass_params)
        pass_results.append(labelled.withColumn("round_no", F.lit(pass_index + 1)))
        remaining = labelled.filter(~is_flagged()).select(*remaining.columns)
    return union_all(pass_results).select(
        "bar_id", "round_no", "symbol", "open", *MAIN_RESULT_COLUMNS
    )


def detect_and_compare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: ForestParams = MAIN_PARAMS,
) -> DataFrame:
    """Run the main batch job: label each symbol's history with both detectors and compare them."""
    output_path = output_folder(spark, output_dir, "detection")
    results = ResultFolder(
        spark, output_path, {"input": str(data_dir), **asdict(params)}
    )
    bars = read_table(spark, data_dir, "daily_bars")
    return write_detection(bars, results, params)["scored_bars"]


def write_detection(
    bars: DataFrame, results: ResultFolder, params: ForestParams
) -> dict[str, DataFrame]:
    """Write the ``forests`` store and the detection tables, and return the tables by name."""
    write_cleaning_counts = partial(
        results.tables, cleaning=lambda: cleaning_counts(bars, SYMBOL)
    )
    write_comparison = partial(
        _train_and_compare,
        drop_invalid_rows(bars).select(*BAR_ID_COLUMNS, "open"),
        results,
        params,
    )
    with scratch_scope():
        cleaning, comparison = run_concurrently(
            bars.sparkSession, write_cleaning_counts, write_comparison
        )
    return cleaning | comparison


def _train_and_compare(
    opens: DataFrame, results: ResultFolder, params: ForestParams
) -> dict[str, DataFrame]:
    """Fit, score and persist the forests in one pass. A resumed run reuses the saved forests."""
    store = ForestStore(opens.sparkSession, f"{results.path}/forests", OPEN)
    training_set = per_symbol_training_set(opens)
    baseline = fresh_baseline(training_set, params.seed)

    def score_with_saved_forests() -> DataFrame:
        return materialize(
            apply_score_specs(opens, baseline_paths(baseline), mean_path(store.load()))
        )

    def add_labels(scored: DataFrame) -> DataFrame:
        flagged = flag_highest_scores(scored, baseline, spans=MAIN_PATH_RANGE)
        columns = [
            *opens.columns,
            *MAIN_RESULT_COLUMNS,
            "baseline_score",
            "baseline_label",
        ]
        return label_by_path_range(flagged, F.col("main_span")).select(*columns)

    write_tables = partial(
        results.tables_from,
        scored_bars=lambda bars: bars,
        agreement=lambda bars: agreement(bars, SYMBOL),
        anomalies=lambda bars: anomalies_by_detector(bars).select(
            *opens.columns, "detector"
        ),
    )
    if store.version:
        return write_tables(lambda: add_labels(score_with_saved_forests()))
    scored, forests = score_and_persist_forests(
        training_set.fit(params), baseline_paths(baseline)
    )
    steps = partial(write_tables, partial(add_labels, scored)), partial(
        store.save, forests
    )
    return run_concurrently(opens.sparkSession, *steps)[0]
