"""Input readers and detector settings shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lonepine.ml import IsolationForestModel
from lonepine.operators.bars import (
    INTERVAL_MINUTES,
    LOOKBACK_DAYS,
    get_bar_requests,
    create_symbols_df,
    get_watchlist_symbols,
)
from lonepine.operators.cleaning import drop_invalid_rows
from lonepine.operators.forest.model import Forests
from lonepine.operators.forest.params import Features, ForestParams
from lonepine.operators.forest.scoring import (
    ScoreSpec,
    baseline_paths,
    score,
    apply_score_specs,
)
from lonepine.operators.forest.training import TrainingSet
from lonepine.operators.labels import (
    Spans,
    flag_highest_scores,
    score_ranges,
    with_path_ranges,
)
from lonepine.sources.files import SharedPath
from lonepine.sources.forest_store import ForestStore
from lonepine.sources.scratch import materialize
from lonepine.sources.tables import SYMBOL, read_table

BAR_ID_COLUMNS = ("bar_id", "symbol", "ts")
BAR_ORDER = ("ts", "bar_id")
MAIN_RESULT_COLUMNS = ("avg_path_length", "anomaly_score", "anomaly_label")
MAIN_PATH_RANGE = {"main_span": "avg_path_length"}

# OHLC prices are highly correlated, so the detectors use only the opening price.
OPEN = Features(("open",))
MAIN_PARAMS = ForestParams(trees=100, sample_size=512)

EMBEDDING = Features(("embedding",), vector_size=64)

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000

# Feature columns for each kind of saved forest, in feature index order.
SAVED_FEATURES = {
    "main": OPEN,
    "baseline": OPEN,
    "wide": Features(("open", "high", "low", "close")),
}


def read_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily bars, dropping rows with null, NaN or infinite values."""
    return drop_invalid_rows(read_table(spark, data_dir, "daily_bars"))


def read_clean_opens(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the ID, symbol, any extra ``columns`` and opening price of the clean daily bars."""
    return read_clean_bars(spark, data_dir).select("bar_id", "symbol", *columns, "open")


def resolve_symbols(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] | None
) -> DataFrame:
    """Return the distinct ``symbols``, defaulting to those on the watchlist."""
    if symbols is None:
        return get_watchlist_symbols(read_table(spark, data_dir, "watchlist"))
    return create_symbols_df(spark, symbols)


def resolve_bar_requests(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] | None,
    lookback: str | None,
    bar_interval: str | None,
) -> DataFrame:
    """Build bar requests from the watchlist, applying any overrides from the caller."""
    if lookback not in (None, *LOOKBACK_DAYS) or bar_interval not in (
        None,
        *INTERVAL_MINUTES,
    ):
        raise ValueError(
            f"lookbacks are {[*LOOKBACK_DAYS]}, intervals {[*INTERVAL_MINUTES]}"
        )
    overrides = {"lookback": lookback, "bar_interval": bar_interval}
    if symbols is None:
        watchlist = read_table(spark, data_dir, "watchlist")
        overrides = {name: value for name, value in overrides.items() if value}
    else:
        watchlist = create_symbols_df(spark, symbols)
    return get_bar_requests(
        watchlist.withColumns({name: F.lit(value) for name, value in overrides.items()})
    )


def per_symbol_training_set(bars: DataFrame, weight: str | None = None) -> TrainingSet:
    """Build a training set for fitting one forest per symbol on the opening price."""
    return TrainingSet(bars, SYMBOL, OPEN, weight)


def fresh_baseline(training: TrainingSet, seed: int) -> Forests:
    """Fit standard isolation forests as a baseline, independent of the main forests."""
    return training.fit(
        ForestParams(trees=100, sample_size=256, seed=seed, variant="standard")
    )


def fit_and_label_baseline(
    training: TrainingSet, seed: int, *further: ScoreSpec, spans: Spans = None
) -> DataFrame:
    """Fit a new baseline and use it to label the training rows.

    The ``further`` score specs are computed in the same pass, and their path length ranges
    (``spans``) in the same aggregation.
    """
    baseline = fresh_baseline(training, seed)
    scored = materialize(
        apply_score_specs(training.rows, baseline_paths(baseline), *further)
    )
    return flag_highest_scores(scored, baseline, weight=training.weight, spans=spans)


def ensure_baseline_labels(
    training: TrainingSet, seed: int, *further: ScoreSpec, spans: Spans
) -> DataFrame:
    """Like :func:`fit_and_label_baseline`, but reuse the ``baseline_label`` column if present."""
    if not existing_baseline_columns(training.rows):
        return fit_and_label_baseline(training, seed, *further, spans=spans)
    return with_path_ranges(
        materialize(apply_score_specs(training.rows, *further)), training.keys, spans
    )


def existing_baseline_columns(rows: DataFrame) -> list[str]:
    """Return ``["baseline_label"]`` if an upstream stage added that column, else an empty list."""
    return [name for name in rows.columns if name == "baseline_label"]


def load_saved_forests(
    spark: SparkSession, data_dir: str, kind: str, features: Features | None = None
) -> Forests:
    """Load each symbol's saved forest of the given kind, optionally overriding its features."""
    nodes = read_table(spark, data_dir, "saved_trees").filter(F.col("forest") == kind)
    return Forests(nodes, SYMBOL, features or SAVED_FEATURES[kind])


def load_main_forests(
    spark: SparkSession, data_dir: str, model_dir: str | None, features: Features = OPEN
) -> Forests:
    """Load the forests from ``model_dir``, or the saved main forests if it is None.

    ``model_dir`` is a training or tuning job's output directory, or its ``forests`` subdirectory.
    """
    if model_dir is None:
        return load_saved_forests(spark, data_dir, "main", features)
    tuned_model_path, forests_path = (
        SharedPath(spark, model_dir) / name for name in ("model", "forests")
    )
    if tuned_model_path.exists():
        forests = IsolationForestModel.load(str(tuned_model_path)).forests
    else:
        forests = ForestStore(
            spark, str(forests_path if forests_path.exists() else model_dir)
        ).load()
    if (forests.keys, forests.features, forests.standard) != (SYMBOL, OPEN, False):
        raise ValueError(f"{model_dir} does not hold main forests on the opening price")
    return Forests(forests.source, SYMBOL, features)


def history_score_ranges(history: DataFrame, forests: Forests) -> DataFrame:
    """Compute each symbol's historical raw score range, used to scale the scores of new prices."""
    return materialize(score_ranges(score(history, forests), SYMBOL))
