"""Jobs that train and persist isolation forests."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lonepine.functions.times import utc_year
from lonepine.ml import BaselineForest, IsolationForest
from lonepine.ml.stage import fit_and_save_if_absent
from lonepine.operators.bars import (
    normalize_bar_versions,
    current_versions,
    filter_by_symbols,
)
from lonepine.operators.cleaning import drop_invalid_rows, filter_finite
from lonepine.operators.forest.model import node_depth
from lonepine.operators.forest.params import ForestParams
from lonepine.operators.forest.training import TrainingSet
from lonepine.operators.forest.whole_trees import grow_whole_trees
from lonepine.operators.labels import DEFAULT_CONTAMINATION
from lonepine.operators.skew import union_all
from lonepine.plans.common import (
    MAIN_PARAMS,
    MAIN_RESULT_COLUMNS,
    OPEN,
    read_clean_bars,
    read_clean_opens,
    per_symbol_training_set,
    load_saved_forests,
)
from lonepine.sources.files import SharedPath
from lonepine.sources.forest_store import ForestStore
from lonepine.sources.results import ResultFolder
from lonepine.sources.scratch import materialize, output_folder
from lonepine.sources.tables import BAR_VALUES, PRICES, SYMBOL, read_table


def tree_subsamples(
    spark: SparkSession, data_dir: str, params: ForestParams = ForestParams()
) -> DataFrame:
    """Return the bars sampled for each tree in each symbol's forest."""
    training_set = TrainingSet(
        read_clean_bars(spark, data_dir), SYMBOL, OPEN, id_column="bar_id"
    )
    return training_set.fit(params).samples()


def grow_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one isolation tree per symbol and year on the four price columns of all clean bars."""
    group_keys = ["symbol", "sample_year"]
    bars = read_clean_bars(spark, data_dir).withColumn("sample_year", utc_year("ts"))
    return grow_whole_trees(bars, group_keys, PRICES).select(
        *group_keys,
        "node_no",
        node_depth().alias("depth"),
        F.get(F.lit(list(PRICES)), "feature_no").alias("feature"),
        "threshold",
        "node_size",
    )


def fit_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: ForestParams = MAIN_PARAMS,
) -> DataFrame:
    """Train one forest per symbol, save it to the ``forests`` store and return the stored nodes."""
    store = ForestStore(
        spark, f"{output_folder(spark, output_dir, 'fit')}/forests", OPEN
    )
    store.save(per_symbol_training_set(read_clean_bars(spark, data_dir)).fit(params))
    nodes = store.load().nodes().withColumn("depth", node_depth())
    return nodes.select(
        "symbol", "tree_no", "node_no", "depth", "threshold", "node_size"
    )


def refit_updated_symbols(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: ForestParams = MAIN_PARAMS,
) -> DataFrame:
    """Retrain the symbols that have bar updates and summarize every forest in the store.

    The store is initialized from the saved main forests, and ``outcome`` is relative to those.
    """
    saved_forests = load_saved_forests(spark, data_dir, "main")
    store = ForestStore(
        spark, f"{output_folder(spark, output_dir, 'refit')}/forests", OPEN
    )
    if store.version == 0:
        store.save(saved_forests)

    updates = read_table(spark, data_dir, "bar_updates")
    updated_symbols = updates.select("symbol").distinct()
    history = filter_by_symbols(
        read_table(spark, data_dir, "daily_bars"), updated_symbols
    )
    current_bars = current_versions(
        normalize_bar_versions(history).unionByName(normalize_bar_versions(updates))
    )
    opens = materialize(
        filter_finite(current_bars, BAR_VALUES).select("symbol", "open")
    )
    store.save(per_symbol_training_set(opens).fit(params))

    training_counts = opens.groupBy("symbol").agg(F.count("*").alias("training_rows"))
    existing_symbols = (
        saved_forests.nodes()
        .select("symbol", F.lit(True).alias("had_forest"))
        .distinct()
    )
    outcome = (
        F.when(F.col("training_rows").isNull(), "kept")
        .when(F.col("had_forest"), "replaced")
        .otherwise("added")
    )
    return (
        store.load()
        .nodes()
        .groupBy("symbol")
        .agg(
            F.count_distinct("tree_no").cast("int").alias("trees"),
            F.max("node_size").alias("sample_size"),
            F.count("*").alias("nodes"),
        )
        .join(training_counts, "symbol", "left")
        .join(existing_symbols, "symbol", "left")
        .withColumn("outcome", outcome)
        .select("symbol", "outcome", "training_rows", "trees", "sample_size", "nodes")
    )


def estimator_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the detector in an ML pipeline, save and reload it, and label the bar updates.

    If ``output_dir`` already contains a ``model``, it is reused without refitting.
    """
    model_path = (
        SharedPath(spark, output_folder(spark, output_dir, "estimator")) / "model"
    )
    pipeline = Pipeline(stages=[IsolationForest(groupCols=["symbol"])])
    fit_and_save_if_absent(
        model_path, lambda: pipeline.fit(read_clean_bars(spark, data_dir))
    )
    updates = _read_update_opens(spark, data_dir)
    return (
        PipelineModel.load(str(model_path))
        .transform(updates)
        .select(*updates.columns, *MAIN_RESULT_COLUMNS)
    )


def baseline_fit_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contamination: float = DEFAULT_CONTAMINATION,
) -> DataFrame:
    """Fit and save the baseline with its cutoffs, then reload it to label history and updates.

    If ``output_dir`` already contains a ``model``, it is reused without refitting, so later
    updates are labelled using the first run's cutoffs. Symbols without a cutoff get nulls.
    """
    folder = output_folder(spark, output_dir, "baseline")
    model_path = (
        ResultFolder(spark, folder, {"contamination": contamination}).path / "model"
    )
    history = read_clean_opens(spark, data_dir, "ts")
    pipeline = Pipeline(
        stages=[BaselineForest(groupCols=["symbol"], contamination=contamination)]
    )
    fit_and_save_if_absent(model_path, lambda: pipeline.fit(history))

    sources = {
        "history": history,
        "update": materialize(_read_update_opens(spark, data_dir)),
    }
    bars = union_all(
        df.toDF("source_id", *df.columns[1:]).select(F.lit(name).alias("source"), "*")
        for name, df in sources.items()
    )
    return PipelineModel.load(str(model_path)).transform(bars)


def _read_update_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    updates = drop_invalid_rows(read_table(spark, data_dir, "bar_updates"))
    return updates.select("update_id", "symbol", "ts", "open").distinct()
