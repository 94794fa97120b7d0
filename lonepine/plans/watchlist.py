"""End-to-end pipeline for the requested symbols, from profiling through the parameter sweep."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lonepine.operators.bars import filter_by_symbols
from lonepine.operators.forest.params import ForestParams
from lonepine.operators.polls import polled_opens, score_batch
from lonepine.plans.common import MAIN_PARAMS, resolve_symbols
from lonepine.plans.detection import write_detection
from lonepine.plans.evaluation import ParamGrid, write_holdout, write_sweep
from lonepine.plans.profiling import write_profile
from lonepine.session import run_concurrently
from lonepine.sources.forest_store import ForestStore
from lonepine.sources.results import ResultFolder
from lonepine.sources.scratch import materialize, output_folder
from lonepine.sources.tables import read_table


def watchlist_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    symbols: Sequence[str] | None = None,
    params: ForestParams = MAIN_PARAMS,
    grid: ParamGrid = ParamGrid(),
) -> DataFrame:
    """Profile, train, label, score the polls and evaluate; return one manifest row per symbol.

    ``symbols`` overrides the watchlist. The requested history is snapshotted first, so a run
    resumed with the same ``output_dir`` uses the same bars and writes only the missing outputs.
    Symbols without valid bars are reported and do not block the others.
    """
    resolved_symbols = resolve_symbols(spark, data_dir, symbols)
    if params.standard:
        raise ValueError(
            "the standard forest is the baseline; it cannot be the main detector too"
        )
    settings = {
        "input": str(data_dir),
        "symbols": symbols,
        **asdict(params),
        **asdict(grid),
    }
    results = ResultFolder(
        spark, output_folder(spark, output_dir, "watchlist"), settings
    )

    requested_symbols = results.table("symbols", lambda: resolved_symbols)
    history = results.table(
        "history",
        lambda: filter_by_symbols(
            read_table(spark, data_dir, "daily_bars"), requested_symbols
        ),
    )
    _, detection_tables = run_concurrently(
        spark,
        lambda: write_profile(history, results),
        lambda: write_detection(history, results, params),
    )

    def score_polls() -> DataFrame:
        polls = filter_by_symbols(
            read_table(spark, data_dir, "poll_bars"), requested_symbols
        )
        forests = ForestStore(spark, f"{results.path}/forests").load()
        scored = score_batch(materialize(polled_opens(polls).distinct()), forests)
        return scored.dropna(subset="raw_score")

    scored_polls, _, _ = run_concurrently(
        spark,
        lambda: results.table("scored_polls", score_polls),
        lambda: write_holdout(detection_tables["scored_bars"], results, params),
        lambda: write_sweep(
            detection_tables["scored_bars"], results, grid, params.seed
        ),
    )
    return results.table(
        "manifest",
        lambda: _build_manifest(requested_symbols, detection_tables, scored_polls),
    )


def _build_manifest(
    requested_symbols: DataFrame,
    detection_tables: dict[str, DataFrame],
    scored_polls: DataFrame,
) -> DataFrame:
    poll_counts = scored_polls.groupBy("symbol").agg(F.count("*").alias("live_rows"))
    has_clean_rows = F.col("clean_rows") > 0
    status = (
        F.when(has_clean_rows, "done")
        .when(F.col("all_rows") > 0, "no_clean_rows")
        .otherwise("no_history")
    )
    count_columns = ["live_rows", "flagged", "baseline_flagged", "matching"]
    return (
        requested_symbols.join(detection_tables["cleaning"], "symbol", "left")
        .join(detection_tables["agreement"], "symbol", "left")
        .join(poll_counts, "symbol", "left")
        .fillna(0)
        .select(
            "symbol",
            status.alias("status"),
            F.col("all_rows").alias("history_rows"),
            "clean_rows",
            *(
                F.when(has_clean_rows, F.col(name)).alias(name)
                for name in count_columns
            ),
        )
    )
