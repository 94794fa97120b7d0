"""Jobs that evaluate the reliability of newly trained detectors."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lonepine.functions.scores import is_flagged, raw_score
from lonepine.functions.times import utc_year
from lonepine.functions.values import all_of
from lonepine.operators.agreement import agreement, count_where, weighted_mean
from lonepine.operators.cleaning import assign_split
from lonepine.operators.forest.backtest import walk_forward
from lonepine.operators.forest.model import Forests
from lonepine.operators.forest.params import ForestParams
from lonepine.operators.forest.scoring import (
    mean_path,
    mean_paths_by_tree_count,
    score_and_persist_forests,
    apply_score_specs,
)
from lonepine.operators.labels import (
    label_by_path_range,
    label_path_columns,
    label_in_range,
    normalize_scores,
    path_range_label,
)
from lonepine.operators.skew import (
    WEIGHT,
    skew_aware_join,
    materialize_small_table,
    tally,
    union_all,
)
from lonepine.plans.common import (
    BAR_ID_COLUMNS,
    MAIN_PARAMS,
    MAIN_RESULT_COLUMNS,
    OPEN,
    read_clean_opens,
    existing_baseline_columns,
    per_symbol_training_set,
    ensure_baseline_labels,
)
from lonepine.sources.forest_store import ForestStore
from lonepine.sources.results import ResultFolder
from lonepine.sources.scratch import materialize, output_folder
from lonepine.sources.tables import SYMBOL


@dataclass(frozen=True)
class GridCell:
    """One parameter combination in a sweep, with the names of its result columns."""

    trees: int
    subsample: int

    def column(self, prefix: str) -> str:
        return f"{prefix}_{self.trees}_{self.subsample}"

    def as_struct(self) -> Column:
        return F.struct(
            *(F.lit(value).alias(name) for name, value in asdict(self).items()),
            F.col(self.column("path")).alias("path"),
            F.col(self.column("label")).alias("anomaly_label"),
        )


@dataclass(frozen=True)
class ParamGrid:
    """The grid of tree counts and sample sizes for a parameter sweep."""

    tree_counts: tuple[int, ...] = (50, 100, 150, 200)
    sample_sizes: tuple[int, ...] = (256, 512, 1024)

    def __post_init__(self) -> None:
        for name, values in asdict(self).items():
            valid = all(isinstance(value, int) and value >= 1 for value in values)
            if not values or not valid or len(set(values)) < len(values):
                raise ValueError(f"{name} must be distinct whole numbers of at least 1")

    def cells(self) -> list[GridCell]:
        return [
            GridCell(*pair) for pair in product(self.tree_counts, self.sample_sizes)
        ]

    def columns(self, prefix: str) -> list[str]:
        return [cell.column(prefix) for cell in self.cells()]


def holdout_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: ForestParams = MAIN_PARAMS,
) -> DataFrame:
    """Train on 80% of each symbol's bars and compare with the baseline on both splits."""
    output_path = output_folder(spark, output_dir, "holdout")
    results = ResultFolder(
        spark, output_path, {"input": str(data_dir), **asdict(params)}
    )
    tables = write_holdout(read_clean_opens(spark, data_dir), results, params)
    join_keys = ["symbol", "split"]
    agreement_rates = tables["holdout_agreement"].select(*join_keys, "matching_pct")
    return skew_aware_join(tables["holdout_bars"], agreement_rates, join_keys)


def write_holdout(
    bars: DataFrame, results: ResultFolder, params: ForestParams
) -> dict[str, DataFrame]:
    """Write the holdout tables for clean bars.

    The baseline (all bars) and the forest (training split only) are fitted and applied in one pass.
    """

    def label_splits() -> DataFrame:
        opens = bars.select(
            "bar_id", "symbol", "open", *existing_baseline_columns(bars)
        )
        with_split = assign_split(opens, ["bar_id"], seed=params.seed)
        is_train = F.col("split") == "train"
        path_length = F.col("avg_path_length")
        full_dataset = per_symbol_training_set(
            with_split.withColumn("trains", is_train.cast("long"))
        )
        forests = full_dataset.reweighted("trains").fit(params)
        spans = {
            "train_span": F.when(is_train, path_length),
            "test_span": F.when(~is_train, path_length),
        }
        scored = ensure_baseline_labels(
            full_dataset, params.seed, mean_path(forests), spans=spans
        )
        split_span = F.when(is_train, F.col("train_span")).otherwise(F.col("test_span"))
        return label_by_path_range(scored, split_span).select(
            "bar_id", "symbol", "open", "split", *MAIN_RESULT_COLUMNS, "baseline_label"
        )

    return results.tables_from(
        label_splits,
        holdout_bars=lambda labelled: labelled,
        holdout_agreement=lambda labelled: agreement(labelled, ["symbol", "split"]),
    )


def parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: ParamGrid = ParamGrid(),
    seed: int = MAIN_PARAMS.seed,
) -> DataFrame:
    """Compare each symbol's detector with the baseline for every parameter combination."""
    output_path = output_folder(spark, output_dir, "sweep")
    results = ResultFolder(
        spark, output_path, {"input": str(data_dir), "seed": seed, **asdict(grid)}
    )
    return write_sweep(read_clean_opens(spark, data_dir, "ts"), results, grid, seed)[
        "sweep"
    ]


def write_sweep(
    bars: DataFrame, results: ResultFolder, grid: ParamGrid, seed: int
) -> dict[str, DataFrame]:
    """Write the sweep tables for clean bars. Only flagged prices are joined back to their bars."""
    input_bars, bars, price_keys = (
        bars,
        bars.select(*BAR_ID_COLUMNS, "open"),
        ["symbol", "open"],
    )
    label_columns = grid.columns("label")
    cell_structs = F.array(*(cell.as_struct() for cell in grid.cells()))

    def compare_with_baseline(labelled: DataFrame) -> DataFrame:
        # Pre-aggregate prices with identical labels before exploding to one row per grid cell.
        path_aggs = (
            weighted_mean(column, WEIGHT).alias(column)
            for column in grid.columns("path")
        )
        grouped = labelled.groupBy("symbol", "baseline_label", *label_columns)
        aggregated = grouped.agg(*path_aggs, F.sum(WEIGHT).alias(WEIGHT))
        exploded = aggregated.select(
            "symbol", WEIGHT, "baseline_label", F.inline(cell_structs)
        )
        group_keys = ["symbol", "trees", "subsample"]
        avg_path = weighted_mean("path", WEIGHT)
        metric_columns = [
            "flagged",
            "baseline_flagged",
            "both_flagged",
            "matching",
            "matching_pct",
        ]
        comparison = agreement(
            exploded, group_keys, WEIGHT, avg_path.alias("mean_path")
        )
        return comparison.select(*group_keys, "n", "mean_path", *metric_columns)

    def get_anomalies_by_cell(labelled: DataFrame) -> DataFrame:
        # Filtering on this predicate would make the optimizer infer a constraint per label subset.
        any_flagged = ~all_of(~is_flagged(column) for column in label_columns)
        flagged = labelled.select(
            *price_keys, F.inline(F.when(any_flagged, cell_structs))
        ).filter(is_flagged())
        return bars.join(flagged, price_keys).select(
            *bars.columns, "trees", "subsample"
        )

    def get_baseline_anomalies(labelled: DataFrame) -> DataFrame:
        flagged = labelled.filter(is_flagged("baseline_label"))
        return bars.join(flagged, price_keys, "left_semi").select(*bars.columns)

    return results.tables_from(
        lambda: _label_grid(
            tally(input_bars, [*price_keys, *existing_baseline_columns(input_bars)]),
            grid,
            seed,
        ),
        sweep=compare_with_baseline,
        sweep_flags=get_anomalies_by_cell,
        sweep_baseline_flags=get_baseline_anomalies,
    )


def _label_grid(weighted_prices: DataFrame, grid: ParamGrid, seed: int) -> DataFrame:
    """Add ``baseline_label`` and each grid cell's path length and label to weighted prices.

    One forest is fitted per sample size; smaller tree counts reuse its first N trees.
    """
    training_set = per_symbol_training_set(weighted_prices, WEIGHT)
    score_specs = (
        mean_paths_by_tree_count(
            training_set.fit(ForestParams(max(grid.tree_counts), sample_size, seed)),
            {
                GridCell(num_trees, sample_size).column("path"): num_trees
                for num_trees in grid.tree_counts
            },
        )
        for sample_size in grid.sample_sizes
    )
    spans = dict(zip(grid.columns("span"), grid.columns("path")))
    label_exprs = (
        path_range_label(F.col(path), F.col(span)) for span, path in spans.items()
    )
    scored = ensure_baseline_labels(training_set, seed, *score_specs, spans=spans)
    return scored.withColumns(dict(zip(grid.columns("label"), label_exprs)))


def grow_until_stable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    step: ForestParams = replace(MAIN_PARAMS, trees=50),
    most_trees: int = 200,
) -> DataFrame:
    """Add trees to each symbol's forest until at most 0.1% of labels change, up to ``most_trees``.

    Returns one row per symbol and tree count, and saves the final forests to the ``forests``
    store. Each iteration fits and scores only the new trees, and only for symbols that have not
    converged. Each final forest is identical to a single fit with its stored parameters.
    """
    store = ForestStore(
        spark, f"{output_folder(spark, output_dir, 'growth')}/forests", OPEN
    )
    unconverged = tally(
        read_clean_opens(spark, data_dir), ["symbol", "open"]
    ).withColumns(
        {"earlier_path": F.lit(0.0), "earlier_label": F.lit(None).cast("int")}
    )
    reports, nodes = [], []
    for prev_num_trees in range(0, most_trees, step.trees):
        num_trees = min(prev_num_trees + step.trees, most_trees)
        fitted = per_symbol_training_set(unconverged, WEIGHT).fit(
            replace(step, trees=num_trees), prev_num_trees
        )
        # Score on the worker that fits the trees, so it never holds more than one symbol's trees.
        scored, forests = score_and_persist_forests(fitted)
        nodes.append(forests.nodes())
        total_path = F.col("earlier_path") * prev_num_trees + F.col(
            "avg_path_length"
        ) * (num_trees - prev_num_trees)
        scored = scored.withColumn("avg_path_length", total_path / num_trees)
        labelled = normalize_scores(scored, SYMBOL)
        reports.append(materialize(_tree_count_report(labelled, num_trees, most_trees)))
        remaining_symbols = materialize_small_table(
            reports[-1].filter("not is_final").select("symbol")
        )
        if remaining_symbols is None:
            break
        unconverged = skew_aware_join(
            labelled, remaining_symbols, SYMBOL, "left_semi"
        ).selectExpr(
            "symbol",
            "open",
            WEIGHT,
            "avg_path_length as earlier_path",
            "anomaly_label as earlier_label",
        )
    report = union_all(reports)
    param_columns = {"sample_size": F.lit(step.sample_size), "seed": F.lit(step.seed)}
    metadata = (
        report.filter("is_final").select("symbol", "trees").withColumns(param_columns)
    )
    store.save(Forests(union_all(nodes), SYMBOL, OPEN), metadata)
    return report


def _tree_count_report(
    labelled: DataFrame, num_trees: int, most_trees: int
) -> DataFrame:
    label_changed = F.col("anomaly_label") != F.col("earlier_label")
    has_converged = F.coalesce(F.col("changed") * 1000 <= F.col("n"), F.lit(False))
    return (
        labelled.groupBy("symbol")
        .agg(
            F.lit(num_trees).alias("trees"),
            F.sum(WEIGHT).alias("n"),
            weighted_mean("avg_path_length", WEIGHT).alias("mean_path"),
            count_where(is_flagged(), WEIGHT).alias("flagged"),
            F.sum(label_changed.cast("long") * F.col(WEIGHT)).alias("changed"),
        )
        .withColumn("is_final", has_converged | F.lit(num_trees == most_trees))
    )


def label_stability(
    spark: SparkSession,
    data_dir: str,
    params: ForestParams = ForestParams(),
    num_forests: int = 5,
) -> DataFrame:
    """Count how many independent forests flag each bar, to separate stable anomalies from noise."""
    bars = read_clean_opens(spark, data_dir)
    training_set = per_symbol_training_set(bars)
    label_to_path = {f"label_{i}": f"path_{i}" for i in range(num_forests)}
    score_specs = (
        mean_path(training_set.fit(replace(params, seed=params.seed + i)), path)
        for i, path in enumerate(label_to_path.values())
    )
    path_lengths = F.array(*label_to_path.values())
    # Average the offsets from the minimum to avoid rounding error when all path lengths are equal.
    total_offset = sum(
        F.col(path) - F.array_min(path_lengths) for path in label_to_path.values()
    )
    return label_path_columns(
        materialize(apply_score_specs(bars, *score_specs)), SYMBOL, label_to_path
    ).select(
        *bars.columns,
        sum(is_flagged(label).cast("int") for label in label_to_path).alias("votes"),
        F.array_min(path_lengths).alias("min_path"),
        (F.array_min(path_lengths) + total_offset / num_forests).alias("mean_path"),
        F.array_max(path_lengths).alias("max_path"),
    )


def walk_forward_detection(
    spark: SparkSession, data_dir: str, params: ForestParams = ForestParams()
) -> DataFrame:
    """Backtest live scoring: label each year's bars with a forest trained only on earlier years."""
    bars = read_clean_opens(spark, data_dir, "ts")
    scored = walk_forward(
        bars.withColumn("year", utc_year("ts")), SYMBOL, "year", OPEN, params
    )
    training_range = {
        "min_raw_score": raw_score("longest_path"),
        "max_raw_score": raw_score("shortest_path"),
    }
    labelled = label_in_range(scored.withColumns(training_range))
    return labelled.select(*bars.columns, "training_rows", *MAIN_RESULT_COLUMNS)
