"""Convert path lengths to anomaly labels using each detector's rule.

The main detector min-max scales raw scores to [0, 1] and flags the upper half of that range. The
baseline flags a fixed fraction of each group (the contamination). Both rules scan the scored rows
twice, so the input should be materialized.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lonepine.functions.scores import (
    DEFAULT_THRESHOLD,
    label_when,
    raw_score,
    scaled_score,
    threshold_label,
)
from lonepine.functions.values import TOLERANCE
from lonepine.operators.forest.model import Forests
from lonepine.operators.forest.params import Features, ForestParams
from lonepine.operators.forest.scoring import (
    mean_path_and_extremes,
    score,
    apply_score_specs,
)
from lonepine.operators.forest.training import TrainingSet
from lonepine.operators.quantiles import quantiles
from lonepine.operators.skew import (
    WEIGHT,
    skew_aware_join,
    get_all_and_skewed_groups,
    row_weight,
    tally,
)
from lonepine.sources.scratch import materialize

DEFAULT_CONTAMINATION = 0.01
SCORE_COLUMNS = ("avg_path_length", "raw_score", "anomaly_score", "anomaly_label")

Spans = Mapping[str, Column | str] | None


def label_unscaled(
    scored: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``raw_score`` and an ``anomaly_label`` based on that unscaled score.

    At the default threshold this flags only rows that are isolated in one split on average.
    """
    raw = raw_score()
    return scored.withColumns(
        {"raw_score": raw, "anomaly_label": threshold_label(raw, threshold)}
    )


def score_ranges(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``min_raw_score`` and ``max_raw_score`` per group."""
    return scored.groupBy(*keys).agg(
        raw_score(F.max("avg_path_length")).alias("min_raw_score"),
        raw_score(F.min("avg_path_length")).alias("max_raw_score"),
    )


def label_in_range(
    scored: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Replace the score range columns with ``raw_score``, ``anomaly_score`` and ``anomaly_label``."""
    scaled = scaled_score(
        F.col("raw_score"), F.col("min_raw_score"), F.col("max_raw_score")
    )
    return (
        scored.withColumn("raw_score", raw_score())
        .withColumn("anomaly_score", scaled)
        .withColumn("anomaly_label", threshold_label("anomaly_score", threshold))
        .drop("min_raw_score", "max_raw_score")
    )


def scale_scores(
    scored: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Scale and label scores using per-group ``ranges``. Groups without a range get nulls."""
    return label_in_range(skew_aware_join(scored, ranges, keys, "left"), threshold)


def normalize_scores(
    scored: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Min-max scale and label scores within each group."""
    return scale_scores(scored, score_ranges(scored, keys), keys, threshold)


def label_path_columns(
    scored: DataFrame, keys: Sequence[str], labels: Mapping[str, str]
) -> DataFrame:
    """Add only the :func:`normalize_scores` labels, for several path length columns at once.

    The threshold is converted to a path length once per group, leaving one comparison per row.
    """
    thresholds = (
        _path_length_threshold(F.min(path), F.max(path)).alias(label)
        for label, path in labels.items()
    )
    label_exprs = {
        label: label_when(F.col(path) <= F.col(label)) for label, path in labels.items()
    }
    return skew_aware_join(
        scored, scored.groupBy(*keys).agg(*thresholds), keys
    ).withColumns(label_exprs)


def with_path_ranges(scored: DataFrame, keys: Sequence[str], spans: Spans) -> DataFrame:
    """Add a per-group range struct for each path column in ``spans``, without computing cutoffs."""
    path_bounds = scored.groupBy(*keys).agg(
        *(_path_range(p).alias(name) for name, p in spans.items())
    )
    ranges = path_bounds.groupBy(*keys).agg(
        *(_span(F.col(name)).alias(name) for name in spans)
    )
    return skew_aware_join(scored, ranges, keys, "left")


def label_by_path_range(scored: DataFrame, path_range: Column) -> DataFrame:
    """Scale and label scores using a range struct added by :func:`flag_highest_scores`."""
    bounds = {name: path_range[name] for name in ("min_raw_score", "max_raw_score")}
    return label_in_range(scored.withColumns(bounds))


def path_range_label(path_length: Column, path_range: Column) -> Column:
    """Return only the label that :func:`label_by_path_range` would assign."""
    return label_when(path_length <= path_range["longest_flagged"])


def _path_length_threshold(shortest: Column, longest: Column) -> Column:
    low = raw_score(longest)
    high = raw_score(shortest)
    return F.when(
        low < high, -F.log2(low + DEFAULT_THRESHOLD * (high - low))
    ).otherwise(-1.0)


def detect(
    df: DataFrame,
    forests: Forests,
    within: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
    keep_features: bool = True,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Score and label every row, scaling per combination of forest keys and ``within`` columns.

    The scored rows are materialized, so prefer ``keep_features=False`` for wide feature sets.

    Callers that read the result only once can pass ``sizes``, row counts per forest key that cover
    at least the rows in ``df``. If no group is skewed, each group is then scaled in the task that
    scores it and nothing is materialized.
    """
    keys = forests.keys
    drop_cols = () if keep_features else forests.features.columns

    def materialize_and_normalize(scored: DataFrame) -> DataFrame:
        return normalize_scores(
            materialize(scored.drop(*drop_cols)), [*keys, *within], threshold
        )

    if sizes is None or within:
        return materialize_and_normalize(score(df, forests))
    all_groups, skewed_groups = get_all_and_skewed_groups(df, keys, sizes=sizes)
    if skewed_groups is not None:
        # Processing the skewed groups separately would evaluate ``df`` twice.
        return materialize_and_normalize(
            score(df, forests, (all_groups, skewed_groups))
        )
    scored = apply_score_specs(
        df, mean_path_and_extremes(forests), groups=(all_groups, None)
    )
    bounds = {
        "min_raw_score": raw_score("_longest"),
        "max_raw_score": raw_score("_shortest"),
    }
    with_bounds = scored.withColumns(bounds).drop("_shortest", "_longest", *drop_cols)
    return label_in_range(with_bounds, threshold)


def train_and_detect(
    df: DataFrame,
    keys: Sequence[str],
    features: Features,
    params: ForestParams = ForestParams(),
    id_column: str | None = None,
    keep_features: bool = True,
) -> DataFrame:
    """Fit a forest per group and use it to label the training rows."""
    forests = TrainingSet(df, keys, features, id_column=id_column).fit(params)
    return detect(df, forests, keep_features=keep_features)


def train_and_detect_repeated(
    df: DataFrame,
    keys: Sequence[str],
    features: Features,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Fit and label like :func:`train_and_detect`, scoring each distinct value only once.

    Intended for features with many duplicates, such as trade prices.
    """
    join_keys = [*keys, *features.columns]
    value_counts = tally(df, join_keys)
    labelled = detect(
        value_counts, TrainingSet(value_counts, keys, features, WEIGHT).fit(params)
    )
    return skew_aware_join(df, labelled.drop(WEIGHT), join_keys)


def flag_highest_scores(
    scored: DataFrame,
    forests: Forests,
    contamination: float = DEFAULT_CONTAMINATION,
    accuracy: int | None = None,
    weight: str | None = None,
    spans: Spans = None,
) -> DataFrame:
    """Add ``baseline_score``, a per-group ``cutoff`` and ``baseline_label`` (-1 above the cutoff).

    The score follows Liu, Ting and Zhou (2008) and is derived from ``relative_path``. The cutoff
    is exact unless ``accuracy`` is set, in which case it is an approximate quantile.

    With exact cutoffs on a single feature, ``weight`` can name a row count column, and the same
    aggregation computes the ranges of the path columns in ``spans`` for :func:`label_by_path_range`.
    """
    scored = scored.withColumn("baseline_score", raw_score("relative_path")).drop(
        "relative_path"
    )
    cutoffs_df = cutoffs(
        scored, forests, "baseline_score", 1 - contamination, accuracy, weight, spans
    )
    scored = skew_aware_join(scored, cutoffs_df, forests.keys, "left")
    above_cutoff = F.col("baseline_score") > F.col("cutoff")
    return scored.withColumn("baseline_label", label_when(above_cutoff))


def flag_shortest_paths(
    scored: DataFrame,
    forests: Forests,
    contamination: float = DEFAULT_CONTAMINATION,
    weight: str | None = None,
    spans: Spans = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply the baseline rule directly to ``baseline_path``, for forests of unknown sample size.

    Cutoffs and ranges are computed per combination of forest keys and ``within`` columns.
    """
    cutoffs_df = cutoffs(
        scored, forests, "baseline_path", contamination, None, weight, spans, within
    )
    scored = skew_aware_join(scored, cutoffs_df, [*forests.keys, *within], "left")
    below_cutoff = F.col("baseline_path") < F.col("cutoff") - TOLERANCE
    return scored.withColumn("baseline_label", label_when(below_cutoff))


def cutoffs(
    scored: DataFrame,
    forests: Forests,
    value_col: str,
    fraction: float,
    accuracy: int | None = None,
    weight: str | None = None,
    spans: Spans = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's ``cutoff`` as the ``fraction`` quantile of a forest output column."""
    if not 0 < fraction < 1:
        raise ValueError("contamination must lie between 0 and 1")
    keys, spans = [*forests.keys, *within], spans or {}
    if forests.features.width == 1 and not accuracy:
        # A single-feature forest is a step function, so its size bounds the percentile buffer.
        value_counts = scored.groupBy(*keys, value_col).agg(
            F.sum(row_weight(weight)).alias(WEIGHT),
            *(_path_range(path).alias(name) for name, path in spans.items()),
        )
        cutoffs_df = value_counts.groupBy(*keys).agg(
            F.percentile(value_col, fraction, F.col(WEIGHT)).alias("cutoff"),
            *(_span(F.col(name)).alias(name) for name in spans),
        )
    elif weight is None and not spans:
        cutoffs_df = quantiles(
            scored, keys, [value_col], {"cutoff": fraction}, accuracy
        )
    else:
        raise ValueError(
            "weights and spans need exact cut-offs of forests on one feature"
        )
    return cutoffs_df.select(*keys, "cutoff", *spans)


def _path_range(path_length: Column | str) -> Column:
    return F.struct(
        F.min(path_length).alias("shortest"), F.max(path_length).alias("longest")
    )


def _span(path_bounds: Column) -> Column:
    """Aggregate a group's score range and path length threshold.

    The powers and logarithm are evaluated here, once per group rather than once per row.
    """
    shortest = F.min(path_bounds["shortest"])
    longest = F.max(path_bounds["longest"])
    return F.struct(
        raw_score(longest).alias("min_raw_score"),
        raw_score(shortest).alias("max_raw_score"),
        _path_length_threshold(shortest, longest).alias("longest_flagged"),
    )
