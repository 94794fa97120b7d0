"""Walk-forward backtesting: score each period with a forest trained only on earlier periods."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lonepine.operators.forest.params import Features, ForestParams
from lonepine.operators.forest.scoring import score
from lonepine.operators.forest.training import ForestTrainer, TrainingSet
from lonepine.operators.forest.walk import Forest
from lonepine.operators.skew import (
    WEIGHT,
    skew_aware_join,
    find_skewed_groups,
    map_groups,
    split_skewed,
    tally,
)
from lonepine.sources.scratch import materialize

BACKTEST_FIELDS = "training_rows bigint, avg_path_length double, shortest_path double, longest_path double"


def walk_forward(
    rows: DataFrame,
    keys: Sequence[str],
    period: str,
    features: Features,
    params: ForestParams,
) -> DataFrame:
    """Score the usable rows of every period except each group's first.

    Adds ``avg_path_length``, plus ``training_rows``, ``shortest_path`` and ``longest_path``, which
    describe the period's training set. A non-skewed group is shuffled once and all its periods are
    processed in one task. A skewed group gives the same result, but each period is processed as a
    separate group.
    """
    rows = rows.filter(features.usable())
    regular, skewed = split_skewed(rows, keys, find_skewed_groups(rows, keys))
    trainer = ForestTrainer((*keys, period), features, params)
    schema = StructType(
        [*rows.drop(*keys).schema, *StructType.fromDDL(BACKTEST_FIELDS)]
    )
    scored = map_groups(regular, keys, partial(_backtest_group, grower=trainer), schema)
    return (
        scored
        if skewed is None
        else scored.unionByName(_backtest_distributed(skewed, trainer))
    )


def _backtest_group(rows: pa.Table, grower: ForestTrainer) -> pa.Table:
    *keys, period = grower.keys
    rows = rows.sort_by(period)
    points = grower.features.matrix(rows)
    period_ends = np.cumsum(np.unique(rows[period].to_numpy(), return_counts=True)[1])
    metrics = np.empty((4, rows.num_rows))
    for start, end in zip(period_ends, period_ends[1:]):
        history = rows.slice(0, start).drop_columns(period)
        train = history.append_column(period, pa.repeat(rows[period][start], start))
        paths = Forest(grower.grow(train, None), grower.params.standard).mean_path(
            points[:end]
        )
        train_paths = paths[:start]
        metrics[:, start:end] = np.broadcast_arrays(
            start, paths[start:], train_paths.min(), train_paths.max()
        )
    scored = rows.drop_columns(keys).slice(period_ends[0])
    for i, column in enumerate(metrics[:, period_ends[0] :]):
        scored = scored.append_column(f"_{i}", pa.array(column))
    return scored


def _backtest_distributed(rows: DataFrame, grower: ForestTrainer) -> DataFrame:
    model_keys = grower.keys
    features = grower.features
    cumulative = _cumulative_values_by_period(
        rows, model_keys[:-1], model_keys[-1], features.columns
    )
    training_set = TrainingSet(
        cumulative.filter(F.col(WEIGHT) > 0), model_keys, features, WEIGHT
    )
    scored = materialize(score(cumulative, training_set.fit(grower.params)))
    training_stats = (
        scored.filter(F.col(WEIGHT) > 0)
        .groupBy(*model_keys)
        .agg(
            F.sum(WEIGHT).alias("training_rows"),
            F.min("avg_path_length").alias("shortest_path"),
            F.max("avg_path_length").alias("longest_path"),
        )
    )
    period_scores = skew_aware_join(
        scored.filter("in_period").drop(WEIGHT, "in_period"), training_stats, model_keys
    )
    return skew_aware_join(rows, period_scores, [*model_keys, *features.columns])


def _cumulative_values_by_period(
    rows: DataFrame, keys: Sequence[str], period: str, columns: Sequence[str]
) -> DataFrame:
    """Return, per group and period, the distinct values seen up to and including that period.

    Each value is weighted by its row count in earlier periods. ``in_period`` flags the values
    that occur in the period itself.
    """
    value_keys = [*keys, *columns]
    counts = tally(rows, [*value_keys, period])
    periods = counts.groupBy(*keys).agg(F.collect_set(period).alias("_periods"))
    zero_counts = (
        skew_aware_join(
            counts.groupBy(*value_keys).agg(F.min(period).alias("_first")),
            periods,
            keys,
        )
        .withColumn(period, F.explode("_periods"))
        .filter(F.col(period) > F.col("_first"))
        .select(*value_keys, period, F.lit(0).alias(WEIGHT))
    )
    period_count = F.col("_rows")
    prior_count = (
        F.sum(period_count).over(Window.partitionBy(*value_keys).orderBy(period))
        - period_count
    )
    return materialize(
        counts.unionByName(zero_counts)
        .repartition(*value_keys)
        .groupBy(*value_keys, period)
        .agg(F.sum(WEIGHT).alias("_rows"))
        .select(
            *value_keys,
            period,
            prior_count.alias(WEIGHT),
            (period_count > 0).alias("in_period"),
        )
    )
