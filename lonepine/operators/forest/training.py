"""Train one forest per group from a bounded pool of candidate rows.

A non-skewed group uses all its rows as the pool. A forest samples at most ``trees * sample_size``
distinct rows regardless of group size, so a skewed group is prefiltered to the rows that can be
sampled before it is shuffled. Prefiltering is only an optimization and does not change the forest.

When there are fewer forests than tasks, one task draws a forest's samples and other tasks build
ranges of its trees in parallel. This does not change the result either.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from copy import copy
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lonepine.operators.forest.growth import NODE_FIELDS, grow, height_limit
from lonepine.operators.forest.model import (
    TREE_FIELDS,
    Forests,
    Unpacker,
    pack_trees,
    row_indices_by_key,
)
from lonepine.operators.forest.params import Features, ForestParams
from lonepine.operators.forest.sampling import (
    sample_queue_positions,
    queue_prefix_fraction,
    build_queue_prefix,
    is_in_queue_prefix,
    row_seeds,
)
from lonepine.operators.skew import (
    SHORT_LIST,
    WEIGHT,
    TableFunction,
    skew_aware_join,
    get_group_count_and_skew,
    map_groups,
    row_weight,
    split_skewed,
    tally,
    union_all,
)
from lonepine.session import shuffle_partitions

COPIES = "_copies"
POPULATION = "_population"

# Bounds on sampled values per task. Below the minimum, a task is not worth its startup cost.
# The maximum is needed because a task builds all of its trees at once.
FEWEST_VALUES_PER_RANGE = 1 << 12
MOST_VALUES_PER_RANGE = 1 << 21

RANGE_FIELDS = "_first_tree int, _seeds binary, _samples binary"


class TrainingSet:
    """Reusable training data for fitting one forest per group of ``keys``.

    Rows without valid features are excluded, and row order does not matter. ``weight`` optionally
    names a column of frequency weights. Skewed groups are aggregated by feature values before
    prefiltering; passing a unique ``id_column`` avoids that shuffle.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        features: Features,
        weight: str | None = None,
        id_column: str | None = None,
    ):
        self.rows = rows
        self.keys = tuple(keys)
        self.features = features
        self.group_count, self.crowded = get_group_count_and_skew(rows, keys)
        self.id_column = id_column
        self._weigh(weight)

    def reweighted(self, weight: str) -> TrainingSet:
        """Return a copy using another weight column. A weight of 0 excludes a row from training."""
        other = copy(self)
        other._weigh(weight)
        return other

    def fit(
        self, params: ForestParams = ForestParams(), first_tree: int = 0
    ) -> FittedForests:
        """Fit the forests, starting at ``first_tree`` if the earlier trees already exist."""
        trainer = ForestTrainer(
            self.keys, self.features, params, self.id_column, first_tree
        )
        return FittedForests(self, trainer)

    def shipment_for(self, forests: Forests) -> tuple[DataFrame, Unpacker]:
        """Return the cogroup payload and unpacker for scoring the training rows.

        If ``forests`` were fitted on these rows, non-skewed groups need no separate pool.
        """
        if (
            not isinstance(forests, FittedForests)
            or forests.training.rows is not self.rows
        ):
            return forests.shipment()
        trainer = forests.grower
        weight = forests.training.weight

        def unpack(pool: pa.Table, group: pa.Table) -> pa.Table | None:
            return trainer.grow(pool) if pool.num_rows else trainer.grow(group, weight)

        return forests.training.thinned(forests.params), unpack

    def thinned(self, params: ForestParams) -> DataFrame:
        """Return the prefiltered sampling pools of the skewed groups."""
        if self._large is None:
            return self.ordinary.limit(0)
        trainer = ForestTrainer(self.keys, self.features, params, self.id_column)
        return self._large.mapInArrow(trainer.thin, self._large.schema)

    def _weigh(self, weight: str | None) -> None:
        keys = self.keys
        features = self.features
        id_cols = [self.id_column] if self.id_column else []
        feature_cols = [
            F.col(c) if features.vector_size else F.col(c).cast("double")
            for c in features.columns
        ]
        valid_df = self.rows.where(features.usable() & (row_weight(weight) > 0))
        valid_df = valid_df.select(
            *keys,
            *id_cols,
            *feature_cols,
            row_weight(weight).cast("long").alias(COPIES),
        )
        self.weight, (self.ordinary, skewed_df) = weight, split_skewed(
            valid_df, keys, self.crowded
        )
        if skewed_df is not None:
            if not id_cols:
                skewed_df = tally(skewed_df, [*keys, *features.columns], COPIES)
                skewed_df = skewed_df.withColumnRenamed(WEIGHT, COPIES)
            skewed_df = skew_aware_join(
                skewed_df,
                skewed_df.groupBy(*keys).agg(F.sum(COPIES).alias(POPULATION)),
                keys,
            )
        self._large = skewed_df


class FittedForests(Forests):
    """Forests that are built lazily from their sampling pools.

    A pool is usually smaller than its trees and produces them deterministically, so the pool is
    shuffled and the trees are built in the task that needs them. Forests that are used more than
    once should be persisted with :meth:`stored` instead.
    """

    def __init__(self, training: TrainingSet, grower: ForestTrainer):
        pools_df = union_all([training.ordinary, training.thinned(grower.params)])
        super().__init__(
            pools_df, training.keys, training.features, grower.params.standard
        )
        self.training = training
        self.grower = grower
        self.params = grower.params

    def nodes(self) -> DataFrame:
        return self._grown(lambda nodes: nodes, NODE_FIELDS)

    def trees(self) -> DataFrame:
        return self._grown(pack_trees, TREE_FIELDS)

    def ranges_per_forest(self) -> int:
        """Return the number of tasks per forest, balancing parallelism against task size."""
        num_trees = self.params.trees - self.grower.first_tree
        num_values = num_trees * self.params.sample_size * self.features.width
        available_tasks = shuffle_partitions(self.source.sparkSession) // max(
            1, self.training.group_count
        )
        target_tasks = min(available_tasks, num_values // FEWEST_VALUES_PER_RANGE)
        return min(
            num_trees, max(target_tasks, math.ceil(num_values / MOST_VALUES_PER_RANGE))
        )

    def shipment(self) -> tuple[DataFrame, Unpacker]:
        if not self.keys:
            return super().shipment()
        trainer = self.grower
        return self.source, lambda pool, _: (
            trainer.grow(pool) if pool.num_rows else None
        )

    def node_bound(self) -> int:
        num_groups = self.training.group_count
        if num_groups > SHORT_LIST:
            num_groups = self.groups().count()
        return (
            num_groups
            * self.params.trees
            * (2 << height_limit(self.params.sample_size))
        )

    def tree_bound(self) -> int:
        return self.params.trees

    def samples(self) -> DataFrame:
        """Return each tree's sampled rows, numbered by ``draw_no`` in ascending ID order."""
        if self.training.id_column is None:
            raise ValueError("only rows with an id_column can be listed")
        columns = [self.training.id_column, *self.features.columns]
        index_fields = StructType.fromDDL("tree_no int, draw_no int")
        schema = StructType([*index_fields, *self.source.select(*columns).schema])
        list_samples = partial(self.grower.list_samples, columns=columns)
        return map_groups(self.source, self.keys, list_samples, schema)

    def _grown(self, transform: TableFunction, fields: str) -> DataFrame:
        trainer = self.grower
        keys = self.keys
        num_ranges = self.ranges_per_forest()
        if num_ranges <= 1:
            return map_groups(
                self.source, keys, lambda pool: transform(trainer.grow(pool)), fields
            )
        ranges_df = map_groups(
            self.source, keys, partial(trainer.draw_ranges, num_ranges), RANGE_FIELDS
        )
        return map_groups(
            ranges_df,
            keys,
            lambda tree_range: transform(trainer.grow_range(tree_range)),
            fields,
            ["_first_tree"],
        )


@dataclass(frozen=True)
class ForestTrainer:
    """Samples one group's pool and builds its trees within a task."""

    keys: tuple[str, ...]
    features: Features
    params: ForestParams
    id_column: str | None = None
    first_tree: int = 0

    def grow(self, pool: pa.Table, weight: str | None = COPIES) -> pa.Table | None:
        """Build the group's node table, or return None if it has no valid rows."""
        sampled = self._sample(pool, weight)
        return sampled and self._grow(*sampled, self.first_tree)

    def draw_ranges(self, num_ranges: int, pool: pa.Table) -> pa.Table:
        """Serialize the trees' samples and seeds into ``num_ranges`` rows of ``RANGE_FIELDS``."""
        samples, seeds = self._sample(pool, COPIES)
        tree_ranges = np.array_split(np.arange(len(seeds)), num_ranges)
        return pa.table(
            {
                "_first_tree": [self.first_tree + trees[0] for trees in tree_ranges],
                "_seeds": [seeds[trees].tobytes() for trees in tree_ranges],
                "_samples": [samples[trees].tobytes() for trees in tree_ranges],
            }
        )

    def grow_range(self, tree_range: pa.Table) -> pa.Table:
        """Build the node table for one row returned by :meth:`draw_ranges`."""
        (row,) = tree_range.to_pylist()
        seeds = np.frombuffer(row["_seeds"], np.uint64)
        samples = np.frombuffer(row["_samples"]).reshape(
            len(seeds), -1, self.features.width
        )
        return self._grow(samples, seeds, row["_first_tree"])

    def thin(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of distinct rows that know their group's population, those that trees can draw."""
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            for indices in row_indices_by_key(rows, self.keys).values():
                group = rows.take(indices)
                seeds = row_seeds(self._randomness(group)[0], self._identities(group))
                fraction = self._head_share(group[POPULATION][0].as_py())
                yield from group.filter(
                    is_in_queue_prefix(seeds, group[COPIES].to_numpy(), fraction)
                ).to_batches()

    def list_samples(self, pool: pa.Table, columns: list[str]) -> pa.Table:
        pool = pool.sort_by(columns[0])
        sample_indices, _ = self._draw(
            pool, np.arange(pool.num_rows), pool[COPIES].to_numpy()
        )
        tree_no, draw_idx = np.indices(sample_indices.shape, dtype=np.int32)
        sampled = pool.select(columns).take(np.sort(sample_indices).ravel())
        index_cols = [tree_no.ravel(), draw_idx.ravel() + 1]
        return pa.table(
            [*index_cols, *sampled.columns], names=["tree_no", "draw_no", *columns]
        )

    def _sample(
        self, pool: pa.Table, weight: str | None
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the sampled points and the seed for each tree to be built."""
        points = self.features.matrix(pool) + 0.0
        copies = pool[weight].to_numpy() if weight else np.ones(len(points), np.int64)
        valid_indices = np.flatnonzero(np.isfinite(points).all(axis=1) & (copies > 0))
        if len(valid_indices) == 0:
            return None
        sample_indices, seeds = (
            array[self.first_tree :]
            for array in self._draw(pool, valid_indices, copies)
        )
        return points[sample_indices], seeds

    def _grow(
        self, samples: np.ndarray, seeds: np.ndarray, first_tree: int
    ) -> pa.Table:
        nodes = grow(
            samples, seeds, height_limit(samples.shape[1]), self.params.standard
        )
        return nodes.set_column(
            0, "tree_no", [nodes["tree_no"].to_numpy() + first_tree]
        )

    def _draw(
        self, pool: pa.Table, valid_indices: np.ndarray, copies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each tree's sample, as row indices into ``pool``, and its seed."""
        row_keys = self._identities(pool)
        order = valid_indices[np.lexsort(row_keys[valid_indices].T)]
        is_new_key = np.r_[
            True, (row_keys[order[1:]] != row_keys[order[:-1]]).any(axis=1)
        ]
        distinct_indices = order[is_new_key]
        copies = np.add.reduceat(
            copies[order].astype(np.int64), np.flatnonzero(is_new_key)
        )
        original_population = (
            pool[POPULATION][0].as_py() if POPULATION in pool.column_names else None
        )
        population = original_population or int(copies.sum())

        queue_seed, rng = self._randomness(pool)
        seeds = row_seeds(queue_seed, row_keys[distinct_indices])
        queue = distinct_indices[
            build_queue_prefix(seeds, copies, self._head_share(population))
        ]
        sample_size = min(self.params.sample_size, population)
        positions, tree_seeds = sample_queue_positions(
            rng, population, self.params.trees, sample_size
        )
        return queue[positions], tree_seeds

    def _identities(self, pool: pa.Table) -> np.ndarray:
        """Return each row's key: its hashed ID, or else its features with -0.0 normalized to 0.0."""
        if self.id_column:
            return pd.util.hash_array(pool[self.id_column].to_numpy())[:, None]
        return self.features.matrix(pool) + 0.0

    def _head_share(self, population: int) -> float:
        return queue_prefix_fraction(
            self.params.trees * self.params.sample_size, population
        )

    def _randomness(self, pool: pa.Table) -> tuple[int, np.random.Generator]:
        """Derive the queue seed and tree RNG from the group key, seed, sample size and variant."""
        group_key = [str(pool[key][0].as_py()) for key in self.keys]
        seed_material = repr(
            (self.params.seed, self.params.sample_size, self.params.variant, group_key)
        )
        rng = np.random.default_rng(
            list(hashlib.sha256(seed_material.encode()).digest())
        )
        return rng.bit_generator.random_raw(), rng
