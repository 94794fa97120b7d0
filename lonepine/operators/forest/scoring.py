"""Score each row against its group's forests.

Forests with a small total size are broadcast, which avoids shuffling the rows. Larger ones are
cogrouped with the input rows, and skewed groups are sharded. For a stream or repeated batches, the
forests are written once to partitioned storage, and tasks fetch and cache only those they need.
With every strategy, a row without a forest or valid features gets nulls.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lonepine.operators.forest import routes
from lonepine.operators.forest.model import (
    TREE_FIELDS,
    Forests,
    PackedForests,
    PartitionedForests,
    pack_trees,
)
from lonepine.operators.forest.params import Features
from lonepine.operators.forest.shelves import tasks_can_fetch
from lonepine.operators.forest.training import FittedForests
from lonepine.operators.forest.walk import Forest
from lonepine.operators.skew import (
    skew_aware_join,
    map_groups,
    get_all_and_skewed_groups,
    split_skewed,
    tally,
)
from lonepine.session import rows_per_task
from lonepine.sources.scratch import materialize

# Output values allowed per row in a full batch. With more trees, the batch size is reduced.
VALUES_PER_ROW = 10

Measure = Callable[[Forest, np.ndarray], list]

# All groups in the input (if there are few enough to list), and the skewed groups among them.
Groups = tuple[DataFrame | None, DataFrame | None]


@dataclass(frozen=True)
class ScoreSpec:
    """Columns to compute from a set of forests. ``measure`` returns one array per field."""

    forests: Forests
    fields: str
    measure: Measure
    per_tree: bool = False


def mean_path(forests: Forests, output_col: str = "avg_path_length") -> ScoreSpec:
    """Build a spec for the path length averaged over all trees."""
    return ScoreSpec(
        forests,
        f"{output_col} double",
        lambda forest, points: [forest.mean_path(points)],
    )


def mean_path_and_extremes(forests: Forests) -> ScoreSpec:
    """Build a spec for ``avg_path_length`` and its min and max per batch of a group's rows."""
    fields = "avg_path_length double, _shortest double, _longest double"
    return ScoreSpec(forests, fields, _mean_path_and_extremes)


def mean_paths_by_tree_count(
    forests: Forests, tree_counts: Mapping[str, int]
) -> ScoreSpec:
    """Build a spec for the mean path length over the first k trees, for each named count k."""
    names, counts = zip(*sorted(tree_counts.items(), key=lambda item: item[1]))
    fields = ", ".join(f"{name} double" for name in names)
    return ScoreSpec(
        forests, fields, lambda forest, points: [*forest.mean_paths(points, counts).T]
    )


def baseline_paths(
    forests: Forests,
    output_col: str = "baseline_path",
    relative_col: str = "relative_path",
) -> ScoreSpec:
    """Build a spec for the mean path length and its ratio to the typical path length."""
    return ScoreSpec(
        forests, f"{output_col} double, {relative_col} double", _relative_paths
    )


def feature_contributions(forests: Forests) -> ScoreSpec:
    """Build a spec for each feature's contribution: ``credit_<column>``, an array for a vector.

    Each step from a node to its child attributes the drop in expected total path length to the
    split feature. Contributions sum to the expected path length at the roots minus the actual mean.
    """
    features = forests.features
    if features.vector_size is None:
        fields = ", ".join(f"`credit_{name}` double" for name in features.columns)
        return ScoreSpec(
            forests, fields, lambda forest, points: [*forest.credits(points).T]
        )
    return ScoreSpec(
        forests, f"`credit_{features.columns[0]}` array<double>", _contribution_lists
    )


def score(rows: DataFrame, forests: Forests, groups: Groups | None = None) -> DataFrame:
    """Add the ``avg_path_length`` column."""
    return apply_score_specs(rows, mean_path(forests), groups=groups)


def score_repeated_values(rows: DataFrame, forests: Forests) -> DataFrame:
    """Add ``avg_path_length`` to rows with repeated values (e.g. polls, trades) or duplicates.

    If the forests cannot be broadcast or looked up, score only distinct values and join them back.
    """
    if forests.broadcast is not None or _can_use_lookup(rows, [forests]):
        return score(rows, forests)
    join_keys = [*forests.keys, *forests.features.columns]
    return skew_aware_join(
        rows, score(materialize(rows.select(*join_keys).distinct()), forests), join_keys
    )


def score_and_persist_forests(
    forests: FittedForests, *extra_specs: ScoreSpec, without: Sequence[str] = ()
) -> tuple[DataFrame, Forests]:
    """Score the training rows and materialize them in one table with the trees built in this pass.

    Returns the rows with ``avg_path_length`` and any ``extra_specs`` columns, and the forests.
    The columns named in ``without`` are neither stored nor returned.
    """
    training, keys = forests.training, forests.keys
    if not keys:
        raise ValueError(
            "a single forest for all rows is best stored first and then broadcast"
        )
    fields = f"avg_path_length double, _trees array<struct<{TREE_FIELDS}>>"
    spec = ScoreSpec(forests, fields, _mean_path_and_trees)
    scored_df = materialize(
        apply_score_specs(training.rows, spec, *extra_specs).drop(*without)
    )
    exploded_df = scored_df.select(*keys, F.inline("_trees"))
    trees_df, skewed_trees_df = split_skewed(exploded_df, keys, training.crowded)
    if skewed_trees_df is not None:
        trees_df = trees_df.union(skewed_trees_df.distinct())
    persisted_forests = PackedForests(
        trees_df, keys, forests.features, forests.standard
    )
    persisted_forests.params = forests.params
    return scored_df.drop("_trees"), persisted_forests


def materialize_for_scoring(
    shuffled_df: DataFrame, forests: Forests, sizes: DataFrame | None = None
) -> DataFrame:
    """Materialize the result of a shuffle if scoring with ``forests`` would read it twice.

    The first read only counts rows, so it is skipped when the group ``sizes`` are known.
    """
    needs_count = sizes is None and forests.broadcast is None
    return materialize(shuffled_df) if needs_count else shuffled_df


def group_sizes(rows: DataFrame, forests: Forests) -> DataFrame | None:
    """Return row counts per group, or None if scoring with ``forests`` does not need them."""
    return tally(rows, forests.keys) if forests.broadcast is None else None


def tree_paths(rows: DataFrame, forests: Forests) -> DataFrame:
    """Return a row per input row and tree: ``tree_no``, ``end_node``, ``depth``, ``path_length``."""
    fields = "_paths array<struct<tree_no int, end_node bigint, depth int, path_length double>>"
    paths_df = apply_score_specs(
        rows, ScoreSpec(forests, fields, _paths, per_tree=True)
    )
    return paths_df.select(*rows.columns, F.inline("_paths"))


def running_means(rows: DataFrame, forests: Forests) -> DataFrame:
    """Add the ``running_means`` array: the mean path length over the first 1, 2, ... trees."""
    spec = ScoreSpec(
        forests, "running_means array<double>", _running_means, per_tree=True
    )
    return apply_score_specs(rows, spec)


def score_intervals(forests: Forests) -> DataFrame:
    """Return [``value_from``, ``value_to``) ranges of constant score for single-feature forests."""
    if forests.features.width != 1:
        raise ValueError("only forests on a single feature are step functions")
    standard = forests.standard

    def build_intervals(nodes: pa.Table) -> pa.Table:
        forest = Forest(nodes, standard)
        starts, totals = forest.steps(0, forest.trees)
        columns = [
            starts,
            np.append(starts[1:], np.inf),
            totals * forest.unit / forest.trees,
        ]
        return pa.table(columns, names=["value_from", "value_to", "avg_path_length"])

    fields = "value_from double, value_to double, avg_path_length double"
    return map_groups(forests.nodes(), forests.keys, build_intervals, fields)


def apply_score_specs(
    rows: DataFrame, *specs: ScoreSpec, groups: Groups | None = None
) -> DataFrame:
    """Append the columns of all ``specs``, whose forests must share the same grouping keys.

    If ``groups`` is given, the rows are not counted, and each non-skewed group is scored whole.
    """
    forest_sets = [spec.forests for spec in specs]
    first_set = forest_sets[0]
    if any(forests.keys != first_set.keys for forests in forest_sets):
        raise ValueError("forests that are applied together must have the same keys")
    score_schemas = [StructType.fromDDL(spec.fields) for spec in specs]
    schema = StructType(
        [*rows.schema, *(field for fields in score_schemas for field in fields)]
    )
    passes = _build_scoring_passes(specs, score_schemas)
    per_tree_values = sum(spec.forests.tree_bound() for spec in specs if spec.per_tree)
    max_rows = math.ceil(
        rows_per_task(rows.sparkSession) / max(1, per_tree_values / VALUES_PER_ROW)
    )

    def score_cogrouped(
        input_groups: DataFrame | None, skewed_groups: DataFrame | None
    ) -> DataFrame:
        payloads = [
            forests.near(rows).shipment_to(input_groups) for forests in forest_sets
        ]
        return routes.score_by_cogroup(rows, passes, schema, payloads, skewed_groups)

    if groups is not None:
        return score_cogrouped(*groups)
    training = first_set.training if isinstance(first_set, FittedForests) else None
    if (
        training is not None
        and training.rows is rows
        and first_set.keys
        and not per_tree_values
    ):
        # Training has to group these rows anyway, and their group sizes are already known.
        payloads = [training.shipment_for(forests) for forests in forest_sets]
        return routes.score_by_cogroup(rows, passes, schema, payloads, training.crowded)
    if all(forests.broadcast is not None for forests in forest_sets):
        return routes.in_place(rows, passes, schema, max_rows)
    if _can_use_lookup(rows, forest_sets):
        return routes.score_by_lookup(rows, passes, schema, max_rows)
    if rows.isStreaming:
        return routes.score_by_bucketed_join(rows, passes, schema, max_rows)
    return score_cogrouped(*get_all_and_skewed_groups(rows, first_set.keys, max_rows))


def _can_use_lookup(rows: DataFrame, forest_sets: Sequence[Forests]) -> bool:
    """Return whether tasks can look up the forests in partitioned storage.

    Partitioning only pays off over many batches, so batch input needs pre-partitioned forests.
    """
    all_partitioned = all(
        isinstance(forests, PartitionedForests) for forests in forest_sets
    )
    return (all_partitioned or rows.isStreaming) and tasks_can_fetch(rows.sparkSession)


def _build_scoring_passes(
    specs: Sequence[ScoreSpec], added: Sequence[StructType]
) -> list[routes.ScoringPass]:
    return [
        routes.ScoringPass(
            spec.forests,
            partial(
                _append_scores,
                features=spec.forests.features,
                measure=spec.measure,
                added=to_arrow_schema(fields),
            ),
        )
        for spec, fields in zip(specs, added)
    ]


def _append_scores(
    rows: pa.Table,
    groups: Iterable[tuple[Forest | None, np.ndarray]],
    features: Features,
    measure: Measure,
    added: pa.Schema,
) -> pa.Table:
    """Score each group's rows with its forest and append the results as columns."""
    points = features.matrix(rows)
    is_valid = np.isfinite(points).all(axis=1)
    results = [added.empty_table()]
    result_indices = np.full(rows.num_rows, -1)
    offset = 0
    for forest, indices in groups:
        if forest is not None:
            indices = indices[is_valid[indices]]
            results.append(pa.table(measure(forest, points[indices]), schema=added))
            result_indices[indices] = np.arange(offset, offset + len(indices))
            offset += len(indices)
    aligned = pa.concat_tables(results).take(
        pa.array(result_indices, mask=result_indices < 0)
    )
    return pa.table(
        [*rows.columns, *aligned.columns], names=[*rows.column_names, *added.names]
    )


def _relative_paths(forest: Forest, points: np.ndarray) -> list:
    paths = forest.mean_path(points)
    return [
        paths,
        paths / forest.typical_path if forest.typical_path else np.ones(len(paths)),
    ]


def _mean_path_and_extremes(forest: Forest, points: np.ndarray) -> list:
    paths = forest.mean_path(points)
    extremes = paths.min(initial=np.inf), paths.max(initial=-np.inf)
    return [paths, *(np.full(len(paths), extreme) for extreme in extremes)]


def _mean_path_and_trees(forest: Forest, points: np.ndarray) -> list:
    """Return the mean path lengths and the packed trees, which are set on the first row only."""
    trees = pack_trees(forest.nodes).to_struct_array().combine_chunks()
    offsets = np.sign(np.arange(len(points) + 1, dtype=np.int32)) * len(trees)
    return [forest.mean_path(points), pa.ListArray.from_arrays(offsets, trees)]


def _paths(forest: Forest, points: np.ndarray) -> list:
    leaf_indices = forest.leaves(points).ravel()
    columns = {
        "tree_no": np.tile(forest.tree_numbers, len(points)),
        "end_node": forest.node_no[leaf_indices],
        "depth": forest.depth[leaf_indices],
        "path_length": forest.path_length[leaf_indices],
    }
    return [_to_list_array(pa.record_batch(columns).to_struct_array(), forest.trees)]


def _contribution_lists(forest: Forest, points: np.ndarray) -> list:
    return [_to_list_array(pa.array(forest.credits(points).ravel()), points.shape[1])]


def _running_means(forest: Forest, points: np.ndarray) -> list:
    means = forest.mean_paths(points, range(1, forest.trees + 1))
    return [_to_list_array(pa.array(means.ravel()), forest.trees)]


def _to_list_array(values: pa.Array, list_size: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.arange(0, len(values) + 1, list_size), "int32"), values
    )
