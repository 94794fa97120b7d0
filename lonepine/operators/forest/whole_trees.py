"""Build one tree per group from all of its rows, for samples supplied by the caller.

These samples can be arbitrarily large. Nodes with too many rows for one task are split level by
level with Spark aggregations; once a node is small enough, a single task builds its subtree. Both
code paths make the same random choices, so the tree does not depend on the size threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lonepine.functions.values import seeded_hash
from lonepine.operators.forest.growth import (
    NODE_FIELDS,
    choose_feature,
    choose_threshold,
    grow,
    height_limit,
)
from lonepine.operators.forest.model import node_depth
from lonepine.operators.forest.params import Features
from lonepine.operators.skew import (
    WEIGHT,
    skew_aware_join,
    find_skewed_groups,
    map_groups,
    row_weight,
    split_skewed,
    tally,
    union_all,
)
from lonepine.sources.scratch import materialize


def grow_whole_trees(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], seed: int = 42
) -> DataFrame:
    """Return a row per group and node: ``node_no``, ``feature_no``, ``threshold``, ``node_size``."""
    features = Features(tuple(columns))
    pending_df = rows.filter(features.usable()).select(
        *keys,
        *columns,
        row_weight(None).alias(WEIGHT),
        seeded_hash(seed, *keys).alias("_seed"),
        F.lit(1).cast("long").alias("node_no"),
        F.lit(None).cast("int").alias("_levels"),
    )
    node_keys = [*keys, "node_no"]
    large_nodes, small_node_rows = [], []
    while (skewed_nodes := find_skewed_groups(pending_df, node_keys)) is not None:
        non_skewed_df, pending_df = split_skewed(pending_df, node_keys, skewed_nodes)
        small_node_rows.append(non_skewed_df)
        large_nodes.append(
            materialize(_split_large_nodes(pending_df, node_keys, columns))
        )
        joined_df = skew_aware_join(pending_df, large_nodes[-1], node_keys)
        goes_right = F.get(F.array(*columns), F.col("feature_no")) >= F.col("threshold")
        child_cols = {
            "node_no": 2 * F.col("node_no") + goes_right.cast("long"),
            "_levels": F.col("_levels_below") - 1,
        }
        child_df = joined_df.filter("threshold is not null").withColumns(child_cols)
        if len(large_nodes) == 1:
            # Splits never separate duplicate rows, so collapse them into one weighted row.
            pending_df = tally(child_df, pending_df.drop(WEIGHT).columns, WEIGHT)
        else:
            pending_df = materialize(child_df.select(*pending_df.columns))
    subtrees_df = map_groups(
        union_all([*small_node_rows, pending_df]),
        keys,
        partial(_grow_subtree, features=features),
        NODE_FIELDS,
        within=["node_no"],
    )
    return union_all([subtrees_df, *large_nodes]).select(
        *node_keys, "feature_no", "threshold", "node_size"
    )


def _split_large_nodes(
    rows: DataFrame, node_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    node_size = F.sum(WEIGHT)
    feature_bounds = [
        F.array(*(agg_func(name).cast("double") for name in columns)).alias(alias)
        for agg_func, alias in ((F.min, "_lows"), (F.max, "_highs"))
    ]
    stats_df = rows.groupBy(*node_keys, "_seed").agg(
        node_size.alias("node_size"),
        F.coalesce(F.max("_levels"), node_depth(node_size - 1) + 1).alias(
            "_levels_below"
        ),
        *feature_bounds,
    )
    schema = StructType(
        [*stats_df.schema, *StructType.fromDDL("feature_no int, threshold double")]
    )
    splits_df = stats_df.mapInArrow(partial(_choose_splits, width=len(columns)), schema)
    return splits_df.drop("_seed", "_lows", "_highs")


def _choose_splits(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for nodes in batches:
        seeds = nodes["_seed"].to_numpy()
        node_no = nodes["node_no"].to_numpy()
        feature = choose_feature(seeds, node_no, width)
        flat_idx = np.arange(nodes.num_rows) * width + feature
        low, high = (
            nodes[name].flatten().to_numpy()[flat_idx] for name in ("_lows", "_highs")
        )
        is_leaf = nodes["_levels_below"].to_numpy() == 0
        threshold = pa.array(choose_threshold(seeds, node_no, low, high), mask=is_leaf)
        with_feature = nodes.append_column(
            "feature_no", pa.array(np.where(is_leaf, -1, feature))
        )
        yield with_feature.append_column("threshold", threshold)


def _grow_subtree(rows: pa.Table, features: Features) -> pa.Table:
    remaining_depth = rows["_levels"][0].as_py()
    return grow(
        features.matrix(rows)[np.newaxis],
        rows["_seed"].to_numpy()[:1],
        height_limit(rows.num_rows) if remaining_depth is None else remaining_depth,
        root=rows["node_no"][0].as_py(),
        copies=rows[WEIGHT].to_numpy()[np.newaxis],
    )
