"""Integrity checks for stored forests."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lonepine.operators.forest.model import node_depth
from lonepine.session import rows_per_task, shuffle_partitions


def audit_forests(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return size and depth statistics and the number of broken trees for each forest.

    A tree is broken if it has no root, if a node's parent is missing or is not a split, or if
    a split's size differs from the sum of its children's sizes.
    """
    spark = nodes.sparkSession
    tree_keys = [*keys, "tree_no"]
    # Each task holds aggregation state per node, so scale the partition count with the node count.
    num_partitions = max(
        shuffle_partitions(spark), math.ceil(nodes.count() / rows_per_task(spark))
    )
    node_no = F.col("node_no")
    size = F.col("node_size")
    is_self = F.col("at") == F.col("node_no")
    # Emit each node under its own number and its parent's, to compare parents with their children.
    node_stats = (
        nodes.select(
            *tree_keys, node_no, size, F.col("threshold").isNotNull().alias("is_split")
        )
        .repartition(num_partitions, *tree_keys)
        .withColumn("at", F.explode(F.array(node_no, F.shiftright(node_no, 1))))
        .filter("at > 0")
        .groupBy(*tree_keys, "at")
        .agg(
            F.bool_or(is_self).alias("stored"),
            F.bool_or(is_self & F.col("is_split")).alias("splits"),
            F.bool_or(~is_self).alias("has_children"),
            F.sum(F.when(is_self, size).otherwise(-size)).alias("unaccounted_rows"),
        )
    )
    is_stored = F.col("stored")
    is_split = F.col("splits")
    is_invalid = F.when(is_split, F.col("unaccounted_rows") != 0).otherwise(
        F.col("has_children")
    )
    tree_stats = node_stats.groupBy(*tree_keys).agg(
        F.count_if(is_stored).alias("nodes"),
        F.count_if(is_stored & ~is_split).alias("leaves"),
        F.max("at").alias("last_node"),
        (F.bool_or(is_invalid) | ~F.bool_or(is_stored & (F.col("at") == 1))).alias(
            "broken"
        ),
    )
    return tree_stats.groupBy(*keys).agg(
        F.count("*").cast("int").alias("trees"),
        F.sum("nodes").alias("nodes"),
        F.sum("leaves").alias("leaves"),
        node_depth(F.max("last_node")).alias("max_depth"),
        F.count_if("broken").cast("int").alias("broken_trees"),
        (~F.bool_or("broken")).alias("sound"),
    )
