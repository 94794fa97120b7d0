"""Cluster documents from links between distinct texts, without materializing a row per link."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lonepine.llm.rows import store

LINK_SUMMARY_SCHEMA = "node long, root long, links long"


def summarize_links(
    members: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Aggregate links between rows of ``members`` (node, copies) into one row per linked member.

    ``links`` counts the documents the member is linked to, and ``root`` is the representative node
    of its connected component within this batch.
    """
    nodes = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    roots = _local_component_roots(len(nodes), left, right)
    is_linked = link_counts > 0
    columns = [
        nodes[is_linked],
        nodes[roots[is_linked]],
        link_counts[is_linked].astype(np.int64),
    ]
    return pa.record_batch(columns, ["node", "root", "links"])


def assign_clusters(nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``class_node``, ``class_id`` and ``n_links`` to ``nodes`` (node, copies, first_id).

    A cluster is a connected component. ``class_id`` is its smallest ``first_id``, and
    ``class_node`` identifies it uniquely even when ids are null or duplicated. Copies of the same
    text count as linked to each other.
    """
    summaries = store(summaries)
    components = connected_components(summaries.select("node", "root"))
    members = store(
        summaries.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
        .join(nodes.select("node", "first_id"), "node")
    )
    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "node")
    representatives = store(
        members.groupBy("component").agg(F.min(sort_key).alias("leader"))
    )
    linked_nodes = members.join(representatives, "component").select(
        "node", "links", "leader"
    )
    return nodes.join(linked_nodes, "node", "left").select(
        *nodes.columns,
        F.coalesce("leader.node", "node").alias("class_node"),
        F.coalesce("leader.first_id", "first_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label each linked ``node`` with its ``component``, the smallest node it is connected to.

    Each task first reduces its partition of the edges to star graphs. Alternating large-star and
    small-star steps (Kiveris et al., 2014) then converge in few iterations, even for long chains.
    They use only aggregations and joins of materialized tables, which adaptive query execution can
    split, so no task collects all the neighbours of a high-degree node.
    """

    def reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            if sum(map(len, buffer)) >= edges_per_task:
                yield _to_star_edges(buffer)
                buffer = []
            buffer.append(batch)
        if buffer:
            yield _to_star_edges(buffer)

    edges = store(_canonicalize_edges(edges))
    coalesced = edges.coalesce(1 + edges.count() // edges_per_task)
    edges = store(
        _canonicalize_edges(coalesced.mapInArrow(reduce_to_stars, edges.schema))
    )
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        node_stats = symmetric_edges.groupBy("node").agg(
            F.least("node", F.min("other")).alias("least"), F.count("*").alias("degree")
        )
        if not node_stats.filter("least < node AND degree > 1").count():
            return node_stats.select("node", F.col("least").alias("component"))
        larger_neighbours = symmetric_edges.filter("other > node").join(
            store(node_stats), "node"
        )
        large_star = store(
            _canonicalize_edges(larger_neighbours.select("other", "least"))
        )
        min_neighbours = store(
            large_star.groupBy("node").agg(F.min("other").alias("least"))
        )
        small_star = (
            large_star.join(min_neighbours, "node")
            .select("other", "least")
            .union(min_neighbours)
        )
        edges = store(_canonicalize_edges(small_star))


def _to_star_edges(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.stack(
        [column.to_numpy() for column in pa.concat_batches(edges).columns]
    )
    nodes, (left, right) = np.unique(endpoints, return_inverse=True)
    roots = nodes[_local_component_roots(len(nodes), left, right)]
    return pa.record_batch({"node": nodes, "other": roots})


def _local_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges as index pairs."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``node`` > ``other``, dropping self-loops and duplicates."""
    endpoints = edges.columns
    oriented = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("other")
    )
    return oriented.filter("node > other").distinct()
