"""A Jaccard self-join on word shingles with Bayesian pruning (Satuluri and Parthasarathy, 2012).

Texts with identical shingle sets are merged into one node. Nodes that match on a MinHash band are
candidate pairs. Their signatures are compared incrementally, and a pair is pruned as soon as its
posterior probability of reaching the threshold falls below the tolerance. The remaining pairs are
verified against their full shingle sets, so the join has no false positives. In hot buckets, rare
shingles are used first to filter out pairs that only share boilerplate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lonepine.llm.classes import (
    LINK_SUMMARY_SCHEMA,
    assign_clusters,
    connected_components,
)
from lonepine.llm.minhash import (
    EXEMPTION_COLUMNS,
    SKETCH_SCHEMA,
    CANDIDATE_SCHEMA,
    ShingleMatcher,
)
from lonepine.llm.rare_shingles import split_by_rare_shingles
from lonepine.llm.rows import DOCUMENT_KEY, nest_input_row, document_key, release, store
from lonepine.llm.text import make_text_udf
from lonepine.llm.tiles import (
    BUCKET_KEY,
    TILE_KEY,
    assign_tiles,
    map_groups,
    compute_bucket_sizes,
)
from lonepine.operators.skew import union_all
from lonepine.sources.scratch import materialize_in_parent_scope, scratch_scope

SHINGLES_PER_CHUNK = 1 << 20

# Sentinel component id shared by all distinctive members of a bucket. Never a valid node id.
DISTINCTIVE = -1

# Maps tile rows to summaries of the links within those tiles.
Linker = Callable[[DataFrame], DataFrame]


def cluster_by_similarity(
    docs: DataFrame, matcher: ShingleMatcher = ShingleMatcher()
) -> DataFrame:
    """Return doc_id, ``class_id`` and ``n_links`` (the number of other similar rows) for each row.

    A cluster is a connected component of linked documents, and ``class_id`` is its smallest doc_id.
    Duplicate rows are linked to each other, as are all null, empty and blank texts.
    """
    return _compute_cluster_memberships(docs, matcher, _find_all_links).select(
        "doc_id", "class_id", "n_links"
    )


def deduplicate(
    docs: DataFrame, matcher: ShingleMatcher = ShingleMatcher()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, preserving all columns."""
    memberships = _compute_cluster_memberships(docs, matcher, _find_connecting_links)
    representatives = memberships.filter("leads").select(*DOCUMENT_KEY).distinct()
    unique_docs = _deduplicate_by_key(
        nest_input_row(docs, *document_key()), F.asc_nulls_last("row.doc_id")
    )
    return release(unique_docs.join(representatives, DOCUMENT_KEY, "left_semi"))


def _compute_cluster_memberships(
    docs: DataFrame, matcher: ShingleMatcher, link_hot_buckets: Callable
) -> DataFrame:
    sketch_udf = make_text_udf(matcher.sketch, SKETCH_SCHEMA)
    doc_key = F.struct(*DOCUMENT_KEY)
    with scratch_scope():
        sketches = docs.select(
            "doc_id", *document_key(), sketch_udf("text").alias("sketch")
        )
        sketches = store(sketches.select("doc_id", *DOCUMENT_KEY, "sketch.*"))
        nodes = store(_distinct_shingle_sets(sketches))
        links = _find_links(nodes, docs, matcher, link_hot_buckets)
        representative_key = F.when(
            F.col("node") == F.col("class_node"), doc_key
        ).alias("leader")
        clusters = assign_clusters(nodes, links).select(
            "digest", "class_id", "n_links", representative_key
        )
        is_representative = doc_key.eqNullSafe(F.col("leader")).alias("leads")
        columns = ["doc_id", *DOCUMENT_KEY, "class_id", "n_links", is_representative]
        return materialize_in_parent_scope(
            store(sketches.join(clusters, "digest").select(*columns))
        )


def _distinct_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Create one node per distinct shingle set, with its row count and first document's key."""
    sort_key = F.struct(
        F.col("doc_id").isNull(), "doc_id", *DOCUMENT_KEY, "size", "bands"
    )
    return (
        sketches.groupBy("digest")
        .agg(F.count("*").alias("copies"), F.min(sort_key).alias("first"))
        .select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            "copies",
            F.col("first.doc_id").alias("first_id"),
            *(f"first.{name}" for name in (*DOCUMENT_KEY, "size", "bands")),
        )
    )


def _find_links(
    nodes: DataFrame,
    docs: DataFrame,
    matcher: ShingleMatcher,
    link_hot_buckets: Callable,
) -> DataFrame:
    """Compute link summaries, delegating hot buckets to ``link_hot_buckets``."""
    band_rows = _explode_bands(nodes, matcher)
    is_hot = (F.col("members") > matcher.texts_per_crowd) | (F.col("open_chunks") > 1)
    buckets = compute_bucket_sizes(band_rows)
    members = store(
        band_rows.join(buckets.select(*BUCKET_KEY, is_hot.alias("crowded")), BUCKET_KEY)
    )
    nodes = store(nodes.join(members.select("node").distinct(), "node"))
    single_tile_cols = dict.fromkeys(
        ("low_chunk", "high_chunk", "chunk"), F.lit(0).cast("long")
    )
    candidates = _prune_candidates(
        members.filter("not crowded").withColumns(single_tile_cols), nodes, matcher
    )
    hot_members = members.filter("crowded").drop("crowded")
    if hot_members.isEmpty():
        return _verified(_with_texts(candidates, docs), matcher)

    # Fetch texts for candidates and hot-bucket members together to shuffle the corpus only once.
    nodes = store(nodes.join(hot_members.select("node").distinct(), "node"))
    lookup_rows = union_all([candidates, nodes.select("node", "size", *DOCUMENT_KEY)])
    fetched = store(_with_texts(lookup_rows, docs))
    texts = fetched.filter("tile is null").select("node", "size", "text")
    distinctive, pairs = split_by_rare_shingles(texts, matcher)
    pair_candidates = _prune_candidates(
        _build_pair_tiles(pairs, nodes, buckets.filter(is_hot)), nodes, matcher
    )
    candidates = union_all(
        [fetched.filter("tile is not null"), pair_candidates.join(texts, "node")]
    )
    hot_members = hot_members.join(
        distinctive.withColumn("distinctive", F.lit(DISTINCTIVE)), "node", "left"
    )

    def link_tiles(tiles: DataFrame) -> DataFrame:
        return _verified(
            _prune_candidates(tiles, nodes, matcher).join(texts, "node"), matcher
        )

    return _verified(candidates, matcher).union(
        link_hot_buckets(store(hot_members), link_tiles)
    )


def _find_all_links(crowd: DataFrame, link: Linker) -> DataFrame:
    """Return link summaries for hot buckets, counting every link exactly once."""
    crowd = crowd.withColumn("settled", F.col("distinctive").isNotNull())
    return link(assign_tiles(crowd, compute_bucket_sizes(crowd)))


def _find_connecting_links(crowd: DataFrame, link: Linker) -> DataFrame:
    """Summarize enough links to give the same clusters, in linear time for near-duplicate buckets.

    Comparing within chunks already connects near-duplicates, since each band chunks them
    differently. Across chunks, only pairs with a member outside the bucket's largest group still
    need comparing. A group is either a connected component or the set of all distinctive members.
    """
    buckets = compute_bucket_sizes(crowd)
    chunks = assign_tiles(
        crowd, buckets, across_chunks=False, keep=["load", "distinctive"]
    )
    intra_chunk_links = store(link(chunks))
    split_buckets = buckets.filter("open_chunks > 1")
    if split_buckets.isEmpty():
        return intra_chunk_links

    components = connected_components(intra_chunk_links.select("node", "root"))
    crowd = chunks.join(split_buckets, BUCKET_KEY, "left_semi").withColumnRenamed(
        "chunk", "compared_in"
    )
    crowd = store(crowd.join(components, "node", "left"))
    group_ids = F.array_compact(F.array("component", "distinctive"))
    group_sizes = (
        crowd.withColumn("party", F.explode(group_ids))
        .groupBy(*BUCKET_KEY, "party")
        .count()
    )
    largest_groups = store(
        group_sizes.groupBy(*BUCKET_KEY).agg(
            F.max_by("party", "count").alias("largest")
        )
    )
    in_largest_group = F.array_contains(group_ids, F.col("largest")).eqNullSafe(True)
    crowd = crowd.join(largest_groups, BUCKET_KEY, "left").withColumn(
        "settled", in_largest_group
    )
    return intra_chunk_links.union(
        link(assign_tiles(crowd, compute_bucket_sizes(crowd), keep=EXEMPTION_COLUMNS))
    )


def _build_pair_tiles(
    pairs: DataFrame, nodes: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Build a two-chunk tile for each pair whose first matching band is in ``buckets``."""
    for side in ("low", "high"):
        pairs = pairs.join(
            nodes.selectExpr(f"node as {side}", f"bands as {side}_bands"), side
        )
    band_index = (
        F.array_position(
            F.zip_with("low_bands", "high_bands", lambda a, b: a == b), True
        )
        - 1
    )
    return (
        pairs.withColumn("table", band_index.cast("int"))
        .withColumn("key", F.get("low_bands", "table"))
        .join(buckets, BUCKET_KEY, "left_semi")
        .withColumn("node", F.explode(F.array("low", "high")))
        .selectExpr(
            *BUCKET_KEY,
            "low as low_chunk",
            "high as high_chunk",
            "node as chunk",
            "node",
        )
    )


def _explode_bands(nodes: DataFrame, matcher: ShingleMatcher) -> DataFrame:
    load = F.greatest(
        F.lit(1 / matcher.texts_per_chunk), F.col("size") / SHINGLES_PER_CHUNK
    )
    bands = F.posexplode("bands").alias(*BUCKET_KEY)
    return nodes.select(
        bands, "node", load.alias("load"), F.lit(False).alias("settled")
    )


def _prune_candidates(
    tiles: DataFrame, nodes: DataFrame, matcher: ShingleMatcher
) -> DataFrame:
    exemption_cols = [name for name in EXEMPTION_COLUMNS if name in tiles.columns]
    tiles_with_ids = tiles.select(
        *TILE_KEY, "chunk", "node", *exemption_cols, F.xxhash64(*TILE_KEY).alias("tile")
    )
    sketches = tiles_with_ids.join(nodes.drop("digest", "first_id"), "node")
    return store(
        map_groups(sketches, TILE_KEY, "chunk", matcher.prune, CANDIDATE_SCHEMA)
    )


def _with_texts(lookup_rows: DataFrame, docs: DataFrame) -> DataFrame:
    texts = _deduplicate_by_key(
        docs.select(*document_key(), "text"), F.octet_length("text")
    )
    return lookup_rows.join(texts, DOCUMENT_KEY)


def _deduplicate_by_key(rows: DataFrame, order: Column) -> DataFrame:
    """Keep the first row per document key. Spark deduplicates within each task before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy(order))
    return rows.withColumn("nth", row_number).filter("nth = 1").drop("nth")


def _verified(survivors: DataFrame, matcher: ShingleMatcher) -> DataFrame:
    """Verify the remaining candidates, shuffling each text once per tile rather than per pair."""
    members = survivors.select("tile", "node", "copies", "partners", "text")
    return map_groups(members, ["tile"], "node", matcher.verify, LINK_SUMMARY_SCHEMA)
