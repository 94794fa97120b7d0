"""Per-group forest models backed by a DataFrame."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from copy import copy
from dataclasses import replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lonepine.operators.forest.growth import NODE_COLUMNS, NODE_FIELDS
from lonepine.operators.forest.params import Features, ForestParams
from lonepine.operators.pruning import filter_by_keys
from lonepine.operators.skew import skew_aware_join
from lonepine.session import broadcast_bytes, table_buckets
from lonepine.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_partitioned,
)

BYTES_PER_NODE = 48

# Nodes are packed into one row per tree to avoid shuffling hundreds of rows for each tree.
TREE_FIELDS = "tree_no int, nodes binary"
NODE_RECORD = np.dtype(list(zip(NODE_COLUMNS, ("<i4", "<i8", "<i4", "<f8", "<i8"))))

# Size of the node count header that precedes a packed tree's compressed records.
COUNT_BYTES = 4

# An input batch can hold thousands of trees, so unpack only about this many nodes at a time.
NODES_PER_BATCH = 1 << 15

# ADDRESS is the hash of a forest's keys; SHELF is the storage partition derived from that hash.
ADDRESS, SHELF = "forest_address", "forest_shelf"
SHELF_BYTES, ROW_GROUP_BYTES = 8 << 20, 1 << 20

# Takes a group's model payload and the rows to score; returns the group's nodes, or None.
Unpacker = Callable[[pa.Table, pa.Table], "pa.Table | None"]


class Forests:
    """One forest per group, represented as rows of ``keys`` and the node columns.

    Feature numbers in the nodes are indices into ``features``. ``standard`` selects the scoring
    rules of the published algorithm. ``params`` is set for forests fitted in this run.
    """

    params: ForestParams | None = None

    def __init__(
        self,
        source: DataFrame,
        keys: Sequence[str],
        features: Features,
        standard: bool = False,
    ):
        self.source = source
        self.keys = tuple(keys)
        self.features = features
        self.standard = standard

    def nodes(self) -> DataFrame:
        return self.source.select(*self.keys, *NODE_COLUMNS)

    def groups(self) -> DataFrame:
        """Return the distinct keys of the groups that have a forest."""
        return self.source.select(*self.keys).distinct()

    def typed_keys(self) -> list[Column]:
        """Cast another table's key columns to this table's types, so that their hashes match."""
        return [
            F.col(k).try_cast(self.source.schema[k].dataType).alias(k)
            for k in self.keys
        ]

    def trees(self) -> DataFrame:
        """Pack the nodes into rows of ``keys`` and ``TREE_FIELDS``. A tree may span several."""
        nodes, keys = self.nodes(), self.keys
        schema = StructType(
            [*nodes.select(*keys).schema, *StructType.fromDDL(TREE_FIELDS)]
        )
        return nodes.mapInArrow(
            partial(_pack_batches, keys=keys, schema=to_arrow_schema(schema)), schema
        )

    def shipment(self) -> tuple[DataFrame, Unpacker]:
        """Return the model payload for scoring tasks and a function to unpack a group's nodes."""
        return self.trees(), lambda trees, _: (
            unpack_trees(trees["nodes"]) if len(trees) else None
        )

    def stored(self) -> StoredForests:
        """Materialize the packed trees to avoid recomputation and truncate their lineage."""
        trees = materialize(self.trees())
        forests = StoredForests(trees, self.keys, self.features, self.standard)
        forests.params = self.params
        return forests

    def shelved(self) -> PartitionedForests:
        return PartitionedForests(self)

    def for_many_batches(self) -> Forests:
        """Prepare for repeated scoring: broadcast the forests, or partition them if too large."""
        return self if self.broadcast is not None else self.shelved()

    def release(self) -> None:
        """Release scoring resources. Queries that use these forests must have finished."""
        if (broadcast_var := self.__dict__.pop("broadcast", None)) is not None:
            broadcast_var.destroy()

    def node_bound(self) -> int:
        """Return an upper bound on the total number of nodes across all forests."""
        return self.source.count()

    def tree_bound(self) -> int:
        """Return an upper bound on the number of trees per forest."""
        return self.source.select("tree_no").distinct().count()

    def near(self, rows: DataFrame) -> Forests:
        """Return a superset of the forests needed for ``rows``, pruning files where possible."""
        return self

    def shipment_to(self, groups: DataFrame | None) -> tuple[DataFrame, Unpacker]:
        """Return :meth:`shipment` filtered to ``groups``, if given, to keep small batches cheap."""
        filtered = copy(self)
        if groups is not None:
            filtered.source = skew_aware_join(
                self.source, groups, self.keys, "left_semi"
            )
        return filtered.shipment()

    @cached_property
    def broadcast(self) -> Broadcast[dict[tuple, pa.Table]] | None:
        """A broadcast mapping of group key to nodes, or None if it could exceed the size limit."""
        spark = self.source.sparkSession
        if self.node_bound() * BYTES_PER_NODE > broadcast_bytes(spark):
            return None
        nodes = self.nodes().toArrow()
        trees = nodes.select(NODE_COLUMNS).combine_chunks()
        by_key = {
            key: trees.take(rows)
            for key, rows in row_indices_by_key(nodes, self.keys).items()
        }
        return spark.sparkContext.broadcast(by_key)


class PackedForests(Forests):
    """Forests whose source has one row per tree instead of one per node."""

    def trees(self) -> DataFrame:
        return self.source

    def nodes(self) -> DataFrame:
        schema = StructType(
            [*self.source.select(*self.keys).schema, *StructType.fromDDL(NODE_FIELDS)]
        )
        return self.trees().mapInArrow(partial(_unpack, keys=self.keys), schema)

    def node_bound(self) -> int:
        node_count = F.conv(F.hex(F.substring("nodes", 1, COUNT_BYTES)), 16, 10).cast(
            "long"
        )
        return self.source.agg(F.sum(node_count)).first()[0] or 0

    def first(self, trees: int) -> PackedForests:
        """Return the forests truncated to their first ``trees`` trees."""
        subset = self.source.where(F.col("tree_no") < trees)
        forests = PackedForests(subset, self.keys, self.features, self.standard)
        forests.params = self.params and replace(self.params, trees=trees)
        return forests


class StoredForests(PackedForests):
    """Packed forests materialized in a dedicated table."""

    def stored(self) -> StoredForests:
        return self

    def release(self) -> None:
        super().release()
        drop_materialized(self.source)


class PartitionedForests(StoredForests):
    """Stored forests, hash-partitioned to allow lookup by key without a full scan.

    Each partition (``SHELF``) is a directory of bounded size, sorted by key hash (``ADDRESS``).
    """

    broadcast = None

    def __init__(self, forests: Forests):
        super().__init__(
            forests.trees(), forests.keys, forests.features, forests.standard
        )
        min_partitions = math.ceil(
            forests.node_bound() * NODE_RECORD.itemsize / SHELF_BYTES
        )
        self.shelves = max(min_partitions, table_buckets(self.source.sparkSession))
        trees = self.source.withColumns(
            {name: self.place()[name] for name in (ADDRESS, SHELF)}
        )
        trees = trees.repartitionById(self.shelves, SHELF).sortWithinPartitions(
            SHELF, ADDRESS
        )
        self.source = materialize_partitioned(trees, SHELF, ROW_GROUP_BYTES)
        self.params = forests.params

    def place(self) -> Column:
        """Return a struct of a row's key hash (``ADDRESS``) and forest partition (``SHELF``)."""
        key_hash = F.xxhash64(F.lit(0), *self.typed_keys())
        partition_id = F.pmod(key_hash, F.lit(self.shelves)).cast("int")
        return F.struct(key_hash.alias(ADDRESS), partition_id.alias(SHELF))

    def trees(self) -> DataFrame:
        return self.source.drop(ADDRESS, SHELF)

    def shelved(self) -> PartitionedForests:
        return self

    def near(self, rows: DataFrame) -> Forests:
        partition_ids = rows.select(self.place()[SHELF].alias(SHELF)).distinct()
        trees = filter_by_keys(self.source, partition_ids, SHELF).drop(ADDRESS, SHELF)
        return PackedForests(trees, self.keys, self.features, self.standard)


def node_depth(node_no: Column | str = "node_no") -> Column:
    """Return the depth of a node, where the root has depth 0."""
    return F.length(F.bin(node_no)) - 1


def row_indices_by_key(rows: pa.Table, keys: Sequence[str]) -> dict[tuple, np.ndarray]:
    """Map each group key to its row indices in an Arrow table."""
    row_indices = np.arange(rows.num_rows)
    if not keys:
        return {(): row_indices} if rows.num_rows else {}
    indexed = rows.select(keys).append_column("_row", pa.array(row_indices))
    groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
    key_values = zip(*(groups[key].to_pylist() for key in keys))
    return {
        key: indices.values.to_numpy()
        for key, indices in zip(key_values, groups["_row_list"])
    }


def pack_trees(nodes: pa.Table, keys: Sequence[str] = ()) -> pa.Table:
    """Serialize the nodes into one row of ``keys`` and ``TREE_FIELDS`` per tree."""
    records = np.rec.fromarrays(
        [nodes[name].to_numpy() for name in NODE_COLUMNS], NODE_RECORD
    )
    rows_by_tree = list(row_indices_by_key(nodes, [*keys, "tree_no"]).values())
    packed = pa.array(
        [_compress_tree(records.take(rows)) for rows in rows_by_tree], pa.binary()
    )
    tree_keys = nodes.select([*keys, "tree_no"]).take(
        [rows[0] for rows in rows_by_tree]
    )
    return tree_keys.append_column("nodes", packed)


def unpack_trees(packed: pa.Array | pa.ChunkedArray) -> pa.Table:
    records = np.frombuffer(
        b"".join(map(_decompress_tree, packed.to_pylist())), NODE_RECORD
    )
    return pa.table(
        {name: pa.array(records[name], from_pandas=True) for name in NODE_COLUMNS}
    )


def _compress_tree(records: np.ndarray) -> bytes:
    """Byte-shuffle the records before compressing, since bytes at the same offset mostly match."""
    planes = np.frombuffer(records, np.uint8).reshape(len(records), -1).T.tobytes()
    return len(records).to_bytes(COUNT_BYTES, "big") + pa.compress(
        planes, "zstd", asbytes=True
    )


def _decompress_tree(tree: bytes) -> bytes:
    planes = pa.decompress(
        tree[COUNT_BYTES:], _node_count(tree) * NODE_RECORD.itemsize, "zstd"
    )
    return np.frombuffer(planes, np.uint8).reshape(NODE_RECORD.itemsize, -1).T.tobytes()


def _node_count(tree: bytes) -> int:
    return int.from_bytes(tree[:COUNT_BYTES], "big")


def _pack_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pack_trees(pa.Table.from_batches([batch]), keys).cast(
            schema
        ).to_batches()


def _unpack(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for trees in filter(len, batches):
        sizes = np.array([_node_count(packed.as_py()) for packed in trees["nodes"]])
        boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // NODES_PER_BATCH)) + 1
        for rows in np.split(np.arange(len(trees)), boundaries):
            key_columns = [
                trees[key].take(np.repeat(rows, sizes[rows])) for key in keys
            ]
            nodes = unpack_trees(trees["nodes"].slice(rows[0], len(rows)))
            yield from pa.table(
                [*key_columns, *nodes.columns], [*keys, *NODE_COLUMNS]
            ).to_batches()
