"""Task-side lookup of forests in partitioned storage, with a per-worker LRU cache."""

from __future__ import annotations

import sys
from collections import OrderedDict
from collections.abc import Hashable, Iterator
from dataclasses import dataclass
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from lonepine.operators.forest.model import (
    ADDRESS,
    SHELF,
    PartitionedForests,
    row_indices_by_key,
    unpack_trees,
)
from lonepine.operators.forest.walk import Forest
from lonepine.session import forest_cache_bytes
from lonepine.sources.files import SharedPath
from lonepine.sources.scratch import shared_folder, get_materialized_path

# Memory per node once unpacked for traversal, and the fixed overhead per cache entry.
BYTES_PER_WALKED_NODE, BYTES_PER_ENTRY = 160, 4096

# Fraction of a worker's cache reserved for unpacked forests. The rest holds packed ones, which are
# many times smaller.
TRAVERSAL_CACHE_FRACTION = 1 / 16

CacheEntry = Forest | list[bytes] | None


def tasks_can_fetch(spark: SparkSession) -> bool:
    """Return whether the cache is enabled and PyArrow can open the shared folder without Spark."""
    try:
        FileSystem.from_uri(SharedPath(spark, shared_folder(spark)).uri())
    except (OSError, pa.ArrowException):
        return False
    return forest_cache_bytes(spark) > 0


class ForestCache:
    """Size-bounded LRU cache of forests. A None entry marks a group that has no forest."""

    def __init__(self):
        self._forests: OrderedDict[Hashable, CacheEntry] = OrderedDict()
        self.held_bytes = 0

    @classmethod
    def of_this_worker(cls, cache_name: str) -> ForestCache:
        """Get or create the named cache for this worker process.

        This module is serialized with each task, so state that outlives tasks is stored outside it.
        """
        worker_module = sys.modules.setdefault(
            "lonepine_worker", ModuleType("lonepine_worker")
        )
        return vars(worker_module).setdefault(f"{cache_name}_forests", cls())

    def __contains__(self, key: Hashable) -> bool:
        return key in self._forests

    def get(self, key: Hashable) -> CacheEntry:
        self._forests.move_to_end(key)
        return self._forests[key]

    def add(self, key: Hashable, entry: CacheEntry, max_bytes: int) -> None:
        """Add an entry, evicting the least recently used as needed but never the new entry."""
        self.held_bytes += _weight(entry)
        while self._forests and self.held_bytes > max_bytes:
            self.held_bytes -= _weight(self._forests.popitem(last=False)[1])
        self._forests[key] = entry


@dataclass(frozen=True)
class ForestPartitionReader:
    """Fetches forests within a task. Partitions are immutable, so cache entries never go stale."""

    uri: str
    filled: frozenset[int]
    keys: tuple[str, ...]
    standard: bool
    packed_bytes: int
    walked_bytes: int

    def groups(
        self, rows: pa.Table, locations: pa.StructArray
    ) -> Iterator[tuple[Forest | None, np.ndarray]]:
        """Return each group's forest and row indices. All ``locations`` must be in one partition.

        Forests are unpacked lazily as the iterator advances.
        """
        cache = ForestCache.of_this_worker("packed")
        groups = row_indices_by_key(rows, self.keys)
        trees = {
            key: cache.get((self.uri, key))
            for key in groups
            if (self.uri, key) in cache
        }
        if missing_keys := [key for key in groups if key not in trees]:
            fetched = self._fetch(
                locations.take([groups[key][0] for key in missing_keys])
            )
            for key in missing_keys:
                trees[key] = fetched.get(key)
                cache.add((self.uri, key), trees[key], self.packed_bytes)
        return (
            (self._laid_out(key, trees[key]), indices)
            for key, indices in groups.items()
        )

    def _laid_out(self, key: tuple, trees: list[bytes] | None) -> Forest | None:
        if trees is None:
            return None
        cache = ForestCache.of_this_worker("walked")
        cache_key = (self.uri, key)
        if cache_key not in cache:
            cache.add(
                cache_key,
                Forest(unpack_trees(pa.array(trees)), self.standard),
                self.walked_bytes,
            )
        return cache.get(cache_key)

    def _fetch(self, locations: pa.StructArray) -> dict[tuple, list[bytes]]:
        partition_id = locations.field(SHELF)[0].as_py()
        if partition_id not in self.filled:
            return {}
        fs, base_path = FileSystem.from_uri(self.uri)
        filters = [(ADDRESS, "in", locations.field(ADDRESS).to_pylist())]
        trees = pq.read_table(
            f"{base_path}/{SHELF}={partition_id}",
            filesystem=fs,
            filters=filters,
            use_threads=False,
        )
        packed = trees["nodes"].to_pylist()
        groups = row_indices_by_key(trees, self.keys)
        return {key: [packed[i] for i in indices] for key, indices in groups.items()}


def reader_for(forests: PartitionedForests) -> ForestPartitionReader:
    base_path = get_materialized_path(forests.source)
    partition_ids = frozenset(
        int(name.removeprefix(f"{SHELF}=")) for name in base_path.names()
    )
    cache_bytes = forest_cache_bytes(forests.source.sparkSession)
    traversal_bytes = int(cache_bytes * TRAVERSAL_CACHE_FRACTION)
    cache_limits = cache_bytes - traversal_bytes, traversal_bytes
    return ForestPartitionReader(
        base_path.uri(), partition_ids, forests.keys, forests.standard, *cache_limits
    )


def _weight(entry: CacheEntry) -> int:
    if isinstance(entry, list):
        return BYTES_PER_ENTRY + sum(map(sys.getsizeof, entry))
    return BYTES_PER_ENTRY + (
        0 if entry is None else BYTES_PER_WALKED_NODE * len(entry.node_no)
    )
