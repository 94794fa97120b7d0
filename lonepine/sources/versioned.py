"""Versioned Parquet tables that remain readable during updates.

A commit writes only the changed rows to a new directory, followed by a small manifest listing the
table's data directories. Readers see the previous version until that manifest exists. Keyed tables
are merge-on-read: rows superseded by a later commit are skipped. Concurrent writers are not
supported.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lonepine.functions.times import utc_day, utc_year
from lonepine.session import retained_versions, table_buckets
from lonepine.sources.files import ScratchFolder, SharedPath
from lonepine.sources.scratch import materialize

# Compaction threshold: this many same-generation directories in a partition are merged into one of
# the next generation, so each row is rewritten only a logarithmic number of times.
MOST_FOLDERS = 8

WRITTEN_AT = "_written_at"
REMOVED = "_removed"
PARTITION = "_partition"

PartitionFolders = dict[str, dict[str, int]]


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partitioning scheme. Rows with the same key must have the same ``column`` value.

    ``day`` and ``year`` apply to timestamps and ``hash`` to any column. ``serial`` co-locates
    consecutive ids, so a batch of recent ids touches few partitions.
    """

    by: Literal["day", "year", "hash", "serial"]
    column: str
    buckets: int | None = None

    def partition(self) -> Column:
        if self.by == "day":
            return utc_day(self.column)
        if self.by == "year":
            return utc_year(self.column)
        bucket_key = (
            F.hash(self.column) if self.by == "hash" else F.shiftright(self.column, 20)
        )
        return F.pmod(bucket_key, self.buckets)


@dataclass(frozen=True)
class _Version:
    """The manifest of one table version.

    ``folders`` maps each partition to its directories, oldest first, and their generations.
    """

    number: int = 0
    last_batch: int = -1
    folders: PartitionFolders = field(default_factory=dict)


class VersionedTable:
    """A handle to an existing table. Use :meth:`create` to create a new one."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = SharedPath(spark, path)
        metadata = (self._root / "table.json").read_json()
        self.schema = StructType.fromJson(metadata["schema"])
        self.layout = PartitionSpec(**metadata["layout"])
        self.keys = metadata["keys"]
        self._known_version = 0
        self._own_writes: dict[ScratchFolder, int] = {}

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        layout: PartitionSpec,
        keys: Sequence[str] = (),
    ) -> VersionedTable:
        """Open the table at ``path``, creating an empty one if it does not exist.

        Rows with the same ``keys`` are always replaced together. A keyless table is append-only.
        """
        metadata_path = SharedPath(spark, f"{path}/table.json")
        if not metadata_path.exists():
            fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            layout = asdict(
                replace(layout, buckets=layout.buckets or table_buckets(spark))
            )
            metadata_path.write_json(
                {"schema": fields.jsonValue(), "layout": layout, "keys": keys}
            )
        return cls(spark, path)

    @property
    def version(self) -> int:
        """The number of commits so far, found by exponential search to avoid a large listing."""
        latest, step = self._known_version, 1
        while step:
            if self._version_file(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        self._known_version = latest
        return latest

    def read(self, version: int | None = None, after: int = 0) -> DataFrame:
        """Read the rows at ``version`` (default: latest) written later than version ``after``."""
        version_filter = F.col(WRITTEN_AT) > after if after else "true"
        return self._read(self._load(version).folders, version_filter)

    def read_partitions(
        self, rows: DataFrame, key_filter: Column | str = "true"
    ) -> DataFrame:
        """Read only the partitions that ``rows`` map to, pruning the rest."""
        folders = self._load().folders
        partitions = (
            rows.agg(F.collect_set(self.layout.partition())).first()[0]
            if folders
            else []
        )
        matching_folders = {
            name: folders[name] for name in map(str, partitions) if name in folders
        }
        return self._read(matching_folders, key_filter)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the matching partitions, limited to the range of ``layout.column`` in ``rows``."""
        bounds = [
            rows.select(agg_fn(self.layout.column)).scalar()
            for agg_fn in (F.min, F.max)
        ]
        return self.read_partitions(rows, F.col(self.layout.column).between(*bounds))

    def unseen(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not already in the table."""
        if self.version == 0:
            return rows
        rows = materialize(rows)
        return rows.join(
            self.read_near(rows).select(*keys).distinct(), list(keys), "left_anti"
        )

    def put(
        self, rows: DataFrame, removed: DataFrame | None = None, grouped: bool = False
    ) -> None:
        """Upsert ``rows`` by key and delete the keys in ``removed``.

        Set ``grouped`` to skip the shuffle when each partition's rows come from few tasks. If the
        rows are already ordered by a precomputed ``PARTITION`` column, the sort is skipped too.
        """
        changes = rows.withColumn(REMOVED, F.lit(False))
        if removed is not None:
            tombstones = removed.select(*self.keys, F.lit(True).alias(REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(self._load(), changes, grouped)

    def insert_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows whose key is not already in the table. This is idempotent."""
        self.put(self.unseen(rows, keys))

    def merge(
        self,
        rows: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
        versioned_by: Sequence[str] = (),
    ) -> None:
        """Upsert ``rows``, using ``resolve`` to reduce incoming and existing rows to one per key.

        Only changed rows are written. If the merge is not idempotent, pass an increasing
        ``batch_id`` so that replayed batches are skipped.

        With ``versioned_by``, only the keys and those columns are read from existing rows.
        ``resolve`` must decide on them alone, and they must change if and only if an incoming row
        is selected.
        """
        manifest = self._load()
        if batch_id is not None:
            if batch_id <= manifest.last_batch:
                return
            manifest = replace(manifest, last_batch=batch_id)
        rows = rows.select(
            *(name for name in rows.columns if name in self.schema.names)
        )
        if manifest.folders:
            rows = materialize(rows)
            incoming_keys = rows.select(self._key().alias("_key")).distinct()
            compare_cols = (
                [*self.keys, *versioned_by] if versioned_by else self.schema.names
            )
            candidates = self.read_near(rows).select(*compare_cols)
            existing = materialize(
                candidates.join(
                    incoming_keys, self._key() == F.col("_key"), "left_semi"
                )
            )
            resolved = resolve(existing.unionByName(rows, allowMissingColumns=True))
            is_unchanged = [
                F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))
                for name in compare_cols
            ]
            changes = resolved.alias("new").join(
                existing.alias("old"), is_unchanged, "left_anti"
            )
        else:
            changes = resolve(
                self._read({}).unionByName(rows, allowMissingColumns=True)
            )
        self._commit(manifest, changes.withColumn(REMOVED, F.lit(False)))

    def unused_folders(self) -> list[str]:
        """List directories left by older versions or aborted writes, for a retention job."""
        referenced = set(_folder_names(self._load().folders))
        all_folders = (
            f"{write_dir}/{name}"
            for write_dir in (self._root / "data").names()
            for name in (self._root / f"data/{write_dir}").names()
        )
        return [
            f"{self._root}/data/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _commit(
        self, manifest: _Version, changes: DataFrame, grouped: bool = False
    ) -> None:
        number = manifest.number + 1
        if new_folders := self._write(
            changes.withColumn(WRITTEN_AT, F.lit(number)), grouped
        ):
            folders = self._compacted(manifest.folders)
            for partition, name in new_folders.items():
                folders[partition] = folders.get(partition, {}) | {name: 0}
            manifest = replace(manifest, number=number, folders=folders)
            self._version_file(number).write_json(asdict(manifest))
            self._expire(manifest)

    def _write(self, changes: DataFrame, grouped: bool = False) -> dict[str, str]:
        """Write one new directory for each partition present in ``changes``."""
        target = ScratchFolder(self._spark, f"{self._root}/data", "write")
        columns = (
            F.col(column.name).cast(column.dataType) for column in self._stored_schema()
        )
        partition_col = (
            F.col(PARTITION)
            if PARTITION in changes.columns
            else self.layout.partition()
        )
        rows = changes.select(*columns, partition_col.alias("part"))
        if not grouped:
            rows = rows.hint("rebalance", "part").sortWithinPartitions(
                "part", self.layout.column
            )
        rows.write.partitionBy("part").parquet(str(target))
        new_folders = {
            name.removeprefix("part="): f"{target.name}/{name}"
            for name in target.names()
        }
        if new_folders:
            self._own_writes[target] = self._known_version
        else:
            target.remove()
        return new_folders

    def _compacted(self, folders: PartitionFolders) -> PartitionFolders:
        to_compact, result = {}, dict(folders)
        for partition, dirs in folders.items():
            generation, count = Counter(dirs.values()).most_common(1)[0]
            if count >= MOST_FOLDERS:
                to_compact[partition] = {
                    name: gen for name, gen in dirs.items() if gen == generation
                }
        for partition, compacted_dir in (
            self._write(self._newest(to_compact)) if to_compact else {}
        ).items():
            result[partition] = dict(
                (
                    (compacted_dir, generation + 1)
                    if name in to_compact[partition]
                    else (name, generation)
                )
                for name, generation in folders[partition].items()
            )
        return result

    def _expire(self, manifest: _Version) -> None:
        """Delete directories written by this instance that no retained version references."""
        retention = retained_versions(self._spark)
        referenced = {n.split("/")[0] for n in _folder_names(manifest.folders)}
        for write_dir, last_used_version in list(self._own_writes.items()):
            if write_dir.name in referenced:
                self._own_writes[write_dir] = manifest.number
            elif retention is None:
                del self._own_writes[write_dir]
            elif last_used_version + retention <= manifest.number:
                del self._own_writes[write_dir]
                write_dir.remove()

    def _read(
        self, folders: PartitionFolders, key_filter: Column | str = "true"
    ) -> DataFrame:
        return (
            self._newest(folders, key_filter)
            .filter(~F.col(REMOVED))
            .select(*self.schema.names)
        )

    def _newest(
        self, folders: PartitionFolders, key_filter: Column | str = "true"
    ) -> DataFrame:
        """Return the latest change for each key, including tombstones.

        Rows in a partition's oldest directory cannot supersede others. Rows in its newest
        directory cannot be superseded, so they bypass the anti join.
        """
        delta_dirs = [name for dirs in folders.values() for name in list(dirs)[1:]]
        if not (self.keys and delta_dirs):
            return self._scan(_folder_names(folders)).filter(key_filter)
        older_rows = self._scan(
            name for dirs in folders.values() for name in list(dirs)[:-1]
        )
        newest_rows = self._scan(list(dirs)[-1] for dirs in folders.values())
        deltas_by_key = (
            self._scan(delta_dirs).filter(key_filter).groupBy(self._key().alias("_key"))
        )
        latest_versions = deltas_by_key.agg(F.max(WRITTEN_AT).alias("_last"))
        is_superseded = (self._key() == F.col("_key")) & (
            F.col(WRITTEN_AT) < F.col("_last")
        )
        current_rows = older_rows.filter(key_filter).join(
            latest_versions, is_superseded, "left_anti"
        )
        return current_rows.union(newest_rows.filter(key_filter))

    def _scan(self, names: Iterable[str]) -> DataFrame:
        paths = [f"{self._root}/data/{name}" for name in names]
        if not paths:
            return self._spark.createDataFrame([], self._stored_schema()).limit(0)
        return self._spark.read.schema(self._stored_schema()).parquet(*paths)

    def _stored_schema(self) -> StructType:
        return self.schema.toNullable().add(WRITTEN_AT, "long").add(REMOVED, "boolean")

    def _key(self) -> Column:
        return F.struct(*self.keys)

    def _load(self, number: int | None = None) -> _Version:
        number = self.version if number is None else number
        return (
            _Version(**self._version_file(number).read_json()) if number else _Version()
        )

    def _version_file(self, number: int) -> SharedPath:
        return self._root / f"versions/{number:010d}.json"


def _folder_names(folders: PartitionFolders) -> list[str]:
    return [name for dirs in folders.values() for name in dirs]
