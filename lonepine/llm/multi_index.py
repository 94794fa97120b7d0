"""An inverted multi-index (Babenko and Lempitsky, 2012) for exact search within score windows.

Cells are laid out contiguously and partitioned into equal-size blocks, so a large cell spans
several blocks and many small cells share one. Each anchor first probes its best candidate block to
raise its window floors, then probes only blocks with a cell whose bounds still overlap a window.
The codebooks affect how much is pruned, but never the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lonepine.functions.values import hash_to_uniform
from lonepine.llm.multi_index_cells import (
    CODES,
    RADII,
    IndexBlock,
    Cells,
    Codebooks,
    TopKWindows,
)
from lonepine.llm.rows import store
from lonepine.llm.vectors import (
    as_matrix,
    checked_score,
    materialize_valid_vectors,
    visit_blocks,
)
from lonepine.operators.skew import skew_aware_join
from lonepine.session import shuffle_partitions
from lonepine.sources.scratch import drop_materialized

# Small indexes use smaller blocks, down to this size, to preserve parallelism.
MIN_ROWS_PER_BLOCK = 512

_CELL_ASSIGNMENT_SCHEMA = (
    "first_code int, first_radius double, second_code int, second_radius double"
)
_PROBE_RESULT_SCHEMA = (
    "row long, floors array<long>, scored long, "
    "found array<struct<window int, vec_id long, score long>>"
)


@dataclass(frozen=True)
class IndexLayout:
    """Index sizing parameters. None of them affects search results.

    Each codebook gets enough codewords for cells of ``rows_per_cell`` rows, up to
    ``most_codewords``, and is trained on at most ``samples_per_codeword`` rows per codeword.
    Only that sample and one row per cell are collected to the driver.
    """

    rows_per_cell: int = 128
    most_codewords: int = 512
    samples_per_codeword: int = 32
    rows_per_block: int = 8192
    anchors_per_tile: int = 4096


@dataclass(frozen=True)
class _CellDirectory:
    """Maps each cell of the index to the blocks that store it."""

    codebooks: Codebooks
    cells: Cells
    rows_per_block: int

    def most_promising(self, vector: np.ndarray, anchor: dict[str, Any]) -> list[int]:
        """Select a block from the cell whose score midpoint is closest to the highest ceiling."""
        if len(self.cells.offsets) == 1:
            return []
        midpoints = self.cells.bounds(vector).mean(axis=0)
        cell = np.abs(
            midpoints - min(max(anchor["ceilings"]), midpoints.max())
        ).argmin()
        start, stop = self.cells.offsets[cell : cell + 2].tolist()
        return [
            (start + hash((anchor["row"],)) % (stop - start)) // self.rows_per_block
        ]

    def still_open(self, vector: np.ndarray, anchor: dict[str, Any]) -> np.ndarray:
        """Return the unprobed blocks containing a cell whose score bounds overlap a window."""
        lower, upper = self.cells.bounds(vector)
        floors, ceilings = np.array([anchor["floors"], anchor["ceilings"]], float)[
            :, :, None
        ]
        cells = np.flatnonzero(((upper >= floors) & (lower <= ceilings)).any(axis=0))
        start_blocks = self.cells.offsets[cells] // self.rows_per_block
        stop_blocks = (self.cells.offsets[cells + 1] - 1) // self.rows_per_block + 1
        stop_counts = np.bincount(stop_blocks)
        coverage = np.cumsum(
            np.bincount(start_blocks, minlength=len(stop_counts)) - stop_counts
        )
        return np.setdiff1d(np.flatnonzero(coverage), anchor["blocks"])


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index that assigns every valid row to a cell and a ``block``."""

    rows: DataFrame
    directory: _CellDirectory
    layout: IndexLayout

    @classmethod
    def build(
        cls, vectors: DataFrame, layout: IndexLayout = IndexLayout()
    ) -> MultiIndex:
        """Index rows of vec_id, label and an integer ``vector``, skipping any containing nulls."""
        valid_df = materialize_valid_vectors(vectors, F.col("label").cast("string"))
        codebooks = _fit_codebooks(valid_df, layout)

        def assign_cells(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
            return codebooks.assign(as_matrix(batch["vector"], codebooks.width))

        assigned = store(
            _with_arrow_columns(valid_df, _CELL_ASSIGNMENT_SCHEMA, assign_cells)
        )
        drop_materialized(valid_df)
        max_radii = (F.max(name).alias(name) for name in RADII)
        cell_stats = (
            assigned.groupBy(*CODES)
            .agg(F.count("*").alias("size"), *max_radii)
            .toArrow()
        )
        cell_stats = cell_stats.sort_by([(name, "ascending") for name in CODES])
        cells = Cells(codebooks, cell_stats, cell_stats["size"].to_numpy())

        spans = cell_stats.drop_columns(RADII).append_column(
            "start", pa.array(cells.offsets[:-1])
        )
        position = F.col("start") + F.pmod(F.xxhash64("row"), "size")
        indexed = skew_aware_join(
            assigned, vectors.sparkSession.createDataFrame(spans), CODES
        )
        partition_size = math.ceil(
            cells.offsets[-1] / shuffle_partitions(vectors.sparkSession)
        )
        block_size = min(layout.rows_per_block, max(partition_size, MIN_ROWS_PER_BLOCK))
        indexed = indexed.withColumn(
            "block", F.floor(position / block_size).cast("int")
        )
        directory = _CellDirectory(codebooks, cells, block_size)
        return cls(indexed.drop("row", "start", "size"), directory, layout)

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows in each score window of each anchor.

        ``same_label`` selects whether results must share the anchor's label or differ from it.
        ``anchors`` must have a unique ``row``, vec_id, a string label, vector, and the arrays
        ``floors`` and ``ceilings`` with the inclusive bounds of one or more windows. The result has
        row, window (0-based), rank (1-based), vec_id and score, and excludes the anchor's own id.
        """
        rank_window = Window.partitionBy("row", "window").orderBy(
            F.desc("score"), "vec_id"
        )
        return (
            self.visit(anchors, k, same_label)
            .select("row", F.inline("found"))
            .withColumn("rank", F.row_number().over(rank_window))
            .where(F.col("rank") <= k)
            .select("row", "window", "rank", "vec_id", checked_score("score"))
        )

    def visit(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the ``found`` matches and ``scored`` row count per anchor and probed block."""
        anchors = anchors.select(
            "row", "vec_id", "label", "vector", "floors", "ceilings"
        )
        routed = self._route(anchors, self.directory.most_promising)
        first_pass = store(self._walk(routed, k, same_label))
        tightened = routed.drop("floors").join(
            first_pass.select("row", "floors"), "row"
        )
        second_pass = self._walk(
            self._route(tightened, self.directory.still_open), k, same_label
        )
        return first_pass.union(second_pass)

    def _route(self, anchors: DataFrame, select_blocks: Callable) -> DataFrame:
        """Set each anchor's ``blocks`` by calling ``select_blocks`` on its vector and row."""
        width = self.directory.codebooks.width

        def route_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            blocks = [select_blocks(*anchor) for anchor in _iter_anchors(batch, width)]
            return {"chosen": pa.array(blocks, pa.list_(pa.int32()))}

        routed = _with_arrow_columns(anchors, "chosen array<int>", route_batch)
        return store(routed.drop("blocks").withColumnRenamed("chosen", "blocks"))

    def _walk(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        codebooks = self.directory.codebooks
        schema = to_arrow_schema(StructType.fromDDL(_PROBE_RESULT_SCHEMA))

        def probe(block_anchors: pa.Table, rows: pa.Table) -> pa.Table:
            block = IndexBlock(codebooks, rows) if len(rows) else None
            results = []
            for vector, anchor in _iter_anchors(block_anchors, codebooks.width):
                windows = TopKWindows(anchor["floors"], anchor["ceilings"], k)
                query_args = vector, anchor["vec_id"], anchor["label"], same_label
                num_scored = block.fill(windows, *query_args) if block else 0
                result = anchor["row"], windows.floors, num_scored, windows.found()
                results.append(dict(zip(schema.names, result)))
            return pa.Table.from_pylist(results, schema)

        return visit_blocks(
            anchors,
            self.rows,
            probe,
            _PROBE_RESULT_SCHEMA,
            self.layout.anchors_per_tile,
        )


def _fit_codebooks(df: DataFrame, layout: IndexLayout) -> Codebooks:
    num_rows, width = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_codewords = min(
        math.isqrt(num_rows // layout.rows_per_cell) + 1, layout.most_codewords
    )
    max_samples = num_codewords * layout.samples_per_codeword
    rand_key = hash_to_uniform(F.xxhash64("vec_id", "vector"))
    sample_df = (
        df.where(rand_key * num_rows < 2 * max_samples)
        .orderBy(rand_key)
        .limit(max_samples)
    )
    sample = as_matrix(sample_df.select("vector").toArrow()["vector"], width or 0)
    return Codebooks.fit(
        sample if len(sample) else np.zeros((1, width or 0)), num_codewords
    )


def _iter_anchors(
    anchors: pa.Table | pa.RecordBatch, width: int
) -> Iterator[tuple[np.ndarray, dict[str, Any]]]:
    return zip(
        as_matrix(anchors["vector"], width), anchors.drop_columns("vector").to_pylist()
    )


def _with_arrow_columns(
    df: DataFrame, fields_ddl: str, compute: Callable[[pa.RecordBatch], dict[str, Any]]
) -> DataFrame:
    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | compute(batch)
            )

    return df.mapInArrow(
        append_columns, StructType([*df.schema, *StructType.fromDDL(fields_ddl)])
    )
