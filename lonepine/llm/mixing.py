"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size word blocks.

Each source is hash-partitioned into bounded-size shards, whose documents are laid out contiguously
in a seeded order. The highest-quotient method allocates the block budget to sources, and then each
source's blocks to its shards. A shard takes its quota of consecutive blocks from a seeded starting
block, wrapping around if needed, so at most two of its documents are partially copied.

If there are too many sources, or shards of one source, for a single task, apportionment runs
distributed and gives the same result (see :mod:`lonepine.llm.apportionment`).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lonepine.llm.apportionment import (
    apportion,
    allocate_capped_shares,
    solve_fill_levels,
    sainte_lague,
    capped_share_at_level,
)
from lonepine.llm.rows import nest_input_row, evaluate_once, release, store
from lonepine.operators.ordering import add_row_numbers
from lonepine.session import rows_per_task

Weights = Mapping[str | None, float] | Sequence[float]

# Ensures a budget ending in half a block rounds up, regardless of floating-point summation order.
HALF_BLOCK_TOLERANCE = 1e-3

# Matches a word with its leading whitespace, plus any trailing whitespace at the end of the text.
_WORD_WITH_WHITESPACE_PATTERN = (
    r"\G[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++(?:[\x20\x09-\x0D]++\z)?"
)


@dataclass(frozen=True)
class SourceMix:
    """A weighted mix of ``budget`` times the corpus size, capped at ``most_epochs`` uses per word.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a list that is
    cycled over the sources in code point order, nulls last. Blocks hold ``block_words`` words
    regardless of corpus size, and only an exhausted shard ends in a partial block. Blocks are
    counted but never materialized, so small blocks add no cost and match the targets most closely.
    """

    weights: Weights
    budget: float = 1.0
    most_epochs: int = 2
    block_words: int = 8
    documents_per_shard: int = 4096
    seed: int = 42

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("Give one or more finite weights of 0 or more")

    def plan(self, docs: DataFrame) -> DataFrame:
        """Build the sampling plan for rows with doc_id, source and ``size`` (in words).

        Adds the per-source ``source_size`` and ``target``, the number of full ``copies`` of the
        document, the word ``spans`` (start, stop) of an extra partial copy, and ``taken``, the
        total words sampled. Null is treated as a regular source. Rows whose size is null or 0 are
        never sampled.
        """
        size = F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size")
        key_cols = ["doc_id", F.col("source").cast("string"), size]
        doc_sizes = store(docs.select(*key_cols))
        sources = self._apportion_to_sources(doc_sizes)
        shards = store(self._apportion_to_shards(doc_sizes, sources))

        df = self._in_shards(nest_input_row(docs, *key_cols), sources).join(
            shards, ["source_no", "shard"]
        )
        sort_key = F.xxhash64("doc_id", F.lit(self.seed), F.lit("order"))
        shard_window = Window.partitionBy("source_no", "shard").orderBy(
            sort_key, "size"
        )
        end_offset = F.sum("size").over(
            shard_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        df = self._select_blocks(df.withColumn("offset", end_offset - F.col("size")))
        output_cols = ("source_size", "target", "copies", "spans", "taken")
        return release(df, **{name: F.col(name) for name in output_cols})

    def _apportion_to_sources(self, sizes: DataFrame) -> DataFrame:
        """Return one row per source with its target, block allocation and shard count."""
        aggs = F.sum("size").alias("words"), F.count("*").alias("rows")
        totals = sizes.groupBy("source").agg(*aggs)
        limit = rows_per_task(sizes.sparkSession)
        local_totals = totals.limit(limit + 1).toArrow()
        if len(local_totals) > limit:
            return store(self._among_many_sources(store(totals)))
        return store(
            sizes.sparkSession.createDataFrame(self._among_few_sources(local_totals))
        )

    def _among_few_sources(self, totals: pa.Table) -> pa.Table:
        totals = totals.sort_by("source")
        word_counts = totals["words"].to_numpy()
        weights = self._weigh(totals["source"].to_pylist())
        caps = self.most_epochs * word_counts
        targets = allocate_capped_shares(self.budget * word_counts.sum(), weights, caps)
        max_blocks = np.ceil(caps / self.block_words)
        blocks = np.where(targets < caps, targets / self.block_words, max_blocks)
        block_budget = round(blocks.sum() + HALF_BLOCK_TOLERANCE)
        sources = {
            "source_name": totals["source"],
            "source_no": np.arange(len(totals)),
            "source_size": word_counts,
            "target": targets,
            "blocks": sainte_lague(weights, block_budget, max_blocks),
            "shards": -(-totals["rows"].to_numpy() // self.documents_per_shard),
        }
        return pa.table(sources)

    def _among_many_sources(self, totals: DataFrame) -> DataFrame:
        totals = totals.withColumn("is_null", F.col("source").isNull())
        sources = add_row_numbers(totals, [], ["is_null", "source"], "source_no")
        sources = sources.withColumn("source_no", F.col("source_no") - 1)
        cap = F.col("words") * self.most_epochs
        sources = store(sources.withColumns({"votes": self._weight(), "cap": cap}))
        count, total_words = sources.agg(F.count("*"), F.sum("words")).first()
        (level,) = solve_fill_levels(sources, [self.budget * total_words])

        target = F.col("target")
        max_blocks = F.ceil(cap / self.block_words)
        sources = sources.withColumn("target", capped_share_at_level(level)).withColumn(
            "cap", max_blocks
        )
        blocks = F.when(target < cap, target / self.block_words).otherwise(max_blocks)
        block_budget = round(
            sources.agg(F.sum(blocks)).first()[0] + HALF_BLOCK_TOLERANCE
        )
        low, high = solve_fill_levels(
            sources, [max(0, block_budget - count), block_budget + count]
        )
        params = {"corpus": 0, "seats": block_budget, "low": low, "high": high}
        sources = sources.withColumns(
            {name: F.lit(value) for name, value in params.items()}
        )
        return apportion(sources, "corpus", "source_no").select(
            F.col("source").alias("source_name"),
            "source_no",
            F.col("words").alias("source_size"),
            "target",
            F.col("won").alias("blocks"),
            F.ceil(F.col("rows") / self.documents_per_shard).alias("shards"),
        )

    def _weigh(self, sources: list[str | None]) -> np.ndarray:
        if isinstance(self.weights, Mapping):
            return np.array([self.weights.get(source, 0) for source in sources], float)
        return np.resize(np.array(self.weights, float), len(sources))

    def _weight(self) -> Column:
        """Return the Column equivalent of :meth:`_weigh`, using ``source`` and ``source_no``."""
        if not isinstance(self.weights, Mapping):
            return F.lit([*map(float, self.weights)])[
                F.col("source_no") % len(self.weights)
            ]
        weights = {
            name: float(weight)
            for name, weight in self.weights.items()
            if name is not None
        }
        weight_map = F.map_from_arrays(F.lit([*weights]), F.lit([*weights.values()]))
        mapped_weight = F.try_element_at(
            weight_map.cast("map<string, double>"), "source"
        )
        null_source_weight = F.when(
            F.col("source").isNull(), float(self.weights.get(None, 0))
        )
        return F.coalesce(null_source_weight, mapped_weight, F.lit(0.0))

    def _in_shards(self, df: DataFrame, sources: DataFrame) -> DataFrame:
        joined = df.join(sources, F.col("source").eqNullSafe(F.col("source_name")))
        shard = F.pmod(F.xxhash64("doc_id", "size", F.lit(self.seed)), "shards")
        return joined.withColumn("shard", shard)

    def _apportion_to_shards(self, sizes: DataFrame, sources: DataFrame) -> DataFrame:
        """Return one row per shard with its size and block ``quota``."""
        shards = (
            self._in_shards(sizes, sources)
            .groupBy("source_no", "shard", "blocks", "shards", "source_size")
            .agg(F.sum("size").alias("shard_size"))
        )
        is_large_source = F.col("shards") > rows_per_task(sizes.sparkSession)
        if sources.filter(is_large_source).isEmpty():
            return self._among_few_shards(shards)
        shards = store(shards)
        small_source_quotas = self._among_few_shards(shards.filter(~is_large_source))
        return small_source_quotas.union(
            self._among_many_shards(shards.filter(is_large_source))
        )

    def _among_few_shards(self, shards: DataFrame) -> DataFrame:
        max_epochs = self.most_epochs
        block_size = self.block_words

        def assign_quotas(shards: pa.Table) -> pa.Table:
            shards = shards.sort_by("shard")
            word_counts = shards["shard_size"].to_numpy()
            max_blocks = np.ceil(max_epochs * word_counts / block_size)
            quota = sainte_lague(word_counts, shards["blocks"][0].as_py(), max_blocks)
            return shards.drop_columns("blocks").append_column("quota", pa.array(quota))

        return (
            shards.select("source_no", "shard", "shard_size", "blocks")
            .groupBy("source_no")
            .applyInArrow(
                assign_quotas, "source_no long, shard long, shard_size long, quota long"
            )
        )

    def _among_many_shards(self, shards: DataFrame) -> DataFrame:
        """Assign shard quotas using distributed apportionment.

        No shard reaches its cap below ``cap_level``, so the fill levels need no search.
        """
        cap_level = self.most_epochs / self.block_words
        size = F.greatest("source_size", F.lit(1))
        low, high = (
            (F.col("blocks") + sign * F.col("shards")) / size for sign in (-1, 1)
        )
        params = {
            "votes": F.col("shard_size"),
            "cap": F.ceil(F.col("shard_size") * self.most_epochs / self.block_words),
            "seats": F.col("blocks"),
            "low": low,
            "high": F.when(high <= cap_level, high).otherwise(math.inf),
        }
        allocated = apportion(shards.withColumns(params), "source_no", "shard")
        return allocated.select(
            "source_no", "shard", "shard_size", F.col("won").alias("quota")
        )

    def _select_blocks(self, df: DataFrame) -> DataFrame:
        """Intersect each document, starting at ``offset``, with its shard's selected blocks."""
        size = F.col("size")
        epoch_size = F.greatest("shard_size", F.lit(1))
        block_size = self.block_words
        quota_words = F.least(
            F.col("quota") * block_size, F.col("shard_size") * self.most_epochs
        )
        random_offset = F.pmod(
            F.xxhash64("source", "shard", F.lit(self.seed)), epoch_size
        )
        rel_start = random_offset - random_offset % block_size - F.col("offset")

        def clip_span(start: Column) -> Column:
            stop = F.least(start + quota_words % epoch_size, size)
            return F.struct(
                F.greatest(start, F.lit(0)).alias("start"), stop.alias("stop")
            )

        spans = F.filter(
            F.array(clip_span(rel_start - epoch_size), clip_span(rel_start)),
            lambda s: s.start < s.stop,
        )
        span_words = F.aggregate(
            "spans", F.lit(0).cast("long"), lambda acc, s: acc + s.stop - s.start
        )
        epochs = ((quota_words - quota_words % epoch_size) / epoch_size).cast("long")
        is_full = span_words == size
        return df.withColumn("spans", spans).withColumns(
            {
                "copies": F.when(size == 0, 0)
                .otherwise(epochs + is_full.cast("int"))
                .cast("int"),
                "spans": F.filter("spans", lambda _: ~is_full),
                "taken": epochs * size + span_words,
            }
        )


def materialize_mix(plan: DataFrame) -> DataFrame:
    """Expand a mix plan into one row per full copy, plus a partial copy for rows with spans."""

    def extract_spans(words: Column) -> Column:
        slices = F.transform(
            "row.spans", lambda s: F.slice(words, s.start + 1, s.stop - s.start)
        )
        return F.array_join(F.flatten(slices), "")

    partial_flags = F.concat(
        F.array_repeat(F.lit(False), "copies"),
        F.array_repeat(F.lit(True), F.sign(F.size("spans")).cast("int")),
    )
    partial_text = evaluate_once(
        F.regexp_extract_all("row.text", F.lit(_WORD_WITH_WHITESPACE_PATTERN), 0),
        extract_spans,
    )
    copies = nest_input_row(plan, F.explode(partial_flags).alias("is_cut"))
    return release(
        copies, text=F.when(F.col("is_cut"), partial_text).otherwise(F.col("row.text"))
    )
