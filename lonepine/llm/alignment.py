"""Align the output of two tokenizers, A and B, over a corpus for cross-tokenizer distillation.

Two tokens are *linked* if their byte spans overlap. Token boundaries shared by both tokenizers
split a text into *groups*. Each text is tokenized once, in full, and stored in blocks of memoized
windows. Link counts are pre-aggregated by token id pair, so even a frequent pair is shuffled only
once per block. Global counts are joined back to the blocks, as they may be too large to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lonepine.llm.arrays import list_array, release_memory
from lonepine.llm.rows import store
from lonepine.llm.text import sliced_batches
from lonepine.llm.token_windows import (
    PACKED_COLUMNS,
    TokenSequences,
    WindowedTexts,
    WindowLinks,
    segment_sums,
)
from lonepine.llm.vocabularies import Encoder, Vocabulary
from lonepine.session import shuffle_partitions

BLOCKS_PER_TASK = 16

_BLOCK_SCHEMA = ", ".join(
    [
        "doc_ids array<long>, pairs array<long>, counts array<long>",
        *map("{} binary".format, PACKED_COLUMNS),
    ]
)
_SUMMARY_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
_LINKED_TOKENS_SCHEMA = (
    "ids_a array<int>, ids_b array<int>, "
    "links array<struct<a int, b int, count long, is_best boolean>>"
)

# Takes a block's texts, its window links, and each link's corpus-wide count and is_best flag.
ReportBuilder = Callable[[WindowedTexts, WindowLinks, pa.Table], dict]


@dataclass(frozen=True)
class CorpusAlignment:
    """A materialized corpus alignment that can be reused across reports."""

    blocks: DataFrame
    counted: DataFrame
    spellings: tuple[pa.Array, pa.Array]

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        vocab_a: Vocabulary,
        vocab_b: Vocabulary,
        block_bytes: int = 4 << 20,
    ) -> CorpusAlignment:
        """Build the alignment from the doc_id and text columns. Other columns are dropped.

        Each text is prefixed with a space, and special token strings are treated as plain text.
        A text has no tokens if it is null or empty, or if either tokenization is lossy. Duplicate
        rows are counted separately. A text longer than ``block_bytes`` gets its own block.
        """
        token_bytes = vocab_a.spellings, vocab_b.spellings

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoders = vocab_a.encoder(), vocab_b.encoder()
            for batch in sliced_batches(batches, block_bytes):
                tokens = _tokenize_lossless(batch["text"], encoders, token_bytes)
                yield _block(batch["doc_id"], WindowedTexts.cut(*tokens))

        blocks_df = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            build_blocks, _BLOCK_SCHEMA
        )
        blocks_df = store(
            blocks_df.withColumn("block", F.monotonically_increasing_id())
        )
        # Each window partition has at most one row per token id in A.
        max_count = F.max("count").over(Window.partitionBy("b_id"))
        pair_counts_df = (
            blocks_df.select(
                F.inline(F.arrays_zip("pairs", "counts")).alias("pair", "count")
            )
            .groupBy("pair")
            .agg(F.sum("count").alias("count"))
            .withColumn("a_id", F.shiftright("pair", 32).cast("int"))
            .withColumn("b_id", (F.col("pair") % (1 << 32)).cast("int"))
            .withColumn("is_best", F.col("count") == max_count)
        )
        return cls(blocks_df, store(pair_counts_df), token_bytes)

    def pair_counts(self) -> DataFrame:
        """Return the ``count`` per linked (a_id, b_id). ``is_best`` flags the maximum per b_id."""
        return self.counted.select("a_id", "b_id", "count", "is_best")

    def summaries(self) -> DataFrame:
        """Return each document's token, group and link counts, along with its ``groups``.

        ``n_best`` counts the links flagged ``is_best``, including ties, and ``count_sum`` sums the
        corpus-wide counts of all its links. ``groups`` formats the ids as ``a1,a2|b1;a3|b2,b3``.
        For a document with no tokens, ``groups`` is empty and all counts are 0.
        """
        return self._report(_build_summary_report, _SUMMARY_SCHEMA)

    def linked_tokens(self) -> DataFrame:
        """Return each document's ``ids_a``, ``ids_b`` and the ``links`` between their positions."""
        return self._report(_build_linked_tokens_report, _LINKED_TOKENS_SCHEMA)

    def _report(self, build_report: ReportBuilder, schema: str) -> DataFrame:
        token_bytes = self.spellings

        def process_block(block: pa.Table, counted: pa.Table) -> pa.Table:
            release_memory()
            texts = WindowedTexts.unpack(block, token_bytes)
            links = WindowLinks(texts.a, texts.b)
            pair_indices = pc.index_in(links.pairs(), counted["pair"].combine_chunks())
            columns = build_report(
                texts, links, counted.select(["count", "is_best"]).take(pair_indices)
            )
            return pa.table({"doc_id": pc.list_flatten(block["doc_ids"]), **columns})

        block_pairs_df = self.blocks.select(
            F.col("block").alias("asker"), F.explode("pairs").alias("pair")
        )
        pair_counts_df = block_pairs_df.join(
            self.counted.select("pair", "count", "is_best"), "pair"
        )
        num_partitions = math.ceil(self.blocks.count() / BLOCKS_PER_TASK)
        num_partitions = max(
            num_partitions, shuffle_partitions(self.blocks.sparkSession)
        )
        blocks = (
            self.blocks.drop("pairs", "counts")
            .repartition(num_partitions, "block")
            .groupBy("block")
        )
        cogrouped = blocks.cogroup(
            pair_counts_df.repartition(num_partitions, "asker").groupBy("asker")
        )
        return cogrouped.applyInArrow(process_block, f"doc_id long, {schema}")


def _tokenize_lossless(
    texts: pa.Array,
    encoders: tuple[Encoder, Encoder],
    token_bytes: tuple[pa.Array, pa.Array],
) -> list[TokenSequences]:
    """Tokenize with both encoders. A text gets no tokens unless both round-trip it exactly."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    tokenizations = [
        TokenSequences.of(encode(texts), vocab)
        for encode, vocab in zip(encoders, token_bytes)
    ]
    prefixed_texts = pc.binary_replace_slice(texts, 0, 0, " ")
    round_trips = (
        pc.equal(tokens.spelled(), prefixed_texts) for tokens in tokenizations
    )
    is_lossless = np.logical_and.reduce(
        [pc.greater(pc.binary_length(texts), 0), *round_trips]
    )
    if is_lossless.all():
        return tokenizations
    return [tokens.take(np.arange(len(texts)), is_lossless) for tokens in tokenizations]


def _block(doc_ids: pa.Array, texts: WindowedTexts) -> pa.RecordBatch:
    links = WindowLinks(texts.a, texts.b)
    pairs = pc.dictionary_encode(links.pairs())
    link_weights = np.repeat(np.bincount(texts.codes), np.diff(links.link_offsets))
    counts = np.bincount(pairs.indices, link_weights).astype(np.int64)
    columns = {"doc_ids": doc_ids, "pairs": pairs.dictionary, "counts": counts}
    columns = {
        name: list_array(values, [0, len(values)]) for name, values in columns.items()
    }
    return pa.record_batch(columns | texts.pack())


def _build_summary_report(
    texts: WindowedTexts, links: WindowLinks, counted: pa.Table
) -> dict:
    window_stats = {
        "n_a": np.diff(texts.a.offsets),
        "n_b": np.diff(texts.b.offsets),
        "n_groups": np.diff(links.group_offsets),
        "n_links": np.diff(links.link_offsets),
        "n_best": segment_sums(counted["is_best"].to_numpy(), links.link_offsets),
        "count_sum": segment_sums(counted["count"].to_numpy(), links.link_offsets),
    }
    groups = pc.binary_replace_slice(texts.joined(links.notation()), 0, 1, "").cast(
        pa.string()
    )
    return {name: texts.totals(values) for name, values in window_stats.items()} | {
        "groups": groups
    }


def _build_linked_tokens_report(
    texts: WindowedTexts, links: WindowLinks, counted: pa.Table
) -> dict:
    link_indices, text_offsets = texts.expand(links.link_offsets)
    links_per_occurrence = np.diff(links.link_offsets)[texts.codes]
    columns, fields = {}, {}
    for name, tokens, positions in (
        ("a", texts.a, links.token_a),
        ("b", texts.b, links.token_b),
    ):
        token_indices, offsets = texts.expand(tokens.offsets)
        columns[f"ids_{name}"] = list_array(tokens.ids[token_indices], offsets)
        fields[name] = (
            positions[link_indices]
            + np.repeat(texts.shifts(tokens), links_per_occurrence)
        ).astype(np.int32)
    fields |= {
        name: counted[name].to_numpy()[link_indices] for name in counted.column_names
    }
    return columns | {
        "links": list_array(pa.record_batch(fields).to_struct_array(), text_offsets)
    }
