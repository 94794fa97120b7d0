"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer).

A token's probability interpolates a uniform distribution with the maximum-likelihood estimates of
every order. The weights depend on the longest context seen in training and on its frequency. They
are learned by expectation-maximisation on training documents held out from the counts, and then
applied to the counts of all training documents.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lonepine.llm.arrays import flatten_list_array, offsets_of
from lonepine.llm.ngram_counts import (
    DataSplit,
    count_ngrams,
    lookup_token_counts,
    pack_blocks,
    lag_within_documents,
)
from lonepine.llm.rows import store
from lonepine.session import shuffle_partitions
from lonepine.sources.scratch import materialize_in_parent_scope, scratch_scope

# Contexts are bucketed by the bit length of their count, capped at this value.
FREQUENCY_CLASSES = 24
MAX_EM_ITERATIONS = 40
MIN_GAIN_PER_TOKEN = 5e-4
BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class CorpusStats:
    """Size of the corpus that the n-gram counts were computed from."""

    documents: int
    tokens: int
    types: int


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    held_out_fraction: float = 0.1,
    tokens_per_task: int = 1_000_000,
) -> DataFrame:
    """Train on the rows of ``docs`` for which ``training`` is true, and score every row.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A null
    or empty text has only the end token. Each output row has doc_id, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``score`` (the log10 probability of the text) and
    ``base_score`` (the same under an add-one unigram baseline). All out-of-vocabulary words are
    treated as one type. Duplicate rows count each time; with no training rows, both scores are 0.

    A training document is scored with its own counts included, which greatly inflates its score.
    Compare scores only among training rows or only among non-training rows.

    A task needs up to 400 bytes of memory for each of its ``tokens_per_task``.
    """
    is_held_out = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < held_out_fraction * (
        1 << 20
    )
    split = F.when(is_held_out, DataSplit.DELETED.value).otherwise(
        DataSplit.RETAINED.value
    )
    split = F.when(training, split).otherwise(DataSplit.SCORED_ONLY.value)
    texts = docs.select(F.col("doc_id").cast("long"), "text", split.alias("use"))
    with scratch_scope():
        blocks = store(pack_blocks(texts, tokens_per_task))
        sizes = (
            blocks.groupBy("use")
            .agg(F.sum(F.size("lengths")), F.sum("tokens"))
            .collect()
        )
        total_tokens = sum(size[2] for size in sizes)
        counts_by_order = [
            store(count_ngrams(blocks, n, total_tokens, tokens_per_task))
            for n in range(1, order + 1)
        ]
        types, retained_types = (
            counts_by_order[0].agg(F.sum("types"), F.sum("retained_types")).first()
        )
        train_stats = _compute_corpus_stats(
            sizes, {DataSplit.RETAINED, DataSplit.DELETED}, types
        )
        retained_stats = _compute_corpus_stats(
            sizes, {DataSplit.RETAINED}, retained_types
        )

        responses = reduce(DataFrame.union, counts_by_order)
        weights = learn_weights(
            store(_count_held_out_events(blocks, responses, retained_stats, order)),
            order,
        )
        return materialize_in_parent_scope(
            store(_scores(blocks, responses, train_stats, weights))
        )


def learn_weights(events: DataFrame, order: int) -> np.ndarray:
    """Learn mixture weights by bucket and order from held-out rows of bucket, count and p0 to pn.

    Each EM iteration is one aggregation over all events. A pseudo-count of one per usable order
    keeps those weights positive and gives a bucket without events a uniform mixture.
    """
    max_order = np.arange((order + 1) * FREQUENCY_CLASSES) // FREQUENCY_CLASSES
    order_mask = (np.arange(order + 1) <= max_order[:, None]).astype(float)
    weights, prev_log_likelihood = (
        order_mask / order_mask.sum(axis=1, keepdims=True),
        -math.inf,
    )
    for _ in range(MAX_EM_ITERATIONS):
        terms = [
            F.lit(weights[:, n].copy())[F.col("bucket")] * F.col(f"p{n}")
            for n in range(order + 1)
        ]
        mixture_prob, count = reduce(operator.add, terms), F.col("count")
        responsibilities = F.array(
            *(F.sum(count * term / mixture_prob) for term in terms)
        )
        bucket_stats = events.groupBy("bucket").agg(
            responsibilities, F.sum(count * F.log(mixture_prob)), F.sum(count)
        )
        expected_counts = order_mask.copy()
        log_likelihood = 0.0
        total_tokens = 0
        for (
            bucket,
            bucket_counts,
            bucket_log_likelihood,
            bucket_tokens,
        ) in bucket_stats.collect():
            expected_counts[bucket] += bucket_counts
            log_likelihood = log_likelihood + bucket_log_likelihood
            total_tokens = total_tokens + bucket_tokens
        # Round to float32 to mask differences from Spark's nondeterministic summation order.
        weights = (
            (expected_counts / expected_counts.sum(axis=1, keepdims=True))
            .astype(np.float32)
            .astype(float)
        )
        if log_likelihood - prev_log_likelihood <= MIN_GAIN_PER_TOKEN * total_tokens:
            break
        prev_log_likelihood = log_likelihood
    return weights / weights.sum(axis=1, keepdims=True)


def _compute_corpus_stats(
    sizes: list[tuple[int, int, int]], splits: set[DataSplit], types: int | None
) -> CorpusStats:
    selected = [size for size in sizes if size[0] in splits]
    return CorpusStats(
        sum(size[1] for size in selected), sum(size[2] for size in selected), types or 0
    )


def _estimate_ngram_probabilities(
    counts: list[np.ndarray], lengths: np.ndarray, corpus: CorpusStats
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its uniform, unigram, bigram and higher-order estimates.

    Every word has a successor, so a context's count is that of the n-gram one token earlier.
    """
    num_tokens = len(counts[0])
    context_counts = [
        lag_within_documents(lower_order, lengths, corpus.documents)
        for lower_order in counts[:-1]
    ]
    bucket = np.zeros(num_tokens, np.int32)
    estimates = [np.full(num_tokens, 1 / (corpus.types + 1))]
    for n, (count, context_count) in enumerate(
        zip(counts, [float(corpus.tokens), *context_counts]), 1
    ):
        frequency_class = np.minimum(np.frexp(context_count)[1], FREQUENCY_CLASSES) - 1
        bucket = np.where(
            context_count > 0, n * FREQUENCY_CLASSES + frequency_class, bucket
        )
        estimates.append(count / np.maximum(context_count, 1))
    return bucket, estimates


def _cogroup_with_responses(blocks: DataFrame, responses: DataFrame, counts: str):
    """Cogroup each block with the shards' responses to its n-gram count lookups."""
    num_partitions = max(
        shuffle_partitions(blocks.sparkSession), blocks.count() // BLOCKS_PER_TASK
    )
    responses = responses.select(
        "block", "n", "shard", F.col(counts).alias("counts")
    ).dropna()
    blocks, responses = (
        df.repartition(num_partitions, "block").groupBy("block")
        for df in (blocks, responses)
    )
    return blocks.cogroup(responses)


def _count_held_out_events(
    blocks: DataFrame, responses: DataFrame, retained: CorpusStats, order: int
) -> DataFrame:
    """Count each combination of bucket and probability estimates in the held-out documents."""
    names = ["bucket", *(f"p{n}" for n in range(order + 1))]

    def count_events(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        lengths, _ = flatten_list_array(block["lengths"])
        bucket, estimates = _estimate_ngram_probabilities(
            lookup_token_counts(block, block_responses, order), lengths, retained
        )
        tokens = pa.table([bucket, *(p.astype(np.float32) for p in estimates)], names)
        event_counts = tokens.group_by(names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return event_counts.rename_columns([*names, "count"])

    schema = ", ".join(
        ["bucket int", *(f"{name} float" for name in names[1:]), "count long"]
    )
    held_out = blocks.filter(F.col("use") == DataSplit.DELETED.value)
    return _cogroup_with_responses(held_out, responses, "retained").applyInArrow(
        count_events, schema
    )


def _scores(
    blocks: DataFrame, responses: DataFrame, trained: CorpusStats, weights: np.ndarray
) -> DataFrame:
    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        lengths, _ = flatten_list_array(block["lengths"])
        starts = offsets_of(lengths)[:-1]
        counts = lookup_token_counts(block, block_responses, weights.shape[1] - 1)
        bucket, estimates = _estimate_ngram_probabilities(counts, lengths, trained)
        mixture_probs = sum(
            weights[:, n][bucket] * estimate for n, estimate in enumerate(estimates)
        )
        add_one_probs = (counts[0] + 1) / (trained.tokens + trained.types + 1)
        return pa.table(
            {
                "doc_id": pc.list_flatten(block["doc_ids"]),
                "n_tokens": lengths,
                "n_known": np.add.reduceat(counts[0] > 0, starts),
                "train_tokens": np.full(len(lengths), trained.tokens),
                "base_score": np.add.reduceat(np.log10(add_one_probs), starts),
                "score": np.add.reduceat(np.log10(mixture_probs), starts),
            }
        )

    count_fields = "doc_id long, n_tokens long, n_known long, train_tokens long"
    schema = f"{count_fields}, base_score double, score double"
    return _cogroup_with_responses(blocks, responses, "trained").applyInArrow(
        score_block, schema
    )
