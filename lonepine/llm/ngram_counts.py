"""Compute corpus-wide n-gram counts for every token without shuffling one row per token.

Documents are packed into blocks. Each block sends its distinct n-grams and their local counts to
the shards that own their hash ranges. Each shard sums the counts and returns the totals in request
order. This pre-aggregation limits skew: even a very frequent n-gram is sent only once per block.

The numbers of blocks and shards both grow with the corpus, so at scale requests go through relays.
A relay merges requests for a wide hash range, then acts as a block and requests narrower ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from enum import IntEnum
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lonepine.llm.arrays import (
    GOLDEN_GAMMA,
    dense_ranks,
    flatten_list_array,
    list_array,
    offsets_of,
    pack,
    run_offsets,
    mix64,
    unpack,
)
from lonepine.llm.rows import store
from lonepine.llm.text import Words, sliced_batches

# Sentinel used as the end-of-document token and as padding before a document's first word.
BOUNDARY_HASH = np.uint64(1)

# Maximum fan-out: the number of rows a block or relay may split its request into.
MOST_PARCELS = 1024

_BLOCK_SCHEMA = (
    "use int, tokens long, doc_ids array<long>, lengths array<long>, "
    "vocabulary binary, codes binary"
)
_REQUEST_SCHEMA = "block long, use int, shard int, gaps binary, counts binary"
_RESPONSE_SCHEMA = "block long, shard int, trained binary, retained binary, types long, retained_types long"


class DataSplit(IntEnum):
    """The split a document belongs to. RETAINED and DELETED together form the training set."""

    SCORED_ONLY = 0
    RETAINED = 1
    DELETED = 2


def pack_blocks(docs: DataFrame, tokens_per_block: int) -> DataFrame:
    """Tokenize (doc_id, text, use) rows into numbered blocks of whole documents from one split."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = {}
        for batch in sliced_batches(batches):
            splits = batch["use"].to_numpy()
            for split in np.unique(splits).tolist():
                part = batch.filter(splits == split)
                words = Words.of(part["text"])
                tokens = np.insert(words.hashes(), words.counts.cumsum(), BOUNDARY_HASH)
                buffers.setdefault(split, []).append(
                    (part["doc_id"], words.counts + 1, tokens)
                )
                if (
                    sum(len(tokens) for *_, tokens in buffers[split])
                    >= tokens_per_block
                ):
                    yield _block(split, buffers.pop(split))
        for split, parts in buffers.items():
            yield _block(split, parts)

    return docs.mapInArrow(build_blocks, _BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _block(
    use: int, parts: list[tuple[pa.Array, np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    doc_ids, lengths, tokens = zip(*parts)
    doc_ids = pa.concat_arrays(doc_ids)
    encoded = pc.dictionary_encode(np.concatenate(tokens))
    return pa.record_batch(
        {
            "use": pa.array([use], pa.int32()),
            "tokens": [len(encoded)],
            "doc_ids": list_array(doc_ids, [0, len(doc_ids)]),
            "lengths": [np.concatenate(lengths)],
            "vocabulary": [pack(encoded.dictionary.to_numpy())],
            "codes": [pack(encoded.indices.to_numpy())],
        }
    )


def lag_within_documents(
    values: np.ndarray, lengths: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
    shifted = np.roll(values, 1)
    shifted[offsets_of(lengths)[:-1]] = fill_value
    return shifted


def _ngram_hashes(block: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token of the block, for n = 1, 2, ..."""
    vocabulary = unpack(block["vocabulary"][0].as_py(), np.uint64)
    tokens = hashes = vocabulary[unpack(block["codes"][0].as_py(), np.int32)]
    lengths, _ = flatten_list_array(block["lengths"])
    while True:
        yield hashes
        hashes = mix64(
            lag_within_documents(hashes, lengths, BOUNDARY_HASH) * GOLDEN_GAMMA + tokens
        )


def count_ngrams(
    blocks: DataFrame, n: int, tokens: int, tokens_per_shard: int
) -> DataFrame:
    """Return shard responses with n-gram counts for the full training set and the retained split.

    Summing ``types`` and ``retained_types`` over all rows gives the distinct n-gram count of each.
    """
    ranges_by_hop = plan_hops(math.ceil(tokens / tokens_per_shard))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            hashes = np.sort(next(islice(_ngram_hashes(block), n - 1, None)))
            runs = run_offsets(hashes)
            requester = block.select(["block", "use"])
            yield parcels(requester, hashes[runs[:-1]], np.diff(runs), ranges_by_hop[0])

    return _route_requests(
        blocks.mapInArrow(build_requests, _REQUEST_SCHEMA), ranges_by_hop
    ).withColumn("n", F.lit(n))


def plan_hops(shards: int) -> list[int]:
    """Return the number of hash ranges after each hop, reaching ``shards`` in the fewest hops."""
    num_hops = next(n for n in count(1) if MOST_PARCELS**n >= shards)
    fan_out = next(width for width in count(1) if width**num_hops >= shards)
    return [fan_out**hop for hop in range(1, num_hops + 1)]


def parcels(
    requester: pa.RecordBatch, hashes: np.ndarray, counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Range-partition sorted, distinct hashes into one delta-encoded request per non-empty shard."""
    shard_ids = ((hashes >> 32) * np.uint64(shards) >> 32).astype(np.int32)
    starts = run_offsets(shard_ids)[:-1]
    deltas = [
        pack(np.diff(part, prepend=np.uint64(0)))
        for part in np.split(hashes, starts[1:])
    ]
    return (
        requester.take(np.zeros(len(starts), int))
        .append_column("shard", pa.array(shard_ids[starts]))
        .append_column("gaps", pa.array(deltas))
        .append_column(
            "counts", pa.array(map(pack, np.split(counts, starts[1:])), pa.binary())
        )
    )


def _route_requests(requests: DataFrame, ranges_by_hop: list[int]) -> DataFrame:
    num_ranges, *next_ranges = ranges_by_hop
    if not next_ranges:
        by_shard = requests.repartitionById(num_ranges, "shard").groupBy("shard")
        return by_shard.applyInArrow(_build_shard_responses, _RESPONSE_SCHEMA)

    def merge_and_forward(incoming: pa.Table) -> pa.Table:
        hashes, ngram_ids, counts, _ = _decode_requests(incoming)
        distinct_hashes = np.empty(ngram_ids.max() + 1, np.uint64)
        distinct_hashes[ngram_ids] = hashes
        requester = (
            incoming.select(["relay", "use"]).rename_columns(["block", "use"]).take([0])
        )
        totals = np.bincount(ngram_ids, counts).astype(np.int64)
        return pa.table(
            parcels(requester.to_batches()[0], distinct_hashes, totals, next_ranges[0])
        )

    # Use as many relays per split as there are shards, so no relay merges more data than a shard.
    num_shards = next_ranges[-1]
    relays_per_range = next_ranges[-1] // num_ranges
    relay_idx = F.col("shard").cast("long") * relays_per_range + F.pmod(
        F.xxhash64("block"), F.lit(relays_per_range)
    )
    relay_requests = store(
        requests.withColumn("relay", relay_idx * len(DataSplit) + F.col("use"))
    )
    by_relay = relay_requests.repartition(num_shards, "relay").groupBy("relay")
    responses = store(
        _route_requests(
            by_relay.applyInArrow(merge_and_forward, _REQUEST_SCHEMA), next_ranges
        )
    )
    cogrouped = by_relay.cogroup(
        responses.repartition(num_shards, "block").groupBy("block")
    )
    return cogrouped.applyInArrow(_build_relay_responses, _RESPONSE_SCHEMA)


def _decode_requests(requests: pa.Table) -> tuple[np.ndarray, ...]:
    """Return all requested hashes, their dense ranks and counts, and the size of each request."""
    decoded = [
        unpack(deltas.as_py(), np.uint64).cumsum() for deltas in requests["gaps"]
    ]
    hashes = np.concatenate(decoded)
    sizes = np.array([len(part) for part in decoded])
    return hashes, dense_ranks(hashes), _unpack_counts(requests["counts"]), sizes


def _unpack_counts(parts: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([unpack(part.as_py(), np.int64) for part in parts])


def _build_shard_responses(requests: pa.Table) -> pa.Table:
    _, ngram_ids, counts, sizes = _decode_requests(requests)
    splits = requests["use"].to_numpy()
    totals = [
        np.bincount(ngram_ids, counts * np.repeat(mask, sizes)).astype(np.int64)
        for mask in (splits != DataSplit.SCORED_ONLY, splits == DataSplit.RETAINED)
    ]
    return _encode_responses(
        requests, ngram_ids, sizes, totals, [*map(np.count_nonzero, totals)]
    )


def _build_relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    """Build a relay's responses from those it received from the next hop."""
    _, ngram_ids, _, sizes = _decode_requests(requests)
    count_columns = answers.sort_by("shard").select(["trained", "retained"]).columns
    totals = [
        None if column.null_count else _unpack_counts(column)
        for column in count_columns
    ]
    types = [pc.sum(answers[name]).as_py() for name in ("types", "retained_types")]
    return _encode_responses(requests, ngram_ids, sizes, totals, types)


def _encode_responses(
    requests: pa.Table,
    ngram_ids: np.ndarray,
    sizes: np.ndarray,
    totals: list,
    types: list[int],
) -> pa.Table:
    """Encode each request's training totals, plus its retained totals where needed for tuning."""
    (trained, retained), splits = totals, requests["use"].to_numpy()
    ids_by_block = np.split(ngram_ids, sizes.cumsum()[:-1])
    is_first_row = np.arange(len(requests)) == 0
    tuning_counts = [
        pack(retained[ids]) if split == DataSplit.DELETED else None
        for ids, split in zip(ids_by_block, splits)
    ]
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "trained": [pack(trained[ids]) for ids in ids_by_block],
            "retained": pa.array(tuning_counts, pa.binary()),
            "types": is_first_row * types[0],
            "retained_types": is_first_row * types[1],
        }
    )


def lookup_token_counts(
    block: pa.Table, answers: pa.Table, order: int
) -> list[np.ndarray]:
    """Look up the ``counts`` of the n-grams ending at each token, for n = 1 to ``order``."""
    counts = []
    for n, hashes in zip(range(1, order + 1), _ngram_hashes(block)):
        packed_counts = answers.filter(pc.equal(answers["n"], n)).sort_by("shard")[
            "counts"
        ]
        counts.append(_unpack_counts(packed_counts).astype(float)[dense_ranks(hashes)])
    return counts
