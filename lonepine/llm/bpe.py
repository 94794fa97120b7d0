"""Byte-level BPE using dynamic programming over prefixes, equivalent to merge-based encoding.

A token sequence is the encoding of its bytes if and only if every adjacent pair is *compatible*:
encoding the pair's bytes yields the same two tokens. Each prefix of a word therefore has a unique
last token: the one ending there that is compatible with the last token of the preceding prefix.
An Aho-Corasick automaton lists the tokens that end at each byte, and backtracking through the last
tokens recovers the encoding in time linear in the word length.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from lonepine.llm.arrays import (
    bounded_slices,
    list_array,
    offsets_of,
    release_memory,
    run_offsets,
)
from lonepine.llm.rows import limit_arrow_batches
from lonepine.llm.text import (
    ASCII_WHITESPACE,
    binary_array,
    text_slices,
    translate,
    to_utf8_buffers,
)

# Pre-tokenization regex that byte-level tokenizers use to split text into words before merging.
WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

TEXT_BYTES_PER_STEP = 8 << 20
TOKENS_PER_STEP = 1 << 18
PAIR_CACHE_SIZE = 340_000
NO_TOKEN = -1

# A prime larger than any token id, used to combine two ids into one well-distributed dict key.
MAX_VOCAB_SIZE = 10_000_019


class BytePairCodec:
    """Column functions for encoding and decoding with a byte-level BPE tokenizer."""

    def __init__(self, spark: SparkSession, config: dict[str, Any]):
        limit_arrow_batches(spark)
        self._tables = spark.sparkContext.broadcast(build_tables(config))

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> BytePairCodec:
        """Load a ``tokenizers`` JSON file. Only the driver needs access to the file."""
        with open(path, encoding="utf-8") as file:
            return cls(spark, json.load(file))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids (empty for null). Added tokens map to their own ids."""
        tables = self._tables

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from TextEncoder(tables.value).encode_batches(batches)

        return bpe_encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        tables = self._tables

        @F.arrow_udf("string")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token_bytes = pa.array(tables.value["spellings"], pa.binary())
            for id_lists in batches:
                yield _decode(id_lists, token_bytes)

        return bpe_decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` text using a single Python UDF."""
        tables = self._tables

        @F.arrow_udf("struct<ids:array<int>,decoded:string>")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token_bytes = pa.array(tables.value["spellings"], pa.binary())
            for ids in TextEncoder(tables.value).encode_batches(batches):
                yield pa.StructArray.from_arrays(
                    [ids, _decode(ids, token_bytes)], ["ids", "decoded"]
                )

        return bpe_round_trip(text)


def _decode(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    texts = []
    for chunk in bounded_slices(lengths, TOKENS_PER_STEP):
        tokens = id_lists[chunk].flatten().fill_null(NO_TOKEN).to_numpy()
        valid_ids = pa.array(tokens, mask=(tokens < 0) | (tokens >= len(token_bytes)))
        data, offsets = to_utf8_buffers(token_bytes.take(valid_ids))
        spans = pairwise(offsets[offsets_of(lengths[chunk])])
        texts += [
            data[start:stop].tobytes().decode(errors="replace") for start, stop in spans
        ]
    return pa.array(texts, pa.string())


def build_tables(config: dict[str, Any]) -> dict[str, Any]:
    """Build plain-data lookup tables for executors. Their size depends only on the vocabulary."""
    require_plain_byte_level(config)
    vocab = config["model"]["vocab"]
    byte_decoder = unicode_to_byte_map()
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    token_bytes = [b""] * (max([*vocab.values(), *added_tokens.values()]) + 1)
    for name, token in (vocab | added_tokens).items():
        token_bytes[token] = (
            name.encode()
            if name in added_tokens
            else bytes(map(byte_decoder.get, name))
        )

    # Single-byte tokens have no merge pair and rank before all merges.
    merge_pairs = [None] * len(token_bytes)
    ranks = [-1] * len(token_bytes)
    for rank, merge in enumerate(config["model"]["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if merge_pairs[vocab[left + right]] or any(
            len(n) > 1 and not merge_pairs[vocab[n]] for n in (left, right)
        ):
            raise ValueError(
                "Each token must come from one merge of tokens that were made earlier"
            )
        merge_pairs[vocab[left + right]], ranks[vocab[left + right]] = (
            vocab[left],
            vocab[right],
        ), rank

    is_valid_pair = _make_pair_validator(merge_pairs, ranks)
    reachable = {vocab[character] for character in byte_decoder}
    for rank, token in sorted(
        (rank, token) for token, rank in enumerate(ranks) if rank >= 0
    ):
        if reachable.issuperset(merge_pairs[token]) and is_valid_pair(
            *merge_pairs[token], rank
        ):
            reachable.add(token)
    automaton = _automaton({token_bytes[token]: token for token in reachable})
    pattern = word_pattern()
    return dict(
        spellings=token_bytes,
        parts=merge_pairs,
        ranks=ranks,
        automaton=automaton,
        added=added_tokens,
        words=pattern,
    )


def word_pattern() -> str:
    """Return the pre-tokenization regex with its character classes expanded to explicit ranges."""
    return WORD_PATTERN.format(
        L=_expand_character_class(r"\p{L}"),
        N=_expand_character_class(r"\p{N}"),
        S=_expand_character_class(r"\s"),
    )


def require_plain_byte_level(config: dict[str, Any]) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in config["added_tokens"]:
        unsupported_options += [
            *map(token.get, ("single_word", "lstrip", "rstrip")),
            re.search(r"\s", token["content"]),
        ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if model.get("type") != "BPE" or not is_byte_level or any(unsupported_options):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


def unicode_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 is unchanged; others start at U+0100."""
    remapped = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


@cache
def _expand_character_class(expression: str) -> str:
    """Expand a character class to ranges, using the ``tokenizers`` library's Unicode version."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    matched_chars = normalizers.Replace(Regex(f"[^{expression}]+"), "").normalize_str(
        all_chars
    )
    code_points = np.frombuffer(matched_chars.encode("utf-32-le"), np.int32)
    runs = run_offsets(code_points - np.arange(len(code_points)))
    return "".join(
        rf"\U{code_points[a]:08x}-\U{code_points[b - 1]:08x}"
        for a, b in zip(runs, runs[1:])
    )


def _automaton(
    tokens: dict[bytes, int],
) -> tuple[dict[int, int], list[int], list[tuple[int, ...]]]:
    """Build an Aho-Corasick automaton over the tokens.

    Returns the transitions keyed by ``state << 8 | byte``, the suffix links, and each state's
    output tokens, longest first.
    """
    prefixes = {
        token_bytes[:end]
        for token_bytes in tokens
        for end in range(len(token_bytes) + 1)
    }
    states = {prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))}
    transitions, suffix_links, outputs = {}, [0], [()]
    for prefix, state in states.items():
        if prefix:
            transitions[states[prefix[:-1]] << 8 | prefix[-1]] = state
            suffixes = (prefix[start:] for start in range(1, len(prefix) + 1))
            suffix_links.append(
                next(states[suffix] for suffix in suffixes if suffix in states)
            )
            exact_match = (tokens[prefix],) if prefix in tokens else ()
            outputs.append(exact_match + outputs[suffix_links[-1]])
    return transitions, suffix_links, outputs


def _make_pair_validator(
    merge_pairs: list[tuple[int, int] | None], ranks: list[int]
) -> Callable[..., bool]:
    merge_ranks = {pair: rank for pair, rank in zip(merge_pairs, ranks) if pair}
    sentinel_rank = len(ranks)

    def is_valid_pair(left: int, right: int, rank_limit: int = sentinel_rank) -> bool:
        """Check that no merge below ``rank_limit`` crosses the boundary as both tokens are built.

        Merges at the boundary are undone in reverse order. On equal rank, the leftmost merge is
        applied first.
        """
        while merge_ranks.get((left, right), sentinel_rank) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit = ranks[left]
                left = merge_pairs[left][1]
            elif merge_pairs[right]:
                rank_limit = ranks[right] + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    return is_valid_pair


class TextEncoder:
    """Per-task text encoder that reuses the results for shared word prefixes within a batch."""

    def __init__(self, tables: dict[str, Any]):
        self._added = {name.encode(): token for name, token in tables["added"].items()}
        longest_first = map(re.escape, sorted(tables["added"], key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._word_pattern = re.compile(tables["words"])
        self._automaton = tables["automaton"]
        self._lengths = [len(token_bytes) for token_bytes in tables["spellings"]]
        self._compatible = _PairCache(
            _make_pair_validator(tables["parts"], tables["ranks"])
        )

    def encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        for texts in batches:
            for chunk in text_slices(texts, TEXT_BYTES_PER_STEP):
                yield self.encode(texts[chunk])
                release_memory()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at guaranteed word boundaries, then tokenize each distinct segment once."""
        data, offsets = to_utf8_buffers(texts)
        boundaries = self._sure_word_ends(data, offsets)
        segments = pc.dictionary_encode(binary_array(data, boundaries))
        word_lists = map(
            self._words_of, segments.dictionary.to_numpy(zero_copy_only=False)
        )
        word_lists = pa.array(
            word_lists, pa.list_(pa.binary()), size=len(segments.dictionary)
        )
        words = pc.dictionary_encode(word_lists.flatten())
        order = pc.sort_indices(words.dictionary)
        encoded_words = self._encode_sorted(words.dictionary.take(order)).take(
            pc.sort_indices(order)
        )
        encoded_segments = _concat_binary_runs(
            encoded_words.take(words.indices), word_lists.offsets.to_numpy()
        )
        encoded_texts = _concat_binary_runs(
            encoded_segments.take(segments.indices),
            np.searchsorted(boundaries, offsets),
        )
        ids, id_offsets = to_utf8_buffers(encoded_texts)
        return list_array(ids.view(np.int32), id_offsets // 4)

    def _sure_word_ends(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets that are guaranteed to be word boundaries.

        A word ends before the first character of a whitespace run, and before the last one if more
        text follows. The next document and added tokens do not count as following text.
        """
        visible_ascii = range(33, 127)
        added_first_bytes = {name[0] for name in self._added}
        is_whitespace, can_end_word, can_start_word = (
            translate(data, bytes(byte in byte_class for byte in range(256))).view(bool)
            for byte_class in (
                ASCII_WHITESPACE,
                visible_ascii,
                set(visible_ascii) - added_first_bytes,
            )
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = is_whitespace[1:-1] & (
            can_end_word[:-2] | can_start_word[2:]
        )
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _words_of(self, segment: bytes) -> list[str]:
        text = segment.decode(errors="replace")
        if not self._added_pattern.search(text):
            return self._word_pattern.findall(text)
        words = []
        for position, part in enumerate(self._added_pattern.split(text)):
            words += [part] if position % 2 else self._word_pattern.findall(part)
        return words

    def _encode_sorted(self, words: pa.Array) -> pa.Array:
        """Encode sorted words, returning each word's token ids as packed 32-bit integers.

        ``last_tokens[n]`` and ``states[n]`` hold the last token and automaton state after n bytes.
        Both are reused for the prefix that a word shares with the previous word.
        """
        transitions, suffix_links, outputs = self._automaton
        lengths = self._lengths
        compatible = self._compatible
        word_bytes = words.to_numpy(zero_copy_only=False)
        states, last_tokens, encoded = [0], [NO_TOKEN], []
        for word, prefix_len in zip(
            word_bytes, _common_prefix_lengths(word_bytes).tolist()
        ):
            del states[prefix_len + 1 :], last_tokens[prefix_len + 1 :]
            state = states[-1]
            for byte in word[prefix_len:]:
                while (next_state := transitions.get(state << 8 | byte)) is None:
                    state = suffix_links[state]
                states.append(state := next_state)
                for token in outputs[state]:
                    prev_token = last_tokens[-lengths[token]]
                    if (
                        prev_token == NO_TOKEN
                        or compatible[prev_token * MAX_VOCAB_SIZE + token]
                    ):
                        last_tokens.append(token)
                        break
            ids, end = array("i"), len(word)
            while end:
                ids.append(token := last_tokens[end])
                end -= lengths[token]
            ids.reverse()
            if word in self._added:
                ids = array("i", [self._added[word]])
            encoded.append(ids.tobytes())
        return pa.array(encoded, pa.large_binary())


class _PairCache(dict):
    """Bounded cache of pair compatibility results, keyed by ``left * MAX_VOCAB_SIZE + right``."""

    def __init__(self, validator: Callable[[int, int], bool]):
        self._test = validator

    def __missing__(self, pair_key: int) -> bool:
        if len(self) >= PAIR_CACHE_SIZE:
            self.clear()
        self[pair_key] = is_valid = self._test(*divmod(pair_key, MAX_VOCAB_SIZE))
        return is_valid


def _common_prefix_lengths(words: np.ndarray) -> np.ndarray:
    """Return each word's common prefix length with the previous word, up to 15 bytes or a NUL."""
    prefixes = words.astype("S16").view(np.uint8).reshape(-1, 16)
    matches = np.zeros(prefixes.shape, bool)
    matches[1:, :-1] = ((prefixes[1:] == prefixes[:-1]) & (prefixes[1:] > 0))[:, :-1]
    return matches.argmin(axis=1)


def _concat_binary_runs(values: pa.Array, starts: np.ndarray) -> pa.Array:
    """Concatenate the binary ``values`` within each run delimited by ``starts``."""
    data, offsets = to_utf8_buffers(values)
    return binary_array(data, offsets[starts])
