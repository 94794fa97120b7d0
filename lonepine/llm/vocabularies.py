"""A common interface to public tokenizers: encode texts to token ids and map each id to its bytes.

Tokenizer files are read on the driver and serialized with tasks, so executors need no file access.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from sentencepiece import SentencePieceProcessor

from lonepine.llm.bpe import unicode_to_byte_map, require_plain_byte_level, word_pattern

# Matches any text that contains a very long word or run of whitespace.
_LONG_RUN_PATTERN = r"[^\t-\r ]{500}|[^!-~]{500}"

Encoder = Callable[[pa.Array], list[np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer that adds a prefix space to each text and has no special tokens.

    ``spellings`` holds the bytes of each token id. ``encoder`` is a factory, called once per task,
    that returns a function mapping non-null binary texts to token ids.
    """

    spellings: pa.Array
    encoder: Callable[[], Encoder]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE from a ``tokenizers`` ``.json`` file, or else a SentencePiece model."""
    with open(path, "rb") as file:
        content = file.read()
    return (
        _load_bpe_vocabulary(json.loads(content))
        if str(path).endswith(".json")
        else _load_sentencepiece_vocabulary(content)
    )


def _load_bpe_vocabulary(config: dict[str, Any]) -> Vocabulary:
    special_tokens = {token["content"] for token in config["added_tokens"]}
    config = config | {"added_tokens": [], "truncation": None, "padding": None}
    require_plain_byte_level(config)
    vocab = config["model"]["vocab"]
    char_to_byte = unicode_to_byte_map()
    regular_tokens = {
        token: token_id
        for token, token_id in vocab.items()
        if token not in special_tokens
    }
    token_bytes = [b""] * (max(vocab.values()) + 1)
    for token, token_id in regular_tokens.items():
        token_bytes[token_id] = bytes(map(char_to_byte.get, token))

    content = json.dumps(config)
    model = tokenizers.Tokenizer.from_str(content).model
    merge_ids = [
        vocab["".join(merge).replace(" ", "")] for merge in config["model"]["merges"]
    ]
    ranks = None
    if merge_ids == sorted(set(merge_ids)) and all(
        len(model.tokenize(token)) == 1 for token in regular_tokens
    ):
        ranks = {
            token_bytes[token_id]: token_id for token_id in regular_tokens.values()
        }
    encoder_factory = partial(_make_bpe_encoder, content, word_pattern(), ranks)
    return Vocabulary(pa.array(token_bytes, pa.large_binary()), encoder_factory)


def _make_bpe_encoder(
    content: str, pattern: str, ranks: dict[bytes, int] | None
) -> Encoder:
    """Build an encoder that produces the same token ids as the ``tokenizers`` library.

    ``tiktoken`` is several times faster and is used if the ids are valid ``ranks``: they follow
    merge order, and every token encodes to itself. It cannot split long runs, so texts that
    contain one fall back to ``tokenizers``.
    """
    hf_tokenizer = tokenizers.Tokenizer.from_str(content)
    tiktoken_encoding = ranks and tiktoken.Encoding(
        "byte_pairs", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )

    def encode_text(text: str, has_long_run: bool) -> np.ndarray:
        if has_long_run or not tiktoken_encoding:
            return np.array(
                hf_tokenizer.encode(" " + text, add_special_tokens=False).ids
            )
        return tiktoken_encoding.encode_to_numpy(" " + text, disallowed_special=())

    def encode_batch(texts: pa.Array) -> list[np.ndarray]:
        long_run_mask = pc.match_substring_regex(texts, _LONG_RUN_PATTERN).to_pylist()
        return list(map(encode_text, _decode_texts(texts), long_run_mask))

    return encode_batch


def _load_sentencepiece_vocabulary(content: bytes) -> Vocabulary:
    """Load a SentencePiece model, which must add the prefix space itself. U+2581 marks a space."""
    model = SentencePieceProcessor(model_proto=content)

    def id_to_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace("▁", " ").encode()

    token_bytes = pa.array(
        map(id_to_bytes, range(model.vocab_size())), pa.large_binary()
    )
    return Vocabulary(token_bytes, partial(_make_sentencepiece_encoder, content))


def _make_sentencepiece_encoder(content: bytes) -> Encoder:
    model = SentencePieceProcessor(model_proto=content)
    return lambda texts: [
        np.array(model.encode(text), np.int32) for text in _decode_texts(texts)
    ]


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]
