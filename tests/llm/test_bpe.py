"""Test the dynamic programming BPE encoder against the tokenizers library's standard merging."""

import json
import os

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lonepine.llm.bpe import BytePairCodec, TextEncoder, build_tables
from lonepine.llm.queries import TOKENIZER_FILE
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [
    "<|endoftext|>",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "'s",
    "'ll",
    "'",
    "the",
    "é",
    "1",
    ".",
    ",",
    "<",
    "😀",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def definition(library):
    return json.loads(library.to_str())


@pytest.fixture(scope="module")
def encoder(definition):
    return TextEncoder(build_tables(definition))


def assert_encoding_matches_library(encoder, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5)
)
@example(["\n\n", "0", "a\n\n<|endoftext|>"])
def test_matches_library_on_arbitrary_text(encoder, library, texts):
    assert_encoding_matches_library(encoder, library, texts)


def test_matches_library_on_character_runs_and_unicode_planes(encoder, library):
    runs = [character * length for character in "a-=.0! \n" for length in range(1, 140)]
    code_points = [*range(1, 0xD800, 7), *range(0xE000, 0x40000, 13)]
    assert_encoding_matches_library(
        encoder, library, runs + [f"a{chr(code)}'s1{chr(code)}" for code in code_points]
    )


@settings(deadline=None, max_examples=150)
@given(
    st.randoms(use_true_random=False), st.lists(st.text("ab", max_size=30), max_size=10)
)
def test_matches_library_on_random_merges_with_unreachable_tokens(
    definition, rng, texts
):
    vocabulary = {
        token: idx for token, idx in definition["model"]["vocab"].items() if idx < 256
    }
    tokens, merges = ["a", "b"], []
    for _ in range(25):
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in vocabulary and len(left + right) < 9:
            vocabulary[left + right] = len(vocabulary)
            tokens.append(left + right)
            merges.append([left, right])
    model = definition["model"] | {"vocab": vocabulary, "merges": merges}
    tiny_config = definition | {"model": model, "added_tokens": []}
    assert_encoding_matches_library(
        TextEncoder(build_tables(tiny_config)),
        Tokenizer.from_str(json.dumps(tiny_config)),
        texts,
    )


def test_columns_round_trip(spark, path, library):
    codec = BytePairCodec.from_file(spark, path)
    texts = [*EDGE_CASE_TEXTS, generate_text(1), "a<|endoftext|> b"]
    df = documents(spark, [(None, text, None) for text in texts])
    encoded_df = df.select(
        codec.encode("text").alias("ids"), codec.round_trip("text").alias("both")
    )
    for text, row in zip(
        texts, encoded_df.withColumn("back", codec.decode("ids")).collect(), strict=True
    ):
        assert (
            row.ids
            == row.both.ids
            == library.encode(text or "", add_special_tokens=False).ids
        )
        assert row.back == row.both.decoded == (text or "")
    assert df.limit(0).select(codec.encode("text")).collect() == []

    invalid_df = spark.createDataFrame(
        [([127, 64, 99_999, -1, None],), (None,)], "ids array<int>"
    )
    assert [row[0] for row in invalid_df.select(codec.decode("ids")).collect()] == [
        library.decode([127, 64]),
        "",
    ]


def test_rejects_unsupported_tokenizers(definition):
    with pytest.raises(ValueError, match="byte-level"):
        build_tables(definition | {"normalizer": {"type": "Lowercase"}})
