"""Test memoised window alignment against a reference that compares byte ranges of full texts."""

import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lonepine.llm import queries
from lonepine.llm.alignment import CorpusAlignment
from lonepine.llm.token_windows import TokenSequences, WindowedTexts
from lonepine.llm.vocabularies import load_vocabulary
from tests.llm.corpora import documents, sorted_rows, make_edge_case_rows, generate_text
from tests.support import run_sql

TOKENIZER_FILES = (queries.TOKENIZER_FILE, queries.PIECE_MODEL_FILE)
TOKENIZER_EDGE_CASES = [
    "  a   b  ",
    " ",
    "<|endoftext|> <s></s> <unk> <0x41>",
    "a▁b",
    "日本語 🙂 x",
    "it's\n\n",
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in TOKENIZER_FILES]


@pytest.fixture(scope="module")
def vocabularies(paths):
    return [load_vocabulary(path) for path in paths]


@pytest.fixture(scope="module")
def libraries(paths):
    bpe_tokenizer = Tokenizer.from_file(paths[0])
    bpe_tokenizer.encode_special_tokens = True
    return bpe_tokenizer, SentencePieceProcessor(model_file=paths[1])


@pytest.fixture(scope="module")
def encoders(vocabularies):
    return [vocabulary.encoder() for vocabulary in vocabularies]


def reference_alignment(text, libraries):
    """Align byte by byte and return both tokenizers' ids, the linked positions and the groups."""
    bpe, sp = libraries
    encoding_a = bpe.encode(f" {text}", add_special_tokens=False)
    ids_b = sp.encode(text or "")
    piece_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp.is_byte(n)
            else piece.replace("▁", " ").encode()
        )
        for n, piece in zip(ids_b, map(sp.id_to_piece, ids_b))
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return [], [], [], []
    widths = [[*map(len, encoding_a.tokens)], [*map(len, piece_bytes)]]
    byte_to_token = [
        [n for n, width in enumerate(side) for _ in range(width)] for side in widths
    ]
    boundaries = sorted(set(accumulate(widths[0])) & set(accumulate(widths[1])))
    token_ids = encoding_a.ids, ids_b
    groups = [
        "|".join(
            ",".join(map(str, ids[positions[start] : positions[stop - 1] + 1]))
            for ids, positions in zip(token_ids, byte_to_token)
        )
        for start, stop in zip([0, *boundaries], boundaries)
    ]
    return *token_ids, sorted(set(zip(*byte_to_token))), groups


def reference_reports(rows, libraries):
    """Return the expected pair counts, summaries and linked tokens for (id, text, ...) rows."""
    aligned = [(row[0], *reference_alignment(row[1], libraries)) for row in rows]
    counts = Counter((a[i], b[j]) for _, a, b, links, _ in aligned for i, j in links)
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    pairs = {
        pair: (count, count == max_counts[pair[1]]) for pair, count in counts.items()
    }
    summaries, linked = [], []
    for doc_id, a, b, links, groups in aligned:
        links = [(i, j, *pairs[a[i], b[j]]) for i, j in links]
        best, total = (sum(link[field] for link in links) for field in (3, 2))
        summaries.append(
            (doc_id, *map(len, (a, b, groups, links)), best, total, ";".join(groups))
        )
        linked.append((doc_id, a, b, links))
    return [(*pair, *stats) for pair, stats in pairs.items()], summaries, linked


@pytest.mark.parametrize(
    "block_bytes", [4 << 20, 300], ids=["few blocks", "many blocks"]
)
def test_reports_match_full_text_reference(spark, vocabularies, libraries, block_bytes):
    texts = [generate_text(n % 25, 30) for n in range(30)] + TOKENIZER_EDGE_CASES
    rows = [(n, text, None) for n, text in enumerate(texts)] + make_edge_case_rows()
    docs_df = documents(spark, rows).selectExpr(
        "*", "1 as block", "2 as pair", "3 as groups"
    )
    alignment = CorpusAlignment.of(docs_df, *vocabularies, block_bytes)
    pairs, summaries, linked = reference_reports(rows, libraries)
    assert sorted_rows(alignment.pair_counts().collect()) == sorted_rows(pairs)
    assert sorted_rows(alignment.summaries().collect()) == sorted_rows(summaries)
    actual = [
        (*row[:3], [*map(tuple, row.links)])
        for row in alignment.linked_tokens().collect()
    ]
    assert sorted_rows(actual) == sorted_rows(linked)
    assert (33, 0, 0, 0, 0, 0, 0, "") in summaries


def test_token_alignment_query_returns_group_digests(spark, sample_dir, libraries):
    rows = [
        [*row.values()] for row in run_sql("FROM documents", sample_dir).to_pylist()
    ]
    expected = [
        (*fields, groups and sha256(groups.encode()).hexdigest())
        for *fields, groups in reference_reports(rows, libraries)[1]
    ]
    assert sorted(queries.token_alignment(spark, sample_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no tokens"])
def test_handles_corpus_without_tokens(spark, tmp_path, texts):
    docs_df = documents(spark, [(1, text, None) for text in texts])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.token_alignment(spark, tmp_path).collect() == [
        (1, *[0] * 6, "")
    ] * len(texts)
    assert queries.linked_token_pairs(spark, tmp_path).count() == 0


def test_deduplicates_repeated_windows(vocabularies, encoders):
    texts = pa.array([b"one two one  two", b"two one"], pa.large_binary())
    sequences = [
        TokenSequences.of(encode(texts), v.spellings)
        for encode, v in zip(encoders, vocabularies)
    ]
    windowed = WindowedTexts.cut(*sequences)
    assert windowed.a.spelled().to_pylist() == [b" one", b" two", b" "]
    assert (list(windowed.codes), list(windowed.offsets)) == (
        [0, 1, 0, 2, 1, 1, 0],
        [0, 5, 7],
    )


def test_windows_split_only_at_shared_token_boundaries():
    a = TokenSequences.of([[0, 1, 0]], pa.array([b" a", b" b"], pa.large_binary()))
    b = TokenSequences.of([[1, 0]], pa.array([b" a", b" a b"], pa.large_binary()))
    assert WindowedTexts.cut(a, b).a.spelled().to_pylist() == [b" a b", b" a"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(max_size=6)
        | st.sampled_from([" ", "  ", "\n", "'s", "the", "00", "..."])
    )
)
def test_fast_encoder_matches_library_ids(encoders, libraries, parts):
    text = "".join(parts)
    (ids,) = encoders[0](pa.array([text.encode()]))
    assert list(ids) == libraries[0].encode(f" {text}", add_special_tokens=False).ids


def test_encodes_very_long_whitespace_run(encoders, vocabularies):
    text = ("  " * 600_000 + "x").encode()
    encoded = TokenSequences.of(
        encoders[0](pa.array([text])), vocabularies[0].spellings
    )
    assert encoded.spelled().to_pylist() == [b" " + text]
