"""Lexicon and regex labeling functions for weakly supervised toxicity detection."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lonepine.llm.arrays import GOLDEN_GAMMA, mix64
from lonepine.llm.text import ASCII_NON_LETTERS, Words, sliced_batches

# Common abusive words, by category or language.
SEED_LEXICONS = {
    "insults": "idiot idiots moron morons imbecile stupid dumb loser losers jerk clown fool",
    "contempt": "pathetic worthless disgusting repulsive despicable vile",
    "dehumanising": "scum trash filth vermin parasite parasites subhuman",
    "profanity": "fuck fucking shit bitch bastard asshole",
    "german": "arschloch dummkopf vollidiot abschaum mistkerl",
    "french": "connard connasse salaud abruti ordure",
    "spanish": "idiota gilipollas pendejo escoria mierda",
}

# RE2 patterns for common forms of abuse.
PATTERNS = {
    "name calling": r"(?i)\byou(?:'re| are) (?:such |just )?an? (?:waste|joke|disgrace|failure)\b",
    "threats": r"(?i)\b(?:kill|hurt|destroy) (?:you|yourself)\b|\b(?:shut up|go to hell)\b",
    "masked words": r"\b[A-Za-z][*@$]{1,4}[A-Za-z]{1,4}\b",
    "shouting": r"\b[A-Z]{3,} [A-Z]{2,}!",
}

# Prefix lengths, in bytes, used as stems. A word is matched both in full and by each stem.
STEM_BYTES = (4, 5, 6, 7, 8)

WORDS_PER_RANDOM_MATCH = 1000


def hash_terms(words: Words) -> list[np.ndarray]:
    """Return the full-word hashes, followed by the stem hashes for each stem length."""
    stems = [
        mix64(words.heads(width) * GOLDEN_GAMMA + np.uint64(width))
        for width in STEM_BYTES
    ]
    return [words.hashes(), *stems]


def build_lexicon(words: str) -> np.ndarray:
    return Words.of(pa.array([words]), ASCII_NON_LETTERS).hashes()


@dataclass(frozen=True)
class LabelingFunctions:
    """Curated lexicons of term hashes, regex patterns, and lexicons mined from examples."""

    lexicons: Sequence[np.ndarray]
    patterns: Sequence[str]
    mined: Sequence[np.ndarray] = ()

    def __len__(self) -> int:
        return len(self.mined) + len(self.lexicons) + len(self.patterns)

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return whether each labeling function fires on each text.

        Mined terms also match by chance, so mined lexicons require more hits.
        """
        hits, word_counts = self.hits(texts)
        hits[:, : len(self.mined)] -= 1 + word_counts[:, None] // WORDS_PER_RANDOM_MATCH
        return hits > 0

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the match counts per text and labeling function, and the word count per text."""
        words = Words.of(texts, ASCII_NON_LETTERS)
        lexicons = [*self.mined, *self.lexicons]
        prefilter = np.zeros(1 << 18, bool)
        prefilter[np.concatenate(lexicons) >> 46] = True
        terms = hash_terms(words)
        candidates = np.flatnonzero(
            np.logical_or.reduce([prefilter[hashes >> 46] for hashes in terms])
        )
        terms, text_idx = (
            np.stack([hashes[candidates] for hashes in terms]),
            words.owners()[candidates],
        )
        hit_counts = [
            np.bincount(
                text_idx[np.isin(terms, lexicon).any(axis=0)], minlength=len(texts)
            )
            for lexicon in lexicons
        ]
        hit_counts += [
            pc.count_substring_regex(texts, pattern).fill_null(0)
            for pattern in self.patterns
        ]
        return np.column_stack(hit_counts), words.counts


def mine_terms(
    examples: DataFrame, purity_thresholds: Sequence[float]
) -> list[np.ndarray]:
    """Mine one lexicon of toxic terms per purity threshold from rows of ``text`` and ``label``.

    Labels may be probabilities. Within a text, a term counts once per distinct word that has it.
    A term's evidence is the log-likelihood ratio of its toxic occurrences against the base rate
    (the toxic fraction of all text), and must exceed what some term would reach by chance in a
    corpus of that size. Purity ranges from 0, at the base rate, to 1. All qualifying terms are
    returned in descending order of evidence, so lexicon size is bounded only by the examples.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced_batches(batches, 4 << 20):
            words = Words.of(batch["text"], ASCII_NON_LETTERS)
            labels = batch["label"].to_numpy()
            term_hashes = hash_terms(words)
            text_idx, word_idx, _ = words.tally(term_hashes[0])
            for hashes in term_hashes:
                occurrences = pa.table(
                    {
                        "term": hashes[word_idx].view(np.int64),
                        "text": text_idx,
                        "label": labels[text_idx],
                    }
                )
                aggregations = [
                    ("text", "count_distinct"),
                    ("label", "count"),
                    ("label", "sum"),
                ]
                term_counts = occurrences.group_by("term", use_threads=False).aggregate(
                    aggregations
                )
                yield from term_counts.rename_columns(
                    ["term", "texts", "uses", "toxic"]
                ).to_batches()

    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    toxic_bytes, total_bytes = examples.agg(
        F.sum(text_bytes * F.col("label")), F.sum(text_bytes)
    ).first()
    if not toxic_bytes or toxic_bytes >= total_bytes:
        return [np.empty(0, np.uint64) for _ in purity_thresholds]
    base_rate = toxic_bytes / total_bytes
    toxic_count = F.col("toxic")
    total_count = F.col("uses")
    non_toxic_count = F.greatest(total_count - toxic_count, F.lit(1e-9))
    evidence = toxic_count * F.log(
        toxic_count / total_count / base_rate
    ) + non_toxic_count * F.log(non_toxic_count / total_count / (1 - base_rate))
    ranked_terms = (
        examples.mapInArrow(
            count_terms, "term long, texts long, uses long, toxic double"
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("texts", "uses", "toxic")))
        .withColumn("purity", (toxic_count / total_count - base_rate) / (1 - base_rate))
        .filter((F.col("texts") > 1) & (F.col("purity") >= min(purity_thresholds)))
        .select("term", "purity", F.round(evidence, 6).alias("evidence"))
        .filter(F.col("evidence") > 0.8 * np.log(total_bytes))
        .orderBy(F.desc("evidence"), "term")
        .toArrow()
    )
    terms = ranked_terms["term"].to_numpy().view(np.uint64)
    purity = ranked_terms["purity"].to_numpy()
    return [terms[purity >= threshold] for threshold in purity_thresholds]
