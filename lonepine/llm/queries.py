"""Jobs that run the corpus operators on a directory of tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lonepine.llm import warc
from lonepine.llm.alignment import CorpusAlignment
from lonepine.llm.bpe import BytePairCodec
from lonepine.llm.chat import ChatTemplate
from lonepine.llm.hard_negatives import mine_hard_negatives
from lonepine.llm.jaccard import cluster_by_similarity
from lonepine.llm.language_model import score_documents
from lonepine.llm.minhash import ShingleMatcher
from lonepine.llm.mixing import SourceMix
from lonepine.llm.quality import QualityModel
from lonepine.llm.rows import in_fold, store
from lonepine.llm.simhash import HammingSearch, fingerprint
from lonepine.llm.suffix_dedup import bytes_outside, find_repeats
from lonepine.llm.text import word_count
from lonepine.llm.top_k import top_k
from lonepine.llm.toxicity import ToxicityModel
from lonepine.llm.vectors import quantize
from lonepine.llm.vocabularies import load_vocabulary
from lonepine.sources.scratch import output_folder
from lonepine.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# The held-out fold for each model, as (number of folds, fold index).
TOXICITY_FOLD = (5, 0)
QUALITY_FOLD = (3, 1)
LANGUAGE_MODEL_FOLD = (7, 2)

STANDARD_MIX = SourceMix((5, 2, 1), budget=1.5, most_epochs=2)


def toxicity_scores(
    spark: SparkSession, data_dir: str, most_examples: int = 20_000
) -> DataFrame:
    """Score every document for toxicity, excluding one of five folds from the training labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*TOXICITY_FOLD)
    labels = _load_training_labels(spark, data_dir, "toxic", held_out)
    model = ToxicityModel.fit(docs, labels, most_examples)
    return _predict_held_out(docs, held_out, model.score("text"))


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality classifier on the labelled ``docs`` outside the held-out fold."""
    return QualityModel.fit(
        docs, _load_training_labels(spark, data_dir, "quality", in_fold(*QUALITY_FOLD))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, excluding one of three folds from the training labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(spark, docs, data_dir)
    return _predict_held_out(docs, in_fold(*QUALITY_FOLD), model.score("text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the standard source mix."""
    docs = read_table(spark, data_dir, "documents")
    word_counts = store(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    return STANDARD_MIX.plan(word_counts).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, suffixes_per_bucket: int = 64_000
) -> DataFrame:
    """Return per-document statistics on removing all repeated substrings of 200 bytes or more."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    with_repeats = find_repeats(docs, suffixes_per_bucket=suffixes_per_bucket)
    removed_bytes = F.aggregate(
        "repeats", F.lit(0), lambda acc, span: acc + span.stop - span.start
    )
    return with_repeats.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(bytes_outside(F.col("text"), F.col("repeats")), 256).alias(
            "kept_sha256"
        ),
    )


def load_standard_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the byte-level tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return BytePairCodec.from_file(
        spark, _tokenizer_path(tokenizer_dir, TOKENIZER_FILE)
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token IDs and decoded text."""
    codec = load_standard_codec(spark, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align byte-level and SentencePiece tokens, and summarize each document's groups and links."""
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    summaries = _build_standard_alignment(spark, data_dir, tokenizer_dir).summaries()
    return summaries.withColumn("groups_sha256", digest).drop("groups")


def linked_token_pairs(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count overlaps per pair of byte-level and SentencePiece tokens to map the two vocabularies."""
    return _build_standard_alignment(spark, data_dir, tokenizer_dir).pair_counts()


def language_model_scores(
    spark: SparkSession, data_dir: str, tokens_per_task: int = 1_000_000
) -> DataFrame:
    """Score every document with a trigram model, holding out one of seven folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    scored = score_documents(docs, training=~held_out, tokens_per_task=tokens_per_task)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth embedding."""
    return top_k(
        *get_queries_and_candidates(read_table(spark, data_dir, "embeddings")), k=5
    )


def hard_negative_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find five positives and three hard negatives per positive."""
    return mine_hard_negatives(
        *get_queries_and_candidates(read_table(spark, data_dir, "embeddings"))
    )


def get_queries_and_candidates(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return queries (every fiftieth row) and candidates (all), with ``vector`` quantized to 1/256."""
    vectors = embeddings.withColumn("vector", quantize(F.col("embedding"), 256))
    return vectors.filter(F.col("vec_id") % 50 == 0), vectors


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, and read back the record metadata."""
    archive_dir = output_folder(spark, output_dir, "archives")
    warc.write_archives(
        warc.chunk_pages(read_table(spark, data_dir, "pages")), archive_dir
    )
    records = warc.resolve_revisits(warc.read_archives(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return cluster_by_similarity(
        read_table(spark, data_dir, "documents"), ShingleMatcher(threshold)
    )


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash, cluster, and neighbour count within Hamming distance 3."""
    docs = read_table(spark, data_dir, "documents")
    fingerprints = store(
        docs.select("doc_id", fingerprint("text").alias("fingerprint"))
    )
    return HammingSearch().classes(fingerprints)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation for training, including the spans of the assistant messages."""
    return ChatTemplate().format(read_table(spark, data_dir, "conversations"))


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _build_standard_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None
) -> CorpusAlignment:
    paths = (
        _tokenizer_path(tokenizer_dir, name)
        for name in (TOKENIZER_FILE, PIECE_MODEL_FILE)
    )
    docs = read_table(spark, data_dir, "documents")
    return CorpusAlignment.of(docs, *map(load_vocabulary, paths))


def _load_training_labels(
    spark: SparkSession, data_dir: str, name: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~held_out).select("doc_id", F.col(name).alias("label"))


def _predict_held_out(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
