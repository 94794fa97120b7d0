"""Corpus pipeline: quality filtering, document and substring deduplication, mixing, tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lonepine.cli import main
from lonepine.llm.jaccard import deduplicate
from lonepine.llm.mixing import materialize_mix
from lonepine.llm.queries import STANDARD_MIX, fit_quality_model, load_standard_codec
from lonepine.llm.rows import store
from lonepine.llm.suffix_dedup import find_repeats, text_outside
from lonepine.llm.text import word_count
from lonepine.sources.scratch import materialize_in_parent_scope, scratch_scope
from lonepine.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    Keeps every document if there are no low-quality labels, and none if all labels are low quality.
    """
    return docs.filter(fit_quality_model(spark, docs, sf_dir).score("text") >= 0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per cluster of exact and near duplicates. Blank texts form one cluster."""
    return deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte substring. Rows are kept even if the text becomes empty."""
    repeats_df = find_repeats(_pack_passthrough_columns(docs, "doc_id"))
    return _restore_passthrough_columns(
        repeats_df.withColumn("text", text_outside(F.col("text"), F.col("repeats"))),
        docs,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to match the source weights. Blank texts are dropped."""
    sized_df = _pack_passthrough_columns(docs, "doc_id", "source").withColumn(
        "size", word_count("text")
    )
    return _restore_passthrough_columns(
        materialize_mix(STANDARD_MIX.plan(sized_df)), docs
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (empty for null text) and whether they decode back to the text.

    Only the doc_id and source input columns are kept.
    """
    encoded_df = docs.select(
        "doc_id",
        "source",
        "text",
        load_standard_codec(spark).round_trip("text").alias("coded"),
    )
    return encoded_df.select(
        "doc_id",
        "source",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        "coded.ids",
        (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_filter", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_scope():
        for _, stage in STAGES:
            with scratch_scope():
                docs = materialize_in_parent_scope(store(stage(spark, docs, sf_dir)))
        return materialize_in_parent_scope(docs)


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select text, ``required_cols`` and a struct of all non-text columns to avoid name clashes."""
    return docs.select(
        "text", *required_cols, F.struct("*").dropFields("text").alias("others")
    )


def _restore_passthrough_columns(
    transformed_df: DataFrame, docs: DataFrame
) -> DataFrame:
    """Reverse :func:`_pack_passthrough_columns`, recomputing ``n_chars`` from the new text."""
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return transformed_df.select(
        *(
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


if __name__ == "__main__":
    main(jobs={"run": run})
