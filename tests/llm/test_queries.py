"""End-to-end tests for the corpus jobs and pipeline."""

import os
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lonepine import cli
from lonepine.llm import queries, queries_sql
from lonepine.sources.scratch import materialize
from lonepine.sources.tables import read_table
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sorted_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_near_duplicates import are_similar, brute_force_classes, shingles
from tests.llm.test_suffix_dedup import duplicate_byte_masks
from tests.support import assert_matches_sql, to_sorted_pandas, run_sql


@pytest.fixture(scope="module")
def texts(sample_dir):
    return run_sql("SELECT text FROM documents ORDER BY doc_id", sample_dir)[
        "text"
    ].to_pylist()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_held_out_labels_are_predicted_without_leakage(
    spark, tables_dir, tmp_path, job, label, folds, fold
):
    data_dir = os.path.join(tables_dir, "sf0.01")
    scores, labels = (
        to_sorted_pandas(job(spark, data_dir), "doc_id"),
        run_sql("FROM labels", data_dir).to_pandas(),
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % folds == fold for n in scores.doc_id
    ]
    holdout = scores[scores.held_out].merge(labels)
    assert (holdout.predicted == holdout[label]).mean() > 0.95

    labels[label] ^= labels.doc_id.isin(holdout.doc_id)
    labels.astype({label: "int32"}).to_parquet(tmp_path / "labels.parquet")
    read_table(spark, data_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    np.testing.assert_allclose(
        to_sorted_pandas(job(spark, tmp_path), "doc_id").score, scores.score, atol=1e-5
    )


@pytest.mark.parametrize("job", [queries.toxicity_scores, queries.quality_scores])
def test_empty_input_returns_no_scores(spark, sample_dir, tmp_path, job):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, sample_dir, "labels").write.parquet(f"{tmp_path}/labels.parquet")
    assert job(spark, tmp_path).collect() == []


def test_repeated_passages(spark, sample_dir, texts):
    report = to_sorted_pandas(queries.repeated_passages(spark, sample_dir), "doc_id")
    encoded = [t.encode() for t in texts]
    masks = duplicate_byte_masks(encoded, 200)
    deduped = [
        np.frombuffer(data, np.uint8)[~mask].tobytes()
        for data, mask in zip(encoded, masks)
    ]
    assert list(report.kept_sha256) == [sha256(data).hexdigest() for data in deduped]
    assert list(report.n_bytes - report.n_removed) == [len(data) for data in deduped]


def test_token_round_trip(spark, sample_dir, texts, library):
    report = to_sorted_pandas(queries.token_round_trip(spark, sample_dir), "doc_id")
    serialized_ids = [",".join(map(str, library.encode(text).ids)) for text in texts]
    assert list(report.ids_sha256) == [
        sha256(ids.encode()).hexdigest() for ids in serialized_ids
    ]
    assert list(report.decoded_sha256) == [
        sha256(text.encode()).hexdigest() for text in texts
    ]


def test_language_model_scores(spark, sample_dir, texts):
    scores = to_sorted_pandas(
        queries.language_model_scores(spark, sample_dir), "doc_id"
    )
    assert list(scores.n_tokens) == [len(text.encode().split()) + 1 for text in texts]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.score[scores.held_out].sum() > scores.base_score[scores.held_out].sum()
    )


def test_nearest_embeddings(spark, sample_dir):
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(result_df, queries_sql.HIGHEST_INNER_PRODUCTS_SQL, sample_dir)


def test_hard_negative_triplets(spark, sample_dir):
    result_df = queries.hard_negative_triplets(spark, sample_dir)
    assert_matches_sql(result_df, queries_sql.HARD_NEGATIVE_TRIPLETS_SQL, sample_dir)


def test_source_mix(spark, sample_dir):
    plan = to_sorted_pandas(queries.source_mix(spark, sample_dir))
    assert plan.taken.sum() == pytest.approx(1.5 * plan["size"].sum(), rel=1e-3)


def test_near_duplicate_classes(spark, sample_dir, texts):
    expected, _ = brute_force_classes(
        range(len(texts)), [*map(shingles, texts)], are_similar
    )
    assert (
        sorted(queries.near_duplicate_classes(spark, sample_dir).collect()) == expected
    )


def test_identical_texts_share_a_fingerprint_class(spark, sample_dir, texts):
    classes = to_sorted_pandas(
        queries.fingerprint_classes(spark, sample_dir), "doc_id"
    ).assign(text=texts)
    assert classes.groupby("text").class_id.nunique().eq(1).all()
    assert 0.9 * len(set(texts)) < classes.class_id.nunique() <= len(set(texts))


def test_cli_formats_conversations(spark, sample_dir, tmp_path):
    options = ["--input", sample_dir, "--save", f"{tmp_path}/chats"]
    cli.main(["formatted_conversations", *options], cli.find_module_jobs(queries))
    formatted_df = spark.read.parquet(f"{tmp_path}/chats").select("conv_id")
    assert_matches_sql(
        formatted_df, "SELECT DISTINCT conv_id FROM conversations", sample_dir
    )


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, library):
    stage_dfs = [read_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduped, trimmed, mixed, tokens = (
        to_sorted_pandas(df, "doc_id") for df in stage_dfs
    )

    labels = run_sql("FROM labels", sample_dir).to_pandas()
    assert (labels.doc_id.isin(filtered.doc_id) == labels.quality).mean() > 0.95
    classes, _ = brute_force_classes(
        list(filtered.doc_id), [*map(shingles, filtered.text)], are_similar
    )
    assert list(deduped.doc_id) == sorted({class_id for _, class_id, _ in classes})
    masks = duplicate_byte_masks([text.encode() for text in deduped.text], 200)
    assert list(trimmed.text != deduped.text) == [mask.any() for mask in masks]
    assert len(raw) > len(filtered) > len(deduped) and list(trimmed.n_chars) == list(
        trimmed.text.str.len()
    )
    words_before, words_after = (
        pdf.text.str.split().str.len().sum() for pdf in (trimmed, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=1e-3)
    assert sorted(library.decode(ids) for ids in tokens.ids) == sorted(mixed.text)
    assert sorted_rows(corpus_pipeline.run(spark, sample_dir).collect()) == sorted_rows(
        stage_dfs[-1].collect()
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows() + [(n, generate_text(n), "a") for n in range(9)], []],
    ids=["odd", "none"],
)
def test_stages_handle_edge_case_rows_and_extra_columns(spark, tmp_path, rows):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = documents(spark, rows).withColumn("size", F.lit("kept"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, tmp_path)
        passthrough_rows = (
            result_df.select("size", *CONFLICTING_COLUMN_NAMES).distinct().collect()
        )
        assert result_df.dtypes == docs_df.dtypes and [
            set(row) for row in passthrough_rows
        ] == [{"kept"}] * bool(rows)
    tokenized_df = corpus_pipeline.tokenize(spark, docs_df, tmp_path)
    assert [row.round_trips for row in tokenized_df.collect()] == [True] * len(rows)


@pytest.mark.parametrize("with_good_labels", [True, False])
def test_quality_filter_rejects_low_quality_edge_case_rows(
    spark, tmp_path, with_good_labels
):
    low_quality_labels = [(doc_id, 0) for doc_id in range(1000, 1007)]
    labels = low_quality_labels + [(n, 1) for n in range(30) if with_good_labels]
    spark.createDataFrame(labels, ["doc_id", "quality"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    # Null, blank and one-word texts are labelled low quality; exclude the multi-word edge case.
    edge_case_rows = [row for row in make_edge_case_rows() if row[0] != 1007]
    docs_df = documents(
        spark, edge_case_rows + [(n, generate_text(n), "a") for n in range(30)]
    )
    filtered_rows = corpus_pipeline.keep_good_documents(
        spark, docs_df, tmp_path
    ).collect()
    expected = (
        [None, None, -5, -5, 2000, 2000, 2000, *range(30)] if with_good_labels else []
    )
    assert [row.doc_id for row in filtered_rows] == expected
