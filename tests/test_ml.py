"""Tests for the detector's ``pyspark.ml`` pipeline stages."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from lonepine.ml import IsolationForest
from lonepine.operators.forest import training
from lonepine.plans.common import read_clean_bars
from lonepine.sources.tables import read_table, stream_table
from lonepine.streaming.live_job import StreamingJob, parquet_sink
from tests.support import assert_same_rows, to_sorted_pandas


@pytest.fixture
def rows(spark):
    return spark.range(0, 200, 1, 2).selectExpr(
        "id", "if(id = 7, 50, sin(id)) as open", "id % 5 y"
    )


def test_defaults():
    detector = IsolationForest()
    assert (detector.getOrDefault("numTrees"), detector.getOrDefault("sampleSize")) == (
        200,
        512,
    )


def test_vector_pipeline_scores_match_after_save_and_load(rows, tmp_path):
    assembler = VectorAssembler(inputCols=["open", "y"], outputCol="features")
    detector = IsolationForest(featureCols=["features"], numTrees=50, scaling="train")
    Pipeline(stages=[assembler, detector]).save(f"{tmp_path}/workflow")
    model = Pipeline.load(f"{tmp_path}/workflow").fit(rows)
    model.save(f"{tmp_path}/model")
    labelled_df = model.transform(rows)
    assert [
        row.features[0] for row in labelled_df.where("anomaly_label = -1").collect()
    ] == [50]
    reloaded_df = PipelineModel.load(f"{tmp_path}/model").transform(rows)
    assert_same_rows(
        reloaded_df.drop("features"), labelled_df.drop("features"), tolerance=0
    )


def test_only_batch_scaling_depends_on_other_rows(rows):
    model = IsolationForest(numTrees=50, scaling="train").fit(rows)
    inliers_df = rows.where("id <> 7")
    train_scaled, batch_scaled, unscaled = (
        to_sorted_pandas(model.transform(inliers_df, {model.scaling: mode}))
        for mode in ("train", "batch", "none")
    )
    assert (
        train_scaled.anomaly_score.max() < 0.5 and batch_scaled.anomaly_score.max() == 1
    )
    assert list(unscaled.anomaly_score) == list(unscaled.raw_score)


def test_fitted_model_transforms_stream(spark, odd_dir, tmp_path):
    detector = IsolationForest(
        groupCols=["symbol"], numTrees=10, sampleSize=64, scaling="train"
    )
    model = detector.fit(read_clean_bars(spark, odd_dir))
    polls = stream_table(spark, odd_dir, "poll_bars")
    path = f"{tmp_path}/scored"
    job = StreamingJob(
        [parquet_sink(model.transform(polls), path)], lambda: spark.read.parquet(path)
    )
    assert_same_rows(
        job.catch_up(), model.transform(read_table(spark, odd_dir, "poll_bars"))
    )
    with pytest.raises(ValueError, match="no range of its own"):
        model.transform(polls, {model.scaling: "batch"})


@pytest.mark.parametrize("groups", [["symbol"], []])
def test_stream_is_scored_without_broadcasts(spark, tmp_path, as_on_a_cluster, groups):
    bars = spark.range(2020).selectExpr(
        "string(nullif(id % 101, 3)) as symbol", "sin(id) as open"
    )
    bars.write.parquet(f"{tmp_path}/bars")
    detector = IsolationForest(featureCols=["open"], groupCols=groups, scaling="train")
    model = detector.fit(bars.where("not symbol <=> '100'"))
    path = f"{tmp_path}/scored"
    stream = spark.readStream.schema(bars.schema).parquet(f"{tmp_path}/bars")
    job = StreamingJob(
        [parquet_sink(model.transform(stream), path)], lambda: spark.read.parquet(path)
    )
    assert_same_rows(job.catch_up(), model.transform(bars), tolerance=0)


def test_transform_does_not_retrain_trees(rows, as_on_a_cluster, monkeypatch):
    model = IsolationForest(numTrees=10).fit(rows)
    monkeypatch.setattr(training, "grow", None)
    assert model.transform(rows).dropna().count() == 200


def test_mixed_length_vectors_require_explicit_vector_size(rows):
    vectors = rows.selectExpr("if(id < 50, array(open, y), array(open)) as vector")
    detector = IsolationForest(featureCols=["vector"], numTrees=5)
    with pytest.raises(ValueError, match="set vectorSize"):
        detector.fit(vectors)
    assert (
        detector.setParams(vectorSize=2)
        .fit(vectors)
        .transform(vectors)
        .dropna()
        .count()
        == 50
    )


@pytest.mark.parametrize(
    ("params", "message"),
    [
        ({"featureCols": ["nothing"]}, "no row has usable features"),
        ({"featureCols": ["absent"]}, "unknown feature column"),
        ({"numTrees": 0}, "at least 1"),
        ({"scaling": "other"}, "scaling must be"),
    ],
)
def test_fit_raises_descriptive_error_for_invalid_input(rows, params, message):
    with pytest.raises(ValueError, match=message):
        IsolationForest(**params).fit(rows.selectExpr("*", "double('nan') as nothing"))
