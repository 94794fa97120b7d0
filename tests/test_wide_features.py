"""Tests for correlations and PCA on high-dimensional features, using NumPy as the reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lonepine.operators import components, gram, summary
from lonepine.operators.forest.params import Features
from lonepine.operators.gram import ScatterStats
from lonepine.plans import profiling
from lonepine.plans.common import EMBEDDING
from lonepine.sources.tables import read_table
from tests.support import to_sorted_pandas, physical_plan, run_sql


def reference_pca(points, k):
    """Return z-scores and the top k explained variances and principal axes, computed by SVD."""
    z = (points - points.mean(0)) / np.where(
        np.ptp(points, 0) > 0, points.std(0), np.inf
    )
    _, singular_values, axes = np.linalg.svd(z / np.sqrt(len(z)), full_matrices=False)
    axes = axes[:k] * np.sign(axes[range(k), abs(axes[:k]).argmax(1)])[:, None]
    return z, singular_values[:k] ** 2, axes


@given(st.sets(st.integers(1, 59), max_size=6))
def test_scatter_stats_merge_is_numerically_stable_with_large_mean(split_indices):
    points = np.random.default_rng(0).normal(1e9, 1, (60, 3))
    first, *rest = map(ScatterStats.of, np.split(points, sorted(split_indices)))
    merged = sum(rest, first)
    np.testing.assert_allclose(
        merged.gram / 60, np.cov(points.T, bias=True).ravel(), atol=1e-6
    )
    assert (merged.n, list(merged.lows)) == (60, list(points.min(0)))


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_embedding_projection_matches_numpy(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    valid_predicate = (
        "len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64"
    )
    rows = run_sql(f"FROM embeddings WHERE {valid_predicate} ORDER BY vec_id", data_dir)
    z, variances, axes = reference_pca(np.array(rows["embedding"].to_pylist()), 2)
    projected = to_sorted_pandas(
        profiling.embedding_projection(spark, data_dir), "vec_id"
    )
    assert list(projected.vec_id) == rows["vec_id"].to_pylist()
    np.testing.assert_allclose(projected[["pc1", "pc2"]], z @ axes.T, atol=1e-8)
    np.testing.assert_allclose(
        projected.distance_sq, ((z @ axes.T) ** 2 / variances).sum(1)
    )

    embeddings_df = read_table(spark, data_dir, "embeddings").where(EMBEDDING.usable())
    pca_df = components.principal_components(embeddings_df, [], EMBEDDING)
    assert physical_plan(pca_df).count(
        "FileScan"
    ) == 1 and "covar_pop" not in physical_plan(pca_df)
    np.testing.assert_allclose(
        np.stack(to_sorted_pandas(pca_df, "component").load_embedding), axes, atol=1e-8
    )
    scaled = to_sorted_pandas(
        components.standardize(embeddings_df, [], EMBEDDING), "vec_id"
    )
    np.testing.assert_allclose(np.stack(scaled.z_embedding), z, atol=1e-9)


def test_wide_projection_matches_numpy_when_groups_exceed_task_memory_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(gram, "HELD_BYTES", 1)
    rng = np.random.default_rng(1)
    feature_cols = [f"x{n}" for n in range(200)]
    points = rng.normal(1000, 1, (400, 200)) + rng.normal(0, 2, (400, 1))
    points[:, 5], groups = 0.1, np.array(["big", "big", "small", None] * 100)
    table = pa.table(
        {"id": range(400), "g": groups, **dict(zip(feature_cols, points.T))}
    )
    df = spark.createDataFrame(table).repartition(5)
    projected = to_sorted_pandas(
        components.project(df, ["g"], feature_cols, 3).drop(*feature_cols), "id"
    )
    for group in ("big", "small", None):
        z, _, axes = reference_pca(points[groups == group], 3)
        coordinates = projected[groups == group][["pc1", "pc2", "pc3"]]
        np.testing.assert_allclose(coordinates, z @ axes.T, atol=1e-7)


def test_vector_moments_match_scalar_column_moments(spark, configure):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    group_expr = "timestamp_seconds(least(id, 2)) g"
    df = spark.range(0, 90, 1, 4).selectExpr(
        group_expr, "sin(id) x", "id * 1d y", "7d z"
    )
    df = df.withColumn("v", F.array("x", "y", "z"))
    column_moments, vector_moments = (
        to_sorted_pandas(summary.moments(df, ["g"], features), "g")
        for features in (["x", "y", "z"], Features(("v",), 3))
    )
    for name in ("n", "means", "deviations", "correlations"):
        np.testing.assert_allclose(
            np.stack(vector_moments[name]), np.stack(column_moments[name])
        )
