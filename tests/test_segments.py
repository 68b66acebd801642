"""Tests for k-means segmentation: synthetic clusters, edge cases and a multi-start NumPy baseline."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, sqrt, when

from tests.brute_force import (
    best_known_cost,
    cost,
    run_lloyd_kmeans,
    matrix,
    nearest,
    z_scores,
)
from tests.helpers import rows
from tillscope.errors import ModelError
from tillscope.operators.customers import RFM_FEATURES, VALUE_FEATURES
from tillscope.operators.scaling import Scaler
from tillscope.operators.segments import (
    ELBOW_KS,
    SegmentFits,
    SegmentModel,
    fit_segments,
    segment_profile,
)
from tillscope.plans.menu import orders
from tillscope.plans.retail import rfm
from tillscope.plans.shop import segments

IDENTITY_SCALER_2D = Scaler.identity(["x", "y"])
IDENTITY_SCALER_1D = Scaler.identity(["x"])


@pytest.fixture(params=["awkward_dir", "larger_sample_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_good_clusters(points, labels, k: int, rank_by: int) -> None:
    """Assert that all k clusters are non-empty, ordered, converged and near the best known cost."""
    assert sorted(set(labels)) == list(range(k))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(k)])
    assert np.all(np.diff(centroids[:, rank_by]) >= 0)
    assert (nearest(points, centroids) == labels).mean() >= 0.99
    assert cost(points, labels) <= 1.05 * best_known_cost(points, k)


def test_recovers_synthetic_clusters_with_elbow_at_true_k(frame):
    true_centroids = np.array([(0, 0), (5, 8.66), (10, 0)])
    noise = np.random.default_rng(0).normal(0, 0.1, (300, 2))
    points = [(n, *map(float, true_centroids[n % 3] + noise[n])) for n in range(300)]
    df = frame(points, "id int, x double, y double")
    fits = fit_segments(df, "id", IDENTITY_SCALER_2D, ELBOW_KS, rank_by="x")
    assert fits.elbow() == 3
    assert fits.models[3].assign(df).filter("segment != id % 3").count() == 0


def test_rare_outliers_get_separate_clusters_in_large_table(spark):
    x = (
        when(col("id") == 1, 1e9)
        .when(col("id").isin(2, 3), 1e5)
        .otherwise(col("id") % 10)
    )
    df = spark.range(100_000).withColumn("x", x)
    model = fit_segments(df, "id", IDENTITY_SCALER_1D, [3], rank_by="x").models[3]
    sizes = rows(model.assign(df).groupBy("segment").count())
    assert sizes == [(0, 99_997), (1, 2), (2, 1)]


@pytest.mark.parametrize("giant", [0, 4096, 12_287])
def test_outlier_gets_own_cluster_regardless_of_row_position(spark, giant):
    ids_df = spark.range(12_288)
    # The outlier is far enough to warrant its own cluster, but too close to pull a centroid to it.
    y = when(col("id") == giant, 5000).otherwise(0)
    df = ids_df.withColumns({"x": col("id") % 100, "y": y})
    model = fit_segments(
        df, "id", IDENTITY_SCALER_2D, [3], rank_by="y", seed=42
    ).models[3]
    assert rows(model.assign(df).filter("segment = 2"), "id") == [(giant,)]


def test_large_long_tailed_dataset_is_clustered_near_best_known_cost(spark):
    values = np.random.default_rng(5).lognormal(0, [0.8, 1.2, 1.8], (15_000, 3))
    table = pa.table({"id": range(len(values)), **dict(zip(RFM_FEATURES, values.T))})
    df = spark.createDataFrame(table)
    model = fit_segments(
        df, "id", Scaler.fit(df, RFM_FEATURES), [5], "monetary"
    ).models[5]
    actual = matrix(model.assign(df), *RFM_FEATURES, "segment")
    assert_good_clusters(z_scores(actual[:, :3]), actual[:, 3], k=5, rank_by=2)


def test_fit_is_independent_of_partitioning(spark):
    def fit_centroids(num_partitions: int):
        df = spark.range(12_288, numPartitions=num_partitions)
        df = df.withColumns(
            {"x": col("id") * 37 % 101, "y": sqrt(col("id") * 53 % 9973)}
        )
        return (
            fit_segments(df, "id", IDENTITY_SCALER_2D, [4], rank_by="x", starts=3)
            .models[4]
            .centres
        )

    np.testing.assert_allclose(fit_centroids(1), fit_centroids(7))


def test_fewer_distinct_points_than_k_give_fewer_segments(frame):
    df = frame([(1, 9.0), (2, 2.0), (3, 9.0)], "id int, x double")
    fits = fit_segments(df, "id", IDENTITY_SCALER_1D, [5], rank_by="x")
    assert rows(fits.models[5].assign(df), "id", "segment") == [(1, 1), (2, 0), (3, 1)]
    assert fits.costs == {5: 0}
    assert fit_segments(
        df.limit(0), "id", IDENTITY_SCALER_1D, [5], rank_by="x"
    ).costs == {5: 0}


@pytest.mark.parametrize(
    ("costs", "elbow"),
    [
        ([10, 4, 3, 1], 3),
        ([9, 5, 2, 0], 3),
        ([9, 8, 6, 0], 2),
        ([0, 0, 0, 0], 2),
        ([5], 2),
    ],
)
def test_elbow_is_point_farthest_below_chord(costs, elbow):
    assert SegmentFits({}, dict(enumerate(costs, start=2))).elbow() == elbow


def test_assign_breaks_ties_by_lowest_segment_and_propagates_nulls(frame):
    model = SegmentModel(Scaler(("x", "y"), (0, 0), (1, 10)), ((2, 0), (0, 0), (0, 30)))
    df = frame([(1, 0), (0, 14), (0, 16), (None, 0)], "x int, y int")
    assert rows(model.assign(df)) == [
        (0, 14, 1),
        (0, 16, 2),
        (1, 0, 0),
        (None, 0, None),
    ]


def test_refit_preserves_segment_ids_and_empty_cluster_centroids(frame):
    model = SegmentModel(IDENTITY_SCALER_1D, ((3.0,), (1000.0,), (0.0,)))
    df = frame([(0,), (2,), (10,), (12,)], "x int")
    assert model.refit(df).centres == ((11,), (1000,), (1,))
    assert model.refit(df, max_iterations=2).centres == ((8,), (1000,), (0,))


def test_profile_means_round_half_to_even(frame):
    values = {0: [0.12, 0.13], 1: [10.01, 10.02], 2: [1 / 3, 2 / 3, 0.015, 0.005]}
    customers = [
        (segment, 1, mean) for segment, means in values.items() for mean in means
    ]
    df = frame(customers, "segment int, revenue bigint, mean double")
    assert rows(
        segment_profile(df, {"m": "mean"}), "segment", "customer_share", "m"
    ) == [
        (0, 0.25, 0.12),
        (1, 0.25, 10.02),
        (2, 0.5, 0.26),
    ]


def test_load_raises_on_missing_corrupt_or_wrong_kind_model(spark, tmp_path):
    with pytest.raises(ModelError, match="No segment model"):
        SegmentModel.load(spark, str(tmp_path))
    IDENTITY_SCALER_1D.save(spark, str(tmp_path / "scaler"))
    with pytest.raises(ModelError, match="holds a scaler model"):
        SegmentModel.load(spark, str(tmp_path / "scaler"))
    # Simulate a truncated model file.
    (tmp_path / "model.json").write_text('{"kind": "segment", "param')
    with pytest.raises(ModelError, match="cannot be read"):
        SegmentModel.load(spark, str(tmp_path))


@pytest.mark.parametrize("segment", [rfm.rfm_segments, rfm.rfm_segmentation_job])
def test_rfm_segments(spark, folder, segment):
    segmented_df = segment(spark, folder)
    assert rows(segmented_df.drop("cluster")) == rows(
        rfm.rfm_by_orders(spark, folder), "customer_id", *RFM_FEATURES
    )
    values = matrix(segmented_df, *RFM_FEATURES, "cluster")
    assert_good_clusters(z_scores(values[:, :3]), values[:, 3], k=5, rank_by=2)


def test_rfm_elbow_curve_and_segments(spark, folder, outputs):
    segmented_df = rfm.rfm_elbow_segments(spark, folder, outputs.folder)
    assert rows(segmented_df.drop("k", "cluster")) == rows(
        rfm.rfm_by_lines(spark, folder)
    )
    values = matrix(segmented_df, *RFM_FEATURES, "cluster", "k")
    points = z_scores(values[:, :3])

    curve = rows(rfm.rfm_elbow_curve(spark, folder))
    assert [k for k, _, _ in curve] == list(range(2, 10))
    for k, actual_cost, _ in curve:
        assert 0.9 <= actual_cost / best_known_cost(points, k) <= 1.1
    (elbow,) = (k for k, _, is_elbow in curve if is_elbow)
    assert set(values[:, 4]) == {elbow}
    assert_good_clusters(points, values[:, 3], elbow, rank_by=2)
    assert outputs.read("cost_by_k").count() == 8


def test_order_spend_segments(spark, folder):
    segmented_df = orders.order_spend_segments(spark, folder)
    totals_df = orders.price_sensitivity(spark, folder)
    assert rows(segmented_df, "order_id", "spend") == rows(
        totals_df, "order_id", "spend"
    )
    values = matrix(segmented_df, "spend", "cluster")
    assert_good_clusters(values[:, :1], values[:, 1], k=3, rank_by=0)


def test_value_segments_report_uses_trained_model(spark, folder, tmp_path):
    trained_df = segments.value_segment_training(spark, folder, str(tmp_path))
    values = matrix(trained_df, *VALUE_FEATURES, "segment")
    assert_good_clusters(z_scores(values[:, :4]), values[:, 4], k=4, rank_by=0)
    reloaded_df = segments.value_segments(spark, folder, model_dir=str(tmp_path))
    assert rows(reloaded_df.drop("country")) == rows(trained_df)


def test_refit_matches_reference_lloyd_kmeans(spark, folder, tmp_path):
    migrations_df = segments.value_segment_refit(spark, folder, str(tmp_path))
    joined_df = segments.value_segments(spark, folder).join(
        migrations_df, "customer_key", "full"
    )
    values = matrix(joined_df, *VALUE_FEATURES, "old_segment", "new_segment")
    default_model = segments.DEFAULT_SEGMENT_MODEL
    points = values[:, :4] / default_model.scaler.scales
    centroids = np.array(default_model.centres) / default_model.scaler.scales
    assert np.array_equal(values[:, 4], nearest(points, centroids))
    assert np.array_equal(values[:, 5], run_lloyd_kmeans(points, centroids))
    assert SegmentModel.load(spark, str(tmp_path)).scaler == default_model.scaler
