"""Tests for feature scaling, PCA and label encoding."""

import numpy as np
import pytest

from tests.brute_force import matrix
from tests.helpers import assert_same_rows, rows
from tillscope.operators.customers import VALUE_FEATURES
from tillscope.operators.encoding import LabelEncoder
from tillscope.operators.scaling import Scaler, pca_projection, standardize
from tillscope.plans.shop import segments


def test_standardize_uses_population_stddev_and_maps_constants_to_zero(frame):
    df = frame([(1, 0.1), (2, 0.1), (3, 0.1)], "a int, b double").repartition(5)
    assert_same_rows(
        rows(standardize(df, ["a", "b"]), "a_z", "b_z"),
        [(-(1.5**0.5), 0), (0, 0), (1.5**0.5, 0)],
    )


def test_saved_scaler_applies_training_statistics_to_new_rows(spark, frame, tmp_path):
    schema = "a int, never double"
    Scaler.fit(
        frame([(1, None), (3, None), (None, None)], schema), ["a", "never"]
    ).save(spark, str(tmp_path))
    scaled = Scaler.load(spark, str(tmp_path)).transform(
        frame([(10, 1.0), (None, 1.0)], schema)
    )
    assert rows(scaled, "a_z", "never_z") == [(8, None), (None, None)]


def test_pca_projects_collinear_points_onto_first_component(frame):
    df = frame([(10 + 3 * step, 50 - 4 * step) for step in (-1, 0, 1)], "x int, y int")
    projected = pca_projection(df, Scaler.identity(["x", "y"]))
    assert_same_rows(
        rows(projected, "x", "pc1", "pc2"), [(7, 5, 0), (10, 0, 0), (13, -5, 0)]
    )


def test_pca_projects_single_point_to_origin(frame):
    projected = pca_projection(
        frame([(1, 2)], "x int, y int"), Scaler.identity(["x", "y"])
    )
    assert rows(projected, "pc1", "pc2") == [(0, 0)]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_customer_pca_projection_matches_numpy_svd(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = segments.value_pca_projection(spark, data_dir)
    joined = segments.value_segments(spark, data_dir).join(
        scores, "customer_key", "full"
    )
    values = matrix(joined, *VALUE_FEATURES, "pc1", "pc2")
    scaled = values[:, :4] / [2300, 6, 240, 370]
    centered = scaled - scaled.mean(axis=0)
    components = [
        axis * np.sign(max(axis, key=abs)) for axis in np.linalg.svd(centered).Vh[:2]
    ]
    np.testing.assert_allclose(
        values[:, 4:], centered @ np.transpose(components), atol=1e-7
    )


@pytest.mark.parametrize("extra", [0, 100], ids=["few values", "many values"])
def test_label_encoder_orders_by_code_point_and_maps_unseen_to_null(
    spark, frame, tmp_path, extra
):
    schema = "kind string, never string"
    train_values = ["b", "a", "B", "b", "", None, "\U0001f355", "～"]
    train_values += [f"\U0001f356{i}" for i in range(extra)]
    train_df = frame([(value, None) for value in train_values], schema)
    LabelEncoder.fit(train_df, ["kind", "never"]).save(spark, str(tmp_path))

    encoder = LabelEncoder.load(spark, str(tmp_path))
    batch = [
        (value, None) for value in ("", "B", "a", "c", "～", "\U0001f355", None)
    ] + [("b", "x")]
    encoded = encoder.transform(frame(batch, schema))
    assert rows(
        encoded.select("kind", "kind_code", "never_code", encoder.has_unseen())
    ) == [
        ("", 0, None, False),
        ("B", 1, None, False),
        ("a", 2, None, False),
        ("b", 3, None, True),
        ("c", None, None, True),
        ("～", 4, None, False),
        ("\U0001f355", 5, None, False),
        (None, None, None, False),
    ]
