"""Tests that approximate quantiles stay within their stated error bounds."""

import math
from collections import defaultdict

import pytest

from tests.helpers import rows
from tillscope.plans.churn import features
from tillscope.plans.shop import value


@pytest.fixture(params=["awkward_dir", "larger_sample_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantile(
    estimate: float, values: list[float], probability: float
) -> None:
    sorted_values, n = sorted(values), len(values)
    min_rank = max(1, math.floor((probability - 0.01) * n))
    max_rank = min(n, math.ceil((probability + 0.01) * n + 1))
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_quartiles_per_country(spark, folder):
    values = defaultdict(list)
    customers_df = (
        value.read_value_table(spark, folder)
        .select("country", "avg_line_amount")
        .dropna()
    )
    for country, amount in rows(customers_df):
        values[country].append(amount)
    estimates = rows(value.approx_value_quartiles(spark, folder))
    assert [row[:2] for row in estimates] == [
        (name, len(values[name])) for name in sorted(values)
    ]
    for country, _, *quartiles in estimates:
        assert quartiles == sorted(quartiles)
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_near_quantile(estimate, values[country], probability)


def test_feature_medians(spark, folder):
    training_table = features.filter_labelled(
        features.read_snapshots(spark, folder)
    ).toArrow()
    estimates = rows(features.approx_feature_medians(spark, folder))
    assert [row[0] for row in estimates] == sorted(features.NUMERIC_FEATURES)
    for name, count, estimate in estimates:
        values = training_table[name].drop_null().to_pylist()
        assert count == len(values)
        assert_near_quantile(estimate, values, 0.5)
