"""Tests for histograms, quantiles and box plot statistics."""

from decimal import Decimal

import numpy as np
import pytest

from tests.helpers import assert_same_rows, rows
from tillscope.operators.distributions import box_stats, histogram, quantiles


@pytest.fixture
def values(frame):
    return lambda numbers, dtype="double": frame(
        [(number,) for number in numbers], f"v {dtype}"
    )


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_bins_are_left_closed_and_last_bin_includes_upper_edge(values, kind):
    assert rows(histogram(values([0, 1, 2, 9, 10, None], kind), "v", bins=5)) == [
        (1, 0, 2, 2),
        (2, 2, 4, 1),
        (3, 4, 6, 0),
        (4, 6, 8, 0),
        (5, 8, 10, 2),
    ]


@pytest.mark.parametrize(
    ("number", "kind"), [(float, "double"), (Decimal, "decimal(38,4)")]
)
def test_fractional_edge_values_are_binned_without_rounding_error(values, number, kind):
    tenths = values([number(f"{n / 10:.1f}") for n in range(1, 32)], kind)
    counts = rows(histogram(tenths, "v", bins=30), "bin", "row_count")
    assert counts == [(n, 1) for n in range(1, 30)] + [(30, 2)]


def test_constant_input_uses_first_bin_and_all_missing_input_returns_no_rows(values):
    assert rows(histogram(values([4.0, 4.0]), "v", bins=2)) == [
        (1, 4, 4, 2),
        (2, 4, 4, 0),
    ]
    assert rows(histogram(values([None, float("nan")]), "v")) == []


def test_grouped_histogram_supports_shared_and_per_group_edges(frame):
    df = frame([("a", 0), ("a", 2), ("b", 8), (None, 99)], "g string, v int")
    assert rows(histogram(df, "v", 2, by="g")) == [
        ("a", 1, 0, 4, 2),
        ("a", 2, 4, 8, 0),
        ("b", 1, 0, 4, 0),
        ("b", 2, 4, 8, 1),
    ]
    assert rows(histogram(df, "v", 2, by="g", shared_edges=False)) == [
        ("a", 1, 0, 1, 1),
        ("a", 2, 1, 2, 1),
        ("b", 1, 8, 8, 1),
        ("b", 2, 8, 8, 0),
    ]


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        ([1, 2, 3, 4, 5, 100], (6, 2.25, 3.5, 4.75, 1, 5, 1)),
        ([-1, 2, 3, 4, 7], (5, 2, 3, 4, -1, 7, 0)),
        ([3], (1, 3, 3, 3, 3, 3, 0)),
        ([None], (0, None, None, None, None, None, 0)),
    ],
)
def test_box_stats(values, numbers, expected):
    assert rows(box_stats(values(numbers), "v")) == [expected]


def test_quantiles_across_many_ranges_match_numpy(as_if_large, frame):
    rng = np.random.default_rng(0)
    groups = {
        "long tail": rng.lognormal(size=701).round(2),
        "one common value": np.append(np.full(300, 5.0), rng.normal(5, 2, size=500)),
        "pair": np.array([1.0, 2.0]),
    }
    df = frame(
        [(name, float(v)) for name, vs in groups.items() for v in vs],
        "g string, v double",
    )
    levels = {"least": 0.0, "tenth": 0.1, "median": 0.5, "high": 0.975, "greatest": 1.0}
    expected = [
        (name, *np.quantile(vs, list(levels.values()))) for name, vs in groups.items()
    ]
    assert_same_rows(rows(quantiles(df, "v", levels, by="g")), expected)
