"""Tests for top-N rankings, shares, running totals and sectioned reports."""

import random
from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from tests.helpers import rows
from tillscope.operators import ranking
from tillscope.operators.sections import Section, aggregate_by_section


def test_top_n_overall_and_per_group(frame):
    scores = [("x", "b", 5), ("x", "a", 5), ("x", "c", 1), ("y", "d", 9)]
    df = frame(scores, "g string, k string, v int")
    order_by = [desc("v"), "k"]
    assert rows(ranking.top_n(df, order_by, 2), "place", "k") == [(1, "d"), (2, "a")]
    per_group = ranking.top_n(df, order_by, 2, by=["g"])
    assert rows(per_group, "k", "place") == [("a", 1), ("b", 2), ("d", 1)]


def test_share_is_null_when_total_is_zero(frame):
    df = frame([("x", 1), ("x", 3), ("y", 2), ("y", -2)], "g string, v bigint")
    shares = ranking.with_share(df, "v", "share", by=["g"])
    assert rows(shares, "v", "share") == [(-2, None), (1, 0.25), (2, None), (3, 0.75)]


def test_running_totals_accumulate_across_range_partitions(as_if_large, frame):
    rng = random.Random(0)
    sizes = {"a": 400, "b": 1, "c": 90}
    groups = {name: [rng.randint(-5, 9) for _ in range(n)] for name, n in sizes.items()}
    expected = [
        (name, position, amount, prefix_sum, sum(amounts))
        for name, amounts in groups.items()
        for position, (amount, prefix_sum) in enumerate(
            zip(amounts, accumulate(amounts, initial=0))
        )
    ]
    shuffled = rng.sample([row[:3] for row in expected], len(expected))
    df = frame(shuffled, "g string, position int, amount bigint")
    assert (
        rows(ranking.with_running_total(df, "amount", ["position"], by=["g"]))
        == expected
    )


def test_with_position_orders_strings_by_code_point(as_if_large, frame):
    names = ["", " a", "B", "a", "b", "é", "～", "\U0001f355"]
    df = frame([(name,) for name in reversed(names)], "name string")
    numbered = ranking.with_position(df, ["name"], "place", start=1)
    assert rows(numbered, "place", "name") == list(enumerate(names, start=1))


def test_null_key_excludes_row_only_from_that_section(frame):
    df = frame(
        [("all", None, 1), (None, 2, 10), ("all", 2, 100)], "a string, b int, v bigint"
    )
    sections = [Section("a", "a"), Section("b", "b", always=[3])]
    assert rows(
        aggregate_by_section(
            df, sections, [F.sum("v").alias("v"), count("v").alias("n")]
        )
    ) == [
        ("a", "all", 101, 2),
        ("b", "2", 110, 2),
        ("b", "3", None, 0),
        ("total", "all", 111, 3),
    ]


def test_total_row_is_returned_for_empty_input(frame):
    report = aggregate_by_section(
        frame([], "a string"), [Section("a", "a")], [count("a").alias("n")]
    )
    assert rows(report) == [("total", "all", 0)]
