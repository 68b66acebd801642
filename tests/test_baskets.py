"""Tests for frequent itemsets, association rules and top co-occurrences against brute force."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows, rows
from tillscope.operators import baskets
from tillscope.operators.cooccurrence import find_top_cooccurrences


@pytest.fixture
def as_lines(frame):
    def build_lines(orders: list[list[str | None]]):
        lines = [
            (order_id, product)
            for order_id, order in enumerate(orders)
            for product in order
        ]
        return frame(lines, "order_id int, product string")

    return build_lines


def generate_baskets(orders: int, products: int) -> list[list[str | None]]:
    """Generate skewed baskets with duplicates, plus one with every product and one with only null."""
    rng = random.Random(3)
    names = ["", "B", "a", "～", "\U0001f355", *(f"p{i}" for i in range(products - 5))]
    weights = [1 / (rank + 1) for rank in range(products)]
    rng.shuffle(weights)
    random_baskets = [
        rng.choices(names, weights, k=rng.randint(1, 9)) for _ in range(orders)
    ]
    return [*random_baskets, names, [None]]


def to_product_sets(orders: list[list[str | None]]) -> list[set[str]]:
    return [products for order in orders if (products := set(order) - {None})]


def brute_force_top_partners(orders: list[list[str | None]], top_n: int) -> list[tuple]:
    product_sets = to_product_sets(orders)
    product_counts = Counter(product for basket in product_sets for product in basket)
    pair_counts = Counter(
        pair for basket in product_sets for pair in permutations(basket, 2)
    )
    expected = []
    for product, product_count in product_counts.items():
        ranked = sorted(
            (-count, b) for (a, b), count in pair_counts.items() if a == product
        )
        for rank, (_, partner) in enumerate(ranked[:top_n], start=1):
            count = pair_counts[product, partner]
            lift = (count / product_count) / (
                product_counts[partner] / len(product_sets)
            )
            expected.append(
                (product, rank, partner, count, count / product_count, lift)
            )
    return expected


def test_association_rules_match_hand_computed_values(as_lines):
    itemsets = baskets.mine_frequent_itemsets(
        as_lines([["a", "b"], ["a", "b", "c"], ["a"], ["c"]]), 0.5
    )
    assert_same_rows(
        rows(baskets.derive_association_rules(itemsets, 0.5)),
        [(["a"], "b", 2, 0.5, 2 / 3, 4 / 3), (["b"], "a", 2, 0.5, 1.0, 4 / 3)],
    )


def test_finds_all_frequent_itemsets(as_if_large, as_lines):
    orders = generate_baskets(orders=399, products=90)
    small_baskets = to_product_sets(orders)[:-1]
    itemset_counts = Counter(
        itemset
        for basket in small_baskets
        for size in range(1, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    # The basket containing every product adds 1 to each itemset's count.
    expected = [
        (list(s), n + 1, (n + 1) / 400) for s, n in itemset_counts.items() if n + 1 >= 4
    ]
    assert max(len(items) for items, _, _ in expected) >= 4
    assert sum(len(items) == 1 for items, _, _ in expected) > 64
    result_df = baskets.mine_frequent_itemsets(as_lines(orders), 0.01)
    assert_same_rows(rows(result_df), expected)


def test_min_support_is_inclusive(as_lines):
    assert 0.07 * 100 > 7
    orders = [["a"]] * 7 + [["b"]] * 6 + [[f"rare {i}"] for i in range(87)]
    result_df = baskets.mine_frequent_itemsets(as_lines(orders), 0.07)
    assert rows(result_df) == [(["a"], 7, 0.07)]


def test_handles_many_frequent_products(as_lines):
    names = [f"p{i}" for i in range(1025)]
    orders = [[name] for name in names] + [names[:2]]
    result_df = baskets.mine_frequent_itemsets(as_lines(orders), min_support=0.0005)
    assert result_df.count() == len(names) + 1


def test_input_without_product_pairs_returns_no_rows(as_lines):
    assert (
        rows(
            baskets.derive_association_rules(
                baskets.mine_frequent_itemsets(as_lines([]), 0.1), 0.5
            )
        )
        == []
    )
    assert rows(find_top_cooccurrences(as_lines([["alone"], [None]]))) == []


@pytest.mark.parametrize("piece_lines", [512, 16, 2])
def test_top_cooccurrences_are_independent_of_chunk_size(
    as_if_large, as_lines, piece_lines
):
    orders = generate_baskets(orders=120, products=50)
    result_df = find_top_cooccurrences(as_lines(orders), piece_lines=piece_lines)
    assert_same_rows(rows(result_df), brute_force_top_partners(orders, 5))


@pytest.mark.parametrize("partners", [1, 5])
def test_top_cooccurrences_are_exact_for_products_in_same_baskets(as_lines, partners):
    orders = generate_baskets(orders=30, products=12)
    sold_once = [f"once {n}" for n in range(20)]
    sold_twice = [f"A twice {n}" for n in range(9)]
    orders[0] += sold_once + sold_twice + sold_once[::3] + ["A twice 9"]
    orders[1] += ["A twice 9"]
    orders[2] += sold_twice + ["A twice 9"]
    orders += [[f"alone {n}" for n in range(7)], [f"few {n}" for n in range(6)]]
    result_df = find_top_cooccurrences(as_lines(orders), partners, piece_lines=4)
    assert_same_rows(rows(result_df), brute_force_top_partners(orders, partners))


def test_handles_large_order_of_one_off_products(spark):
    lines = spark.range(300_000).toDF("product").withColumn("order_id", lit("long"))
    partner_counts = (
        find_top_cooccurrences(lines, partners=2).groupBy("partner").count()
    )
    assert rows(partner_counts) == [(0, 299_999), (1, 299_999), (2, 2)]
