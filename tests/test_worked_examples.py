"""Tests for joins and reports on small tables with hand-computed expected results."""

from datetime import date, datetime

import pytest

from tests.awkward_tables import write_table
from tests.helpers import assert_same_rows, rows
from tillscope.operators.churn import churn_by_category
from tillscope.operators.segments import segment_migration
from tillscope.plans.menu.lines import menu_lines
from tillscope.plans.menu.sales import menu_filter_kpis
from tillscope.plans.retail.cohorts import cohort_retention_by_country
from tillscope.plans.shop import lines, profitability, value
from tillscope.sources import catalog
from tillscope.sources.tables import read_tables

DAY = datetime(2024, 1, 5)
LOADED = date(2024, 6, 1)
FRIDAY = date(2024, 1, 5)
SATURDAY = date(2024, 1, 6)


def make_sale_row(
    order: str, customer: int | None, product: int, date_key: int, amount: float
) -> tuple:
    return order, 1, customer, product, date_key, DAY, amount, 0.0, 0.0, LOADED


def make_purchase_row(customer: str, month: int, country: str | None) -> tuple:
    return "1", "MUG", 1, datetime(2024, month, 1), 1.0, customer, country, LOADED


TABLES = [
    (
        catalog.INTERNET_SALES,
        [
            make_sale_row("whole", 1, 10, 5, 1.0),
            make_sale_row("whole", 1, 10, 5, 1.0),
            make_sale_row("null customer", None, 10, 5, 4.0),
            make_sale_row("unknown customer", 9, 99, 5, 8.0),
            make_sale_row("unknown product", 1, 99, 5, 16.0),
            make_sale_row("null subcategory", 1, 11, 5, 32.0),
            make_sale_row("null home", 2, 10, 5, 64.0),
            make_sale_row("unknown home", 3, 10, 5, 128.0),
            make_sale_row("unknown day", 1, 10, -1, 256.0),
        ],
    ),
    (
        catalog.DIM_CUSTOMER,
        [(1, 7, "Ada", "Vale"), (2, None, "Bo", None), (3, 8, "Cy", "Orr")],
    ),
    (catalog.DIM_GEOGRAPHY, [(7, "Port", None, "NA", "Narva")]),
    (catalog.DIM_PRODUCT, [(10, 20, "Bell"), (11, None, "Horn")]),
    (catalog.DIM_SUBCATEGORY, [(20, "Parts")]),
    (catalog.DIM_DATE, [(5, DAY)]),
    (
        catalog.PIZZA_ORDER_DETAILS,
        [
            (1, "herb", 2),
            (1, "ham", 1),
            (2, "herb", 1),
            (2, "odd", 1),
            (2, None, 1),
            (9, "ham", 1),
        ],
    ),
    (
        catalog.PIZZAS,
        [("herb", "h", "S", 10.0), ("ham", "m", "L", 15.0), ("odd", "?", "S", 1.0)],
    ),
    (catalog.PIZZA_TYPES, [("h", "Herb", "Green"), ("m", "Ham", "Meat")]),
    (
        catalog.PIZZA_ORDERS,
        [(1, FRIDAY, "12:00:00"), (2, SATURDAY, "noon"), (3, FRIDAY, None)],
    ),
    (
        catalog.RETAIL_LINES,
        [
            make_purchase_row("a", 1, "North"),
            make_purchase_row("a", 3, "North"),
            make_purchase_row("a", 2, "South"),
            make_purchase_row("b", 1, "North"),
            make_purchase_row("b", 2, None),
        ],
    ),
]


@pytest.fixture(params=["broadcast", "shuffled"])
def folder(request, tmp_path) -> str:
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")
    for table, records in TABLES:
        write_table(tmp_path, table, records)
    return str(tmp_path)


def test_star_join_requires_matching_customer_and_date(spark, folder):
    joined_df = lines.known_customer_sales(spark, folder)
    expected = [(1, 7), (1, 7), (16, 7), (32, 7), (64, None), (128, 8)]
    assert rows(joined_df, "sales_amount", "geography_key") == expected


def test_snowflake_join_requires_all_five_dimensions(spark, folder):
    joined_df = lines.described_sales(spark, folder)
    expected_row = ("whole", 10, "Bell", "Parts", "Port", None, "Narva")
    assert (
        rows(joined_df, "sales_order_number", *lines.PRODUCT_AND_GEO_COLUMNS)
        == [expected_row] * 2
    )


def test_named_customer_value_requires_matching_geography(spark, folder):
    customers_df = value.named_customer_value(spark, folder)
    assert rows(customers_df, "customer_key", "full_name", "country", "revenue") == [
        (1, "Ada Vale", "Narva", 50)
    ]


def test_cohort_base_keeps_unmatched_customers_and_drops_unmatched_dates(spark, folder):
    joined_df = lines.join_cohort_base(*read_tables(spark, folder, *lines.STAR_TABLES))
    expected = [
        (amount, amount not in (4, 8)) for amount in (1, 1, 4, 8, 16, 32, 64, 128)
    ]
    assert rows(joined_df, "sales_amount", "known_customer") == expected


def test_join_loss_audit_attributes_dropped_lines_to_first_missing_dimension(
    spark, folder
):
    assert rows(profitability.join_loss_audit(spark, folder)) == [
        ("kept", 2, 1, 2),
        ("no_customer", 2, 2, 12),
        ("no_date", 1, 1, 256),
        ("no_geography", 2, 2, 192),
        ("no_product", 1, 1, 16),
        ("no_subcategory", 1, 1, 32),
    ]


def test_menu_joins_preserve_unmatched_lines(spark, folder):
    assert rows(
        menu_lines(spark, folder), "order_id", "amount", "category", "order_date"
    ) == [
        (1, 15, "Meat", FRIDAY),
        (1, 20, "Green", FRIDAY),
        (2, 1, None, SATURDAY),
        (2, 10, "Green", SATURDAY),
        (2, None, None, SATURDAY),
        (9, 15, "Meat", None),
    ]


def test_menu_kpis_count_distinct_orders_per_filter_combination(spark, folder):
    kpis_df = menu_filter_kpis(spark, folder)
    assert kpis_df.count() == 3 * 8
    assert_same_rows(
        rows(kpis_df.filter("order_count > 0")),
        [
            ("All", "All", 61, 3, 61 / 3),
            ("All", "Friday", 35, 1, 35),
            ("All", "Saturday", 11, 1, 11),
            ("Green", "All", 30, 2, 15),
            ("Green", "Friday", 20, 1, 20),
            ("Green", "Saturday", 10, 1, 10),
            ("Meat", "All", 30, 2, 15),
            ("Meat", "Friday", 15, 1, 15),
        ],
    )


def test_customer_cohorts_are_assigned_per_country(spark, folder):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert rows(cohort_retention_by_country(spark, folder)) == [
        ("North", january, 0, 2, 1),
        ("North", january, 2, 1, 0.5),
        ("South", february, 0, 1, 1),
    ]


def test_segment_migration(frame):
    schema = "id int, segment int, revenue bigint"
    before_df = frame([(1, 0, 1), (2, 0, 1), (3, 0, 1), (4, 1, 1)], schema)
    after_df = frame([(1, 0, 2), (2, 1, 4), (3, 1, 8), (4, 1, 16), (5, 0, 32)], schema)
    assert_same_rows(
        rows(segment_migration(before_df, after_df, "id")),
        [
            (-1, 0, 1, 1, 32),
            (0, 0, 1, 1 / 3, 2),
            (0, 1, 2, 2 / 3, 12),
            (1, 1, 1, 1, 16),
        ],
    )


def test_churn_predictions_are_aggregated_by_category(frame):
    scored = [("web", "Care", 1), ("web", "Law", 1), ("Web", "Care", 0)]
    scored_df = frame(scored, "channel string, occupation string, prediction int")
    assert rows(churn_by_category(scored_df, ["channel", "occupation"])) == [
        ("channel", "Web", 1, 0),
        ("channel", "web", 2, 2),
        ("occupation", "Care", 2, 1),
        ("occupation", "Law", 1, 1),
    ]
