"""DuckDB reference queries for the menu order reports."""

from tillscope.plans.menu.lines_sql import LINES
from tillscope.plans.shared_sql import histogram, frequent_itemsets, association_rules

ITEMS = (
    f"SELECT order_id AS basket, pizza_type_id AS item FROM {LINES} WHERE quantity > 0"
)

ORDER_SIZES = """
    SELECT order_id, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM pizza_order_details GROUP BY order_id"""

ORDER_SIZE_HISTOGRAM = histogram(
    f"SELECT units AS v FROM ({ORDER_SIZES})", 20, "order_count"
)

PRICE_SENSITIVITY = f"""
    SELECT order_id, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(amount), 0)::DOUBLE AS spend, avg(price) AS avg_price
    FROM {LINES} GROUP BY order_id"""

MENU_SIZE_MIX = f"""
    SELECT *, units / nullif(sum(units) OVER (), 0) AS unit_share FROM (
        SELECT pizza_size, coalesce(sum(quantity), 0)::BIGINT AS units
        FROM {LINES} WHERE pizza_size IS NOT NULL GROUP BY pizza_size)"""

MENU_FREQUENT_ITEMSETS = f"""{frequent_itemsets(ITEMS, percent=1)}
    SELECT array_to_string(members, ',') AS itemset, len(members)::INT AS item_count,
        n AS basket_count, n / baskets AS support
    FROM frequent, basket_total"""

MENU_ASSOCIATION_RULES = association_rules(ITEMS, percent=1, separator=",")
