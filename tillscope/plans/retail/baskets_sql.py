"""The retail basket reports in DuckDB SQL. These brute-force queries only suit small tables."""

from tillscope.plans.shared_sql import association_rules

ITEMS = """
    SELECT DISTINCT invoice_no AS basket, description AS item FROM retail_lines
    WHERE quantity > 0 AND unit_price > 0 AND description IS NOT NULL"""

RETAIL_ASSOCIATION_RULES = association_rules(ITEMS, percent=2, separator=" | ")

RETAIL_BOUGHT_TOGETHER = f"""
    WITH items AS (SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM ({ITEMS}))
    SELECT a.item AS description,
        (row_number() OVER (PARTITION BY a.item ORDER BY count(*) DESC, b.item))::INT AS place,
        b.item AS partner, count(*) AS basket_count, count(*) / a.baskets AS confidence,
        confidence / (b.baskets / (SELECT count(DISTINCT basket) FROM items)) AS lift
    FROM items a JOIN items b ON a.basket = b.basket AND a.item <> b.item
    GROUP BY a.item, a.baskets, b.item, b.baskets QUALIFY place <= 5"""
