"""The shop's customer value reports in DuckDB SQL."""

from tillscope.plans.shared_sql import box_stats, histogram, money
from tillscope.plans.shop.lines_sql import STAR_JOIN

VALUE_MEASURES = f"""
    coalesce(sum({money("sales_amount")}), 0) AS revenue,
    count(DISTINCT sales_order_number) AS order_count,
    (sum({money("sales_amount")}) * 10000)::HUGEINT / (count(sales_amount) * 10000)
        AS avg_line_amount,
    min(order_date) AS first_purchase, max(order_date) AS last_purchase,
    date_sub('day', min(order_date), max(order_date)) AS lifetime_days"""


def customers(condition: str = "true") -> str:
    """Build a subquery aggregating lines matching `condition` per customer with known geography."""
    return f"""(
    SELECT customer_key, first_name || ' ' || last_name AS full_name,
        english_country_region_name AS country, country_region_code AS country_code, {VALUE_MEASURES}
    FROM {STAR_JOIN} JOIN dim_geography USING (geography_key)
    WHERE {condition} GROUP BY ALL)"""


CUSTOMERS_BY_SECTION = f"""(
    SELECT 'total' AS section, 'all' AS label, * FROM {customers()}
    UNION ALL
    SELECT 'country', country, * FROM {customers()} WHERE country IS NOT NULL)"""

KPIS = """count(*) AS customer_count, coalesce(sum(revenue), 0)::DOUBLE AS revenue,
    avg(avg_line_amount) AS avg_line_amount, avg(lifetime_days) AS avg_lifetime_days"""

NAMED_CUSTOMER_VALUE = (
    f"SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM {customers()}"
)

CUSTOMER_VALUE_JOB = NAMED_CUSTOMER_VALUE

CUSTOMER_VALUE = f"""
    SELECT * REPLACE (revenue::DOUBLE AS revenue)
    FROM (SELECT customer_key, {VALUE_MEASURES} FROM {STAR_JOIN} GROUP BY ALL)"""

CUSTOMER_VALUE_KPIS = f"""
    SELECT 'total' AS section, 'all' AS label, {KPIS} FROM {customers()}
    UNION ALL
    SELECT 'country', country, {KPIS} FROM {customers()} WHERE country IS NOT NULL GROUP BY ALL"""

CUSTOMER_REVENUE_BY_REGION = f"""
    SELECT country, sum(revenue)::DOUBLE AS revenue
    FROM {customers()} WHERE country IS NOT NULL GROUP BY ALL"""

TOP_CUSTOMERS = f"""
    SELECT section, label,
        (row_number() OVER (PARTITION BY section, label ORDER BY revenue DESC, customer_key))::INT
            AS place,
        customer_key, full_name, revenue::DOUBLE AS revenue, order_count
    FROM {CUSTOMERS_BY_SECTION} QUALIFY place <= 10"""

CUSTOMER_LIFETIME_HISTOGRAM = histogram(
    f"SELECT lifetime_days AS v FROM {customers()}", 30, "customer_count"
)

LINE_AMOUNT_BOX_STATS = box_stats(
    f"SELECT avg_line_amount AS v FROM {customers()}", "customer_count"
)
