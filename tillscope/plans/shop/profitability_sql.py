"""Shop profitability reports in DuckDB SQL."""

from tillscope.plans.shared_sql import histogram, money
from tillscope.plans.shop.lines_sql import SNOWFLAKE_JOIN

LINES = f"""(
    SELECT *, english_product_name AS product_name, english_country_region_name AS country,
        english_product_subcategory_name AS subcategory, {money("sales_amount")} AS amount,
        amount - {money("total_product_cost")} - {money("tax_amt")} AS profit,
        (profit * 10000::HUGEINT)::HUGEINT * 100 / nullif((amount * 10000::HUGEINT)::HUGEINT, 0)
            AS margin
    FROM {SNOWFLAKE_JOIN})"""

SUMS = "coalesce(sum(amount), 0)::DOUBLE AS revenue, coalesce(sum(profit), 0)::DOUBLE AS profit"

MEASURES = f"{SUMS}, avg(margin) AS avg_margin, count(DISTINCT sales_order_number) AS order_count"

PROFITABILITY_JOB = f"""
    SELECT 'total' AS section, 'all' AS label, {MEASURES} FROM {LINES}
    UNION ALL
    SELECT 'month', strftime(order_date, '%Y-%m'), {MEASURES}
    FROM {LINES} WHERE order_date IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'country', country, {MEASURES} FROM {LINES} WHERE country IS NOT NULL GROUP BY ALL"""

LINE_PROFIT = f"""
    SELECT sales_order_number, sales_order_line_number, order_date, customer_key, product_key,
        product_name, subcategory, city, state_province_name AS province, country, sales_amount,
        profit::DOUBLE AS profit, margin
    FROM {LINES}"""

PROFIT_KPIS = f"SELECT {MEASURES} FROM {LINES}"

MONTHLY_PROFIT = f"""
    SELECT date_trunc('month', order_date)::DATE AS order_month, {SUMS}
    FROM {LINES} WHERE order_date IS NOT NULL GROUP BY ALL"""

REGIONAL_PROFIT = f"""
    SELECT country, {SUMS}, avg(margin) AS avg_margin
    FROM {LINES} WHERE country IS NOT NULL GROUP BY ALL"""

TOP_PRODUCTS_BY_PROFIT = f"""
    SELECT (row_number() OVER (ORDER BY earned DESC, product_key))::INT AS place,
        product_key, product_name, earned::DOUBLE AS profit
    FROM (SELECT product_key, product_name, coalesce(sum(profit), 0) AS earned
          FROM {LINES} WHERE product_name IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10"""

PROFIT_MARGIN_HISTOGRAM = histogram(
    f"SELECT margin AS v FROM {LINES}", 30, "line_count"
)

PROFIT_LEAKS = f"""
    SELECT *, loss / sum(loss) OVER (PARTITION BY country) AS loss_share FROM (
        SELECT country, product_subcategory_key, subcategory, count(*) AS line_count,
            sum(l.profit)::DOUBLE AS profit, count(*) FILTER (l.profit < 0) AS loss_line_count,
            (-sum(l.profit) FILTER (l.profit < 0))::DOUBLE AS loss
        FROM {LINES} l WHERE l.profit IS NOT NULL AND country IS NOT NULL GROUP BY ALL)
    WHERE loss_line_count > 0"""

JOIN_LOSS_AUDIT = f"""
    SELECT outcome, count(sales_order_number) AS line_count,
        count(DISTINCT sales_order_number) AS order_count,
        coalesce(sum({money("sales_amount")}), 0)::DOUBLE AS revenue
    FROM unnest(['no_customer', 'no_product', 'no_subcategory', 'no_geography', 'no_date', 'kept'])
        AS outcomes(outcome)
    LEFT JOIN (
        SELECT sales_order_number, sales_amount, CASE
            WHEN c.customer_key IS NULL THEN 'no_customer'
            WHEN p.product_key IS NULL THEN 'no_product'
            WHEN u.product_subcategory_key IS NULL THEN 'no_subcategory'
            WHEN g.geography_key IS NULL THEN 'no_geography'
            WHEN d.date_key IS NULL THEN 'no_date' ELSE 'kept' END AS outcome
        FROM internet_sales s
        LEFT JOIN dim_customer c ON c.customer_key = s.customer_key
        LEFT JOIN dim_product p ON p.product_key = s.product_key
        LEFT JOIN dim_subcategory u ON u.product_subcategory_key = p.product_subcategory_key
        LEFT JOIN dim_geography g ON g.geography_key = c.geography_key
        LEFT JOIN dim_date d ON d.date_key = s.order_date_key) USING (outcome)
    GROUP BY outcome"""
