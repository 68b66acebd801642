"""Shop cohort queries in DuckDB SQL."""

from tillscope.plans.shared_sql import money

COHORT_BASE = """
    SELECT sales_order_number, sales_order_line_number, s.customer_key, order_date, sales_amount,
        full_date_alternate_key::DATE AS calendar_date,
        c.customer_key IS NOT NULL AS known_customer, geography_key
    FROM internet_sales s
    JOIN dim_date ON date_key = order_date_key
    LEFT JOIN dim_customer c ON c.customer_key = s.customer_key"""

INTERNET_COHORT_JOB = f"""
    SELECT *, date_diff('month', cohort_month, order_date)::INT AS cohort_index FROM (
        SELECT *, CASE WHEN customer_key IS NOT NULL THEN
            date_trunc('month', min(order_date) OVER (PARTITION BY customer_key))::DATE END
            AS cohort_month
        FROM ({COHORT_BASE}))"""

INTERNET_COHORT_RETENTION = f"""
    SELECT *, customer_count / first(customer_count) OVER (
        PARTITION BY cohort_month ORDER BY cohort_index) AS retention
    FROM (
        SELECT cohort_month, cohort_index, count(DISTINCT customer_key) AS customer_count,
            coalesce(sum({money("sales_amount")}), 0)::DOUBLE AS revenue
        FROM ({INTERNET_COHORT_JOB}) WHERE cohort_index IS NOT NULL GROUP BY ALL)"""
