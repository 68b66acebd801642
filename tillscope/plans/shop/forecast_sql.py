"""Test set features and labels for the spend forecast in DuckDB SQL."""

from tillscope.plans.shared_sql import money
from tillscope.plans.shop.lines_sql import STAR_JOIN

TEST_FEATURES = f"""
    SELECT customer_key, coalesce(sum(amount) FILTER (known), 0)::DOUBLE AS revenue,
        count(DISTINCT sales_order_number) FILTER (known) AS order_count,
        coalesce(avg(amount) FILTER (known), 0) AS avg_line_amount,
        date_sub('day', min(order_date), max(order_date) FILTER (known)) AS lifetime_days,
        coalesce(sum(amount) FILTER (NOT known), 0)::DOUBLE AS actual_spend
    FROM (
        SELECT *, {money("sales_amount")} AS amount,
            order_date <= max(order_date) OVER () - INTERVAL 180 DAY AS known
        FROM {STAR_JOIN})
    GROUP BY customer_key HAVING bool_or(known)"""
