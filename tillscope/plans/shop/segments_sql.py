"""Value segment reports for the default model in DuckDB SQL."""

from tillscope.plans.shared_sql import box_stats, histogram, z_score
from tillscope.plans.shop.value_sql import customers


def segmented_customers(condition: str = "true") -> str:
    """Build SQL that assigns customers with complete features to the nearest default centroid."""
    return f"""(
    SELECT customer_key, country, revenue, order_count, avg_line_amount, lifetime_days, segment
    FROM {customers(condition)},
        (VALUES (0, 300, 2, 65, 80), (1, 1400, 8, 100, 840), (2, 2300, 2, 740, 130),
            (3, 12000, 27, 290, 1000)) AS centres(segment, r, o, a, l)
    WHERE avg_line_amount IS NOT NULL AND lifetime_days IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY
        ((revenue::DOUBLE - r) / 2300) ^ 2 + ((order_count - o) / 6) ^ 2
        + ((avg_line_amount - a) / 240) ^ 2 + ((lifetime_days - l) / 370) ^ 2, segment) = 1)"""


def rounded_mean(column: str) -> str:
    """Build an expression for a column's mean, rounded half to even at two decimal places."""
    return f"round_even(round(avg({column}) * 100, 7), 0) / 100"


VALUE_SEGMENTS = (
    f"SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM {segmented_customers()}"
)

VALUE_SEGMENTATION_JOB = VALUE_SEGMENTS

SEGMENT_SIZES = f"""
    SELECT segment, count(*) AS customer_count, count(*) / sum(count(*)) OVER () AS customer_share
    FROM {segmented_customers()} GROUP BY segment"""

SEGMENT_REVENUE = f"SELECT segment, sum(revenue)::DOUBLE AS revenue FROM {segmented_customers()} GROUP BY ALL"

SEGMENT_PROFILE = f"""
    SELECT segment, count(*) AS customer_count, count(*) / sum(count(*)) OVER () AS customer_share,
        sum(revenue)::DOUBLE AS total_revenue,
        {rounded_mean("revenue")} AS mean_revenue,
        {rounded_mean("order_count")} AS mean_order_count,
        {rounded_mean("avg_line_amount")} AS mean_line_amount,
        {rounded_mean("lifetime_days")} AS mean_lifetime_days
    FROM {segmented_customers()} GROUP BY segment"""

SEGMENT_REVENUE_BOX_STATS = box_stats(
    f"SELECT segment, revenue::DOUBLE AS v FROM {segmented_customers()}",
    "customer_count",
    by="segment",
)

SEGMENT_LIFETIME_HISTOGRAM = histogram(
    f"SELECT segment, lifetime_days AS v FROM {segmented_customers()}",
    20,
    "customer_count",
    by="segment",
)

SEGMENT_MIGRATION = f"""
    SELECT from_segment, to_segment, customer_count,
        customer_count / sum(customer_count) OVER (PARTITION BY from_segment) AS from_share, revenue
    FROM (
        SELECT coalesce(earlier.segment, -1) AS from_segment, latest.segment AS to_segment,
            count(*) AS customer_count, sum(latest.revenue)::DOUBLE AS revenue
        FROM {segmented_customers()} latest
        LEFT JOIN {segmented_customers("order_date < '2024-01-01'")} earlier USING (customer_key)
        GROUP BY ALL)"""

STANDARDIZED_VALUE = f"""
    SELECT customer_key, {z_score("revenue")} AS revenue_z,
        {z_score("order_count")} AS order_count_z,
        {z_score("avg_line_amount")} AS avg_line_amount_z,
        {z_score("lifetime_days")} AS lifetime_days_z
    FROM {segmented_customers()}"""
