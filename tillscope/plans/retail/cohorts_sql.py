"""The retail cohort reports in DuckDB SQL."""

from tillscope.plans.retail.lines_sql import CLEAN, IDENTIFIED


def cohort_cells(period: str = "month", condition: str = "true", by: str = "") -> str:
    """Build a subquery for the non-empty cohort cells of clean lines matching `condition`.

    `by` lists extra grouping columns and must end with a comma if given.
    """
    index = (
        "(sold - cohort) // 7"
        if period == "week"
        else f"date_diff('{period}', cohort, sold)"
    )
    return f"""(
    SELECT *, customer_count / first(customer_count) OVER (
        PARTITION BY {by} cohort ORDER BY cohort_index) AS retention
    FROM (
        SELECT {by} cohort, ({index})::INT AS cohort_index,
            count(DISTINCT customer_id) AS customer_count, sum(amount) AS revenue
        FROM (SELECT *, date_trunc('{period}', invoice_date)::DATE AS sold,
                  min(sold) OVER (PARTITION BY {by} customer_id) AS cohort
              FROM {CLEAN} WHERE {condition})
        GROUP BY ALL))"""


def cohort_grid(columns: str, period: str = "month", condition: str = "true") -> str:
    """Build a query with one row for every combination of observed cohort and index."""
    return f"""
    WITH cells AS {cohort_cells(period, condition)}
    SELECT cohort AS cohort_{period}, cohort_index, {columns}
    FROM (SELECT * FROM (SELECT DISTINCT cohort FROM cells),
        (SELECT DISTINCT cohort_index FROM cells))
    LEFT JOIN cells USING (cohort, cohort_index)"""


RETENTION = (
    "coalesce(customer_count, 0) AS customer_count, coalesce(retention, 0) AS retention"
)
REVENUE = "coalesce(revenue, 0)::DOUBLE"

RETAIL_COHORT_JOB = cohort_grid(f"{RETENTION}, {REVENUE} / 1000 AS revenue_k")

COHORT_RETENTION = cohort_grid(RETENTION)

WEEKLY_COHORT_RETENTION = cohort_grid(RETENTION, "week")

QUARTERLY_COHORT_RETENTION = cohort_grid(
    f"{RETENTION}, {REVENUE} AS revenue", "quarter"
)

COHORT_REVENUE = cohort_grid(f"{REVENUE} AS revenue")

COHORT_COUNTS = (
    f"SELECT cohort AS cohort_month, cohort_index, customer_count FROM {cohort_cells()}"
)

COHORT_RETENTION_BY_COUNTRY = f"""
    SELECT country, cohort AS cohort_month, cohort_index, customer_count, retention
    FROM {cohort_cells(condition="country IS NOT NULL", by="country,")}"""

COHORT_ASSIGNMENT = f"""
    SELECT invoice_no, description, customer_id, invoice_date, amount::DOUBLE AS amount,
        date_trunc('month', invoice_date)::DATE AS invoice_month,
        min(invoice_month) OVER (PARTITION BY customer_id) AS cohort_month,
        date_diff('month', cohort_month, invoice_month)::INT AS cohort_index
    FROM {IDENTIFIED}"""

COHORT_CUMULATIVE_VALUE = f"""
    WITH cells AS {cohort_cells()},
    lives AS (
        SELECT cohort, customer_count AS cohort_size, unnest(range(
            date_diff('month', cohort, (SELECT max(invoice_date) FROM {CLEAN})) + 1))::INT
            AS cohort_index
        FROM cells WHERE cells.cohort_index = 0)
    SELECT cohort AS cohort_month, cohort_index, cohort_size, {REVENUE} AS revenue,
        (sum(cells.revenue) OVER (PARTITION BY cohort ORDER BY cohort_index))::DOUBLE
            AS cumulative_revenue,
        cumulative_revenue / cohort_size AS value_per_customer
    FROM lives LEFT JOIN cells USING (cohort, cohort_index)"""

COHORT_LATE_REFRESH = f"""
    SELECT cohort AS cohort_month, cohort_index,
        coalesce(b.customer_count, 0) AS customers_before,
        coalesce(a.customer_count, 0) AS customers_after,
        coalesce(b.revenue, 0)::DOUBLE AS revenue_before,
        coalesce(a.revenue, 0)::DOUBLE AS revenue_after,
        CASE WHEN b.customer_count IS NULL THEN 'insert' WHEN a.customer_count IS NULL THEN 'delete'
            WHEN (a.customer_count, a.revenue) <> (b.customer_count, b.revenue) THEN 'update'
            ELSE 'same' END AS change_kind
    FROM {cohort_cells(condition="load_date < '2024-07-01'")} b
    FULL JOIN {cohort_cells()} a USING (cohort, cohort_index)"""
