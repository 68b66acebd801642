"""The retail churn reports in DuckDB SQL."""

from tillscope.plans.retail.lines_sql import IDENTIFIED
from tillscope.plans.retail.rfm_sql import CUSTOMERS

DEFAULT_MODEL_PROBABILITY = """1 / (1 + exp(-(0.21::DOUBLE + 0.0092::DOUBLE * recency
    - 0.072::DOUBLE * frequency - 0.00001::DOUBLE * monetary - 0.0011::DOUBLE * tenure)))"""

CUSTOMER_SUMMARY = f"""
    SELECT customer_id, count(DISTINCT invoice_no) AS purchase_count,
        coalesce(sum(amount), 0)::DOUBLE AS total_spent,
        min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
        date_trunc('month', first_purchase)::DATE AS cohort_month,
        date_sub('day', first_purchase, last_purchase) AS age_days,
        date_sub('day', last_purchase, (SELECT max(invoice_date) FROM retail_lines)) AS recency
    FROM {IDENTIFIED} GROUP BY customer_id"""

CUSTOMER_CHURN_SUMMARY_JOB = (
    f"SELECT *, (recency > 450)::INT AS churn FROM ({CUSTOMER_SUMMARY})"
)

CHURN_LABELS = f"""
    SELECT customer_id, recency, (recency > 180)::INT AS churn FROM ({CUSTOMER_SUMMARY})"""

COHORT_CHURN_RATES = f"""
    SELECT cohort_month, count(*) AS customer_count,
        count(*) FILTER (recency > 180) AS churned_180,
        count(*) FILTER (recency > 450) AS churned_450,
        churned_180 / customer_count AS churn_rate_180,
        churned_450 / customer_count AS churn_rate_450
    FROM ({CUSTOMER_SUMMARY}) GROUP BY cohort_month"""

RETAIL_CHURN_TRAINING_SET = f"""
    SELECT cutoff, customer_id,
        date_sub('day', max(invoice_date) FILTER (known), cutoff) AS recency,
        count(DISTINCT invoice_no) FILTER (known) AS frequency,
        coalesce(sum(amount) FILTER (known), 0)::DOUBLE AS monetary,
        date_sub('day', min(invoice_date) FILTER (known), cutoff) AS tenure,
        (NOT bool_or(NOT known AND invoice_date <= cutoff + INTERVAL 180 DAY))::INT AS churn
    FROM (
        SELECT *, max(invoice_date) OVER () - to_days(days_back) AS cutoff,
            invoice_date <= cutoff AS known
        FROM {IDENTIFIED}, unnest([180, 360, 540, 720]) AS steps(days_back))
    GROUP BY cutoff, customer_id HAVING bool_or(known)"""

VALUABLE_CUSTOMERS_AT_RISK = f"""
    SELECT (row_number() OVER (ORDER BY value_at_risk DESC, customer_id))::INT AS place, * FROM (
        SELECT *, {DEFAULT_MODEL_PROBABILITY} AS probability, probability * monetary AS value_at_risk
        FROM (SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM {CUSTOMERS}))
    WHERE probability > 0.5 AND monetary > 0 QUALIFY place <= 100"""
