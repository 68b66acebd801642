"""DuckDB reference queries for the default batch churn model's scores and prediction reports."""

from tillscope.plans.churn.model_sql import SCORED
from tillscope.plans.shared_sql import histogram

COUNTS = "count(*) AS row_count, sum(prediction)::BIGINT AS churner_count"

CHURN_SCORES = f"""
    SELECT row_id, account_id, probability, prediction,
        CASE prediction WHEN 1 THEN 'Yes' ELSE 'No' END AS prediction_text
    FROM {SCORED}"""

CHURN_SCORING_JOB = CHURN_SCORES

CHURN_RATE_BY_MONTH = f"""
    SELECT date_trunc('month', try_strptime(order_date, '%Y-%m-%d'))::DATE AS order_month,
        {COUNTS}, churner_count / row_count AS churn_rate
    FROM {SCORED}
    WHERE strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m-%d') = order_date
        AND order_date >= '0001'
    GROUP BY order_month"""

CHURN_BY_CATEGORY = f"""
    SELECT 'occupation' AS feature, occupation AS feature_value, {COUNTS} FROM {SCORED} GROUP BY ALL
    UNION ALL
    SELECT 'channel', channel, {COUNTS} FROM {SCORED} GROUP BY ALL"""

CHURN_PROBABILITY_HISTOGRAM = histogram(
    f"SELECT probability AS v FROM {SCORED}", 30, "row_count"
)
