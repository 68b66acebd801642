"""DuckDB reference queries for the default batch churn model and its evaluation."""

from tillscope.plans.churn.features_sql import ENCODED, training_z_score

SCORED = f"""(
    SELECT *, (probability > 0.5)::INT AS prediction FROM (
        SELECT *, 1 / (1 + exp(-(0.5
            + 2.4 * ({training_z_score("recency")})
            - 0.3 * ({training_z_score("frequency")})
            - 0.1 * ({training_z_score("monetary_value")})
            - 0.25 * ({training_z_score("tenure")})
            + 0.05 * ({training_z_score("occupation_code")})
            + 0.2 * ({training_z_score("channel_code")})))) AS probability
        FROM {ENCODED})
    WHERE probability IS NOT NULL)"""

CHURN_MODEL_EVALUATION = f"""
    SELECT count(*) FILTER (prediction = 1 AND churn = 1) AS true_positives,
        count(*) FILTER (prediction = 1 AND churn = 0) AS false_positives,
        count(*) FILTER (prediction = 0 AND churn = 0) AS true_negatives,
        count(*) FILTER (prediction = 0 AND churn = 1) AS false_negatives,
        avg((prediction = churn)::INT) AS accuracy,
        (sum(mid_rank * churn) - sum(churn) * (sum(churn) + 1) / 2)
            / nullif(sum(churn) * sum(1 - churn), 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (ORDER BY probability)
            + (count(*) OVER (PARTITION BY probability) - 1) / 2 AS mid_rank
        FROM {SCORED} WHERE churn IS NOT NULL)"""
