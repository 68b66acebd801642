"""DuckDB reference queries for what-if scoring with the default models."""

from tillscope.plans.churn.features_sql import ENCODED, TRAINING, label_encoding_table
from tillscope.plans.retail.churn_sql import DEFAULT_MODEL_PROBABILITY
from tillscope.plans.retail.rfm_sql import CUSTOMERS

SCENARIO_DEFAULTS = f"""
    SELECT trunc(median(recency))::BIGINT AS recency, trunc(avg(frequency))::BIGINT AS frequency,
        trunc(avg(monetary))::BIGINT AS monetary, 90::BIGINT AS tenure
    FROM {CUSTOMERS}"""

CHURN_SCENARIO_SCORING = f"""
    SELECT *, coalesce(recency BETWEEN 0 AND 1000 AND frequency BETWEEN 1 AND 1000
            AND monetary BETWEEN 1 AND 50000 AND tenure BETWEEN 0 AND 1000, false) AS in_range,
        CASE WHEN in_range THEN {DEFAULT_MODEL_PROBABILITY} END AS probability,
        (probability > 0.5)::INT AS prediction
    FROM (
        SELECT row_id, coalesce(s.recency, d.recency) AS recency,
            coalesce(s.frequency, d.frequency) AS frequency,
            coalesce(s.monetary_value, d.monetary) AS monetary,
            coalesce(s.tenure, d.tenure) AS tenure
        FROM churn_features s, ({SCENARIO_DEFAULTS}) d)"""


def impute_numeric(name: str) -> str:
    """Build SQL that fills nulls in a numeric feature with the training median."""
    return f"coalesce({name}::DOUBLE, (SELECT median({name}::DOUBLE) FROM {TRAINING})) AS {name}"


def impute_text(name: str) -> str:
    """Build SQL that fills nulls in a text feature with its first non-null training value."""
    first_value = (
        f"SELECT arg_min({name}, row_id) FROM {TRAINING} WHERE {name} IS NOT NULL"
    )
    return f"coalesce({name}, ({first_value}), 'Unknown') AS {name}"


def z_score(name: str) -> str:
    """Build SQL for a scenario feature's z-score using the training mean and standard deviation."""
    labelled = f"FROM {ENCODED} WHERE churn IS NOT NULL"
    return f"""({name} - (SELECT avg({name}) {labelled}))
        / (SELECT coalesce(nullif(stddev_pop({name}), 0), 1) {labelled})"""


ACCOUNT_SCENARIO_SCORING = f"""
    SELECT row_id, recency, frequency, monetary_value, tenure, occupation, channel,
        probability IS NOT NULL AS in_range, probability, (probability > 0.5)::INT AS prediction
    FROM (
        SELECT *, 1 / (1 + exp(-(0.5 + 2.4 * {z_score("recency")} - 0.3 * {z_score("frequency")}
            - 0.1 * {z_score("monetary_value")} - 0.25 * {z_score("tenure")}
            + 0.05 * {z_score("occupation_code")} + 0.2 * {z_score("channel_code")})))
            AS probability
        FROM (
            SELECT row_id, {impute_numeric("recency")}, {impute_numeric("frequency")},
                {impute_numeric("monetary_value")}, {impute_numeric("tenure")},
                {impute_text("occupation")}, {impute_text("channel")}
            FROM churn_features)
        LEFT JOIN {label_encoding_table("occupation")} USING (occupation)
        LEFT JOIN {label_encoding_table("channel")} USING (channel))"""
