"""DuckDB reference queries for the churn feature reports."""

from tillscope.plans.shared_sql import box_stats, histogram

NUMERIC_FEATURES = ("recency", "frequency", "monetary_value", "tenure", "yearly_income")
TRAINING = "(SELECT * FROM churn_features WHERE churn IS NOT NULL)"


def label_encoding_table(column: str) -> str:
    """Build a subquery that maps a text column's training values to label-encoded indices."""
    return f"""(
    SELECT {column}, (row_number() OVER (ORDER BY {column}) - 1)::INT AS {column}_code
    FROM {TRAINING} WHERE {column} IS NOT NULL GROUP BY {column})"""


def training_z_score(column: str) -> str:
    """Build SQL for a column's z-score using the training mean and standard deviation."""
    training_value = f"CASE WHEN churn IS NOT NULL THEN {column} END"
    return f"""({column} - avg({training_value}) OVER ())
        / coalesce(nullif(stddev_pop({training_value}) OVER (), 0), 1)"""


ENCODED = f"""(
    SELECT * FROM churn_features
    LEFT JOIN {label_encoding_table("occupation")} USING (occupation)
    LEFT JOIN {label_encoding_table("channel")} USING (channel))"""

MODEL_INPUTS = """
    SELECT row_id, recency, frequency, monetary_value, tenure, occupation, channel
    FROM churn_features"""

CHURN_LABEL_ENCODING = f"""
    SELECT row_id, occupation_code, channel_code,
        (occupation IS NOT NULL AND occupation_code IS NULL)
            OR (channel IS NOT NULL AND channel_code IS NULL) AS has_unseen
    FROM {ENCODED}"""

CHURN_FEATURE_SCALING = f"""
    SELECT row_id, {", ".join(f"{training_z_score(name)} AS {name}_z" for name in NUMERIC_FEATURES)}
    FROM churn_features QUALIFY churn IS NULL"""

CHURN_FEATURE_DEFAULTS = " UNION ALL ".join(
    [
        f"""SELECT '{name}' AS feature, median({name}::DOUBLE) AS default_number,
            NULL::VARCHAR AS default_text, NULL::BIGINT AS option_count FROM {TRAINING}"""
        for name in NUMERIC_FEATURES
    ]
    + [
        f"""SELECT '{name}', NULL, coalesce(arg_min({name}, row_id), 'Unknown'),
            count(DISTINCT {name}) FROM {TRAINING} WHERE {name} IS NOT NULL"""
        for name in ("occupation", "channel")
    ]
)

CHURN_FEATURE_HISTOGRAMS = " UNION ALL ".join(
    histogram(
        f"SELECT '{name}' AS feature, {name} AS v FROM {TRAINING}",
        30,
        "row_count",
        by="feature",
    )
    for name in ("recency", "frequency")
)

SPEND_BY_CHURN_BOX_STATS = box_stats(
    f"SELECT churn, monetary_value AS v FROM {TRAINING}", "row_count", by="churn"
)
