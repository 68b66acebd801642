"""DuckDB reference query for the input column profile."""

INPUT_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT table_name, column_name, ordinal_position::INT AS column_position,
        CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
        (SELECT count(*) FROM {name}) AS row_count, non_null_count
    FROM information_schema.columns
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {name}) ON COLUMNS(*)
          INTO NAME column_name VALUE non_null_count) USING (column_name)
    WHERE table_name = '{name}'"""
    for name in (
        "retail_lines",
        "internet_sales",
        "pizza_order_details",
        "churn_features",
    )
)
