"""The retail line listings in DuckDB SQL."""

from tillscope.plans.shared_sql import money

ALL_LINES = f"(SELECT *, quantity * {money('unit_price')} AS amount FROM retail_lines)"
IDENTIFIED = f"(SELECT * FROM {ALL_LINES} WHERE customer_id IS NOT NULL)"
CLEAN = f"(SELECT * FROM {IDENTIFIED} WHERE quantity > 0 AND unit_price > 0)"

COLUMNS = (
    "invoice_date, invoice_no, description, quantity, unit_price, customer_id, country"
)
SELECT_LINES_FROM = f"SELECT {COLUMNS}, amount::DOUBLE AS amount FROM"

PRICED_LINES = f"{SELECT_LINES_FROM} {ALL_LINES}"

IDENTIFIED_LINES = f"{SELECT_LINES_FROM} {IDENTIFIED}"

CLEAN_LINES = f"{SELECT_LINES_FROM} {CLEAN}"

RETAIL_PREVIEW = f"""
    SELECT (row_number() OVER (ORDER BY {COLUMNS}))::INT AS place, *
    FROM ({IDENTIFIED_LINES}) QUALIFY place <= 6"""

RETAIL_FILTER_OPTIONS = f"""
    SELECT * FROM (
        SELECT 'description' AS filter_name, description AS filter_value FROM {CLEAN}
        UNION
        SELECT 'country', country FROM {CLEAN})
    WHERE filter_value IS NOT NULL"""
