"""The exact retail activity reports in DuckDB SQL."""

from tillscope.plans.retail.lines_sql import CLEAN, IDENTIFIED

TRANSACTION_KPIS = f"""
    SELECT count(DISTINCT customer_id) AS customer_count, count(*) AS transaction_count,
        min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date
    FROM {IDENTIFIED}"""

TRANSACTIONS_BY_COUNTRY = f"""
    SELECT country, count(*) AS transaction_count, count(DISTINCT customer_id) AS customer_count,
        (row_number() OVER (ORDER BY count(*) DESC, country))::INT AS place
    FROM {IDENTIFIED} WHERE country IS NOT NULL GROUP BY country"""

MONTHLY_ACTIVE_CUSTOMERS = f"""
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month,
        count(DISTINCT customer_id) AS customer_count
    FROM {IDENTIFIED} GROUP BY ALL"""

SALES_BY_COUNTRY = f"""
    SELECT country, sum(amount)::DOUBLE AS revenue
    FROM {CLEAN} WHERE country IS NOT NULL GROUP BY ALL"""

SALES_BY_MONTH = f"""
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, sum(amount)::DOUBLE AS revenue
    FROM {CLEAN} GROUP BY ALL"""

RETAIL_REVENUE_BREAKDOWN = f"""
    SELECT 'month' AS section, strftime(invoice_month, '%Y-%m') AS label, revenue
    FROM ({SALES_BY_MONTH})
    UNION ALL
    SELECT 'hour', strftime(invoice_date, '%H'), sum(amount)::DOUBLE FROM {CLEAN} GROUP BY ALL
    UNION ALL
    SELECT 'country', * FROM ({SALES_BY_COUNTRY})"""

TOP_PRODUCTS_BY_QUANTITY = f"""
    SELECT (row_number() OVER (ORDER BY sum(quantity) DESC, description))::INT AS place,
        description, sum(quantity)::BIGINT AS units
    FROM {CLEAN} WHERE description IS NOT NULL GROUP BY description QUALIFY place <= 10"""
