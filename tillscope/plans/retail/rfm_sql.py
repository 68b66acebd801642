"""Retail RFM and net spend in DuckDB SQL."""

from tillscope.plans.retail.lines_sql import CLEAN, IDENTIFIED
from tillscope.plans.shared_sql import histogram, z_score

CUSTOMERS = f"""(
    SELECT customer_id,
        date_sub('day', max(invoice_date), max(max(invoice_date)) OVER ()) AS recency,
        count(DISTINCT invoice_no) AS frequency, coalesce(sum(amount), 0) AS monetary,
        date_sub('day', min(invoice_date), max(max(invoice_date)) OVER ()) AS tenure
    FROM {IDENTIFIED} GROUP BY customer_id)"""

RFM_BY_ORDERS = f"""
    SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary,
        {z_score("recency")} AS recency_z, {z_score("frequency")} AS frequency_z,
        {z_score("monetary")} AS monetary_z
    FROM {CUSTOMERS}"""

RFM_BY_LINES = f"""
    SELECT customer_id,
        1 + date_sub('day', max(invoice_date), max(max(invoice_date)) OVER ()) AS recency,
        count(*) AS frequency, sum(amount)::DOUBLE AS monetary
    FROM {CLEAN} GROUP BY customer_id"""

HISTORICAL_CLV = f"""
    SELECT customer_id, coalesce(sum(amount), 0)::DOUBLE AS clv, count(*) AS line_count
    FROM {IDENTIFIED} GROUP BY customer_id"""

CLV_HISTOGRAM = histogram(
    f"SELECT monetary AS v FROM {CUSTOMERS}", 30, "customer_count"
)
