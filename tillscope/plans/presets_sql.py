"""The report presets in DuckDB SQL."""

from tillscope.plans.menu.lines_sql import MENU_LINES
from tillscope.plans.menu.sales_sql import ORDER_VALUE, sales_report
from tillscope.plans.retail.cohorts_sql import RETENTION, cohort_grid
from tillscope.plans.retail.lines_sql import CLEAN, IDENTIFIED, SELECT_LINES_FROM

IN_VALUE_PERIOD = "invoice_date BETWEEN '2023-01-01 00:00:00' AND '2023-12-01 00:00:00'"
ON_CAMPAIGN_DAYS = "invoice_date::DATE BETWEEN '2023-01-01' AND '2024-06-28'"
CAMPAIGN_FILTER = """
    description IN ('MOONFERN MUG OCHRE', 'MOONFERN MUG TEAL', 'WOOLCOMET DOOR HOOK OCHRE')
    AND country IN ('Eldmark', 'Norvessa', 'Côte Vermeil')"""

CAMPAIGN_PRODUCT_LINES = f"{SELECT_LINES_FROM} {CLEAN} WHERE {CAMPAIGN_FILTER}"

CAMPAIGN_DAY_LINES = f"{SELECT_LINES_FROM} {CLEAN} WHERE {ON_CAMPAIGN_DAYS}"

VALUE_PERIOD_LINES = f"{SELECT_LINES_FROM} {IDENTIFIED} WHERE {IN_VALUE_PERIOD}"

CAMPAIGN_RETENTION = cohort_grid(
    RETENTION, condition=f"{ON_CAMPAIGN_DAYS} AND {CAMPAIGN_FILTER}"
)

VALUE_PERIOD_CLV = f"""
    SELECT customer_id, coalesce(sum(amount), 0)::DOUBLE AS clv, count(*) AS line_count
    FROM {IDENTIFIED}
    WHERE {IN_VALUE_PERIOD} AND country IN ('Eldmark', 'Côte Vermeil', 'São Brelo')
    GROUP BY customer_id"""

FEATURED_CATEGORY_LINES = f"{MENU_LINES} WHERE category = 'Garden'"

FEATURED_WEEKDAY_LINES = f"{MENU_LINES} WHERE dayname(order_date) = 'Friday'"

FEATURED_FILTER = """order_date BETWEEN '2024-03-01' AND '2024-08-30'
    AND dayname(order_date) = 'Friday' AND category = 'Garden'"""

FEATURED_DRILLDOWN = f"SELECT *, {ORDER_VALUE} FROM ({sales_report(FEATURED_FILTER)})"
