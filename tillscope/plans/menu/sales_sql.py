"""The menu sales reports in DuckDB SQL."""

from tillscope.plans.menu.lines_sql import LINES
from tillscope.plans.shared_sql import WEEKDAYS

REVENUE = "coalesce(sum(amount), 0)::DOUBLE AS revenue"
MEASURES = f"{REVENUE}, count(DISTINCT order_id) AS order_count"
ORDER_VALUE = (
    "CASE WHEN order_count = 0 THEN 0 ELSE revenue / order_count END AS avg_order_value"
)


def sales_report(condition: str) -> str:
    """Build the query for all sales report sections over the lines matching `condition`."""

    def build_section_query(name: str, label: str) -> str:
        return f"""SELECT '{name}', {label} AS label, {MEASURES} FROM lines
            WHERE label IS NOT NULL GROUP BY label"""

    return f"""
    WITH lines AS (SELECT * FROM {LINES} WHERE {condition})
    SELECT 'total' AS section, 'all' AS label, {MEASURES} FROM lines
    UNION ALL {build_section_query("category", "category")}
    UNION ALL ({build_section_query("top_pizza", "pizza_name")} ORDER BY revenue DESC, label LIMIT 10)
    UNION ALL {build_section_query("month", "strftime(order_date, '%Y-%m')")}
    UNION ALL {build_section_query("hour", "printf('%02d', order_hour)")}
    UNION ALL
    SELECT 'weekday', weekday_name,
        CASE WHEN count(order_id) > 0 THEN coalesce(sum(amount), 0)::DOUBLE END,
        count(DISTINCT order_id)
    FROM {WEEKDAYS} LEFT JOIN lines ON dayname(order_date) = weekday_name GROUP BY weekday_name"""


MENU_SALES_JOB = sales_report("true")

ORDER_KPIS = f"SELECT {MEASURES}, {ORDER_VALUE} FROM {LINES}"

DATE_BOUNDS = (
    f"SELECT min(order_date) AS earliest, max(order_date) AS latest FROM {LINES}"
)

SALES_BY_CATEGORY = f"""
    SELECT category, {REVENUE} FROM {LINES} WHERE category IS NOT NULL GROUP BY category"""

SALES_BY_WEEKDAY = f"""
    SELECT weekday, weekday_name, revenue FROM {WEEKDAYS}
    LEFT JOIN (SELECT dayname(order_date) AS weekday_name, {REVENUE} FROM {LINES} GROUP BY ALL)
        USING (weekday_name)"""

SALES_BY_HOUR = f"""
    SELECT order_hour, {REVENUE} FROM {LINES} WHERE order_hour IS NOT NULL GROUP BY order_hour"""

TOP_PRODUCTS_BY_REVENUE = f"""
    SELECT (row_number() OVER (ORDER BY revenue DESC, pizza_name))::INT AS place, *
    FROM (SELECT pizza_name, {REVENUE} FROM {LINES} WHERE pizza_name IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10"""

MENU_PEAK_HOURS = f"""
    SELECT weekday_name, order_hour, order_count, revenue, {ORDER_VALUE},
        (row_number() OVER (PARTITION BY weekday_name ORDER BY revenue DESC, order_hour))::INT
            AS place
    FROM (SELECT dayname(order_date) AS weekday_name, order_hour, {MEASURES}
          FROM {LINES} WHERE ordered_at IS NOT NULL GROUP BY ALL)"""

MENU_FILTER_KPIS = f"""
    WITH lines AS {LINES},
    choices AS (
        SELECT * FROM (SELECT category FROM lines WHERE category IS NOT NULL UNION SELECT 'All'),
            (SELECT weekday_name FROM {WEEKDAYS} UNION SELECT 'All'))
    SELECT c.category, weekday_name, {MEASURES}, {ORDER_VALUE}
    FROM choices c LEFT JOIN lines l
        ON c.category IN ('All', l.category) AND weekday_name IN ('All', dayname(order_date))
    GROUP BY c.category, weekday_name"""
