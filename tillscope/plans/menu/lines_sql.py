"""DuckDB reference queries for the menu order lines."""

from tillscope.plans.shared_sql import money

ORDERS = """(
    SELECT *, CASE WHEN regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN TRY_CAST(order_time AS TIME) END AS clock,
        hour(clock)::INT AS order_hour, order_date + clock AS ordered_at
    FROM pizza_orders)"""

LINES = f"""(
    SELECT *, quantity * {money("price")} AS amount
    FROM pizza_order_details
    LEFT JOIN pizzas USING (pizza_id)
    LEFT JOIN pizza_types USING (pizza_type_id)
    LEFT JOIN {ORDERS} USING (order_id))"""

MENU_LINES = f"""
    SELECT order_id, pizza_id, quantity, pizza_size, price, pizza_name, category, order_date,
        ordered_at, amount::DOUBLE AS amount
    FROM {LINES}"""

ORDER_CALENDAR = f"""
    SELECT order_id, ordered_at, order_hour, date_trunc('month', order_date)::DATE AS order_month,
        strftime(order_date, '%Y-%m') AS month_label, dayname(order_date) AS weekday_name
    FROM {ORDERS}"""
