"""Analytics operators, implemented as DataFrame transformations.

Most take *sales lines*: one row per product on an order. Each operator reads only the columns it
needs from this schema:

    order_id     order or invoice identifier
    customer_id  customer identifier; null for a guest
    sold_at      local timestamp (or date) of the sale
    product      product sold
    quantity     number of units; negative for a return
    unit_price   price per unit
    amount       line total

Line-level monetary values are doubles and are summed as exact decimals (see `functions.money`).
Grouped aggregations exclude rows with a null grouping key; overall totals include them.
"""
