"""Shop sales-to-dimension joins in DuckDB SQL."""

STAR_JOIN = """internet_sales
    JOIN dim_customer USING (customer_key)
    JOIN dim_date ON date_key = order_date_key"""

SNOWFLAKE_JOIN = f"""{STAR_JOIN}
    JOIN dim_geography USING (geography_key)
    JOIN dim_product USING (product_key)
    JOIN dim_subcategory USING (product_subcategory_key)"""

KNOWN_CUSTOMER_SALES = f"""
    SELECT sales_order_number, sales_order_line_number, order_date, customer_key, geography_key,
        full_date_alternate_key::DATE AS calendar_date, sales_amount
    FROM {STAR_JOIN}"""

DESCRIBED_SALES = f"""
    SELECT sales_order_number, sales_order_line_number, order_date, customer_key, product_key,
        english_product_name AS product_name, english_product_subcategory_name AS subcategory,
        city, state_province_name AS province, english_country_region_name AS country,
        country_region_code AS country_code, full_date_alternate_key::DATE AS calendar_date,
        sales_amount, total_product_cost, tax_amt
    FROM {SNOWFLAKE_JOIN}"""

CUSTOMER_DIRECTORY = """
    SELECT customer_key::VARCHAR AS customer_key, first_name || ' ' || last_name AS full_name
    FROM dim_customer"""
