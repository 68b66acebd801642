"""Input table schemas for the four sources. Monetary values are doubles with up to 4 decimals."""

from tillscope.sources.delimited import CSV, LATIN_1, TSV, Dialect
from tillscope.sources.tables import Table

RETAIL_LINES = Table(
    "retail_lines",
    {
        "invoice_no": "string",
        "description": "string",
        "quantity": "bigint",
        "invoice_date": "timestamp_ntz",
        "unit_price": "double",
        "customer_id": "string",
        "country": "string",
        "load_date": "date",
    },
    Dialect(encoding=LATIN_1, timestamp_pattern="M/d/yyyy H:mm"),
    optional=("load_date",),
)

INTERNET_SALES = Table(
    "internet_sales",
    {
        "sales_order_number": "string",
        "sales_order_line_number": "int",
        "customer_key": "bigint",
        "product_key": "bigint",
        "order_date_key": "bigint",
        "order_date": "timestamp_ntz",
        "sales_amount": "double",
        "total_product_cost": "double",
        "tax_amt": "double",
        "load_date": "date",
    },
    TSV,
    optional=("load_date",),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "customer_key": "bigint",
        "geography_key": "bigint",
        "first_name": "string",
        "last_name": "string",
    },
    TSV,
)

DIM_GEOGRAPHY = Table(
    "dim_geography",
    {
        "geography_key": "bigint",
        "city": "string",
        "state_province_name": "string",
        "country_region_code": "string",
        "english_country_region_name": "string",
    },
    TSV,
)

DIM_PRODUCT = Table(
    "dim_product",
    {
        "product_key": "bigint",
        "product_subcategory_key": "bigint",
        "english_product_name": "string",
    },
    TSV,
)

DIM_SUBCATEGORY = Table(
    "dim_subcategory",
    {"product_subcategory_key": "bigint", "english_product_subcategory_name": "string"},
    TSV,
)

DIM_DATE = Table(
    "dim_date", {"date_key": "bigint", "full_date_alternate_key": "timestamp_ntz"}, TSV
)

PIZZA_ORDER_DETAILS = Table(
    "pizza_order_details",
    {"order_id": "bigint", "pizza_id": "string", "quantity": "bigint"},
    CSV,
)

PIZZA_ORDERS = Table(
    "pizza_orders",
    {"order_id": "bigint", "order_date": "date", "order_time": "string"},
    CSV,
    short_headers={"date": "order_date", "time": "order_time"},
)

PIZZAS = Table(
    "pizzas",
    {
        "pizza_id": "string",
        "pizza_type_id": "string",
        "pizza_size": "string",
        "price": "double",
    },
    CSV,
    short_headers={"size": "pizza_size"},
)

PIZZA_TYPES = Table(
    "pizza_types",
    {"pizza_type_id": "string", "pizza_name": "string", "category": "string"},
    Dialect(encoding=LATIN_1),
    short_headers={"name": "pizza_name"},
)

CHURN_FEATURES = Table(
    "churn_features",
    {
        "row_id": "bigint",
        "account_id": "bigint",
        "order_date": "string",
        "recency": "bigint",
        "frequency": "bigint",
        "monetary_value": "double",
        "tenure": "bigint",
        "yearly_income": "double",
        "occupation": "string",
        "channel": "string",
        "churn": "int",
    },
    CSV,
)

TABLES = (
    RETAIL_LINES,
    INTERNET_SALES,
    DIM_CUSTOMER,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    DIM_SUBCATEGORY,
    DIM_DATE,
    PIZZA_ORDER_DETAILS,
    PIZZA_ORDERS,
    PIZZAS,
    PIZZA_TYPES,
    CHURN_FEATURES,
)
