"""Column lists and stored-table schemas (as DDL strings) of the warehouse."""

from __future__ import annotations


ORDER_FIELDS = [
    "order_id", "order_date", "customer_id", "customer_name", "city", "state",
    "product_id", "product_name", "category", "unit_price", "quantity",
    "discount_pct", "total_amount", "status",
]
PRODUCT_FIELDS = ["product_id", "product_name", "category", "unit_price",
                  "stock_quantity", "supplier"]
CUSTOMER_FIELDS = ["customer_id", "customer_name", "city", "state", "email",
                   "signup_date"]

# Fields whose blank value rejects a record, in the order they are tested.
REQUIRED_FIELDS = {
    "orders": ["order_id", "customer_id", "product_id", "total_amount"],
    "products": ["product_id", "product_name"],
    "customers": ["customer_id", "customer_name"],
}
ENTITY_FIELDS = {"orders": ORDER_FIELDS, "products": PRODUCT_FIELDS,
                 "customers": CUSTOMER_FIELDS}
RAW_TABLE = {"orders": "raw_orders", "products": "raw_products",
             "customers": "raw_customers"}
FEED_TABLE = {"orders": "order_feed", "products": "product_feed",
              "customers": "customer_feed"}

LOAD_COLUMNS = ["batch_id", "source_file", "line_no"]
# Arrival order of delivered records.
ARRIVAL_ORDER = ["batch_id", "line_no", "source_file"]


def _raw(fields: list[str]) -> str:
    ddl = ", ".join(f"{f} string" for f in fields)
    return f"{ddl}, batch_id bigint, source_file string, line_no bigint, ingested_at timestamp"


RAW_SCHEMAS = {
    "raw_orders": _raw(ORDER_FIELDS),
    "raw_products": _raw(PRODUCT_FIELDS),
    "raw_customers": _raw(CUSTOMER_FIELDS),
}

DIM_CUSTOMER = ("customer_sk bigint, customer_id string, customer_name string, city string, "
    "state string, email string, signup_date string")
DIM_PRODUCT = ("product_sk bigint, product_id string, product_name string, category string, "
    "unit_price decimal(18,2), supplier string")
DIM_DATE = ("date_sk int, full_date date, year int, quarter int, month int, month_name string, "
    "day int, weekday string")
FACT_ORDERS = ("fact_sk bigint, order_id string, date_sk int, customer_sk bigint, product_sk bigint, "
    "quantity int, unit_price decimal(18,2), discount_pct decimal(18,2), "
    "total_amount decimal(18,2), status string")
AGG_SALES_BY_CATEGORY = ("category string, total_revenue decimal(28,2), total_orders bigint, "
    "avg_order_value decimal(18,2)")
AGG_SALES_BY_MONTH = ("year_month string, total_revenue decimal(28,2), total_orders bigint")
AGG_TOP_CUSTOMERS = ("customer_id string, customer_name string, total_spent decimal(28,2), order_count bigint")

# Lineage columns kept next to dimension and fact rows in storage: the batch
# and position of the record each row was taken from.
ORIGIN_COLUMNS = ("src_batch_id bigint, src_line_no bigint, src_file string")
