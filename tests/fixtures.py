"""A small dirty data folder built by the tests.

All names, ids and amounts are made up for the tests. The rows exercise
first-wins, the cancellation rule, unknown keys, an impossible date, blank
required fields (including a tab-only id), negative and high amounts.
"""

from __future__ import annotations

import decimal
import os

ORDER_COLUMNS = ["order_id", "order_date", "customer_id", "customer_name", "city", "state",
                 "product_id", "product_name", "category", "unit_price", "quantity",
                 "discount_pct", "total_amount", "status"]

# (order_id, order_date, customer_id, product_id, total_amount, status)
ORDERS = [
    ("O1", "2024-01-05", "C1", "P1", "100.00", "Delivered"),
    ("O1", "2024-01-06", "C1", "P1", "999.00", "Shipped"),
    ("O2", "2024-02-29", "C2", "P1", "50.00", "Cancelled"),
    ("O2", "2024-03-01", "C2", "P1", "60.01", "Returned"),
    ("O3", "2024-03-01", "C9", "P2", "10.00", "Shipped"),
    ("O4", "2024-03-01", "C3", "P9", "20.00", "Shipped"),
    ("O5", "2024-02-30", "C1", "P2", "30.00", ""),
    ("O6", "2024-12-31", "C3", "P2", "-5.00", "cancelled"),
    ("O7", "2024-12-31", "C2", "P1", "200000.00", "Delivered"),
    ("O8", "2024-12-31", "C1", "P1", "200000.01", "Delivered"),
    ("\t", "2024-06-01", "C1", "P1", "1.00", "Delivered"),
    ("O9", "2024-06-02", "C1", "P1", "", "Delivered"),
]

# (customer_id, customer_name)
CUSTOMERS = [("C1", "Ann"), ("C1", "Anne"), ("C2", "Bo"), ("C3", "Bo"), ("C4", " ")]

# (product_id, product_name, category, unit_price)
PRODUCTS = [("P1", "Desk", "Furniture", "100"), ("P2", "Pen", "Stationery", "0"),
            ("P1", "Desk", "Office", "120"), ("", "Lamp", "Furniture", "50")]

CHECK_RULES = [
    ("missing_order_id", "raw_orders", "CRITICAL", "equals", 0, None, 1),
    ("negative_amount", "raw_orders", "HIGH", "equals", 0, None, 2),
    ("orphan_customer", "fact_orders", "HIGH", "equals", 0, None, 3),
    ("orphan_product", "fact_orders", "HIGH", "equals", 0, None, 4),
    ("duplicate_order_id", "fact_orders", "CRITICAL", "equals", 0, None, 5),
    ("fact_not_empty", "fact_orders", "CRITICAL", "at_least", 1, None, 6),
    ("date_year_present", "dim_date", "MEDIUM", "equals", 0, None, 7),
    ("nonpositive_price", "dim_product", "HIGH", "equals", 0, None, 8),
    ("category_not_empty", "agg_sales_by_category", "MEDIUM", "at_least", 1, None, 9),
    ("high_value_orders", "fact_orders", "LOW", "equals", 0, decimal.Decimal("200000.00"), 10),
]


def order_rows(orders=ORDERS, batch_id=1, source_file="orders_1.csv"):
    rows = []
    for i, (oid, day, cid, pid, total, status) in enumerate(orders):
        rows.append((oid, day, cid, "name", "city", "state", pid, "product", "category",
                     "1.00", "1", "0", total, status, batch_id, source_file, i + 2))
    return rows


ORDER_SCHEMA = ", ".join(f"{c} string" for c in ORDER_COLUMNS) + \
    ", batch_id bigint, source_file string, line_no bigint"
CUSTOMER_SCHEMA = ("customer_id string, customer_name string, city string, state string, "
                   "email string, signup_date string, batch_id bigint, source_file string, "
                   "line_no bigint")
PRODUCT_SCHEMA = ("product_id string, product_name string, category string, unit_price string, "
                  "stock_quantity string, supplier string, batch_id bigint, source_file string, "
                  "line_no bigint")
RULES_SCHEMA = ("check_name string, target_table string, severity string, expect_op string, "
                "expect_value bigint, threshold decimal(18,2), position int")
LANDING_SCHEMA = "source_file string, record_no bigint, text string"
BATCHES_SCHEMA = ("delivery_id bigint, batch_id bigint, entity string, source_file string, "
                  "arrived_at timestamp, declared_rows bigint, header string")


def customer_rows(customers=CUSTOMERS, batch_id=1, source_file="customers_1.csv"):
    return [(cid, name, "Town", "State", f"{name.lower()}@mail.test", "2022-01-01",
             batch_id, source_file, i + 2) for i, (cid, name) in enumerate(customers)]


def product_rows(products=PRODUCTS, batch_id=1, source_file="products_1.csv"):
    return [(pid, name, cat, price, "10", "SUP-001", batch_id, source_file, i + 2)
            for i, (pid, name, cat, price) in enumerate(products)]


def write_folder(spark, folder, orders=None, customers=None, products=None, rules=None,
                 landing=None, batches=None):
    """Write the input tables of a data folder and return its path."""
    os.makedirs(folder, exist_ok=True)
    tables = {
        "order_feed": (orders if orders is not None else order_rows(), ORDER_SCHEMA),
        "customer_feed": (customers if customers is not None else customer_rows(), CUSTOMER_SCHEMA),
        "product_feed": (products if products is not None else product_rows(), PRODUCT_SCHEMA),
        "check_rules": (rules if rules is not None else CHECK_RULES, RULES_SCHEMA),
        "landing_csv": (landing or [], LANDING_SCHEMA),
        "load_batches": (batches or [], BATCHES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        (spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(folder, f"{name}.parquet")))
    return folder
