"""The star schema written as plain SQL (DuckDB dialect), as an independent
statement of what the Spark plans compute.

``STAR_CTES`` is a WITH-clause prefix over the input tables order_feed,
customer_feed and product_feed; the report SQL next to each query appends
its final SELECT. Tests run both and compare.
"""

from __future__ import annotations

from ..functions.dates import ORDER_DATE_PATTERN
from ..functions.numbers import NUMERIC_PREFIX, PLAIN_DECIMAL
from ..functions.text import WHITESPACE_CLASS as WS


def blank_sql(col: str) -> str:
    return f"regexp_full_match(coalesce({col}, ''), '{WS}*')"


def lenient_decimal_sql(col: str, type_: str = "DECIMAL(18,2)") -> str:
    prefix = f"regexp_extract({col}, '{NUMERIC_PREFIX}', 1)"
    return (f"coalesce(TRY_CAST({prefix} AS {type_}), "
            f"CASE WHEN {col} IS NOT NULL THEN CAST(0 AS {type_}) END)")


def lenient_int_sql(col: str) -> str:
    prefix = f"regexp_extract({col}, '{NUMERIC_PREFIX}', 1)"
    return (f"coalesce(TRY_CAST(trunc(TRY_CAST({prefix} AS DECIMAL(38,9))) AS INTEGER), "
            f"CASE WHEN {col} IS NOT NULL THEN 0 END)")


def strict_decimal_sql(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '{PLAIN_DECIMAL[1:-1]}') THEN "
            f"TRY_CAST(regexp_replace({col}, '{WS}', '', 'g') AS DECIMAL(18,2)) END)")


def order_date_sql(col: str) -> str:
    pat = ORDER_DATE_PATTERN[1:-1]
    y = f"TRY_CAST(regexp_extract({col}, '{pat}', 1) AS INTEGER)"
    m = f"TRY_CAST(regexp_extract({col}, '{pat}', 2) AS INTEGER)"
    d = f"TRY_CAST(regexp_extract({col}, '{pat}', 3) AS INTEGER)"
    return (f"(CASE WHEN regexp_full_match({col}, '{pat}') AND {y} >= 1 THEN "
            f"TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE) END)")


def date_sk_sql(date_expr: str) -> str:
    return (f"CAST(year({date_expr}) * 10000 + month({date_expr}) * 100 "
            f"+ day({date_expr}) AS INTEGER)")


ARRIVAL = "batch_id, line_no, source_file"

STAR_CTES = f"""
WITH
acc_orders AS (
  SELECT order_id, order_date, customer_id, customer_name, city, state, product_id,
         product_name, category, unit_price, quantity, discount_pct, total_amount, status,
         batch_id, source_file, line_no
  FROM order_feed
  WHERE NOT {blank_sql('order_id')} AND NOT {blank_sql('customer_id')}
    AND NOT {blank_sql('product_id')} AND NOT {blank_sql('total_amount')}
),
order_records AS (SELECT DISTINCT * FROM acc_orders),
acc_customers AS (
  SELECT customer_id, customer_name, city, state, email, signup_date, batch_id, source_file, line_no
  FROM customer_feed
  WHERE NOT {blank_sql('customer_id')} AND NOT {blank_sql('customer_name')}
),
acc_products AS (
  SELECT product_id, product_name, category, unit_price, stock_quantity, supplier,
         batch_id, source_file, line_no
  FROM product_feed
  WHERE NOT {blank_sql('product_id')} AND NOT {blank_sql('product_name')}
),
first_customers AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {ARRIVAL}) AS rn
    FROM acc_customers) WHERE rn = 1
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY {ARRIVAL}) AS BIGINT) AS customer_sk,
         customer_id, customer_name, city, state, email, signup_date,
         batch_id AS src_batch_id
  FROM first_customers
),
first_products AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {ARRIVAL}) AS rn
    FROM acc_products) WHERE rn = 1
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY {ARRIVAL}) AS BIGINT) AS product_sk,
         product_id, product_name, category, {strict_decimal_sql('unit_price')} AS unit_price,
         supplier, batch_id AS src_batch_id
  FROM first_products
),
valid_dates AS (
  SELECT DISTINCT {order_date_sql('order_date')} AS full_date FROM acc_orders
),
dim_date AS (
  SELECT {date_sk_sql('full_date')} AS date_sk, full_date,
         CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
         CAST(month(full_date) AS INTEGER) AS month, strftime(full_date, '%b') AS month_name,
         CAST(day(full_date) AS INTEGER) AS day, strftime(full_date, '%A') AS weekday
  FROM valid_dates WHERE full_date IS NOT NULL
),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {ARRIVAL}) AS rn
    FROM acc_orders WHERE status IS NOT NULL AND status <> 'Cancelled') WHERE rn = 1
),
fact_full AS (
  SELECT CAST(row_number() OVER (ORDER BY k.batch_id, k.line_no, k.source_file) AS BIGINT) AS fact_sk,
         k.order_id, {date_sk_sql(order_date_sql('k.order_date'))} AS date_sk,
         c.customer_sk, p.product_sk,
         {lenient_int_sql('k.quantity')} AS quantity,
         {lenient_decimal_sql('k.unit_price')} AS unit_price,
         {lenient_decimal_sql('k.discount_pct')} AS discount_pct,
         {lenient_decimal_sql('k.total_amount')} AS total_amount,
         k.status, k.customer_id, k.product_id, k.order_date,
         k.batch_id AS src_batch_id, k.line_no AS src_line_no, k.source_file AS src_file,
         c.src_batch_id AS cust_batch, p.src_batch_id AS prod_batch
  FROM kept k
  LEFT JOIN dim_customer c ON c.customer_id = k.customer_id
  LEFT JOIN dim_product p ON p.product_id = k.product_id
),
fact_orders AS (
  SELECT fact_sk, order_id, date_sk, customer_sk, product_sk, quantity, unit_price,
         discount_pct, total_amount, status
  FROM fact_full
)
"""

BUILD_DIM_CUSTOMER_SQL = STAR_CTES + """
SELECT customer_sk, customer_id, customer_name, city, state, email, signup_date FROM dim_customer
"""

BUILD_DIM_PRODUCT_SQL = STAR_CTES + """
SELECT product_sk, product_id, product_name, category, unit_price, supplier FROM dim_product
"""

BUILD_DIM_DATE_SQL = STAR_CTES + "SELECT * FROM dim_date"

BUILD_FACT_ORDERS_SQL = STAR_CTES + "SELECT * FROM fact_orders"


def ratio_sql(num: str, den: str, places: int) -> str:
    """num / den rounded half away from zero to ``places``, exactly, in SQL."""
    n = f"CAST(({num}) * 1000000 AS HUGEINT)"
    d = f"CAST(({den}) * 1000000 AS HUGEINT)"
    q = f"((2 * abs({n}) * {10 ** places} + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    scaled = (f"CAST({signed} AS DECIMAL(38,0))" if places == 0 else
              f"CAST({signed} AS DECIMAL(38,0)) * CAST(1 AS DECIMAL(38,{places})) / {10 ** places}")
    return (f"(CASE WHEN ({num}) IS NULL OR ({den}) IS NULL OR ({den}) = 0 THEN NULL "
            f"ELSE {scaled} END)")


# Fact rows joined to the dimensions, for report SQL.
REPORT_CTES = STAR_CTES + """,
fp AS (SELECT f.*, p.category, p.supplier, p.product_id AS p_id
       FROM fact_full f JOIN dim_product p ON p.product_sk = f.product_sk),
fc AS (SELECT f.*, c.customer_id AS c_id, c.customer_name, c.state
       FROM fact_full f JOIN dim_customer c ON c.customer_sk = f.customer_sk),
fd AS (SELECT f.*, d.full_date, d.year, d.quarter, d.month, d.weekday,
              printf('%04d-%02d', d.year, d.month) AS year_month
       FROM fact_full f JOIN dim_date d ON d.date_sk = f.date_sk),
category_sales AS (
  SELECT category, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue,
         count(*) AS total_orders
  FROM fp GROUP BY category),
customer_spend AS (
  SELECT c_id AS customer_id, customer_name,
         CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_spent, count(*) AS order_count
  FROM fc GROUP BY c_id, customer_name),
month_sales AS (
  SELECT year_month, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue,
         count(*) AS total_orders
  FROM fd GROUP BY year_month),
kpi AS (
  SELECT count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue,
         count(DISTINCT customer_sk) AS unique_customers
  FROM fact_full)
"""
