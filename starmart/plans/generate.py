"""Stand-in order records at any volume, drawn from the current masters.

Rows are made by ``spark.range`` and every random choice is an integer hash
of (seed, row id, column), so output does not depend on partitioning and a
recomputed task produces the same rows. Customers and products are drawn
with a skew like the delivered data (one wholesale customer with about a
tenth of the orders, a long tail of the rest), and the records come out in
the feed's shape, so they can be fed to the loaders for load tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from .star import Star

SEED = 42
ROWS_PER_FILE = 100_000
WHOLESALE_SHARE = 0.10
# Order status weights in percent, as the order generator uses them:
# Delivered 50, Shipped 20, Processing 15, Cancelled 10, Returned 5.
STATUS_WEIGHTS = [("Delivered", 50), ("Shipped", 20), ("Processing", 15),
                  ("Cancelled", 10), ("Returned", 5)]
DISCOUNTS = [0, 5, 10, 15, 20]
FIRST_DAY = "2023-01-01"
DAYS = 1096


def uniform(tag: str, seed: int = SEED) -> Column:
    """A draw in [0, 1) from a hash of (seed, id, tag)."""
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(tag))
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def pick_weighted(u: Column, weights: list[tuple[str, int]]) -> Column:
    total = sum(w for _, w in weights)
    expr, acc = None, 0
    for value, w in weights:
        acc += w
        cond = u < acc / total
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(weights[-1][0]))


def generate_orders(spark: SparkSession, star: Star, n: int, seed: int = SEED) -> DataFrame:
    """``n`` order records shaped like the order feed."""
    cust = star.dim_customer.select("customer_sk", "customer_id", "customer_name", "city",
                                    "state")
    prod = star.dim_product.select("product_sk", "product_id", "product_name", "category",
                                   "unit_price")
    n_cust = cust.agg(F.max("customer_sk")).first()[0] or 0
    n_prod = prod.agg(F.max("product_sk")).first()[0] or 0
    if n_cust == 0 or n_prod == 0 or n <= 0:
        return spark.createDataFrame([], star.order_feed.schema)
    u_c, u_w, u_p = uniform("customer", seed), uniform("wholesale", seed), uniform("product", seed)
    customer_sk = F.when(u_w < WHOLESALE_SHARE, F.lit(1)).otherwise(
        (F.floor(F.pow(u_c, F.lit(2.0)) * n_cust) + 1).cast("bigint"))
    product_sk = (F.floor(F.pow(u_p, F.lit(1.5)) * n_prod) + 1).cast("bigint")
    wholesale = u_w < WHOLESALE_SHARE
    quantity = F.when(wholesale, F.floor(uniform("qty", seed) * 50) + 10) \
        .otherwise(F.floor(uniform("qty", seed) * 5) + 1).cast("int")
    discount = F.element_at(F.array(*[F.lit(d) for d in DISCOUNTS]),
                            (F.floor(uniform("discount", seed) * len(DISCOUNTS)) + 1).cast("int"))
    day = F.date_add(F.lit(FIRST_DAY).cast("date"), F.floor(uniform("day", seed) * DAYS).cast("int"))
    draws = spark.range(n).select(
        "id", customer_sk.alias("customer_sk"), product_sk.alias("product_sk"),
        quantity.alias("quantity"), discount.alias("discount_pct"), day.alias("order_date"),
        pick_weighted(uniform("status", seed), STATUS_WEIGHTS).alias("status"))
    rows = (draws.join(broadcast_if_small(cust), "customer_sk")
            .join(broadcast_if_small(prod), "product_sk"))
    price = F.coalesce(F.col("unit_price"), F.lit(0).cast("decimal(18,2)"))
    total = F.round(price * F.col("quantity") * (100 - F.col("discount_pct")) / 100, 2)
    batch = (F.floor(F.col("id") / ROWS_PER_FILE) + 1).cast("bigint")
    return rows.select(
        F.format_string("ORD%013d", F.col("id") + 1).alias("order_id"),
        F.date_format("order_date", "yyyy-MM-dd").alias("order_date"),
        "customer_id", "customer_name", "city", "state", "product_id", "product_name",
        "category", price.cast("string").alias("unit_price"),
        F.col("quantity").cast("string").alias("quantity"),
        F.col("discount_pct").cast("string").alias("discount_pct"),
        total.cast("decimal(18,2)").cast("string").alias("total_amount"), "status",
        batch.alias("batch_id"),
        F.format_string("generated_%d.csv", batch).alias("source_file"),
        (F.pmod(F.col("id"), F.lit(ROWS_PER_FILE)) + 2).cast("bigint").alias("line_no"))


def generate_orders_at_scale(spark: SparkSession, data_dir: str, scale: float = 1.0) -> DataFrame:
    """Stand-in orders, ``scale`` times as many as the order feed holds,
    drawn from the customer and product masters."""
    star = Star.from_dir(spark, data_dir)
    n = int(star.order_feed.count() * scale)
    return generate_orders(spark, star, n)
