"""Approximate summaries: quantiles, distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import MONEY_SUM
from ..operators.joins import broadcast_if_small
from .reports import ReportInputs, customer_spend
from .star import Star

QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most n / ACCURACY (well inside 1%).
ACCURACY = 10000


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of customer spend
    (Greenwald-Khanna summaries merged across tasks)."""
    spend = customer_spend(ReportInputs.from_dir(spark, data_dir))
    q = spend.agg(F.percentile_approx("total_spent", list(QUANTILES), ACCURACY).alias("q"))
    rows = [q.select(F.lit(p).alias("p"),
                     F.col("q").getItem(i).cast(MONEY_SUM).alias("value"))
            for i, p in enumerate(QUANTILES)]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Approximate distinct known customers per month (HyperLogLog++ sketches
    built map-side, so customer ids are never shuffled)."""
    r = ReportInputs.from_dir(spark, data_dir)
    dated = r.fact.filter(F.col("date_sk").isNotNull())
    known = dated.join(broadcast_if_small(r.dim_customer.select(r.customer_key)),
                       r.customer_key, "left_semi")
    label = F.format_string("%04d-%02d", F.floor(F.col("date_sk") / 10000).cast("int"),
                            (F.floor(F.col("date_sk") / 100) % 100).cast("int"))
    return (known.groupBy(label.alias("year_month"))
            .agg(F.approx_count_distinct(r.customer_key, rsd).cast("double").alias("customers")))


def approx_top_products(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of the fact orders that have a product.

    Counting per product is a hash aggregate combined map-side (one partial
    row per product and task), which is cheaper than a sketch and exact, so
    every product above the share is found and none below it."""
    star = Star.from_dir(spark, data_dir)
    per_product = (star.fact_by_ids.groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("orders")))
    keyed = per_product.join(star.dim_product.select("product_id", "product_sk"), "product_id")
    total = keyed.agg(F.sum("orders").alias("_n"))
    return (keyed.crossJoin(total)
            .filter(F.col("orders") >= F.col("_n") * F.lit(share))
            .select("product_sk", F.col("orders").cast("bigint").alias("orders")))
