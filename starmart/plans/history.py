"""Where records end up: the fate of each order record, and customers' versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.dedup import last_per_key
from ..operators.joins import lookup
from ..schemas import CUSTOMER_FIELDS
from ..session import new_work_dir
from ..sources.store import TableStore
from .ingest import classified_records
from .star import Star, first_records, is_fact_candidate
from .star_sql import STAR_CTES, blank_sql

CUSTOMER_HISTORY = "customer_history"


def order_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every delivered order record, and the master records behind the kept ones.

    A record is rejected, cancelled, kept in the fact, or superseded by an
    earlier record of its order."""
    star = Star.from_dir(spark, data_dir)
    records = classified_records(star.order_feed, "orders").withColumn(
        "_candidate", F.col("reason").isNull() & is_fact_candidate())
    # Records that cannot be kept stand alone, so that a frequent id among them is no burden.
    group = F.when(F.col("_candidate"), F.col("order_id")).otherwise(
        F.concat_ws("\n", "source_file", "line_no"))
    arrival = Window.partitionBy("_candidate", group).orderBy("batch_id", "line_no", "source_file")
    outcome = (F.when(F.col("reason").isNotNull(), "rejected").when(~F.col("_candidate"), "cancelled")
               .when(F.col("_place") == 1, "kept").otherwise("superseded"))
    traced = records.withColumn("_place", F.row_number().over(arrival)).withColumn("outcome", outcome)
    for entity, masters in (("customer", star.customers_accepted), ("product", star.products_accepted)):
        key = f"{entity}_id"
        origin = first_records(masters, key).select(
            key, F.col("src_file").alias(f"{entity}_file"), F.col("src_line_no").alias(f"{entity}_line"))
        traced = lookup(traced.withColumn(key, F.when(F.col("outcome") == "kept", F.col(key))),
                        origin, key, "line_no")
    return traced.select("source_file", "line_no", "batch_id", "order_id", "outcome", "customer_file",
                         "customer_line", "product_file", "product_line")


def customer_versions(records: DataFrame) -> DataFrame:
    """Versions of each customer's attributes with the batches they were valid for.

    ``records`` are accepted customer records; the last of a batch counts."""
    attributes = F.struct(*[c for c in CUSTOMER_FIELDS if c != "customer_id"])
    by_batch = Window.partitionBy("customer_id").orderBy("batch_id")
    latest = last_per_key(records, ["customer_id", "batch_id"], ["line_no", "source_file"])
    starts = (latest.withColumn("_before", F.lag(attributes).over(by_batch))
              .where(~attributes.eqNullSafe(F.col("_before"))))
    return starts.select("customer_id", F.row_number().over(by_batch).alias("version"),
                         *[c for c in CUSTOMER_FIELDS if c != "customer_id"],
                         F.col("batch_id").alias("valid_from_batch"),
                         F.lead("batch_id").over(by_batch).alias("valid_to_batch"))


def build_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension with history, and the sales made under each version.

    Orders from before a customer's first version count to that version."""
    star = Star.from_dir(spark, data_dir)
    versions = customer_versions(star.customers_accepted)
    # At most one row per customer and batch meets that customer's versions.
    sales = star.kept_orders.groupBy(F.col("customer_id").alias("buyer"), "src_batch_id").agg(
        F.count("*").alias("n"), F.sum("total_amount").alias("amount"))
    current = ((F.col("customer_id") == F.col("buyer"))
               & ((F.col("version") == 1) | (F.col("src_batch_id") >= F.col("valid_from_batch")))
               & (F.col("valid_to_batch").isNull() | (F.col("src_batch_id") < F.col("valid_to_batch"))))
    history = versions.join(sales, current, "left").groupBy(*versions.columns).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
    store = TableStore(spark, new_work_dir(spark, "customer-history"))
    store.overwrite(history, CUSTOMER_HISTORY)
    return store.read(CUSTOMER_HISTORY)


# -- the same results in SQL ---------------------------------------------------------

ORDER_LINEAGE_SQL = STAR_CTES + f"""
SELECT r.source_file, r.line_no, r.batch_id, r.order_id,
       CASE WHEN {blank_sql('r.order_id')} OR {blank_sql('r.customer_id')}
                 OR {blank_sql('r.product_id')} OR {blank_sql('r.total_amount')} THEN 'rejected'
            WHEN r.status IS NULL OR r.status = 'Cancelled' THEN 'cancelled'
            WHEN k.order_id IS NOT NULL THEN 'kept' ELSE 'superseded' END AS outcome,
       c.source_file AS customer_file, c.line_no AS customer_line,
       p.source_file AS product_file, p.line_no AS product_line
FROM (SELECT DISTINCT * FROM order_feed) r
LEFT JOIN kept k ON k.source_file = r.source_file AND k.line_no = r.line_no
LEFT JOIN first_customers c ON c.customer_id = k.customer_id
LEFT JOIN first_products p ON p.product_id = k.product_id
"""

CUSTOMER_HISTORY_SQL = STAR_CTES + """,
latest AS (
  SELECT *, concat_ws('|', coalesce('=' || customer_name, '-'), coalesce('=' || city, '-'),
                      coalesce('=' || state, '-'), coalesce('=' || email, '-'),
                      coalesce('=' || signup_date, '-')) AS attributes
  FROM acc_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id, batch_id
                             ORDER BY line_no DESC, source_file DESC) = 1),
starts AS (
  SELECT * FROM latest
  QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY customer_id ORDER BY batch_id)),
versions AS (
  SELECT *, row_number() OVER w AS version, lead(batch_id) OVER w AS valid_to
  FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY batch_id))
SELECT v.customer_id, CAST(v.version AS INTEGER) AS version, v.customer_name, v.city, v.state, v.email,
       v.signup_date, v.batch_id AS valid_from_batch, v.valid_to AS valid_to_batch,
       count(f.order_id) AS orders,
       CAST(coalesce(sum(f.total_amount), 0) AS DECIMAL(28,2)) AS revenue
FROM versions v
LEFT JOIN fact_full f ON f.customer_id = v.customer_id
  AND (v.version = 1 OR f.src_batch_id >= v.batch_id)
  AND (v.valid_to IS NULL OR f.src_batch_id < v.valid_to)
GROUP BY ALL
"""
