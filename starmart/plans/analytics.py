"""Analytical queries over the star and the raw records.

Each query aggregates the large side on its grouping or join key first
(map-side combined) and joins dimensions or small lookup tables to the
aggregated rows, so no raw or fact row is shuffled to a hot customer,
product, file or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import date_of_key, parse_order_date, year_month
from ..functions.numbers import MONEY, MONEY_SUM, percent, ratio_rounded, strict_decimal
from ..functions.text import WHITESPACE_CLASS as WS
from ..functions.text import strip_whitespace
from ..operators.dedup import last_per_key
from ..schemas import ARRIVAL_ORDER
from ..sources.feeds import Inputs
from ..sources.store import written_once
from .reports import ReportInputs, customer_spend, daily_sales, month_sales, spend_order
from .star import Star, typed_order_columns
from .star_sql import (REPORT_CTES, STAR_CTES, lenient_decimal_sql, lenient_int_sql,
                       order_date_sql, date_sk_sql, ratio_sql, strict_decimal_sql)


def _arrival(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(f"{prefix}{c}") for c in ARRIVAL_ORDER])


def typed_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted order record with lenient casts and the date key."""
    typed = Star.from_dir(spark, data_dir).orders_accepted.select(
        "source_file", "line_no", "order_id", "customer_id", "product_id",
        *typed_order_columns(), "status")
    # Copies are brought together first. Few records have any, so a search for them in
    # each task before that would only hold all its records in memory.
    return typed.repartition("source_file", "line_no").dropDuplicates(["source_file", "line_no"])


def invalid_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-date texts that are not a valid date, with how many accepted
    records carry each and how many of those the fact kept."""
    star = Star.from_dir(spark, data_dir)
    invalid = star.records("order_date").filter(parse_order_date("order_date").isNull())
    kept = (star.kept_orders.filter(F.col("date_sk").isNull())
            .select(F.col("src_file").alias("source_file"),
                    F.col("src_line_no").alias("line_no"), F.lit(1).alias("_kept")))
    return (invalid.join(kept, ["source_file", "line_no"], "left")
            .groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count("_kept").alias("in_fact")))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact orders whose customer or product has no dimension row."""
    fact = Star.from_dir(spark, data_dir).kept_with_masters
    no_c, no_p = F.col("customer_sk").isNull(), F.col("product_sk").isNull()
    return (fact.filter(no_c | no_p)
            .select("order_id",
                    F.when(no_c & no_p, "both").when(no_c, "customer").otherwise("product")
                    .alias("missing"),
                    "total_amount"))


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids carried by two or more accepted records."""
    return (Star.from_dir(spark, data_dir).records("order_id", "status")
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("status") == "Cancelled").alias("cancelled"))
            .filter(F.col("records") >= 2))


def orphan_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue = category revenue + revenue of orders without a product."""
    r = ReportInputs.from_dir(spark, data_dir)
    per_product = r.fact.groupBy(r.product_key).agg(F.sum("total_amount").alias("_rev"))
    known = r.dim_product.select(r.product_key, F.lit(True).alias("_known"))
    z = F.lit(0).cast(MONEY_SUM)
    return (per_product.join(known, r.product_key, "left")
            .agg(F.sum("_rev").alias("total_revenue"),
                 F.sum(F.when(F.col("_known"), F.col("_rev"))).alias("category_revenue"),
                 F.sum(F.when(F.col("_known").isNull(), F.col("_rev"))).alias("orphan_revenue"))
            .select(F.coalesce(F.col("total_revenue"), z).cast(MONEY_SUM).alias("total_revenue"),
                    F.coalesce(F.col("category_revenue"), z).cast(MONEY_SUM)
                    .alias("category_revenue"),
                    F.coalesce(F.col("orphan_revenue"), z).cast(MONEY_SUM).alias("orphan_revenue"))
            .withColumn("difference", (F.col("total_revenue") - F.col("category_revenue")
                                       - F.col("orphan_revenue")).cast(MONEY_SUM)))


def high_value_threshold(rules: DataFrame) -> DataFrame:
    """One-row frame holding the high-value rule's threshold (check names are
    unique, so at most one row)."""
    return rules.filter(F.col("check_name") == "high_value_orders").select(
        F.col("threshold").alias("_threshold"))


def high_value_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact orders above the high-value rule's threshold."""
    fact = Star.from_dir(spark, data_dir).kept_with_masters
    threshold = F.broadcast(high_value_threshold(Inputs(spark, data_dir).check_rules))
    return (fact.crossJoin(threshold)
            .filter(F.col("total_amount") > F.col("_threshold"))
            .select("order_id", "customer_sk", "total_amount"))


def revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per category and month (orders with both)."""
    r = ReportInputs.from_dir(spark, data_dir)
    pre = (r.fact.groupBy(r.product_key, "date_sk")
           .agg(F.sum("total_amount").alias("_rev"), F.count(F.lit(1)).alias("_n")))
    return (pre.join(r.dim_product.select(r.product_key, "category"), r.product_key)
            .join(r.dim_date.select("date_sk", "full_date"), "date_sk")
            .groupBy("category", year_month("full_date").alias("year_month"))
            .agg(F.sum("_rev").cast(MONEY_SUM).alias("total_revenue"),
                 F.sum("_n").cast("bigint").alias("total_orders")))


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and buying customers per customer state."""
    r = ReportInputs.from_dir(spark, data_dir)
    pre = (r.fact.groupBy(r.customer_key)
           .agg(F.sum("total_amount").alias("_rev"), F.count(F.lit(1)).alias("_n")))
    return (pre.join(r.dim_customer.select(r.customer_key, "state"), r.customer_key)
            .groupBy("state")
            .agg(F.sum("_rev").cast(MONEY_SUM).alias("total_revenue"),
                 F.sum("_n").cast("bigint").alias("total_orders"),
                 F.count(F.lit(1)).alias("customers")))


def revenue_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and distinct products sold per supplier."""
    r = ReportInputs.from_dir(spark, data_dir)
    pre = (r.fact.groupBy(r.product_key)
           .agg(F.sum("total_amount").alias("_rev"), F.count(F.lit(1)).alias("_n")))
    return (pre.join(r.dim_product.select(r.product_key, "supplier"), r.product_key)
            .groupBy("supplier")
            .agg(F.sum("_rev").cast(MONEY_SUM).alias("total_revenue"),
                 F.sum("_n").cast("bigint").alias("total_orders"),
                 F.count(F.lit(1)).alias("products")))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per year, quarter and weekday of the order date."""
    r = ReportInputs.from_dir(spark, data_dir)
    pre = (r.fact.groupBy("date_sk")
           .agg(F.sum("total_amount").alias("_rev"), F.count(F.lit(1)).alias("_n")))
    return (pre.join(r.dim_date.select("date_sk", "year", "quarter", "weekday"), "date_sk")
            .groupBy("year", "quarter", "weekday")
            .agg(F.sum("_rev").cast(MONEY_SUM).alias("total_revenue"),
                 F.sum("_n").cast("bigint").alias("total_orders")))


def daily_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per order day with the cumulative revenue up to that day.

    The running sum orders the per-day rows (one per calendar day, a
    bounded set) in a single window."""
    days = daily_sales(ReportInputs.from_dir(spark, data_dir))
    w = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("running_revenue", F.sum("revenue").over(w).cast(MONEY_SUM))


def revenue_moving_average_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-calendar-day trailing average of daily revenue (missing days 0)."""
    days = daily_sales(ReportInputs.from_dir(spark, data_dir))
    w = (Window.orderBy(F.unix_date("full_date")).rangeBetween(-6, 0))
    return days.select(
        "full_date", "revenue",
        ratio_rounded(F.sum("revenue").over(w), F.lit(7), 2, MONEY_SUM).alias("avg_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_with_orders"))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue against the calendar month before it."""
    months = month_sales(ReportInputs.from_dir(spark, data_dir))
    idx = (F.substring("year_month", 1, 4).cast("int") * 12
           + F.substring("year_month", 6, 2).cast("int") - 1)
    cur = months.select("year_month", "total_revenue", idx.alias("_idx"))
    prev = months.select((idx + 1).alias("_idx"), F.col("total_revenue").alias("previous_revenue"))
    growth = ratio_rounded((F.col("total_revenue") - F.col("previous_revenue")) * 100,
                           F.col("previous_revenue"), 1, "decimal(12,1)")
    return (cur.join(prev, "_idx", "left")
            .select("year_month", "total_revenue",
                    F.col("previous_revenue").cast(MONEY_SUM).alias("previous_revenue"),
                    growth.alias("growth_pct")))


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions per order id, first and last status and batch, and which
    record the fact kept."""
    star = Star.from_dir(spark, data_dir)
    hist = (star.records("order_id", "status", "batch_id").groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min_by("status", _arrival()).alias("first_status"),
                 F.max_by("status", _arrival()).alias("last_status"),
                 F.min("batch_id").alias("first_batch_id"),
                 F.max("batch_id").alias("last_batch_id")))
    kept = star.kept_orders.select(
        "order_id", F.concat_ws(":", "src_file", F.col("src_line_no").cast("string"))
        .alias("kept_line"))
    return (hist.join(kept, "order_id", "left")
            .select("order_id", "versions", "first_status", "last_status", "first_batch_id",
                    "last_batch_id", F.col("kept_line").isNotNull().alias("in_fact"),
                    "kept_line"))


def late_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact orders that a later accepted version cancels."""
    star = Star.from_dir(spark, data_dir)
    cancels = star.orders_accepted.filter(F.col("status") == "Cancelled").select(
        "order_id", "batch_id", "line_no", "source_file")
    kept = star.kept_orders.select("order_id", "status", "total_amount", "src_batch_id",
                                   "src_line_no", "src_file")
    later = F.struct("batch_id", "line_no", "source_file") > F.struct(
        "src_batch_id", "src_line_no", "src_file")
    return (cancels.join(kept, "order_id").filter(later)
            .groupBy("order_id", "status", "total_amount")
            .agg(F.min("batch_id").alias("cancel_batch_id")))


def late_arrivals(spark: SparkSession, data_dir: str, late_days: int = 7) -> DataFrame:
    """Per order batch: records, dated records, records arriving more than
    ``late_days`` after their order date, and the longest delay."""
    inputs = Inputs(spark, data_dir)
    star = Star.from_dir(spark, data_dir)
    per_text = (star.records("batch_id", "order_date")
                .groupBy("batch_id", "source_file", "order_date")
                .agg(F.count(F.lit(1)).alias("_n")))
    arrival = (inputs.load_batches.groupBy("batch_id", "source_file")
               .agg(F.min("arrived_at").alias("_arrived")))
    arrival_day = F.date_from_unix_date(F.floor(F.unix_seconds("_arrived") / 86400).cast("int"))
    lag = F.datediff(arrival_day, parse_order_date("order_date"))
    rows = (per_text.join(arrival, ["batch_id", "source_file"], "left")
            .select("batch_id", "_n", parse_order_date("order_date").isNotNull().alias("_dated"),
                    lag.alias("_lag")))
    return (rows.groupBy("batch_id")
            .agg(F.sum("_n").cast("bigint").alias("records"),
                 F.sum(F.when(F.col("_dated"), F.col("_n")).otherwise(0)).cast("bigint").alias("dated"),
                 F.sum(F.when(F.col("_lag") > late_days, F.col("_n")).otherwise(0)).cast("bigint")
                 .alias("late"),
                 F.max("_lag").cast("int").alias("max_lag_days")))


def price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, how many fact orders were priced off the catalogue."""
    r = ReportInputs.from_dir(spark, data_dir)
    pre = (r.fact.groupBy(r.product_key, "unit_price")
           .agg(F.count(F.lit(1)).alias("_n")))
    dim = r.dim_product.select(*{r.product_key, "product_id"},
                               F.col("unit_price").alias("catalogue_price"))
    off = (F.col("unit_price").isNotNull() & F.col("catalogue_price").isNotNull()
           & (F.col("unit_price") != F.col("catalogue_price")))
    return (pre.join(dim, r.product_key)
            .groupBy("product_id", "catalogue_price")
            .agg(F.sum("_n").cast("bigint").alias("orders"),
                 F.sum(F.when(off, F.col("_n")).otherwise(0)).cast("bigint").alias("off_catalogue"),
                 F.sum(F.col("unit_price") * F.col("_n")).alias("_sum"),
                 F.sum(F.when(F.col("unit_price").isNotNull(), F.col("_n"))).alias("_cnt"))
            .select("product_id", "catalogue_price", "orders", "off_catalogue",
                    ratio_rounded(F.col("_sum"), F.col("_cnt"), 2, MONEY)
                    .alias("avg_order_price")))


def amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact orders whose total differs from price x quantity less discount."""
    fact = Star.from_dir(spark, data_dir).kept_orders
    gross = F.col("unit_price") * F.col("quantity").cast("decimal(10,0)") * (
        F.lit(100).cast("decimal(3,0)") - F.col("discount_pct"))
    expected = ratio_rounded(gross, F.lit(100), 2, MONEY_SUM)
    return (fact.select("order_id", "total_amount", expected.alias("expected_amount"))
            .filter(F.col("expected_amount").isNotNull()
                    & (F.col("total_amount") != F.col("expected_amount")))
            .withColumn("difference",
                        (F.col("total_amount") - F.col("expected_amount")).cast(MONEY_SUM)))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of first order: buyers and revenue per later month."""
    r = ReportInputs.from_dir(spark, data_dir)
    dated = r.fact.filter(F.col("date_sk").isNotNull())
    month_idx = (F.floor(F.col("date_sk") / 10000) * 12
                 + F.floor(F.col("date_sk") / 100) % 100 - 1).cast("int")
    per_cm = (dated.groupBy(r.customer_key, month_idx.alias("_m"))
              .agg(F.sum("total_amount").alias("_rev"))
              .join(r.dim_customer.select(r.customer_key), r.customer_key, "left_semi"))
    w = Window.partitionBy(r.customer_key)
    cohorts = per_cm.withColumn("_c", F.min("_m").over(w))
    label = F.format_string("%04d-%02d", F.floor(F.col("_c") / 12).cast("int"),
                            (F.col("_c") % 12 + 1).cast("int"))
    return (cohorts.groupBy(label.alias("cohort"), (F.col("_m") - F.col("_c")).cast("int")
                            .alias("months_since"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("_rev").cast(MONEY_SUM).alias("revenue")))


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of buyers with more than one fact order."""
    spend = customer_spend(ReportInputs.from_dir(spark, data_dir))
    agg = spend.agg(F.count(F.lit(1)).alias("buyers"),
                    F.count_if(F.col("order_count") >= 2).alias("repeat_buyers"))
    return agg.select("buyers", "repeat_buyers",
                      percent(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_rate_pct"))


def customer_recency_frequency_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency (days), frequency and monetary value of every buyer."""
    r = ReportInputs.from_dir(spark, data_dir)
    per_customer = written_once(
        r.fact.groupBy(r.customer_key).agg(F.sum("total_amount").alias("_rev"),
                                           F.count(F.lit(1)).alias("_n"),
                                           F.max("date_sk").alias("_last")), "customer-orders")
    latest = per_customer.agg(F.max("_last").alias("_latest"))
    return (per_customer.join(r.dim_customer.select(*{r.customer_key, "customer_id"}), r.customer_key)
            .crossJoin(latest)
            .select("customer_id", date_of_key("_last").alias("last_order_date"),
                    F.datediff(date_of_key("_latest"), date_of_key("_last")).cast("int")
                    .alias("recency_days"),
                    F.col("_n").alias("frequency"),
                    F.col("_rev").cast(MONEY_SUM).alias("monetary")))


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the share of fact orders with status exactly 'Returned'."""
    r = ReportInputs.from_dir(spark, data_dir)
    pre = (r.fact.groupBy(r.product_key)
           .agg(F.count(F.lit(1)).alias("_n"),
                F.count_if(F.col("status") == "Returned").alias("_ret")))
    return (pre.join(r.dim_product.select(r.product_key, "category"), r.product_key)
            .groupBy("category")
            .agg(F.sum("_n").cast("bigint").alias("orders"),
                 F.sum("_ret").cast("bigint").alias("returned"))
            .withColumn("return_rate_pct", percent(F.col("returned"), F.col("orders"))))


def cancellation_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the share of orders whose latest version is cancelled."""
    star = Star.from_dir(spark, data_dir)
    latest = last_per_key(star.orders_accepted.select("order_id", "product_id", "status",
                                                      *ARRIVAL_ORDER),
                          ["order_id"], ARRIVAL_ORDER)
    pre = (latest.groupBy("product_id")
           .agg(F.count(F.lit(1)).alias("_n"),
                F.count_if(F.col("status") == "Cancelled").alias("_c")))
    return (pre.join(star.dim_product.select("product_id", "category"), "product_id", "left")
            .groupBy("category")
            .agg(F.sum("_n").cast("bigint").alias("orders"),
                 F.sum("_c").cast("bigint").alias("cancelled"))
            .withColumn("cancel_rate_pct", percent(F.col("cancelled"), F.col("orders"))))


def customer_concentration(spark: SparkSession, data_dir: str,
                           tops: tuple[int, ...] = (1, 10, 100)) -> DataFrame:
    """Revenue share of the top 1, 10 and 100 spenders.

    Only the largest top-k list is needed, so it is taken with a distributed
    top-k (each task keeps its best k) instead of ranking every buyer."""
    spend = customer_spend(ReportInputs.from_dir(spark, data_dir))
    k_max = max(tops)
    best = spend.orderBy(*spend_order()).limit(k_max)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*spend_order())))
    totals = spend.agg(F.count(F.lit(1)).alias("_buyers"), F.sum("total_spent").alias("_all"))
    aggs = [F.sum(F.when(F.col("rank") <= k, F.col("total_spent"))).alias(f"_r{k}")
            for k in tops]
    one = ranked.agg(*aggs).crossJoin(totals)
    rows = [one.select(F.lit(k).cast("int").alias("top_k"),
                       F.least(F.lit(k).cast("bigint"), F.col("_buyers")).alias("customers"),
                       F.coalesce(F.col(f"_r{k}"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
                       percent(F.coalesce(F.col(f"_r{k}"), F.lit(0)), F.col("_all"))
                       .alias("share_pct"))
            for k in tops]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def category_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category spellings that differ only in case or surrounding space."""
    star = Star.from_dir(spark, data_dir)
    prod = (star.product_records.filter(F.col("category").isNotNull())
            .groupBy(F.col("category").alias("variant"))
            .agg(F.count(F.lit(1)).alias("product_records")))
    orde = (star.records("category").filter(F.col("category").isNotNull())
            .groupBy(F.col("category").alias("variant"))
            .agg(F.count(F.lit(1)).alias("order_records")))
    variants = (prod.join(orde, "variant", "full")
                .select(F.lower(strip_whitespace("variant")).alias("canonical"), "variant",
                        F.coalesce("product_records", F.lit(0)).cast("bigint")
                        .alias("product_records"),
                        F.coalesce("order_records", F.lit(0)).cast("bigint")
                        .alias("order_records")))
    w = Window.partitionBy("canonical")
    return (variants.withColumn("_k", F.count(F.lit(1)).over(w))
            .filter(F.col("_k") >= 2).drop("_k"))


def customer_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose master records hold more than one (city, e-mail)."""
    recs = Star.from_dir(spark, data_dir).customer_records
    pairs = (recs.groupBy("customer_id", "city", "email").agg(F.lit(1).alias("_x"))
             .groupBy("customer_id").agg(F.count(F.lit(1)).alias("versions")))
    ends = (recs.groupBy("customer_id")
            .agg(F.min_by(F.struct("city", "email"), _arrival()).alias("_first"),
                 F.max_by(F.struct("city", "email"), _arrival()).alias("_last")))
    return (pairs.filter(F.col("versions") >= 2).join(ends, "customer_id")
            .select("customer_id", "versions",
                    F.col("_first.city").alias("first_city"),
                    F.col("_last.city").alias("latest_city"),
                    F.col("_first.email").alias("first_email"),
                    F.col("_last.email").alias("latest_email")))


def late_dimension_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that a batch-by-batch load leaves without a customer or
    product because the master record arrived in a later batch.

    In a batch-by-batch load an order resolves a master key only if the
    master's first accepted record arrived no later than the order's kept
    record; comparing that batch with the order's batch finds them without
    replaying the loads."""
    rows = Star.from_dir(spark, data_dir).kept_with_masters
    late_c = F.col("_cust_batch") > F.col("src_batch_id")
    late_p = F.col("_prod_batch") > F.col("src_batch_id")
    return (rows.filter(late_c | late_p)
            .select("order_id",
                    F.when(late_c & late_p, "both").when(late_c, "customer")
                    .otherwise("product").alias("missing"),
                    F.col("src_batch_id").alias("order_batch_id"),
                    F.when(late_c & late_p, F.least("_cust_batch", "_prod_batch"))
                    .when(late_c, F.col("_cust_batch")).otherwise(F.col("_prod_batch"))
                    .alias("master_batch_id")))


def derived_email_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose e-mail is not the lower-case name with dots for spaces."""
    dim = Star.from_dir(spark, data_dir).dim_customer
    expected = F.regexp_replace(F.lower("customer_name"), " ", ".")
    local = F.when(F.col("email").contains("@"),
                   F.regexp_extract("email", r"^([\s\S]*)@", 1)).otherwise(F.col("email"))
    return (dim.select("customer_id", "email", expected.alias("expected_local"),
                       local.alias("_local"))
            .filter(~F.col("_local").eqNullSafe(F.col("expected_local"))
                    | F.col("_local").isNull())
            .drop("_local"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: records, the first (kept) price and the latest price."""
    recs = Star.from_dir(spark, data_dir).product_records.withColumn(
        "_price", strict_decimal("unit_price", MONEY))
    return (recs.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min_by(F.struct("_price"), _arrival()).alias("_first"),
                 F.max_by(F.struct("_price"), _arrival()).alias("_last"))
            .select("product_id", "records", F.col("_first._price").alias("first_price"),
                    F.col("_last._price").alias("latest_price"),
                    (~F.col("_first._price").eqNullSafe(F.col("_last._price"))).alias("changed")))


# -- the same queries in SQL ------------------------------------------------------------

TYPED_RAW_ORDERS_SQL = STAR_CTES + f"""
SELECT source_file, line_no, order_id, customer_id, product_id,
       {date_sk_sql(order_date_sql('order_date'))} AS date_sk,
       {lenient_int_sql('quantity')} AS quantity, {lenient_decimal_sql('unit_price')} AS unit_price,
       {lenient_decimal_sql('discount_pct')} AS discount_pct,
       {lenient_decimal_sql('total_amount')} AS total_amount, status
FROM order_records
"""

INVALID_ORDER_DATES_SQL = STAR_CTES + f"""
SELECT r.order_date, count(*) AS records, count(k.order_id) AS in_fact
FROM order_records r
LEFT JOIN kept k ON k.source_file = r.source_file AND k.line_no = r.line_no
WHERE {order_date_sql('r.order_date')} IS NULL
GROUP BY r.order_date
"""

ORPHAN_FACTS_SQL = STAR_CTES + """
SELECT order_id,
       CASE WHEN customer_sk IS NULL AND product_sk IS NULL THEN 'both'
            WHEN customer_sk IS NULL THEN 'customer' ELSE 'product' END AS missing,
       total_amount
FROM fact_full WHERE customer_sk IS NULL OR product_sk IS NULL
"""

DUPLICATE_ORDER_IDS_SQL = STAR_CTES + """
SELECT order_id, count(*) AS records, count(*) FILTER (WHERE status = 'Cancelled') AS cancelled
FROM order_records GROUP BY order_id HAVING count(*) >= 2
"""

ORPHAN_REVENUE_RECONCILIATION_SQL = REPORT_CTES + """
SELECT t AS total_revenue, c AS category_revenue, o AS orphan_revenue,
       t - c - o AS difference FROM (
  SELECT coalesce((SELECT total_revenue FROM kpi), 0) AS t,
         coalesce((SELECT sum(total_revenue) FROM category_sales), 0) AS c,
         coalesce((SELECT sum(total_amount) FROM fact_full WHERE product_sk IS NULL), 0) AS o)
"""

HIGH_VALUE_ORDERS_SQL = STAR_CTES + """
SELECT order_id, customer_sk, total_amount FROM fact_orders
WHERE total_amount > (SELECT threshold FROM check_rules WHERE check_name = 'high_value_orders')
"""

REVENUE_BY_CATEGORY_MONTH_SQL = REPORT_CTES + """
SELECT p.category, printf('%04d-%02d', d.year, d.month) AS year_month,
       CAST(sum(f.total_amount) AS DECIMAL(28,2)) AS total_revenue, count(*) AS total_orders
FROM fact_full f JOIN dim_product p ON p.product_sk = f.product_sk
JOIN dim_date d ON d.date_sk = f.date_sk
GROUP BY 1, 2
"""

REVENUE_BY_STATE_SQL = REPORT_CTES + """
SELECT state, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue, count(*) AS total_orders,
       count(DISTINCT customer_sk) AS customers
FROM fc GROUP BY state
"""

REVENUE_BY_SUPPLIER_SQL = REPORT_CTES + """
SELECT supplier, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue, count(*) AS total_orders,
       count(DISTINCT product_sk) AS products
FROM fp GROUP BY supplier
"""

REVENUE_BY_WEEKDAY_SQL = REPORT_CTES + """
SELECT year, quarter, weekday, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue,
       count(*) AS total_orders
FROM fd GROUP BY year, quarter, weekday
"""

DAILY_SQL = REPORT_CTES + """,
daily AS (
  SELECT CAST(strptime(CAST(date_sk AS VARCHAR), '%Y%m%d') AS DATE) AS full_date,
         CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue, count(*) AS orders
  FROM fact_full WHERE date_sk IS NOT NULL GROUP BY date_sk)
"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = DAILY_SQL + """
SELECT full_date, revenue, orders,
       CAST(sum(revenue) OVER (ORDER BY full_date ROWS UNBOUNDED PRECEDING) AS DECIMAL(28,2))
         AS running_revenue
FROM daily
"""

REVENUE_MOVING_AVERAGE_7D_SQL = DAILY_SQL + f"""
SELECT d.full_date, d.revenue,
       {ratio_sql('(SELECT sum(x.revenue) FROM daily x WHERE x.full_date BETWEEN d.full_date - 6 AND d.full_date)', '7', 2)} AS avg_7d,
       CAST((SELECT count(*) FROM daily x WHERE x.full_date BETWEEN d.full_date - 6 AND d.full_date) AS INTEGER)
         AS days_with_orders
FROM daily d
"""

MONTH_OVER_MONTH_GROWTH_SQL = REPORT_CTES + f"""
SELECT m.year_month, m.total_revenue, p.total_revenue AS previous_revenue,
       {ratio_sql('(m.total_revenue - p.total_revenue) * 100', 'p.total_revenue', 1)} AS growth_pct
FROM month_sales m
LEFT JOIN month_sales p ON
  CAST(substr(p.year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(p.year_month, 6, 2) AS INTEGER)
  = CAST(substr(m.year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(m.year_month, 6, 2) AS INTEGER) - 1
"""

ORDER_VERSION_HISTORY_SQL = STAR_CTES + """
SELECT h.order_id, h.versions, h.first_status, h.last_status, h.first_batch_id, h.last_batch_id,
       k.order_id IS NOT NULL AS in_fact,
       CASE WHEN k.order_id IS NOT NULL THEN k.source_file || ':' || CAST(k.line_no AS VARCHAR) END
         AS kept_line
FROM (
  SELECT order_id, count(*) AS versions,
         arg_min_null(status, (batch_id, line_no, source_file)) AS first_status,
         arg_max_null(status, (batch_id, line_no, source_file)) AS last_status,
         min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
  FROM order_records GROUP BY order_id) h
LEFT JOIN kept k ON k.order_id = h.order_id
"""

LATE_CANCELLATIONS_SQL = STAR_CTES + """
SELECT f.order_id, f.status, f.total_amount, min(c.batch_id) AS cancel_batch_id
FROM fact_full f JOIN acc_orders c ON c.order_id = f.order_id AND c.status = 'Cancelled'
 AND (c.batch_id, c.line_no, c.source_file) > (f.src_batch_id, f.src_line_no, f.src_file)
GROUP BY f.order_id, f.status, f.total_amount
"""

LATE_ARRIVALS_SQL = STAR_CTES + f""",
arrival AS (
  SELECT batch_id, source_file, CAST(min(arrived_at) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM load_batches GROUP BY batch_id, source_file),
lagged AS (
  SELECT r.batch_id, {order_date_sql('r.order_date')} AS d,
         a.day - {order_date_sql('r.order_date')} AS lag
  FROM order_records r LEFT JOIN arrival a
    ON a.batch_id = r.batch_id AND a.source_file = r.source_file)
SELECT batch_id, count(*) AS records, count(d) AS dated,
       count(*) FILTER (WHERE lag > 7) AS late, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lagged GROUP BY batch_id
"""

PRICE_DRIFT_SQL = STAR_CTES + f"""
SELECT p.product_id, p.unit_price AS catalogue_price, count(*) AS orders,
       count(*) FILTER (WHERE f.unit_price <> p.unit_price) AS off_catalogue,
       {ratio_sql('sum(f.unit_price)', 'count(f.unit_price)', 2)} AS avg_order_price
FROM fact_full f JOIN dim_product p ON p.product_sk = f.product_sk
GROUP BY p.product_id, p.unit_price
"""

AMOUNT_MISMATCH_SQL = STAR_CTES + f""",
e AS (
  SELECT order_id, total_amount,
         {ratio_sql('unit_price * quantity * (100 - discount_pct)', '100', 2)} AS expected_amount
  FROM fact_full)
SELECT order_id, total_amount, expected_amount, total_amount - expected_amount AS difference
FROM e WHERE expected_amount IS NOT NULL AND total_amount <> expected_amount
"""

CUSTOMER_COHORTS_SQL = REPORT_CTES + """,
cm AS (
  SELECT customer_sk, d.year * 12 + d.month - 1 AS m, sum(f.total_amount) AS rev
  FROM fact_full f JOIN dim_date d ON d.date_sk = f.date_sk
  WHERE f.customer_sk IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, min(m) OVER (PARTITION BY customer_sk) AS c0 FROM cm)
SELECT printf('%04d-%02d', c0 // 12, c0 % 12 + 1) AS cohort, CAST(m - c0 AS INTEGER) AS months_since,
       count(*) AS customers, CAST(sum(rev) AS DECIMAL(28,2)) AS revenue
FROM c GROUP BY 1, 2
"""

REPEAT_CUSTOMER_RATE_SQL = REPORT_CTES + f"""
SELECT buyers, repeat_buyers, {ratio_sql('repeat_buyers * 100', 'buyers', 1)} AS repeat_rate_pct
FROM (SELECT count(*) AS buyers, count(*) FILTER (WHERE order_count >= 2) AS repeat_buyers
      FROM customer_spend)
"""

CUSTOMER_RECENCY_FREQUENCY_VALUE_SQL = REPORT_CTES + """
SELECT s.customer_id, l.last AS last_order_date, CAST(g.latest - l.last AS INTEGER) AS recency_days,
       s.order_count AS frequency, s.total_spent AS monetary
FROM customer_spend s
LEFT JOIN (SELECT c_id, max(CAST(strptime(CAST(date_sk AS VARCHAR), '%Y%m%d') AS DATE)) AS last
           FROM fc GROUP BY c_id) l ON l.c_id = s.customer_id
CROSS JOIN (SELECT max(CAST(strptime(CAST(date_sk AS VARCHAR), '%Y%m%d') AS DATE)) AS latest
            FROM fact_full) g
"""

RETURN_RATE_BY_CATEGORY_SQL = REPORT_CTES + f"""
SELECT category, orders, returned, {ratio_sql('returned * 100', 'orders', 1)} AS return_rate_pct
FROM (SELECT category, count(*) AS orders, count(*) FILTER (WHERE status = 'Returned') AS returned
      FROM fp GROUP BY category)
"""

CANCELLATION_RATE_BY_CATEGORY_SQL = STAR_CTES + f""",
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                 ORDER BY batch_id DESC, line_no DESC, source_file DESC) AS rn2
                 FROM acc_orders) WHERE rn2 = 1)
SELECT category, orders, cancelled, {ratio_sql('cancelled * 100', 'orders', 1)} AS cancel_rate_pct
FROM (SELECT p.category, count(*) AS orders,
             count(*) FILTER (WHERE l.status = 'Cancelled') AS cancelled
      FROM latest l LEFT JOIN dim_product p ON p.product_id = l.product_id
      GROUP BY p.category)
"""

CUSTOMER_CONCENTRATION_SQL = REPORT_CTES + f""",
ranked AS (SELECT total_spent, row_number() OVER (ORDER BY total_spent DESC, customer_id) AS r
           FROM customer_spend),
tops AS (SELECT * FROM (VALUES (1), (10), (100)) t(k))
SELECT CAST(k AS INTEGER) AS top_k, least(k, (SELECT count(*) FROM ranked)) AS customers,
       CAST(coalesce((SELECT sum(total_spent) FROM ranked WHERE r <= k), 0) AS DECIMAL(28,2)) AS revenue,
       {ratio_sql('coalesce((SELECT sum(total_spent) FROM ranked WHERE r <= k), 0) * 100', '(SELECT sum(total_spent) FROM ranked)', 1)} AS share_pct
FROM tops
"""

CUSTOMER_ATTRIBUTE_DRIFT_SQL = STAR_CTES + """,
cr AS (SELECT DISTINCT * FROM acc_customers)
SELECT customer_id, versions, first_city, latest_city, first_email, latest_email FROM (
  SELECT customer_id,
         count(DISTINCT (coalesce(city, chr(1)) || chr(0) || coalesce(email, chr(1)))) AS versions,
         arg_min_null(city, (batch_id, line_no, source_file)) AS first_city,
         arg_max_null(city, (batch_id, line_no, source_file)) AS latest_city,
         arg_min_null(email, (batch_id, line_no, source_file)) AS first_email,
         arg_max_null(email, (batch_id, line_no, source_file)) AS latest_email
  FROM cr GROUP BY customer_id) WHERE versions >= 2
"""

LATE_DIMENSION_ORPHANS_SQL = STAR_CTES + """
SELECT order_id,
       CASE WHEN cust_batch > src_batch_id AND prod_batch > src_batch_id THEN 'both'
            WHEN cust_batch > src_batch_id THEN 'customer' ELSE 'product' END AS missing,
       src_batch_id AS order_batch_id,
       CASE WHEN cust_batch > src_batch_id AND prod_batch > src_batch_id THEN least(cust_batch, prod_batch)
            WHEN cust_batch > src_batch_id THEN cust_batch ELSE prod_batch END AS master_batch_id
FROM fact_full WHERE cust_batch > src_batch_id OR prod_batch > src_batch_id
"""

DERIVED_EMAIL_CHECK_SQL = STAR_CTES + """
SELECT customer_id, email, replace(lower(customer_name), ' ', '.') AS expected_local
FROM dim_customer
WHERE (CASE WHEN contains(email, '@') THEN regexp_extract(email, '^([\\s\\S]*)@', 1) ELSE email END)
      IS DISTINCT FROM replace(lower(customer_name), ' ', '.')
"""

PRODUCT_PRICE_HISTORY_SQL = STAR_CTES + f""",
pr AS (SELECT DISTINCT * FROM acc_products)
SELECT product_id, records, first_price, latest_price,
       first_price IS DISTINCT FROM latest_price AS changed
FROM (SELECT product_id, count(*) AS records,
             arg_min_null({strict_decimal_sql('unit_price')}, (batch_id, line_no, source_file)) AS first_price,
             arg_max_null({strict_decimal_sql('unit_price')}, (batch_id, line_no, source_file)) AS latest_price
      FROM pr GROUP BY product_id)
"""

CATEGORY_NAME_VARIANTS_SQL = STAR_CTES + f""",
v AS (
  SELECT category AS variant, sum(p) AS product_records, sum(o) AS order_records FROM (
    SELECT category, 1 AS p, 0 AS o FROM (SELECT DISTINCT * FROM acc_products)
    WHERE category IS NOT NULL
    UNION ALL
    SELECT category, 0, 1 FROM order_records WHERE category IS NOT NULL)
  GROUP BY category),
c AS (SELECT lower(regexp_replace(variant, '^{WS}+|{WS}+$', '', 'g')) AS canonical, *
      FROM v)
SELECT canonical, variant, product_records, order_records FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(*) >= 2)
"""
