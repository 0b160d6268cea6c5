"""Report aggregates over the fact and its dimensions.

Every report first aggregates the fact on the dimension key it needs (map-side
combined, so one very hot customer or product costs one partial row per task)
and only then joins the few aggregated rows to the dimension. The inputs
come from :class:`ReportInputs`, which the in-memory star and the stored
warehouse both provide: the fact can be keyed by natural ids or by surrogate
keys, with the same results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import date_of_key, year_month
from ..functions.labels import currency_label as currency_label_expr
from ..functions.numbers import MONEY_SUM, money_average, percent, ratio_rounded
from ..operators.keys import global_rank
from .star import Star
from .star_sql import REPORT_CTES, ratio_sql


@dataclass
class ReportInputs:
    """Fact and dimensions for reports; ``customer_key`` / ``product_key``
    name the columns joining the fact to dim_customer / dim_product."""
    fact: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    customer_key: str
    product_key: str

    @classmethod
    def from_star(cls, star: Star) -> "ReportInputs":
        """Reports over the feeds join on natural ids, so the dimensions are
        given without surrogate keys (no numbering pass is needed)."""
        return cls(star.fact_by_ids, star.customer_attributes, star.product_attributes,
                   star.dim_date, "customer_id", "product_id")

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "ReportInputs":
        return cls.from_star(Star.from_dir(spark, data_dir))


def _presum(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue and order count of the fact per key (the map-side combinable step).
    A fact of sums has the number of orders behind each row in its column orders."""
    orders = F.sum("orders") if "orders" in fact.columns else F.count(F.lit(1))
    return fact.groupBy(*keys).agg(F.sum("total_amount").alias("_rev"), orders.alias("_n"))


def category_sales(r: ReportInputs) -> DataFrame:
    """Revenue, orders and average order value per category; orphans left out."""
    per_product = _presum(r.fact, [r.product_key])
    return (per_product.join(r.dim_product.select(r.product_key, "category"), r.product_key)
            .groupBy("category")
            .agg(F.sum("_rev").cast(MONEY_SUM).alias("total_revenue"),
                 F.sum("_n").cast("bigint").alias("total_orders"))
            .withColumn("avg_order_value",
                        money_average(F.col("total_revenue"), F.col("total_orders"))))


def daily_sales(r: ReportInputs) -> DataFrame:
    """Revenue and orders per valid order date (no dimension join needed)."""
    per_day = _presum(r.fact.filter(F.col("date_sk").isNotNull()), ["date_sk"])
    return per_day.select(
        date_of_key("date_sk").alias("full_date"),
        F.col("_rev").cast(MONEY_SUM).alias("revenue"),
        F.col("_n").cast("bigint").alias("orders"))


def month_sales(r: ReportInputs) -> DataFrame:
    """Revenue and orders per calendar month of dated orders."""
    per_day = _presum(r.fact, ["date_sk"])
    return (per_day.join(r.dim_date.select("date_sk", "full_date"), "date_sk")
            .groupBy(year_month("full_date").alias("year_month"))
            .agg(F.sum("_rev").cast(MONEY_SUM).alias("total_revenue"),
                 F.sum("_n").cast("bigint").alias("total_orders")))


def customer_spend(r: ReportInputs) -> DataFrame:
    """Spend and order count of every customer with a fact order."""
    per_customer = _presum(r.fact, [r.customer_key])
    dim = r.dim_customer.select(*{r.customer_key, "customer_id"}, "customer_name")
    return (per_customer.join(dim, r.customer_key)
            .select("customer_id", "customer_name",
                    F.col("_rev").cast(MONEY_SUM).alias("total_spent"),
                    F.col("_n").cast("bigint").alias("order_count")))


def status_counts(r: ReportInputs) -> DataFrame:
    """Fact orders per status text as delivered, orphans included."""
    return r.fact.groupBy("status").agg(F.count(F.lit(1)).alias("count"))


def headline_kpis(r: ReportInputs) -> DataFrame:
    """One row: orders, revenue, average order value, distinct known customers."""
    known = r.dim_customer.select(r.customer_key, F.lit(True).alias("_known"))
    return (_presum(r.fact, [r.customer_key]).join(known, r.customer_key, "left")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_orders"),
                 F.sum("_rev").cast(MONEY_SUM).alias("total_revenue"),
                 F.count("_known").alias("unique_customers"))
            .select("total_orders", "total_revenue",
                    money_average(F.col("total_revenue"), F.col("total_orders"))
                    .alias("avg_order_value"),
                    "unique_customers"))


def spend_order() -> list:
    return [F.col("total_spent").desc(), F.col("customer_id").asc()]


def ranked_customers(spend: DataFrame) -> DataFrame:
    """customer_spend with a 1-based rank by spend, ties by customer id
    (distinct positions), computed without a one-task sort."""
    return global_rank(spend, spend_order(), "rank")


# -- queries ---------------------------------------------------------------------

def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and average order value per product category."""
    return category_sales(ReportInputs.from_dir(spark, data_dir))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per calendar month ('YYYY-MM') of dated orders."""
    return month_sales(ReportInputs.from_dir(spark, data_dir))


def customer_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend and order count for every buying customer."""
    return customer_spend(ReportInputs.from_dir(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact orders per exact status text."""
    return status_counts(ReportInputs.from_dir(spark, data_dir))


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals of the whole fact."""
    return headline_kpis(ReportInputs.from_dir(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k highest spenders with their position (ties by customer id)."""
    spend = customer_spend(ReportInputs.from_dir(spark, data_dir))
    top = spend.orderBy(*spend_order()).limit(k)
    w = Window.orderBy(*spend_order())
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "customer_id", "customer_name", "total_spent", "order_count")


def customer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct 1-based position of every buying customer by spend."""
    spend = customer_spend(ReportInputs.from_dir(spark, data_dir))
    return ranked_customers(spend).select("customer_id", "total_spent", "rank")


def customer_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's percent (one decimal) of all fact revenue, orphans included."""
    r = ReportInputs.from_dir(spark, data_dir)
    total = headline_kpis(r).select("total_revenue")
    return (customer_spend(r).crossJoin(total)
            .select("customer_id", "total_spent",
                    percent(F.col("total_spent"), F.col("total_revenue")).alias("share_pct")))


def spend_vs_leader(spark: SparkSession, data_dir: str, scale: int = 120) -> DataFrame:
    """Each buyer's spend as a bar length against the top spender (0-120)."""
    spend = customer_spend(ReportInputs.from_dir(spark, data_dir))
    top = spend.agg(F.max("total_spent").alias("_top"))
    bar = ratio_rounded(F.col("total_spent") * scale, F.col("_top"), 0, "decimal(38,0)")
    return (spend.crossJoin(top)
            .select("customer_id", "total_spent",
                    F.when(F.col("_top") > 0, bar.cast("int")).alias("bar")))


def report_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display order of the four report lists, as (report, position, label)."""
    r = ReportInputs.from_dir(spark, data_dir)

    def positioned(df: DataFrame, report: str, label: str, order: list) -> DataFrame:
        w = Window.orderBy(*order)
        return df.select(F.lit(report).alias("report"),
                         F.row_number().over(w).cast("int").alias("position"),
                         F.col(label).alias("label"))

    return (positioned(category_sales(r), "category", "category",
                       [F.col("total_revenue").desc(), F.col("category").asc_nulls_first()])
            .unionByName(positioned(month_sales(r), "month", "year_month",
                                    [F.col("year_month").asc_nulls_first()]))
            .unionByName(positioned(status_counts(r), "status", "status",
                                    [F.col("count").desc(), F.col("status").asc_nulls_first()]))
            .unionByName(ranked_customers(customer_spend(r)).select(
                F.lit("customer").alias("report"), F.col("rank").cast("int").alias("position"),
                F.col("customer_id").alias("label"))))


def currency_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rupee display label of each category's revenue."""
    return (category_sales(ReportInputs.from_dir(spark, data_dir))
            .select("category", "total_revenue",
                    currency_label_expr("total_revenue").alias("label")))


# -- the same reports in SQL ----------------------------------------------------------

SALES_BY_CATEGORY_SQL = REPORT_CTES + f"""
SELECT category, total_revenue, total_orders,
       {ratio_sql('total_revenue', 'total_orders', 2)} AS avg_order_value
FROM category_sales
"""

SALES_BY_MONTH_SQL = REPORT_CTES + "SELECT * FROM month_sales"

CUSTOMER_SPEND_SQL = REPORT_CTES + "SELECT * FROM customer_spend"

STATUS_DISTRIBUTION_SQL = REPORT_CTES + "SELECT status, count(*) AS count FROM fact_full GROUP BY status"

KPIS_SQL = REPORT_CTES + f"""
SELECT total_orders, total_revenue,
       {ratio_sql('total_revenue', 'total_orders', 2)} AS avg_order_value, unique_customers
FROM kpi
"""

TOP_CUSTOMERS_SQL = REPORT_CTES + """
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS position,
       customer_id, customer_name, total_spent, order_count
FROM customer_spend ORDER BY total_spent DESC, customer_id LIMIT 10
"""

CUSTOMER_RANK_SQL = REPORT_CTES + """
SELECT customer_id, total_spent,
       CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS BIGINT) AS rank
FROM customer_spend
"""

CUSTOMER_REVENUE_SHARE_SQL = REPORT_CTES + f"""
SELECT s.customer_id, s.total_spent,
       {ratio_sql('s.total_spent * 100', 'k.total_revenue', 1)} AS share_pct
FROM customer_spend s CROSS JOIN kpi k
"""

SPEND_VS_LEADER_SQL = REPORT_CTES + f"""
SELECT s.customer_id, s.total_spent,
       CASE WHEN m.top > 0 THEN CAST({ratio_sql('s.total_spent * 120', 'm.top', 0)} AS INTEGER) END AS bar
FROM customer_spend s CROSS JOIN (SELECT max(total_spent) AS top FROM customer_spend) m
"""

REPORT_POSITIONS_SQL = REPORT_CTES + """
SELECT 'category' AS report,
       CAST(row_number() OVER (ORDER BY total_revenue DESC, category ASC NULLS FIRST) AS INTEGER) AS position,
       category AS label FROM category_sales
UNION ALL
SELECT 'month', CAST(row_number() OVER (ORDER BY year_month ASC NULLS FIRST) AS INTEGER), year_month
FROM month_sales
UNION ALL
SELECT 'status', CAST(row_number() OVER (ORDER BY n DESC, status ASC NULLS FIRST) AS INTEGER), status
FROM (SELECT status, count(*) AS n FROM fact_full GROUP BY status)
UNION ALL
SELECT 'customer', CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id ASC NULLS FIRST) AS INTEGER),
       customer_id FROM customer_spend
"""
