"""Jobs over a stored warehouse: builds, the daily run and the batch loop.

Every job takes a :class:`TableStore` (or makes a fresh one under the
session's checkpoint folder when run as a query) and writes real tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.concurrent import run_all
from ..schemas import FEED_TABLE, RAW_TABLE
from ..session import new_work_dir
from ..sources.feeds import Inputs
from ..sources.store import TableStore
from .export import (DASHBOARD_SCHEMA, dashboard_document, read_csv_text, read_document,
                     write_csv, write_document)
from .ingest import load_feed
from .quality import (REPORT_SCHEMA, QualityInputs, enforce_gate, evaluate_rules, gate,
                      report_document, write_report)
from .reports import ReportInputs, category_sales
from .star import Star
from .star_sql import REPORT_CTES, lenient_decimal_sql
from .versions import Versions, version_totals
from .warehouse import AGGREGATE_TABLES, MODEL_TABLES, Warehouse

PROGRESS = "load_progress"
PROGRESS_SCHEMA = "batch_id bigint, completed_at timestamp"
QUALITY_REPORT = "reports/quality_report"
BATCH_REPORTS = "reports/quality"
DASHBOARD = "reports/dashboard"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def star_quality_inputs(star: Star) -> QualityInputs:
    """Rule inputs computed in memory from the feeds. No rule reads fact_sk,
    so the fact is given with its keys but without numbering."""
    return QualityInputs(
        raw_orders=lambda: star.records("order_id", "total_amount"),
        fact_orders=lambda: star.kept_with_masters,
        dim_customer=lambda: star.dim_customer,
        dim_product=lambda: star.dim_product,
        dim_date=lambda: star.dim_date,
        agg_sales_by_category=lambda: category_sales(ReportInputs.from_star(star)),
    )


def warehouse_quality_inputs(w: Warehouse) -> QualityInputs:
    """Rule inputs read from the stored tables (a missing table is an error)."""
    return QualityInputs(
        raw_orders=lambda: w.require("raw_orders"),
        fact_orders=lambda: w.require("fact_orders"),
        dim_customer=lambda: w.require("dim_customer"),
        dim_product=lambda: w.require("dim_product"),
        dim_date=lambda: w.require("dim_date"),
        agg_sales_by_category=lambda: w.require("agg_sales_by_category"),
    )


def ingest_all(inputs: Inputs, store: TableStore, batch_id: int | None = None,
               load_time: dt.datetime | None = None, batches: Iterable[int] | None = None) -> None:
    """Ingest the three feeds (or one batch or some ``batches`` of them) into the raw tables."""
    batches = [batch_id] if batch_id is not None else batches
    load_time = load_time or _now()

    def load(entity: str):
        feed = getattr(inputs, FEED_TABLE[entity])
        if batches is not None:
            feed = feed.filter(F.col("batch_id").isin(list(batches)))
        return lambda: load_feed(feed, entity, store, load_time)

    run_all([load(e) for e in ("customers", "products", "orders")])


def reload_orders(feed: DataFrame, store: TableStore, batches: Iterable[int] = ()) -> DataFrame:
    """Take in corrected deliveries of order batches that were loaded before.

    ``feed`` holds the corrected records, ``batches`` names batches that may have
    come without any. Each replaces all that its batch had brought, in the raw
    table, the quarantine, the fact and the aggregates. Returns loaded and
    skipped records per batch."""
    loads = load_feed(feed, "orders", store, batches=batches)
    Warehouse(store).correct_orders(r["batch_id"] for r in loads.select("batch_id").collect())
    return loads


def publish_reports(spark: SparkSession, w: Warehouse, rules: DataFrame,
                    report_path: str, dashboard_path: str,
                    sql_checks: Mapping[str, str] | None = None) -> tuple[DataFrame, bool]:
    """Run the checks, write the quality report (before the gate decides),
    then write the dashboard document only if the gate is open. Returns the
    check results and whether the gate was open."""
    results = evaluate_rules(spark, rules, warehouse_quality_inputs(w), sql_checks).cache()
    write_report(report_document(results), report_path)
    is_open = bool(gate(results).first()["gate_open"])
    if is_open:
        stored = {name: w.table(name) for name in AGGREGATE_TABLES}
        write_document(dashboard_document(w.report_inputs(), aggregates=stored), dashboard_path)
    return results, is_open


def run_daily(spark: SparkSession, inputs: Inputs, store: TableStore,
              sql_checks: Mapping[str, str] | None = None, fail_if_closed: bool = True) -> DataFrame:
    """The daily job: ingest all files, build the warehouse, check, gate and
    export. A closed gate skips the export and rolls nothing back; the job
    then fails, naming the failed checks, unless ``fail_if_closed`` is off.
    ``sql_checks`` holds the queries of further checks."""
    ingest_all(inputs, store)
    w = Warehouse(store)
    w.build()
    results, is_open = publish_reports(spark, w, inputs.check_rules,
                                       store.path(QUALITY_REPORT), store.path(DASHBOARD),
                                       sql_checks)
    if fail_if_closed:
        enforce_gate(results)
    failed = results.filter(F.col("status") == "FAIL").count()
    fact_rows = w.table("fact_orders").count()
    return spark.createDataFrame([(fact_rows, failed, is_open, is_open)],
                                 "fact_rows bigint, failed bigint, gate_open boolean, "
                                 "exported boolean")


def feed_batches(inputs: Inputs) -> list[int]:
    """Batch ids present in any of the three feeds, ascending (one value per
    delivery batch, so a short list)."""
    ids = None
    for entity in ("customers", "products", "orders"):
        b = getattr(inputs, FEED_TABLE[entity]).select("batch_id").distinct()
        ids = b if ids is None else ids.union(b)
    return sorted(r["batch_id"] for r in ids.distinct().collect())


def run_incremental(spark: SparkSession, inputs: Inputs, store: TableStore,
                    stop_after: int | None = None, versions: Versions | None = None) -> list[int]:
    """Take batches one at a time, in ascending order, into the warehouse.

    Per batch: ingest its files, extend dimensions and fact, refresh the
    aggregates, run the checks, write that batch's quality report, export
    the dashboard if the gate is open, publish the tables in ``versions`` (if
    given) under the batch's number, then record the batch as complete.
    Completed batches are skipped, so a stopped run resumes at the first
    incomplete batch and no batch is loaded twice. ``stop_after`` ends the
    run after that many batches (to simulate a stop). Returns the batches
    loaded by this call."""
    w = Warehouse(store)
    done = {r["batch_id"] for r in store.read(PROGRESS, PROGRESS_SCHEMA).collect()}
    rules = inputs.check_rules.cache()
    loaded = []
    for b in feed_batches(inputs):
        if b in done:
            continue
        if stop_after is not None and len(loaded) >= stop_after:
            break
        ingest_all(inputs, store, batch_id=b)
        w.build(batch_id=b)
        publish_reports(spark, w, rules, store.path(f"{BATCH_REPORTS}/batch_id={b}"),
                        store.path(f"reports/dashboard/batch_id={b}"))
        if versions is not None:
            versions.publish(b)
        store.append(spark.createDataFrame([(b, _now())], PROGRESS_SCHEMA), PROGRESS)
        loaded.append(b)
    return loaded


# -- queries ---------------------------------------------------------------------

def _fresh(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, label))


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dim_customer from the accepted customer records; returns it."""
    w = Warehouse(_fresh(spark, "dim-customer"))
    w.extend_dim_customer(Star.from_dir(spark, data_dir).customers_accepted)
    return w.table("dim_customer")


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dim_product from the accepted product records; returns it."""
    w = Warehouse(_fresh(spark, "dim-product"))
    w.extend_dim_product(Star.from_dir(spark, data_dir).products_accepted)
    return w.table("dim_product")


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dim_date from the accepted order records; returns it."""
    w = Warehouse(_fresh(spark, "dim-date"))
    w.extend_dim_date(Star.from_dir(spark, data_dir).orders_accepted)
    return w.table("dim_date")


def build_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimensions and then fact_orders; returns the fact."""
    star = Star.from_dir(spark, data_dir)
    w = Warehouse(_fresh(spark, "fact"))
    run_all([lambda: w.extend_dim_customer(star.customers_accepted),
             lambda: w.extend_dim_product(star.products_accepted)])
    w.extend_fact(star.orders_accepted)
    return w.table("fact_orders")


def build_warehouse_in(spark: SparkSession, inputs: Inputs, store: TableStore) -> DataFrame:
    """Ingest and build every table of ``store``; returns (table_name, rows)."""
    ingest_all(inputs, store)
    w = Warehouse(store)
    w.build()
    return w.row_counts(MODEL_TABLES + AGGREGATE_TABLES)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the whole star (three dimensions, fact, three aggregates) and
    report each table's row count."""
    return build_warehouse_in(spark, Inputs(spark, data_dir), _fresh(spark, "warehouse"))


def refresh_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star, then overwrite the three aggregate tables; returns the
    rows written per aggregate table."""
    store = _fresh(spark, "aggregates")
    star = Star.from_dir(spark, data_dir)
    w = Warehouse(store)
    run_all([lambda: w.extend_dim_date(star.orders_accepted),
             lambda: w.extend_dim_customer(star.customers_accepted),
             lambda: w.extend_dim_product(star.products_accepted)])
    w.extend_fact(star.orders_accepted)
    return w.refresh_aggregates()


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every raw, dimension, fact and aggregate table after a
    full load."""
    store = _fresh(spark, "row-counts")
    build_warehouse_in(spark, Inputs(spark, data_dir), store)
    return Warehouse(store).row_counts(list(RAW_TABLE.values()) + MODEL_TABLES
                                       + AGGREGATE_TABLES)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily entry point: ingest, build, check, gate, export."""
    return run_daily(spark, Inputs(spark, data_dir), _fresh(spark, "daily"),
                     fail_if_closed=False)


def incremental_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches one at a time; returns the resulting fact."""
    store = _fresh(spark, "incremental")
    run_incremental(spark, Inputs(spark, data_dir), store)
    return Warehouse(store).table("fact_orders")


def publish_warehouse_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches one at a time, publishing a version after each; returns
    the rows and revenue of every version's tables, read back at the end."""
    store = _fresh(spark, "versions")
    versions = Versions(store)
    run_incremental(spark, Inputs(spark, data_dir), store, versions=versions)
    return version_totals(versions)


def stored_quality_history(store: TableStore) -> DataFrame:
    """One row per batch from the quality reports that the batch loop has stored."""
    reports = (store.spark.read.schema(f"{REPORT_SCHEMA}, batch_id bigint")
               .json(store.path(BATCH_REPORTS)))
    checks = F.transform("checks", lambda c: F.struct(*[c[f].alias(f) for f in (
        "check", "severity", "result", "status")]))
    errors = F.transform(F.filter("checks", lambda c: c["status"] == "ERROR"), lambda c: c["error"])
    return reports.select("batch_id", "run_at", "total", "passed", "failed", checks.alias("checks"),
                          errors.alias("errors"))


def quality_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches one at a time; returns the quality report of each."""
    store = _fresh(spark, "quality-history")
    run_incremental(spark, Inputs(spark, data_dir), store)
    return stored_quality_history(store)


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on the star built from the feeds."""
    inputs = Inputs(spark, data_dir)
    star = Star.from_dir(spark, data_dir)
    with star.cached():
        return evaluate_rules(spark, inputs.check_rules, star_quality_inputs(star))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, passed and failed checks of one run."""
    from .quality import summarize
    return summarize(run_quality_checks(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether reporting may proceed, with the failed CRITICAL checks."""
    return gate(run_quality_checks(spark, data_dir))


def quality_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality report as one JSON document; returns it read back."""
    path = f"{new_work_dir(spark, 'quality-report')}/quality_report"
    write_report(report_document(run_quality_checks(spark, data_dir)), path)
    return read_document(spark, path, REPORT_SCHEMA)


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report document; written as JSON only when the gate is open."""
    star = Star.from_dir(spark, data_dir)
    with star.cached():
        doc = dashboard_document(ReportInputs.from_star(star))
        results = evaluate_rules(spark, Inputs(spark, data_dir).check_rules,
                                 star_quality_inputs(star))
        if gate(results).first()["gate_open"]:
            path = f"{new_work_dir(spark, 'dashboard')}/dashboard"
            write_document(doc, path)
            return read_document(spark, path, DASHBOARD_SCHEMA)
    return doc


def export_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact as headed CSV and return it read back as text."""
    path = f"{new_work_dir(spark, 'fact-csv')}/fact_orders_csv"
    write_csv(Star.from_dir(spark, data_dir).fact_orders, path)
    return read_csv_text(spark, path)


# -- the same results in SQL ---------------------------------------------------------

CHECK_RESULTS_SQL = REPORT_CTES + f""",
counts AS (
  SELECT 'missing_order_id' AS check_name,
         (SELECT count(*) FROM order_records WHERE coalesce(order_id, '') = '') AS result
  UNION ALL SELECT 'negative_amount',
         (SELECT count(*) FROM order_records WHERE {lenient_decimal_sql('total_amount')} < 0)
  UNION ALL SELECT 'orphan_customer', (SELECT count(*) FROM fact_full WHERE customer_sk IS NULL)
  UNION ALL SELECT 'orphan_product', (SELECT count(*) FROM fact_full WHERE product_sk IS NULL)
  UNION ALL SELECT 'duplicate_order_id',
         (SELECT count(*) FROM (SELECT order_id FROM fact_full GROUP BY order_id HAVING count(*) > 1))
  UNION ALL SELECT 'fact_not_empty', (SELECT count(*) FROM fact_full)
  UNION ALL SELECT 'date_year_present', (SELECT count(*) FROM dim_date WHERE year IS NULL)
  UNION ALL SELECT 'nonpositive_price', (SELECT count(*) FROM dim_product WHERE unit_price <= 0)
  UNION ALL SELECT 'category_not_empty', (SELECT count(*) FROM category_sales)
  UNION ALL SELECT 'high_value_orders',
         (SELECT count(*) FROM fact_full WHERE total_amount >
            (SELECT threshold FROM check_rules WHERE check_name = 'high_value_orders'))),
checks AS (
  SELECT r.position, r.check_name AS "check", r.severity, c.result,
         CASE WHEN (r.expect_op = 'equals' AND c.result = r.expect_value)
                OR (r.expect_op = 'at_least' AND c.result >= r.expect_value)
              THEN 'PASS' ELSE 'FAIL' END AS status,
         CAST(NULL AS VARCHAR) AS error
  FROM check_rules r JOIN counts c ON c.check_name = r.check_name)
"""

RUN_QUALITY_CHECKS_SQL = CHECK_RESULTS_SQL + "SELECT * FROM checks"

QUALITY_SUMMARY_SQL = CHECK_RESULTS_SQL + """
SELECT count(*) AS total, count(*) FILTER (WHERE status = 'PASS') AS passed,
       count(*) FILTER (WHERE status = 'FAIL') AS failed
FROM checks
"""

QUALITY_GATE_SQL = CHECK_RESULTS_SQL + """
SELECT count(*) FILTER (WHERE severity = 'CRITICAL' AND status = 'FAIL') = 0 AS gate_open,
       coalesce(list("check" ORDER BY position) FILTER (WHERE severity = 'CRITICAL' AND status = 'FAIL'),
                []) AS failed_critical
FROM checks
"""

TABLE_COUNTS_CTES = REPORT_CTES + """,
counted AS (
  SELECT 'raw_orders' AS table_name, (SELECT count(*) FROM order_records) AS rows
  UNION ALL SELECT 'raw_products', (SELECT count(*) FROM (SELECT DISTINCT * FROM acc_products))
  UNION ALL SELECT 'raw_customers', (SELECT count(*) FROM (SELECT DISTINCT * FROM acc_customers))
  UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date)
  UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer)
  UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
  UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM fact_full)
  UNION ALL SELECT 'agg_sales_by_category', (SELECT count(*) FROM category_sales)
  UNION ALL SELECT 'agg_sales_by_month', (SELECT count(*) FROM month_sales)
  UNION ALL SELECT 'agg_top_customers', (SELECT count(*) FROM customer_spend))
"""

TABLE_ROW_COUNTS_SQL = TABLE_COUNTS_CTES + "SELECT * FROM counted"

BUILD_WAREHOUSE_SQL = TABLE_COUNTS_CTES + "SELECT * FROM counted WHERE table_name NOT LIKE 'raw_%'"

REFRESH_AGGREGATES_SQL = TABLE_COUNTS_CTES + "SELECT * FROM counted WHERE table_name LIKE 'agg_%'"

DAILY_RUN_SQL = CHECK_RESULTS_SQL + """
SELECT (SELECT count(*) FROM fact_full) AS fact_rows,
       count(*) FILTER (WHERE status = 'FAIL') AS failed,
       count(*) FILTER (WHERE severity = 'CRITICAL' AND status = 'FAIL') = 0 AS gate_open,
       count(*) FILTER (WHERE severity = 'CRITICAL' AND status = 'FAIL') = 0 AS exported
FROM checks
"""

INCREMENTAL_BATCH_LOAD_SQL = REPORT_CTES + """
SELECT fact_sk, order_id, date_sk,
       CASE WHEN cust_batch <= src_batch_id THEN customer_sk END AS customer_sk,
       CASE WHEN prod_batch <= src_batch_id THEN product_sk END AS product_sk,
       quantity, unit_price, discount_pct, total_amount, status
FROM fact_full
"""
