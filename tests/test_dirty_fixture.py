"""End-to-end expectations on the small dirty fixture."""

from __future__ import annotations

import decimal

import pytest

from starmart.plans import analytics, ingest, jobs, reports
from tests.fixtures import write_folder

D = decimal.Decimal


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_folder(spark, str(tmp_path_factory.mktemp("dirty")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ingest_counts(spark, folder):
    got = {(r.table_name, r.batch_id): (r.loaded, r.skipped)
           for r in ingest.ingest_summary(spark, folder).collect()}
    assert got == {("raw_orders", 1): (10, 2), ("raw_customers", 1): (4, 1),
                   ("raw_products", 1): (3, 1)}


def test_quarantine_reasons(spark, folder):
    got = rows(ingest.quarantine_rejected_rows(spark, folder), "entity", "line_no", "reason")
    assert got == [("customers", 6, "customer_name"), ("orders", 12, "order_id"),
                   ("orders", 13, "total_amount"), ("products", 5, "product_id")]


def test_reloading_a_batch_changes_nothing(spark, folder, tmp_path):
    from starmart.plans.ingest import load_feed, read_raw
    from starmart.sources.feeds import read_input
    from starmart.sources.store import TableStore
    store = TableStore(spark, str(tmp_path / "wh"))
    feed = read_input(spark, folder, "order_feed")
    load_feed(feed, "orders", store)
    first = rows(read_raw(store, "orders").drop("ingested_at"), "order_id", "line_no")
    load_feed(feed.union(feed), "orders", store)
    assert rows(read_raw(store, "orders").drop("ingested_at"), "order_id", "line_no") == first
    assert len(first) == 10


def test_table_sizes(spark, folder):
    got = {r.table_name: r.rows for r in jobs.table_row_counts(spark, folder).collect()}
    assert got["dim_customer"] == 3
    assert got["dim_product"] == 2
    assert got["dim_date"] == 5
    assert got["fact_orders"] == 8
    assert got["raw_orders"] == 10


def test_kpis(spark, folder):
    r = reports.kpis(spark, folder).collect()
    assert [tuple(x) for x in r] == [(8, D("400215.02"), D("50026.88"), 3)]


def test_categories_round_half_away(spark, folder):
    got = rows(reports.sales_by_category(spark, folder), "category", "total_revenue",
               "total_orders", "avg_order_value")
    assert got == [("Furniture", D("400160.02"), 4, D("100040.01")),
                   ("Stationery", D("35.00"), 3, D("11.67"))]


def test_months(spark, folder):
    got = rows(reports.sales_by_month(spark, folder), "year_month", "total_revenue",
               "total_orders")
    assert got == [("2024-01", D("100.00"), 1), ("2024-03", D("90.01"), 3),
                   ("2024-12", D("399995.01"), 3)]


def test_customers(spark, folder):
    got = rows(reports.customer_spend_report(spark, folder), "customer_id", "customer_name",
               "total_spent", "order_count")
    assert got == [("C1", "Ann", D("200130.01"), 3), ("C2", "Bo", D("200060.01"), 2),
                   ("C3", "Bo", D("15.00"), 2)]


def test_statuses(spark, folder):
    got = dict(rows(reports.status_distribution(spark, folder), "status", "count"))
    assert got == {"Delivered": 3, "Shipped": 2, "": 1, "Returned": 1, "cancelled": 1}


def test_quality_rules_and_gate(spark, folder):
    res = jobs.run_quality_checks(spark, folder).orderBy("position").collect()
    assert [r.result for r in res] == [0, 1, 1, 1, 0, 8, 0, 1, 2, 1]
    assert [r.status for r in res].count("PASS") == 5
    assert all(r.error is None for r in res)
    gate = jobs.quality_gate(spark, folder).first()
    assert gate.gate_open is True and list(gate.failed_critical) == []


def test_orphans_and_reconciliation(spark, folder):
    got = rows(analytics.orphan_facts(spark, folder), "order_id", "missing")
    assert got == [("O3", "customer"), ("O4", "product")]
    r = analytics.orphan_revenue_reconciliation(spark, folder).first()
    assert r.difference == 0
    assert r.total_revenue == r.category_revenue + r.orphan_revenue


def test_high_value_threshold_is_strict(spark, folder):
    assert rows(analytics.high_value_orders(spark, folder), "order_id") == [("O8",)]


def test_daily_run_exports_when_open(spark, folder):
    r = jobs.daily_run(spark, folder).first()
    assert (r.fact_rows, r.failed, r.gate_open, r.exported) == (8, 5, True, True)


def test_dashboard_document_order(spark, folder):
    doc = jobs.dashboard_export(spark, folder).first()
    assert [c.category for c in doc.sales_by_category] == ["Furniture", "Stationery"]
    assert [m.year_month for m in doc.sales_by_month] == ["2024-01", "2024-03", "2024-12"]
    assert [c.customer_name for c in doc.top_customers] == ["Ann", "Bo", "Bo"]
    assert doc.status_distribution[0].status == "Delivered"
    assert doc.kpis.total_orders == 8
