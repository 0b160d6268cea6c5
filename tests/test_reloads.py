"""Reloaded batches, landed files, single scans, the gate and further checks.

All records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from starmart.plans import analytics, jobs, reports
from starmart.plans.ingest import (batch_counts, distinct_raw_records, load_feed, read_quarantine, read_raw,
                                    record_outcomes)
from starmart.plans.warehouse import AGGREGATE_TABLES, Warehouse
from starmart.sources.feeds import Inputs
from starmart.sources.store import TableStore
from tests.fixtures import (CUSTOMERS, PRODUCTS, customer_rows, product_rows, LANDING_SCHEMA, ORDER_SCHEMA, order_rows,
                            write_folder)

GOOD = ("O1", "2024-01-05", "C1", "P1", "100.00", "Delivered")
BAD = ("O2", "2024-01-05", "C1", "P1", " ", "Delivered")


def ids(df):
    return sorted((r.batch_id, r.source_file, r.line_no) for r in df.collect())


def test_a_reloaded_batch_holds_only_its_new_delivery(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))

    def load(*orders):
        feed = spark.createDataFrame(order_rows(orders), ORDER_SCHEMA)
        return [(r.batch_id, r.loaded, r.skipped) for r in load_feed(feed, "orders", store).collect()]

    load_feed(spark.createDataFrame(order_rows([GOOD], 2, "other.csv"), ORDER_SCHEMA), "orders", store)
    assert load(GOOD, BAD) == [(1, 1, 1)]
    assert load(BAD, BAD) == [(1, 0, 2)]
    assert ids(read_raw(store, "orders")) == [(2, "other.csv", 2)]
    assert len(ids(read_quarantine(store))) == 2
    assert load(GOOD, GOOD, GOOD) == [(1, 3, 0)]
    assert len(ids(read_raw(store, "orders"))) == 4
    assert ids(read_quarantine(store)) == []


def test_many_small_batches_are_written_by_many_tasks(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    rows = [r for b in range(1, 41) for r in 2 * order_rows([GOOD, BAD], b, f"orders_{b}.csv")]
    loads = load_feed(spark.createDataFrame(rows, ORDER_SCHEMA), "orders", store).collect()
    assert sorted((r.batch_id, r.loaded, r.skipped) for r in loads) == [(b, 1, 1) for b in range(1, 41)]
    files = list((tmp_path / "wh" / "raw_orders").glob("batch_id=*/*.parquet"))
    assert len(files) == 40
    assert len({f.name.split("-")[1] for f in files}) > 1


def test_counting_records_does_not_shuffle_their_fields(spark):
    rows = [("O1", None, "P1"), ("O1", None, "P1"), ("O1", "P1", None), ("O2", "C1", "P1")]
    feed = spark.createDataFrame([(*r, "5", 1, "a.csv", 2) for r in rows],
                                 "order_id string, customer_id string, product_id string, total_amount string, "
                                 "batch_id long, source_file string, line_no long")
    got = batch_counts(record_outcomes(feed, "orders"), "raw_orders")
    assert [tuple(r) for r in got.collect()] == [("raw_orders", 1, 1, 2)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(batch_id" in plan and "Exchange hashpartitioning(order_id" not in plan


def test_equal_records_are_counted_after_one_shuffle(spark, tmp_path):
    orders = 2 * order_rows([GOOD, GOOD, BAD]) + order_rows([GOOD], 2, "orders_2.csv")
    got = distinct_raw_records(spark, write_folder(spark, str(tmp_path / "equal"), orders=orders))
    assert [(r.order_id, r.records) for r in got.collect()] == [("O1", 3)]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan
    final = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning") == 1


HEADER = "order_id,customer_id,product_id,total_amount"


def landed(spark, files):
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_folder(spark, str(tmp_path_factory.mktemp("reloads")))


def scans(df, column):
    """Scans of files whose schema has ``column`` in the plan as first laid out."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return len([x for x in re.findall(r"ReadSchema: \S+", plan) if column in x])


@pytest.mark.parametrize("query", [reports.kpis, analytics.orphan_revenue_reconciliation])
def test_orders_are_scanned_once(spark, folder, query):
    assert scans(query(spark, folder), "total_amount") == 1


def test_recency_over_known_and_unknown_customers(spark, folder):
    got = {r.customer_id: (str(r.last_order_date), r.recency_days, r.frequency)
           for r in analytics.customer_recency_frequency_value(spark, folder).collect()}
    assert got == {"C1": ("2024-12-31", 0, 3), "C2": ("2024-12-31", 0, 2), "C3": ("2024-12-31", 0, 2)}


def tables(store):
    """The fact without its keys and the aggregates, as sorted rows."""
    w = Warehouse(store)
    fact = w.table("fact_orders").drop("fact_sk")
    return [sorted((tuple(r) for r in df.collect()), key=repr)
            for df in (fact, *(w.table(t) for t in AGGREGATE_TABLES))]


def test_corrections_give_the_tables_of_a_new_build(spark, tmp_path):
    def order(key, total, status="Delivered", day="2024-01-05"):
        return (key, day, "C1", "P1", total, status)

    def feed(batches):
        rows = [r for b, orders in batches.items() for r in order_rows(orders, b, f"orders_{b}.csv")]
        return spark.createDataFrame(rows, ORDER_SCHEMA)

    first = {1: [order("O1", "1"), order("O2", "2"), order("O3", " ")],
             2: [order("O1", "10"), order("O3", "30"), order("O4", "40")],
             3: [order("O2", "200"), order("O5", "500", day="2024-02-01")]}
    # O1 is lost from batch 1, O3 is now accepted there, O4 is cancelled, batch 3 comes without records.
    corrected = {1: [order("O2", "3"), order("O3", "5")], 2: [order("O1", "11"), order("O4", "40", "Cancelled")]}
    masters = {"customers": customer_rows(CUSTOMERS), "products": product_rows(PRODUCTS)}
    stores = []
    for name, batches in (("a", [1, 2, 3]), ("b", [3, 1, 2]), ("new", None)):
        folder = write_folder(spark, str(tmp_path / name / "data"), orders=[], **masters)
        store = TableStore(spark, str(tmp_path / name / "wh"))
        stores.append(store)
        load_feed(feed(first if batches else corrected), "orders", store)
        jobs.ingest_all(Inputs(spark, folder), store)
        Warehouse(store).build()
        keys = {r.order_id: r.fact_sk for r in Warehouse(store).table("fact_orders").collect()}
        for b in batches or []:
            jobs.reload_orders(feed({b: corrected.get(b, [])}), store, [b])
        if batches:
            after = {r.order_id: r.fact_sk for r in Warehouse(store).table("fact_orders").collect()}
            assert after["O2"] == keys["O2"] and len(set(after.values())) == len(after)
    want = tables(stores[2])
    assert [r[0] for r in want[0]] == ["O1", "O2", "O3"]
    assert tables(stores[0]) == want and tables(stores[1]) == want
    assert spark.read.parquet(stores[0].path("raw_orders")).count() == 4
    jobs.reload_orders(feed(corrected), stores[0], [3])
    assert tables(stores[0]) == want
