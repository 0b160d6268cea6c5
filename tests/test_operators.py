"""Operators and jobs checked against brute force, round trips and laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions.labels import currency_label
from starmart.functions.numbers import lenient_decimal, lenient_int
from starmart.operators.keys import dense_number
from starmart.plans import approx, jobs, reports
from starmart.plans.star import Star
from tests.fixtures import (CHECK_RULES, RULES_SCHEMA, customer_rows, order_rows,
                            product_rows, write_folder)


def test_dense_number_matches_brute_force_for_any_partitioning(spark):
    rows = [(b, ln, f"f{b}") for b in (3, 1, 2) for ln in (7, 2, 5, 9)]
    df = spark.createDataFrame(rows, "batch_id bigint, line_no bigint, source_file string")
    expected = {r: i + 11 for i, r in enumerate(sorted(rows))}
    for parts in (1, 3, 7):
        blocks = [F.col("batch_id"), F.floor(F.col("line_no") / 4)]
        got = dense_number(df.repartition(parts), ["batch_id", "line_no", "source_file"],
                           blocks, "k", start=10).collect()
        assert {(r.batch_id, r.line_no, r.source_file): r.k for r in got} == expected


def test_lenient_numbers(spark):
    texts = ["12abc", "abc", "", "NaN", " 3.5", "-1.005", "1e3x", "2.7", "-2.7", None, "two"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.d, r.i) for r in df.select(lenient_decimal("t").alias("d"),
                                         lenient_int("t").alias("i")).collect()]
    dec = [None if d is None else str(d) for d, _ in got]
    assert dec == ["12.00", "0.00", "0.00", "0.00", "3.50", "-1.01", "1000.00", "2.70",
                   "-2.70", None, "0.00"]
    assert [i for _, i in got] == [12, 0, 0, 0, 3, -1, 1000, 2, -2, None, 0]


# Landing records below are made up for the tests: a reordered header with a
# byte-order mark, quoted commas, doubled quotes, a line break inside quotes,
# records of the wrong width and an unterminated quote.
LANDING = [
    ("orders_9.csv", 1, "﻿customer_id,order_id,product_id,total_amount,order_date"),
    ("orders_9.csv", 2, 'C1,O1,P1,10.00,2024-01-01'),
    ("orders_9.csv", 3, 'C1,"O2","P1","1,5",2024-01-02'),
    ("orders_9.csv", 4, 'C2,"O""3",P1,"7\n5",2024-01-03'),
    ("orders_9.csv", 5, 'C2,O4,P1,5.00'),
    ("orders_9.csv", 6, 'C2,O5,P1,5.00,2024-01-04,extra'),
    ("orders_9.csv", 7, 'C2,"O6,P1,5.00,2024-01-05'),
    ("orders_9.csv", 8, 'C3,O7,P1, ,2024-01-06'),
]


def test_currency_labels(spark):
    labels = {"13445290.00": "₹1.34 Cr", "10000000": "₹1.00 Cr", "9999999": "₹100.0 L", "1740000": "₹17.4 L",
              "100000": "₹1.0 L", "99999.99": "₹99,999.99", "48990": "₹48,990", "1234.50": "₹1,234.5",
              "0": "₹0", "-50.25": "₹-50.25", None: None}
    values = spark.createDataFrame([(v,) for v in labels], "v string")
    got = values.select("v", currency_label(F.col("v").cast("decimal(28,2)")).alias("label")).collect()
    assert {r.v: r.label for r in got} == labels


def _rules_df(spark, rules=CHECK_RULES):
    return spark.createDataFrame(rules, RULES_SCHEMA)


def test_empty_fact_closes_gate_and_skips_export(spark, tmp_path):
    folder = write_folder(spark, str(tmp_path / "empty"), orders=[])
    r = jobs.daily_run(spark, folder).first()
    assert (r.fact_rows, r.gate_open, r.exported) == (0, False, False)
    k = reports.kpis(spark, folder).first()
    assert tuple(k) == (0, None, None, 0)
    g = jobs.quality_gate(spark, folder).first()
    assert list(g.failed_critical) == ["fact_not_empty"]


def test_batch_loop_resumes_and_matches_as_of_fact(spark, tmp_path):
    from starmart.sources.feeds import Inputs
    from starmart.sources.store import TableStore
    # Second batch: customer C9 arrives, O1 comes back cancelled, new order O10.
    orders = order_rows() + order_rows(
        [("O1", "2024-01-07", "C1", "P1", "1.00", "Cancelled"),
         ("O10", "2024-04-01", "C9", "P1", "5.00", "Delivered")],
        batch_id=2, source_file="orders_2.csv")
    customers = customer_rows() + customer_rows([("C9", "Cy")], batch_id=2,
                                                 source_file="customers_2.csv")
    folder = write_folder(spark, str(tmp_path / "two"), orders=orders, customers=customers,
                          products=product_rows())
    store = TableStore(spark, str(tmp_path / "wh"))
    inputs = Inputs(spark, folder)
    assert jobs.run_incremental(spark, inputs, store, stop_after=1) == [1]
    assert jobs.run_incremental(spark, inputs, store) == [2]
    assert jobs.run_incremental(spark, inputs, store) == []
    got = jobs.Warehouse(store).table("fact_orders")
    want = Star.from_dir(spark, folder).fact_full(as_of_batch=True).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    facts = {r.order_id: r for r in got.collect()}
    assert len(facts) == 9
    assert facts["O3"].customer_sk is None
    assert facts["O10"].customer_sk == 4
    assert str(facts["O1"].total_amount) == "100.00"


def test_approx_results_within_bounds(spark):
    folder = "/".join([__import__("os").environ["TEST_DATA_DIR"], "sf0.01"])
    r = reports.ReportInputs.from_dir(spark, folder)
    spend = sorted(x.total_spent for x in reports.customer_spend(r).collect())
    n = len(spend)
    for row in approx.approx_spend_quantiles(spark, folder).collect():
        target = -(-int(row.p * 1000) * n // 1000)
        positions = [i + 1 for i, v in enumerate(spend) if v == row.value]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
    fact = r.fact.filter(F.col("date_sk").isNotNull()).join(
        r.dim_customer.select("customer_id"), "customer_id", "left_semi")
    exact = {x.ym: x.n for x in fact.groupBy(
        F.format_string("%04d-%02d", F.floor(F.col("date_sk") / 10000).cast("int"),
                        (F.floor(F.col("date_sk") / 100) % 100).cast("int")).alias("ym"))
        .agg(F.countDistinct("customer_id").alias("n")).collect()}
    est = {x.year_month: x.customers
           for x in approx.approx_distinct_customers_by_month(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_report_plans_have_no_python_udfs(spark):
    folder = "/".join([__import__("os").environ["TEST_DATA_DIR"], "sf0.001"])
    for q in (reports.sales_by_category, reports.kpis, reports.customer_rank,
              jobs.build_fact_orders):
        plan = q(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_fact_csv_round_trip(spark, tmp_path):
    folder = write_folder(spark, str(tmp_path / "csv"))
    back = {r.order_id: r for r in jobs.export_fact_csv(spark, folder).collect()}
    fact = {r.order_id: r for r in Star.from_dir(spark, folder).fact_orders.collect()}
    assert set(back) == set(fact)
    for oid, r in fact.items():
        b = back[oid]
        assert b.total_amount == str(r.total_amount)
        assert (b.customer_sk or None) == (None if r.customer_sk is None else str(r.customer_sk))
        assert b.status == r.status or (b.status in (None, "") and r.status == "")


def test_salted_lookup_equals_plain_join(spark):
    from starmart.operators.joins import salted_lookup
    # One hot key (k1) holding most rows, a rare key, a key missing from the
    # dimension and a NULL key.
    big_rows = [(f"r{i}", "k1") for i in range(40)] + [("r40", "k2"), ("r41", "k9"),
                                                       ("r42", None)]
    big = spark.createDataFrame(big_rows, "row_id string, k string")
    dim = spark.createDataFrame([("k1", 1), ("k2", 2), ("k3", 3)], "k string, sk int")
    got = salted_lookup(big, dim, "k", "row_id", "left", hot_rows=10, salts=4)
    want = big.join(dim, "k", "left")
    assert got.count() == 43
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*want.columns)).count() == 0


def test_lookup_in_a_large_dimension_computes_the_rows_once(spark):
    from starmart.operators.joins import lookup
    big = spark.createDataFrame([(f"r{i}", k) for i, k in enumerate(["k1", "k1", "k2", "k9", None, None])],
                                "row_id string, k string")
    dim = spark.createDataFrame([("k1", 1), ("k2", 2), ("k3", 3), (None, 4)], "k string, sk int")
    got = lookup(big, dim, "k", "row_id", max_broadcast_rows=1)
    assert sorted((r.row_id, r.k, r.sk) for r in got.collect()) == [
        ("r0", "k1", 1), ("r1", "k1", 1), ("r2", "k2", 2), ("r3", "k9", None), ("r4", None, None), ("r5", None, None)]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD [row_id") == 1


def test_numbering_the_fact_does_not_repeat_its_lookups(spark, tmp_path):
    star = Star.from_dir(spark, write_folder(spark, str(tmp_path / "once")))

    def reads(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter")

    assert reads(star.fact_orders) == reads(star.kept_with_masters) == 2
    assert sorted(r.fact_sk for r in star.fact_orders.collect()) == list(range(1, 9))


def test_date_of_key_takes_early_years(spark):
    from starmart.functions.dates import date_of_key
    keys = spark.createDataFrame([(240105,), (20240229,), (None,)], "k int")
    assert [str(r[0]) for r in keys.select(date_of_key("k")).collect()] == ["0024-01-05", "2024-02-29", "None"]
