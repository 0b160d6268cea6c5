"""Queries without a fixed result: planted cases, coverage and determinism."""

from __future__ import annotations

from starmart.plans import generate
from starmart.plans.star import Star
from tests.fixtures import customer_rows, order_rows, product_rows, write_folder


def _history_folder(spark, path):
    # Made up for the test: product P1 sells at about 100 for six batches,
    # then one order at 100000 arrives in batch 8.
    orders = []
    for b in range(1, 8):
        orders += order_rows([(f"O{b}", "2024-01-05", "C1", "P1", f"{100 + b}.00", "Delivered")],
                             batch_id=b, source_file=f"orders_{b}.csv")
    orders += order_rows([("O99", "2024-02-05", "C2", "P1", "100000.00", "Delivered")],
                         batch_id=8, source_file="orders_8.csv")
    return write_folder(spark, path, orders=orders, customers=customer_rows(),
                        products=product_rows())


def test_generated_orders_are_deterministic_and_loadable(spark, tmp_path):
    folder = write_folder(spark, str(tmp_path / "gen"))
    star = Star.from_dir(spark, folder)
    first = generate.generate_orders(spark, star, 500)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = generate.generate_orders(spark, star, 500)
        assert first.count() == 500
        assert first.exceptAll(second).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows = first.collect()
    assert len({r.order_id for r in rows}) == 500
    assert {r.customer_id for r in rows} <= {"C1", "C2", "C3"}
    assert {r.product_id for r in rows} <= {"P1", "P2"}
    assert {r.status for r in rows} <= {"Delivered", "Shipped", "Processing", "Cancelled",
                                        "Returned"}
    # The generated records load like delivered ones.
    fed = Star(first, star.customer_feed, star.product_feed)
    assert fed.orders_accepted.count() == 500
