"""Work that must stay divided among tasks, however many records and batches arrive."""

from __future__ import annotations

import glob

from starmart.plans import analytics, ingest
from starmart.sources.store import TableStore
from tests.fixtures import order_rows, write_folder


def test_copies_of_orders_are_only_sought_after_the_shuffle(spark, tmp_path):
    rows = order_rows() + order_rows()
    got = analytics.typed_raw_orders(spark, write_folder(spark, str(tmp_path / "in"), orders=rows))
    before = got._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    assert "Aggregate" not in before
    assert got.count() == len({(r.source_file, r.line_no) for r in got.collect()}) == 10


def test_rejected_records_of_many_batches_are_written_by_several_tasks(spark, tmp_path):
    # Made up for the test: one order without an id in each of 60 batches.
    orders = []
    for b in range(60):
        orders += order_rows([("", "2024-01-05", "C1", "P1", "1.00", "Delivered")], batch_id=b,
                             source_file=f"orders_{b}.csv")
    feed = spark.read.parquet(f"{write_folder(spark, str(tmp_path / 'in'), orders=orders)}/order_feed.parquet")
    store = TableStore(spark, str(tmp_path / "store"))
    ingest.quarantine_feed(feed, "orders", store)
    files = glob.glob(f"{store.path('quarantine')}/entity=orders/batch_id=*/part-*.parquet")
    assert len(files) == 60 and len({f.rsplit("/", 1)[1].split("-")[1] for f in files}) > 1
    assert ingest.read_quarantine(store).where("reason = 'order_id'").count() == 60
