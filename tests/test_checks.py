"""Checks written in SQL, and the reports stored by the batch-by-batch load."""

from __future__ import annotations

import pytest

from starmart.plans import checks, jobs
from starmart.plans.warehouse import Warehouse
from starmart.sources.feeds import Inputs
from starmart.sources.store import TableStore
from tests.fixtures import order_rows, write_folder


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    orders = [(*row[:-3], 1 + i % 2, f"orders_{1 + i % 2}.csv", row[-1]) for i, row in enumerate(order_rows())]
    return write_folder(spark, str(tmp_path_factory.mktemp("checks")), orders=orders)


def test_each_batch_keeps_its_report(spark, folder, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    inputs = Inputs(spark, folder)
    loaded = jobs.run_incremental(spark, inputs, store, stop_after=1)
    first = jobs.stored_quality_history(store).collect()
    loaded += jobs.run_incremental(spark, inputs, store)
    rows = sorted(jobs.stored_quality_history(store).collect())
    assert [r.batch_id for r in rows] == loaded and rows[:1] == first
    facts = [c.result for r in rows for c in r.checks if c.check == "fact_not_empty"]
    assert facts == sorted(facts) and facts[0] < facts[-1] == Warehouse(store).table("fact_orders").count()
    assert all(r.total == len(r.checks) == r.passed + r.failed + len(r.errors) for r in rows)
