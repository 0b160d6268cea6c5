"""Quality checks that users write as SQL queries over the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..schemas import RAW_TABLE
from ..session import new_work_dir
from ..sources.feeds import Inputs
from ..sources.store import TableStore
from .export import dashboard_document, write_document
from .jobs import DASHBOARD, build_warehouse_in
from .quality import enforce_gate
from .warehouse import AGGREGATE_TABLES, MODEL_TABLES, Warehouse

RESULTS = "position int, check string, severity string, result double, status string, error string"


@dataclass(frozen=True)
class SqlCheck:
    """A query returning one number, which must equal or reach ``expected``."""
    name: str
    severity: str
    query: str
    expected: float = 0
    at_least: bool = False

    def passes(self, result: float | None) -> bool:
        if self.at_least:
            if result is None:
                raise ValueError("the query returned NULL")
            return result >= self.expected
        return result == self.expected


WAREHOUSE_CHECKS = [
    SqlCheck("undated_orders", "CRITICAL",
             "SELECT COUNT(*) FROM fact_orders f LEFT JOIN dim_date d ON d.date_sk = f.date_sk "
             "WHERE d.date_sk IS NULL"),
    SqlCheck("average_order", "LOW", "SELECT AVG(total_amount) FROM fact_orders", 1, at_least=True),
    SqlCheck("negative_stock", "HIGH", "SELECT COUNT(*) FROM dim_product WHERE stock_quantity < 0"),
]


def _number(session: SparkSession, query: str) -> float | None:
    rows = session.sql(query).toDF("result").selectExpr("CAST(result AS double)").take(2)
    if len(rows) != 1:
        raise ValueError("the query must return one row")
    return rows[0]["result"]


def check_results(w: Warehouse, checks: Sequence[SqlCheck]) -> DataFrame:
    """One row per check: PASS, FAIL, or ERROR with a message if it gives no number to judge.

    The tables are views of a session of their own, so the names that queries
    use hide no view of the caller's."""
    session = w.store.spark.newSession()
    for name in [*RAW_TABLE.values(), *MODEL_TABLES, *AGGREGATE_TABLES]:
        if w.store.exists(name):
            session.read.parquet(w.store.path(name)).createOrReplaceTempView(name)
    rows = []
    for position, check in enumerate(checks, start=1):
        try:
            result = _number(session, check.query)
            outcome = (result, "PASS" if check.passes(result) else "FAIL", None)
        except Exception as exc:  # whatever stops one check, the others still run
            outcome = (None, "ERROR", f"{type(exc).__name__}: {exc}")
        rows.append((position, check.name, check.severity, *outcome))
    return w.store.spark.createDataFrame(rows, RESULTS)


def export_checked(w: Warehouse, checks: Sequence[SqlCheck]) -> DataFrame:
    """Write the dashboard document unless a CRITICAL check fails.

    Then QualityGateClosed names the failed checks, and all tables stay as they are."""
    results = check_results(w, checks)
    enforce_gate(results)
    stored = {name: w.table(name) for name in AGGREGATE_TABLES}
    write_document(dashboard_document(w.report_inputs(), aggregates=stored), w.store.path(DASHBOARD))
    return results


def run_custom_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and judge it by ``WAREHOUSE_CHECKS``."""
    store = TableStore(spark, new_work_dir(spark, "custom-checks"))
    build_warehouse_in(spark, Inputs(spark, data_dir), store)
    return check_results(Warehouse(store), WAREHOUSE_CHECKS)
