"""The stored warehouse: insert-only dimensions and fact, refreshed aggregates.

Tables live as Parquet folders in a :class:`TableStore`. Dimensions and the
fact are only ever appended to: a new natural key gets the next surrogate key
after the stored maximum, a stored row is never changed, unless the batch that
brought it is delivered again (:meth:`Warehouse.correct_orders`). Dimensions are
written before the fact, so the fact's key lookups read the stored dimensions; a
failed run is repaired by running it again.

The fact is partitioned by groups of batches, since a folder for each of many
small batches takes longer to write than its rows. Sums per group
(``sales_by_batches``) are kept beside it, so that a refresh of the aggregates
reads only the groups that changed and adds up the small sums of all others.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import (AGG_SALES_BY_CATEGORY, AGG_SALES_BY_MONTH, AGG_TOP_CUSTOMERS,
                       DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT_ORDERS, ORIGIN_COLUMNS)
from ..operators.concurrent import run_all
from ..operators.joins import lookup, without_stored
from ..sources.store import TableStore, written_once
from .ingest import read_raw
from .reports import ReportInputs, category_sales, customer_spend, month_sales
from .star import (DIM_CUSTOMER_COLUMNS, DIM_DATE_COLUMNS, DIM_PRODUCT_COLUMNS,
                   FACT_COLUMNS, dim_date_rows, first_records, is_fact_candidate,
                   number_by_arrival, typed_order_columns)
from ..functions.numbers import MONEY, strict_decimal

STORED_SCHEMAS = {
    "dim_customer": f"{DIM_CUSTOMER}, {ORIGIN_COLUMNS}",
    "dim_product": f"{DIM_PRODUCT}, {ORIGIN_COLUMNS}",
    "dim_date": DIM_DATE,
    "fact_orders": f"{FACT_ORDERS}, {ORIGIN_COLUMNS}, src_batches bigint",
    "agg_sales_by_category": AGG_SALES_BY_CATEGORY,
    "agg_sales_by_month": AGG_SALES_BY_MONTH,
    "agg_top_customers": AGG_TOP_CUSTOMERS,
}
SALES_BY_BATCHES = "sales_by_batches"
SALES_BY_BATCHES_SCHEMA = ("product_sk bigint, date_sk int, customer_sk bigint, total_amount decimal(28,2), "
                           "orders bigint, src_batches bigint")
PUBLIC_COLUMNS = {
    "dim_customer": DIM_CUSTOMER_COLUMNS,
    "dim_product": DIM_PRODUCT_COLUMNS,
    "dim_date": DIM_DATE_COLUMNS,
    "fact_orders": FACT_COLUMNS,
}
FACT_STORED = [*FACT_COLUMNS, "src_line_no", "src_file", "src_batch_id", "src_batches"]
GROUPED_BATCHES = 50  # batches that share a folder of the fact
BLOCK_LINES = 1 << 17  # lines of each of these batches that one task numbers and writes
MODEL_TABLES = ["dim_date", "dim_customer", "dim_product", "fact_orders"]
AGGREGATE_TABLES = ["agg_sales_by_category", "agg_sales_by_month", "agg_top_customers"]
RAW_TABLES = {"raw_orders": "orders", "raw_products": "products", "raw_customers": "customers"}


def with_group(rows: DataFrame) -> DataFrame:
    """``rows`` with the group of their batch (src_batches), by which the fact is partitioned."""
    return rows.withColumn("src_batches", F.floor(F.col("src_batch_id") / GROUPED_BATCHES))


def _groups(batches: Iterable[int]) -> list[int]:
    return sorted({b // GROUPED_BATCHES for b in batches})


def _max_key(df: DataFrame, col: str) -> DataFrame:
    """One-row frame (_start) with the largest stored key, NULL when empty."""
    return df.agg(F.max(col).alias("_start"))


class Warehouse:
    """Operations on the warehouse tables of one store."""

    def __init__(self, store: TableStore):
        self.store = store

    # -- reading ------------------------------------------------------------------
    def stored(self, name: str) -> DataFrame:
        """A warehouse table with lineage columns; empty if not written yet."""
        return self.store.read(name, STORED_SCHEMAS[name])

    def table(self, name: str) -> DataFrame:
        """A table as reports see it (lineage columns dropped)."""
        if name in RAW_TABLES:
            return read_raw(self.store, RAW_TABLES[name])
        df = self.stored(name)
        return df.select(*PUBLIC_COLUMNS[name]) if name in PUBLIC_COLUMNS else df

    def require(self, name: str) -> DataFrame:
        """Like :meth:`table` but a table never written is an error."""
        if not self.store.exists(name):
            raise FileNotFoundError(f"table {name} has not been written")
        return self.table(name)

    def raw(self, entity: str, batch_id: int | None = None) -> DataFrame:
        df = read_raw(self.store, entity)
        return df if batch_id is None else df.filter(F.col("batch_id") == batch_id)

    def report_inputs(self) -> ReportInputs:
        return ReportInputs(self.table("fact_orders"), self.table("dim_customer"),
                            self.table("dim_product"), self.table("dim_date"),
                            "customer_sk", "product_sk")

    # -- insert-only extension ----------------------------------------------------------
    def _not_stored(self, new: DataFrame, name: str, key: str, arrived: DataFrame) -> DataFrame:
        """The rows of ``new`` whose key the table does not have yet."""
        return without_stored(new, self.stored(name), key, arrived) if self.store.exists(name) else new

    def extend_dim_customer(self, customers: DataFrame) -> None:
        """Append customers whose id is not stored yet, numbered after the
        stored maximum in the arrival order of their first records."""
        stored = self.stored("dim_customer")
        new = self._not_stored(first_records(customers, "customer_id"), "dim_customer", "customer_id", customers)
        numbered = number_by_arrival(new, "customer_sk", _max_key(stored, "customer_sk"))
        self.store.append(numbered.select(*DIM_CUSTOMER_COLUMNS, "src_batch_id",
                                          "src_line_no", "src_file"), "dim_customer")

    def extend_dim_product(self, products: DataFrame) -> None:
        """Append new product ids with a typed price; stock is dropped."""
        stored = self.stored("dim_product")
        new = (self._not_stored(first_records(products, "product_id"), "dim_product", "product_id", products)
               .withColumn("unit_price", strict_decimal("unit_price", MONEY)))
        numbered = number_by_arrival(new, "product_sk", _max_key(stored, "product_sk"))
        self.store.append(numbered.select(*DIM_PRODUCT_COLUMNS, "src_batch_id",
                                          "src_line_no", "src_file"), "dim_product")

    def extend_dim_date(self, orders: DataFrame) -> None:
        """Append valid order dates not stored yet."""
        new = dim_date_rows(orders).join(self.stored("dim_date").select("date_sk"),
                                         "date_sk", "left_anti")
        self.store.append(new.select(*DIM_DATE_COLUMNS), "dim_date")

    def _first_orders(self, orders: DataFrame) -> DataFrame:
        """The first non-cancelled record of each order id."""
        return first_records(orders.filter(is_fact_candidate()), "order_id")

    def _keyed_orders(self, records: DataFrame, together: Iterable[int] = ()) -> DataFrame:
        """Typed fact rows, but for fact_sk, with keys looked up in the stored dimensions.

        A master record of a batch in ``together`` is unknown to orders of lower batches."""
        rows = records.select("order_id", "customer_id", "product_id", *typed_order_columns(),
                              "status", "src_batch_id", "src_line_no", "src_file")
        together = list(together)
        for table, name, key in (("dim_customer", "customer_id", "customer_sk"),
                                 ("dim_product", "product_id", "product_sk")):
            dim = self.stored(table)
            if len(together) < 2:
                rows = lookup(rows, dim.select(name, key), name, "order_id")
                continue
            since = F.when(F.col("src_batch_id").isin(together), F.col("src_batch_id")).alias("_since")
            known = F.col("_since").isNull() | (F.col("_since") <= F.col("src_batch_id"))
            rows = (lookup(rows, dim.select(name, key, since), name, "order_id")
                    .withColumn(key, F.when(known, F.col(key))).drop("_since"))
        return rows

    def extend_fact(self, orders: DataFrame, together: Iterable[int] = ()) -> None:
        """Append the first non-cancelled record of each order id not stored yet.

        ``together`` names batches whose master records were added in one go, though
        their orders are to be keyed as if the batches had come one after another."""
        stored = self.stored("fact_orders")
        new = self._not_stored(self._first_orders(orders), "fact_orders", "order_id", orders)
        # Numbering reads its input twice: once per block of lines, once per row.
        keyed = with_group(written_once(self._keyed_orders(new, together), "new-orders"))
        # Numbering gathers the groups of batches as well, so each is written as few files.
        numbered = number_by_arrival(keyed, "fact_sk", _max_key(stored, "fact_sk"), BLOCK_LINES, "src_batches")
        (numbered.select(*FACT_STORED).write.mode("append").partitionBy("src_batches")
         .parquet(self.store.path("fact_orders")))

    def correct_orders(self, batches: Iterable[int]) -> None:
        """Bring the fact and the aggregates in line with the raw orders after
        ``batches`` were delivered again.

        Only orders that such a batch had brought or brings now are looked at:
        each gets the first record that remains of it, or goes if none does. An
        order that stays keeps its fact_sk. Repeating a correction changes
        nothing. Dates and masters stay in the dimensions."""
        batches = list(batches)
        stored, raw = self.stored("fact_orders"), self.raw("orders")
        self.extend_dim_date(raw.where(F.col("batch_id").isin(batches)))
        again = written_once(
            stored.where(F.col("src_batches").isin(_groups(batches)) & F.col("src_batch_id").isin(batches))
            .select("order_id")
            .union(raw.where(F.col("batch_id").isin(batches)).select("order_id")).distinct(), "touched-orders")
        before = written_once(stored.join(again, "order_id", "left_semi")
                              .select("order_id", "fact_sk", F.col("src_batch_id").alias("old_batch")), "old-orders")
        kept = self._keyed_orders(self._first_orders(raw.join(again, "order_id", "left_semi")))
        kept = written_once(kept.join(before.drop("old_batch"), "order_id", "left"), "corrected-orders")
        added = number_by_arrival(kept.where("fact_sk is null").drop("fact_sk"), "fact_sk",
                                  _max_key(stored, "fact_sk"))
        columns = [c for c in FACT_STORED if c != "src_batches"]
        corrected = with_group(kept.where("fact_sk is not null").select(*columns).union(added.select(*columns)))
        changed = {r[0] for r in before.select("old_batch").union(kept.select("src_batch_id")).distinct().collect()}
        groups = _groups(changed)
        others = stored.where(F.col("src_batches").isin(groups)).join(again, "order_id", "left_anti")
        rows = written_once(others.select(*FACT_STORED).union(corrected), "corrected-batches")
        written = self.store.replace_partitions(rows, "fact_orders", "src_batches")
        self.store.empty_partitions("fact_orders", "src_batches", set(groups) - written)
        self.refresh_aggregates(changed)

    def build(self, batch_id: int | None = None) -> None:
        """Extend dimensions, then the fact, from the raw tables (all batches,
        or one), then refresh the aggregates."""
        orders = self.raw("orders", batch_id)
        run_all([lambda: self.extend_dim_date(orders),
                 lambda: self.extend_dim_customer(self.raw("customers", batch_id)),
                 lambda: self.extend_dim_product(self.raw("products", batch_id))])
        self.extend_fact(orders)
        self.refresh_aggregates(None if batch_id is None else [batch_id])

    def sum_batches(self, batches: Iterable[int] | None = None) -> None:
        """Store the sums of the fact per product, date and customer for the groups
        of ``batches`` (all if None).

        The first call sums all groups, so that later ones can add to them."""
        fact = self.stored("fact_orders")
        groups = _groups(batches) if batches is not None and self.store.exists(SALES_BY_BATCHES) else None
        if groups is not None:
            fact = fact.where(F.col("src_batches").isin(groups))
        keys = ["product_sk", "date_sk", "customer_sk"]
        sums = fact.groupingSets([["src_batches", k] for k in keys], "src_batches", *keys).agg(
            F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"), F.count("*").alias("orders"))
        written = self.store.replace_partitions(sums, SALES_BY_BATCHES, "src_batches")
        self.store.empty_partitions(SALES_BY_BATCHES, "src_batches", set(groups or []) - written)

    def refresh_aggregates(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Overwrite the three aggregate tables; returns rows written per table.

        ``batches`` names the only batches whose orders changed since the last
        refresh; None reads the whole fact. Sums per group of batches are kept from the
        first refresh of single batches on."""
        r = self.report_inputs()
        if batches is not None or self.store.exists(SALES_BY_BATCHES):
            self.sum_batches(batches)
            # A sum stands under one of the three keys and has NULL for the others,
            # which match no dimension row.
            r = replace(r, fact=self.store.read(SALES_BY_BATCHES, SALES_BY_BATCHES_SCHEMA))
        run_all([lambda: self.store.overwrite(category_sales(r), "agg_sales_by_category"),
                 lambda: self.store.overwrite(month_sales(r), "agg_sales_by_month"),
                 lambda: self.store.overwrite(customer_spend(r), "agg_top_customers")])
        return self.row_counts(AGGREGATE_TABLES)

    def row_counts(self, names: list[str]) -> DataFrame:
        """Row count of each named table, as (table_name, rows)."""
        parts = [self.table(n).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(n).alias("table_name"), "rows") for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
