"""The star schema as DataFrame plans over the three feeds.

``Star`` builds, lazily, the accepted raw records, the three dimensions and
the order fact exactly as the stored warehouse holds them after a full load.
Report queries use it directly, so a report runs as one Spark plan from the
feeds without staging tables.

Rules of the model:
  * a record is accepted when its required fields are not blank;
  * dimensions and fact are insert-only: the first record of each natural
    key in arrival order (batch, then line) wins and is never updated;
  * the fact skips records whose status is NULL or exactly 'Cancelled'
    before choosing the first record, so a cancelled first version lets a
    later one in and a later cancellation removes nothing;
  * unknown customers and products leave a NULL key; the order stays;
  * numbers are read leniently (numeric prefix, else 0; NULL stays NULL).
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import calendar_columns, date_key, parse_order_date
from ..functions.numbers import MONEY, lenient_decimal, lenient_int, strict_decimal
from ..operators.dedup import distinct_records, first_per_key
from ..operators.joins import lookup
from ..operators.keys import BLOCK_LINES, arrival_blocks, dense_number
from ..operators.validate import accepted
from ..schemas import (ARRIVAL_ORDER, CUSTOMER_FIELDS, LOAD_COLUMNS, ORDER_FIELDS,
                       PRODUCT_FIELDS, REQUIRED_FIELDS)
from ..sources.feeds import Inputs

DIM_CUSTOMER_COLUMNS = ["customer_sk", "customer_id", "customer_name", "city", "state",
                        "email", "signup_date"]
DIM_PRODUCT_COLUMNS = ["product_sk", "product_id", "product_name", "category",
                       "unit_price", "supplier"]
DIM_DATE_COLUMNS = ["date_sk", "full_date", "year", "quarter", "month", "month_name",
                    "day", "weekday"]
FACT_COLUMNS = ["fact_sk", "order_id", "date_sk", "customer_sk", "product_sk", "quantity",
                "unit_price", "discount_pct", "total_amount", "status"]


def typed_order_columns() -> list:
    """Lenient casts and the date key of a raw order record."""
    return [
        date_key(parse_order_date("order_date")).alias("date_sk"),
        lenient_int("quantity").alias("quantity"),
        lenient_decimal("unit_price", MONEY).alias("unit_price"),
        lenient_decimal("discount_pct", MONEY).alias("discount_pct"),
        lenient_decimal("total_amount", MONEY).alias("total_amount"),
    ]


def is_fact_candidate(status_col: str = "status"):
    """Status filter of the fact: NULL and exactly 'Cancelled' are skipped."""
    s = F.col(status_col)
    return s.isNotNull() & (s != F.lit("Cancelled"))


def first_records(df: DataFrame, key: str) -> DataFrame:
    """First record of each key in arrival order, with its position kept as
    src_batch_id / src_line_no / src_file."""
    return (first_per_key(df, [key], ARRIVAL_ORDER)
            .withColumnRenamed("batch_id", "src_batch_id")
            .withColumnRenamed("line_no", "src_line_no")
            .withColumnRenamed("source_file", "src_file"))


def number_by_arrival(df: DataFrame, out: str, start: int | DataFrame = 0,
                      block_lines: int = BLOCK_LINES, gather: str | None = None) -> DataFrame:
    """Dense keys start+1, ... in the arrival order of src_batch_id / src_line_no.

    ``gather`` names a column that groups whole batches, to bring the same lines
    of a group's batches into one task."""
    return dense_number(df, ["src_batch_id", "src_line_no", "src_file"],
                        arrival_blocks("src_batch_id", "src_line_no", block_lines), out, start, gather)


def dim_date_rows(order_dates: DataFrame) -> DataFrame:
    """Date dimension rows from a column ``order_date`` of texts.

    Texts are de-duplicated before parsing (few distinct texts, many rows),
    and the dates again after it, since two spellings can name one day.
    """
    parsed = (order_dates.select("order_date").distinct()
              .select(parse_order_date("order_date").alias("full_date"))
              .filter(F.col("full_date").isNotNull())
              .distinct())
    return parsed.select(date_key("full_date").alias("date_sk"), "full_date",
                         *calendar_columns("full_date"))


class Star:
    """Plans of the warehouse tables built in one pass over the feeds."""

    def __init__(self, order_feed: DataFrame, customer_feed: DataFrame,
                 product_feed: DataFrame):
        self.order_feed = order_feed
        self.customer_feed = customer_feed
        self.product_feed = product_feed

    @classmethod
    def from_dir(cls, spark, data_dir: str) -> "Star":
        inputs = Inputs(spark, data_dir)
        return cls(inputs.order_feed, inputs.customer_feed, inputs.product_feed)

    # -- accepted records ---------------------------------------------------
    @cached_property
    def orders_accepted(self) -> DataFrame:
        """Accepted order records; repeated deliveries still present.

        First-wins choices do not need the copies removed (copies tie and are
        equal), which saves a shuffle over the largest table."""
        return accepted(self.order_feed.select(*ORDER_FIELDS, *LOAD_COLUMNS),
                        REQUIRED_FIELDS["orders"])

    @cached_property
    def order_records(self) -> DataFrame:
        """Accepted order records, each (source_file, line_no) once."""
        return distinct_records(self.orders_accepted)

    def records(self, *cols: str) -> DataFrame:
        """Accepted order records, each (source_file, line_no) once, with only
        ``cols`` besides that key. Copies agree in every column, so the
        narrow de-duplication counts the same records while shuffling only
        the columns a query needs."""
        keep = ["source_file", "line_no"] + [c for c in cols if c not in ("source_file", "line_no")]
        return distinct_records(self.orders_accepted.select(*keep))

    @cached_property
    def customers_accepted(self) -> DataFrame:
        return accepted(self.customer_feed.select(*CUSTOMER_FIELDS, *LOAD_COLUMNS),
                        REQUIRED_FIELDS["customers"])

    @cached_property
    def products_accepted(self) -> DataFrame:
        return accepted(self.product_feed.select(*PRODUCT_FIELDS, *LOAD_COLUMNS),
                        REQUIRED_FIELDS["products"])

    @cached_property
    def customer_records(self) -> DataFrame:
        return distinct_records(self.customers_accepted)

    @cached_property
    def product_records(self) -> DataFrame:
        return distinct_records(self.products_accepted)

    # -- dimensions -----------------------------------------------------------
    @cached_property
    def dim_customer_full(self) -> DataFrame:
        """dim_customer with the origin of each row (src_batch_id, ...)."""
        first = first_records(self.customers_accepted, "customer_id")
        return number_by_arrival(first, "customer_sk")

    @cached_property
    def dim_product_full(self) -> DataFrame:
        first = first_records(self.products_accepted, "product_id")
        typed = first.withColumn("unit_price", strict_decimal("unit_price", MONEY))
        return number_by_arrival(typed, "product_sk")

    @cached_property
    def customer_attributes(self) -> DataFrame:
        """dim_customer's rows by natural id without surrogate keys (what
        reports joined on the natural id need; no numbering pass)."""
        return first_records(self.customers_accepted, "customer_id").select(
            *[c for c in DIM_CUSTOMER_COLUMNS if c != "customer_sk"])

    @cached_property
    def product_attributes(self) -> DataFrame:
        """dim_product's rows by natural id without surrogate keys."""
        return (first_records(self.products_accepted, "product_id")
                .withColumn("unit_price", strict_decimal("unit_price", MONEY))
                .select(*[c for c in DIM_PRODUCT_COLUMNS if c != "product_sk"]))

    @property
    def dim_customer(self) -> DataFrame:
        return self.dim_customer_full.select(*DIM_CUSTOMER_COLUMNS)

    @property
    def dim_product(self) -> DataFrame:
        return self.dim_product_full.select(*DIM_PRODUCT_COLUMNS)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date_rows(self.orders_accepted)

    # -- fact -------------------------------------------------------------------
    @cached_property
    def kept_orders(self) -> DataFrame:
        """The record each order id keeps in the fact, typed, with natural
        ids and its origin; no dimension lookups yet."""
        candidates = self.orders_accepted.filter(is_fact_candidate())
        first = first_records(candidates, "order_id")
        return first.select("order_id", "customer_id", "product_id", "order_date",
                            *typed_order_columns(), "status",
                            "src_batch_id", "src_line_no", "src_file")

    @cached_property
    def kept_with_masters(self) -> DataFrame:
        """Kept order records joined to both dimensions, with the keys and the
        batch in which each master record first arrived (_cust_batch,
        _prod_batch); no fact numbering.

        A dimension whose size is checked to be small is broadcast, so the
        order rows are not shuffled to a hot customer or product; a larger
        one is joined with hot keys split over several tasks."""
        return self._with_masters(self.kept_orders)

    def _with_masters(self, orders: DataFrame) -> DataFrame:
        cust = self.dim_customer_full.select(
            "customer_id", "customer_sk", F.col("src_batch_id").alias("_cust_batch"))
        prod = self.dim_product_full.select(
            "product_id", "product_sk", F.col("src_batch_id").alias("_prod_batch"))
        with_cust = lookup(orders, cust, "customer_id", "order_id")
        return lookup(with_cust, prod, "product_id", "order_id")

    def fact_full(self, as_of_batch: bool = False) -> DataFrame:
        """The fact with keys and origin columns.

        With ``as_of_batch`` a customer or product key is only resolved when
        the master record arrived no later than the order's own batch, which
        is what a batch-by-batch load produces."""
        # Numbering reads its input twice, so it comes before the lookups, which keep every row.
        joined = self._with_masters(number_by_arrival(self.kept_orders, "fact_sk"))
        if as_of_batch:
            joined = (joined
                      .withColumn("customer_sk", F.when(
                          F.col("_cust_batch") <= F.col("src_batch_id"), F.col("customer_sk")))
                      .withColumn("product_sk", F.when(
                          F.col("_prod_batch") <= F.col("src_batch_id"), F.col("product_sk"))))
        return joined.drop("_cust_batch", "_prod_batch")

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.fact_full().select(*FACT_COLUMNS)

    @contextmanager
    def cached(self, *names: str):
        """Keep the named frames (default: records, dimensions and fact) in
        executor memory and disk while several actions reuse them; a lost
        block is recomputed from its lineage. Released on exit."""
        names = names or ("order_records", "dim_customer_full", "dim_product_full",
                          "dim_date", "kept_orders", "kept_with_masters")
        frames = [getattr(self, n) for n in names]
        for f in frames:
            f.persist()
        try:
            yield self
        finally:
            for f in frames:
                f.unpersist()

    # -- natural-key fact for reports ---------------------------------------------
    @property
    def fact_by_ids(self) -> DataFrame:
        """Fact rows keyed by natural ids (customer_id, product_id) and date_sk.

        Joining a dimension on the natural id gives the same rows as joining
        on the surrogate key, so reports can aggregate the fact first and
        look up dimension attributes for the few aggregated rows, instead of
        shuffling every fact row to the (possibly very hot) key."""
        return self.kept_orders
