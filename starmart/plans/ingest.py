"""Ingestion: validate delivered records and append them to the raw tables.

Each feed record is identified by (source_file, line_no); a file delivered
twice is loaded once. A record is rejected when a required field is NULL or
only white space; rejected records go to a quarantine table with the reason.
Raw tables keep every field exactly as delivered and are partitioned by
batch, and loading a batch again replaces it, so a re-run or replay never
duplicates rows. A load log keeps the loaded and skipped records of each load.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import join_fields
from ..operators.concurrent import run_all
from ..operators.dedup import distinct_records
from ..operators.validate import with_rejection_reason
from ..schemas import (ENTITY_FIELDS, FEED_TABLE, LOAD_COLUMNS, RAW_SCHEMAS, RAW_TABLE,
                       REQUIRED_FIELDS)
from ..session import new_work_dir
from ..sources.feeds import Inputs, read_input
from ..sources.store import TableStore
from .star_sql import blank_sql

BLOCK_LINES = 1 << 17  # lines of a file that one task takes
QUARANTINE = "quarantine"
UNKNOWN = "unknown"  # entity of files that the delivery log does not name
QUARANTINE_SCHEMA = ("batch_id bigint, source_file string, line_no bigint, reason string, "
                     "record string")
LOAD_LOG = "load_log"
LOAD_LOG_SCHEMA = "batch_id bigint, loaded bigint, skipped bigint, logged_at timestamp"
QUARANTINE_COLUMNS = ["entity", "batch_id", "source_file", "line_no", "reason", "record"]


def _with_all_fields(feed: DataFrame, entity: str) -> DataFrame:
    """``feed`` with NULL for the fields that it lacks."""
    for f in ENTITY_FIELDS[entity]:
        if f not in feed.columns:
            feed = feed.withColumn(f, F.lit(None).cast("string"))
    return feed


def classified_records(feed: DataFrame, entity: str, tasks: int | None = None) -> DataFrame:
    """Distinct delivered records of one entity with their rejection reason
    (NULL when accepted). Fields missing from ``feed`` are NULL.

    Copies are of one batch and line. So one shuffle by batch and block of lines
    both brings them together and gathers the batches for a partitioned write.
    ``tasks`` fixes into how many tasks; otherwise their number goes by size."""
    fields, feed = ENTITY_FIELDS[entity], _with_all_fields(feed, entity)
    block = F.floor(F.col("line_no") / BLOCK_LINES).alias("_block")
    by = ["batch_id", "_block"] if tasks is None else [tasks, "batch_id", "_block"]
    gathered = feed.select(*fields, *LOAD_COLUMNS, block).repartition(*by)
    records = distinct_records(gathered).drop("_block")
    return with_rejection_reason(records, REQUIRED_FIELDS[entity])


def record_outcomes(feed: DataFrame, entity: str) -> DataFrame:
    """Like :func:`classified_records`, but only with the columns of the load and
    the reason, for counting: a hash of the fields is shuffled in their place."""
    fields, feed = ENTITY_FIELDS[entity], _with_all_fields(feed, entity)
    # Hashing skips NULLs, so where they stand is hashed as well.
    content = F.xxhash64(*fields, *[F.isnull(f) for f in fields]).alias("_content")
    return distinct_records(with_rejection_reason(feed, REQUIRED_FIELDS[entity])
                            .select(*LOAD_COLUMNS, "reason", content)).drop("_content")


def accepted_raw(records: DataFrame, entity: str, load_time: dt.datetime) -> DataFrame:
    """Raw-table rows from classified records: the accepted ones, unchanged,
    stamped with one load time."""
    return (records.filter(F.col("reason").isNull())
            .select(*ENTITY_FIELDS[entity], *LOAD_COLUMNS,
                    F.lit(load_time).cast("timestamp").alias("ingested_at")))


def quarantine_rows(records: DataFrame, entity: str) -> DataFrame:
    """Quarantine rows from classified records: the rejected ones with the
    reason and the delivered fields joined by '|'."""
    return (records.filter(F.col("reason").isNotNull())
            .select(F.lit(entity).alias("entity"), "batch_id", "source_file", "line_no",
                    "reason", join_fields(ENTITY_FIELDS[entity]).alias("record")))


def batch_counts(records: DataFrame, table_name: str) -> DataFrame:
    """Loaded and skipped records per batch of classified records."""
    return (records.groupBy("batch_id")
            .agg(F.count_if(F.col("reason").isNull()).alias("loaded"),
                 F.count_if(F.col("reason").isNotNull()).alias("skipped"))
            .select(F.lit(table_name).alias("table_name"), "batch_id", "loaded", "skipped"))


def replace_batches(store: TableStore, entity: str, accepted: DataFrame, rejected: DataFrame,
                    batches: Iterable[int], gathered: bool = False) -> DataFrame:
    """Replace the delivered ``batches`` of one entity in ``store``.

    What a batch held before is gone afterwards, also if its new delivery has
    no accepted or no rejected record, or no record at all. Adds the loaded and
    skipped records of each batch to the load log and returns them. ``gathered``
    says that few tasks hold the records of a batch."""
    batches = set(batches)
    names = {RAW_TABLE[entity]: (accepted, "loaded"), f"{QUARANTINE}/entity={entity}": (rejected, "skipped")}

    def write(name: str) -> set[int]:
        written = store.replace_partitions(names[name][0], name, "batch_id", gathered)
        store.empty_partitions(name, "batch_id", batches - written)
        return written

    counts = store.spark.createDataFrame([(b,) for b in sorted(batches)], "batch_id bigint")
    for name, written in zip(names, run_all([lambda n=n: write(n) for n in names])):
        # Counting by partition reads no more than the files' row counts.
        first, last = min(written, default=None), max(written, default=None)
        stored = store.read(name, "batch_id bigint").where(F.col("batch_id").between(first, last))
        counts = counts.join(stored.groupBy("batch_id").agg(F.count("*").alias(names[name][1])), "batch_id", "left")
    stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    # A folder for each load, as loads may run at the same time.
    entry = f"{LOAD_LOG}/entity={entity}/load={uuid.uuid4().hex}"
    store.overwrite(counts.na.fill(0).withColumn("logged_at", stamp), entry)
    return store.read(entry, LOAD_LOG_SCHEMA).drop("logged_at")


def load_feed(feed: DataFrame, entity: str, store: TableStore,
              load_time: dt.datetime | None = None, batches: Iterable[int] = ()) -> DataFrame:
    """Ingest one feed into ``store``: accepted records go to the raw table,
    rejected ones to quarantine, each replacing the batches the feed holds.
    ``batches`` names delivered batches that may have come without any record.
    Returns loaded and skipped records per batch."""
    load_time = load_time or dt.datetime.now(dt.timezone.utc)
    held = {r["batch_id"] for r in feed.select("batch_id").distinct().collect()}
    # Writing many small batches takes time by their number, not their size.
    tasks = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    records = classified_records(feed, entity, tasks if len(held) >= tasks else None)
    loads = replace_batches(store, entity, accepted_raw(records, entity, load_time),
                            quarantine_rows(records, entity).drop("entity"), held | set(batches), gathered=True)
    return loads.select(F.lit(RAW_TABLE[entity]).alias("table_name"), "batch_id", "loaded",
                        "skipped")


def quarantine_feed(feed: DataFrame, entity: str, store: TableStore) -> None:
    """Write the rejected records of one feed to quarantine, and nothing else."""
    tasks = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    # Few records, but perhaps in many batches: by their size one task would write all.
    many = feed.select("batch_id").distinct().limit(tasks).count() >= tasks
    records = classified_records(feed, entity, tasks if many else None)
    store.replace_partitions(quarantine_rows(records, entity).drop("entity"), f"{QUARANTINE}/entity={entity}",
                             "batch_id", gathered=True)


def read_raw(store: TableStore, entity: str) -> DataFrame:
    """A raw table in its column order."""
    name = RAW_TABLE[entity]
    return (store.read(name, RAW_SCHEMAS[name])
            .select(*ENTITY_FIELDS[entity], *LOAD_COLUMNS, "ingested_at"))


def read_quarantine(store: TableStore) -> DataFrame:
    """The quarantine table (partitioned by entity and batch)."""
    found = None
    for entity in (*ENTITY_FIELDS, UNKNOWN):
        rows = store.read(f"{QUARANTINE}/entity={entity}", QUARANTINE_SCHEMA)
        rows = rows.withColumn("entity", F.lit(entity)).select(*QUARANTINE_COLUMNS)
        found = rows if found is None else found.unionByName(rows)
    return found


# -- queries -------------------------------------------------------------------

def _ingest_and_read(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    store = TableStore(spark, new_work_dir(spark, f"ingest-{entity}"))
    load_feed(read_input(spark, data_dir, FEED_TABLE[entity]), entity, store)
    return read_raw(store, entity)


def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate delivered order records and append the accepted ones,
    unchanged, to raw_orders (partitioned by batch); returns the table."""
    return _ingest_and_read(spark, data_dir, "orders")


def ingest_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same as :func:`ingest_order_files` for product master records."""
    return _ingest_and_read(spark, data_dir, "products")


def ingest_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same as :func:`ingest_order_files` for customer master records."""
    return _ingest_and_read(spark, data_dir, "customers")


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded and skipped records per raw table and batch."""
    inputs = Inputs(spark, data_dir)
    parts = [batch_counts(record_outcomes(getattr(inputs, FEED_TABLE[e]), e), RAW_TABLE[e])
             for e in ("orders", "products", "customers")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected record with the first blank required field as reason,
    written to a quarantine table partitioned by entity and batch."""
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, new_work_dir(spark, "quarantine"))
    run_all([lambda e=e: quarantine_feed(getattr(inputs, FEED_TABLE[e]), e, store)
             for e in ("orders", "products", "customers")])
    return read_quarantine(store)


def replayed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once under one batch, with first and last
    arrival; a replay-safe load counts them once."""
    return (Inputs(spark, data_dir).load_batches
            .groupBy("batch_id", "source_file")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("arrived_at").alias("first_arrived_at"),
                 F.max("arrived_at").alias("last_arrived_at"))
            .filter(F.col("deliveries") >= 2))


def distinct_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accepted order records over the fourteen fields, with how
    many accepted records (each delivery counted once) carry them."""
    from .star import Star
    fields = ENTITY_FIELDS["orders"]
    # Copies and equal records agree in these ids, so one shuffle serves both steps.
    together = Star.from_dir(spark, data_dir).orders_accepted.repartition(
        "order_id", "order_date", "customer_id", "product_id")
    return (distinct_records(together)
            .groupBy(*fields).agg(F.count(F.lit(1)).alias("records")))


# -- the same results in SQL ---------------------------------------------------------


def _classified_sql(entity: str) -> str:
    fields = ENTITY_FIELDS[entity]
    reason = "NULL"
    for f in reversed(REQUIRED_FIELDS[entity]):
        reason = f"CASE WHEN {blank_sql(f)} THEN '{f}' ELSE {reason} END"
    return (f"SELECT DISTINCT {', '.join(fields)}, batch_id, source_file, line_no, "
            f"{reason} AS reason FROM {FEED_TABLE[entity]}")


INGEST_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{RAW_TABLE[e]}' AS table_name, batch_id,
               count(*) FILTER (WHERE reason IS NULL) AS loaded,
               count(*) FILTER (WHERE reason IS NOT NULL) AS skipped
        FROM ({_classified_sql(e)}) GROUP BY batch_id"""
    for e in ("orders", "products", "customers"))

QUARANTINE_REJECTED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, batch_id, source_file, line_no, reason, "
    f"concat_ws('|', {', '.join(f'coalesce({f}, {chr(39)}{chr(39)})' for f in ENTITY_FIELDS[e])}) "
    f"AS record FROM ({_classified_sql(e)}) WHERE reason IS NOT NULL"
    for e in ("orders", "products", "customers"))

REJECTED_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, batch_id, source_file, line_no, reason "
    f"FROM ({_classified_sql(e)}) WHERE reason IS NOT NULL"
    for e in ("orders", "products", "customers"))

REPLAYED_DELIVERIES_SQL = """
SELECT batch_id, source_file, count(*) AS deliveries, min(arrived_at) AS first_arrived_at,
       max(arrived_at) AS last_arrived_at
FROM load_batches GROUP BY batch_id, source_file HAVING count(*) >= 2
"""

DISTINCT_RAW_RECORDS_SQL = f"""
SELECT {', '.join(ENTITY_FIELDS['orders'])}, count(*) AS records
FROM ({_classified_sql('orders')}) WHERE reason IS NULL
GROUP BY ALL
"""
