"""Dense, deterministic surrogate keys without a single-task sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

# Lines per numbering block. A block is one window partition, so this bounds
# the rows one task numbers (times the files sharing a batch).
BLOCK_LINES = 1 << 20


def arrival_blocks(batch_col: str = "batch_id", line_col: str = "line_no",
                   block_lines: int = BLOCK_LINES) -> list[Column]:
    """Block expressions that never decrease along arrival order
    (batch, then line): the batch and the line's block within it."""
    return [F.col(batch_col), F.floor(F.col(line_col) / F.lit(block_lines))]


def running_sum(df: DataFrame, order: list[str], blocks: list[Column], value: Column,
                out: str, start: int | DataFrame = 0,
                partition: list[str] | None = None, gather: str | None = None) -> DataFrame:
    """Add ``out``: start plus the sum of ``value`` over all rows up to and
    including this one in ``order`` (within ``partition`` if given).

    ``start`` is a number or a one-row DataFrame with a column ``_start``
    (such as the stored maximum key), joined to the small block table so
    that nothing is collected to the driver.

    ``blocks`` must be non-decreasing along ``order`` and cut the rows into
    groups of bounded size. Rows are summed per block (a small table), the
    blocks' offsets are a running sum over that table, and rows are summed
    within their block; an unpartitioned running window would send every row
    to one task. The result depends only on the data, not on partitioning, so
    a recomputed task yields the same values.

    ``gather`` names a column that depends on the first block alone. Rows that
    agree in it and in the other blocks then end up in one task.
    """
    partition = partition or []
    names = [f"_block{i}" for i in range(len(blocks))]
    tagged = df.select("*", *[b.alias(n) for b, n in zip(blocks, names)],
                       value.alias("_value"))
    per_block = tagged.groupBy(*partition, *names).agg(F.sum("_value").alias("_block_sum"))
    before = (Window.partitionBy(*partition).orderBy(*names)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_block.select(*partition, *names,
                               F.coalesce(F.sum("_block_sum").over(before), F.lit(0))
                               .alias("_offset"))
    if isinstance(start, DataFrame):
        offsets = (offsets.crossJoin(start.select(F.coalesce(F.col("_start"), F.lit(0))
                                                  .alias("_start")))
                   .select(*partition, *names, (F.col("_offset") + F.col("_start"))
                           .alias("_offset")))
        start = 0
    gathered = [gather, *names[1:]] if gather else []
    if gather:
        # A broadcast keeps the rows where this shuffle has put them.
        tagged, offsets = tagged.repartition(*gathered), F.broadcast(offsets)
    within = (Window.partitionBy(*gathered[:1], *partition, *names).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (tagged.join(offsets, [*partition, *names], "inner")
            .withColumn(out, (F.lit(start) + F.col("_offset")
                              + F.sum("_value").over(within)).cast("bigint"))
            .drop("_offset", "_value", *names))


def dense_number(df: DataFrame, order: list[str], blocks: list[Column], out: str,
                 start: int | DataFrame = 0, gather: str | None = None) -> DataFrame:
    """Add ``out`` numbering the rows start+1, start+2, ... in ``order``
    (a running count; see :func:`running_sum`)."""
    return running_sum(df, order, blocks, F.lit(1), out, start, gather=gather)


def global_rank(df: DataFrame, order: list[Column], out: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row in ``order`` (ties get
    distinct positions in the order's tie-break), without a one-task sort.

    Rows are range-partitioned on the order, and the result is written with
    ``checkpoint()`` to the shared checkpoint folder, so partition
    boundaries (sampled) are fixed once and survive a lost executor. Each
    partition's offset is a running sum over the small table of partition
    sizes; rows are then numbered within their partition. ``order`` must be
    a total order (end with a unique key) for positions to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0))
                           .alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
            .drop("_part", "_offset"))
