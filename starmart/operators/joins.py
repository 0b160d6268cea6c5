"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a lookup side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count runs as its own small job (over at most max_rows + 1 rows);
    beyond the bound the join stays a shuffle join, where adaptive execution
    can still split a skewed key."""
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


# Rows a key must have on the large side to count as hot, and the number of
# tasks a hot key's rows are spread over.
HOT_KEY_ROWS = 1_000_000
SALTS = 32
# Bound on the broadcast list of hot keys (a key and a flag per row).
HOT_KEYS_MAX = 1_000_000


def salted_lookup(big: DataFrame, dim: DataFrame, key: str, row_id: str, how: str = "left",
                  hot_rows: int = HOT_KEY_ROWS, salts: int = SALTS) -> DataFrame:
    """Join a large table to a dimension too large to broadcast, splitting
    hot keys instead of sending each to one task.

    Keys with at least ``hot_rows`` rows on the large side are found with a
    map-side combined count of the key column; there are at most
    rows / hot_rows of them, and their list is broadcast only behind a size
    check. A hot key's large-side rows get a salt from a hash of ``row_id``
    (deterministic, so a recomputed task salts the same way) and its
    dimension row is repeated once per salt; every other key keeps salt 0.
    The join on (key, salt) then spreads a hot key over ``salts`` tasks.
    Rows with a NULL key match nothing and are spread over all tasks.
    """
    hot = (big.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .filter(F.col("_n") >= hot_rows).select(key, F.lit(True).alias("_hot")))
    hot = broadcast_if_small(hot, HOT_KEYS_MAX)
    salted_big = (big.join(hot, key, "left")
                  .withColumn("_salt", F.when(F.col(key).isNull(), F.hash(row_id)).when(
                      F.col("_hot"), F.pmod(F.xxhash64(F.col(row_id)), F.lit(salts)))
                      .otherwise(F.lit(0)).cast("int"))
                  .drop("_hot"))
    salted_dim = (dim.join(hot, key, "left")
                  .withColumn("_salt", F.explode(F.when(
                      F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                      .otherwise(F.array(F.lit(0)))))
                  .drop("_hot"))
    return salted_big.join(salted_dim, [key, "_salt"], how).drop("_salt")


def _splits_hot_keys(spark: SparkSession) -> bool:
    """Whether adaptive execution divides the rows of a hot key among tasks."""
    return all(spark.conf.get(f"spark.sql.adaptive.{x}").lower() == "true" for x in ("enabled", "skewJoin.enabled"))


def lookup(big: DataFrame, dim: DataFrame, key: str, row_id: str, how: str = "left",
           max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Attach dimension columns to a large table by ``key``.

    A dimension checked to have at most ``max_broadcast_rows`` rows is
    broadcast (no shuffle of the large side at all). A larger one is joined in
    one shuffle, in which adaptive execution splits hot keys; rows with a NULL key
    are spread by ``row_id``. Only a session without adaptive skew joins needs
    :func:`salted_lookup`, which computes the large side again to find hot keys."""
    small = dim.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    if small:
        return big.join(F.broadcast(dim), key, how)
    if not _splits_hot_keys(big.sparkSession):
        return salted_lookup(big, dim, key, row_id, how)
    spread = F.when(F.col(key).isNull(), F.hash(row_id)).otherwise(F.lit(0))
    return (big.withColumn("_salt", spread).join(dim.withColumn("_salt", F.lit(0)), [key, "_salt"], how)
            .drop("_salt"))


def without_stored(new: DataFrame, stored: DataFrame, key: str, arrived: DataFrame,
                   max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The rows of ``new`` whose ``key`` is not stored yet.

    ``arrived`` holds the records that ``new`` was chosen from. If they are
    checked to be few, their keys are sent to the stored side, which is then
    scanned (one column) but not shuffled, however long its history is."""
    if arrived.limit(max_broadcast_rows + 1).count() > max_broadcast_rows:
        return new.join(stored.select(key), key, "left_anti")
    found = stored.select(key).join(F.broadcast(arrived.select(key).distinct()), key, "left_semi")
    return new.join(found, key, "left_anti")
