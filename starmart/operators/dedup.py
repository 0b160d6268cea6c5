"""Keeping one row per key: copies, first arrival, latest arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_records(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows.

    Delivered records equal in (source_file, line_no) are whole copies of each
    other, so de-duplicating on every column equals de-duplicating on that
    key, and it plans as a hash aggregate whose map-side pass already removes
    copies that share a partition before anything is shuffled.
    """
    return df.distinct()


def _order(cols: list[str | Column], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.desc_nulls_last() if descending else col.asc_nulls_first())
    return out


def first_per_key(df: DataFrame, keys: list[str], order: list[str | Column],
                  descending: bool = False) -> DataFrame:
    """One row per key: the first in ``order`` (the last if ``descending``).

    Planned as row_number() = 1 over a window; Spark inserts a partial
    group-limit before the shuffle, so each map task sends at most one row
    per key and a hot key does not flood one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending))
    return (df.withColumn("_rank_in_key", F.row_number().over(w))
              .filter(F.col("_rank_in_key") == 1)
              .drop("_rank_in_key"))


def last_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """One row per key: the last in ``order``."""
    return first_per_key(df, keys, order, descending=True)
