"""Order-date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, then one- or two-digit month and day, separated by '-'.
ORDER_DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same shape for Java regexes, with year 0000 excluded up front.
ORDER_DATE_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_order_date(c: Column | str) -> Column:
    """The date an order-date text names, or NULL.

    Valid texts are the whole of ``YYYY-M-D`` with optional zero padding and a
    real Gregorian day: '2024-1-5' is valid; '20240105', '2024-02-30',
    '05/01/2024' and '2024-01-05 10:00:00' are not. One shape test and one
    strict parse per value.
    """
    col = _col(c)
    return F.when(col.rlike(ORDER_DATE_SHAPE), F.try_to_date(col, "yyyy-M-d"))


def date_key(d: Column | str) -> Column:
    """Integer key yyyymmdd of a date column (NULL for NULL)."""
    return F.date_format(_col(d), "yyyyMMdd").cast("int")


def year_month(d: Column | str) -> Column:
    """'YYYY-MM', zero padded, of a date column."""
    col = _col(d)
    return F.format_string("%04d-%02d", F.year(col), F.month(col))


def calendar_columns(d: Column | str) -> list[Column]:
    """The calendar attributes of the date dimension, named as stored."""
    col = _col(d)
    return [
        F.year(col).cast("int").alias("year"),
        F.quarter(col).cast("int").alias("quarter"),
        F.month(col).cast("int").alias("month"),
        F.date_format(col, "MMM").alias("month_name"),
        F.dayofmonth(col).cast("int").alias("day"),
        F.date_format(col, "EEEE").alias("weekday"),
    ]


def date_of_key(k: Column | str) -> Column:
    """The date a yyyymmdd integer key names (NULL for NULL)."""
    key = _col(k).cast("int")
    return F.make_date(F.floor(key / 10000).cast("int"), F.floor(key / 100).cast("int") % 100, key % 100)
