"""Lenient number reading and exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WHITESPACE_CLASS

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"

# Longest leading number after leading white space: sign, digits, optional
# fraction, optional exponent ("12abc" -> "12", "1.5e3x" -> "1.5e3").
NUMERIC_PREFIX = (
    f"^{WHITESPACE_CLASS}*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)"
)

# A whole text that is one plain decimal number, spaces allowed around it.
PLAIN_DECIMAL = f"^{WHITESPACE_CLASS}*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+){WHITESPACE_CLASS}*$"

_WIDE = "decimal(38,9)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_prefix(c: Column | str) -> Column:
    """The leading numeric text of ``c``; '' when there is none, NULL for NULL."""
    return F.regexp_extract(_col(c), NUMERIC_PREFIX, 1)


def lenient_decimal(c: Column | str, type_: str = MONEY) -> Column:
    """Read text as a number the forgiving way.

    The longest leading number counts, 0 when there is none, NULL stays NULL;
    the cast to ``type_`` rounds half away from zero ("12abc" -> 12.00,
    "NaN" and "" -> 0.00).
    """
    col = _col(c)
    return F.coalesce(numeric_prefix(col).try_cast(type_),
                      F.when(col.isNotNull(), F.lit(0).cast(type_)))


def lenient_int(c: Column | str) -> Column:
    """Like :func:`lenient_decimal`, truncated toward zero ("2.7" -> 2).

    The fraction is cut from the text: rounding it to any number of places
    could reach the next whole number."""
    col = _col(c)
    number = numeric_prefix(col)
    whole = F.when(number.rlike("[eE]"), number.try_cast(_WIDE).try_cast("int")).otherwise(
        F.substring_index(number, ".", 1).try_cast("int"))
    return F.coalesce(whole, F.when(col.isNotNull(), F.lit(0)))


def strict_decimal(c: Column | str, type_: str = MONEY) -> Column:
    """A text that is exactly one decimal number, else NULL ("TBD", "" -> NULL)."""
    col = _col(c)
    return F.when(col.rlike(PLAIN_DECIMAL),
                  F.regexp_replace(col, f"{WHITESPACE_CLASS}", "").try_cast(type_))


def ratio_rounded(numerator: Column, denominator: Column, places: int,
                  type_: str) -> Column:
    """numerator / denominator rounded half away from zero to ``places``.

    Computed exactly in integers, so no intermediate rounding can move a
    result across a half-way point: both sides are scaled to whole numbers,
    then |q| = (2 * |n| * 10^places + |d|) div (2 * |d|), and the sign is
    restored. NULL when the denominator is NULL or 0, or the numerator NULL.
    """
    scale = F.lit(1000000).cast("decimal(38,0)")
    n = (numerator.cast("decimal(38,6)") * scale).cast("decimal(38,0)")
    d = (denominator.cast("decimal(38,6)") * scale).cast("decimal(38,0)")
    a = F.abs(n) * F.lit(2 * 10 ** places).cast("decimal(38,0)") + F.abs(d)
    b = F.abs(d) * F.lit(2).cast("decimal(38,0)")
    magnitude = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    value = (signed / F.lit(10 ** places).cast("decimal(38,0)")).cast(type_)
    return F.when(numerator.isNull() | denominator.isNull() | (denominator == 0),
                  F.lit(None).cast(type_)).otherwise(value)


def money_average(total: Column, count: Column) -> Column:
    """A money total divided by a count, rounded half away from zero to cents."""
    return ratio_rounded(total, count, 2, MONEY)


def percent(part: Column, whole: Column, places: int = 1,
            type_: str = "decimal(10,1)") -> Column:
    """part / whole * 100 rounded half away from zero; NULL when whole is 0."""
    return ratio_rounded(part.cast("decimal(38,6)") * 100, whole, places, type_)
