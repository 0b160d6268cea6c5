"""Column expressions used across the jobs; all run inside the JVM."""

from .dates import calendar_columns, date_key, parse_order_date, year_month
from .labels import currency_label
from .numbers import (MONEY, MONEY_SUM, lenient_decimal, lenient_int, money_average,
                      percent, ratio_rounded, strict_decimal)
from .text import WHITESPACE_CLASS, is_blank, join_fields, strip_whitespace

__all__ = [
    "MONEY", "MONEY_SUM", "WHITESPACE_CLASS", "calendar_columns", "currency_label",
    "date_key", "is_blank", "join_fields", "lenient_decimal", "lenient_int",
    "money_average", "parse_order_date", "percent", "ratio_rounded",
    "strict_decimal", "strip_whitespace", "year_month",
]
