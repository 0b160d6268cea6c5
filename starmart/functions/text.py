"""Text predicates shared by validation and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space code points: tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space, line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space and ideographic space. Written as a regex character class that both
# Java and RE2 accept.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

BLANK_PATTERN = f"^{WHITESPACE_CLASS}*$"


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL, empty or only white space (never NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit("")).rlike(BLANK_PATTERN)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def join_fields(cols: list[str], sep: str = "|") -> Column:
    """Fields joined by ``sep`` with NULL written as ''."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("")) for c in cols])
