"""Required-field validation of delivered records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank


def rejection_reason(required: list[str]) -> Column:
    """Name of the first required field that is NULL or only white space, else NULL."""
    expr = F.lit(None).cast("string")
    for field in reversed(required):
        expr = F.when(is_blank(field), F.lit(field)).otherwise(expr)
    return expr


def with_rejection_reason(df: DataFrame, required: list[str], name: str = "reason") -> DataFrame:
    """Add the rejection reason column; a required column absent from ``df``
    counts as NULL, so it rejects every record."""
    for field in required:
        if field not in df.columns:
            df = df.withColumn(field, F.lit(None).cast("string"))
    return df.withColumn(name, rejection_reason(required))


def accepted(df: DataFrame, required: list[str]) -> DataFrame:
    """Records whose required fields are all non-blank (a pure filter)."""
    cond = F.lit(True)
    for field in required:
        cond = cond & ~is_blank(field)
    return df.filter(cond)


def rejected(df: DataFrame, required: list[str]) -> DataFrame:
    """Records with at least one blank required field, with the reason."""
    return with_rejection_reason(df, required).filter(F.col("reason").isNotNull())
