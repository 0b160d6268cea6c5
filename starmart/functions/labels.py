"""Display labels for report figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indian money units: one crore is 10,000,000 and one lakh 100,000 rupees.
CRORE = 10000000
LAKH = 100000
RUPEE = "₹"


def currency_label(v: Column | str) -> Column:
    """Rupee label of a money value as the dashboard prints it.

    '₹1.34 Cr' from one crore up (two decimals), '₹17.4 L' from one lakh up
    (one decimal), otherwise digits grouped by thousands with up to three
    decimals and trailing zeros dropped ('₹48,990', '₹1,234.5').
    """
    col = F.col(v) if isinstance(v, str) else v
    dec = col.cast("decimal(38,6)")
    crores = F.round(dec / CRORE, 2).cast("decimal(38,2)").cast("string")
    lakhs = F.round(dec / LAKH, 1).cast("decimal(38,1)").cast("string")
    plain = F.call_function("format_number", dec, F.lit("#,##0.###"))
    body = (F.when(dec >= CRORE, F.concat(crores, F.lit(" Cr")))
            .when(dec >= LAKH, F.concat(lakhs, F.lit(" L")))
            .otherwise(plain))
    return F.when(col.isNotNull(), F.concat(F.lit(RUPEE), body))
