"""Money is decimal(18,2); sums are rounded half to even to cents after summing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def dec(value: str | float | int) -> Column:
    """A decimal literal with exactly the digits written."""
    return F.lit(Decimal(str(value)))


def cents(amount: Column) -> Column:
    """Round half to even to cents and type as money."""
    return F.bround(amount, 2).cast(MONEY)


def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY)
