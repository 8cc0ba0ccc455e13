"""Money expressions, evaluated exactly in decimal inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiprev.schemas import LINE_REVENUE, REVENUE


def line_revenue(price: str = "l_extendedprice", discount: str = "l_discount") -> Column:
    """``price * (1 - discount)`` as ``decimal(21,4)``; null when either operand is null.

    ``decimal(15,2) * decimal(5,2)`` is exactly ``decimal(21,4)``, so the cast never
    rounds.
    """
    one = F.lit(1).cast("decimal(1,0)")
    return (F.col(price) * (one - F.col(discount))).cast(LINE_REVENUE)


def as_revenue(c: Column) -> Column:
    """Casts an order total to the result type ``decimal(31,4)``."""
    return c.cast(REVENUE)


def add_nullable(a: Column, b: Column) -> Column:
    """``a + b`` where a null operand adds nothing; null only when both are null."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)
