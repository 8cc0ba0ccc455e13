"""Row filters of the query: market segment, order date and ship date.

All three are plain comparisons, so Catalyst pushes them into the Parquet scan
(``PushedFilters``) and null values never qualify.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default query parameters: the market segment matched exactly, orders placed
# strictly before ORDERED_BEFORE, lines shipped strictly after SHIPPED_AFTER.
SEGMENT = "BUILDING"
ORDERED_BEFORE = dt.date(1995, 3, 15)
SHIPPED_AFTER = dt.date(1993, 3, 15)


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def filter_segment(customers: DataFrame, segment: str = SEGMENT) -> DataFrame:
    """Customer rows whose ``c_mktsegment`` equals ``segment`` exactly (case and spaces count)."""
    return customers.where(F.col("c_mktsegment") == F.lit(segment))


def filter_order_date(orders: DataFrame, ordered_before: dt.date | str = ORDERED_BEFORE) -> DataFrame:
    """Order rows placed strictly before ``ordered_before``."""
    return orders.where(F.col("o_orderdate") < F.lit(as_date(ordered_before)))


def filter_ship_date(lines: DataFrame, shipped_after: dt.date | str = SHIPPED_AFTER) -> DataFrame:
    """Line rows shipped strictly after ``shipped_after``."""
    return lines.where(F.col("l_shipdate") > F.lit(as_date(shipped_after)))
