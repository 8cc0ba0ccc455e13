"""Revenue per order, and the line-level inputs it is built from.

The per-order sum is taken in two steps. Lines are first summed per order key
(partial hash aggregate on each map task, then a final one after the shuffle),
so an order holding millions of lines leaves each map task as one row. The
per-order totals then join the customer-order pairs many-to-one, and each pair
contributes ``total * copies``. The join's output is already hash-partitioned
by order key, so the final group-by reuses that partitioning without another
exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprev.functions.revenue import as_revenue, line_revenue
from shiprev.operators.joins import COPIES, ORDER_COLUMNS, customer_order_counts

GROUP_COLUMNS = ["l_orderkey", "o_orderdate", "o_shippriority"]
LINE_TOTAL = "_line_total"


def with_line_revenue(lines: DataFrame) -> DataFrame:
    """Line rows with ``l_orderkey, l_linenumber, l_extendedprice, l_discount, line_revenue``."""
    return lines.select(
        "l_orderkey",
        "l_linenumber",
        "l_extendedprice",
        "l_discount",
        line_revenue().alias("line_revenue"),
    )


def line_totals(lines: DataFrame, keys: Sequence[str] = ("l_orderkey",)) -> DataFrame:
    """Exact sum of line revenue per ``keys``; null when every term is null."""
    return lines.groupBy(*keys).agg(F.sum(line_revenue()).alias(LINE_TOTAL))


def order_revenue(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    segment_column: bool = False,
) -> DataFrame:
    """Revenue per ``(l_orderkey, o_orderdate, o_shippriority)`` over the three-way matches.

    Inputs are rows that already passed their filters. With ``segment_column`` the
    groups are also split by ``c_mktsegment``, which then leads the output columns.
    Output ends with ``revenue decimal(31,4)``.
    """
    customer_columns = ["c_mktsegment"] if segment_column else []
    pairs = customer_order_counts(customers, orders, ORDER_COLUMNS, customer_columns)
    totals = line_totals(lines)
    joined = pairs.join(totals, pairs["o_orderkey"] == totals["l_orderkey"], "inner")
    keys = customer_columns + GROUP_COLUMNS
    return joined.groupBy(*keys).agg(
        as_revenue(F.sum(F.col(LINE_TOTAL) * F.col(COPIES))).alias("revenue")
    )
