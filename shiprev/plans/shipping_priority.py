"""The shipping-priority query and its variants over customer, order and line tables.

Each function takes the three relations as DataFrames with the stream-table
columns (``arrived_at`` is ignored) and returns a lazy plan: filters pushed to
the scans, many-to-one joins on collapsed parents, a per-order line aggregate
with map-side combine, and a distributed sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprev.functions.revenue import as_revenue, line_revenue
from shiprev.operators.aggregates import (
    GROUP_COLUMNS,
    LINE_TOTAL,
    line_totals,
    order_revenue,
)
from shiprev.operators.filters import (
    ORDERED_BEFORE,
    SEGMENT,
    SHIPPED_AFTER,
    filter_order_date,
    filter_segment,
    filter_ship_date,
)
from shiprev.operators.joins import COPIES, ORDER_COLUMNS, LINE_COLUMNS, collapse, expand, order_pair_counts
from shiprev.operators.ordering import revenue_order, running_totals, sort_by_revenue, sort_result

# Columns the query reads from each relation; deduplication compares exactly these.
CUSTOMER_USED = ["c_custkey", "c_mktsegment"]
ORDER_USED = ["o_orderkey", "o_custkey", "o_orderdate", "o_shippriority"]
LINE_USED = ["l_orderkey", "l_linenumber", "l_extendedprice", "l_discount", "l_shipdate"]


def line_order() -> list:
    """Order in which an order's lines enter its running total."""
    return [
        F.col("l_linenumber").asc_nulls_first(),
        F.col("l_shipdate").asc_nulls_first(),
        F.col("l_extendedprice").asc_nulls_first(),
        F.col("l_discount").asc_nulls_first(),
    ]


def qualifying(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    segment: str = SEGMENT,
    ordered_before: dt.date | str = ORDERED_BEFORE,
    shipped_after: dt.date | str = SHIPPED_AFTER,
    dedupe: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows of each relation that pass their filter, projected to the used columns.

    With ``dedupe`` each relation keeps one row per distinct value of its used
    columns (nulls equal), so exact copies and re-sent rows count once.
    """
    c = filter_segment(customers, segment).select(*CUSTOMER_USED)
    o = filter_order_date(orders, ordered_before).select(*ORDER_USED)
    l = filter_ship_date(lines, shipped_after).select(*LINE_USED)
    if dedupe:
        c, o, l = c.dropDuplicates(), o.dropDuplicates(), l.dropDuplicates()
    return c, o, l


def revenue_per_order(customers, orders, lines, **params) -> DataFrame:
    """Revenue per ``(l_orderkey, o_orderdate, o_shippriority)``, unordered."""
    c, o, l = qualifying(customers, orders, lines, **params)
    return order_revenue(c, o, l).select(*GROUP_COLUMNS, "revenue")


def shipping_priority(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    segment: str = SEGMENT,
    ordered_before: dt.date | str = ORDERED_BEFORE,
    shipped_after: dt.date | str = SHIPPED_AFTER,
    dedupe: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """``l_orderkey, revenue, o_orderdate, o_shippriority`` sorted by revenue, then date.

    Every copy of an input row multiplies its matches unless ``dedupe`` is set.
    """
    rev = revenue_per_order(
        customers, orders, lines, segment=segment, ordered_before=ordered_before,
        shipped_after=shipped_after, dedupe=dedupe,
    )
    return sort_result(rev, limit)


def shipping_priority_ranked(customers, orders, lines, limit: int | None = None, **params) -> DataFrame:
    """The sorted result with its 1-based ``position``; with ``limit`` only the top rows."""
    return sort_by_revenue(revenue_per_order(customers, orders, lines, **params), limit)


def shipping_priority_all_segments(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    ordered_before: dt.date | str = ORDERED_BEFORE,
    shipped_after: dt.date | str = SHIPPED_AFTER,
) -> DataFrame:
    """Revenue per order for every non-null segment value at once, text exactly as stored."""
    c = customers.where(F.col("c_mktsegment").isNotNull()).select(*CUSTOMER_USED)
    o = filter_order_date(orders, ordered_before).select(*ORDER_USED)
    l = filter_ship_date(lines, shipped_after).select(*LINE_USED)
    return order_revenue(c, o, l, segment_column=True).select("c_mktsegment", *GROUP_COLUMNS, "revenue")


def shipping_priority_by_params(
    params: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Runs the query once per parameter set in one job, tagging rows with ``param_id``.

    ``params`` has ``param_id, c_mktsegment, ordered_before, shipped_after, top_n``.
    It joins customers on the segment, orders on the customer key with ``o_orderdate < ordered_before``, and
    per-(order, ship date) line totals with ``l_shipdate > shipped_after``. Lines
    are aggregated per order and ship date before that join, so the line side is
    bounded by the number of distinct ship dates of an order, not its line count.
    """
    p = params.select("param_id", "c_mktsegment", "ordered_before", "shipped_after", "top_n")

    cust = collapse(customers.where(F.col("c_custkey").isNotNull()), ["c_custkey", "c_mktsegment"])
    cust_sets = cust.join(p, "c_mktsegment").select("param_id", "c_custkey", COPIES, "ordered_before", "shipped_after", "top_n")

    o = orders.select(*ORDER_USED)
    pairs = o.join(
        cust_sets,
        (o["o_custkey"] == cust_sets["c_custkey"]) & (o["o_orderdate"] < cust_sets["ordered_before"]),
        "inner",
    ).select("param_id", *ORDER_COLUMNS, COPIES, "shipped_after", "top_n")

    days = line_totals(lines.where(F.col("l_shipdate").isNotNull()), ["l_orderkey", "l_shipdate"])
    joined = pairs.join(
        days,
        (pairs["o_orderkey"] == days["l_orderkey"]) & (days["l_shipdate"] > pairs["shipped_after"]),
        "inner",
    )
    rev = joined.groupBy("param_id", *GROUP_COLUMNS, "top_n").agg(
        as_revenue(F.sum(F.col(LINE_TOTAL) * F.col(COPIES))).alias("revenue")
    )
    ranked = running_totals(rev, revenue_order(), groups=["param_id"], count_name="position")
    kept = ranked.where(F.col("top_n").isNull() | (F.col("position") <= F.col("top_n")))
    return kept.select("param_id", "position", "l_orderkey", "revenue", "o_orderdate", "o_shippriority")


def running_revenue(customers: DataFrame, orders: DataFrame, lines: DataFrame, **params) -> DataFrame:
    """One row per three-way match with its order's revenue so far, lines in :func:`line_order`.

    Output: ``l_orderkey, o_orderdate, o_shippriority, seq, l_linenumber, revenue``.
    Each group's last row carries the group's final revenue.
    """
    c, o, l = qualifying(customers, orders, lines, **params)
    pairs = order_pair_counts(c, o).groupBy(*ORDER_COLUMNS).agg(F.sum(COPIES).alias(COPIES))
    kids = l.select("l_orderkey", *LINE_COLUMNS)
    matches = expand(
        kids.join(pairs, kids["l_orderkey"] == pairs["o_orderkey"], "inner").select(
            "l_orderkey", "o_orderdate", "o_shippriority", *LINE_COLUMNS, COPIES
        )
    )
    ranked = running_totals(
        matches, line_order(), groups=GROUP_COLUMNS, value=line_revenue(),
        count_name="seq", sum_name="revenue",
    )
    return ranked.select(*GROUP_COLUMNS, "seq", "l_linenumber", as_revenue(F.col("revenue")).alias("revenue"))
