"""The query's two inner equi-joins and the rows they leave waiting.

Every copy of a row counts, as in SQL. Instead of joining row copies against
row copies, each parent side is first collapsed to one row per distinct value
with a ``_copies`` count (a partial plus final hash aggregate), so both joins
are many-to-one. That keeps a hot key (one customer holding a large share of
all orders, one order holding a large share of all lines) to a single row on
the parent side, which lets adaptive execution split the child side of a
skewed partition, and it shrinks what is shuffled. Copies are restored with
``explode(sequence(1, _copies))`` only where the output lists pairs.

Parents are grouped by one column more than the join key. Were they grouped by the
key alone, the join would reuse that shuffle, and adaptive execution splits only
partitions of a shuffle made for the join itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"

ORDER_COLUMNS = ["o_orderkey", "o_orderdate", "o_shippriority"]
LINE_COLUMNS = ["l_linenumber", "l_extendedprice", "l_discount", "l_shipdate"]


def collapse(df: DataFrame, keys: Sequence[str], copies: str = COPIES) -> DataFrame:
    """One row per distinct ``keys`` value (nulls equal), with the number of rows holding it."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(copies))


def expand(df: DataFrame, copies: str = COPIES) -> DataFrame:
    """Repeats each row ``copies`` times and drops the count column."""
    one = F.lit(1).cast("long")
    return (
        df.withColumn("_copy", F.explode(F.sequence(one, F.col(copies).cast("long"))))
        .drop("_copy", copies)
    )


def customer_order_counts(
    customers: DataFrame,
    orders: DataFrame,
    order_columns: Sequence[str] = ORDER_COLUMNS,
    customer_columns: Sequence[str] = ("c_mktsegment",),
) -> DataFrame:
    """Orders joined to their customer, with ``_copies`` = number of matching customer rows.

    Output: ``c_custkey``, ``customer_columns``, ``order_columns`` and ``_copies``.
    One row per order row and segment of its customer (order copies stay separate
    rows); a null key never matches.
    """
    parents = collapse(customers.where(F.col("c_custkey").isNotNull()), ["c_custkey", "c_mktsegment"])
    kids = orders.select("o_custkey", *order_columns)
    joined = kids.join(parents, kids["o_custkey"] == parents["c_custkey"], "inner")
    return joined.select("c_custkey", *customer_columns, *order_columns, COPIES)


def join_customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every pair of a customer row and an order row with ``c_custkey = o_custkey``.

    Callers pass rows that already passed their filters. Output columns:
    ``c_custkey, c_mktsegment, o_orderkey, o_orderdate, o_shippriority``.
    """
    counts = customer_order_counts(customers, orders)
    return expand(counts).select("c_custkey", "c_mktsegment", *ORDER_COLUMNS)


def order_pair_counts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer-order pairs collapsed per distinct (customer, order columns), with their count."""
    counts = customer_order_counts(customers, orders, customer_columns=())
    return counts.groupBy("c_custkey", *ORDER_COLUMNS).agg(F.sum(COPIES).alias(COPIES))


def join_order_lines(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The three-way join: customer-order pairs extended with their lines.

    Output columns: ``c_custkey, o_orderkey, o_orderdate, o_shippriority,
    l_linenumber, l_extendedprice, l_discount, l_shipdate``.
    """
    pairs = order_pair_counts(customers, orders)
    kids = lines.select("l_orderkey", *LINE_COLUMNS)
    joined = kids.join(pairs, kids["l_orderkey"] == pairs["o_orderkey"], "inner")
    return expand(joined.select("c_custkey", *ORDER_COLUMNS, *LINE_COLUMNS, COPIES))


def waiting_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Order rows with no customer row among ``customers``; null customer keys included."""
    keys = customers.select("c_custkey", "c_mktsegment").where(F.col("c_custkey").isNotNull()).distinct()
    return orders.join(keys, orders["o_custkey"] == keys["c_custkey"], "left_anti")


def waiting_lines(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Line rows whose order key is the key of no customer-order pair."""
    paired = customer_order_counts(customers, orders, ["o_orderkey", "o_orderdate"], customer_columns=())
    keys = paired.select("o_orderkey", "o_orderdate").distinct()
    return lines.join(keys, lines["l_orderkey"] == keys["o_orderkey"], "left_anti")
