"""Reports over time: open orders per day, refreshed totals, and what a retention would lose."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiprev.functions.revenue import as_revenue, line_revenue
from shiprev.operators.aggregates import GROUP_COLUMNS
from shiprev.operators.joins import COPIES, ORDER_COLUMNS, collapse, customer_order_counts

DAY_US = 24 * 3600 * 1_000_000


def shipping_backlog(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per calendar day, the orders placed before it with lines shipped after it.

    ``customers`` has the rows of one segment. A match of a customer, an order and a line is
    open on the days strictly between the order and the shipping date. Output: ``day,
    open_orders, open_lines, open_revenue``, for days with an open match.

    An order's lines are summed per shipping date before the join. Each sum then enters at
    the day after the order date and leaves at the shipping date, so the days between are
    never listed per line: totals run over one row per day. Orders count from their first to
    their last open day, gaps between their rows left out.
    """
    pairs = customer_order_counts(customers, orders.where(F.col("o_orderdate").isNotNull()), customer_columns=())
    pairs = pairs.groupBy("o_orderkey", "o_orderdate").agg(F.sum(COPIES).alias(COPIES))
    shipped = (
        lines.where(F.col("l_shipdate").isNotNull())
        .groupBy("l_orderkey", "l_shipdate")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(line_revenue()).alias("terms"),
            F.coalesce(F.sum(line_revenue()), F.lit(0)).alias("total"),
        )
    )
    spans = shipped.join(pairs, F.col("l_orderkey") == F.col("o_orderkey")).select(
        "l_orderkey",
        F.date_add("o_orderdate", 1).alias("start"),
        F.col("l_shipdate").alias("end"),
        *[(F.col(c) * F.col(COPIES)).alias(c) for c in ("n", "terms", "total")],
    )
    spans = spans.where(F.col("start") < F.col("end"))

    # The days on which an order is open: its spans, merged where they touch or overlap.
    dates = spans.groupBy("l_orderkey", "start").agg(F.max("end").alias("end"))
    before = Window.partitionBy("l_orderkey").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest("start", F.coalesce(F.max("end").over(before), F.col("start")))
    dates = dates.select(fresh.alias("start"), "end").where(F.col("start") < F.col("end"))

    none = F.lit(0).cast("long")
    money = F.lit(0).cast("decimal(38,4)")

    def changes(day: str, sign: int) -> tuple[DataFrame, DataFrame]:
        orders_ = dates.select(F.col(day).alias("day"), F.lit(sign).cast("long").alias("o"), none.alias("n"), none.alias("terms"), money.alias("total"))
        lines_ = spans.select(
            F.col(day).alias("day"), none.alias("o"), *[(F.col(c) * sign).alias(c) for c in ("n", "terms")],
            (F.col("total") * sign).cast("decimal(38,4)").alias("total"),
        )
        return orders_, lines_

    parts = [*changes("start", 1), *changes("end", -1)]
    steps = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    steps = steps.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("o", "n", "terms", "total")])
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = steps.select(
        "day", F.lead("day").over(Window.orderBy("day")).alias("next"), *[F.sum(c).over(upto).alias(c) for c in ("o", "n", "terms", "total")]
    )
    # A level holds until the next day on which anything changes.
    days = F.explode(F.sequence("day", F.date_sub("next", 1)))
    return levels.where("n > 0").select(
        days.alias("day"),
        F.col("o").alias("open_orders"),
        F.col("n").alias("open_lines"),
        as_revenue(F.when(F.col("terms") > 0, F.col("total"))).alias("open_revenue"),
    )


def refresh_revenue(customers: DataFrame, orders: DataFrame, lines: DataFrame, since: dt.datetime | str) -> DataFrame:
    """The groups whose revenue rests on a row that arrived at or after ``since``.

    Inputs are rows that passed their filters. Output: the group, ``is_new`` (no match among
    older rows), ``new_matches``, ``revenue_before`` over older rows and ``revenue`` over all.
    Each relation is summed with its old rows apart before the joins, so that matches of old
    rows alone and of all rows come from the same pass.
    """
    since = F.lit(since).cast("timestamp")  # also takes a column
    old = lambda: F.col("arrived_at") < since
    both = lambda: (F.count(F.lit(1)), F.count(F.when(old(), 1)))
    n, was = both()
    parents = customers.where(F.col("c_custkey").isNotNull()).groupBy("c_custkey", "c_mktsegment").agg(
        n.alias("c"), was.alias("c_old")
    )
    kids = orders.groupBy("o_custkey", *ORDER_COLUMNS).agg(n.alias("o"), was.alias("o_old"))
    pairs = kids.join(parents, F.col("o_custkey") == F.col("c_custkey")).groupBy(*ORDER_COLUMNS).agg(
        F.sum(F.col("c") * F.col("o")).alias("p"), F.sum(F.col("c_old") * F.col("o_old")).alias("p_old")
    )
    totals = lines.groupBy("l_orderkey").agg(
        n.alias("l"),
        was.alias("l_old"),
        F.sum(line_revenue()).alias("total"),
        F.sum(F.when(old(), line_revenue())).alias("total_old"),
    )
    counts = F.col("p") * F.col("l"), F.col("p_old") * F.col("l_old")
    found = pairs.join(totals, F.col("o_orderkey") == F.col("l_orderkey"))
    return found.where(counts[0] > counts[1]).select(
        *GROUP_COLUMNS,
        (counts[1] == 0).alias("is_new"),
        (counts[0] - counts[1]).alias("new_matches"),
        as_revenue(F.when(counts[1] > 0, F.col("total_old") * F.col("p_old"))).alias("revenue_before"),
        as_revenue(F.col("total") * F.col("p")).alias("revenue"),
    )


def retention_loss(customers: DataFrame, orders: DataFrame, lines: DataFrame, most_days: int = 7) -> DataFrame:
    """What the continuous query would lose if waiting rows were dropped after 1 to ``most_days`` days.

    Inputs are rows that passed their filters. In a match the order row waits for its
    customer, and the line row for the later of both. Output: ``retention_days, lost_matches,
    lost_revenue, changed_orders, missing_orders``.

    Each match counts under the number of days that would just keep it, capped beyond the
    longest asked for; lines of an order that arrived together are summed before the join.
    """
    parents = collapse(
        customers.where(F.col("c_custkey").isNotNull()).select("c_custkey", F.col("arrived_at").alias("c_at")),
        ["c_custkey", "c_at"],
    )
    kids = orders.select("o_custkey", *ORDER_COLUMNS, F.unix_micros("arrived_at").alias("o_at"))
    c_at = F.unix_micros("c_at")
    days = lambda wait: F.least(F.ceil(F.greatest(wait, F.lit(0)) / DAY_US), F.lit(most_days + 1)).cast("int")
    pairs = (
        kids.join(parents, F.col("o_custkey") == F.col("c_custkey"))
        .groupBy(*ORDER_COLUMNS, F.greatest(c_at, "o_at").alias("pair_at"), days(c_at - F.col("o_at")).alias("order_days"))
        .agg(F.sum(COPIES).alias(COPIES))
    )
    arrived = lines.groupBy("l_orderkey", F.unix_micros("arrived_at").alias("l_at")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(line_revenue()), F.lit(0)).alias("total")
    )
    kept_by = F.greatest("order_days", days(F.col("pair_at") - F.col("l_at")))
    groups = (
        arrived.join(pairs, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy(*GROUP_COLUMNS, kept_by.alias("needs"))
        .agg(F.sum(F.col("n") * F.col(COPIES)).alias("n"), F.sum(F.col("total") * F.col(COPIES)).alias("total"))
    )
    # Per group the shortest and longest need decide when it changes and when it is gone.
    span = groups.groupBy(*GROUP_COLUMNS).agg(F.min("needs").alias("least"), F.max("needs").alias("most"))
    sums = groups.groupBy("needs").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    sums = sums.select("needs", "n", "total", F.lit(0).alias("changed"), F.lit(0).alias("missing"))
    one = lambda column, a, b: span.groupBy(F.col(column).alias("needs")).agg(F.count(F.lit(1)).alias("g")).select(
        "needs", F.lit(0).alias("n"), F.lit(0).alias("total"), (F.col("g") * a).alias("changed"), (F.col("g") * b).alias("missing")
    )
    # One row per number of days from here on; what needs n days is lost to all shorter ones.
    needs = sums.unionByName(one("most", 1, 0)).unionByName(one("least", 0, 1)).where("needs > 1")
    shorter = needs.withColumn("retention_days", F.explode(F.sequence(F.lit(1), F.col("needs") - 1))).drop("needs")
    none = [F.lit(0).alias(c) for c in ("n", "total", "changed", "missing")]
    asked = customers.sparkSession.range(1, most_days + 1).select(*none, F.col("id").cast("int").alias("retention_days"))
    return (
        shorter.unionByName(asked)
        .groupBy("retention_days")
        .agg(
            F.sum("n").cast("long").alias("lost_matches"),
            as_revenue(F.sum("total")).alias("lost_revenue"),
            F.sum("changed").cast("long").alias("changed_orders"),
            F.sum("missing").cast("long").alias("missing_orders"),
        )
    )


def delaying_suppliers(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per supplier, the completed orders that it delayed while all other suppliers were on time.

    A supplier is late in an order with any line received after its commit date. Orders with
    one supplier do not count. Lines are first reduced to one row per order and supplier, so
    an order with very many lines leaves each task small. Sorted by number, then supplier.
    """
    late = F.coalesce(F.col("l_receiptdate") > F.col("l_commitdate"), F.lit(False))
    each = lines.where(F.col("l_suppkey").isNotNull()).groupBy("l_orderkey", "l_suppkey").agg(F.max(late).alias("late"))
    only = each.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("suppliers"),
        F.count_if("late").alias("n_late"),
        F.max(F.when(F.col("late"), F.col("l_suppkey"))).alias("l_suppkey"),
    )
    done = orders.where(F.col("o_orderstatus") == "F").select("o_orderkey")
    found = only.where("suppliers > 1 and n_late = 1").join(done, F.col("l_orderkey") == F.col("o_orderkey"), "left_semi")
    counts = found.groupBy("l_suppkey").agg(F.count(F.lit(1)).alias("delayed_orders"))
    return counts.orderBy(F.desc("delayed_orders"), "l_suppkey")


def compare_results(first: DataFrame, second: DataFrame) -> DataFrame:
    """The orders on which two results of the query differ: held by one only, or with another revenue.

    Rows correspond when all three group columns are equal, nulls included. Output: the group,
    ``status`` (``only_first``, ``only_second`` or ``changed``), both revenues and their
    difference, to which a missing or null revenue adds nothing.
    """
    side = lambda df, name: df.select(*[F.col(c).alias(f"{name}_{c}") for c in GROUP_COLUMNS], F.struct("revenue").alias(name))
    same = [F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")) for c in GROUP_COLUMNS]
    both = side(first, "a").join(side(second, "b"), same, "full").where(~F.col("a").eqNullSafe(F.col("b")))
    status = F.when(F.col("b").isNull(), "only_first").when(F.col("a").isNull(), "only_second").otherwise("changed")
    here = F.col("a").isNotNull()
    revenue = lambda name: F.coalesce(F.col(f"{name}.revenue"), F.lit(0).cast("decimal(31,4)"))
    return both.select(
        *[F.when(here, F.col(f"a_{c}")).otherwise(F.col(f"b_{c}")).alias(c) for c in GROUP_COLUMNS],
        status.alias("status"),
        F.col("a.revenue").alias("first_revenue"),
        F.col("b.revenue").alias("second_revenue"),
        (revenue("b") - revenue("a")).cast("decimal(32,4)").alias("difference"),
    )
