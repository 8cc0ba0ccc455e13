"""Data checks on the stream tables: duplicate keys, dangling foreign keys, join delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiprev.operators.joins import COPIES, collapse, expand

# Documented primary key of each stream table: first key column, second (or None).
PRIMARY_KEYS = {
    "cust_stream": ("c_custkey", None),
    "order_stream": ("o_orderkey", None),
    "line_stream": ("l_orderkey", "l_linenumber"),
}


def _key_conflicts_of(df: DataFrame, relation: str, key1: str, key2: str | None) -> DataFrame:
    content = [c for c in df.columns if c != "arrived_at"]
    keys = [key1] + ([key2] if key2 else [])
    # Only keys are shuffled to find the few that several rows hold; the contents of
    # those rows alone are then compared (nulls equal). All steps are partial+final
    # aggregates, so a key with many copies leaves each map task as one row.
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    repeated = repeated.select(*[F.col(k).alias(f"_{k}") for k in keys])
    held = df.select(*content).join(repeated, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_semi")
    per_key = collapse(held, content).groupBy(*keys).agg(
        F.sum(COPIES).cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("variants")
    )
    return per_key.select(
        F.lit(relation).alias("relation"),
        F.col(key1).cast("long").alias("key1"),
        (F.col(key2) if key2 else F.lit(None)).cast("int").alias("key2"),
        "copies",
        "variants",
        (F.col("variants") > 1).alias("conflicting"),
    )


def key_conflicts(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Key values held by two or more rows of a stream table, and whether those rows differ.

    ``variants`` counts distinct rows among the copies with ``arrived_at`` ignored.
    """
    frames = {"cust_stream": customers, "order_stream": orders, "line_stream": lines}
    parts = [_key_conflicts_of(frames[r], r, *PRIMARY_KEYS[r]) for r in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_rows(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order rows whose customer, and line rows whose order, appear in no parent row.

    Parents are distinct by key and one column more, so the anti join has a shuffle of
    its own and a hot key's children are split over tasks.
    """
    parents = customers.select(F.col("c_custkey").alias("k"), "c_mktsegment").distinct()
    order_keys = orders.select(F.col("o_orderkey").alias("k"), "o_orderdate").distinct()

    with_customer = orders.where(F.col("o_custkey").isNotNull())
    order_orphans = with_customer.join(parents, F.col("o_custkey") == F.col("k"), "left_anti").select(
        F.lit("order_stream").alias("relation"),
        F.col("o_orderkey").alias("child_key"),
        F.lit(None).cast("int").alias("line_number"),
        F.col("o_custkey").alias("parent_key"),
        "arrived_at",
    )
    line_orphans = lines.join(order_keys, F.col("l_orderkey") == F.col("k"), "left_anti").select(
        F.lit("line_stream").alias("relation"),
        F.col("l_orderkey").alias("child_key"),
        F.col("l_linenumber").alias("line_number"),
        F.col("l_orderkey").alias("parent_key"),
        "arrived_at",
    )
    return order_orphans.unionByName(line_orphans)


def match_release_delay(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """For each three-way match, how long its line waited for the later of its parents.

    Inputs are rows that already passed their filters. ``released_at`` is the
    latest ``arrived_at`` of the match's three rows; ``waited_us`` is
    ``released_at - line_arrived_at`` in microseconds, never negative.
    """
    parents = collapse(
        customers.where(F.col("c_custkey").isNotNull()).select("c_custkey", F.col("arrived_at").alias("c_at")),
        ["c_custkey", "c_at"],
    )
    kids = orders.select("o_orderkey", "o_custkey", F.col("arrived_at").alias("o_at"))
    pairs = kids.join(parents, kids["o_custkey"] == parents["c_custkey"], "inner")
    pairs = pairs.groupBy("o_orderkey", F.greatest("c_at", "o_at").alias("pair_at")).agg(
        F.sum(COPIES).alias(COPIES)
    )
    line_rows = lines.select("l_orderkey", "l_linenumber", F.col("arrived_at").alias("line_arrived_at"))
    joined = line_rows.join(pairs, line_rows["l_orderkey"] == pairs["o_orderkey"], "inner")
    released = F.greatest("pair_at", "line_arrived_at")
    out = joined.select(
        "l_orderkey",
        "l_linenumber",
        "line_arrived_at",
        released.alias("released_at"),
        (F.unix_micros(released) - F.unix_micros("line_arrived_at")).alias("waited_us"),
        COPIES,
    )
    return expand(out)


# Join keys whose rows a hot key would pile into one task: (relation, key column).
JOIN_KEYS = [
    ("cust_stream", "c_custkey"),
    ("order_stream", "o_custkey"),
    ("line_stream", "l_orderkey"),
]


def hot_keys(customers: DataFrame, orders: DataFrame, lines: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` join-key values holding the most rows of each stream table, with their share.

    Counts are partial+final aggregates; the top rows per table come from a
    distributed top-k, so only ``top`` rows per table are ever numbered together.
    Null keys join nothing and are left out. Output: ``relation, key_column,
    position, key, rows, share`` (share of the table's rows with a non-null key).
    """
    frames = {"cust_stream": customers, "order_stream": orders, "line_stream": lines}
    parts = []
    for relation, column in JOIN_KEYS:
        keyed = frames[relation].select(F.col(column).alias("key")).where(F.col("key").isNotNull())
        counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
        # The table's row count as a scalar subquery: one value, no join.
        total = keyed.select(F.count(F.lit(1))).scalar()
        top_rows = counts.orderBy(F.col("rows").desc(), F.col("key").asc()).limit(int(top))
        ranked = top_rows.select(
            F.lit(relation).alias("relation"),
            F.lit(column).alias("key_column"),
            F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("key").asc())).cast("long").alias("position"),
            F.col("key").cast("long").alias("key"),
            F.col("rows").cast("long").alias("rows"),
            (F.col("rows") / total).alias("share"),
        )
        parts.append(ranked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_state_size(customers: DataFrame, orders: DataFrame, lines: DataFrame, copies: int = 8) -> DataFrame:
    """Per arrival hour, the rows that the continuous join holds in its state store, and how
    many of them still wait for their parents.

    Inputs are rows that already passed their filters. An order waits from its
    arrival until the first qualifying row of its customer arrives; a line waits
    until its order has a qualifying customer, i.e. until the earliest release of
    any of its customer-order pairs. Rows whose parents never arrive wait forever.
    Each arrival and release is a +1 event in its hour; per relation the events
    are summed per hour and accumulated in hour order (one row per hour with an
    event, so the window holds hours, not rows). Output: ``relation, hour (start
    of the hour, UTC), arrived, released, waiting, held`` with cumulative counts.

    The join never drops a row, so ``held`` counts all that arrived. It keeps ``copies`` of
    each parent, one per state partition that a hot key is spread over: of customers, and of
    the pairs they form with orders (relation ``customer_orders``). These never wait.
    """
    # All have the segment asked for; grouping by it too gives the join its own shuffle.
    first_customer = customers.where(F.col("c_custkey").isNotNull()).groupBy("c_custkey", "c_mktsegment").agg(
        F.min("arrived_at").alias("c_first")
    )
    o = orders.select("o_orderkey", "o_custkey", F.col("arrived_at").alias("o_at"))
    o_rel = o.withColumn("n", F.lit(1)).join(first_customer, o["o_custkey"] == first_customer["c_custkey"], "left").select(
        "o_orderkey",
        "o_at",
        "n",
        F.when(F.col("c_first").isNotNull(), F.greatest("o_at", "c_first")).alias("released_at"),
    )
    pair_first = o_rel.where(F.col("released_at").isNotNull()).groupBy("o_orderkey").agg(
        F.min("released_at").alias("p_first")
    )
    # Only hours count below, so an order's lines are counted per hour before the join.
    l = lines.groupBy("l_orderkey", F.date_trunc("hour", "arrived_at").alias("l_at")).agg(F.count(F.lit(1)).alias("n"))
    l_rel = l.join(pair_first, l["l_orderkey"] == pair_first["o_orderkey"], "left").select(
        "l_at",
        "n",
        F.when(F.col("p_first").isNotNull(), F.greatest("l_at", "p_first")).alias("released_at"),
    )

    def events(df: DataFrame, relation: str, arrived: str) -> DataFrame:
        arrivals = df.select(F.date_trunc("hour", arrived).alias("hour"), F.col("n").alias("a"), F.lit(0).alias("r"))
        releases = df.where(F.col("released_at").isNotNull()).select(
            F.date_trunc("hour", "released_at").alias("hour"), F.lit(0).alias("a"), F.col("n").alias("r")
        )
        return arrivals.unionByName(releases).groupBy("hour").agg(
            F.sum("a").alias("a"), F.sum("r").alias("r")
        ).select(F.lit(relation).alias("relation"), "*")

    arrivals = customers.where(F.col("c_custkey").isNotNull()).groupBy(
        "c_custkey", F.date_trunc("hour", "arrived_at").alias("c_at")
    ).agg(F.count(F.lit(1)).alias("n"))
    pairs = o.join(arrivals, F.col("o_custkey") == F.col("c_custkey")).select("n", F.greatest("o_at", "c_at").alias("at"))
    parents = [
        events(df.withColumn("released_at", F.col(at)), relation, at)
        for df, relation, at in ((arrivals, "cust_stream", "c_at"), (pairs, "customer_orders", "at"))
    ]
    per_hour = events(o_rel, "order_stream", "o_at").unionByName(events(l_rel, "line_stream", "l_at"))
    per_hour = per_hour.unionByName(parents[0]).unionByName(parents[1])
    upto = Window.partitionBy("relation").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    arrived = F.sum("a").over(upto).cast("long")
    released = F.sum("r").over(upto).cast("long")
    return per_hour.select(
        "relation",
        "hour",
        arrived.alias("arrived"),
        released.alias("released"),
        (arrived - released).alias("waiting"),
        (arrived * F.when(F.col("relation").isin("cust_stream", "customer_orders"), copies).otherwise(1)).alias("held"),
    )
