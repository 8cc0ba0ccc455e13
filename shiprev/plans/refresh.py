"""Keeps a stored result of the query up to date with newly arrived rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprev.operators.aggregates import GROUP_COLUMNS, order_revenue
from shiprev.operators.backlog import refresh_revenue
from shiprev.sources.buckets import BUCKETS, BucketedTable
from shiprev.storage import stored

SCHEMA = "l_orderkey long, o_orderdate date, o_shippriority int, revenue decimal(31,4)"


def refresh(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, store: str,
    since: dt.datetime | str | None = None, buckets: int = BUCKETS,
) -> DataFrame:
    """Merges the orders that rows arriving since ``since`` have changed into the table at ``store``.

    Inputs are rows that passed their filters. Returns the report of
    :func:`shiprev.operators.backlog.refresh_revenue`. An empty ``store`` first gets the
    result over the older rows. Without ``since``, rows are new that arrived after the last
    arrival of the refresh before. Only buckets with an order whose stored revenue
    differs are written, so the same arrivals change nothing when they come again.
    """
    spark = customers.sparkSession
    table = BucketedTable(spark, store, SCHEMA, GROUP_COLUMNS, buckets)
    last = [df.agg(F.max(F.unix_micros("arrived_at"))).first()[0] for df in (customers, orders, lines)]
    upto = max((t for t in last if t is not None), default=None)
    version = table.latest()
    if since is None:
        before = table.note(version) if version is not None else None
        since = F.timestamp_micros(F.lit(-(2**62) if before is None else before + 1))
    since = since if not isinstance(since, str | dt.datetime) else F.lit(since).cast("timestamp")

    if version is None:
        old = (df.where(F.col("arrived_at") < since) for df in (customers, orders, lines))
        version = 0
        table.merge(stored(order_revenue(*old), "revenue"), None, version, upto)
    changed = stored(refresh_revenue(customers, orders, lines, since), "changed")
    before = table.read(version, table.touched(changed)).alias("old")
    same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in [*GROUP_COLUMNS, "revenue"]]
    differing = stored(changed.alias("new").join(before, same, "left_anti"), "differing")
    if differing.head(1) or table.note(version) != upto:
        table.merge(differing, version, version + 1, upto)
    return changed


def read_result(spark, store: str) -> DataFrame:
    """The stored result: ``l_orderkey, o_orderdate, o_shippriority, revenue``, in no order."""
    table = BucketedTable(spark, store, SCHEMA, GROUP_COLUMNS)
    return table.read(table.latest())
