"""History tables: every version that a customer, order or line has had, and when it held."""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiprev.sources.buckets import BUCKETS, BucketedTable
from shiprev.storage import stored_for_now

#: Per stream table its key columns and the values that make a version, which also settle ties.
RELATIONS = {
    "cust_stream": (["c_custkey"], ["c_mktsegment"]),
    "order_stream": (["o_orderkey"], ["o_custkey", "o_orderdate", "o_shippriority"]),
    "line_stream": (["l_orderkey", "l_linenumber"], ["l_extendedprice", "l_discount", "l_shipdate"]),
}
VALUES = {
    "c_mktsegment": "string", "o_custkey": "long", "o_orderdate": "date", "o_shippriority": "int",
    "l_extendedprice": "decimal(15,2)", "l_discount": "decimal(4,2)", "l_shipdate": "date",
}


def versions(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """``key1, key2, version, valid_from, valid_to`` and ``values`` of rows with ``valid_from``.

    Of rows of one key at the same instant the greatest counts. A row equal to the version
    then current changes nothing; one that returns after another is a new version.
    """
    own = Window.partitionBy("key1", "key2").orderBy("valid_from")
    value = F.struct(*values).alias("value")
    at = rows.groupBy(F.col(keys[0]).alias("key1"), (F.col(keys[1]) if keys[1:] else F.lit(None).cast("int")).alias("key2"), "valid_from").agg(
        F.max(value).alias("value")
    )
    begun = at.withColumn("before", F.lag("value").over(own)).where(~F.col("value").eqNullSafe(F.col("before")))
    return begun.select(
        "key1", "key2", F.row_number().over(own).cast("long").alias("version"), "valid_from",
        F.lead("valid_from").over(own).alias("valid_to"), "value.*",
    )


def _table(spark: SparkSession, store: str, relation: str, buckets: int = BUCKETS) -> BucketedTable:
    schema = "key1 long, key2 int, version long, valid_from timestamp, valid_to timestamp"
    schema += "".join(f", {c} {VALUES[c]}" for c in RELATIONS[relation][1])
    return BucketedTable(spark, os.path.join(store, relation), schema, ["key1", "key2"], buckets)


def update(
    spark: SparkSession, store: str, customers: DataFrame, orders: DataFrame, lines: DataFrame, buckets: int = BUCKETS
) -> None:
    """Brings the histories under ``store`` up to date with arrived rows, old ones included or not.

    Only rows that arrived after the last update are new; arrival times of later deliveries
    must be later. The histories of their keys are taken up again, all others stay as stored.
    """
    for (relation, (keys, values)), rows in zip(RELATIONS.items(), (customers, orders, lines)):
        table = _table(spark, store, relation, buckets)
        last = table.latest()
        upto = None if last is None else table.note(last)
        if upto is not None:
            rows = rows.where(F.col("arrived_at") > F.timestamp_micros(F.lit(upto)))
        newest = rows.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
        if newest is None:
            continue
        named = rows.select(*keys, F.col("arrived_at").alias("valid_from"), *values)
        if last is not None:
            of = named.select(F.col(keys[0]).alias("key1"), (F.col(keys[1]) if keys[1:] else F.lit(None).cast("int")).alias("key2")).distinct()
            held = table.read(last, table.touched(of)).alias("a").join(
                of.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in ("key1", "key2")], "left_semi"
            )
            named = named.unionByName(held.select(*[F.col(f"key{i}").alias(k) for i, k in enumerate(keys, 1)], "valid_from", *values))
        with stored_for_now(versions(named, keys, values), "versions") as changes:
            table.merge(changes, last, 0 if last is None else last + 1, newest)


def read_all(spark: SparkSession, store: str) -> DataFrame:
    """The stored versions of all relations, values of other relations null."""
    parts = []
    for relation, (_, values) in RELATIONS.items():
        table = _table(spark, store, relation)
        columns = [(F.col(c) if c in values else F.lit(None).cast(t)).alias(c) for c, t in VALUES.items()]
        rows = table.read(table.latest())
        parts.append(rows.select(F.lit(relation).alias("relation"), "key1", "key2", "version", "valid_from", "valid_to", *columns))
    return functools.reduce(DataFrame.unionByName, parts)
