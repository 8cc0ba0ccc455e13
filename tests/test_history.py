"""Stored histories grow with arriving rows and equal those made at once; results are compared."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from shiprev import cli
from shiprev.operators.backlog import compare_results
from shiprev.plans import history
from shiprev.sources.tables import stream_tables
from tests import fixtures as fx
from tests.conftest import data_dir, rows_of, sort_key


def test_histories_in_parts_equal_those_made_at_once(spark, scratch):
    tables = stream_tables(spark, data_dir("odd"))
    parts, whole = os.path.join(scratch, "parts"), os.path.join(scratch, "whole")
    for until in ("2026-01-08", "2026-01-10", "2027-01-01"):
        history.update(spark, parts, *[df.where(F.col("arrived_at") < until) for df in tables], buckets=4)
    history.update(spark, whole, *tables, buckets=4)
    got = sorted(rows_of(history.read_all(spark, parts)), key=sort_key)
    assert got == sorted(rows_of(history.read_all(spark, whole)), key=sort_key)
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{parts}/**/*", recursive=True)}
    history.update(spark, parts, *tables, buckets=4)  # the same arrivals again
    assert files == {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{parts}/**/*", recursive=True)}


def test_a_version_that_returns_is_a_new_one(spark, scratch):
    sent = [("BUILDING", 1), ("BUILDING", 2), (None, 3), ("building", 3), (None, 4), ("BUILDING", 5)]
    rows = [fx.customers_df(spark, [(1, s)], arrived={1: fx.at(h)}) for s, h in sent]
    for customers in (rows[0].union(rows[1]).union(rows[2]).union(rows[3]), rows[4].union(rows[5])):
        history.update(spark, scratch, customers, fx.orders_df(spark, []), fx.lines_df(spark, []))
    got = sorted((r[3], r[6], r[4], r[5]) for r in rows_of(history.read_all(spark, scratch)))
    hour = lambda h: fx.at(h).isoformat()
    assert got == [
        (1, "BUILDING", hour(1), hour(3)), (2, "building", hour(3), hour(4)),
        (3, None, hour(4), hour(5)), (4, "BUILDING", hour(5), None),
    ]


def test_compared_results(spark, scratch):
    schema = "l_orderkey long, revenue string, o_orderdate date, o_shippriority int"
    day = fx.D("1995-01-01")
    first = [(1, "5", day, None), (2, "5", day, 0), (3, None, day, 0), (4, None, day, 0), (5, "1", None, 0)]
    second = [(1, "5", day, None), (2, "7.5", day, 0), (3, None, day, 0), (4, "1", day, 0), (6, None, day, 0)]
    paths = [os.path.join(scratch, n) for n in ("first", "second", "out")]
    frames = [spark.createDataFrame(r, schema).withColumn("revenue", F.col("revenue").cast("decimal(31,4)")) for r in (first, second)]
    for df, path in zip(frames, paths):
        df.write.parquet(path)
    cli.main(["compare", "--first", paths[0], "--second", paths[1], "--output", paths[2]])
    assert sorted((r[0], *r[3:]) for r in rows_of(spark.read.parquet(paths[2]))) == [
        (2, "changed", "5", "7.5", "2.5"), (4, "changed", None, "1", "1"),
        (5, "only_first", "1", None, "-1"), (6, "only_second", None, None, "0"),
    ]
    assert compare_results(frames[0], frames[0]).count() == 0
