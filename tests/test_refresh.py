"""A stored result is merged bucket by bucket and stays equal to the query over all rows."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from shiprev import jobs
from shiprev.plans import refresh
from shiprev.sources.buckets import SLOTS, BucketedTable
from tests import fixtures as fx
from tests.conftest import assert_same_rows, data_dir, duck_rows, rows_of, sort_key


def files(store):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{store}/**/*.parquet", recursive=True)}


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_refresh_twice(spark, scratch, sf):
    folder, store = data_dir(sf), os.path.join(scratch, "store")
    cols, expected = duck_rows(folder, jobs.REFRESH_REVENUE_SQL)
    assert_same_rows(jobs.refresh_revenue(spark, folder, store=store), cols, expected)
    want = sorted(((r[0], r[2], r[3], r[1]) for r in rows_of(jobs.shipping_priority(spark, folder))), key=sort_key)
    assert sorted(rows_of(refresh.read_result(spark, store)), key=sort_key) == want
    before = files(store)
    assert_same_rows(jobs.refresh_revenue(spark, folder, store=store), cols, expected)
    assert files(store) == before


def test_only_touched_buckets_are_written(spark, scratch):
    store = os.path.join(scratch, "store")
    tables = fx.customers_df(spark), fx.orders_df(spark), fx.lines_df(spark)
    rows = [df.where(F.col(c).isin(keys)) for df, c, keys in zip(tables, ("c_custkey", "o_orderkey", "l_orderkey"), ([1, 3], [10, 13, 16], [10, 13, 16]))]
    rows[2] = rows[2].where("l_shipdate > '1993-03-15'")
    assert refresh.refresh(*rows, store).count() == 3
    before = files(store)
    late = fx.lines_df(spark, [(10, 9, "5.00", "0.00", "1995-05-01")], arrived={(10, 9): fx.at(30)})
    changed = rows_of(refresh.refresh(rows[0], rows[1], rows[2].union(late), store))
    assert [(r[0], r[3], r[4], r[5], r[6]) for r in changed] == [(10, False, 1, "290", "295")]
    after = files(store)
    assert before.items() <= after.items() and len(after) == len(before) + 1
    assert sorted((r[0], r[3]) for r in rows_of(refresh.read_result(spark, store))) == [(10, "295"), (13, "60"), (16, "60")]


def test_versions_can_be_made_again_and_space_is_bounded(spark, scratch):
    path = os.path.join(scratch, "table")
    frame = lambda *rows: spark.createDataFrame(rows, "k long, g string, v int")
    table = BucketedTable(spark, path, "k long, g string, v int", ["k", "g"], buckets=4, run="a")
    assert table.latest() is None and table.read(None).count() == 0
    table.merge(frame(*[(i, None, 0) for i in range(20)]), None, 0)
    for version in range(1, 8):
        for value in (-version, version):  # done twice from the same state, as after a failure
            table.merge(frame((3, None, value), (100 + version, "x", value)), version - 1, version)
    assert {(r.k, r.g): r.v for r in table.read(7).collect()} == {
        **{(i, None): 0 for i in range(20)}, (3, None): 7, **{(100 + v, "x"): v for v in range(1, 8)}
    }
    assert table.read(6).count() == 26
    with pytest.raises(ValueError, match="does not hold version 2"):
        table.read(2)
    table.merge(frame((3, None, 0)), 6, 7)
    table.merge(frame((3, None, 1)), 6, 7, note="again")
    assert table.latest() == 7 and table.note(7) == "again" and table.read(7).where("k = 107").count() == 0
    assert len(glob.glob(f"{path}/rows/_slot=*/_bucket=*")) <= SLOTS * 4
    with pytest.raises(ValueError, match="another run"):
        BucketedTable(spark, path, "k long, g string, v int", ["k", "g"], run="b")


def test_a_merge_that_dies_leaves_the_former_version(spark, scratch, monkeypatch):
    table = BucketedTable(spark, os.path.join(scratch, "t"), "k long, v int", ["k"], buckets=2)
    frame = lambda v: spark.createDataFrame([(k, v) for k in range(9)], "k long, v int")
    table.merge(frame(1), None, 0)
    monkeypatch.setattr("shiprev.sources.buckets.write_json", lambda *a: (_ for _ in ()).throw(RuntimeError("died")))
    with pytest.raises(RuntimeError):
        table.merge(frame(2), 0, 1)
    monkeypatch.undo()
    assert table.latest() == 0 and {r.v for r in table.read(0).collect()} == {1}
