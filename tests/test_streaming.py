"""The continuous query on hand-made rows that arrive in different orders, with restarts."""

from __future__ import annotations

import glob
import os
import shutil

import pytest

from shiprev.streaming import jobs as sj
from shiprev.streaming import distinct, snapshot
from tests import fixtures as fx
from tests.conftest import rows_of

NAMES = {"c": "cust_stream", "o": "order_stream", "l": "line_stream"}


class Arrivals:
    """Folders a streaming job watches, fed one delivery at a time."""

    def __init__(self, spark, root):
        self.spark, self.root, self.n = spark, root, 0
        self.inbox = {k: os.path.join(root, "inbox", v) for k, v in NAMES.items()}
        for p in self.inbox.values():
            os.makedirs(p, exist_ok=True)

    def deliver(self, key, df):
        tmp = os.path.join(self.root, "staging", str(self.n))
        df.coalesce(1).write.parquet(tmp)
        for f in glob.glob(os.path.join(tmp, "*.parquet")):
            shutil.copy(f, os.path.join(self.inbox[key], f"delivery-{self.n:04d}.parquet"))
        self.n += 1

    def run(self, out, ckpt, **options):
        q = sj.start_shipping_priority(self.spark, os.path.join(self.root, "inbox"), out, ckpt, **options)
        sj.run_until_done(q, 600)


def frames(spark):
    return {"c": fx.customers_df(spark), "o": fx.orders_df(spark), "l": fx.lines_df(spark)}


def final(spark, out):
    snap = snapshot.read_snapshot(spark, out).select("l_orderkey", "revenue", "o_orderdate", "o_shippriority")
    return sorted(rows_of(snap))


@pytest.mark.parametrize("order", ["col", "clo", "ocl", "olc", "lco", "loc"])
def test_any_arrival_order_gives_the_batch_answer(spark, scratch, order):
    arrivals = Arrivals(spark, scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    f = frames(spark)
    for i, key in enumerate(order):
        arrivals.deliver(key, f[key])
        arrivals.run(out, ckpt)
        if i < 2:
            assert snapshot.snapshot_versions(spark, out) == [] or final(spark, out) == []
    assert final(spark, out) == sorted(fx.EXPECTED)
    log = rows_of(snapshot.read_update_log(spark, out))
    # Lines of order 10 are released together; ties are taken smallest term first.
    assert sorted((r[0], r[3], r[5]) for r in log) == [(10, 1, "90"), (10, 2, "290"), (13, 1, "60"), (16, 1, "60")]


def test_late_parent_releases_waiting_rows_and_later_lines_update(spark, scratch):
    arrivals = Arrivals(spark, scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    f = frames(spark)
    for key in "col":
        arrivals.deliver(key, f[key])
    arrivals.run(out, ckpt)
    first = final(spark, out)
    assert first == sorted(fx.EXPECTED)

    # Customer 9 arrives last and releases order 14; a credit line lowers order 10.
    arrivals.deliver("c", fx.customers_df(spark, [(9, "BUILDING")], arrived={9: fx.at(20)}))
    arrivals.deliver("l", fx.lines_df(spark, [(10, 4, "-40.00", "0.00", "1995-04-01")], arrived={(10, 4): fx.at(21)}))
    arrivals.run(out, ckpt)
    got = {r[0]: r[1] for r in final(spark, out)}
    assert got == {10: "250", 13: "60", 16: "60", 14: "70"}

    log = rows_of(snapshot.read_update_log(spark, out))
    by_group: dict[int, list] = {}
    for r in log:
        by_group.setdefault(r[0], []).append(r)
    for rows in by_group.values():
        rows.sort(key=lambda r: r[3])
        assert [r[3] for r in rows] == list(range(1, len(rows) + 1))  # no gaps
        assert all(a[4] <= b[4] for a, b in zip(rows, rows[1:]))  # release times never decrease
    assert [r[5] for r in sorted(by_group[10], key=lambda r: r[3])][-1] == "250"
    snap = {r[0]: r for r in rows_of(snapshot.read_snapshot(spark, out))}
    assert snap[10][4] == 3 and snap[14][4] == 1


def test_bounded_batches_keep_release_times_in_order(spark, scratch):
    arrivals = Arrivals(spark, scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    lines = [(10, n, "10.00", "0.00", "1995-04-01") for n in range(1, 5)]
    arrivals.deliver("c", fx.customers_df(spark, [(1, "BUILDING")], arrived={1: fx.at(0)}))
    arrivals.deliver("o", fx.orders_df(spark, [fx.ORDERS[0]]))
    for i, line in enumerate(lines):  # the customer comes again between the lines
        arrivals.deliver("l", fx.lines_df(spark, [line], arrived={(10, i + 1): fx.at(10 + 2 * i)}))
        arrivals.deliver("c", fx.customers_df(spark, [(1, "BUILDING")], arrived={1: fx.at(11 + 2 * i)}))
    arrivals.run(out, ckpt, max_files_per_trigger=1)
    log = sorted((r[3], r[4]) for r in rows_of(snapshot.read_update_log(spark, out)))
    assert [seq for seq, _ in log] == list(range(1, 21))
    assert [at for _, at in log] == sorted(at for _, at in log)
    assert len(snapshot.snapshot_versions(spark, out)) == snapshot.SLOTS


def test_scan_delivers_every_row_once_across_restarts(spark, scratch):
    arrivals = Arrivals(spark, scratch)
    out, ckpt = os.path.join(scratch, "scan"), os.path.join(scratch, "scan-ckpt")
    first = fx.customers_df(spark, fx.CUSTOMERS[:3])
    second = fx.customers_df(spark, fx.CUSTOMERS[3:] + [fx.CUSTOMERS[0]])  # a repeated row stays repeated
    for part in (first, second):
        arrivals.deliver("c", part)
        sj.run_until_done(sj.start_scan(spark, arrivals.inbox["c"], "cust_stream", out, ckpt), 600)
    sj.run_until_done(sj.start_scan(spark, arrivals.inbox["c"], "cust_stream", out, ckpt), 600)  # nothing new
    got = sorted(rows_of(spark.read.parquet(out)), key=str)
    want = sorted(rows_of(first) + rows_of(second), key=str)
    assert got == want


def test_distinct_customers_never_emit_a_pair_twice(spark, scratch):
    arrivals = Arrivals(spark, scratch)
    out, ckpt = os.path.join(scratch, "distinct"), os.path.join(scratch, "distinct-ckpt")
    early = fx.customers_df(spark, [(1, "BUILDING"), (1, "BUILDING"), (2, "BUILDING"), (3, "building")],
                            arrived={1: fx.at(1), 2: fx.at(2), 3: fx.at(1)})
    late = fx.customers_df(spark, [(1, "BUILDING"), (4, "BUILDING")], arrived={1: fx.at(9), 4: fx.at(9)})
    for part in (early, late):
        arrivals.deliver("c", part)
        sj.run_until_done(sj.start_distinct_customers(spark, arrivals.inbox["c"], out, ckpt), 600)
    got = sorted(rows_of(distinct.read_first_seen(spark, out)))
    assert got == [
        (1, "BUILDING", fx.at(1).isoformat()),
        (2, "BUILDING", fx.at(2).isoformat()),
        (4, "BUILDING", fx.at(9).isoformat()),
    ]
