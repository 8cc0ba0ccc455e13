"""Rows sent again replace earlier ones: results follow the current rows, whatever the batches."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql.types import DateType, DecimalType, StructType

from shiprev import schemas
from shiprev.sources.buckets import BucketedTable
from shiprev.streaming import updates
from tests import fixtures as fx
from tests.conftest import rows_of

NAMES = ("cust_stream", "order_stream", "line_stream")


COLUMNS = (
    ("c_custkey", "c_mktsegment"),
    ("o_orderkey", "o_custkey", "o_orderdate", "o_shippriority"),
    ("l_orderkey", "l_linenumber", "l_extendedprice", "l_discount", "l_shipdate"),
)
SCHEMA = StructType(list({f.name: f for n in NAMES for f in schemas.STREAM_SCHEMAS[n]}.values()))


def arrivals(spark, customers=(), orders=(), lines=()):
    """One batch of rows ``(values..., hour of arrival)`` of all three relations."""
    typed = {DateType: dt.date.fromisoformat, DecimalType: Decimal}
    value = lambda f, x: typed.get(type(f.dataType), lambda v: v)(x) if x is not None else None
    rows = []
    for names, relation in zip(COLUMNS, (customers, orders, lines)):
        for r in relation:
            found = dict(zip(names, r)) | {"arrived_at": fx.at(r[-1])}
            rows.append(tuple(value(f, found.get(f.name)) for f in SCHEMA))
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), SCHEMA)


class Updates:
    def __init__(self, spark, root):
        self.spark, self.out, self.ckpt, self.n = spark, os.path.join(root, "out"), os.path.join(root, "ckpt"), 0

    def send(self, again=False, **rows):
        batch = arrivals(self.spark, **rows)
        for _ in range(1 + again):  # a new handler each time, as after a restart
            updates.UpdateSink(self.out, self.ckpt, buckets=4)(batch, self.n)
        self.n += 1
        return {r[0]: r[1:] for r in rows_of(updates.read_current(self.spark, self.out))}

    def changes(self):
        rows = sorted(rows_of(updates.read_changes(self.spark, self.out)), key=lambda r: (r[6], r[0]))
        return [(r[6], r[0], r[1], r[4], r[5]) for r in rows]


def test_corrections_revise_and_withdraw_orders(spark, scratch):
    u = Updates(spark, scratch)
    line = (10, 1, "100.00", "0.10", "1995-04-01")
    assert u.send(orders=[(10, 1, "1995-01-01", 0, 1), (11, 1, "1995-01-02", 0, 1)], lines=[(*line, 2)]) == {}
    assert u.send(customers=[(1, "BUILDING", 3)]) == {10: ("90", "1995-01-01", 0)}
    # A changed price, twice the same batch, and a copy of the current row, which changes nothing.
    assert u.send(again=True, lines=[(10, 1, "200.00", "0.10", "1995-04-01", 4), (11, 1, "5.00", None, "1995-04-01", 4)]) == {
        10: ("180", "1995-01-01", 0), 11: (None, "1995-01-02", 0)
    }
    u.send(lines=[(10, 1, "200.00", "0.10", "1995-04-01", 5)])
    # A date moved beyond the cutoff, and back to another day.
    assert u.send(orders=[(10, 1, "1995-05-01", 0, 6)]) == {11: (None, "1995-01-02", 0)}
    assert u.send(orders=[(10, 1, "1995-02-01", 0, 7)])[10] == ("180", "1995-02-01", 0)
    # A shipping date that no longer qualifies, and a changed segment.
    assert u.send(lines=[(11, 1, "5.00", "0.00", "1993-01-01", 8)]) == {10: ("180", "1995-02-01", 0)}
    assert u.send(customers=[(1, "MACHINERY", 9)]) == {}
    # An older row that arrives late does not count.
    assert u.send(customers=[(1, "BUILDING", 8)]) == {}
    assert u.changes() == [
        (1, 10, "added", None, "90"), (2, 10, "changed", "90", "180"), (2, 11, "added", None, None),
        (4, 10, "withdrawn", "180", None), (5, 10, "added", None, "180"), (6, 11, "withdrawn", None, None),
        (7, 10, "withdrawn", "180", None),
    ]


@pytest.mark.parametrize("seed", range(2))
def test_random_updates_equal_the_query_over_current_rows(spark, scratch, seed):
    rng, u = random.Random(seed), Updates(spark, scratch)
    current: list[dict] = [{}, {}, {}]
    for batch in range(4):
        hour = lambda: batch * 2 + rng.randrange(3)  # batches overlap, and times repeat
        rows = {
            "customers": [(rng.randrange(4), rng.choice(["BUILDING", "building", None]), hour()) for _ in range(4)],
            "orders": [(rng.randrange(6), rng.choice([0, 1, 2, 3, None]), rng.choice(["1995-01-01", "1995-02-01", "1996-01-01", None]), rng.choice([0, None]), hour()) for _ in range(6)],
            "lines": [(rng.randrange(6), rng.randrange(1, 3), rng.choice(["1.00", "-2.00", None]), rng.choice(["0.10", None]), rng.choice(["1995-04-01", "1993-01-01"]), hour()) for _ in range(8)],
        }
        low = lambda v: tuple((x is not None, float(x) if x and x[-3:-2] == "." else x or 0) if not isinstance(x, int) else (True, x) for x in v)
        for held, key, new in zip(current, (1, 1, 2), rows.values()):
            for r in new:
                version = (r[-1], low(r[key:-1]), r[key:-1])
                if r[:key] not in held or held[r[:key]][:2] < version[:2]:
                    held[r[:key]] = version
        got = u.send(again=batch == 3, **rows)
    customers, orders, lines = ({k: v[2] for k, v in held.items()} for held in current)
    want = {}
    for (key,), (customer, date, priority) in orders.items():
        mine = [v for (k, _), v in lines.items() if k == key and v[2] > "1993-03-15"]
        if mine and date and date < "1995-03-15" and customers.get((customer,)) == ("BUILDING",):
            terms = [float(p) * (1 - float(d)) for p, d, _ in mine if p and d]
            want[key] = (round(sum(terms), 4) if terms else None, date, priority)
    assert {k: (None if v[0] is None else float(v[0]), *v[1:]) for k, v in got.items()} == want


def test_repeated_and_keyless_rows_of_a_batch(spark, scratch):
    # Made-up rows: copies, two prices at the same instant, and rows whose key is missing.
    u = Updates(spark, scratch)
    price = lambda p, key=10, number=1, hour=2: (key, number, p, "0.00", "1995-04-01", hour)
    got = u.send(
        customers=[(1, "BUILDING", 1), (1, "BUILDING", 1), (None, "BUILDING", 1)],
        orders=[(10, 1, "1995-01-01", 0, 1), (10, 1, "1995-01-01", 0, 1), (None, 1, "1995-01-01", 0, 1)],
        lines=[price("5.00"), price("7.00"), price("9.00", hour=1), price("1.00", number=None), price("3.00", key=None)],
    )
    assert got == {10: ("8", "1995-01-01", 0)}
    assert u.send(lines=[price("7.00"), price("2.00", number=None, hour=3), price("4.00", key=None, hour=3)]) == {
        10: ("9", "1995-01-01", 0)
    }


def test_first_rows_are_neither_grouped_nor_joined_again(spark, scratch):
    rows = updates.newest_rows(arrivals(spark, customers=[(1, "BUILDING", 1), (1, None, 2), (2, None, 1)]))
    rows.write.parquet(os.path.join(scratch, "rows"))
    stored = spark.read.parquet(os.path.join(scratch, "rows"))
    table = BucketedTable(spark, os.path.join(scratch, "t"), "c_custkey long, arrived_at timestamp, c_mktsegment string", ["c_custkey"])
    found = updates.replaced_versions(stored, table, None, ["c_mktsegment"])
    assert {r.c_custkey: (r.old, r.new.c_mktsegment) for r in found.collect()} == {1: (None, None), 2: (None, None)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    # An empty table leaves no trace in the plan of a join with it.
    joined = stored.join(table.read(None).select("c_custkey"), "c_custkey", "left_anti")
    assert "Join" not in joined._jdf.queryExecution().executedPlan().toString()
