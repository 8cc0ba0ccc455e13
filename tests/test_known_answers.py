"""Small hand-made tables whose answers can be read off, with nulls, copies and boundary values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shiprev.operators import backlog, checks, filters, ordering
from shiprev.plans import shipping_priority as sp
from tests import fixtures as fx
from tests.conftest import rows_of


@pytest.fixture()
def tables(spark):
    # Customer 1 is there twice; 2 has another segment; order 12 has no customer row.
    customers = fx.customers_df(spark, [(1, "BUILDING"), (1, "BUILDING"), (2, "FURNITURE"), (3, None)])
    orders = fx.orders_df(
        spark,
        [(10, 1, "1995-01-01", 0), (11, 2, "1995-01-01", 1), (12, 9, "1995-01-01", 0), (13, None, None, 0)],
    )
    lines = fx.lines_df(
        spark,
        [
            (10, 1, "100.00", "0.10", "1995-01-03"),
            (10, 1, "100.00", "0.10", "1995-01-03"),
            (10, 2, "50.00", None, "1995-01-05"),
            (11, 1, "7.00", "0.00", "1995-01-02"),
            (14, 1, "1.00", "0.00", None),
        ],
    )
    return customers, orders, lines


def test_all_segments(tables):
    got = sorted(rows_of(sp.shipping_priority_all_segments(*tables)))
    assert got == [("BUILDING", 10, "1995-01-01", 0, "360"), ("FURNITURE", 11, "1995-01-01", 1, "7")]


def test_by_params_with_a_limit_and_an_exact_cutoff(spark, tables):
    day = dt.date
    params = spark.createDataFrame(
        [
            (1, "BUILDING", day(1995, 1, 2), day(1995, 1, 1), 1),
            (2, "BUILDING", day(1995, 1, 1), day(1995, 1, 1), None),  # ordered on the cutoff: not before it
            (3, "FURNITURE", day(1996, 1, 1), day(1995, 1, 1), None),
        ],
        "param_id long, c_mktsegment string, ordered_before date, shipped_after date, top_n int",
    )
    got = sorted(rows_of(sp.shipping_priority_by_params(params, *tables)))
    assert got == [(1, 1, 10, "360", "1995-01-01", 0), (3, 1, 11, "7", "1995-01-01", 1)]


def test_positions_and_top_rows(spark):
    rows = [(1, Decimal("5"), None, 0), (2, Decimal("9"), None, 0), (3, None, None, 0), (4, Decimal("9"), None, 0)]
    revenues = spark.createDataFrame(rows, "l_orderkey long, revenue decimal(31,4), o_orderdate date, o_shippriority int")
    assert [r[:2] for r in rows_of(ordering.sort_by_revenue(revenues))] == [(1, 2), (2, 4), (3, 1), (4, 3)]
    assert [r[:2] for r in rows_of(ordering.sort_by_revenue(revenues, 2))] == [(1, 2), (2, 4)]


def test_key_conflicts(tables):
    got = sorted(rows_of(checks.key_conflicts(*tables)), key=str)
    assert got == [("cust_stream", 1, None, 2, 1, False), ("line_stream", 10, 1, 2, 1, False)]


def test_orphan_rows(tables):
    got = sorted(r[:4] for r in rows_of(checks.orphan_rows(*tables)))
    assert got == [("line_stream", 14, 1, 14), ("order_stream", 12, None, 9)]


def test_hot_keys(tables):
    got = sorted(r for r in rows_of(checks.hot_keys(*tables, top=1)))
    assert got == [
        ("cust_stream", "c_custkey", 1, 1, 2, 0.5),
        ("line_stream", "l_orderkey", 1, 10, 3, 0.6),
        ("order_stream", "o_custkey", 1, 1, 1, pytest.approx(1 / 3)),
    ]


def test_join_state_size(tables):
    customers, orders, lines = tables
    state = checks.join_state_size(filters.filter_segment(customers, "BUILDING"), orders, lines)
    last = {}
    for relation, hour, *counts in sorted(rows_of(state)):
        last[relation] = tuple(counts)
    # Both copies of customer 1 are held eight times, and so are their two pairs with order 10.
    assert last == {
        "cust_stream": (2, 2, 0, 16),
        "customer_orders": (2, 2, 0, 16),
        "order_stream": (4, 1, 3, 4),
        "line_stream": (5, 3, 2, 5),
    }


def test_shipping_backlog(tables):
    customers, orders, lines = tables
    got = sorted(rows_of(backlog.shipping_backlog(filters.filter_segment(customers, "BUILDING"), orders, lines)))
    assert got == [("1995-01-02", 1, 6, "360"), ("1995-01-03", 1, 2, None), ("1995-01-04", 1, 2, None)]


def test_refresh_and_retention(spark):
    customers = fx.customers_df(spark, [(1, "BUILDING")], arrived={1: fx.at(49)})
    orders = fx.orders_df(spark, [(10, 1, "1995-01-01", 0)], arrived={10: fx.at(1)})
    lines = fx.lines_df(
        spark, [(10, 1, "10.00", "0.00", "1995-01-03"), (10, 2, "5.00", "0.00", "1995-01-03")],
        arrived={(10, 1): fx.at(1), (10, 2): fx.at(60)},
    )
    got = rows_of(backlog.refresh_revenue(customers, orders, lines, fx.at(50)))
    assert got == [(10, "1995-01-01", 0, False, 1, "10", "15")]
    # The order waits exactly 48 hours, which two days keep; its matches are lost to one day.
    got = sorted(rows_of(backlog.retention_loss(customers, orders, lines, 2)))
    assert got == [(1, 2, "15", 1, 1), (2, 0, "0", 0, 0)]
