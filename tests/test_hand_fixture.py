"""The query and its parts on small hand-made relations with known answers."""

from __future__ import annotations

from shiprev.operators import checks, filters, joins
from shiprev.operators.ordering import sort_by_revenue
from shiprev.plans import shipping_priority as sp
from tests import fixtures as fx
from tests.conftest import rows_of


def result(spark, customers=fx.CUSTOMERS, orders=fx.ORDERS, lines=fx.LINES, **params):
    df = sp.shipping_priority(fx.customers_df(spark, customers), fx.orders_df(spark, orders), fx.lines_df(spark, lines), **params)
    return rows_of(df)


def test_expected_result_in_order(spark):
    assert result(spark) == fx.EXPECTED


def test_join_and_waiting_rows(spark):
    c = filters.filter_segment(fx.customers_df(spark))
    o = filters.filter_order_date(fx.orders_df(spark))
    l = filters.filter_ship_date(fx.lines_df(spark))
    pairs = sorted(r[2] for r in rows_of(joins.join_customer_orders(c, o)))
    assert pairs == [10, 13, 16, 17]
    assert sorted(r[0] for r in rows_of(joins.waiting_orders(c, o))) == [12, 14, 15]
    waiting = sorted(r[0] for r in rows_of(joins.waiting_lines(c, o, l)))
    assert waiting == [11, 12, 14, 15, 99]
    # Every filtered line is either matched or waiting.
    matched = joins.join_order_lines(c, o, l).count()
    assert matched + len(waiting) == l.count()


def test_running_revenue(spark):
    df = sp.running_revenue(fx.customers_df(spark), fx.orders_df(spark), fx.lines_df(spark))
    got = sorted((r[0], r[3], r[5]) for r in rows_of(df))
    assert got == [(10, 1, "90"), (10, 2, "290"), (13, 1, "60"), (16, 1, "60")]


def test_repeated_line_counts_twice_unless_deduplicated(spark):
    lines = fx.LINES + [fx.LINES[0]]
    assert result(spark, lines=lines)[0] == (10, "380", "1995-03-14", 0)
    assert result(spark, lines=lines, dedupe=True)[0] == (10, "290", "1995-03-14", 0)


def test_repeated_customer_doubles_its_orders(spark):
    customers = fx.CUSTOMERS + [(1, "BUILDING")]
    got = {r[0]: r[1] for r in result(spark, customers=customers)}
    assert got == {10: "580", 16: "120", 13: "60"}
    deduped = {r[0]: r[1] for r in result(spark, customers=customers, dedupe=True)}
    assert deduped == {10: "290", 16: "60", 13: "60"}


def test_same_key_different_row_is_kept_by_dedupe(spark):
    lines = fx.LINES + [(10, 1, "5.00", "0.00", "1995-04-01")]
    assert result(spark, lines=lines, dedupe=True)[0] == (10, "295", "1995-03-14", 0)


def test_nulls_never_match_or_qualify(spark):
    customers = fx.CUSTOMERS + [(None, "BUILDING"), (6, None)]
    orders = fx.ORDERS + [(20, None, "1995-01-01", 0), (21, 6, "1995-01-01", 0), (22, 1, None, 0), (23, 1, "1995-01-05", None)]
    lines = fx.LINES + [
        (20, 1, "1.00", "0.00", "1995-04-01"),
        (21, 1, "1.00", "0.00", "1995-04-01"),
        (22, 1, "1.00", "0.00", "1995-04-01"),
        (10, 9, "1.00", "0.00", None),
        (23, 1, None, "0.10", "1995-04-01"),
        (17, 1, "-40.00", None, "1995-04-01"),
    ]
    got = result(spark, customers=customers, orders=orders, lines=lines)
    # Order 23 has a null priority and only a null term; order 17 only a null term too.
    assert got == fx.EXPECTED + [(23, None, "1995-01-05", None), (17, None, "1995-01-20", 0)]


def test_empty_relation_gives_no_rows_and_same_schema(spark):
    df = sp.shipping_priority(fx.customers_df(spark, []), fx.orders_df(spark), fx.lines_df(spark))
    assert df.columns == ["l_orderkey", "revenue", "o_orderdate", "o_shippriority"]
    assert df.count() == 0


def test_negative_line_lowers_total(spark):
    lines = fx.LINES + [(10, 4, "-40.00", "0.00", "1995-04-01")]
    assert result(spark, lines=lines)[0] == (10, "250", "1995-03-14", 0)


def test_positions_are_total_and_limited(spark):
    rev = sp.revenue_per_order(fx.customers_df(spark), fx.orders_df(spark), fx.lines_df(spark))
    full = rows_of(sort_by_revenue(rev))
    assert [r[:2] for r in full] == [(1, 10), (2, 16), (3, 13)]
    top = rows_of(sort_by_revenue(rev, limit=2))
    assert [r[:2] for r in top] == [(1, 10), (2, 16)]


def test_release_delay_is_never_negative(spark):
    arrived_c = {1: fx.at(10)}  # customer 1 arrives after its orders and lines
    c = filters.filter_segment(fx.customers_df(spark, arrived=arrived_c))
    o = filters.filter_order_date(fx.orders_df(spark))
    l = filters.filter_ship_date(fx.lines_df(spark))
    rows = rows_of(checks.match_release_delay(c, o, l))
    by_order = {r[0]: r[4] for r in rows}
    assert by_order[10] == 7 * 3600 * 1_000_000 and by_order[16] == 7 * 3600 * 1_000_000
    assert by_order[13] == 0
    assert all(r[4] >= 0 for r in rows)
