"""Small hand-made relations covering date cutoffs, orphans, ties, copies and nulls."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shiprev import schemas

D = dt.date.fromisoformat
T0 = dt.datetime(2026, 1, 5, 0, 0, 0)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


# (c_custkey, c_mktsegment): 4 is the wrong case, 2 the wrong segment, 5 has no orders.
CUSTOMERS = [(1, "BUILDING"), (2, "MACHINERY"), (3, "BUILDING"), (4, "building"), (5, "BUILDING")]

# (o_orderkey, o_custkey, o_orderdate, o_shippriority)
ORDERS = [
    (10, 1, "1995-03-14", 0),  # last qualifying day
    (11, 1, "1995-03-15", 0),  # on the cutoff
    (12, 2, "1995-01-01", 0),  # customer filtered out
    (13, 3, "1995-02-01", 1),  # ties with order 16 on revenue
    (14, 9, "1995-01-01", 0),  # customer missing
    (15, 4, "1995-01-01", 0),  # customer filtered out
    (16, 1, "1995-01-10", 0),  # earlier date wins the tie
    (17, 1, "1995-01-20", 0),  # has no lines
]

# (l_orderkey, l_linenumber, l_extendedprice, l_discount, l_shipdate)
LINES = [
    (10, 1, "100.00", "0.10", "1995-04-01"),  # worth 90
    (10, 2, "200.00", "0.00", "1993-03-16"),  # first qualifying day
    (10, 3, "999.00", "0.00", "1993-03-15"),  # on the cutoff
    (11, 1, "50.00", "0.00", "1995-04-01"),  # order filtered out
    (12, 1, "60.00", "0.00", "1995-04-01"),  # order is waiting
    (13, 1, "80.00", "0.25", "1995-04-01"),  # worth 60
    (14, 1, "70.00", "0.00", "1995-04-01"),  # order is waiting
    (15, 1, "30.00", "0.00", "1995-04-01"),  # order is waiting
    (16, 1, "60.00", "0.00", "1995-04-01"),  # worth 60
    (99, 1, "10.00", "0.00", "1995-04-01"),  # order missing
]

EXPECTED = [
    (10, "290", "1995-03-14", 0),
    (16, "60", "1995-01-10", 0),
    (13, "60", "1995-02-01", 1),
]


def _row(schema, values: dict):
    return tuple(values.get(f.name) for f in schema.fields)


def customers_df(spark, rows=CUSTOMERS, arrived=None):
    return spark.createDataFrame(
        [
            _row(schemas.CUST_STREAM, {"c_custkey": k, "c_mktsegment": s, "arrived_at": (arrived or {}).get(k, at(1))})
            for k, s in rows
        ],
        schemas.CUST_STREAM,
    )


def orders_df(spark, rows=ORDERS, arrived=None):
    return spark.createDataFrame(
        [
            _row(
                schemas.ORDER_STREAM,
                {
                    "o_orderkey": k,
                    "o_custkey": c,
                    "o_orderdate": D(d) if d else None,
                    "o_shippriority": p,
                    "arrived_at": (arrived or {}).get(k, at(2)),
                },
            )
            for k, c, d, p in rows
        ],
        schemas.ORDER_STREAM,
    )


def lines_df(spark, rows=LINES, arrived=None):
    return spark.createDataFrame(
        [
            _row(
                schemas.LINE_STREAM,
                {
                    "l_orderkey": k,
                    "l_linenumber": n,
                    "l_extendedprice": Decimal(p) if p is not None else None,
                    "l_discount": Decimal(d) if d is not None else None,
                    "l_shipdate": D(s) if s else None,
                    "arrived_at": (arrived or {}).get((k, n), at(3)),
                },
            )
            for k, n, p, d, s in rows
        ],
        schemas.LINE_STREAM,
    )
