"""Column layouts and types of the shipping-priority data.

The three relations follow the public TPC-H positional layout. Money is exact
decimal: prices and balances are ``decimal(15,2)``, rates ``decimal(4,2)``, a
line's discounted revenue ``decimal(21,4)`` and an order's revenue
``decimal(31,4)``. Dates are calendar dates without a time zone. Arrival times
(``arrived_at``, ``received_at``) are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
RATE = T.DecimalType(4, 2)
LINE_REVENUE = T.DecimalType(21, 4)
REVENUE = T.DecimalType(31, 4)

# Positional layouts of the delimited files, in field order.
CUSTOMER_FIELDS: list[tuple[str, T.DataType]] = [
    ("c_custkey", T.LongType()),
    ("c_name", T.StringType()),
    ("c_address", T.StringType()),
    ("c_nationkey", T.IntegerType()),
    ("c_phone", T.StringType()),
    ("c_acctbal", MONEY),
    ("c_mktsegment", T.StringType()),
    ("c_comment", T.StringType()),
]

ORDERS_FIELDS: list[tuple[str, T.DataType]] = [
    ("o_orderkey", T.LongType()),
    ("o_custkey", T.LongType()),
    ("o_orderstatus", T.StringType()),
    ("o_totalprice", MONEY),
    ("o_orderdate", T.DateType()),
    ("o_orderpriority", T.StringType()),
    ("o_clerk", T.StringType()),
    ("o_shippriority", T.IntegerType()),
    ("o_comment", T.StringType()),
]

LINEITEM_FIELDS: list[tuple[str, T.DataType]] = [
    ("l_orderkey", T.LongType()),
    ("l_partkey", T.LongType()),
    ("l_suppkey", T.LongType()),
    ("l_linenumber", T.IntegerType()),
    ("l_quantity", MONEY),
    ("l_extendedprice", MONEY),
    ("l_discount", RATE),
    ("l_tax", RATE),
    ("l_returnflag", T.StringType()),
    ("l_linestatus", T.StringType()),
    ("l_shipdate", T.DateType()),
    ("l_commitdate", T.DateType()),
    ("l_receiptdate", T.DateType()),
    ("l_shipinstruct", T.StringType()),
    ("l_shipmode", T.StringType()),
    ("l_comment", T.StringType()),
]

LAYOUTS: dict[str, list[tuple[str, T.DataType]]] = {
    "customer": CUSTOMER_FIELDS,
    "orders": ORDERS_FIELDS,
    "lineitem": LINEITEM_FIELDS,
}


def struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ARRIVED_AT = ("arrived_at", T.TimestampType())

CUST_STREAM = struct(CUSTOMER_FIELDS + [ARRIVED_AT])
ORDER_STREAM = struct(ORDERS_FIELDS + [ARRIVED_AT])
LINE_STREAM = struct(LINEITEM_FIELDS + [ARRIVED_AT])

FEED_LINES = struct(
    [
        ("line_id", T.LongType()),
        ("file_name", T.StringType()),
        ("line_no", T.IntegerType()),
        ("line", T.StringType()),
        ("received_at", T.TimestampType()),
    ]
)

QUERY_PARAMS = struct(
    [
        ("param_id", T.LongType()),
        ("c_mktsegment", T.StringType()),
        ("ordered_before", T.DateType()),
        ("shipped_after", T.DateType()),
        ("top_n", T.IntegerType()),
    ]
)

# Stream tables by the relation they carry.
STREAM_SCHEMAS: dict[str, T.StructType] = {
    "cust_stream": CUST_STREAM,
    "order_stream": ORDER_STREAM,
    "line_stream": LINE_STREAM,
}

TABLE_SCHEMAS: dict[str, T.StructType] = {
    **STREAM_SCHEMAS,
    "feed_lines": FEED_LINES,
    "query_params": QUERY_PARAMS,
}

RESULT_COLUMNS = ["l_orderkey", "revenue", "o_orderdate", "o_shippriority"]
