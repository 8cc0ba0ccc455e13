"""Named batch jobs over a folder of tables, one function per query.

Every job takes ``(spark, folder)`` plus keyword parameters with the query's
defaults, reads the tables it needs from ``folder`` (one Parquet file per table,
``<folder>/<name>.parquet``) with declared types, and returns a lazy DataFrame.

Beside most jobs stands a SQL text that states the same result for DuckDB over
views named like the tables; the test suite runs both and compares them.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprev.operators import aggregates, backlog, checks, filters, joins
from shiprev.operators.filters import ORDERED_BEFORE, SEGMENT, SHIPPED_AFTER
from shiprev.operators import ordering
from shiprev import storage
from shiprev.plans import history, ingest, refresh
from shiprev.plans import shipping_priority as sp
from shiprev.sources import feed, sinks
from shiprev.sources.tables import read_tables, stream_tables


def _qualifying(spark, folder, segment=SEGMENT, ordered_before=ORDERED_BEFORE, shipped_after=SHIPPED_AFTER):
    c, o, l = stream_tables(spark, folder)
    return (
        filters.filter_segment(c, segment),
        filters.filter_order_date(o, ordered_before),
        filters.filter_ship_date(l, shipped_after),
    )


# -- the query -------------------------------------------------------------

SHIPPING_PRIORITY_SQL = """
SELECT l_orderkey,
       CAST(SUM(l_extendedprice * (1 - l_discount)) AS DECIMAL(31,4)) AS revenue,
       o_orderdate, o_shippriority
FROM cust_stream
JOIN order_stream ON o_custkey = c_custkey
JOIN line_stream ON l_orderkey = o_orderkey
WHERE c_mktsegment = 'BUILDING'
  AND o_orderdate < DATE '1995-03-15'
  AND l_shipdate > DATE '1993-03-15'
GROUP BY l_orderkey, o_orderdate, o_shippriority
ORDER BY revenue DESC NULLS LAST, o_orderdate
"""


def shipping_priority(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Discounted revenue per qualifying order, sorted by revenue descending, then date."""
    c, o, l = stream_tables(spark, folder)
    return sp.shipping_priority(c, o, l, **params)


SHIPPING_PRIORITY_DEDUPE_SQL = """
WITH c AS (SELECT DISTINCT c_custkey, c_mktsegment FROM cust_stream WHERE c_mktsegment = 'BUILDING'),
     o AS (SELECT DISTINCT o_orderkey, o_custkey, o_orderdate, o_shippriority FROM order_stream
           WHERE o_orderdate < DATE '1995-03-15'),
     l AS (SELECT DISTINCT l_orderkey, l_linenumber, l_extendedprice, l_discount, l_shipdate FROM line_stream
           WHERE l_shipdate > DATE '1993-03-15')
SELECT l_orderkey,
       CAST(SUM(l_extendedprice * (1 - l_discount)) AS DECIMAL(31,4)) AS revenue,
       o_orderdate, o_shippriority
FROM c JOIN o ON o_custkey = c_custkey JOIN l ON l_orderkey = o_orderkey
GROUP BY l_orderkey, o_orderdate, o_shippriority
ORDER BY revenue DESC NULLS LAST, o_orderdate
"""


def shipping_priority_dedupe(spark: SparkSession, folder: str, **params) -> DataFrame:
    """The query with each input reduced to distinct values of the columns it uses."""
    c, o, l = stream_tables(spark, folder)
    return sp.shipping_priority(c, o, l, dedupe=True, **params)


SHIPPING_PRIORITY_TOP10_SQL = """
WITH r AS (
  SELECT l_orderkey,
         CAST(SUM(l_extendedprice * (1 - l_discount)) AS DECIMAL(31,4)) AS revenue,
         o_orderdate, o_shippriority
  FROM cust_stream
  JOIN order_stream ON o_custkey = c_custkey
  JOIN line_stream ON l_orderkey = o_orderkey
  WHERE c_mktsegment = 'BUILDING'
    AND o_orderdate < DATE '1995-03-15'
    AND l_shipdate > DATE '1995-03-15'
  GROUP BY l_orderkey, o_orderdate, o_shippriority
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, o_orderdate, l_orderkey,
                                      o_shippriority NULLS FIRST) AS BIGINT) AS position,
       l_orderkey, revenue, o_orderdate, o_shippriority
FROM r
QUALIFY position <= 10
ORDER BY position
"""


def shipping_priority_top10(spark: SparkSession, folder: str, cutoff="1995-03-15", limit: int = 10) -> DataFrame:
    """The standard single-date form: one cutoff for both dates, top ``limit`` by revenue."""
    c, o, l = stream_tables(spark, folder)
    return sp.shipping_priority_ranked(c, o, l, limit=limit, ordered_before=cutoff, shipped_after=cutoff)


SHIPPING_PRIORITY_ALL_SEGMENTS_SQL = """
SELECT c_mktsegment, l_orderkey, o_orderdate, o_shippriority,
       CAST(SUM(l_extendedprice * (1 - l_discount)) AS DECIMAL(31,4)) AS revenue
FROM cust_stream
JOIN order_stream ON o_custkey = c_custkey
JOIN line_stream ON l_orderkey = o_orderkey
WHERE c_mktsegment IS NOT NULL
  AND o_orderdate < DATE '1995-03-15'
  AND l_shipdate > DATE '1993-03-15'
GROUP BY c_mktsegment, l_orderkey, o_orderdate, o_shippriority
"""


def shipping_priority_all_segments(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Revenue per order for every market-segment value at once."""
    c, o, l = stream_tables(spark, folder)
    return sp.shipping_priority_all_segments(c, o, l, **params)


SHIPPING_PRIORITY_BY_PARAMS_SQL = """
WITH r AS (
  SELECT p.param_id, p.top_n, l_orderkey, o_orderdate, o_shippriority,
         CAST(SUM(l_extendedprice * (1 - l_discount)) AS DECIMAL(31,4)) AS revenue
  FROM query_params p
  JOIN cust_stream c ON c.c_mktsegment = p.c_mktsegment
  JOIN order_stream ON o_custkey = c_custkey AND o_orderdate < p.ordered_before
  JOIN line_stream ON l_orderkey = o_orderkey AND l_shipdate > p.shipped_after
  GROUP BY p.param_id, p.top_n, l_orderkey, o_orderdate, o_shippriority
), ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY param_id ORDER BY revenue DESC NULLS LAST, o_orderdate,
                                    l_orderkey, o_shippriority NULLS FIRST) AS BIGINT) AS position
  FROM r
)
SELECT param_id, position, l_orderkey, revenue, o_orderdate, o_shippriority
FROM ranked WHERE top_n IS NULL OR position <= top_n
"""


def shipping_priority_by_params(spark: SparkSession, folder: str) -> DataFrame:
    """The query once per stored parameter set, in one job, rows tagged with ``param_id``."""
    t = read_tables(spark, folder, "query_params", "cust_stream", "order_stream", "line_stream")
    return sp.shipping_priority_by_params(t["query_params"], t["cust_stream"], t["order_stream"], t["line_stream"])


# -- parts of the query ----------------------------------------------------

FILTER_SEGMENT_SQL = "SELECT * FROM cust_stream WHERE c_mktsegment = 'BUILDING'"


def filter_segment(spark: SparkSession, folder: str, segment: str = SEGMENT) -> DataFrame:
    """Customer rows of one market segment, matched exactly."""
    c, _, _ = stream_tables(spark, folder)
    return filters.filter_segment(c, segment)


FILTER_ORDER_DATE_SQL = "SELECT * FROM order_stream WHERE o_orderdate < DATE '1995-03-15'"


def filter_order_date(spark: SparkSession, folder: str, ordered_before=ORDERED_BEFORE) -> DataFrame:
    """Order rows placed strictly before the cutoff."""
    _, o, _ = stream_tables(spark, folder)
    return filters.filter_order_date(o, ordered_before)


FILTER_SHIP_DATE_SQL = "SELECT * FROM line_stream WHERE l_shipdate > DATE '1993-03-15'"


def filter_ship_date(spark: SparkSession, folder: str, shipped_after=SHIPPED_AFTER) -> DataFrame:
    """Line rows shipped strictly after the cutoff."""
    _, _, l = stream_tables(spark, folder)
    return filters.filter_ship_date(l, shipped_after)


LINE_REVENUE_SQL = """
SELECT l_orderkey, l_linenumber, l_extendedprice, l_discount,
       CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(21,4)) AS line_revenue
FROM line_stream
"""


def line_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its exact discounted revenue."""
    _, _, l = stream_tables(spark, folder)
    return aggregates.with_line_revenue(l)


JOIN_CUSTOMER_ORDERS_SQL = """
SELECT c_custkey, c_mktsegment, o_orderkey, o_orderdate, o_shippriority
FROM cust_stream JOIN order_stream ON o_custkey = c_custkey
WHERE c_mktsegment = 'BUILDING' AND o_orderdate < DATE '1995-03-15'
"""


def join_customer_orders(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Every pair of a qualifying customer row and a qualifying order row of that customer."""
    c, o, _ = _qualifying(spark, folder, **params)
    return joins.join_customer_orders(c, o)


JOIN_ORDER_LINES_SQL = """
SELECT c_custkey, o_orderkey, o_orderdate, o_shippriority,
       l_linenumber, l_extendedprice, l_discount, l_shipdate
FROM cust_stream
JOIN order_stream ON o_custkey = c_custkey
JOIN line_stream ON l_orderkey = o_orderkey
WHERE c_mktsegment = 'BUILDING'
  AND o_orderdate < DATE '1995-03-15'
  AND l_shipdate > DATE '1993-03-15'
"""


def join_order_lines(spark: SparkSession, folder: str, **params) -> DataFrame:
    """The three-way join of qualifying rows, before summing."""
    c, o, l = _qualifying(spark, folder, **params)
    return joins.join_order_lines(c, o, l)


WAITING_ORDERS_SQL = """
SELECT * FROM order_stream o
WHERE o_orderdate < DATE '1995-03-15'
  AND NOT EXISTS (SELECT 1 FROM cust_stream c
                  WHERE c.c_custkey = o.o_custkey AND c.c_mktsegment = 'BUILDING')
"""


def waiting_orders(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Qualifying orders with no qualifying customer row."""
    c, o, _ = _qualifying(spark, folder, **params)
    return joins.waiting_orders(c, o)


WAITING_LINES_SQL = """
SELECT * FROM line_stream l
WHERE l_shipdate > DATE '1993-03-15'
  AND NOT EXISTS (SELECT 1 FROM order_stream o JOIN cust_stream c ON c.c_custkey = o.o_custkey
                  WHERE o.o_orderkey = l.l_orderkey AND c.c_mktsegment = 'BUILDING'
                    AND o.o_orderdate < DATE '1995-03-15')
"""


def waiting_lines(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Qualifying lines whose order is no qualifying order of a qualifying customer."""
    c, o, l = _qualifying(spark, folder, **params)
    return joins.waiting_lines(c, o, l)


ORDER_REVENUE_SQL = """
SELECT l_orderkey, o_orderdate, o_shippriority,
       CAST(SUM(l_extendedprice * (1 - l_discount)) AS DECIMAL(31,4)) AS revenue
FROM cust_stream
JOIN order_stream ON o_custkey = c_custkey
JOIN line_stream ON l_orderkey = o_orderkey
WHERE c_mktsegment = 'BUILDING'
  AND o_orderdate < DATE '1995-03-15'
  AND l_shipdate > DATE '1993-03-15'
GROUP BY l_orderkey, o_orderdate, o_shippriority
"""


def order_revenue(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Final revenue per qualifying order, unordered."""
    c, o, l = stream_tables(spark, folder)
    return sp.revenue_per_order(c, o, l, **params)


DISTINCT_CUSTOMERS_SQL = """
SELECT DISTINCT c_custkey, c_mktsegment FROM cust_stream WHERE c_mktsegment = 'BUILDING'
"""


def distinct_customers(spark: SparkSession, folder: str, segment: str = SEGMENT) -> DataFrame:
    """One row per distinct qualifying (customer key, segment)."""
    c, _, _ = stream_tables(spark, folder)
    return filters.filter_segment(c, segment).select("c_custkey", "c_mktsegment").dropDuplicates()


DISTINCT_LINES_SQL = """
SELECT DISTINCT l_orderkey, l_linenumber, l_extendedprice, l_discount, l_shipdate
FROM line_stream WHERE l_shipdate > DATE '1993-03-15'
"""


def distinct_lines(spark: SparkSession, folder: str, shipped_after=SHIPPED_AFTER) -> DataFrame:
    """One row per distinct qualifying line, comparing the five columns the query uses."""
    _, _, l = stream_tables(spark, folder)
    return filters.filter_ship_date(l, shipped_after).select(*sp.LINE_USED).dropDuplicates()


RUNNING_REVENUE_SQL = """
WITH m AS (
  SELECT l_orderkey, o_orderdate, o_shippriority, l_linenumber, l_shipdate, l_extendedprice, l_discount,
         CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(21,4)) AS term
  FROM cust_stream
  JOIN order_stream ON o_custkey = c_custkey
  JOIN line_stream ON l_orderkey = o_orderkey
  WHERE c_mktsegment = 'BUILDING'
    AND o_orderdate < DATE '1995-03-15'
    AND l_shipdate > DATE '1993-03-15'
)
SELECT l_orderkey, o_orderdate, o_shippriority,
       CAST(ROW_NUMBER() OVER w AS BIGINT) AS seq, l_linenumber,
       CAST(SUM(term) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(31,4)) AS revenue
FROM m
WINDOW w AS (PARTITION BY l_orderkey, o_orderdate, o_shippriority
             ORDER BY l_linenumber NULLS FIRST, l_shipdate NULLS FIRST,
                      l_extendedprice NULLS FIRST, l_discount NULLS FIRST)
"""


def running_revenue(spark: SparkSession, folder: str, **params) -> DataFrame:
    """One row per match with its order's revenue so far, lines in a fixed order."""
    c, o, l = stream_tables(spark, folder)
    return sp.running_revenue(c, o, l, **params)


SORT_BY_REVENUE_SQL = """
WITH r AS (
  SELECT l_orderkey, o_orderdate, o_shippriority,
         CAST(SUM(l_extendedprice * (1 - l_discount)) AS DECIMAL(31,4)) AS revenue
  FROM cust_stream
  JOIN order_stream ON o_custkey = c_custkey
  JOIN line_stream ON l_orderkey = o_orderkey
  WHERE c_mktsegment = 'BUILDING'
    AND o_orderdate < DATE '1995-03-15'
    AND l_shipdate > DATE '1993-03-15'
  GROUP BY l_orderkey, o_orderdate, o_shippriority
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, o_orderdate, l_orderkey,
                                      o_shippriority NULLS FIRST) AS BIGINT) AS position,
       l_orderkey, revenue, o_orderdate, o_shippriority
FROM r ORDER BY position
"""


def sort_by_revenue(spark: SparkSession, folder: str, limit: int | None = None, **params) -> DataFrame:
    """Per-order revenues with their position in result order; optional row limit."""
    c, o, l = stream_tables(spark, folder)
    return ordering.sort_by_revenue(sp.revenue_per_order(c, o, l, **params), limit)


# -- data checks -----------------------------------------------------------

KEY_CONFLICTS_SQL = """
WITH c AS (SELECT c_custkey AS k1, NULL::INTEGER AS k2, count(*) AS n FROM cust_stream
           GROUP BY c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment),
     o AS (SELECT o_orderkey AS k1, NULL::INTEGER AS k2, count(*) AS n FROM order_stream
           GROUP BY o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment),
     l AS (SELECT l_orderkey AS k1, l_linenumber AS k2, count(*) AS n FROM line_stream
           GROUP BY l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus, l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode, l_comment)
SELECT * FROM (
  SELECT 'cust_stream' AS relation, k1 AS key1, k2 AS key2, CAST(SUM(n) AS BIGINT) AS copies,
         CAST(COUNT(*) AS BIGINT) AS variants, COUNT(*) > 1 AS conflicting FROM c GROUP BY k1, k2
  UNION ALL
  SELECT 'order_stream', k1, k2, CAST(SUM(n) AS BIGINT), CAST(COUNT(*) AS BIGINT), COUNT(*) > 1 FROM o GROUP BY k1, k2
  UNION ALL
  SELECT 'line_stream', k1, k2, CAST(SUM(n) AS BIGINT), CAST(COUNT(*) AS BIGINT), COUNT(*) > 1 FROM l GROUP BY k1, k2
) WHERE copies >= 2
"""


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key values held by several rows of a stream table, and whether they differ."""
    return checks.key_conflicts(*stream_tables(spark, folder))


ORPHAN_ROWS_SQL = """
SELECT 'order_stream' AS relation, o_orderkey AS child_key, NULL::INTEGER AS line_number,
       o_custkey AS parent_key, arrived_at
FROM order_stream o
WHERE o_custkey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cust_stream c WHERE c.c_custkey = o.o_custkey)
UNION ALL
SELECT 'line_stream', l_orderkey, l_linenumber, l_orderkey, arrived_at
FROM line_stream l
WHERE NOT EXISTS (SELECT 1 FROM order_stream o WHERE o.o_orderkey = l.l_orderkey)
"""


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose customer, and lines whose order, appear in no parent row."""
    return checks.orphan_rows(*stream_tables(spark, folder))


MATCH_RELEASE_DELAY_SQL = """
SELECT l_orderkey, l_linenumber, l.arrived_at AS line_arrived_at,
       greatest(c.arrived_at, o.arrived_at, l.arrived_at) AS released_at,
       CAST(epoch_us(greatest(c.arrived_at, o.arrived_at, l.arrived_at)) - epoch_us(l.arrived_at) AS BIGINT)
         AS waited_us
FROM cust_stream c
JOIN order_stream o ON o_custkey = c_custkey
JOIN line_stream l ON l_orderkey = o_orderkey
WHERE c_mktsegment = 'BUILDING'
  AND o_orderdate < DATE '1995-03-15'
  AND l_shipdate > DATE '1993-03-15'
"""


def match_release_delay(spark: SparkSession, folder: str, **params) -> DataFrame:
    """How long each matched line waited for its order and customer to arrive."""
    c, o, l = _qualifying(spark, folder, **params)
    return checks.match_release_delay(c, o, l)


HOT_KEYS_SQL = """
WITH k AS (
  SELECT 'cust_stream' AS relation, 'c_custkey' AS key_column, c_custkey AS key FROM cust_stream WHERE c_custkey IS NOT NULL
  UNION ALL
  SELECT 'order_stream', 'o_custkey', o_custkey FROM order_stream WHERE o_custkey IS NOT NULL
  UNION ALL
  SELECT 'line_stream', 'l_orderkey', l_orderkey FROM line_stream WHERE l_orderkey IS NOT NULL
), c AS (
  SELECT relation, key_column, key, COUNT(*) AS rows,
         SUM(COUNT(*)) OVER (PARTITION BY relation) AS total
  FROM k GROUP BY relation, key_column, key
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY relation ORDER BY rows DESC, key) AS position FROM c
)
SELECT relation, key_column, CAST(position AS BIGINT) AS position, CAST(key AS BIGINT) AS key,
       CAST(rows AS BIGINT) AS rows, rows / total AS share
FROM r WHERE position <= 10
"""


def hot_keys(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The join-key values holding the most rows of each stream table: sizes skew handling."""
    return checks.hot_keys(*stream_tables(spark, folder), top=top)


JOIN_STATE_SIZE_SQL = """
WITH c AS (SELECT c_custkey, min(arrived_at) AS c_first FROM cust_stream
           WHERE c_mktsegment = 'BUILDING' GROUP BY c_custkey),
     o AS (SELECT o_orderkey, o.arrived_at AS o_at,
                  CASE WHEN c_first IS NOT NULL THEN greatest(o.arrived_at, c_first) END AS released_at
           FROM order_stream o LEFT JOIN c ON o_custkey = c_custkey
           WHERE o_orderdate < DATE '1995-03-15'),
     p AS (SELECT o_orderkey, min(released_at) AS p_first FROM o WHERE released_at IS NOT NULL GROUP BY o_orderkey),
     l AS (SELECT l.arrived_at AS l_at,
                  CASE WHEN p_first IS NOT NULL THEN greatest(l.arrived_at, p_first) END AS released_at
           FROM line_stream l LEFT JOIN p ON l_orderkey = o_orderkey
           WHERE l_shipdate > DATE '1993-03-15'),
     e AS (SELECT 'order_stream' AS relation, date_trunc('hour', o_at) AS hour, 1 AS a, 0 AS r FROM o
           UNION ALL SELECT 'order_stream', date_trunc('hour', released_at), 0, 1 FROM o WHERE released_at IS NOT NULL
           UNION ALL SELECT 'line_stream', date_trunc('hour', l_at), 1, 0 FROM l
           UNION ALL SELECT 'line_stream', date_trunc('hour', released_at), 0, 1 FROM l WHERE released_at IS NOT NULL
           UNION ALL SELECT 'cust_stream', date_trunc('hour', arrived_at), 1, 1 FROM cust_stream
                     WHERE c_mktsegment = 'BUILDING'
           UNION ALL SELECT 'customer_orders', date_trunc('hour', greatest(c.arrived_at, o.arrived_at)), 1, 1
                     FROM cust_stream c JOIN order_stream o ON o_custkey = c_custkey
                     WHERE c_mktsegment = 'BUILDING' AND o_orderdate < DATE '1995-03-15'),
     h AS (SELECT relation, hour, sum(a) AS a, sum(r) AS r FROM e GROUP BY relation, hour)
SELECT relation, hour,
       CAST(sum(a) OVER w AS BIGINT) AS arrived,
       CAST(sum(r) OVER w AS BIGINT) AS released,
       CAST(sum(a) OVER w - sum(r) OVER w AS BIGINT) AS waiting,
       CAST(sum(a) OVER w * CASE WHEN relation IN ('cust_stream', 'customer_orders') THEN 8 ELSE 1 END AS BIGINT) AS held
FROM h
WINDOW w AS (PARTITION BY relation ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def join_state_size(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Per arrival hour, the rows that the continuous join holds, and those still waiting."""
    c, o, l = _qualifying(spark, folder, **params)
    return checks.join_state_size(c, o, l)


SHIPPING_BACKLOG_SQL = """
WITH m AS (
  SELECT o_orderkey, o_orderdate, l_shipdate, l_extendedprice * (1 - l_discount) AS term
  FROM cust_stream
  JOIN order_stream ON o_custkey = c_custkey
  JOIN line_stream ON l_orderkey = o_orderkey
  WHERE c_mktsegment = 'BUILDING' AND l_shipdate > o_orderdate
), days AS (
  SELECT CAST(unnest(generate_series(MIN(o_orderdate), MAX(l_shipdate), INTERVAL 1 DAY)) AS DATE) AS day FROM m
)
SELECT day, COUNT(DISTINCT o_orderkey) AS open_orders, COUNT(*) AS open_lines,
       CAST(SUM(term) AS DECIMAL(31,4)) AS open_revenue
FROM days JOIN m ON o_orderdate < day AND l_shipdate > day
GROUP BY day
"""


def shipping_backlog(spark: SparkSession, folder: str, segment: str = SEGMENT) -> DataFrame:
    """Per calendar day, the orders placed and not fully shipped, and the revenue they hold."""
    c, o, l = stream_tables(spark, folder)
    return backlog.shipping_backlog(filters.filter_segment(c, segment), o, l)


REFRESH_REVENUE_SQL = """
WITH m AS (
  SELECT l_orderkey, o_orderdate, o_shippriority, l_extendedprice * (1 - l_discount) AS term,
         greatest(c.arrived_at, o.arrived_at, l.arrived_at) >= TIMESTAMPTZ '2026-01-11 00:00:00+00' AS fresh
  FROM cust_stream c
  JOIN order_stream o ON o_custkey = c_custkey
  JOIN line_stream l ON l_orderkey = o_orderkey
  WHERE c_mktsegment = 'BUILDING' AND o_orderdate < DATE '1995-03-15' AND l_shipdate > DATE '1993-03-15'
)
SELECT l_orderkey, o_orderdate, o_shippriority, bool_and(fresh) AS is_new,
       COUNT(*) FILTER (fresh) AS new_matches,
       CAST(SUM(term) FILTER (NOT fresh) AS DECIMAL(31,4)) AS revenue_before,
       CAST(SUM(term) AS DECIMAL(31,4)) AS revenue
FROM m GROUP BY ALL HAVING bool_or(fresh)
"""


def refresh_revenue(
    spark: SparkSession, folder: str, since: str | None = "2026-01-11 00:00:00+00:00", store: str | None = None, **params
) -> DataFrame:
    """Brings the result stored at ``store`` up to date with the rows that arrived since an
    instant, and returns the orders whose revenue they have changed or added."""
    target = store or storage.fresh_folder(spark, "stored_revenue")
    return refresh.refresh(*_qualifying(spark, folder, **params), target, since)


ROW_HISTORY_SQL = """
WITH v AS (
  SELECT 'cust_stream' AS relation, c_custkey AS key1, CAST(NULL AS INTEGER) AS key2, arrived_at,
         {'a': c_mktsegment, 'b': NULL::BIGINT, 'c': NULL::DATE, 'd': NULL::INTEGER,
          'e': NULL::DECIMAL(15,2), 'f': NULL::DECIMAL(4,2), 'g': NULL::DATE} AS v FROM cust_stream
  UNION ALL
  SELECT 'order_stream', o_orderkey, NULL, arrived_at,
         {'a': NULL, 'b': o_custkey, 'c': o_orderdate, 'd': o_shippriority, 'e': NULL, 'f': NULL, 'g': NULL} FROM order_stream
  UNION ALL
  SELECT 'line_stream', l_orderkey, l_linenumber, arrived_at,
         {'a': NULL, 'b': NULL, 'c': NULL, 'd': NULL, 'e': l_extendedprice, 'f': l_discount, 'g': l_shipdate} FROM line_stream
), t AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY relation, key1, key2, arrived_at ORDER BY
    v.a DESC NULLS LAST, v.b DESC NULLS LAST, v.c DESC NULLS LAST, v.d DESC NULLS LAST,
    v.e DESC NULLS LAST, v.f DESC NULLS LAST, v.g DESC NULLS LAST) = 1
), c AS (
  SELECT * FROM t WINDOW w AS (PARTITION BY relation, key1, key2 ORDER BY arrived_at)
  QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w
)
SELECT relation, key1, key2, row_number() OVER w AS version, arrived_at AS valid_from, lead(arrived_at) OVER w AS valid_to,
       v.a AS c_mktsegment, v.b AS o_custkey, v.c AS o_orderdate, v.d AS o_shippriority,
       v.e AS l_extendedprice, v.f AS l_discount, v.g AS l_shipdate
FROM c WINDOW w AS (PARTITION BY relation, key1, key2 ORDER BY arrived_at)
"""


def row_history(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Brings the histories stored under ``store`` up to date with the arrived rows, and returns
    every version that a customer, order or line has had, with the time when it held."""
    target = store or storage.fresh_folder(spark, "histories")
    history.update(spark, target, *stream_tables(spark, folder))
    return history.read_all(spark, target)


DELAYING_SUPPLIERS_SQL = """
WITH s AS (
  SELECT l_orderkey, l_suppkey, coalesce(bool_or(l_receiptdate > l_commitdate), false) AS late
  FROM line_stream
  WHERE l_suppkey IS NOT NULL AND l_orderkey IN (SELECT o_orderkey FROM order_stream WHERE o_orderstatus = 'F')
  GROUP BY l_orderkey, l_suppkey
)
SELECT l_suppkey, COUNT(*) AS delayed_orders
FROM s WHERE late
  AND EXISTS (SELECT 1 FROM s o WHERE o.l_orderkey = s.l_orderkey AND o.l_suppkey <> s.l_suppkey)
  AND NOT EXISTS (SELECT 1 FROM s o WHERE o.l_orderkey = s.l_orderkey AND o.l_suppkey <> s.l_suppkey AND o.late)
GROUP BY l_suppkey ORDER BY delayed_orders DESC, l_suppkey
"""


def delaying_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers by the number of completed orders that each delayed as the only late one."""
    _, o, l = stream_tables(spark, folder)
    return backlog.delaying_suppliers(o, l)


RETENTION_LOSS_SQL = """
WITH m AS (
  SELECT l_orderkey, o_orderdate, o_shippriority, l_extendedprice * (1 - l_discount) AS term,
         greatest(epoch_us(c.arrived_at) - epoch_us(o.arrived_at),
                  greatest(epoch_us(c.arrived_at), epoch_us(o.arrived_at)) - epoch_us(l.arrived_at)) AS wait
  FROM cust_stream c
  JOIN order_stream o ON o_custkey = c_custkey
  JOIN line_stream l ON l_orderkey = o_orderkey
  WHERE c_mktsegment = 'BUILDING' AND o_orderdate < DATE '1995-03-15' AND l_shipdate > DATE '1993-03-15'
), g AS (
  SELECT CAST(d AS INTEGER) AS retention_days, l_orderkey, o_orderdate, o_shippriority,
         COUNT(*) AS n, COUNT(*) FILTER (wait > d * 86400000000) AS lost,
         SUM(term) FILTER (wait > d * 86400000000) AS lost_term
  FROM m, range(1, 8) AS r(d) GROUP BY ALL
)
SELECT retention_days, CAST(SUM(lost) AS BIGINT) AS lost_matches,
       CAST(coalesce(SUM(lost_term), 0) AS DECIMAL(31,4)) AS lost_revenue,
       COUNT(*) FILTER (lost > 0) AS changed_orders, COUNT(*) FILTER (lost = n) AS missing_orders
FROM g GROUP BY retention_days
"""


def retention_loss(spark: SparkSession, folder: str, **params) -> DataFrame:
    """What dropping waiting rows after 1 to 7 days would cost the continuous query."""
    return backlog.retention_loss(*_qualifying(spark, folder, **params))


# -- raw delimited feed ----------------------------------------------------


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_tables(spark, folder, "feed_lines")["feed_lines"]


def scan_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed customer feed lines as typed rows, by the fixed positional layout."""
    return feed.scan(_feed(spark, folder), "customer")


def scan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed orders feed lines as typed rows, by the fixed positional layout."""
    return feed.scan(_feed(spark, folder), "orders")


def scan_lineitem(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed lineitem feed lines as typed rows, by the fixed positional layout."""
    return feed.scan(_feed(spark, folder), "lineitem")


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every malformed feed line with its reason and first offending field."""
    return feed.rejects(_feed(spark, folder))


def shipping_priority_from_feed(spark: SparkSession, folder: str, output: str | None = None, **params) -> DataFrame:
    """The query over the parsed feed: writes the sorted result and the quarantined lines
    under ``output`` (replacing what was there) and returns the written result, sorted."""
    lines = _feed(spark, folder)
    out = output or storage.fresh_folder(spark, "shipping_priority_from_feed")
    return _query_lines(spark, lines, out, **params)


def shipping_priority_from_files(
    spark: SparkSession, customers: str, orders: str, lines: str, output: str, **params
) -> DataFrame:
    """The query over three delimited text files, one per relation and of any size.

    Writes the sorted result and the malformed lines under ``output``, replacing what was
    there, and returns the written result, sorted."""
    segment, before = params.get("segment", SEGMENT), params.get("ordered_before", ORDERED_BEFORE)
    after = params.get("shipped_after", SHIPPED_AFTER)
    needed = (
        (customers, sp.CUSTOMER_USED, F.col("c_mktsegment") == F.lit(segment)),
        (orders, sp.ORDER_USED, F.col("o_orderdate") < F.lit(filters.as_date(before))),
        (lines, sp.LINE_USED, F.col("l_shipdate") > F.lit(filters.as_date(after))),
    )
    malformed, well_formed = F.col("status") == feed.REJECTED, F.col("status") == feed.LOADED
    parsed = []
    for relation, (path, used, qualifies) in zip(feed.RELATIONS, needed):
        rows = feed.classify(feed.read_large_files(spark, relation, path), relation)
        # Only malformed lines and what the query uses are read again, so nothing else is stored.
        rows = rows.where(malformed | (well_formed & qualifies)).withColumn("line", F.when(malformed, F.col("line")))
        rows = rows.select("file_name", "line_no", "relation", "status", "reason", "field", "line", *used)
        parsed.append(storage.stored(rows, f"parsed-{relation}"))
    loaded = [rows.where(well_formed) for rows in parsed]
    rejected = functools.reduce(DataFrame.unionByName, [feed.rejected(rows) for rows in parsed])
    return _write_query(spark, loaded, rejected, output, **params)


def _query_lines(spark: SparkSession, lines: DataFrame, out: str, **params) -> DataFrame:
    # Both outputs come from one parse of all lines.
    parsed = storage.stored(feed.classify_all(lines), "parsed-feed")
    return _write_query(spark, [feed.loaded(parsed, r) for r in feed.RELATIONS], feed.rejected(parsed), out, **params)


def _write_query(spark: SparkSession, relations: list[DataFrame], rejected: DataFrame, out: str, **params) -> DataFrame:
    sinks.write_parquet(sp.shipping_priority(*relations, **params), os.path.join(out, "result"))
    sinks.write_parquet(rejected, os.path.join(out, "rejects"))
    return spark.read.parquet(os.path.join(out, "result")).orderBy(*ordering.revenue_order())


SINK_OVERWRITE_SQL = """
WITH r AS (
  SELECT l_orderkey,
         CAST(SUM(l_extendedprice * (1 - l_discount)) AS DECIMAL(31,4)) AS revenue,
         o_orderdate, o_shippriority
  FROM cust_stream
  JOIN order_stream ON o_custkey = c_custkey
  JOIN line_stream ON l_orderkey = o_orderkey
  WHERE c_mktsegment = 'BUILDING'
    AND o_orderdate < DATE '1995-03-15'
    AND l_shipdate > DATE '1993-03-15'
  GROUP BY l_orderkey, o_orderdate, o_shippriority
)
SELECT concat_ws(',', coalesce(CAST(l_orderkey AS VARCHAR), ''), coalesce(CAST(revenue AS VARCHAR), ''),
                 coalesce(strftime(o_orderdate, '%Y-%m-%d'), ''), coalesce(CAST(o_shippriority AS VARCHAR), ''))
       AS line
FROM r
"""


def sink_overwrite(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Writes the query result as comma-separated text lines to ``output``, replacing
    earlier content, and returns the lines as written."""
    c, o, l = stream_tables(spark, folder)
    out = output or storage.fresh_folder(spark, "shipping_priority_text")
    sinks.write_text(sinks.result_lines(sp.shipping_priority(c, o, l)), out)
    return sinks.read_text_lines(spark, out)


def ingest_feed(spark: SparkSession, folder: str, warehouse: str | None = None, max_files: int | None = None) -> DataFrame:
    """Loads pending feed files into typed tables under ``warehouse`` and returns the
    per-file load log. Running it again loads nothing new."""
    target = warehouse or storage.fresh_folder(spark, "feed_warehouse")
    ingest.ingest(spark, _feed(spark, folder), target, max_files=max_files)
    return ingest.file_summary(spark, target)
