"""Command line: ``python -m shiprev <command> ...`` (or ``spark-submit`` of this module).

Commands
--------
``shipping-priority``
    Reads customer, order and line Parquet tables with declared column types,
    runs the query and writes the sorted result to ``--output``, replacing what
    was there (Parquet, or comma-separated text lines with ``--format text``).
``ingest``
    Loads pending delimited feed files (a ``feed_lines`` table) into typed tables
    under ``--warehouse``, each file exactly once.
``refresh``
    Brings the result stored under ``--store`` up to date with rows that arrived since
    the last refresh, and writes the orders that changed to ``--output``.
``compare``
    Writes the orders on which two stored results differ to ``--output``.
``stream``
    Runs the continuous query over three folders of arriving Parquet files.
``stream-feed``
    Runs the continuous query over delimited files arriving under ``--feed-root``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shiprev import jobs
from shiprev.operators.backlog import compare_results
from shiprev.operators.filters import (
    ORDERED_BEFORE,
    SEGMENT,
    SHIPPED_AFTER,
    filter_order_date,
    filter_segment,
    filter_ship_date,
)
from shiprev.plans import ingest, refresh
from shiprev.plans import shipping_priority as sp
from shiprev.sources import sinks
from shiprev.sources.tables import read_table
from shiprev.streaming import jobs as sj

# Session settings applied when the launcher did not set them.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}
# Context settings, fixed when the context starts.
CONTEXT_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session(app: str) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    for key, value in CONTEXT_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _query_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--segment", default=SEGMENT)
    p.add_argument("--ordered-before", default=ORDERED_BEFORE.isoformat())
    p.add_argument("--shipped-after", default=SHIPPED_AFTER.isoformat())


def _params(a) -> dict:
    return {"segment": a.segment, "ordered_before": a.ordered_before, "shipped_after": a.shipped_after}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shiprev", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    q = sub.add_parser("shipping-priority", help="run the query on tables and write the sorted result")
    for name in ("customers", "orders", "lines", "output"):
        q.add_argument(f"--{name}", required=True)
    _query_args(q)
    q.add_argument("--dedupe", action="store_true", help="count repeated input rows once")
    q.add_argument("--limit", type=int, default=None)
    q.add_argument("--format", choices=["parquet", "text"], default="parquet")

    t = sub.add_parser("shipping-priority-files", help="run the query on three delimited text files")
    for name in ("customers", "orders", "lines", "output"):
        t.add_argument(f"--{name}", required=True)
    _query_args(t)

    r = sub.add_parser("refresh", help="bring a stored result up to date with new rows")
    for name in ("customers", "orders", "lines", "store", "output"):
        r.add_argument(f"--{name}", required=True)
    _query_args(r)
    r.add_argument("--since", default=None, help="first arrival time that is new; by default that of the last refresh")

    d = sub.add_parser("compare", help="list the orders on which two stored results differ")
    for name in ("first", "second", "output"):
        d.add_argument(f"--{name}", required=True, help="Parquet folder")

    i = sub.add_parser("ingest", help="load pending feed files into typed tables")
    i.add_argument("--feed", required=True, help="Parquet table of feed lines")
    i.add_argument("--warehouse", required=True)
    i.add_argument("--max-files", type=int, default=None)

    s = sub.add_parser("stream", help="continuous query over arriving Parquet files")
    for name in ("arrivals", "output", "checkpoint"):
        s.add_argument(f"--{name}", required=True)
    _query_args(s)
    s.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    s.add_argument("--trigger", default="1 minute")
    s.add_argument("--max-files-per-trigger", type=int, default=None)

    f = sub.add_parser("stream-feed", help="continuous query over arriving delimited files")
    for name in ("feed-root", "output", "checkpoint"):
        f.add_argument(f"--{name}", required=True)
    _query_args(f)
    f.add_argument("--continuous", action="store_true")
    f.add_argument("--trigger", default="1 minute")
    f.add_argument("--max-files-per-trigger", type=int, default=None)

    a = parser.parse_args(argv)
    spark = session(f"shiprev-{a.command}")

    if a.command == "shipping-priority":
        result = sp.shipping_priority(
            read_table(spark, a.customers, "cust_stream"),
            read_table(spark, a.orders, "order_stream"),
            read_table(spark, a.lines, "line_stream"),
            dedupe=a.dedupe, limit=a.limit, **_params(a),
        )
        if a.format == "text":
            sinks.write_text(sinks.result_lines(result), a.output)
        else:
            sinks.write_parquet(result, a.output)
    elif a.command == "shipping-priority-files":
        jobs.shipping_priority_from_files(spark, a.customers, a.orders, a.lines, a.output, **_params(a))
    elif a.command == "refresh":
        changed = refresh.refresh(
            filter_segment(read_table(spark, a.customers, "cust_stream"), a.segment),
            filter_order_date(read_table(spark, a.orders, "order_stream"), a.ordered_before),
            filter_ship_date(read_table(spark, a.lines, "line_stream"), a.shipped_after),
            a.store, a.since,
        )
        sinks.write_parquet(changed, a.output)
    elif a.command == "compare":
        sinks.write_parquet(compare_results(spark.read.parquet(a.first), spark.read.parquet(a.second)), a.output)
    elif a.command == "ingest":
        batch = ingest.ingest(spark, read_table(spark, a.feed, "feed_lines"), a.warehouse, a.max_files)
        print("nothing pending" if batch is None else f"loaded batch {batch}")
    elif a.command == "stream":
        q = sj.start_shipping_priority(
            spark, a.arrivals, a.output, a.checkpoint,
            available_now=not a.continuous, processing_time=a.trigger,
            max_files_per_trigger=a.max_files_per_trigger, **_params(a),
        )
        q.awaitTermination()
    else:
        main_q, quarantine = sj.start_shipping_priority_from_feed(
            spark, a.feed_root, a.output, a.checkpoint,
            available_now=not a.continuous, processing_time=a.trigger,
            max_files_per_trigger=a.max_files_per_trigger, **_params(a),
        )
        # Either query may fail; waiting for any of them raises its error at once.
        while main_q.isActive or quarantine.isActive:
            spark.streams.awaitAnyTermination()
            spark.streams.resetTerminated()
        for query in (main_q, quarantine):
            sj.run_until_done(query)
    return 0


if __name__ == "__main__":
    sys.exit(main())
