"""Continuous jobs: start them on folders of arriving files, resume them from a checkpoint.

Each ``start_*`` function returns a running ``StreamingQuery``. With
``available_now=True`` (the default) the query reads every file present when
it starts, in batches, and stops; started again on the same checkpoint it
continues with files that arrived since. With ``available_now=False`` it keeps
running on ``processing_time`` triggers. Inputs, outputs and checkpoints are
paths given by the caller and must be on shared storage on a cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiprev.operators.filters import ORDERED_BEFORE, SEGMENT, SHIPPED_AFTER, filter_segment
from shiprev.sources import feed
from shiprev.storage import stored_for_now
from shiprev.streaming.distinct import FirstSightings
from shiprev.streaming.matching import Matching, MatchSink
from shiprev.streaming.snapshot import RevenueSink
from shiprev.streaming.sources import arriving_rows, feed_files, split_tables, stream_table, used_rows
from shiprev.streaming.updates import BUCKETS, UpdateSink


def _start(df: DataFrame, checkpoint: str, available_now: bool, processing_time: str, name: str, **sink) -> StreamingQuery:
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    if "foreach_batch" in sink:
        return writer.foreachBatch(sink["foreach_batch"]).start()
    return writer.outputMode("append").format("parquet").option("path", sink["path"]).start()


def run_until_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Waits for an ``availableNow`` query to finish; raises its error, or on a given timeout."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.name} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start_scan(
    spark: SparkSession, source: str, name: str, output: str, checkpoint: str,
    available_now: bool = True, processing_time: str = "1 minute", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Copies the rows of stream table ``name`` arriving in ``source`` to Parquet at ``output``.

    The file sink commits each batch in its metadata log, so the output read back
    holds every delivered row exactly once across stops and restarts.
    """
    rows = stream_table(spark, source, name, max_files_per_trigger)
    return _start(rows, checkpoint, available_now, processing_time, f"scan_{name}", path=output)


def start_distinct_customers(
    spark: SparkSession, source: str, output: str, checkpoint: str, segment: str = SEGMENT,
    available_now: bool = True, processing_time: str = "1 minute", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Emits each qualifying customer (key, segment) once, to the log under ``output``; see
    :mod:`shiprev.streaming.distinct` for reading it."""
    rows = filter_segment(stream_table(spark, source, "cust_stream", max_files_per_trigger), segment)
    return _start(rows, checkpoint, available_now, processing_time, "distinct_customers",
                  foreach_batch=FirstSightings(output, checkpoint))


def start_customer_orders(
    spark: SparkSession, customers: str, orders: str, output: str, checkpoint: str,
    segment: str = SEGMENT, ordered_before: dt.date | str = ORDERED_BEFORE,
    available_now: bool = True, processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Emits each customer-order match once, whichever side arrives first, under ``output``; see
    :func:`shiprev.streaming.matching.read_matches` for reading them."""
    rows = used_rows(spark, customers, "cust_stream", max_files_per_trigger).unionByName(
        used_rows(spark, orders, "order_stream", max_files_per_trigger), allowMissingColumns=True
    )
    matching, sink = Matching(checkpoint, segment, ordered_before), MatchSink(output, checkpoint)

    def complete(batch: DataFrame, batch_id: int) -> None:
        sink(matching.customer_orders(*split_tables(batch, "cust_stream", "order_stream"), batch_id), batch_id)

    return _start(rows, checkpoint, available_now, processing_time, "customer_orders", foreach_batch=complete)


def start_order_lines(
    spark: SparkSession, customers: str, orders: str, lines: str, output: str, checkpoint: str,
    segment: str = SEGMENT, ordered_before: dt.date | str = ORDERED_BEFORE,
    shipped_after: dt.date | str = SHIPPED_AFTER,
    available_now: bool = True, processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Emits each three-way match once, when its last row arrives, under ``output``; see
    :func:`shiprev.streaming.matching.read_matches` for reading them."""
    rows = used_rows(spark, customers, "cust_stream", max_files_per_trigger)
    for path, name in ((orders, "order_stream"), (lines, "line_stream")):
        rows = rows.unionByName(used_rows(spark, path, name, max_files_per_trigger), allowMissingColumns=True)
    matching, sink = Matching(checkpoint, segment, ordered_before, shipped_after), MatchSink(output, checkpoint)

    def complete(batch: DataFrame, batch_id: int) -> None:
        sink(matching.order_lines(*split_tables(batch), batch_id), batch_id)

    return _start(rows, checkpoint, available_now, processing_time, "order_lines", foreach_batch=complete)


def start_shipping_priority(
    spark: SparkSession, arrivals: str, output: str, checkpoint: str,
    segment: str = SEGMENT, ordered_before: dt.date | str = ORDERED_BEFORE,
    shipped_after: dt.date | str = SHIPPED_AFTER,
    available_now: bool = True, processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The continuous query over the stream-table files arriving anywhere under ``arrivals``.

    Appends every update to ``output/update_log`` and rewrites the sorted
    per-order snapshot (``output/snapshot``) after each batch; see
    :mod:`shiprev.streaming.snapshot` for reading them. ``max_files_per_trigger``
    bounds each micro-batch; files are taken oldest first.
    """
    matching, sink = Matching(checkpoint, segment, ordered_before, shipped_after), RevenueSink(output, checkpoint)

    def complete(batch: DataFrame, batch_id: int) -> None:
        sink(matching.order_lines(*split_tables(batch), batch_id), batch_id)

    return _start(arriving_rows(spark, arrivals, max_files_per_trigger), checkpoint, available_now, processing_time,
                  "shipping_priority", foreach_batch=complete)


def start_revenue_under_updates(
    spark: SparkSession, arrivals: str, output: str, checkpoint: str,
    segment: str = SEGMENT, ordered_before: dt.date | str = ORDERED_BEFORE,
    shipped_after: dt.date | str = SHIPPED_AFTER,
    available_now: bool = True, processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None, buckets: int = BUCKETS,
) -> StreamingQuery:
    """The continuous query where a row sent again replaces the earlier row of its key.

    Corrected prices, moved dates and changed segments revise or withdraw what was reported;
    see :mod:`shiprev.streaming.updates` for reading the log and the current orders under
    ``output``. ``buckets`` is fixed by the first start; size it so that one bucket of the
    lines fits a task.
    """
    return _start(arriving_rows(spark, arrivals, max_files_per_trigger), checkpoint, available_now, processing_time,
                  "revenue_under_updates",
                  foreach_batch=UpdateSink(output, checkpoint, segment, ordered_before, shipped_after, buckets))


def _feed_relation(parsed: DataFrame, relation: str) -> DataFrame:
    loaded = parsed.where((F.col("relation") == relation) & (F.col("status") == feed.LOADED))
    return loaded.select(f"{relation}.*", F.col("received_at").alias("arrived_at"))


def start_shipping_priority_from_feed(
    spark: SparkSession, feed_root: str, output: str, checkpoint: str,
    segment: str = SEGMENT, ordered_before: dt.date | str = ORDERED_BEFORE,
    shipped_after: dt.date | str = SHIPPED_AFTER,
    available_now: bool = True, processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """The project's job: delimited files arriving under ``feed_root/<relation>/`` parsed
    and fed into the continuous query.

    One file source watches all relation folders, so files are taken in arrival
    order whatever their relation. Returns two queries: the query itself (text and
    Parquet update log, sorted snapshot under ``output``) and the quarantine of
    malformed lines (``output/rejects``, Parquet). Their checkpoints live under
    ``checkpoint``.
    """
    lines = feed_files(spark, feed_root, max_files_per_trigger)
    state = checkpoint.rstrip("/") + "/query"
    matching, sink = Matching(state, segment, ordered_before, shipped_after), RevenueSink(output, state, text_log=True)

    def complete(batch: DataFrame, batch_id: int) -> None:
        with stored_for_now(batch, "parsed-feed") as parsed:  # lines are parsed once for all relations
            relations = [_feed_relation(parsed, r) for r in feed.RELATIONS]
            sink(matching.order_lines(*relations, batch_id), batch_id)

    main = _start(feed.classify_all(lines), state, available_now, processing_time,
                  "shipping_priority_from_feed", foreach_batch=complete)
    rejects = feed.rejects(lines).select("file_name", "line_no", "relation", "reason", "field", "line")
    quarantine = _start(rejects, checkpoint.rstrip("/") + "/rejects", available_now, processing_time,
                        "feed_quarantine", path=output.rstrip("/") + "/rejects")
    return main, quarantine
