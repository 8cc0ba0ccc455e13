"""Loading raw feed files into typed tables exactly once.

A warehouse folder holds one Parquet table per relation (``customer``,
``orders``, ``lineitem``), a ``rejects`` quarantine table and a ``load_log``.
Every table is partitioned by ``batch_id``. One run:

1. finds the feed files not in the load log, in ``received_at`` order
   (optionally only the first ``max_files`` of them);
2. parses their lines once, to a table on shared storage;
3. adds partition ``batch_id = N`` to the typed and quarantine tables;
4. adds the files' counts to the load log as partition ``N``, last.

The load log is the commit record: readers see only batches it lists. Every
attempt gets a batch id of its own, so what a run that died before step 4 left
behind is never listed, whichever files the next run takes. Re-running on the
same input therefore loads nothing new. One run at a time may load a warehouse.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprev.sources import feed as fd
from shiprev.storage import stored

LOG = "load_log"
REJECTS = "rejects"


def _path(warehouse: str, table: str) -> str:
    return os.path.join(warehouse, table)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def load_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """Committed load-log rows: ``batch_id, file_name, relation, received_at, lines, skipped, rejected, loaded``."""
    path = _path(warehouse, LOG)
    if not _exists(spark, path):
        schema = (
            "file_name string, relation string, received_at timestamp, lines bigint, "
            "skipped bigint, rejected bigint, loaded bigint, batch_id bigint"
        )
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def loaded_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Rows of a typed or quarantine table from committed batches only."""
    committed = load_log(spark, warehouse).select("batch_id").distinct()
    return spark.read.parquet(_path(warehouse, table)).join(committed, "batch_id", "left_semi")


def _write_batch(df: DataFrame, path: str) -> None:
    df.write.mode("append").partitionBy("batch_id").parquet(path)


def ingest(spark: SparkSession, feed: DataFrame, warehouse: str, max_files: int | None = None) -> int | None:
    """Loads the pending feed files into ``warehouse``; returns the batch id, or None if nothing was pending."""
    log = load_log(spark, warehouse)
    files = feed.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    pending = files.join(log.select("file_name"), "file_name", "left_anti")
    if max_files is not None:
        pending = pending.orderBy("received_at", "file_name").limit(int(max_files))
    pending = pending.select("file_name")
    if pending.isEmpty():
        return None
    last = log.agg(F.max("batch_id")).first()[0]
    batch_id = max(time.time_ns() // 1000, 0 if last is None else int(last) + 1)

    lines = feed.join(pending, "file_name", "left_semi")
    parsed = stored(fd.classify_all(lines), "parsed-feed")
    stamp = F.lit(batch_id).cast("long").alias("batch_id")
    for r in fd.RELATIONS:
        _write_batch(fd.loaded(parsed, r).select("*", stamp), _path(warehouse, r))
    quarantined = parsed.where(F.col("status") == fd.REJECTED)
    columns = ["file_name", "line_no", "relation", "reason", "field", "line", "received_at"]
    _write_batch(quarantined.select(*columns, stamp), _path(warehouse, REJECTS))

    counts = parsed.groupBy("file_name", "relation").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in (fd.SKIPPED, fd.REJECTED, fd.LOADED)],
    )
    _write_batch(counts.select("*", stamp), _path(warehouse, LOG))
    return batch_id


def file_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row per loaded file: ``file_name, relation, received_at, lines, skipped, rejected, loaded``."""
    return load_log(spark, warehouse).select(
        "file_name", "relation", "received_at", "lines", "skipped", "rejected", "loaded"
    )
