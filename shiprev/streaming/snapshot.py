"""Micro-batch sink for the continuous query: update log plus per-order snapshot.

Under an output folder the sink keeps

* ``update_log/batch_id=N/``: the batch's update rows, Parquet (and, on request,
  ``update_log_text/batch_id=N/`` with the same rows as comma-separated text);
* ``snapshot/slot=N/``: the full per-order snapshot, sorted by revenue, after each of the
  last few batches.

The totals that the next batch goes on from lie with the checkpoint, in a table of buckets
whose versions are the batch numbers. A batch always starts from the version before it, so a
replayed batch, or one redone from a restored checkpoint, gives the same rows again and
nothing is duplicated. A batch rewrites only the buckets of totals that it touches.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprev.functions.revenue import add_nullable, as_revenue, line_revenue
from shiprev.operators.aggregates import GROUP_COLUMNS
from shiprev.operators.ordering import revenue_order, running_totals
from shiprev.sources.buckets import BucketedTable
from shiprev.storage import file_system, stored_for_now
from shiprev.streaming.run import Run, last_batch

#: The update log: one row per match with its group's number and revenue so far.
LOG_SCHEMA = (
    "l_orderkey long, o_orderdate date, o_shippriority int, seq long, released_at timestamp, revenue decimal(31,4), batch_id long"
)
LOG = "update_log"
TEXT_LOG = "update_log_text"
SNAPSHOT = "snapshot"
#: Snapshot versions kept: each replaces the one so many batches older. A replayed batch
#: needs the version before it, and a reader may still be reading the one before that.
SLOTS = 3
TOTALS = "totals"
TOTALS_SCHEMA = (
    "l_orderkey long, o_orderdate date, o_shippriority int, revenue decimal(31,4), updates long, last_released_at timestamp"
)


def _path_of(output: str, batch_id: int) -> str:
    return os.path.join(output, SNAPSHOT, f"slot={batch_id % SLOTS}")


def snapshot_versions(spark: SparkSession, output: str) -> list[str]:
    """Paths of the complete snapshot versions under ``output``, oldest first."""
    root, fs = file_system(spark, os.path.join(output, SNAPSHOT))
    if not fs.exists(root):
        return []
    written = []
    for slot in fs.listStatus(root):
        done = slot.getPath().suffix("/_SUCCESS")
        if fs.exists(done):
            written.append((fs.getFileStatus(done).getModificationTime(), slot.getPath().toString()))
    return [path for _, path in sorted(written)]


def read_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """The latest snapshot: ``l_orderkey, o_orderdate, o_shippriority, revenue, updates, last_released_at``."""
    versions = snapshot_versions(spark, output)
    if not versions:
        raise FileNotFoundError(f"no snapshot under {output}")
    return spark.read.parquet(versions[-1])


def read_update_log(spark: SparkSession, output: str) -> DataFrame:
    """All update-log rows of the batches written so far."""
    last = last_batch(spark, output)
    if last is None:
        raise FileNotFoundError(f"no update log under {output}")
    return _read_log(spark, output).where(F.col("batch_id") <= last["batch"]).drop("batch_id")


def _read_log(spark: SparkSession, output: str) -> DataFrame:
    # Declared, as there is no file to take a schema from before the first match.
    return spark.read.schema(LOG_SCHEMA).parquet(os.path.join(output, LOG))


def _text_line(c: list[Column]) -> Column:
    return F.concat_ws(",", *[F.coalesce(x.cast("string"), F.lit("")) for x in c])


def _with_totals(matches: DataFrame, previous: DataFrame) -> DataFrame:
    """One row per match with its group's ``seq`` and revenue so far, on from ``previous``.

    Matches are numbered by release time; those released at the same instant are taken
    smallest term first, so a replayed batch numbers them the same way. A null term adds
    nothing, and revenue stays null until the first non-null term.
    """
    rows = matches.select(
        F.col("o_orderkey").alias("l_orderkey"), "o_orderdate", "o_shippriority", "released_at", line_revenue().alias("term")
    )
    order = [F.col("released_at").asc_nulls_first(), F.col("term").asc_nulls_first()]
    rows = running_totals(
        rows, order, groups=GROUP_COLUMNS, value=F.col("term"), count_name="seq", sum_name="revenue"
    )
    before = previous.select(
        *[F.col(c).alias(f"_{c}") for c in GROUP_COLUMNS], F.col("revenue").alias("_revenue"), "updates"
    )
    return rows.join(before, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP_COLUMNS], "left").select(
        *GROUP_COLUMNS,
        (F.col("seq") + F.coalesce("updates", F.lit(0))).alias("seq"),
        "released_at",
        as_revenue(add_nullable(F.col("_revenue"), F.col("revenue"))).alias("revenue"),
    )


class RevenueSink:
    """``foreachBatch`` handler that turns matches into the update log and the next snapshot.

    ``checkpoint`` is the checkpoint folder of the streaming query that calls it.
    """

    def __init__(self, output: str, checkpoint: str, text_log: bool = False):
        self.output = output
        self.checkpoint = checkpoint
        self.text_log = text_log

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = Run(self.checkpoint, self.output)
        name = run.start(spark, batch_id)
        totals = BucketedTable(spark, os.path.join(self.checkpoint, TOTALS), TOTALS_SCHEMA, GROUP_COLUMNS)
        base = batch_id - 1 if batch_id else None
        # The joins run once, whatever is then read from their matches.
        with stored_for_now(batch, "matches") as matches:
            touched = totals.touched(matches.withColumn("l_orderkey", F.col("o_orderkey")))
            previous = totals.read(base, touched)
            log = _with_totals(matches, previous).withColumn("batch_id", F.lit(batch_id).cast("long"))
            self._write_partition(log, os.path.join(self.output, LOG), "parquet")
        log = _read_log(spark, self.output).where(F.col("batch_id") == batch_id)
        if self.text_log:
            at = F.to_utc_timestamp("released_at", F.current_timezone())
            fields = [F.col(c) for c in [*GROUP_COLUMNS, "seq"]]
            fields += [F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"), F.col("revenue")]
            self._write_partition(
                log.select(_text_line(fields).alias("value"), "batch_id"), os.path.join(self.output, TEXT_LOG), "text"
            )

        latest = log.groupBy(*GROUP_COLUMNS).agg(
            F.max_by("revenue", "seq").alias("revenue"),
            F.max("seq").alias("updates"),
            F.max("released_at").alias("last_released_at"),
        )
        same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in GROUP_COLUMNS]
        latest = latest.alias("new").join(previous.alias("old"), same, "left").select(
            *[f"new.{c}" for c in [*GROUP_COLUMNS, "revenue", "updates"]],
            F.greatest("new.last_released_at", "old.last_released_at").alias("last_released_at"),
        )
        with stored_for_now(latest, "latest") as changes:
            totals.merge(changes, base, batch_id)
        totals.read(batch_id).orderBy(*revenue_order()).write.mode("overwrite").parquet(_path_of(self.output, batch_id))
        run.done(spark, name, batch_id)

    @staticmethod
    def _write_partition(df: DataFrame, path: str, fmt: str) -> None:
        (
            df.write.option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .partitionBy("batch_id")
            .format(fmt)
            .save(path)
        )
