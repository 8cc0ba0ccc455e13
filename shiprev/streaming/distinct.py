"""First sightings in a stream: each qualifying customer once, however often it is sent.

Keys seen so far lie with the checkpoint in a table of buckets whose versions are the batch
numbers. A batch is reduced to one row per key and compared with the buckets of its keys, so
the work follows the batch and not the history, and no row passes through Python. Under the
output folder, ``first_seen/batch_id=N/`` holds the keys that batch ``N`` was the first to bring.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprev.sources.buckets import BUCKETS, BucketedTable
from shiprev.storage import stored_for_now
from shiprev.streaming.run import Run, last_batch

LOG = "first_seen"
KEYS = ["c_custkey", "c_mktsegment"]
SCHEMA = "c_custkey long, c_mktsegment string, arrived_at timestamp"


def read_first_seen(spark: SparkSession, output: str) -> DataFrame:
    """All customers seen so far: ``c_custkey, c_mktsegment, arrived_at`` of the first batch with them."""
    last = last_batch(spark, output)
    if last is None:
        raise FileNotFoundError(f"no first sightings under {output}")
    rows = spark.read.schema(SCHEMA + ", batch_id long").parquet(os.path.join(output, LOG))
    return rows.where(F.col("batch_id") <= last["batch"]).drop("batch_id")


def unseen(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """One row per key of ``rows`` that ``seen`` lacks, with its earliest arrival."""
    first = rows.groupBy(*KEYS).agg(F.min("arrived_at").alias("arrived_at"))
    return first.join(seen.select(*KEYS), KEYS, "left_anti")


class FirstSightings:
    """``foreachBatch`` handler over customer rows that passed their filter."""

    def __init__(self, output: str, checkpoint: str, buckets: int = BUCKETS):
        self.output, self.checkpoint, self.buckets = output, checkpoint, buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = Run(self.checkpoint, self.output)
        name, base = run.start(spark, batch_id), batch_id - 1 if batch_id else None
        seen = BucketedTable(spark, os.path.join(self.checkpoint, "seen"), SCHEMA, KEYS, self.buckets)
        with stored_for_now(unseen(batch, seen.read(base, seen.touched(batch))), "unseen") as new:
            log = new.withColumn("batch_id", F.lit(batch_id).cast("long"))
            writer = log.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
            writer.parquet(os.path.join(self.output, LOG))
            seen.merge(new, base, batch_id)
        run.done(spark, name, batch_id)
