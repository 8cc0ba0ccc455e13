"""The query's joins over insert-only streams: each match once, when its last row arrives.

Order and ship dates are business dates, not arrival times, and a customer may arrive days
after its orders. So no row is ever too late, and every qualifying row is kept. Rows and
customer-order pairs lie with the checkpoint, in one folder per batch, which a batch done again
writes anew.

A match that a batch completes has a new row. Either its customer-order pair is new, or an
earlier pair meets a new line; pairs are found in the same way. So a batch joins its own rows
with the kept ones, and never old rows with old rows. These are ordinary joins, which spill to
disk and split the rows of a hot customer or order over many tasks, so that the state may be far
larger than the memory.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiprev.operators.filters import (
    ORDERED_BEFORE,
    SEGMENT,
    SHIPPED_AFTER,
    filter_order_date,
    filter_segment,
    filter_ship_date,
)
from shiprev.storage import file_system
from shiprev.streaming.run import Run, last_batch

MATCHES = "matches"


class KeptRows:
    """Rows at ``path``, one folder per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _folder(self, batch_id: int) -> str:
        return os.path.join(self.path, f"batch_id={batch_id}")

    def add(self, rows: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Keeps the rows of a batch; returns them, and those of all earlier batches."""
        if batch_id:
            before, fs = file_system(self.spark, self._folder(batch_id - 1))
            if not fs.exists(before):
                raise ValueError(f"{before.toString()} is missing: the checkpoint lacks the rows of earlier batches")
        rows.write.mode("overwrite").parquet(self._folder(batch_id))
        new = self.spark.read.schema(rows.schema).parquet(self._folder(batch_id))
        every = self.spark.read.schema(StructType([*rows.schema.fields]).add("batch_id", "long")).parquet(self.path)
        return new, every.where(F.col("batch_id") < batch_id).drop("batch_id")


def _newly_joined(parents: tuple[DataFrame, DataFrame], children: tuple[DataFrame, DataFrame], parent: str, child: str) -> DataFrame:
    """Pairs of equal keys with a new row on either side, given the new and the earlier rows of both."""
    (new_parents, old_parents), (new_children, old_children) = parents, children
    join = lambda p, c: p.join(c, F.col(parent) == F.col(child))
    return join(new_parents.unionByName(old_parents), new_children).unionByName(join(new_parents, old_children))


class Matching:
    """Finds what each batch completes; the rows so far lie under the query's ``checkpoint``."""

    def __init__(
        self, checkpoint: str, segment: str = SEGMENT,
        ordered_before: dt.date | str = ORDERED_BEFORE, shipped_after: dt.date | str = SHIPPED_AFTER,
    ):
        self.checkpoint = checkpoint
        self.segment, self.ordered_before, self.shipped_after = segment, ordered_before, shipped_after

    def _keep(self, name: str, rows: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        return KeptRows(rows.sparkSession, os.path.join(self.checkpoint, "arrived", name)).add(rows, batch_id)

    def customer_orders(self, customers: DataFrame, orders: DataFrame, batch_id: int) -> DataFrame:
        """Each pair of a qualifying customer row and order row that the batch completes, with
        ``released_at`` = the later arrival of the two."""
        c = filter_segment(customers, self.segment).select(
            "c_custkey", "c_mktsegment", F.col("arrived_at").alias("c_arrived_at")
        )
        o = filter_order_date(orders, self.ordered_before).select(
            "o_orderkey", "o_custkey", "o_orderdate", "o_shippriority", F.col("arrived_at").alias("o_arrived_at")
        )
        pairs = _newly_joined(
            self._keep("customers", c, batch_id), self._keep("orders", o, batch_id), "c_custkey", "o_custkey"
        )
        return pairs.select(
            "c_custkey", "c_mktsegment", "o_orderkey", "o_orderdate", "o_shippriority",
            F.greatest("c_arrived_at", "o_arrived_at").alias("released_at"),
        )

    def order_lines(self, customers: DataFrame, orders: DataFrame, lines: DataFrame, batch_id: int) -> DataFrame:
        """Each three-way match that the batch completes, with ``released_at`` = the latest
        arrival of its customer, order and line rows."""
        pairs = self.customer_orders(customers, orders, batch_id).drop("c_mktsegment")
        l = filter_ship_date(lines, self.shipped_after).select(
            "l_orderkey", "l_linenumber", "l_extendedprice", "l_discount", "l_shipdate",
            F.col("arrived_at").alias("l_arrived_at"),
        )
        matches = _newly_joined(
            self._keep("pairs", pairs, batch_id), self._keep("lines", l, batch_id), "o_orderkey", "l_orderkey"
        )
        return matches.select(
            "c_custkey", "o_orderkey", "o_orderdate", "o_shippriority",
            "l_linenumber", "l_extendedprice", "l_discount", "l_shipdate",
            F.greatest("released_at", "l_arrived_at").alias("released_at"),
        )


class MatchSink:
    """``foreachBatch`` handler that writes completed matches to ``output/matches/batch_id=N/``."""

    def __init__(self, output: str, checkpoint: str):
        self.output, self.checkpoint = output, checkpoint

    def __call__(self, matches: DataFrame, batch_id: int) -> None:
        spark, run = matches.sparkSession, Run(self.checkpoint, self.output)
        name = run.start(spark, batch_id)
        matches.write.mode("overwrite").parquet(os.path.join(self.output, MATCHES, f"batch_id={batch_id}"))
        run.done(spark, name, batch_id)


def read_matches(spark: SparkSession, output: str) -> DataFrame:
    """All matches of the batches written so far, each once."""
    last = last_batch(spark, output)
    if last is None:
        raise FileNotFoundError(f"no matches under {output}")
    rows = spark.read.parquet(os.path.join(output, MATCHES))
    return rows.where(F.col("batch_id") <= last["batch"]).drop("batch_id")
