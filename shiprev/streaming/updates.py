"""Revenue per order while rows sent again replace earlier ones.

The stored state is the current row of every customer, order and line, and the sum of each
order's current lines. A batch first finds the rows that it replaces. What a replaced line
added is taken off its order's sum, and what the new one adds is put on. Then the orders that
any change can concern are looked at again: those with changed lines, the changed orders, and
the orders of customers that entered or left the segment. All others stay as they are.

State lies with the checkpoint, in tables of buckets whose versions are the batch numbers.
Under the output folder lie

* ``change_log/batch_id=N/``: every order that a batch added, changed or withdrew, and
* ``orders/``: the current result, of which a batch rewrites the buckets that it touches.

The newest row of a key is the one with the latest arrival, among equals the greatest by its
values. So neither the cut of arrivals into batches nor a restart changes the result.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprev.functions.revenue import as_revenue, line_revenue
from shiprev.operators.filters import ORDERED_BEFORE, SEGMENT, SHIPPED_AFTER, as_date
from shiprev.sources.buckets import BUCKETS, BucketedTable
from shiprev.storage import stored_for_now
from shiprev.streaming.run import Run, last_batch
from shiprev.streaming.sources import TABLES, split_tables

LOG, ORDERS = "change_log", "orders"
RESULT_SCHEMA = "l_orderkey long, revenue decimal(31,4), o_orderdate date, o_shippriority int, listed boolean"
RESULT = ["l_orderkey", "revenue", "o_orderdate", "o_shippriority"]
LOG_SCHEMA = (
    "l_orderkey long, change string, o_orderdate date, o_shippriority int, "
    "revenue_before decimal(31,4), revenue decimal(31,4), batch_id long"
)
#: The keys of each relation and the values that the query uses, in the order that settles ties.
VERSIONS = {
    "customers": (["c_custkey"], {"c_mktsegment": "string"}),
    "orders": (["o_orderkey"], {"o_custkey": "long", "o_orderdate": "date", "o_shippriority": "int"}),
    "lines": (
        ["l_orderkey", "l_linenumber"],
        {"l_extendedprice": "decimal(15,2)", "l_discount": "decimal(4,2)", "l_shipdate": "date"},
    ),
}
TOTALS_SCHEMA = "l_orderkey long, n long, terms long, total decimal(38,4)"


def read_current(spark: SparkSession, output: str) -> DataFrame:
    """The orders of the result after the last batch: ``l_orderkey, revenue, o_orderdate, o_shippriority``."""
    last = last_batch(spark, output)
    if last is None:
        raise FileNotFoundError(f"no result under {output}")
    table = BucketedTable(spark, os.path.join(output, ORDERS), RESULT_SCHEMA, ["l_orderkey"])
    return table.read(last["batch"]).where("listed").select(*RESULT)


def read_changes(spark: SparkSession, output: str) -> DataFrame:
    """Every change so far: ``change`` is ``added``, ``changed`` or ``withdrawn``.

    A withdrawn order has no ``revenue``; its date and priority are those last reported.
    """
    last = last_batch(spark, output)
    if last is None:
        raise FileNotFoundError(f"no change log under {output}")
    return spark.read.schema(LOG_SCHEMA).parquet(os.path.join(output, LOG)).where(F.col("batch_id") <= last["batch"])


def _among(df: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``df`` whose ``keys`` occur in ``others``."""
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    return df.alias("a").join(others.select(*keys).alias("b"), same, "left_semi")


def newest_rows(batch: DataFrame) -> DataFrame:
    """The newest row of every key among arriving rows of all three relations, with its ``relation``.

    A row has no values in the columns of other relations, so one comparison suits them all.
    """
    relation = F.coalesce(*[F.when(F.col(key).isNotNull(), name) for name, key in TABLES.items()])
    keys = ["relation", *[k for names, _ in VERSIONS.values() for k in names]]
    version = F.struct("arrived_at", *[c for _, values in VERSIONS.values() for c in values])
    known = batch.withColumn("relation", relation).where(F.col("relation").isNotNull())
    return known.groupBy(*keys).agg(F.max(version).alias("version")).select(*keys, "version.*")


def replaced_versions(newest: DataFrame, table: BucketedTable, base: int | None, values: Sequence[str]) -> DataFrame:
    """The keys whose current row changes: ``keys``, and structs ``old`` (null if new) and ``new``.

    ``newest`` has one row per key; it is read more than once, so pass a stored table.
    """
    version = F.struct("arrived_at", *values).alias("version")
    newest = newest.select(*table.keys, version)
    if base is None:
        none = F.lit(None).cast(newest.schema["version"].dataType)
        return newest.select(*table.keys, none.alias("old"), F.col("version").alias("new"))
    held = _among(table.read(base, table.touched(newest)), newest, table.keys)
    both = newest.withColumn("held", F.lit(False)).unionByName(
        held.select(*table.keys, version, F.lit(True).alias("held"))
    )
    found = both.groupBy(*table.keys).agg(
        F.max(F.when(F.col("held"), F.col("version"))).alias("old"), F.max("version").alias("new")
    )
    return found.where(~F.col("old").eqNullSafe(F.col("new")))


def _touched(orders: DataFrame, *tables: BucketedTable) -> dict[int, list[int]]:
    """The buckets that hold the given orders, by the number of buckets of a table.

    All ``tables`` are kept by order key, so those with equally many buckets share one look.
    """
    return {n: table.touched(orders.toDF(*table.keys)) for n, table in {t.buckets: t for t in tables}.items()}


def _added_up(steps: DataFrame) -> DataFrame:
    """Per order the sums over rows of ``TOTALS_SCHEMA``."""
    return steps.groupBy("l_orderkey").agg(
        F.sum("n").alias("n"), F.sum("terms").alias("terms"), F.sum("total").cast("decimal(38,4)").alias("total")
    )


class UpdateSink:
    """``foreachBatch`` handler over the arriving rows of all three relations."""

    def __init__(
        self, output: str, checkpoint: str, segment: str = SEGMENT,
        ordered_before: dt.date | str = ORDERED_BEFORE, shipped_after: dt.date | str = SHIPPED_AFTER,
        buckets: int = BUCKETS,
    ):
        self.output, self.checkpoint, self.buckets = output, checkpoint, buckets
        self.segment, self.before, self.after = segment, as_date(ordered_before), as_date(shipped_after)

    def _table(self, spark: SparkSession, name: str, schema: str, keys: Sequence[str]) -> BucketedTable:
        return BucketedTable(spark, os.path.join(self.checkpoint, "current", name), schema, keys, self.buckets)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = Run(self.checkpoint, self.output)
        name, base = run.start(spark, batch_id), batch_id - 1 if batch_id else None
        results = BucketedTable(spark, os.path.join(self.output, ORDERS), RESULT_SCHEMA, ["l_orderkey"], self.buckets, run=name)
        with contextlib.ExitStack() as stack:
            keep = lambda df, what, *by: stack.enter_context(stored_for_now(df, what, *by))
            arrived = keep(newest_rows(batch), "arrived", "relation")
            tables, changed = {}, {}
            for source, (relation, (keys, values)) in zip(TABLES, VERSIONS.items()):
                [rows] = split_tables(arrived.where(F.col("relation") == source), source)
                fields = [f"{k} {'int' if k == 'l_linenumber' else 'long'}" for k in keys]
                fields += ["arrived_at timestamp", *[f"{c} {t}" for c, t in values.items()]]
                table = tables[relation] = self._table(spark, relation, ", ".join(fields), keys)
                found = replaced_versions(rows, table, base, [*values])
                # At first every stored row is a change as it is, so it need not be stored again.
                changed[relation] = found if base is None else keep(found, relation)
                table.merge(changed[relation].select(*keys, "new.*"), base, batch_id)

            totals = self._table(spark, "totals", TOTALS_SCHEMA, ["l_orderkey"])
            steps = keep(self._steps(changed["lines"]), "steps")
            moved = steps if base is None else keep(self._moved(steps, totals, base), "totals")
            totals.merge(moved, base, batch_id)

            concerned = keep(self._concerned(changed, moved, tables["orders"].read(base)), "concerned")
            touched = {} if base is None else _touched(concerned, tables["orders"], totals, results)
            now = self._result(concerned, tables, totals, batch_id, touched)
            before = _among(results.read(base, touched.get(results.buckets)).where("listed"), concerned, ["l_orderkey"])
            changes = keep(self._changes(before, now), "changes")
            self._log(changes, batch_id)
            listed = F.col("change") != "withdrawn"
            results.merge(changes.select(*RESULT, listed.alias("listed")), base, batch_id)
        run.done(spark, name, batch_id)

    def _steps(self, lines: DataFrame) -> DataFrame:
        """What the changed lines take off the sums of their orders and put on."""
        sign = lambda n, side: F.struct(F.lit(n).cast("long").alias("sign"), f"{side}.l_extendedprice", f"{side}.l_discount", f"{side}.l_shipdate")
        versions = lines.select("l_orderkey", F.explode(F.array(sign(-1, "old"), sign(1, "new"))).alias("v"))
        # A line without an old version has nulls there, and so no ship date that qualifies.
        terms = versions.select("l_orderkey", "v.*").where(F.col("l_shipdate") > F.lit(self.after))
        steps = terms.select(
            "l_orderkey",
            F.col("sign").alias("n"),
            F.when(line_revenue().isNull(), 0).otherwise(F.col("sign")).alias("terms"),
            (F.coalesce(line_revenue(), F.lit(0)) * F.col("sign").cast("int")).cast("decimal(38,4)").alias("total"),
        )
        return _added_up(steps).where("n <> 0 or terms <> 0 or total <> 0")

    @staticmethod
    def _moved(steps: DataFrame, totals: BucketedTable, base: int) -> DataFrame:
        """The new sums of the orders with ``steps``, which is read more than once."""
        held = _among(totals.read(base, totals.touched(steps)), steps, ["l_orderkey"])
        return _added_up(steps.unionByName(held))

    def _concerned(self, changed: dict[str, DataFrame], moved: DataFrame, orders: DataFrame) -> DataFrame:
        """The keys of all orders that a change can have added, changed or withdrawn.

        ``orders`` are those held before, as the others are among the changed ones.
        """
        member = lambda side: F.coalesce(F.col(f"{side}.c_mktsegment") == self.segment, F.lit(False))
        crossed = changed["customers"].where(member("old") != member("new"))
        theirs = orders.join(crossed, F.col("o_custkey") == F.col("c_custkey"), "left_semi")
        found = moved.select("l_orderkey").union(changed["orders"].select("o_orderkey")).union(theirs.select("o_orderkey"))
        return found.distinct()

    def _result(
        self, concerned: DataFrame, tables: dict[str, BucketedTable], totals: BucketedTable, version: int,
        touched: dict[int, list[int]],
    ) -> DataFrame:
        """The rows of the result for the concerned orders that qualify now."""
        keys = concerned.select(F.col("l_orderkey").alias("o_orderkey"))
        orders = tables["orders"].read(version, touched.get(tables["orders"].buckets)).where(F.col("o_orderdate") < F.lit(self.before))
        orders = _among(orders, keys, ["o_orderkey"])
        members = tables["customers"].read(version).where(F.col("c_mktsegment") == self.segment)
        orders = orders.join(members.select("c_custkey"), F.col("o_custkey") == F.col("c_custkey"), "left_semi")
        sums = totals.read(version, touched.get(totals.buckets)).where("n > 0")
        revenue = as_revenue(F.when(F.col("terms") > 0, F.col("total")))
        found = orders.join(sums, F.col("o_orderkey") == F.col("l_orderkey"))
        return found.select("l_orderkey", revenue.alias("revenue"), "o_orderdate", "o_shippriority")

    @staticmethod
    def _changes(before: DataFrame, now: DataFrame) -> DataFrame:
        side = lambda df, name: df.select("l_orderkey", F.struct(*RESULT[1:]).alias(name))
        both = side(before, "old").join(side(now, "new"), "l_orderkey", "full").where(~F.col("old").eqNullSafe(F.col("new")))
        change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
        shown = F.coalesce("new", "old")
        return both.select(
            "l_orderkey", change.alias("change"),
            shown["o_orderdate"].alias("o_orderdate"), shown["o_shippriority"].alias("o_shippriority"),
            F.col("old.revenue").alias("revenue_before"), F.col("new.revenue").alias("revenue"),
        )

    def _log(self, changes: DataFrame, batch_id: int) -> None:
        log = changes.withColumn("batch_id", F.lit(batch_id).cast("long"))
        writer = log.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
        writer.parquet(os.path.join(self.output, LOG))
