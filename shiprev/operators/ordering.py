"""Sorting, positions and running totals that stay distributed under skew.

A window partitioned by a group key sends each group to one task, so a group
holding a third of all rows (or a global ranking with no group at all) would
run in a single task. :func:`running_totals` instead range-partitions the rows
by ``(group, order)`` so a large group is cut into several chunks, numbers and
sums rows inside each ``(group, chunk)``, and adds the counts and sums of the
earlier chunks of the same group. Only groups cut by a chunk boundary have
earlier chunks, so those offsets form a table of at most two rows per chunk,
small enough to broadcast whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiprev.functions.revenue import add_nullable


def revenue_order() -> list[Column]:
    """Result order of the query: revenue descending with nulls last, then order
    date; order key and ship priority make the order total."""
    return [
        F.col("revenue").desc_nulls_last(),
        F.col("o_orderdate").asc_nulls_first(),
        F.col("l_orderkey").asc_nulls_first(),
        F.col("o_shippriority").asc_nulls_first(),
    ]


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the session's checkpoint folder and reads it back.

    The folder is the cluster's shared ``spark.checkpoint.dir``; it must be set.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for checkpoints")
    return df.checkpoint(eager=True)


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    value: Column | None = None,
    count_name: str = "position",
    sum_name: str | None = None,
    chunks: int | None = None,
) -> DataFrame:
    """Adds a 1-based running count, and optionally a running sum of ``value``.

    Rows are numbered within each ``groups`` value (the whole frame when empty) in
    ``order``. Rows tied on ``order`` get distinct consecutive numbers in any order.
    The sum ignores null terms and stays null until the first non-null term.
    ``chunks`` fixes the number of range chunks; by default adaptive execution
    sizes them from the data.
    """
    groups = list(groups)
    staged = df.withColumn("_v", value) if value is not None else df
    sort_keys = [*[F.col(g).asc_nulls_first() for g in groups], *order]
    # Without a chunk count, adaptive execution sizes the range partitions; it
    # only merges neighbouring ranges, so every chunk stays a contiguous range.
    ranged = staged.repartitionByRange(chunks, *sort_keys) if chunks else staged.repartitionByRange(*sort_keys)
    ranged = ranged.withColumn("_chunk", F.spark_partition_id())
    # The chunk of a row depends on the sampled range bounds, so it is fixed once
    # by a reliable checkpoint; every branch below then reads the same chunks.
    ranged = materialize(ranged)

    part = [*groups, "_chunk"]
    local_w = Window.partitionBy(*part).orderBy(*order)
    local = ranged.withColumn("_ln", F.row_number().over(local_w))
    sums = [F.count(F.lit(1)).alias("_cn")]
    if value is not None:
        frame = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = local.withColumn("_ls", F.sum("_v").over(frame))
        sums.append(F.sum("_v").alias("_cs"))

    # Only a group cut by a chunk boundary needs the totals of its earlier chunks,
    # and such a group is the first or last group of some chunk. There are at
    # most two per chunk, so the offset table below has at most two rows per
    # chunk (chunks are bounded by the shuffle partitions) and is broadcast.
    if groups:
        key = F.struct(*[F.col(g) for g in groups])
        ends = ranged.groupBy("_chunk").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
        edges = (
            ends.select(F.col("_first.*")).union(ends.select(F.col("_last.*"))).distinct()
            .toDF(*[f"_e{i}" for i in range(len(groups))])
        )
        edge_rows = ranged.join(
            F.broadcast(edges), [ranged[g].eqNullSafe(edges[f"_e{i}"]) for i, g in enumerate(groups)], "left_semi"
        )
    else:
        edge_rows = ranged
    sizes = edge_rows.groupBy(*part).agg(*sums)
    earlier = (Window.partitionBy(*groups) if groups else Window).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_cols = [F.sum("_cn").over(earlier).alias("_on")]
    if value is not None:
        offset_cols.append(F.sum("_cs").over(earlier).alias("_os"))
    offsets = sizes.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(part)], *offset_cols).where(
        F.col("_on").isNotNull()
    )

    cond = [local[c].eqNullSafe(offsets[f"_k{i}"]) for i, c in enumerate(part)]
    joined = local.join(F.broadcast(offsets), cond, "left")
    out = joined.withColumn(count_name, (F.coalesce(F.col("_on"), F.lit(0)) + F.col("_ln")).cast("long"))
    if value is not None:
        out = out.withColumn(sum_name or "running_sum", add_nullable(F.col("_os"), F.col("_ls")))
    drop = ["_v", "_chunk", "_ln", "_ls", "_cn", "_on", "_os", *[f"_k{i}" for i in range(len(part))]]
    return out.drop(*[c for c in drop if c in out.columns])


def sort_by_revenue(revenues: DataFrame, limit: int | None = None) -> DataFrame:
    """Per-order revenues with their 1-based ``position`` in result order, in that order.

    With ``limit`` only positions up to it are kept: a distributed top-k
    (``TakeOrderedAndProject``) picks them before the few kept rows are numbered.
    """
    cols = ["position", "l_orderkey", "revenue", "o_orderdate", "o_shippriority"]
    if limit is not None:
        top = revenues.orderBy(*revenue_order()).limit(int(limit))
        ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*revenue_order())).cast("long"))
        return ranked.select(*cols).orderBy("position")
    ranked = running_totals(revenues, revenue_order(), count_name="position")
    return ranked.select(*cols).orderBy("position")


def sort_result(revenues: DataFrame, limit: int | None = None) -> DataFrame:
    """The query result ``l_orderkey, revenue, o_orderdate, o_shippriority`` in result order."""
    out = revenues.select("l_orderkey", "revenue", "o_orderdate", "o_shippriority").orderBy(*revenue_order())
    return out.limit(int(limit)) if limit is not None else out
