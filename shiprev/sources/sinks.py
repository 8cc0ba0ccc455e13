"""Writing query results: delimited text lines and Parquet folders, replacing earlier output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def result_lines(result: DataFrame) -> DataFrame:
    """One ``line`` per result row: ``l_orderkey,revenue,o_orderdate,o_shippriority``.

    Integers are plain base-10, revenue has exactly four decimals (its scale),
    dates are ``yyyy-MM-dd`` and a null is an empty field. Row order is kept.
    """
    fields = [
        _text(F.col("l_orderkey")),
        _text(F.col("revenue").cast("decimal(31,4)")),
        _text(F.date_format("o_orderdate", "yyyy-MM-dd")),
        _text(F.col("o_shippriority")),
    ]
    return result.select(F.concat_ws(",", *fields).alias("line"))


def write_text(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes a one-column ``line`` frame as text files under ``path``, replacing its content.

    A sorted frame keeps its order: part files follow the range partitions. With
    ``single_file`` the partitions are concatenated in order into one file, which
    funnels the whole result through one task: use it for small results only.
    """
    (lines.coalesce(1) if single_file else lines).write.mode("overwrite").text(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Writes ``df`` as Parquet under ``path``, replacing its content."""
    df.write.mode("overwrite").parquet(path)


def read_text_lines(spark, path: str) -> DataFrame:
    """The ``line`` column of a text folder written by :func:`write_text`, in the result's order.

    Part files are read in no fixed order, so the lines are sorted on their fields again.
    """
    fields = F.split("line", ",")
    return (
        spark.read.text(path)
        .withColumnRenamed("value", "line")
        .orderBy(
            F.get(fields, 1).try_cast("decimal(31,4)").desc_nulls_last(),
            F.get(fields, 2).try_cast("date").asc_nulls_first(),
            F.get(fields, 0).try_cast("long").asc_nulls_first(),
            F.get(fields, 3).try_cast("int").asc_nulls_first(),
        )
    )
