"""Parquet tables of the three relations, read with declared column types.

Every reader passes an explicit schema, so a file whose columns drift in type
fails at read time instead of being silently re-typed. Column pruning and
filter pushdown reach the Parquet scan because the readers only declare the
schema; callers select and filter lazily.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shiprev import schemas


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Reads one table of the project at ``path`` with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(path)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet file per table."""
    return os.path.join(folder, f"{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Reads the named tables from ``folder``; see :func:`table_path`."""
    return {n: read_table(spark, table_path(folder, n), n) for n in names}


def stream_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The customer, order and line stream tables of ``folder``, read as tables."""
    t = read_tables(spark, folder, "cust_stream", "order_stream", "line_stream")
    return t["cust_stream"], t["order_stream"], t["line_stream"]
