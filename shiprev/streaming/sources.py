"""Streaming sources: folders of arriving files, read with declared schemas.

Offsets (which files were read) live in the query's checkpoint, so a stopped
query resumes with the next unread file and never reads a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiprev import schemas
from shiprev.sources import feed


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of stream table ``name`` (``cust_stream``, ``order_stream`` or ``line_stream``)
    from Parquet files arriving in folder ``path``, oldest file first."""
    reader = spark.readStream.schema(schemas.STREAM_SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


TABLES = {"cust_stream": "c_custkey", "order_stream": "o_orderkey", "line_stream": "l_orderkey"}
#: The columns that the query uses. A batch handler gets its rows as they leave the stream, and
#: reads them once per table, so all others are best left in the files.
USED = {
    "cust_stream": ["c_custkey", "c_mktsegment", "arrived_at"],
    "order_stream": ["o_orderkey", "o_custkey", "o_orderdate", "o_shippriority", "arrived_at"],
    "line_stream": ["l_orderkey", "l_linenumber", "l_extendedprice", "l_discount", "l_shipdate", "arrived_at"],
}


def used_rows(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Like :func:`stream_table`, with the ``USED`` columns only."""
    return stream_table(spark, path, name, max_files_per_trigger).select(*USED[name])


def arriving_rows(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Customer, order and line rows from Parquet files arriving anywhere under ``root``.

    One source reads the files of all three tables, oldest first, so a bounded batch never
    runs ahead in one table. A row has values in the ``USED`` columns of its own table only.
    """
    fields = {c: schemas.STREAM_SCHEMAS[n][c] for n in TABLES for c in USED[n]}
    reader = spark.readStream.schema(StructType(list(fields.values()))).option("recursiveFileLookup", True)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(root)


def split_tables(rows: DataFrame, *names: str) -> list[DataFrame]:
    """The customer, order and line rows among ``rows``, or those of the named tables; a row
    belongs to the table whose key it has."""
    return [
        rows.where(F.col(TABLES[n]).isNotNull()).select(*USED[n]) for n in names or TABLES
    ]


def feed_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of delimited feed files arriving under ``root/<relation>/``, one stream for all
    relations: ``file_name`` (``<relation>/<file>``), ``line_no``, ``line``, ``received_at``.

    Each file is read whole and split into numbered lines, so line numbers are
    exact; a file's ``received_at`` is its modification time.
    """
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return feed.numbered_lines(reader.load(root))
