"""Where jobs write: output folders passed in, or fresh folders under the checkpoint dir."""

from __future__ import annotations

import contextlib
import json
import os
import tempfile
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session without one gets a temporary folder. On a cluster the folder
    has to be shared by all machines, so there it must be set.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="shiprev-checkpoints-"))
    return context.getCheckpointDir()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder, for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Cuts the lineage, so a lost executor costs a re-read rather than a recomputation,
    and gives later joins the table's measured size.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def stored_for_now(df: DataFrame, name: str, *by: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, for the duration of a ``with`` block; the files go at its end.

    Rows lie in a folder per value of the columns ``by``, so a reader of some values skips the rest.
    """
    path = fresh_folder(df.sparkSession, name)
    try:
        df.write.partitionBy(*by).parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        target, fs = file_system(df.sparkSession, path)
        fs.delete(target, True)


def file_system(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """``path`` as Spark's file systems name it, and the file system that holds it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Writes a small value to the file ``path``, replacing what was there."""
    target, fs = file_system(spark, path)
    out = fs.create(target, True)
    out.write(json.dumps(value).encode())
    out.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """The value in the file ``path``; None if there is none, or one that was never finished."""
    target, fs = file_system(spark, path)
    if not fs.exists(target):
        return None
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(fs.open(target), "UTF-8")
    try:
        return json.loads(text)
    except ValueError:
        return None
