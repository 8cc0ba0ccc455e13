"""Adds columns computed from whole texts, in Arrow batches.

Texts reach the functions here as UTF-8 bytes. ``bytes.split()`` and ``bytes.lower()``
treat ASCII white space and ASCII letters only, so words are the runs of bytes other than
space, tab and line breaks, and no other letter changes its case.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Compute = Callable[[list[bytes]], Sequence]
#: Bytes of rows that a task hands to Python at once.
BATCH_BYTES = 4 << 20


@contextlib.contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run in the ``with`` block hand rows to Python in batches of ``BATCH_BYTES``.

    A batch has 10,000 rows by default, however long their texts are. Executors and their
    Python workers hold several copies of it, and keep much of that memory for later stages.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def with_text_columns(
    docs: DataFrame,
    fields: str,
    prepare: Callable[[], Compute],
    text: str = "text",
    keep_text: bool = False,
) -> DataFrame:
    """``docs`` with the columns ``fields`` computed from the column ``text``.

    ``prepare`` runs once per task and returns the function that turns the texts of one
    batch into one sequence of values per field. A null text counts as an empty one.
    Existing columns of the same names are replaced; all others pass through, the text
    itself only with ``keep_text``.
    """
    new = StructType.fromDDL(fields)
    replaced = {f.name.lower() for f in new}
    kept = [f for f in docs.schema if f.name.lower() not in replaced and (keep_text or f.name.lower() != text.lower())]
    # The text comes first, under a name of its own, even where it is also kept or replaced.
    source = docs.select(F.col(f"`{text}`").cast("string").alias("input text"), *[F.col(f"`{f.name}`") for f in kept])
    names = [f.name for f in kept] + new.fieldNames()
    types = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            texts = [t or b"" for t in batch.column(0).cast(pa.binary()).to_pylist()]
            made = [pa.array(v, type=t) for v, t in zip(compute(texts), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *made], names=names)

    return source.mapInArrow(run, StructType([*kept, *new.fields]))
