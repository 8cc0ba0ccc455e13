"""A stored table that is changed key by key, bucket by bucket.

Rows lie in buckets by a hash of their key. A merge writes the buckets that it touches anew,
each into the next of its ``SLOTS`` folders, and then a list that says which folder of each
bucket counts. The list comes last, so a run that dies while writing leaves the former
version whole, and a reader never sees half of a merge.

Every merge makes a numbered version. The last two stay readable, so that a merge can be
done again from the version before it. Folders are reused in turn, which bounds the space.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from shiprev.storage import read_json, write_json

SLOTS = 3
BUCKETS = 64


class BucketedTable:
    """The table at ``path`` with the columns ``schema``, whose rows are replaced by ``keys``.

    ``buckets`` counts when the table is new; size it so that a bucket fits a task. ``run``
    names the job that owns the table: a table of another run is refused.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, keys: Sequence[str],
        buckets: int = BUCKETS, run: str | None = None,
    ):
        self.spark, self.path, self.keys, self.run = spark, path, list(keys), run
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        found = self._lists()
        if run is not None and any(v["run"] != run for v in found):
            raise ValueError(f"{path} belongs to another run; use an empty folder or that run's checkpoint")
        self.buckets = len(found[0]["slots"]) if found else buckets

    def _lists(self) -> list[dict]:
        found = (read_json(self.spark, self._list_path(i)) for i in range(SLOTS))
        return [v for v in found if v is not None]

    def _list_path(self, version: int) -> str:
        return os.path.join(self.path, "versions", f"{version % SLOTS}.json")

    def latest(self) -> int | None:
        """The number of the last complete version, or None."""
        return max((v["version"] for v in self._lists()), default=None)

    def _slots(self, version: int | None) -> list[int]:
        return [-1] * self.buckets if version is None else self._list(version)["slots"]

    def _list(self, version: int) -> dict:
        found = next((v for v in self._lists() if v["version"] == version), None)
        if found is None:
            raise ValueError(f"{self.path} does not hold version {version}; the last one is {self.latest()}")
        return found

    def note(self, version: int) -> Any:
        """What the merge that made ``version`` was given to remember."""
        return self._list(version)["note"]

    def bucket(self) -> Column:
        """The bucket of a row, from its key columns."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def touched(self, keys: DataFrame) -> list[int]:
        """The buckets that hold the given keys: at most as many numbers as there are buckets."""
        return [r[0] for r in keys.select(self.bucket()).distinct().collect()]

    def read(self, version: int | None, buckets: Sequence[int] | None = None) -> DataFrame:
        """The rows of a version, or of some of its buckets; version None is the empty table."""
        slots = self._slots(version)
        chosen = range(self.buckets) if buckets is None else buckets
        full = [b for b in chosen if slots[b] >= 0]
        if not full:
            # The condition tells the optimizer that nothing is there, so it leaves out joins with it.
            return self.spark.createDataFrame([], self.schema).where(F.lit(False))
        schema = StructType([*self.schema.fields]).add("_slot", IntegerType()).add("_bucket", IntegerType())
        rows = self.spark.read.schema(schema).parquet(os.path.join(self.path, "rows"))
        # A condition on folder names alone, so only these folders are read.
        counts = [slots[b] if b in set(full) else -1 for b in range(self.buckets)]
        return rows.where(F.element_at(F.lit(counts), F.col("_bucket") + 1) == F.col("_slot")).select(*self.schema.names)

    def merge(self, changes: DataFrame, base: int | None, version: int, note: Any = None) -> list[int]:
        """Makes ``version`` from version ``base``: the keys in ``changes`` get the rows given there.

        ``changes`` has all rows of each of its keys; it is read more than once, so pass a
        stored table.
        Returns the buckets written; all others keep their files. Versions from ``version`` on,
        such as those of a run that is done again from an earlier state, no longer count.
        """
        slots, touched = list(self._slots(base)), self.touched(changes)
        for v in self._lists():
            if v["version"] >= version:
                write_json(self.spark, self._list_path(v["version"]), None)
        if touched:
            new = changes.select(*self.schema.names)
            same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in self.keys]
            kept = self.read(base, touched).alias("old").join(new.select(*self.keys).alias("new"), same, "left_anti")
            for b in touched:
                slots[b] = (slots[b] + 1) % SLOTS
            rows = kept.unionByName(new).withColumn("_bucket", self.bucket())
            rows = rows.withColumn("_slot", F.element_at(F.lit(slots), F.col("_bucket") + 1))
            # Dealt in turn, as hashed numbers would leave several buckets to one task and none to another.
            turn = F.array_position(F.lit(touched), F.col("_bucket")).cast("int")
            tasks = min(len(touched), int(self.spark.conf.get("spark.sql.shuffle.partitions")))
            (
                rows.repartitionById(tasks, turn)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("_slot", "_bucket")
                .parquet(os.path.join(self.path, "rows"))
            )
        content = {"version": version, "slots": slots, "run": self.run, "note": note}
        write_json(self.spark, self._list_path(version), content)
        return sorted(touched)
