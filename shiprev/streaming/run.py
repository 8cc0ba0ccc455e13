"""Ties what a continuous job writes to its checkpoint."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

from shiprev.storage import read_json, write_json


class Run:
    """The identity of a continuous job, kept with its checkpoint, and the batches it wrote.

    The first batch marks the output folder with the run. A later start is refused where the
    folder carries another run's mark, or lacks batches that the checkpoint counts as written,
    so that outputs never mix and never have gaps.
    """

    def __init__(self, checkpoint: str, output: str):
        self.state = os.path.join(checkpoint, "run")
        self.output = output

    def start(self, spark: SparkSession, batch_id: int) -> str:
        """Checks that ``output`` is ready for the batch, and returns the run's name."""
        path, mark = os.path.join(self.state, "name.json"), last_batch(spark, self.output)
        name = read_json(spark, path)
        if name is None:
            if batch_id:
                raise ValueError(f"{self.state} is missing: the checkpoint was copied without its totals")
            name = uuid.uuid4().hex
            write_json(spark, path, name)
        if mark is not None and mark["run"] != name:
            raise ValueError(f"{self.output} holds the output of another run; use an empty folder or that run's checkpoint")
        if batch_id and (mark is None or mark["batch"] < batch_id - 1):
            raise ValueError(f"{self.output} lacks earlier batches of this run; move the output folder back")
        return name

    def done(self, spark: SparkSession, name: str, batch_id: int) -> None:
        """Marks the batch as written; what lies in the output beyond it does not count."""
        write_json(spark, os.path.join(self.output, "last_batch.json"), {"run": name, "batch": batch_id})


def last_batch(spark: SparkSession, output: str) -> dict | None:
    return read_json(spark, os.path.join(output, "last_batch.json"))
