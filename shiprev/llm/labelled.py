"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer texts are scored like any other but not learned from, as they would crowd a task.
LONGEST = 200_000


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, learnable: Column, most: int, id: str = "doc_id", text: str = "text",
    longest: int = LONGEST,
) -> DataFrame:
    """Up to ``most`` rows ``(id, label, text)``, the same for the same tables.

    Takes the labels for which ``learnable`` holds, in the order of a hash of their ids.
    Labels that are null, and ids without a document, are left out, as are texts of more than
    ``longest`` characters.
    """
    chosen = (
        labels.where(learnable & F.col(label).isNotNull() & F.col(id).isNotNull())
        .select(F.col(id), F.col(label).cast("int").alias(label))
        .distinct()
        .orderBy(F.xxhash64(id), id, label)
        .limit(most)
    )
    found = docs.select(id, F.col(f"`{text}`").alias(text)).join(F.broadcast(chosen), id)
    return found.where(F.coalesce(F.length(text), F.lit(0)) <= longest).select(id, label, text)
