"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix, encode.

``STAGES`` names the stages in order. Each takes ``(spark, docs, folder)``, where ``docs``
is what the stage before it kept and ``folder`` holds the tables of labels and benchmark
items. All but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprev.llm import decontaminate, mixing, simhash, token_store, toxicity
from shiprev.llm.labelled import labelled_sample
from shiprev.storage import fresh_folder, stored

#: Documents at or above this toxicity are left out.
TOXIC = 0.7


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents whose nearest labelled examples are toxic."""
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    votes = toxicity.learn(labelled_sample(docs, labels, "toxic", F.lit(True), toxicity.SAMPLE))
    scored = toxicity.with_toxicity(docs, votes, keep_text=True)
    return scored.where(F.col("toxicity") < TOXIC).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return simhash.without_near_duplicates(docs, shingle_words=4, radius=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that hold a notable share of benchmark passages."""
    items = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
    return decontaminate.without_contaminated(docs, items)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents from each source up to its target weight, some more than once."""
    taken = mixing.mixed_documents(docs)
    if "n_chars" in docs.columns:
        taken = taken.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return taken.select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the token ids of the mix and returns each document's place in the store."""
    path = fresh_folder(spark, "tokens")
    token_store.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_store.read_documents(spark, path)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
    ("token store", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each stored before the next reads it."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
