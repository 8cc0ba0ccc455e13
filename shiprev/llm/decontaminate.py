"""Finds benchmark passages inside documents: a prefix-filtered join, then exact checks.

Each benchmark item is cut into windows of consecutive words. A document can hold a window
only if it holds the window's rarest word, so that word alone is the prefix to join on:
words are ordered by how often the documents use them, and each window is looked up where
its rarest word stands. The position of that word fixes where the window would have to
begin; if it fits into the document there, all its words are compared. Every step is a
DataFrame operation.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiprev.storage import stored

WINDOW_WORDS = 13
#: A document is contaminated when at least one in so many of its words lies in a passage.
HIT_SHARE = 20
#: Everything but digits, ASCII letters and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark words are broadcast up to this many, some 100 MB, and shuffled beyond it.
BROADCAST_WORDS = 1_000_000


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if df.count() <= rows else df


def _item_windows(items: DataFrame, id: str, text: str, size: int) -> DataFrame:
    """Distinct windows: their words, joined, and the ids of the items that have them."""
    tokens = items.select(F.col(f"`{id}`").cast("string").alias("item"), words(F.col(f"`{text}`")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return (
        tokens.where(F.size("w") > 0)
        .select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """One row per document with the benchmark passages that it holds.

    ``n_words``; ``n_hit``, its words inside any occurrence of a window; ``items``, the
    sorted ids (as strings) of the items whose windows occur; ``contaminated``, whether hits
    make up at least one word in ``HIT_SHARE``. A window is ``window_words`` consecutive
    words of an item, or all words of a shorter item. Null and empty texts have no words and
    hit nothing. Repeated document rows each get a row, repeated items count once, and an
    item without an id hits words but is not listed.
    """
    windows = stored(_item_windows(items, item_id, item_text, window_words), "benchmark-windows")
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    used = (
        docs.select(F.explode(words(F.col(f"`{text}`"))).alias("word"))
        .join(_small(vocabulary, broadcast_words), "word")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    # A window with a word that no document uses cannot occur.
    placed = (
        windows.select("window", "items", F.posexplode("window").alias("at", "word"))
        .join(used, "word")
        .groupBy("window", "items")
        .agg(F.min(F.struct("uses", "word", "at")).alias("rarest"), F.count(F.lit(1)).alias("found"))
        .where(F.col("found") == F.size("window"))
        .select(
            F.col("rarest.word").alias("word"),
            F.struct(F.col("rarest.at").alias("at"), F.size("window").alias("length"), "window", "items").alias("w"),
        )
    )
    # All windows with the same rarest word in one row; the empty word ends every document.
    end = docs.sparkSession.range(1).select(
        F.lit("").alias("word"), F.array().cast(f"array<{placed.schema['w'].dataType.simpleString()}>").alias("ws")
    )
    prefixes = stored(placed.groupBy("word").agg(F.collect_list("w").alias("ws")).unionByName(end), "benchmark-prefixes")

    tokens = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(f"`{id}`").alias("id"),
        words(F.col(f"`{text}`")).alias("words"),
    )
    found = tokens.select(
        "row", "id", "words", F.posexplode(F.array_append("words", F.lit(""))).alias("at", "word")
    ).join(_small(prefixes, broadcast_words), "word")
    start = F.col("at") - F.col("w.at")
    fits = (start >= 0) & (start + F.col("w.length") <= F.size("words"))
    hits = (
        found.select("row", "id", "words", "at", F.explode_outer("ws").alias("w"))
        .where(F.col("w").isNull() | (fits & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("w.length")) == F.col("w.window"))))
        .select(
            "row",
            "id",
            F.when(F.col("w").isNull(), F.col("at")).alias("n_words"),
            F.coalesce(start, F.col("at")).alias("start"),
            F.coalesce(start + F.col("w.length"), F.col("at")).alias("end"),
            F.col("w.items").alias("items"),
        )
    )
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))), F.lit(0))
    return (
        hits.withColumn("covered", covered)
        .groupBy("row", "id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.sum("covered").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select(
            F.col("id").alias(id),
            "n_words",
            "n_hit",
            "items",
            ((F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        )
    )


def without_contaminated(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without the contaminated ones; rows with a null id stay only if clean texts."""
    found = contamination(docs, items, id, text, **options).where("contaminated").select(F.col(f"`{id}`").alias("bad id"))
    return docs.join(found.distinct(), F.col(f"`{id}`").eqNullSafe(F.col("bad id")), "left_anti")
