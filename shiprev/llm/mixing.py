"""Mixes sources to target weights in blocks of equally many words.

Every source's documents form one endless ring in a seeded order, cut into blocks. Seats,
one per block, are apportioned to the sources by the highest quotients of target and
2k + 1 (Sainte-Lague). The method never takes a seat back when more are dealt, so the
quotas of the shards are the differences between successive apportionments, and a shard
takes each source's next blocks from its ring.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiprev.llm.texts import with_text_columns
from shiprev.storage import stored

SEED = 42
#: A source gives at most so many times its own words.
MOST_PASSES = 3
#: The mix has about this many blocks, or more if the smallest source needs them.
BLOCKS = 65_536
#: The least blocks that make up a source's target, so that quotas round it well.
LEAST_BLOCKS = 64
#: Documents of a source that are put in order by one task, about.
ORDERED_ROWS = 5_000


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_PASSES) -> np.ndarray:
    """Words from each source: shares of ``sum(sizes)`` by weight, at most ``most`` sizes.

    What a source cannot give goes to the others by weight, again and again.
    """
    sizes, weights = np.asarray(sizes, dtype=float), np.asarray(weights, dtype=float)
    given, free = np.zeros(len(sizes)), sizes > 0
    while free.any():
        level = (sizes.sum() - given[~free].sum()) / weights[free].sum()
        full = free & (level * weights > most * sizes)
        if not full.any():
            given[free] = level * weights[free]
            break
        given[full], free = most * sizes[full], free & ~full
    return given


def apportion(votes: Sequence[float], seats: int, most: Sequence[int]) -> list[int]:
    """Sainte-Lague seats by highest quotients, at most ``most`` each; earlier ones win ties."""
    votes, most = np.asarray(votes, dtype=float), np.where(np.asarray(votes) > 0, most, 0)

    def above(price: float) -> np.ndarray:
        """Seats whose quotients reach the price."""
        return np.minimum(np.floor((votes / price + 1) / 2), most).astype(np.int64)

    # The lowest price that takes no more seats than there are; ties at it are dealt one by one.
    low, high = min([v / (2 * m + 1) for v, m in zip(votes, most) if m], default=1), 2 * max([1, *votes])
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (low, middle) if above(middle).sum() <= seats else (middle, high)
    held = above(high)
    while held.sum() < min(seats, most.sum()):
        held[np.argmax(np.where(held < most, votes / (2 * held + 1), -1))] += 1
    return held.tolist()


def mix(
    docs: DataFrame,
    id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: Sequence[float] = (1, 2, 3),
    shards: int = 16,
    seed: int = SEED,
    blocks: int = BLOCKS,
    distinct_ids: bool = False,
) -> DataFrame:
    """One row per document with what the mix takes of it.

    Sources sorted by code point, null last, get the ``weights`` in turn. A document's
    ``size`` is its words between ASCII white space. ``source_size`` and ``target`` are its
    source's. ``taken`` counts its words in the mix, repeats included, at most
    ``MOST_PASSES`` times its size. ``place`` is its first word's in the source's ring, and
    ``shard_ends`` are the words that the ring has given when each shard is full. The result
    depends on ids, sizes and ``seed`` alone, so reruns agree. Texts without words are never
    taken. Repeated rows take places of their own, or with ``distinct_ids`` one for each id;
    further columns are ignored.
    """
    columns = [F.col(f"`{c}`").alias(a) for c, a in ((id, "id"), (source, "source"), (text, "text"))]
    sized = with_text_columns(docs.select(*columns), "size long", lambda: lambda texts: [[len(t.split()) for t in texts]])
    if distinct_ids:
        sized = sized.groupBy("id").agg(F.min(F.struct("source", "size")).alias("r")).select("id", "r.*")
    sized = stored(sized.withColumn("key", F.xxhash64(F.lit(seed), F.col("id"))), "mix-sizes")

    # Ranges of the seeded key cut even a source with most documents into small pieces.
    bits = max(0, sized.count() // ORDERED_ROWS).bit_length()
    piece = F.shiftright("key", 64 - bits) if bits else F.lit(0).cast("long")
    sized = sized.withColumn("piece", piece)
    sums = sized.groupBy("source", "piece").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sums = stored(sums.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "mix-pieces")

    # One row per source comes to the driver: names and totals.
    totals = sums.groupBy("source").agg(F.sum("n").alias("size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    target = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    least = min((t for t in target if t > 0), default=0)
    words = max(1, int(min(sum(sizes) / blocks, least / LEAST_BLOCKS)))
    most = [MOST_PASSES * s // words for s in sizes]
    seats = round(sum(sizes) / words)
    quotas = [apportion(target, seats * (k + 1) // shards, most) for k in range(shards)]
    plan = docs.sparkSession.createDataFrame(
        [
            (r["source"], r["size"], float(t), [q[i] * words for q in quotas])
            for i, (r, t) in enumerate(zip(totals, target))
        ],
        "source string, source_size long, target double, shard_ends array<long>",
    )

    def same(a: DataFrame, b: DataFrame, *names: str) -> Column:
        both = [a[n].eqNullSafe(b[n]) for n in names]
        return both[0] if len(both) == 1 else both[0] & both[1]

    within = Window.partitionBy("source", "piece").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    sums = sums.join(plan, same(sums, plan, "source")).drop(plan["source"])
    placed = placed.join(sums, same(placed, sums, "source", "piece")).drop(sums["source"]).drop(sums["piece"])
    place = F.col("within") + F.col("earlier")
    given = F.element_at("shard_ends", -1)
    whole = F.floor(given / F.greatest("source_size", F.lit(1)))
    rest = given - whole * F.col("source_size")
    part = F.greatest(F.least(rest - place, F.col("size")), F.lit(0))
    return placed.select(
        F.col("id").alias(id),
        F.col("source").alias(source),
        "size",
        "source_size",
        "target",
        (whole * F.col("size") + part).cast("long").alias("taken"),
        place.alias("place"),
        "shard_ends",
    )


def mixed_documents(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The mix itself: ``docs`` with a row for each time that a document is taken.

    Where a source's share ends or begins within a document, that row has only the words
    taken, with the white space between them. ``shard`` numbers the shard whose quota the
    row's first word fills. Documents without a word, and those the mix leaves out, have no
    row. Rows with the same id count as one document.
    """
    plan = mix(docs, id, source, text, distinct_ids=True, **options).where("taken > 0")
    given, place, ring = F.element_at("shard_ends", -1), F.col("place"), F.col("source_size")
    passes = F.explode(F.sequence(F.lit(0), F.floor((given - 1 - place) / ring))).alias("pass")
    copies = (
        plan.select(F.col(f"`{id}`").alias("mixed id"), F.col("size").alias("all words"), "shard_ends", "source_size", "place", passes)
        .withColumn("at", F.col("pass") * ring + place)
        .withColumn("words", F.least(F.col("all words"), given - F.col("at")))
        .withColumn("shard", F.size(F.filter("shard_ends", lambda e: e <= F.col("at"))))
        .select("mixed id", F.col("pass").alias("mixed pass"), "all words", F.col("words").alias("mixed words"), F.col("shard").alias("mixed shard"))
    )
    # Cut before each word: white space that opens the text is a piece without one.
    white, column = r"[\x20\x09-\x0D]", F.col(f"`{text}`")
    pieces = F.split(column, f"(?<={white})(?!{white})")
    words = F.col("mixed words")
    count = (words + column.rlike(f"^{white}").cast("int")).cast("int")
    cut = F.when(words < F.col("all words"), F.array_join(F.slice(pieces, 1, count), "")).otherwise(column)
    kept = [c for c in docs.columns if c.lower() not in (text.lower(), "shard")]
    return (
        docs.join(copies, F.col(f"`{id}`").eqNullSafe(F.col("mixed id")))
        .dropDuplicates(["mixed id", "mixed pass"])
        .select(*[F.col(f"`{c}`") for c in kept], cut.alias(text), F.col("mixed shard").alias("shard"))
    )
