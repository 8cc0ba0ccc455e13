"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a text's word
shingles. Two fingerprints are linked when at most ``radius`` bits differ, and linked
documents form groups, chains included.

Candidates come from covering masks: every bit position gets a vector of ``radius + 1``
bits, and every non-zero vector of that length gives a mask of the positions whose vectors
have an odd overlap with it. For any ``radius`` differing positions some mask avoids them
all, so every pair within the radius agrees under at least one mask: no link is missed.

No step lists the pairs of a group. Copies collapse to one fingerprint first. Fingerprints
that agree under a mask are joined by a spanning forest of their links. If very many agree,
they are instead linked through the bit patterns halfway between them, which gives the same
groups with rows in proportion to the fingerprints.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprev.llm.groups import connected
from shiprev.llm.texts import small_batches, with_text_columns
from shiprev.storage import stored

BITS = 64
SEED = 42
#: Above this many fingerprints under one mask value, they are linked through midpoints.
CROWDED = 4096


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """The SimHash of a text as an unsigned 64-bit number; 0 without any word.

    Lower-cases A-Z, takes words between ASCII white space and hashes each run of
    ``shingle_words`` words, repeats included. A shorter text is a single shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = list(accumulate(map(len, words), lambda end, n: end + n + 1))
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[s:e], SEED) for s, e in zip(starts, ends[shingle_words - 1 :])], dtype="<u8"
    )
    # In pieces, so that a very long text needs no 64 bytes per word at once.
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(majority.view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 4) -> DataFrame:
    """``docs`` without its text, with ``fingerprint`` as a signed 64-bit number."""

    def prepare():
        def compute(texts: list[bytes]):
            return [np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64)]

        return compute

    return with_text_columns(docs, "fingerprint long", prepare, text)


def covering_masks(radius: int) -> list[int]:
    """2^(radius+1) - 1 masks of about half the bits; one avoids any ``radius`` positions."""
    vectors = 2 ** (radius + 1) - 1
    of_bit = [1 + i % vectors for i in range(BITS)]
    return [
        sum(1 << i for i, m in enumerate(of_bit) if (m & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >= 1 << (BITS - 1) else x


def _forest(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all ``values`` reachable from each other in steps within ``radius``."""
    links, rest = [], np.unique(values)
    while len(rest):
        border, rest = [rest[0]], rest[1:]
        while border and len(rest):
            x = border.pop()
            near = np.bitwise_count((rest ^ x).view(np.uint64)) <= radius
            links += [(int(x), int(y)) for y in rest[near]]
            border += list(rest[near])
            rest = rest[~near]
    return links


def _spanning_links(radius: int):
    def run(batches):
        for batch in batches:
            members = batch.column(0)
            links = [x for group in members for x in _forest(group.values.to_numpy(), radius)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in links], type=pa.int64()) for i in (0, 1)], names=["a", "b"]
            )

    return run


def _links_through_midpoints(masked: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Links for values agreeing under a mask, which can differ only outside it.

    Two values differ in up to ``radius`` bits exactly if some pattern lies within half of
    it of both. Each value reaches those patterns, and each pattern links the values that
    reached it to the smallest of them.
    """
    free = F.array(
        *[F.array(*[F.lit(_signed(b)) for b in [0, *(1 << i for i in range(BITS) if not m >> i & 1)]]) for m in masks]
    )
    reached = masked.select("mask_no", "fingerprint", F.col("fingerprint").alias("middle"), F.lit(0).alias("last"))
    for _ in range(radius // 2):
        # Flips go upwards, so that no set of flipped bits comes twice; entry 0 flips nothing.
        reached = (
            reached.select("*", F.posexplode(F.get(free, F.col("mask_no"))).alias("flip", "bit"))
            .where((F.col("flip") > F.col("last")) | (F.col("last") == 0))
            .select("mask_no", "fingerprint", F.col("middle").bitwiseXOR(F.col("bit")).alias("middle"), F.col("flip").alias("last"))
        )
    reached = reached.select("middle", "fingerprint")
    least = reached.groupBy("middle").agg(F.min("fingerprint").alias("a"))
    return (
        reached.join(least, "middle").where("a <> fingerprint").select("a", F.col("fingerprint").alias("b")).distinct()
    )


def fingerprint_links(fingerprints: DataFrame, radius: int = 4, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints connected within ``radius``.

    ``fingerprints`` has one distinct value per row in ``fingerprint``; ``radius`` is even.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    masks = covering_masks(radius)
    table = F.posexplode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask_no", "mask")
    masked = fingerprints.select("fingerprint", table).select(
        "mask_no", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value"), "fingerprint"
    )
    buckets = masked.groupBy("mask_no", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
    )
    buckets = stored(buckets.where("n > 1"), "simhash-buckets")
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = buckets.where((F.col("n") == 2) & (differing <= radius)).select("a", "b")

    larger = buckets.where("n > 2").select("mask_no", "value", "n")
    larger = stored(masked.join(larger, ["mask_no", "value"]), "simhash-larger-buckets")
    several = (
        larger.where(F.col("n") <= crowded)
        .groupBy("mask_no", "value")
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
        .mapInArrow(_spanning_links(radius), "a long, b long")
    )
    return pairs.unionByName(several).unionByName(
        _links_through_midpoints(larger.where(F.col("n") > crowded), masks, radius)
    )


def near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
    crowded: int = CROWDED,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id among the documents reachable over links of at most
    ``radius`` differing bits, the document itself included. Null and empty texts have
    fingerprint 0 and are linked like any other. Rows with a null id take part and get the
    id of their group, null only if no member has one. Repeated rows stay repeated, and
    further columns are ignored.
    """
    rows = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    with small_batches(docs.sparkSession):
        prints = stored(with_fingerprints(rows, "text", shingle_words), "simhash-fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "simhash-distinct")
    roots = connected(fingerprint_links(distinct.select("fingerprint"), radius, crowded))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    components = stored(grouped.join(least, "root").select("fingerprint", "component_id"), "simhash-components")
    return prints.join(components, "fingerprint").select(
        F.col("id").alias(id),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def without_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Of repeated rows with that id one stays; a group without any id is dropped, as its
    documents cannot be told apart.
    """
    groups = near_duplicates(docs, id, text, **options)
    kept = groups.where(F.col(f"`{id}`") == F.col("component_id")).select(F.col("component_id").alias("kept id"))
    return docs.join(kept, F.col(f"`{id}`") == F.col("kept id"), "left_semi").dropDuplicates([id])
