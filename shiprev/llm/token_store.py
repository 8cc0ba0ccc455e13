"""Token ids of a corpus in a compact binary store, with Elias-Fano document boundaries.

The store is a Parquet table of blocks. A block holds the ids of consecutive documents as
one little-endian array, 16 bits an id where the vocabulary allows, and the documents' ends
within it as an Elias-Fano sequence: the low bits of each end packed side by side, the high
bits as gaps in unary. Spark writes and commits the blocks, so a lost executor leaves no
half-written file, and any store that Spark reaches can hold them.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: A block is closed once it holds so many ids.
BLOCK_IDS = 2_000_000
#: Pieces of text whose ids a worker process remembers; bounds its memory.
REMEMBERED = 600_000
#: Ones between the sampled positions of the high bits.
SAMPLE = 64

BLOCKS = "shard int, block int, first_id long, n_ids long, width int, doc_ids array<long>, ends binary, ids binary"


@dataclass
class EliasFano:
    """A non-decreasing sequence of non-negative integers in about 2 + log2(max/n) bits each.

    ``select`` reads one entry without decoding the rest: a sampled position leads near its
    bit, and at most a few words of the bit array are counted from there.
    """

    n: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        places = (values >> low_bits) + np.arange(n)
        bits = np.zeros(int(places[-1]) + 1 if n else 0, dtype=np.uint8)
        bits[places] = 1
        low = (values[:, None] >> np.arange(low_bits) & 1).astype(np.uint8)
        packed = np.packbits(bits, bitorder="little")
        return cls(n, low_bits, np.packbits(low.ravel(), bitorder="little"), packed, places[::SAMPLE].astype("<u4"))

    def to_bytes(self) -> bytes:
        head = struct.pack("<IIII", self.n, self.low_bits, len(self.low), len(self.high))
        return head + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, low_bits, low, high = struct.unpack_from("<IIII", data)
        return cls(
            n,
            low_bits,
            np.frombuffer(data, np.uint8, low, 16),
            np.frombuffer(data, np.uint8, high, 16 + low),
            np.frombuffer(data, "<u4", -1, 16 + low + high),
        )

    def select(self, i: int) -> int:
        """Entry ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = at // 8
        left += int(np.bitwise_count(self.high[byte] & ((1 << at % 8) - 1)))
        while left >= (ones := int(np.bitwise_count(self.high[byte]))):
            left, byte = left - ones, byte + 1
        place = byte * 8 + int(np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))[left])
        first = i * self.low_bits
        part = self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes()
        low = int.from_bytes(part, "little") >> first % 8 & ((1 << self.low_bits) - 1)
        return (place - i) << self.low_bits | low

    def values(self) -> np.ndarray:
        """All entries."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        bits = np.unpackbits(self.low, bitorder="little", count=self.n * self.low_bits)
        low = bits.reshape(self.n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return (high << self.low_bits) + low


class PieceEncoder:
    """Encodes texts with a byte-level BPE, each distinct piece of text once.

    Such a tokenizer never merges across a single white space between two other characters,
    so a text may be cut before each, and the ids of the pieces, in order, are those of the
    text. A text with longer runs of white space, or with any at its ends, is encoded whole.
    """

    def __init__(self, definition: str, dtype: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.dtype = Tokenizer.from_str(definition), np.dtype(dtype)
        # Ids of pieces that follow a space, or open with a line break; None where unsafe.
        self.known: dict[str, bytes | None] = {}
        # The byte-level alphabet writes a space and a line break as these two letters.
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens[[i for t, i in vocabulary.items() if t[0] in "\u0120\u010a"]] = True

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()

    def _learn(self, new: list[str], together: int = 100) -> None:
        """Encodes new pieces, many as one text, which is cut where tokens open a piece."""
        words = []
        for p in new:
            core = p[1:] if p[:1] == "\n" else p
            if core.split() == [core]:
                words.append(p)
            else:  # other white space within a piece is harmless, at its ends it is not
                safe = core and not core[0].isspace() and not core[-1].isspace()
                self.known[p] = self._whole(p if p[0] == "\n" else " " + p) if safe else None
        parts = [words[i : i + together] for i in range(0, len(words), together)]
        texts = ["".join([p if p[0] == "\n" else " " + p for p in part]) for part in parts]
        for part, e in zip(parts, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(e.ids)
            cuts = np.flatnonzero(self.opens[ids])
            if len(cuts) == len(part):
                data, cuts = ids.astype(self.dtype).tobytes(), [*(cuts * self.dtype.itemsize).tolist(), None]
                self.known.update(zip(part, map(data.__getitem__, map(slice, cuts, cuts[1:]))))
            else:
                self.known.update((p, self._whole(p if p[0] == "\n" else " " + p)) for p in part)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as a byte string of numbers."""
        cut = [t.replace("\n", " \n").split(" ") for t in texts]
        firsts = [c.pop(0) for c in cut]
        if len(self.known) > REMEMBERED:
            # The pieces seen first are mostly the frequent ones.
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        self._learn(list(set().union(*cut) - self.known.keys()))
        encoded = []
        for text, first, rest in zip(texts, firsts, cut):
            try:
                ids = b"".join(map(self.known.__getitem__, rest))
            except TypeError:  # a piece with white space at its ends
                first = ""
            encoded.append(self._whole(first) + ids if first and not first[-1].isspace() else self._whole(text))
        return encoded


@lru_cache(maxsize=1)
def _encoder(definition: str, dtype: str) -> PieceEncoder:
    """The encoder of this process, whose tasks share what it remembers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(definition, dtype)


def _groups(texts: list[str], chars: int = 1_000_000) -> Iterator[list[str]]:
    group, size = [], 0
    for t in texts:
        group.append(t)
        size += len(t)
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, id: str = "doc_id", text: str = "text", end_id: int = 0
) -> None:
    """Writes the ids of all ``docs`` to a new store at ``path``, by ascending document id.

    ``tokenizer`` is the path of a byte-level BPE in the tokenizers library's JSON format,
    read here and sent to the tasks. ``end_id`` follows each document, so null and empty
    texts have one id. Rows with equal ids are stored side by side, those with none first.
    """
    from tokenizers import Tokenizer

    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    width = 2 if max(end_id + 1, Tokenizer.from_str(definition).get_vocab_size()) <= 1 << 16 else 4
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = end_id.to_bytes(width, "little")

    def run(batches):
        from pyspark import TaskContext

        encoder, shard = _encoder(shared.value, f"<u{width}"), TaskContext.get().partitionId()
        ids, encoded, size, block, first = [], [], 0, 0, 0

        def closed():
            n = size // width
            ends = EliasFano.of(np.fromiter(accumulate(len(e) // width for e in encoded), np.int64, len(encoded)))
            row = [shard, block, first, n, width, ids, ends.to_bytes(), b"".join(encoded)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

        for batch in batches:
            at, numbers = 0, batch.column(0).to_pylist()
            for group in _groups([t or "" for t in batch.column(1).to_pylist()]):
                for e in encoder.encode(group):
                    ids.append(numbers[at])
                    encoded.append(e + end)
                    size, at = size + len(e) + width, at + 1
                    if size >= BLOCK_IDS * width:
                        yield closed()
                        first, block = first + size // width, block + 1
                        ids, encoded, size = [], [], 0
        if ids:
            yield closed()

    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
    names = [c.split()[0] for c in BLOCKS.split(", ")]
    ordered = (
        docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
    )
    ordered.mapInArrow(run, BLOCKS).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str, id: str = "doc_id") -> DataFrame:
    """One row per stored document: its id, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it in the store. ``ids_crc32`` is the
    unsigned CRC-32 of its ids as little-endian unsigned 32-bit numbers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)

    def run(batches):
        for batch in batches:
            for b in batch.to_pylist():
                ends = EliasFano.from_bytes(b["ends"]).values()
                starts = np.concatenate(([0], ends[:-1]))
                ids = np.frombuffer(b["ids"], f"<u{b['width']}")
                sums = [zlib.crc32(ids[s:e].astype("<u4")) for s, e in zip(starts, ends)]
                columns = [
                    pa.array([b["shard"]] * len(ends), pa.int32()),
                    pa.array(b["doc_ids"], pa.int64()),
                    pa.array(starts + b["first_id"], pa.int64()),
                    pa.array(ends - starts, pa.int64()),
                    pa.array(sums, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["shard", id, "start", "n_tokens", "ids_crc32"])

    # One row per shard, of which there are as many as the writing job had tasks.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (
        blocks.groupBy("shard")
        .agg(F.sum("n_ids").alias("n"))
        .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    )
    found = blocks.mapInArrow(run, f"shard int, `{id}` long, start long, n_tokens long, ids_crc32 long")
    return found.join(shards, "shard").select(
        f"`{id}`", (F.col("start") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_ids(spark: SparkSession, path: str, wanted: DataFrame, id: str = "doc_id") -> DataFrame:
    """The stored documents among ``wanted`` ids, a row each: the id and ``ids``, without the end id.

    Blocks that hold a wanted document are found by their lists of ids alone. Of these blocks
    only the wanted parts are read: ``select`` gives where each begins and ends. Repeated
    stored rows come back as often as they are stored; null and unknown ids find nothing.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    places = blocks.select("shard", "block", F.posexplode("doc_ids").alias("place", "wanted id"))
    asked = wanted.select(F.col(f"`{id}`").cast("long").alias("wanted id")).distinct()
    found = places.join(asked, "wanted id").groupBy("shard", "block").agg(F.collect_list("place").alias("places"))
    parts = blocks.join(found, ["shard", "block"]).select("width", "doc_ids", "ends", "ids", "places")

    def run(batches):
        for batch in batches:
            for b in batch.to_pylist():
                ends, ids = EliasFano.from_bytes(b["ends"]), np.frombuffer(b["ids"], f"<u{b['width']}")
                spans = [(ends.select(i - 1) if i else 0, ends.select(i) - 1) for i in b["places"]]
                columns = [[b["doc_ids"][i] for i in b["places"]], [ids[s:e].astype(np.int64) for s, e in spans]]
                types = pa.int64(), pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[id, "ids"])

    return parts.mapInArrow(run, f"`{id}` long, ids array<long>")
