"""Draws documents that look like a target: importance resampling over hashed word runs.

A document's features are its runs of consecutive words, each counted in a bucket by its
checksum. A bucket weighs as much as it is more frequent in the target than in the source. A
document's weight is the mean over its features, and noise from its id turns the highest
scores into a fair draw by weight.

Words are found by an automaton over the distinct words seen so far, each with the blanks
around it. Every match brings the word's checksum and length, and neighbours are combined to
the checksum of the run they form, so that no run is ever built as text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprev.llm.texts import with_text_columns
from shiprev.operators.ordering import running_totals
from shiprev.storage import stored

BUCKETS = 10_000
#: Words in an automaton at most; others are still found, at the cost of a checksum each.
KNOWN = 100_000

_WORD = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
#: Lower-cases A-Z and blanks whatever is no letter, digit or character beyond ASCII.
_PLAIN = bytes(b if b in _WORD else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _shifts() -> np.ndarray:
    """Tables that move a checksum on by 1, 2, 4, ... zero bytes, one for each of its bytes."""
    byte = np.arange(256, dtype=np.uint32)
    one = np.zeros((4, 256), dtype=np.uint32)
    for i in range(4):
        x = byte << np.uint32(8 * i)
        for _ in range(8):
            x = (x >> np.uint32(1)) ^ np.where(x & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
        one[i] = x
    tables = [one]
    for _ in range(31):
        tables.append(_moved(tables[-1], tables[-1]))
    return np.array(tables)


def _moved(x: np.ndarray, table: np.ndarray) -> np.ndarray:
    found = table[0][x & 0xFF]
    for i in range(1, 4):
        found = found ^ table[i][(x >> np.uint32(8 * i)) & 0xFF]
    return found


_SHIFTS = _shifts()


def joined_crc32(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of joined texts, given the checksums of both parts and the right one's length."""
    moved = left.astype(np.uint32)
    for bit in range(int(length.max(initial=0)).bit_length()):
        moved = np.where((length >> bit) & 1, _moved(moved, _SHIFTS[bit]), moved)
    return moved ^ right.astype(np.uint32)


class Scanner:
    """Finds the words of texts with their checksums and lengths.

    The automaton is built anew whenever the words that it misses outnumber those it has.
    """

    def __init__(self, most: int = KNOWN):
        self.most = most
        self.words = ahocorasick.Automaton()
        self.missed: dict[str, int] = {}

    def _payload(self, word: str) -> int:
        found = self.missed.get(word)
        if found is None:
            text = word.encode("latin-1")
            found = zlib.crc32(text) | len(text) << 32
            if len(self.missed) < self.most and len(text) < 64:
                self.missed[word] = found
        return found

    def scan(self, text: bytes) -> np.ndarray:
        """One number per word, in order: the checksum, and the length from bit 32 on."""
        if len(self.missed) > len(self.words) and len(self.words) < self.most:
            for word, payload in self.missed.items():
                self.words.add_word(f" {word} ", payload)
            self.words.make_automaton()
            self.missed = {}
        # One character per byte, which keeps the automaton small.
        plain = b" " + text.translate(_PLAIN) + b" "
        blank = np.frombuffer(plain, dtype=np.uint8) == 32
        ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
        string = plain.decode("latin-1")
        found = list(self.words.iter(string)) if len(self.words) else []
        at, payloads = np.array(found, dtype=np.int64).reshape(-1, 2).T
        if len(at) == len(ends):
            return payloads
        out = np.zeros(len(ends), dtype=np.int64)
        known = np.searchsorted(ends, at)
        out[known] = payloads
        missing = np.ones(len(ends), dtype=bool)
        missing[known] = False
        starts = np.flatnonzero(~blank[1:] & blank[:-1]) + 1
        spans = zip(starts[missing].tolist(), ends[missing].tolist())
        out[missing] = [self._payload(string[a:b]) for a, b in spans]
        return out


def features(words: np.ndarray, longest: int, buckets: int) -> np.ndarray:
    """The buckets of all runs of 1 to ``longest`` words, given what ``Scanner.scan`` found."""
    crc, length = (words & 0xFFFFFFFF).astype(np.uint32), words >> 32
    blank = np.full(len(words), zlib.crc32(b" "), dtype=np.uint32)
    spaced = joined_crc32(blank, crc, length) if longest > 1 else crc
    run, found = crc, [crc]
    for n in range(1, min(longest, len(words))):
        run = joined_crc32(run[:-1], spaced[n:], length[n:] + 1)
        found.append(run)
    return np.concatenate(found) % np.uint32(buckets)


@dataclass(frozen=True)
class Gains:
    """What a feature of each bucket adds to a weight, in whole thousandths."""

    of: np.ndarray
    longest: int


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS, text: str = "text") -> np.ndarray:
    """How many features of all ``texts`` lie in each bucket; null texts have none."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, total = Scanner(), np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for t in batch.column(0).cast(pa.binary()).to_pylist():
                total += np.bincount(features(scanner.scan(t or b""), longest, buckets), minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": full.astype(np.int32), "n": total[full]})

    parts = texts.select(F.col(f"`{text}`").cast("string")).mapInArrow(run, "bucket int, n long")
    found = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, dtype=np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def learn(source: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, text: str = "text") -> Gains:
    """The gain of each bucket from ``source`` to ``target``, both smoothed by one per bucket."""
    s, t = (bucket_counts(df, longest, buckets, text).tolist() for df in (source, target))
    all_s, all_t = sum(s), sum(t)
    ratios = ((b + 1) * (all_s + buckets) / ((a + 1) * (all_t + buckets)) for a, b in zip(s, t))
    return Gains(np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64), longest)


def with_weights(docs: DataFrame, gains: Gains, text: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``, the floored mean of their gains.

    A text without words, such as a null one, weighs 0. Columns of those names are replaced,
    others kept, rows neither merged nor dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def prepare() -> Callable:
        gains, scanner = shared.value, Scanner()

        def one(text: bytes) -> tuple[int, int, int]:
            words = scanner.scan(text)
            found = gains.of[features(words, gains.longest, len(gains.of))]
            return len(words), len(found), int(found.sum()) // max(1, len(found))

        return lambda texts: [*zip(*map(one, texts))] or [[], [], []]

    return with_text_columns(docs, "n_words long, n_features long, weight long", prepare, text, keep_text)


def draw(weighted: DataFrame, percent: int = 10, least_words: int = 20, seed: str = "2024", id: str = "doc_id") -> DataFrame:
    """``weighted`` with ``score`` and ``rank``, from 1, of the drawn rows; others have no rank.

    Of the rows with ``least_words`` words or more, ``percent`` in 100 are drawn by score,
    equal ones by id, nulls first. The noise in a score depends on the seed and the id only,
    so that reruns agree and rows with the same id get the same noise.
    """
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id}`").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(named.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = stored(weighted.drop("rank").withColumn("score", (F.col("weight") + noise).cast("long")), "scored")
    eligible = F.col("n_words") >= least_words
    most = scored.where(eligible).count() * percent // 100
    order = [eligible.desc(), F.col("score").desc(), F.col(f"`{id}`").asc_nulls_first()]
    ranked = running_totals(scored, order, count_name="rank")
    return ranked.withColumn("rank", F.when(eligible & (F.col("rank") <= most), F.col("rank")))
