"""SentencePiece ids of texts, and texts of ids, for models of merged pieces (BPE).

Texts are cut into words where no piece can reach across. A batch's new words then lie in
one flat array of symbols. Each round finds every word's best pair of neighbours, merges it
from the left wherever that cannot change what comes next, and closes the gaps, until no word
has a pair left.
Characters without a piece are written as their bytes.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiprev.llm.texts import with_text_columns

#: Stands for a space inside pieces.
SPACE = "▁"
REMEMBERED = 300_000
#: Characters that are merged at once, and the longest word that is remembered.
BLOCK, LONGEST_REMEMBERED = 500_000, 64
#: Texts whose words or ids are held apart at a time.
TOGETHER = 200


class Pieces:
    """The pieces of a model, read once on the driver and sent to the tasks.

    Takes models that keep texts as they are but for a space put before the first word.
    """

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor

        read = SentencePieceProcessor(model_file=model)
        if read.normalize("  ﬁ ") != f"{SPACE * 3}ﬁ{SPACE}":
            raise ValueError("the model changes texts before it cuts them")
        count = range(read.get_piece_size())
        self.bytes = {int(read.id_to_piece(i)[1:-1], 16): i for i in count if read.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model lacks pieces for single bytes")
        self.scores = {
            read.id_to_piece(i): (i, read.get_score(i))
            for i in count
            if not (read.is_byte(i) or read.is_control(i) or read.is_unknown(i) or read.is_unused(i))
        }
        #: What each id adds to a decoded text.
        self.texts = [b""] * len(count)
        for value, i in self.bytes.items():
            self.texts[i] = bytes([value])
        for piece, (i, _) in self.scores.items():
            self.texts[i] = piece.replace(SPACE, " ").encode()
        self.texts[read.unk_id()] = read.decode([read.unk_id()]).encode()
        #: Ids whose text loses its first space at the start of a text.
        self.spaced = {i for piece, (i, _) in self.scores.items() if piece.startswith(SPACE)}

    @cached_property
    def encoder(self) -> Encoder:
        """Made where it is used, and shared by the tasks that a worker process runs in turn."""
        return Encoder(self)


class Encoder:
    """Encodes words by rounds of merges over flat arrays."""

    def __init__(self, pieces: Pieces):
        scores = pieces.scores
        # A symbol is a piece, or a character that occurs within pieces.
        symbols = {s: i for i, s in enumerate(dict.fromkeys([*scores, *"".join(scores)]))}
        self.ids = [self._ids_of(s, pieces) for s in symbols]
        self.symbol = np.full(0x110000, -1, dtype=np.int32)
        for s, i in symbols.items():
            if len(s) == 1:
                self.symbol[ord(s)] = i
        self.bytes = pieces.bytes

        pairs = sorted(
            (symbols[p[:i]] * len(symbols) + symbols[p[i:]], symbols[p], p)
            for p in scores
            for i in range(1, len(p))
            if p[:i] in symbols and p[i:] in symbols
        )
        ranks = {s: i for i, s in enumerate(sorted({score for _, score in scores.values()}, reverse=True))}
        rank = {p: ranks[score] for p, (_, score) in scores.items()}
        self.keys = np.array([k for k, _, _ in pairs] + [np.iinfo(np.int64).max])
        self.merged = np.array([m for _, m, _ in pairs] + [-1], dtype=np.int32)
        self.rank = np.array([rank[p] for _, _, p in pairs] + [len(ranks)], dtype=np.int32)
        #: What a merge leads to stays within a piece, so that merges so far apart never meet.
        self.reach = 3 * max(map(len, scores), default=1)

        joined = {c for p in scores if len(p) > 1 for c in p} - {SPACE}
        joined = "".join(map(re.escape, sorted(joined)))
        inside = f"{SPACE}*[{joined}]+|" if joined else ""
        # Where spaces are merged last of all, a long run of them fills whole pieces from the left.
        run = max((len(p) for p in scores if not p.strip(SPACE)), default=1)
        if run > 1 and rank[SPACE * 2] == len(ranks) - 1 and self.merge([SPACE * 3 * run])[0].startswith(self.ids[symbols[SPACE * run]]):
            inside = f"{SPACE}{{{run}}}(?={SPACE}{{{2 * run}}})|{inside}"
        self.words = re.compile(f"{inside}{SPACE}+|.", re.DOTALL)
        if any(b == SPACE != a for p in scores for a, b in zip(p, p[1:])):
            raise ValueError("pieces reach across words")
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _ids_of(symbol: str, pieces: Pieces) -> bytes:
        if symbol in pieces.scores:
            return np.array([pieces.scores[symbol][0]], dtype="<i4").tobytes()
        return np.array([pieces.bytes[b] for b in symbol.encode()], dtype="<i4").tobytes()

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of each pair that makes a piece, or the last number, which ranks last."""
        key = left.astype(np.int64) * len(self.ids) + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, at, len(self.keys) - 1)

    def _in_turn(self, symbol: np.ndarray, word: np.ndarray, pair: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Which of the pairs ``best`` can be merged now: those that no merge before them forestalls.

        A merge that makes an equal or better pair with a neighbour has to be followed up
        first, unless the next one is too far away to be touched.
        """
        first = np.diff(word[best], prepend=-1) > 0
        if first.all():
            return first
        made = self.merged[pair[best]]
        before = np.where(np.diff(best, prepend=-3) == 2, np.roll(made, 1), symbol[best - 1])
        before = np.where((best > 0) & (word[best - 1] == word[best]), before, -1)
        after = np.append(symbol, -1)[best + 2]
        after = np.where(np.append(word, [-1, -1])[best + 2] == word[best], after, -1)
        rank = self.rank[pair[best]]
        better = np.zeros(len(best), dtype=bool)
        for left, right in ((before, made), (made, after)):
            both = (left >= 0) & (right >= 0)
            better[both] |= self.rank[self._pair(left[both], right[both])] <= rank[both]
        first |= np.diff(best, prepend=0) > self.reach
        held = np.cumsum(better) - better
        return held == np.maximum.accumulate(np.where(first, held, 0))

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers; words must not be empty."""
        symbol = self.symbol[np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        none = len(self.keys) - 1
        pair = np.full(len(symbol), none)
        inside = np.flatnonzero((word[:-1] == word[1:]) & (symbol[:-1] >= 0) & (symbol[1:] >= 0))
        pair[inside] = self._pair(symbol[inside], symbol[inside + 1])
        done = []
        while len(symbol):
            rank = self.rank[pair]
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            over = least == self.rank[none]
            if over.any():
                done.append((word[over], symbol[over]))
                symbol, word, pair, rank, least = (x[~over] for x in (symbol, word, pair, rank, least))
                if not len(symbol):
                    break
            best = np.flatnonzero(rank == least)
            # Of pairs that overlap, every other one is merged, from the left.
            run = best[np.maximum.accumulate(np.where(np.diff(best, prepend=-2) > 1, np.arange(len(best)), 0))]
            best = best[(best - run) % 2 == 0]
            best = best[self._in_turn(symbol, word, pair, best)]

            symbol[best] = self.merged[pair[best]]
            keep = np.ones(len(symbol), dtype=bool)
            keep[best + 1] = False
            best = np.cumsum(keep)[best] - 1
            symbol, word, pair = symbol[keep], word[keep], pair[keep]
            # Only pairs beside a merged symbol are new.
            pair[best] = none
            beside = np.zeros(len(symbol), dtype=bool)
            beside[best] = beside[np.maximum(best - 1, 0)] = True
            new = np.flatnonzero(beside[:-1] & (word[:-1] == word[1:]))
            pair[new] = self._pair(symbol[new], symbol[new + 1])
        word, symbol = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        ends = np.searchsorted(word[order], np.arange(len(words)), side="right").tolist()
        ids = [self.ids[s] for s in symbol[order].tolist()]
        return [b"".join(ids[a:b]) for a, b in zip([0, *ends], ends)]

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """The ids of ``words``, all of which are new."""
        found = {w: np.array([self.bytes[b] for b in w.encode()], "<i4").tobytes() for w in words if self.symbol[ord(w[0])] < 0}
        block: list[str] = []
        size = 0
        for w in sorted(words - found.keys(), key=len):
            block.append(w)
            size += len(w)
            if size > BLOCK:
                found.update(zip(block, self.merge(block)))
                block, size = [], 0
        found.update(zip(block, self.merge(block) if block else []))
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return [ids for i in range(0, len(texts), TOGETHER) for ids in self._encode(texts[i : i + TOGETHER])]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        cut = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found = self._learn({w for words in cut for w in words} - self.known.keys())
        self.known.update((w, ids) for w, ids in found.items() if len(w) <= LONGEST_REMEMBERED)
        found = {w: ids for w, ids in found.items() if len(w) > LONGEST_REMEMBERED}
        ids = self.known if not found else _Either(self.known, found)
        return [np.frombuffer(b"".join(map(ids.__getitem__, words)), dtype="<i4") for words in cut]


class _Either(dict):
    """Looks words up in two dictionaries."""

    def __init__(self, known: dict, others: dict):
        super().__init__(others)
        self.known = known

    def __missing__(self, word: str) -> bytes:
        return self.known[word]


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error("replace each byte", _each_byte)


def decode(ids: list[int], pieces: Pieces) -> str:
    """The text of ``ids``, without the space that encoding puts before it.

    Bytes that make no character are replaced one by one.
    """
    found = b"".join(map(pieces.texts.__getitem__, ids))
    first = next((i for i in ids if pieces.texts[i]), None)
    return (found[1:] if first in pieces.spaced else found).decode("utf-8", "replace each byte")


def with_piece_ids(
    docs: DataFrame, pieces: Pieces, text: str = "text", ids: str = "ids", decoded: str | None = None, keep_text: bool = False
) -> DataFrame:
    """``docs`` with the piece ids of each whole text, as the array column ``ids``.

    A column ``decoded``, where named, gets the text that these ids decode to. A null or
    empty text has no ids. Columns of those names are replaced, others are kept, rows neither
    merged nor dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def prepare():
        pieces = shared.value

        def compute(texts: list[bytes]):
            found = pieces.encoder.encode([t.decode("utf-8", "replace") for t in texts])
            return [found, [decode(i.tolist(), pieces) for i in found]] if decoded else [found]

        return compute

    fields = f"`{ids}` array<int>" + (f", `{decoded}` string" if decoded else "")
    return with_text_columns(docs, fields, prepare, text, keep_text)


def with_decoded(docs: DataFrame, pieces: Pieces, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that each array of ``ids`` stands for; null ids give an empty one."""
    kept = [f for f in docs.schema if f.name.lower() != text.lower()]
    source = docs.select(F.coalesce(F.col(f"`{ids}`"), F.array()).cast("array<int>").alias("input ids"), *[F.col(f"`{f.name}`") for f in kept])
    schema = StructType([*kept]).add(text, "string")
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        for batch in batches:
            parts = (batch.column(0).slice(i, TOGETHER).to_pylist() for i in range(0, batch.num_rows, TOGETHER))
            found = [decode(ids, pieces) for part in parts for ids in part]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.string())], names=schema.names)

    return source.mapInArrow(run, schema)
