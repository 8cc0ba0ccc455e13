"""Scores texts by a class-based n-gram model, learned from a corpus.

Words belong to classes. A text's probability is that of its sequence of classes, each given
the two before it, times that of each word within its class. Exchange clustering forms the
classes: words move, one by one, to the class where the corpus becomes likeliest, until none
gains by moving.

The most frequent words are clustered first, together with groups of all others by their
ending, so that this works on a table of bounded size. Then every other learned word, down to
the rarest, moves to the class where its own neighbours make the corpus likeliest. Only words
that were never learned go by their ending. Every text also ends with a token of its own.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprev.storage import stored

CLASSES = 64
#: Units are the end of a text, ``ENDINGS`` groups of words, and the most frequent words.
ENDINGS, UNITS = 255, 1024
#: How often a word has a neighbour of some class: first the classes before it, then those after it.
BESIDE = np.dtype([("side", "<u2"), ("n", "<u4")])
#: Words whose counts and classes every task holds; those of rarer ones are joined.
COMMON = 200_000
#: Distinct words that a task counts before it passes their counts on; bounds its memory.
COUNTED = 200_000
#: What the estimate from a shorter history weighs, in observations.
SMOOTHING = 4.0
SWEEPS = 12


def ending(word: bytes) -> int:
    """The group of a rarer word, by its last three bytes."""
    return 1 + zlib.crc32(word[-3:]) % ENDINGS


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each unit, given how often unit j follows unit i in ``pairs[i, j]``."""
    n = len(pairs)
    pairs = pairs.astype(np.float64)
    order = np.argsort(-pairs.sum(axis=1), kind="stable")
    of = np.empty(n, dtype=np.int64)
    of[order] = np.arange(n) % classes
    member = np.zeros((n, classes))
    member[np.arange(n), of] = 1
    after, before = pairs @ member, pairs.T @ member  # of each unit, by neighbouring class
    table = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for u in order:
            a, own = of[u], pairs[u, u]
            right, left = after[u].copy(), before[u].copy()
            table[a] -= right
            table[:, a] -= left
            table[a, a] += own
            right[a] -= own
            left[a] -= own
            now, row, column = _xlogx(table), table.sum(axis=1) + left, table.sum(axis=0) + right
            gain_right, gain_left = _xlogx(table + right) - now, _xlogx(table + left[:, None]) - now
            both = np.diag(table) + right + left + own
            gain = gain_right.sum(axis=1) - np.diag(gain_right) + gain_left.sum(axis=0) - np.diag(gain_left)
            gain += _xlogx(both) - np.diag(now)
            gain -= _xlogx(row + right.sum() + own) - _xlogx(row) + _xlogx(column + left.sum() + own) - _xlogx(column)
            b = int(np.argmax(gain)) if gain.max() > gain[a] + 1e-6 else a
            table[b] += right
            table[:, b] += left
            table[b, b] += own
            if b != a:
                moved += 1
                of[u] = b
                after[:, a] -= pairs[:, u]
                after[:, b] += pairs[:, u]
                before[:, a] -= pairs[u]
                before[:, b] += pairs[u]
        if not moved:
            break
    return of


def transitions(counts: np.ndarray) -> np.ndarray:
    """log10 P(class | the two before it), each estimate smoothed by that of a shorter history."""
    k = len(counts)
    one = (counts.sum(axis=(0, 1)) + 1) / (counts.sum() + k)
    two = counts.sum(axis=0)
    two = (two + SMOOTHING * one) / (two.sum(axis=-1, keepdims=True) + SMOOTHING)
    return np.log10((counts + SMOOTHING * two) / (counts.sum(axis=-1, keepdims=True) + SMOOTHING))


def attraction(between: np.ndarray) -> np.ndarray:
    """What a neighbour of each class, before a word or after it, adds to the word's fit in each class.

    ``between[i, j]`` counts how often class j follows class i. A fit is the gain in the
    corpus' log-likelihood, with all other words left where they are.
    """
    share = (between.sum(axis=0) + 1) / (between.sum() + len(between))
    follows = (between + SMOOTHING * share) / (between.sum(axis=1, keepdims=True) + SMOOTHING)
    gain = np.log(follows / share)
    return np.concatenate([gain, gain.T])


def _parts(batches, rows: int = 1000):
    """The batches in smaller parts, whose arrays take little memory."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


@dataclass
class _Runs:
    """Units of many texts in a row, each text opened by two ends and closed by one."""

    units: np.ndarray
    starts: np.ndarray
    scored: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> _Runs:
        units = np.frombuffer(b"".join(texts), dtype="<i4")
        starts = np.cumsum([0, *(len(t) // 4 for t in texts[:-1])])
        scored = np.ones(len(units), dtype=bool)
        scored[starts] = scored[starts + 1] = False
        return cls(units, starts, scored)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` over the scored units of each text."""
        return np.add.reduceat(np.where(self.scored, values, 0), self.starts)


def _counted(docs: DataFrame) -> DataFrame:
    """Every word with its count in the texts to learn from, and in all texts."""

    def run(batches):
        def rows():
            words = list(every.keys())
            columns = [pa.array(words, pa.binary()), pa.array([learned[w] for w in words], pa.int64())]
            return pa.RecordBatch.from_arrays([*columns, pa.array(every.values(), pa.int64())], ["word", "n", "all"])

        learned, every = Counter(), Counter()
        for batch in _parts(batches):
            for text, learn in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = text.lower().split()
                every.update(words)
                if learn:
                    learned.update(words)
                if len(every) > COUNTED:
                    yield rows()
                    learned, every = Counter(), Counter()
        yield rows()

    partial = docs.select("text", "learn").mapInArrow(run, "word binary, n long, all long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"), F.sum("all").alias("all"))


def _most_frequent(vocabulary: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """Up to ``most`` words with their learned counts, by falling count in all texts.

    A histogram of the counts, on a log scale, says how far down one can go. So no task
    has to sort the words, of which a large corpus has very many.
    """
    level = F.floor(8 * F.log2("all")).alias("level")
    lowest, total = float("inf"), 0
    for r in sorted(vocabulary.groupBy(level).count().collect(), reverse=True):
        total += r["count"]
        if total > most:
            break
        lowest = r["level"]
    found = vocabulary.where(level >= lowest).toArrow() if lowest < float("inf") else None
    rows = zip(*(found[c].to_pylist() for c in ("word", "n", "all"))) if found else []
    return [(w, n) for w, n, _ in sorted(rows, key=lambda r: (-r[2], r[0]))]


def _summed(frame: DataFrame, count, size: int) -> np.ndarray:
    """Adds up, over all tasks, how often each number below ``size`` occurs."""

    def run(batches):
        found = np.zeros(size, dtype=np.int64)
        for batch in _parts(batches):
            found += np.bincount(count(_Runs.of(batch.column(0).to_pylist())), minlength=size)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["code", "n"])

    sums = frame.select("units").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size, dtype=np.int64)
    total[sums["code"].to_numpy()] = sums["n"].to_numpy()
    return total


def _neighbours(first, classes: int):
    """Lists, for each word that is no unit, the classes beside it in some texts."""

    def run(batches):
        class_of, settled, _, words = first.value
        for batch in _parts(batches, 2000):
            r = _Runs.of(batch.column(0).to_pylist())
            at = np.flatnonzero(~settled[r.units])
            if not len(at):
                continue
            code, beside = r.units[at].astype(np.int64), class_of[r.units]
            rare = batch.column(1).flatten().dictionary_encode()
            code[code <= ENDINGS] = len(class_of) + rare.indices.to_numpy()
            sides = np.concatenate([beside[at - 1], classes + beside[at + 1]])
            pairs, n = np.unique(np.tile(code, 2) * 2 * classes + sides, return_counts=True)
            code, entries = pairs // (2 * classes), np.empty(len(pairs), dtype=BESIDE)
            entries["side"], entries["n"] = pairs % (2 * classes), n
            starts = np.flatnonzero(np.diff(code, prepend=-1))
            code = code[starts]
            ends = pa.py_buffer(np.append(starts, len(pairs)).astype("<i4") * BESIDE.itemsize)
            entries = pa.Array.from_buffers(pa.binary(), len(code), [None, ends, pa.py_buffer(entries.tobytes())])
            common = code < len(class_of)
            rare = rare.dictionary.take(pa.array(code[~common] - len(class_of)))
            names = pa.concat_arrays([words.take(pa.array(code[common] - ENDINGS - 1)), rare])
            yield pa.RecordBatch.from_arrays([names, pa.array(code, mask=~common), entries], ["word", "code", "beside"])

    return run


def _placed(first, classes: int):
    """Gives each word the class that fits its neighbours best, and its count.

    It leaves the class of its ending only for a gain that outweighs naming another class.
    Otherwise, a word seen once would be fitted to the chance of its two neighbours.
    """

    def run(batches):
        class_of, _, gain, _ = first.value
        for batch in _parts(batches):
            beside = [b"".join(x) for x in batch.column(2).to_pylist()]
            word = np.repeat(np.arange(len(beside)), [len(x) // BESIDE.itemsize for x in beside])
            entries = np.frombuffer(b"".join(beside), dtype=BESIDE)
            table = np.bincount(word * 2 * classes + entries["side"], entries["n"], len(beside) * 2 * classes)
            table = table.reshape(len(beside), 2 * classes)
            fit, n = table @ gain, table[:, :classes].sum(axis=1)
            fit[np.arange(len(fit)), [class_of[ending(w)] for w in batch.column(0).to_pylist()]] += np.log(classes)
            best = np.argmax(fit, axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(best.astype(np.int32)), pa.array(n.astype(np.int64))], ["word", "code", "class", "n"]
            )

    return run


def _classed(tables):
    """Turns the units of texts into classes, and sums up what does not depend on their order."""

    def run(batches):
        class_of, count, size, all_words = tables.value
        for batch in _parts(batches):
            r, found = _Runs.of(batch.column(2).to_pylist()), batch.column(3)
            c, n = class_of[r.units].astype("<i4"), count[r.units]
            rare = np.flatnonzero((r.units > 0) & (r.units <= ENDINGS))
            text = np.repeat(np.arange(len(batch)), found.value_lengths().fill_null(0).to_numpy())
            place, of, times = (x.to_numpy() for x in found.flatten().flatten())
            place = rare[np.searchsorted(rare, r.starts)[text] + place]
            c[place], n[place] = of, times
            each = np.ones(len(c), int), (n > 0).astype(int), np.log10((n + 1) / all_words), np.log10((n + 1) / size[c])
            texts = [x.tobytes() for x in np.split(c, r.starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.binary()), *(pa.array(r.sums(x)) for x in each)],
                ["id", "learn", "units", "n_tokens", "n_known", "base", "emission"],
            )

    return run


def score_texts(docs: DataFrame, learn: Column, id: str = "doc_id", text: str = "text", classes: int = CLASSES) -> DataFrame:
    """One row per document: its log10 probability under the model, and under a plain one.

    The model learns from the rows for which ``learn`` is true. Words stand between ASCII
    white space, A-Z in lower case. ``n_tokens`` counts the words and the end, ``n_known``
    those that occur in the learned texts, whose tokens number ``train_tokens``.
    ``base_score`` gives each token (its count + 1) / (all tokens + distinct ones + 1), and
    ``score`` is the model's. All words never learned count as one further word, of their
    ending. Null texts count as empty ones, which are an end alone; repeated rows stay
    repeated; with nothing to learn from, all words are equally unknown.
    """
    rows = docs.select(
        F.col(f"`{id}`").alias("id"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
    )
    vocabulary = stored(_counted(rows), "words")
    ends = rows.where("learn").count()
    common = _most_frequent(vocabulary, COMMON)
    words, counts = [r[0] for r in common], np.array([r[1] for r in common], dtype=np.int64)

    tops = np.argsort(-counts, kind="stable")[: UNITS - ENDINGS - 1]
    tops = tops[counts[tops] > 0]
    known = vocabulary.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    all_tokens, all_distinct = known[0] + ends, known[1] + (ends > 0)

    # Codes: 0 the end, then endings of rarer words, then common words.
    unit = np.concatenate([np.arange(ENDINGS + 1), [ending(w) for w in words]]).astype(np.int64)
    unit[ENDINGS + 1 + tops] = ENDINGS + 1 + np.arange(len(tops))
    context = docs.sparkSession.sparkContext
    codes = context.broadcast({w: ENDINGS + 1 + i for i, w in enumerate(words)})

    def encode(batches):
        code = codes.value
        for batch in _parts(batches):
            units, rare = [], []
            for text in batch.column(3).to_pylist():
                found = text.lower().split()
                numbers = list(map(code.get, found))
                if None in numbers:
                    rare.append([w for w, c in zip(found, numbers) if c is None])
                    numbers = [ending(w) if c is None else c for w, c in zip(found, numbers)]
                else:
                    rare.append([])
                units.append(np.array([0, 0, *numbers, 0], dtype="<i4").tobytes())
            columns = [*batch.columns[:3], pa.array(units, pa.binary()), pa.array(rare, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "id", "learn", "units", "rare"])

    kind = rows.schema["id"].dataType.simpleString()
    encoded = rows.select(F.monotonically_increasing_id().alias("row"), "id", "learn", "text").mapInArrow(
        encode, f"row long, id {kind}, learn boolean, units binary, rare array<binary>"
    )
    encoded = stored(encoded, "encoded-texts")
    learned = encoded.where("learn")

    n = ENDINGS + 1 + len(tops)

    def pairs(r: _Runs) -> np.ndarray:
        u = unit[r.units]
        return (u[:-1] * n + u[1:])[r.scored[1:]]

    follows = _summed(learned, pairs, n * n).reshape(n, n)
    of = exchange(follows, classes)
    between = np.zeros((classes, classes))
    np.add.at(between, (of[:, None], of), follows)
    settled = np.zeros(len(unit), dtype=bool)
    settled[0] = settled[ENDINGS + 1 + tops] = True
    first = context.broadcast((of[unit], settled, attraction(between), pa.array(words, pa.binary())))

    # Every learned word that is no unit, with the class that its neighbours make likeliest.
    placed = (
        learned.select("units", "rare")
        .mapInArrow(_neighbours(first, classes), "word binary, code long, beside binary")
        .groupBy("word")
        .agg(F.first("code").alias("code"), F.collect_list("beside").alias("beside"))
        .mapInArrow(_placed(first, classes), "word binary, code long, class int, n long")
    )
    placed = stored(placed, "word-classes")
    class_of, count = of[unit], np.concatenate([[ends], np.zeros(ENDINGS, dtype=np.int64), counts])
    found = placed.where("code IS NOT NULL").select("code", "class").toArrow()
    class_of[found["code"].to_numpy()] = found["class"].to_numpy()

    # In each class, a word has its count and one more; unknown words count as one of each ending.
    size = np.bincount(class_of[settled], count[settled] + 1, classes) + np.bincount(of[1 : ENDINGS + 1], minlength=classes)
    for r in placed.groupBy("class").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        size[r["class"]] += r["n"]
    tables = context.broadcast((class_of, count, size, all_tokens + all_distinct + 1))

    # A text's rarer words are looked up by joining, as no task holds them all.
    rarer = (
        encoded.select("row", F.posexplode("rare").alias("at", "word"))
        .join(placed.where("code IS NULL").select("word", "class", "n"), "word")
        .groupBy("row")
        .agg(F.collect_list(F.struct("at", "class", "n")).alias("found"))
    )
    columns = f"id {kind}, learn boolean, units binary, n_tokens long, n_known long, base double, emission double"
    classed = encoded.drop("rare").join(rarer, "row", "left").select("id", "learn", "units", "found")
    classed = stored(classed.mapInArrow(_classed(tables), columns), "text-classes")

    def triples(r: _Runs) -> np.ndarray:
        c = r.units.astype(np.int64)
        return ((c[:-2] * classes + c[1:-1]) * classes + c[2:])[r.scored[2:]]

    counted = _summed(classed.where("learn"), triples, classes**3)
    moves = context.broadcast(transitions(counted.reshape((classes,) * 3)).ravel())

    def score(batches):
        for batch in _parts(batches):
            r = _Runs.of(batch.column(1).to_pylist())
            c = r.units.astype(np.int64)
            each = np.zeros(len(c))
            each[2:] = moves.value[(c[:-2] * classes + c[1:-1]) * classes + c[2:]]
            total = r.sums(each) + batch.column(5).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *batch.columns[2:5], pa.array(total)], ["id", "n_tokens", "n_known", "base", "score"]
            )

    scored = classed.drop("learn").mapInArrow(score, f"id {kind}, n_tokens long, n_known long, base double, score double")
    return scored.select(
        F.col("id").alias(id),
        "n_tokens",
        "n_known",
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
