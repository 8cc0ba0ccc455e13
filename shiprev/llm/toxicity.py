"""Toxicity of a text by the votes of its nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over all their terms: words
and the beginnings of longer words, so that other endings of a word still match. Terms that
tell toxic from other examples weigh more, so that an insult counts for more than the words
around it.

The examples lie in blocks of similar ones. A search sums the short lists of rarer terms, and
adds each block's greatest weights of frequent terms. It opens a block only if that bound
reaches the nearest examples found so far.
"""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprev.llm.texts import with_text_columns

#: Labelled texts to learn from, and neighbours that vote, at most.
SAMPLE, NEIGHBOURS = 12_000, 15
#: The rate of toxic examples votes too, with this weight, so that far neighbours decide little.
PRIOR_WEIGHT = 0.5
#: The least distance counted, which bounds the weight of an equal text's vote.
NEAREST = 0.01
#: Letters of a beginning.
BEGINNING = 5
BLOCK = 64
#: Terms whose weights lie in a full table; the others have lists of the examples they are in.
FREQUENT = 1024
#: Texts that are searched together.
TOGETHER = 256
REMEMBERED = 250_000

_WORD = re.compile(r"[^\W_]+")


def terms(token: bytes) -> list[str]:
    """The words in a token, in lower case, and the beginnings of longer ones."""
    words = _WORD.findall(token.decode("utf-8", "replace").lower())
    return words + [w[:BEGINNING] + "*" for w in words if len(w) > BEGINNING]


class BlockMaxIndex:
    """Finds the vectors with the greatest cosine to a query, opening few blocks.

    ``vector``, ``term`` and ``weight`` list the entries of ``n`` vectors of length one.
    """

    def __init__(
        self, vector: np.ndarray, term: np.ndarray, weight: np.ndarray, n: int, n_terms: int,
        block: int = BLOCK, frequent: int = FREQUENT,
    ):
        self.n, self.block = n, block
        self.firsts = np.arange(0, n, block)
        sizes = np.bincount(term, minlength=n_terms)
        self.frequent = np.argsort(-sizes, kind="stable")[:frequent]
        by_term = np.argsort(term, kind="stable").astype(np.int32)
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        vector, self.weights = vector[by_term], weight[by_term].astype(np.float32)
        # Vectors whose greatest frequent term is the same lie together, which keeps bounds tight.
        main, most = np.full(n, len(self.frequent)), np.zeros(n, dtype=np.float32)
        for column, t in enumerate(self.frequent[:BLOCK * 2]):
            x = slice(self.starts[t], self.starts[t + 1])
            more = self.weights[x] > most[vector[x]]
            main[vector[x][more]], most[vector[x][more]] = column, self.weights[x][more]
        self.order = np.argsort(main, kind="stable")
        # Every worker process gets the index, so numbers take as few bytes as they need.
        place = np.empty(n, dtype=np.min_scalar_type(n))
        place[self.order] = np.arange(n)
        self.places = place[vector]

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What a search reads, made where it runs: the frequent terms' columns, their weights,
        the greatest of each block, and the lists of places and weights."""
        column = np.full(len(self.starts) - 1, -1)
        column[self.frequent] = np.arange(len(self.frequent))
        table = np.zeros((self.n, len(self.frequent)), dtype=np.float32)
        for i, t in enumerate(self.frequent):
            x = slice(self.starts[t], self.starts[t + 1])
            table[self.places[x], i] = self.weights[x]
        most = np.maximum.reduceat(table, self.firsts) if self.n else table
        return column, table, most, self.places.astype(np.int64), self.weights

    def search(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[list[tuple[float, int]]]:
        """For each query up to ``k`` pairs of cosine and vector number, nearest first, none at zero.

        A query has the known terms of a vector and their weights; its length is one, or less
        where terms are missing.
        """
        if not self.n:
            return [[] for _ in queries]
        column, table, most, places, weights = self._tables
        scores = np.empty((len(queries), self.n), dtype=np.float32)
        query = np.zeros((len(queries), table.shape[1]), dtype=np.float32)
        for i, (terms, x) in enumerate(queries):
            full = column[terms]
            rarer = full < 0
            query[i, full[~rarer]] = x[~rarer]
            start, end = self.starts[terms[rarer]], self.starts[terms[rarer] + 1]
            lists = [slice(0, 0), *map(slice, start.tolist(), end.tolist())]
            each = np.concatenate([weights[s] for s in lists])
            each *= np.repeat(x[rarer].astype(np.float32), end - start)
            scores[i] = np.bincount(np.concatenate([places[s] for s in lists]), each, self.n)

        bounds = np.maximum.reduceat(scores, self.firsts, axis=1) + query @ most.T
        best = np.zeros((len(queries), k), dtype=np.float32)
        found = np.full((len(queries), k), -1)

        def opened(b: int, rows: np.ndarray) -> None:
            members = slice(self.firsts[b], self.firsts[b] + self.block)
            exact = scores[rows, members] + query[rows] @ table[members].T
            nearer = exact.max(axis=1) > best[rows, 0]
            rows, exact = rows[nearer], exact[nearer]
            all_ = np.hstack([best[rows], exact])
            ids = np.hstack([found[rows], np.broadcast_to(self.order[members], exact.shape)])
            # The least of the nearest comes first, as the bar for the next blocks.
            top = np.argsort(all_, axis=1, kind="stable")[:, -k:]
            best[rows], found[rows] = np.take_along_axis(all_, top, 1), np.take_along_axis(ids, top, 1)

        likeliest = bounds.argmax(axis=1)
        for b in np.unique(likeliest):
            opened(b, np.flatnonzero(likeliest == b))
        bounds[np.arange(len(queries)), likeliest] = 0
        for b in np.argsort(-bounds.max(axis=0), kind="stable"):
            rows = np.flatnonzero((bounds[:, b] > 0) & (bounds[:, b] >= best[:, 0] - 1e-5))
            if len(rows):
                opened(b, rows)
        pairs = (sorted(((s, i) for s, i in zip(*x) if s > 0), key=lambda f: (-f[0], f[1])) for x in zip(best.tolist(), found.tolist()))
        return list(pairs)


class _Keys(dict):
    """The keys of each token's terms, as bytes: 64-bit hashes, which stand for the terms."""

    def __missing__(self, token: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        word = token.strip(b".,;:!?()'\"").lower()
        if word.isalnum():  # one word of plain letters and digits, as most are
            found = xxhash.xxh64_digest(word)
            if len(word) > BEGINNING:
                found += xxhash.xxh64_digest(word[:BEGINNING] + b"*")
        else:
            found = b"".join(xxhash.xxh64_digest(t) for t in terms(token))
        self[token] = found
        return found

    def counts(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The distinct keys of a text in rising order, and how often each occurs."""
        return np.unique(np.frombuffer(b"".join(map(self.__getitem__, text.split())), dtype="<i8"), return_counts=True)


def _telling(toxic: np.ndarray, n: np.ndarray, all_toxic: int, all_: int) -> np.ndarray:
    """How much more each term weighs, that is in ``n`` texts of which ``toxic`` are toxic.

    Grows with the log-likelihood ratio between term and label, beyond what the likeliest
    of so many terms reaches by chance. Terms that do not lean toxic keep their weight.
    """

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))

    rate = n / all_
    ratio = 2 * (
        part(toxic, rate * all_toxic)
        + part(n - toxic, rate * (all_ - all_toxic))
        + part(all_toxic - toxic, (1 - rate) * all_toxic)
        + part((all_ - all_toxic) - (n - toxic), (1 - rate) * (all_ - all_toxic))
    )
    chance = 2 * np.log(max(1, len(n)))
    return np.sqrt(1 + np.where(toxic > rate * all_toxic, np.maximum(0, ratio - chance), 0))


class Votes:
    """Scores texts by the labels of their nearest examples.

    ``sizes`` tells how many of the ``keys`` and ``counts`` of terms belong to each example.
    """

    def __init__(self, ids: list[int], labels: list[int], sizes: np.ndarray, keys: np.ndarray, counts: np.ndarray):
        self.ids, self.labels = ids, labels
        self.otherwise = sum(labels) / len(labels) if labels else 0.5
        # Numbers the terms in little more memory than the keys themselves take.
        order = np.argsort(keys, kind="stable").astype(np.int32)
        ranked = keys[order]
        new = np.diff(ranked, prepend=ranked[:1] - 1) != 0
        self.keys, n = ranked[new], np.diff(np.flatnonzero(np.append(new, True)))
        del ranked, keys
        term = np.empty(len(order), dtype=np.int32)
        term[order] = np.cumsum(new, dtype=np.int32) - 1
        del order, new
        example = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        toxic = np.bincount(term, np.array(labels, dtype=np.float64)[example], len(n))
        self.weight = np.log(1 + len(ids) / n) * _telling(toxic, n, sum(labels), max(1, len(ids)))
        #: A term in no example weighs as much as one in a single example.
        self.unseen = np.log(1 + len(ids))
        x = (1 + np.log(counts, dtype=np.float32)) * self.weight.astype(np.float32)[term]
        x /= np.sqrt(np.bincount(example, x * x, len(ids))).astype(np.float32)[example]
        self.index = BlockMaxIndex(example, term, x, len(ids), len(n))

    @cached_property
    def terms(self) -> _Keys:
        """The keys of tokens met so far, shared by the tasks that a worker process runs in turn."""
        return _Keys()

    def _query(self, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        x = 1 + np.log(counts)
        x[known] *= self.weight[at[known]]
        x[~known] *= self.unseen
        return at[known], x[known] / (np.sqrt(x @ x) or 1)

    def score(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[float, list[tuple[float, int]]]]:
        """The toxicity of each text, given the keys and counts of its terms, and its nearest examples."""
        scored = []
        for near in self.index.search([self._query(*t) for t in texts], NEIGHBOURS):
            # Similarity over distance, so that a near copy outvotes many texts that share little.
            votes = [(s / max(1 - s, NEAREST), self.labels[i]) for s, i in near]
            toxic = sum(v * label for v, label in votes)
            scored.append(((toxic + PRIOR_WEIGHT * self.otherwise) / (sum(v for v, _ in votes) + PRIOR_WEIGHT), near))
        return scored


def learn(examples: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic") -> Votes:
    """The index over all terms of a bounded sample of labelled texts.

    Texts with the same label and the same set of terms count as one example, so that a text
    sent a thousand times does not make its own words telling.
    """

    def prepare():
        keys = _Keys()

        def compute(texts: list[bytes]):
            found = [keys.counts(t) for t in texts]
            columns = [k.tobytes() for k, _ in found], [n.astype("<i4").tobytes() for _, n in found]
            return *columns, [xxhash.xxh64_intdigest(k) >> 1 for k in columns[0]]

        return compute

    rows = examples.select(*[F.col(f"`{c}`").alias(a) for c, a in ((id, "id"), (label, "label"), (text, "text"))])
    rows = with_text_columns(rows, "keys binary, counts binary, signature long", prepare)
    rows = rows.groupBy("signature", "label").agg(F.min(F.struct("id", "keys", "counts")).alias("r"))
    # Few large columns: the terms of all examples come as bytes, never as a list per example.
    found = rows.orderBy("signature", "label").select("label", "r.*").toArrow()
    ids, labels = found["id"].to_pylist(), found["label"].to_pylist()
    sizes = np.array([len(n) // 4 for n in found["counts"].to_pylist()], dtype=np.int64)
    columns = [found[c] for c in ("keys", "counts")]
    del found
    # Each column is let go as soon as its numbers are taken from it.
    return Votes(ids, labels, sizes, *(np.frombuffer(b"".join(columns.pop(0).to_pylist()), t) for t in ("<i8", "<i4")))


def with_toxicity(docs: DataFrame, votes: Votes, text: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1 and ``evidence``, the examples that speak for it.

    ``evidence`` lists the ids and similarities of up to three toxic examples among the
    nearest; a text that is rather not toxic has none. A text without any term of the
    examples, such as a null or empty one, gets the rate of toxic examples. Columns of those
    names are replaced, others kept, rows neither merged nor dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(votes)

    def prepare():
        votes, keys = shared.value, shared.value.terms

        def compute(texts: list[bytes]):
            # Copies of a text are searched once.
            distinct, found = list(dict.fromkeys(texts)), {}
            for start in range(0, len(distinct), TOGETHER):
                some = distinct[start : start + TOGETHER]
                for text, (score, near) in zip(some, votes.score([keys.counts(t) for t in some])):
                    toxic = [{"id": votes.ids[i], "similarity": s} for s, i in near if votes.labels[i]]
                    found[text] = score, toxic[:3] if score >= 0.5 else []
            return [[found[t][i] for t in texts] for i in (0, 1)]

        return compute

    fields = "toxicity double, evidence array<struct<id: long, similarity: double>>"
    return with_text_columns(docs, fields, prepare, text, keep_text)
