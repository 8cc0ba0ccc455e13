"""Token counts by greedy longest match over a vocabulary, in time linear in the text.

The vocabulary is a trie. Where a word cannot go on from a node, its longest pieces so far
are settled: the node's precomputed count says how many pieces that pops, and its failure
link names the node that holds the rest of what was read. No character is read twice and no
piece is ever built.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from shiprev.llm.texts import with_text_columns

#: Words whose counts a task remembers before it starts anew; bounds its memory.
REMEMBERED = 400_000
_CHARS = 0x110000


class LongestMatch:
    """Counts the pieces that greedy longest match cuts a string into."""

    def __init__(self, pieces: Iterable[str]):
        self.next: dict[int, int] = {}
        whole, parents, last = [False], [-1], [0]
        for piece in sorted({p for p in pieces if p}):
            node = 0
            for c in map(ord, piece):
                at = node * _CHARS + c
                if at not in self.next:
                    self.next[at] = len(whole)
                    whole.append(False)
                    parents.append(node)
                    last.append(c)
                node = self.next[at]
            whole[node] = True
        self.fail = [-1] * len(whole)
        self.popped = [0] * len(whole)
        depth = [0] * len(whole)
        for v in range(1, len(whole)):  # parents come before their children
            depth[v] = depth[parents[v]] + 1
        for v in sorted(range(1, len(whole)), key=depth.__getitem__):
            if whole[v]:
                self.fail[v], self.popped[v] = 0, 1
                continue
            at, count = self.fail[parents[v]], self.popped[parents[v]]
            while at >= 0 and at * _CHARS + last[v] not in self.next:
                at, count = self.fail[at], count + self.popped[at]
            if at >= 0:
                self.fail[v], self.popped[v] = self.next[at * _CHARS + last[v]], count

    def count(self, word: str) -> int:
        """Pieces of ``word``; 1, an unknown token, if they cannot cover it; 0 if empty."""
        node = total = 0
        for c in map(ord, word):
            while node * _CHARS + c not in self.next:
                total += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = self.next[node * _CHARS + c]
        while node > 0:
            total += self.popped[node]
            node = self.fail[node]
        return total if node == 0 else 1


class _Remembered(dict):
    def __init__(self, matcher: LongestMatch, start: str):
        self.matcher, self.start = matcher, start

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = self[word] = self.matcher.count(self.start + word.decode("utf-8", "replace"))
        return n


def with_token_counts(
    docs: DataFrame, pieces: Iterable[str], word_start: str = "", text: str = "text", keep_text: bool = False
) -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens`` of each whole text.

    ``pieces`` is the vocabulary, ``word_start`` the mark that pieces at the start of a word
    carry. Words stand between ASCII white space. A word that the pieces cannot cover is one
    unknown token. Null and empty texts have none. Columns of those names are replaced,
    others kept, rows neither merged nor dropped.
    """
    matcher = docs.sparkSession.sparkContext.broadcast(LongestMatch(pieces))

    def prepare():
        tokens = _Remembered(matcher.value, word_start)

        def compute(texts: list[bytes]):
            words = [t.split() for t in texts]
            return [len(w) for w in words], [sum(map(tokens.__getitem__, w)) for w in words]

        return compute

    return with_text_columns(docs, "n_words long, n_tokens long", prepare, text, keep_text)
