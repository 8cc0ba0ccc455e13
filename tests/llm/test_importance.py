"""Weights, scores and ranks are held against a plain count of hashed word runs."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from shiprev.llm import importance, jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


def runs(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    spans = (" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    return len(words), [zlib.crc32(s.encode()) for s in spans]


def expected(docs, target, longest, buckets, percent=10, least=20):
    counts = [[0] * buckets, [0] * buckets]
    for count, texts in zip(counts, ([t for _, t in docs], target)):
        for text in texts:
            for crc in runs(text, longest)[1]:
                count[crc % buckets] += 1
    s, t = map(sum, counts)
    gain = [math.floor(1000 * math.log((b + 1) * (s + buckets) / ((a + 1) * (t + buckets)))) for a, b in zip(*counts)]
    rows = {}
    for i, text in docs:
        n, found = runs(text, longest)
        weight = sum(gain[c % buckets] for c in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    order = sorted((i for i in rows if rows[i][0] >= least), key=lambda i: (-rows[i][3], i))
    rank = {i: n for n, i in enumerate(order[: len(order) * percent // 100], 1)}
    return {i: (*row, rank.get(i)) for i, row in rows.items()}


def made_up_texts(n, seed):
    rng = random.Random(seed)
    for _ in range(n):
        words = rng.choices(["The", "blue", "whale", "é1", "x-y", "12", "ÑÑ", "a\nb", "whale's", "  "], k=rng.randrange(0, 60))
        yield " ".join(words)


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_a_plain_count(spark, longest):
    docs = [*enumerate([*made_up_texts(300, 1), None, "", "whale " * 5000])]
    target = ["the blue whale swims", "A whale.", None]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    gains = importance.learn(rows, spark.createDataFrame([(t,) for t in target], "text string"), longest, buckets=97)
    drawn = importance.draw(importance.with_weights(rows, gains), percent=20)
    got = {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in drawn.collect()}
    assert got == expected(docs, target, longest, 97, percent=20)


def test_words_beyond_the_automaton_are_found_too():
    small, large = importance.Scanner(most=3), importance.Scanner()
    for text in made_up_texts(200, 2):
        want = [zlib.crc32(w.encode()) for w in WORD.findall(text.translate(LOWER))]
        for scanner in (small, large):
            assert (scanner.scan(text.encode()) & 0xFFFFFFFF).tolist() == want


def test_checksums_of_joined_texts():
    rng = random.Random(3)
    parts = [(rng.randbytes(rng.randrange(9)), rng.randbytes(rng.randrange(3000))) for _ in range(100)]
    a, b = (np.array([zlib.crc32(p[i]) for p in parts], dtype=np.uint32) for i in (0, 1))
    joined = importance.joined_crc32(a, b, np.array([len(p[1]) for p in parts]))
    assert joined.tolist() == [zlib.crc32(x + y) for x, y in parts]


def test_odd_rows_and_none(odd_documents):
    gains = importance.learn(odd_documents, odd_documents.limit(0))
    rows = importance.draw(importance.with_weights(odd_documents, gains), percent=100).collect()
    assert len(rows) == 7 and sorted(r["rank"] for r in rows if r["rank"]) == [1]
    none = odd_documents.limit(0)
    assert importance.draw(importance.with_weights(none, importance.learn(none, none))).count() == 0


def test_job_over_tables(spark, scratch):
    docs, target = [*enumerate(made_up_texts(400, 4))], ["the blue whale", "é1 12"]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([*enumerate(target)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in jobs.importance_sample(spark, scratch).collect()}
    assert got == {i: row[1:] for i, row in expected(docs, target, 1, 10_000).items()}
