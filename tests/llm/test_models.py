"""Models are held against exact searches, simple models and held-out labels."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiprev.llm import brown, quality_net, toxicity
from shiprev.llm.brown import exchange, score_texts, transitions


@pytest.mark.parametrize("frequent", [0, 5, 40])
def test_index_finds_the_exact_nearest(frequent):
    rng = random.Random(10)
    unit = lambda v: {t: x / math.sqrt(sum(y * y for y in v.values())) for t, x in v.items()}
    some = lambda most: unit({t: rng.random() + 0.1 for t in rng.sample(range(40), rng.randrange(1, most))})
    vectors = [some(8) for _ in range(500)]
    flat = [np.array(x) for x in zip(*((i, t, x) for i, v in enumerate(vectors) for t, x in v.items()))]
    index = toxicity.BlockMaxIndex(*flat, 500, 40, block=30, frequent=frequent)
    queries = [some(6) for _ in range(100)]
    found = index.search([(np.array([*q]), np.array([*q.values()])) for q in queries], 7)
    for q, near in zip(queries, found):
        exact = [sum(x * v.get(t, 0) for t, x in q.items()) for v in vectors]
        assert [s for s, _ in near] == pytest.approx([s for s in sorted(exact, reverse=True)[:7] if s > 0], abs=1e-6)
        assert [s for s, _ in near] == pytest.approx([exact[i] for _, i in near], abs=1e-6)
    none = np.array([], dtype=int)
    assert index.search([(none, none.astype(float))], 7) == [[]]
    assert toxicity.BlockMaxIndex(none, none, none, 0, 40).search([(none, none)], 3) == [[]]


def made_up(n, seed):
    """Texts made up for the test; every fifth is an insult in one of several endings."""
    rng = random.Random(seed)
    for i in range(n):
        words = [f"{rng.choice('bdgklmn')}{rng.choice('aeiou')}{rng.randrange(300)}" for _ in range(40)]
        if i % 5 == 0:
            words[rng.randrange(40)] = "grumblo" + rng.choice(["", "s", "sky", "st"]) + rng.choice([",", "", "!"])
        yield i, int(i % 5 == 0), " ".join(words)


def test_toxicity_on_held_out_texts(spark, odd_documents):
    votes = toxicity.learn(spark.createDataFrame(list(made_up(400, 1)), "doc_id long, toxic int, text string"))
    held_out = spark.createDataFrame(list(made_up(200, 2)), "doc_id long, toxic int, text string")
    rows = toxicity.with_toxicity(held_out, votes).collect()
    assert all((r.toxicity >= 0.7) == bool(r.toxic) and 0 <= r.toxicity <= 1 for r in rows)
    assert all(bool(r.evidence) == bool(r.toxic) for r in rows)
    assert toxicity.with_toxicity(odd_documents, votes, keep_text=True).columns == [*odd_documents.columns, "toxicity", "evidence"]
    untaught = toxicity.learn(held_out.limit(0))
    assert {r.toxicity for r in toxicity.with_toxicity(odd_documents, untaught).collect()} == {0.5}


def test_examples_that_share_frequent_words_all_count(spark):
    # Made up for the test: one insult in each fifth text, among words that all texts hold.
    shared = " ".join(f"common{i}" for i in range(50))
    rows = [(i, int(i % 5 == 0), f"{shared} own{i}" + " grumblo" * (i % 5 == 0)) for i in range(100)]
    votes = toxicity.learn(spark.createDataFrame([*rows, (100, 0, rows[0][2])], "doc_id long, toxic int, text string"))
    texts = spark.createDataFrame([(0, f"{shared} grumblo"), (1, shared)], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.with_toxicity(texts, votes).collect()}
    assert found[0].toxicity >= 0.7 > 0.3 > found[1].toxicity
    assert sorted(i for i, label in zip(votes.ids, votes.labels) if label) == list(range(0, 100, 5))


def test_all_words_count_for_toxicity(spark):
    votes = toxicity.learn(spark.createDataFrame(list(made_up(400, 1)), "doc_id long, toxic int, text string"))
    rare = [(i, y, t.replace("grumblo", "snarfle") if i == 5 else t) for i, y, t in made_up(400, 1)]
    taught = toxicity.learn(spark.createDataFrame(rare, "doc_id long, toxic int, text string"))
    # Made up for the test: a near copy of the only example with its insult, and a long text with one.
    copy = rare[5][2].rsplit(" ", 2)[0] + " and more"
    long = " ".join(f"word{i}" for i in range(50_000)) + " grumblo"
    rows = toxicity.with_toxicity(spark.createDataFrame([(copy,)], "text string"), taught).collect()
    assert rows[0].toxicity >= 0.7 and rows[0].evidence[0].id == 5
    rows = toxicity.with_toxicity(spark.createDataFrame([(long,)], "text string"), votes).collect()
    assert rows[0].toxicity < 0.7


def test_chunks_cover_the_whole_text():
    for n in (0, 1, 511, 512, 513, 992, 993, 5000):
        text = bytes(random.Random(n).randrange(1, 256) for _ in range(n))
        cut = quality_net.chunks(text)
        step = quality_net.CHUNK - quality_net.OVERLAP
        assert b"".join(c[:step].tobytes() for c in cut[:-1]) + cut[-1].tobytes().rstrip(b"\0") == text.rstrip(b"\0")


def test_gradients_equal_differences():
    texts, y = [b"some text, once", bytes(random.Random(1).choices(b"abc de", k=1700)), b"AB!! CD"], np.array([1, 0, 1], dtype=np.float32)
    w = quality_net.train(texts, [1, 0, 1], passes=2)
    grads = quality_net._gradients(texts, y, w)
    loss = lambda: -np.mean(np.log(np.where(y == 1, p := quality_net.predict(texts, w), 1 - p)))
    for name in ("filters", "hidden", "out", "filter_bias"):
        at = np.unravel_index(np.argmax(np.abs(grads[name])), grads[name].shape)
        w[name][at] += 0.01
        up = loss()
        w[name][at] -= 0.02
        assert (up - loss()) / 0.02 == pytest.approx(grads[name][at], rel=0.1, abs=1e-3)
        w[name][at] += 0.01


def test_quality_on_held_out_texts(spark, odd_documents):
    def texts(n, seed):
        for i, _, t in made_up(n, seed):
            yield (t if i % 3 else " ".join(w + "%%" for w in t.split())).encode(), int(i % 3 > 0)

    w = quality_net.train(*map(list, zip(*texts(400, 3))))
    held_out = list(texts(200, 4))
    score = quality_net.predict([t for t, _ in held_out], w)
    assert np.mean((score >= 0.5) == [y for _, y in held_out]) > 0.97
    rows = quality_net.with_quality(odd_documents, w).collect()
    assert len(rows) == 7 and all(0 <= r.quality <= 1 for r in rows)
    assert quality_net.with_quality(odd_documents.limit(0), w).count() == 0


def test_exchange_finds_words_that_stand_alike():
    pairs = np.random.default_rng(1).poisson(2, (20, 20))
    pairs[:10, 10:] += 50
    pairs[10:, :10] += 50
    of = exchange(pairs, classes=2)
    assert len(set(of[:10])) == len(set(of[10:])) == 1 and of[0] != of[10]


def test_transitions_are_probabilities():
    counts = np.random.default_rng(1).poisson(2, (5, 5, 5)) * (np.arange(5) > 0)
    assert (10 ** transitions(counts)).sum(axis=-1) == pytest.approx(np.ones((5, 5)))


def test_language_model_beats_single_word_counts(spark, documents):
    rng = random.Random(11)
    nouns, verbs = [[f"{k}{i}" for i in range(60)] for k in ("n", "v")]
    texts = [" ".join(rng.choice(nouns if i % 2 else verbs) for i in range(40)) for _ in range(300)] + [None, "", "Neu n1"]
    rows = score_texts(documents(texts), F.col("doc_id") % 5 != 0, classes=4).orderBy("doc_id").collect()
    counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in [*(t or "").lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for r, t in zip(rows, texts):
        tokens = [*(t or "").lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens))
    held_out = [r for r in rows if r.doc_id % 5 == 0]
    assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)


def test_rarer_words_find_their_class_by_their_neighbours(documents, monkeypatch):
    # Only "the", "to", "it" and "be" are clustered first. All others end alike, so their endings tell nothing.
    monkeypatch.setattr(brown, "UNITS", brown.ENDINGS + 5)
    rng = random.Random(3)
    some = lambda frequent, kind: frequent if rng.random() < 0.25 else f"{kind}{rng.randrange(60)}ing"
    texts = [" ".join(f"the {some('it', 'n')} to {some('be', 'v')}" for _ in range(20)) for _ in range(200)]
    found = []
    for common in (brown.COMMON, 4):  # the rarer words are looked up in memory, then by joining
        monkeypatch.setattr(brown, "COMMON", common)
        found.append(score_texts(documents(texts), F.col("doc_id") % 5 != 0, classes=8).orderBy("doc_id").collect())
    # A word of 60, three times in four, against one of 120 in a shared class.
    assert 10 ** (-sum(r.score for r in found[0]) / sum(r.n_tokens for r in found[0])) < 6.8
    for a, b in zip(*found):
        assert a == pytest.approx(b)


def test_language_model_on_odd_rows_and_none(odd_documents):
    assert score_texts(odd_documents, F.col("doc_id") > 1).count() == 7
    assert all(math.isfinite(r.score) for r in score_texts(odd_documents, F.lit(False)).collect())
    assert score_texts(odd_documents.limit(0), F.lit(True)).count() == 0
