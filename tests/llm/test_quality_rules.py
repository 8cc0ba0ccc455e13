import random

from shiprev.llm.quality_rules import judge, measures, repeats


def brute_force(words, size=8):
    places = {}
    for i in range(len(words) - size + 1):
        places.setdefault(tuple(words[i : i + size]), []).append(i)
    return len({j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + size)})


def test_repeated_words_equal_brute_force():
    rng = random.Random(8)
    for _ in range(300):
        words = [rng.choice(b"abc").to_bytes() for _ in range(rng.randrange(0, 60))]
        words += words[: rng.randrange(0, 20)]
        assert repeats(words)[0] == brute_force(words)
    assert repeats([b"a", b"b", b"b", b"b"]) == (0, 2)


def test_measures_of_a_text():
    text = "Éa b*\n\nx y <b>\nÉa b*\n \n".encode()
    assert measures(text) == (6, 14, 4, 1, 0, 0, 3)


def test_texts_far_outside_their_group_fail(spark, documents):
    rng = random.Random(9)
    say = lambda n, mark="": " ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(10**4)}{mark}" for _ in range(n))
    texts = [say(60) for _ in range(300)] + [say(60, "***"), say(10), " ".join(["same"] * 40), say(60) + " #1"]
    for least in (200, 10_000):  # by source, and by the whole corpus
        rows = judge(documents(texts), least_texts=least).orderBy("doc_id").collect()
        assert [r.kept for r in rows] == [True] * 300 + [False, False, False, True]
        assert [r.base_failed for r in rows[300:]] == [False, True, True, False]
        assert "symbols" in rows[300].failed


def test_odd_rows_and_empty_table(odd_documents):
    rows = judge(odd_documents).collect()
    assert len(rows) == 7 and all(r.base_failed and not r.kept for r in rows if r.doc_id != 5)
    assert judge(odd_documents.limit(0)).count() == 0
