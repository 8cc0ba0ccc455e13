import random
import re

import pytest

from shiprev.llm.decontaminate import contamination, without_contaminated

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force(docs, items, size=13):
    """(n_words, n_hit, items) of each text by comparing every window at every place."""
    cut = lambda t: WORD.findall((t or "").encode().lower())
    windows = {}
    for item, text in items:
        w = cut(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    out = []
    for text in docs:
        w, hit, found = cut(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids
        out.append((len(w), len(hit), sorted(found)))
    return out


@pytest.mark.parametrize("broadcast_words", [0, 1_000_000])
def test_equals_brute_force(spark, documents, broadcast_words):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(12)] + ["é", "Étude", "The", "a"]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, say(rng.choice([1, 3, 12, 13, 14, 30]))) for i in range(12)] + [(50, None), (51, "--")]
    texts = [say(rng.randrange(0, 60)) for _ in range(30)]
    texts += [f"{say(5)}, {items[i][1].upper()}! {say(8)} {items[(i + 1) % 12][1]}" for i in range(12)]
    table = spark.createDataFrame(items + items[:2], "item_id long, text string")
    got = contamination(documents(texts), table, broadcast_words=broadcast_words).collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in sorted(got)] == brute_force(texts, items)
    assert all(r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) for r in got)


def test_odd_rows_and_empty_tables(spark, odd_documents):
    items = spark.createDataFrame([(1, "short"), (None, "id at all")], "item_id long, text string")
    rows = contamination(odd_documents, items).collect()
    assert sorted((r.doc_id or 0, r.n_hit, len(r["items"])) for r in rows) == [
        (0, 3, 0), (1, 1, 1), (1, 1, 1), (2, 0, 0), (3, 0, 0), (4, 0, 0), (5, 0, 0),
    ]
    kept = without_contaminated(odd_documents, items)
    assert kept.columns == odd_documents.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert contamination(odd_documents.limit(0), items).count() == 0
    assert {r.n_hit for r in contamination(odd_documents, items.limit(0)).collect()} == {0}
