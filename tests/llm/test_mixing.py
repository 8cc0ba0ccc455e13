import random

import pytest
from pyspark.sql import functions as F

from shiprev.llm.mixing import apportion, mix, mixed_documents, targets


def test_targets_reshare_what_small_sources_cannot_give():
    assert targets([100, 100, 100], [1, 2, 3]).tolist() == [50, 100, 150]
    got = targets([10, 1000, 190], [3, 2, 1])
    assert got[0] == 30 and got.sum() == pytest.approx(1200) and got[1] == pytest.approx(2 * got[2])
    assert targets([0, 5], [1, 1]).tolist() == [0, 5] and targets([], []).tolist() == []


def highest_quotients(votes, seats, most):
    held = [0] * len(votes)
    for _ in range(seats):
        open_ = [(v / (2 * h + 1), -i) for i, (v, h, m) in enumerate(zip(votes, held, most)) if h < m and v > 0]
        if not open_:
            break
        held[-max(open_)[1]] += 1
    return held


def test_apportion_equals_dealing_seat_by_seat():
    rng = random.Random(6)
    for _ in range(300):
        n = rng.randrange(1, 8)
        case = [rng.randrange(20) for _ in range(n)], rng.randrange(80), [rng.randrange(30) for _ in range(n)]
        assert apportion(*case) == highest_quotients(*case)


@pytest.fixture()
def sources(spark):
    rng, names = random.Random(7), ["a", "b", "b", "b", "b", "b", "c", None]
    rows = [(i, " ".join(["w"] * rng.randrange(0, 120)), names[rng.randrange(8)]) for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_taken_words_meet_the_targets(sources):
    rows = mix(sources).collect()
    assert len(rows) == 600 and all(r.taken <= 3 * r.size for r in rows)
    taken, target = {}, {r.source: r.target for r in rows}
    for r in rows:
        taken[r.source] = taken.get(r.source, 0) + r.taken
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(taken[s] == pytest.approx(target[s], rel=0.02) for s in target)
    again = {r.doc_id: r.taken for r in mix(sources.repartition(7)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_written_mix_holds_the_taken_words(sources):
    words = F.size(F.filter(F.split("text", r"\s+"), lambda w: w != ""))
    got = mixed_documents(sources, shards=4).groupBy("doc_id").agg(F.sum(words).alias("n"), F.max("shard").alias("s"))
    want = {r.doc_id: r.taken for r in mix(sources, shards=4).collect() if r.taken}
    rows = got.collect()
    assert {r.doc_id: r.n for r in rows} == want and {r.s for r in rows} <= set(range(4))


def test_odd_rows_and_empty_table(odd_documents):
    rows = mix(odd_documents).collect()
    assert len(rows) == 7 and all(r.taken == 0 for r in rows if r.doc_id in (2, 3, 4))
    assert mixed_documents(odd_documents).columns == [*[c for c in odd_documents.columns if c != "text"], "text", "shard"]
    assert mix(odd_documents.limit(0)).count() == 0
