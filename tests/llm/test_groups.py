import random

import numpy as np
import pytest

from shiprev.llm import simhash, texts
from shiprev.llm.groups import connected


def roots(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def test_connected_equals_union_find(spark):
    rng = random.Random(1)
    pairs = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 140)]
    pairs += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    pairs += [(b, a) for a, b in pairs[:20]]
    got = {r.node: r.root for r in connected(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {x: r for x, r in roots(pairs).items() if x != r}


def test_connected_without_links(spark):
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_some_mask_avoids_any_differing_positions():
    masks, rng = simhash.covering_masks(4), random.Random(2)
    assert len(masks) == 31
    for _ in range(3000):
        differing = sum(1 << i for i in rng.sample(range(64), rng.randrange(1, 5)))
        assert any(m & differing == 0 for m in masks)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    import xxhash

    words = b"one Two three four five six".lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint(b"one Two  three\nfour five six") == want
    assert simhash.fingerprint(b"one") == xxhash.xxh64_intdigest(b"one", 42)
    assert simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("crowded", [2, 4096])
def test_links_connect_what_brute_force_connects(spark, crowded):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(60)]
    for v in values[:10]:  # chains and clusters of close values
        for _ in range(12):
            v ^= sum(1 << i for i in rng.sample(range(64), rng.randrange(1, 6)))
            values.append(v)
    values = [int(np.uint64(v).astype(np.int64)) for v in set(values)]
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4
    want = roots([(a, b) for a in values for b in values if a <= b and near(a, b)])
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [tuple(r) for r in simhash.fingerprint_links(table, 4, crowded).collect()]
    assert all(near(a, b) for a, b in links)
    got = roots(links + [(v, v) for v in values])
    assert got == want


def test_one_of_each_group_stays(spark, documents):
    text = " ".join(f"word{i}" for i in range(300))
    docs = documents([text, "something else entirely and more", text + " end", text, None, ""])
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4]


def test_odd_rows_and_empty_table(spark, odd_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    assert len(rows) == 7
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in rows}
    assert found[2] == found[3] == found[4] == ("0" * 16, 2)
    assert simhash.without_near_duplicates(odd_documents).count() == 3
    assert simhash.near_duplicates(odd_documents.limit(0)).count() == 0


def test_long_texts_come_in_small_batches(spark, monkeypatch):
    """One batch of all long texts would take an executor's memory several times over."""
    most, fingerprinted = 2 * texts.BATCH_BYTES, simhash.with_fingerprints

    def bounded(batches):
        for batch in batches:
            assert batch.nbytes <= most, f"{batch.nbytes} bytes in a batch"
            yield batch

    monkeypatch.setattr(
        simhash, "with_fingerprints", lambda rows, *args: fingerprinted(rows.mapInArrow(bounded, rows.schema), *args)
    )
    docs = spark.range(200).coalesce(1).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 20000) AS text")
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    assert simhash.near_duplicates(docs).count() == 200
    assert spark.conf.get(key, None) == before
