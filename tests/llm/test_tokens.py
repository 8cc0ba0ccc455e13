import os
import random
import zlib

import numpy as np
import pytest

from shiprev.llm.token_store import EliasFano, read_documents, read_ids, write_tokens
from shiprev.llm.wordpiece import LongestMatch, with_token_counts

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], [3, 3, 900, 901, 10**9], list(range(0, 4000, 7))])
def test_elias_fano_round_trip(values):
    stored = EliasFano.from_bytes(EliasFano.of(np.array(values, dtype=np.int64)).to_bytes())
    assert stored.values().tolist() == values
    assert [stored.select(i) for i in range(len(values))] == values


def test_elias_fano_is_small():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 1500, 10_000))
    assert len(EliasFano.of(ends).to_bytes()) * 8 < 14 * len(ends)


def test_store_holds_the_ids_of_whole_texts(spark, scratch, documents):
    from tokenizers import Tokenizer

    texts = ["Hello world", None, "", "  two  spaces ", "a\n\nb\n c\td", "it's fine<|endoftext|> x", "x" * 3000, "é ö ñ z"]
    texts += [" ".join(random.Random(i).choices(["the", "The,", "of\nA", "zq'x", "12", "***"], k=200)) for i in range(20)]
    path = os.path.join(scratch, "tokens")
    write_tokens(documents(texts).orderBy("text"), path, TOKENIZER)
    got = [tuple(r) for r in read_documents(spark, path).orderBy("start").collect()]
    tokenizer, want, start = Tokenizer.from_file(TOKENIZER), [], 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want


def test_single_documents_are_read_back(spark, scratch, documents):
    from tokenizers import Tokenizer

    texts = [" ".join(random.Random(i).choices(["the", "The,", "of", "zq'x", "12"], k=i % 50)) for i in range(400)]
    path = os.path.join(scratch, "tokens")
    write_tokens(documents([*texts, None]), path, TOKENIZER)
    wanted = [0, 1, 63, 64, 65, 200, 399, 400, 9999, None, 64]
    got = {r.doc_id: r.ids for r in read_ids(spark, path, spark.createDataFrame([(i,) for i in wanted], "doc_id long")).collect()}
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert got == {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in enumerate([*texts, ""]) if i in wanted}


def test_store_of_odd_rows_and_none(spark, scratch, odd_documents):
    write_tokens(odd_documents, os.path.join(scratch, "a"), TOKENIZER)
    rows = read_documents(spark, os.path.join(scratch, "a")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 1, 2, 3, 4, 5]
    assert [r.n_tokens for r in rows][3:5] == [1, 1]
    write_tokens(odd_documents.limit(0), os.path.join(scratch, "b"), TOKENIZER)
    assert read_documents(spark, os.path.join(scratch, "b")).count() == 0


def greedy(word, pieces):
    n = at = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
        if end is None:
            return 1
        at, n = end, n + 1
    return n


def test_longest_match_equals_greedy_search():
    rng = random.Random(5)
    for _ in range(60):
        pieces = {"".join(rng.choices("abcd", k=rng.randrange(1, 6))) for _ in range(15)}
        matcher = LongestMatch(pieces)
        for _ in range(60):
            word = "".join(rng.choices("abcd", k=rng.randrange(0, 14)))
            assert matcher.count(word) == greedy(word, pieces)


def test_token_counts_of_texts(spark, documents, odd_documents):
    pieces = ["_", "a", "b", "_ab", "bb"]
    rows = with_token_counts(documents(["ab abb  b", None, "ab x"]), pieces, "_").orderBy("doc_id").collect()
    assert [(r.n_words, r.n_tokens) for r in rows] == [(3, 5), (0, 0), (2, 2)]
    assert with_token_counts(odd_documents, pieces).count() == 7
    assert with_token_counts(odd_documents.limit(0), pieces).count() == 0
