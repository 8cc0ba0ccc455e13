"""Piece ids and decoded texts are held against the library that the model is made for."""

import hashlib
import os
import random

import pytest

from shiprev.llm import jobs
from shiprev.llm.sentence_pieces import Encoder, Pieces, decode, with_decoded, with_piece_ids

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces():
    return Pieces(MODEL)


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=MODEL)


def random_texts(n, seed, pieces):
    rng = random.Random(seed)
    letters = ["abcdefgh   ", "=- .\n", "▁ a", "XYZ012+/", "中文字符的 人", "éèéü ñ", "\t\0\x01 a\r", "ﬁ😀　 �", "aaab"]
    for i in range(n):
        chosen = rng.choice(letters) if i % 3 else "".join(letters)
        yield "".join(rng.choices(chosen, k=rng.randrange(50)))
        yield "".join(rng.choices([*pieces.scores], k=rng.randrange(8)))


def test_ids_and_texts_equal_the_library(pieces, library):
    texts = [*random_texts(5000, 1, pieces)]
    want = library.encode(texts)
    assert [i.tolist() for i in Encoder(pieces).encode(texts)] == want
    assert [decode(i, pieces) for i in want] == library.decode(want)
    rng = random.Random(2)
    ids = [[rng.randrange(3, 32_000 if i % 2 else 300) for _ in range(6)] for i in range(5000)]
    assert [decode(i, pieces) for i in ids] == library.decode(ids)


def test_long_unbroken_texts(pieces, library):
    rng = random.Random(3)
    texts = [c * n for c in "a=- \n中d" for n in (15, 999, 20_000)] + ["ab" * 9000, "".join(rng.choices("abcdefghij", k=20_000))]
    texts += [" " * rng.randrange(120) + rng.choice(["", "the", "-"]) + " " * rng.randrange(120) for _ in range(200)]
    assert [i.tolist() for i in Encoder(pieces).encode(texts)] == library.encode(texts)


def test_odd_rows_and_none(odd_documents, pieces):
    rows = with_decoded(with_piece_ids(odd_documents, pieces, decoded="same", keep_text=True), pieces)
    assert rows.columns == [*odd_documents.columns, "ids", "same", "decoded"]
    found = rows.collect()
    assert len(found) == 7 and all(r.decoded == r.same == (r.text or "") for r in found)
    assert with_piece_ids(odd_documents.limit(0), pieces).count() == 0


def test_job_over_tables(spark, scratch, pieces, library):
    texts = [*random_texts(50, 4, pieces), None]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for row in jobs.piece_ids(spark, scratch, MODEL).collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert tuple(row)[1:] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
