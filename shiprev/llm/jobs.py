"""One job per operator over the tables of a folder: ``job(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprev.llm import (
    brown,
    decontaminate,
    importance,
    mixing,
    quality_net,
    quality_rules,
    sentence_pieces,
    simhash,
    token_store,
    toxicity,
    whitening,
    wordpiece,
)
from shiprev.llm.labelled import labelled_sample
from shiprev.storage import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies that it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, radius=4)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words inside benchmark passages and a digest of their items."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def token_store_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes the token ids of all documents and returns each document's place in the store.

    ``tokenizer`` defaults to the byte-level BPE in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = fresh_folder(spark, "tokens")
    token_store.write_tokens(_table(spark, folder, "documents"), path, tokenizer)
    return token_store.read_documents(spark, path)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that the mix of sources takes of it."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def token_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document with its words and its greedy word pieces.

    ``model`` is a SentencePiece model whose pieces are the vocabulary; it defaults to the
    one in the folder that TOKENIZER_DIR names.
    """
    from sentencepiece import SentencePieceProcessor

    read = SentencePieceProcessor(model_file=model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [read.id_to_piece(i) for i in range(read.get_piece_size()) if not (read.is_control(i) or read.is_byte(i))]
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return wordpiece.with_token_counts(docs, pieces, word_start="▁")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality counts and whether the adaptive rules keep it."""
    judged = quality_rules.judge(_table(spark, folder, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", F.array_join("failed", ",").alias("failed"))


def _remainder(id: str, parts: int) -> Column:
    """A fixed split of documents into ``parts`` by the checksum of their ids."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % parts


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Every document's toxicity; labels of the held-out third are not learned from."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    examples = labelled_sample(docs, labels, "toxic", _remainder("doc_id", 3) != 1, toxicity.SAMPLE)
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), toxicity.learn(examples))
    return scored.select(
        "doc_id",
        (_remainder("doc_id", 3) == 1).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
        "evidence",
    )


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Every document's quality; labels of the held-out quarter are not learned from."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    examples = labelled_sample(docs, labels, "quality", _remainder("doc_id", 4) != 2, quality_net.SAMPLE)
    rows = examples.orderBy("doc_id", "quality").collect()
    weights = quality_net.train([(r["text"] or "").encode() for r in rows], [r["quality"] for r in rows])
    scored = quality_net.with_quality(docs.select("doc_id", "text"), weights)
    return scored.select(
        "doc_id",
        (_remainder("doc_id", 4) == 2).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= threshold).cast("int").alias("predicted"),
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a class-based model of six sevenths of them."""
    held_out = _remainder("doc_id", 7) == 2
    scored = brown.score_texts(_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark items, and the rank of the tenth that is drawn."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    gains = importance.learn(docs, _table(spark, folder, "benchmark"))
    drawn = importance.draw(importance.with_weights(docs, gains))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def piece_ids(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to.

    ``model`` defaults to the one in the folder that TOKENIZER_DIR names.
    """
    pieces = sentence_pieces.Pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = sentence_pieces.with_piece_ids(docs, pieces, decoded="decoded")
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest whitened components of every usable embedding, a row each.

    ``deviation`` is null where it exceeds 64 bits.
    """
    found = whitening.whitened_components(_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    columns = ["whitened", "explained", "identity_error"]
    return found.select("vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), *columns)
