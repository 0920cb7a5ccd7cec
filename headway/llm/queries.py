"""The corpus operators applied to a folder of source tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import (
    language,
    mixing,
    ngram_scores,
    packing,
    pieces,
    pivots,
    repeated_passages,
    sanitise,
    signature_tree,
)

VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer file in `folder`, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def read_piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in `folder`, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth vector."""
    return pivots.nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 1024 tokens."""
    return packing.pack_documents(_documents(spark, sf_dir), read_vocabulary())


def private_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where personal data and words that reveal them stand in each document."""
    return sanitise.span_digests(_documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much a mix by source weights takes of each document."""
    return mixing.plan_mix(_documents(spark, sf_dir))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return signature_tree.similar_documents(_documents(spark, sf_dir))


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words found elsewhere too."""
    return repeated_passages.remove_repeated_passages(_documents(spark, sf_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def corpus_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is under an n-gram model of all others."""
    return ngram_scores.score_documents(_documents(spark, sf_dir))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document by a model that never saw a fifth of them."""
    docs = _documents(spark, sf_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = language.fit(docs, ~held_out)
    return language.predict(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def encoded_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check values of all documents encoded to SentencePiece ids and decoded again."""
    return pieces.piece_digests(_documents(spark, sf_dir), read_piece_model())
