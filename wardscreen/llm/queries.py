"""The training-data jobs over a folder of tables, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscreen.llm import (byte_bpe, conversations, embedding_dedup, language_id, ngram_join, packing, quality,
                            piece_bpe, sketches, suffix_dedup, token_alignment, toxicity)
from wardscreen.sources.tables import read_table

#: Scores from which a document counts as toxic, or as good.
TOXIC, GOOD = 0.7, 0.3


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no fit sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def _tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the labelled documents is held out for measuring it."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels.where(~_held_out(3, 1)))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats an earlier 100-byte string, and a digest of what is left."""
    kept = suffix_dedup.without_repeats(read_table(spark, tables_dir, "documents"), length=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of half-edited copies, and how alike they find them."""
    return sketches.edited_fingerprints(read_table(spark, tables_dir, "documents"))


def maximal_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversations that are no beginning of a longer one, rendered for training."""
    return conversations.maximal_conversations(read_table(spark, tables_dir, "conversations"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component of near copies (shared five-word shingles, Jaccard 0.8 or more)."""
    return ngram_join.similar_documents(read_table(spark, tables_dir, "documents"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of what they decode to."""
    return byte_bpe.round_trip(read_table(spark, tables_dir, "documents"), _tokenizer_file("byte_bpe_50k.tiktoken"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links at a cosine of 0.9 or more, and its component."""
    return embedding_dedup.near_duplicates(read_table(spark, tables_dir, "embeddings"), cosine=0.9)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language; a third of the documents is held out for measuring it."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.fit_languages(docs.where(~_held_out(3, 1)))
    return language_id.predict_languages(docs, model).select(
        "doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality; a fifth of the labelled documents is held out for measuring it."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = quality.fit_quality(docs, labels.where(~_held_out(5, 0)))
    return quality.score_quality(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids stand in training sequences of 2048."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), _tokenizer_file("byte_bpe_50k.json"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies align in every document, weighed by the whole corpus."""
    return token_alignment.align_documents(read_table(spark, tables_dir, "documents"),
                                           _tokenizer_file("byte_bpe_50k.tiktoken"), _tokenizer_file("piece_bpe_32k.model"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece token counts of every document, with digests of its ids and of what they decode to."""
    return piece_bpe.round_trip(read_table(spark, tables_dir, "documents"), _tokenizer_file("piece_bpe_32k.model"))
