"""From raw documents to packed training sequences: five stages, each written before the next reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscreen.llm import language_id, ngram_join, packing, quality, suffix_dedup
from wardscreen.llm.identity import one_row_per_document
from wardscreen.session import run_folder
from wardscreen.sources.tables import read_table
from wardscreen.sources.writes import write_and_read

#: The quality score that a document must reach to stay.
GOOD = 0.3


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the compression classifier, fitted on the labelled ones, does not reject."""
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return quality.good_documents(docs, model, GOOD)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with.

    A quarter of the labelled documents is held out of the fit, to set the margin that a document of any size must reach.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.documents_in_known_languages(docs, model, language_id.least_margins(docs.where(held_out), model))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every component of near copies; a repeated id gives one row."""
    docs = one_row_per_document(docs)
    kept = ngram_join.similar_documents(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, less the passages of 100 bytes or more that an earlier one has.

    A repeated id gives one row.
    """
    docs = one_row_per_document(docs)
    kept = suffix_dedup.without_repeats(docs, characters=True).select("doc_id", F.decode("kept", "UTF-8").alias("text"))
    rest = docs.select([c for c in docs.columns if c not in ("text", "n_chars")])
    texts = rest.join(kept, "doc_id").withColumn("n_chars", F.length("text").cast("long"))
    return texts.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document's ids stand in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the packed pieces."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs
