"""Search in what was said: interviews ranked by how well they match a list of words.

An inverted index holds every word of every interview with the number of times it was said, in the order of the words.
A search reads only the files and row groups that its words stand in, however many searches share the index. Interviews
are ranked by BM25: rare words count more, and repeats count less and less, the more so in long interviews.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscreen.functions.ordering import number_in_order
from wardscreen.session import ship_package

#: How soon repeats of a word stop counting, and how much an interview's length matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Letters, the marks that combine with them, and digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def plain_text(text: str | None) -> str:
    """Text in lower case, with accents as one character with their letter however they were typed."""
    return unicodedata.normalize("NFC", text or "").lower()


def _plain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([plain_text(t) for t in batch.column("text").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("interview_id"), texts], names=["interview_id", "text"])


def index_interviews(utterances: DataFrame, folder: str) -> None:
    """Write the index of ``utterances`` (``interview_id``, ``text``) to ``folder``.

    ``postings`` has a row for each word of an interview, ``lengths`` one for each interview, also those where nothing
    was said. Repeated rows count each; speakers do not matter.
    """
    ship_package(utterances.sparkSession)
    said = utterances.select("interview_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _plain_batches, "interview_id long, text string")
    words = said.select("interview_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    postings = words.groupBy("word", "interview_id").agg(F.count("*").alias("times"))
    postings.repartitionByRange("word", "interview_id").sortWithinPartitions("word", "interview_id").write.mode(
        "overwrite").parquet(f"{folder}/postings")
    lengths = utterances.sparkSession.read.parquet(f"{folder}/postings").groupBy("interview_id").agg(F.sum("times").alias("words"))
    utterances.select("interview_id").distinct().join(lengths, "interview_id", "left").fillna(0, ["words"]).write.mode(
        "overwrite").parquet(f"{folder}/lengths")


def search_interviews(spark: SparkSession, folder: str, terms: Sequence[str]) -> DataFrame:
    """``(search_rank, interview_id, score, matched_terms)`` of the indexed interviews that hold any of ``terms``.

    A term is a single word and matches whole words; case does not matter, accents do. Equal scores, to six decimals,
    rank by ``interview_id``.
    """
    wanted = sorted({plain_text(t) for t in terms})
    lengths = spark.read.parquet(f"{folder}/lengths")
    every = lengths.agg(F.count("*").alias("n"), F.avg("words").alias("words")).first()
    found = spark.read.parquet(f"{folder}/postings").where(F.col("word").isin(wanted))
    holding = F.broadcast(found.groupBy("word").agg(F.count("*").alias("holding")))  # a row for each term
    rarity = F.log(1 + (every["n"] - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("words") / (every["words"] or 1.0)
    weight = F.col("times") * (SATURATION + 1) / (F.col("times") + SATURATION * length)
    scored = found.join(holding, "word").join(lengths, "interview_id").groupBy("interview_id").agg(
        F.round(F.sum(rarity * weight), 6).alias("score"), F.array_sort(F.collect_list("word")).alias("matched_terms"))
    ranked = number_in_order(scored, [], [-F.col("score"), F.col("interview_id")], bucket=None, name="search_rank")
    return ranked.select(F.col("search_rank").cast("long").alias("search_rank"), "interview_id", "score", "matched_terms")
