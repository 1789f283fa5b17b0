"""Chat logs that save a conversation again after every turn, reduced to the longest copies.

Each turn gets a rolling hash of the conversation before it. A conversation whose whole hash is such a
beginning of another is a snapshot of it and is dropped by an anti-join; what remains is rendered.

Beginnings are found on hashes alone. Texts travel once, when the remaining conversations are rendered, and
neither step gathers a conversation in one task: long ones are worked on, and rendered, in parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscreen.functions.ordering import running_in_order
from wardscreen.session import run_folder
from wardscreen.sources.writes import write_and_read

#: Turn numbers that one part of a conversation spans.
PART_TURNS = 4_096


def _said(turns: DataFrame) -> DataFrame:
    """Turns without nulls, with two hashes of what was said and the part that they belong to."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    turns = turns.where("conv_id is not null").select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), role, text)
    part = F.floor(F.greatest("turn", F.lit(0)) / PART_TURNS)
    return turns.withColumns({"part": part, "said": F.xxhash64("role", "text"),
                              "again": F.xxhash64("text", "role", F.lit(1))})


def _maximal(marks: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, copies)`` of the conversations that begin no longer one.

    ``marks`` has two hashes ``a`` and ``b`` for each turn that depend on its place ``at``; a stretch of turns
    has their exclusive or.
    """
    whole = marks.groupBy("conv_id").agg(F.count("*").alias("at"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    whole = whole.groupBy("at", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    up_to = running_in_order(marks, ["conv_id"], [F.col("at")], F.col("part"),
                             {"up_to_a": F.col("a"), "up_to_b": F.col("b")}, F.bit_xor)
    beginnings = up_to.where("at > 1").select(
        (F.col("at") - 1).alias("at"), F.col("up_to_a").bitwiseXOR(F.col("a")).alias("a"),
        F.col("up_to_b").bitwiseXOR(F.col("b")).alias("b")).distinct()
    return whole.join(beginnings, ["at", "a", "b"], "left_anti").select("conv_id", F.col("at").alias("n_turns"), "copies")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, part, n_turns, copies, text)`` of every conversation that is no beginning of a longer one.

    Of equal conversations the smallest ``conv_id`` stays, and ``copies`` counts them. Turns follow
    ``turn``, a null counting as -1, then a hash of role and text where it ties; exact repeats of a turn and
    rows without ``conv_id`` are ignored, and a null role or text counts as empty. Each turn is rendered as
    ``<|role|>``, its text and ``<|end|>`` on lines of their own. A conversation has one row for every 4096
    turn numbers, told apart by ``part``; nearly all have a single one.
    """
    turns = _said(turns)
    marks = turns.select("conv_id", "part", "turn", "said", "again").distinct()
    marks = running_in_order(marks, ["conv_id"], [F.col("turn"), F.col("said"), F.col("again")], F.col("part"),
                             {"at": F.lit(1).cast("long")})
    marks = write_and_read(marks.select("conv_id", "part", "at", F.xxhash64("at", "said").alias("a"),
                                        F.xxhash64("again", "at").alias("b")),
                           run_folder(turns.sparkSession, "conversations"))
    parts = marks.select("conv_id", "part").distinct().join(_maximal(marks), "conv_id")
    said = F.sort_array(F.collect_set(F.struct("turn", "said", "again", "role", "text")))
    rendered = turns.join(parts, ["conv_id", "part"]).groupBy("conv_id", "part", "n_turns", "copies").agg(said.alias("t"))
    lines = F.transform("t", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>")))
    return rendered.select("conv_id", "part", "n_turns", "copies", F.array_join(lines, "\n").alias("text"))
