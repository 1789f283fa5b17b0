"""Spellings of drug names grouped by drug, so that drugs can be counted rather than ways to write them.

Two names that differ by one letter added, left out, replaced or moved are equal once the right letter is left out of
each. Every name is therefore filed under itself and itself less each letter, and names meet where they share an
entry. No pairs are compared: each entry only has to know its commonest name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscreen.functions.exprs import WHITE_SPACE_CLASS, blank_to_null
from wardscreen.sources.writes import write_and_read

#: Shorter names differ by a letter for good reasons.
MIN_LETTERS = 6
#: How many times as common a name must be to count as the right spelling of another.
TIMES_AS_COMMON = 5


def spellings(prescriptions: DataFrame) -> DataFrame:
    """``(spelling, orders)``: drug names in lower case with single blanks, and how many orders have each."""
    name = F.lower(F.regexp_replace(blank_to_null("drug"), f"{WHITE_SPACE_CLASS}+", " "))
    named = prescriptions.select(name.alias("spelling")).where("spelling is not null")
    return named.groupBy("spelling").agg(F.count("*").alias("orders"))


def _filed(names: DataFrame) -> DataFrame:
    """Names with the entries that they are filed under. Names with other numbers in them never share one."""
    digits = F.regexp_replace("spelling", "[^0-9]+", " ")
    less_one = F.transform(F.sequence(F.lit(1), F.length("spelling")), lambda i: F.xxhash64(digits, F.concat(
        F.substring("spelling", F.lit(1), i - 1), F.substring("spelling", i + 1, F.length("spelling")))))
    itself = F.array(F.xxhash64(digits, "spelling"))
    long_enough = F.length(F.regexp_replace("spelling", r"\P{L}+", "")) >= MIN_LETTERS
    return names.withColumn("entry", F.explode(F.when(long_enough, F.array_union(itself, less_one)).otherwise(itself)))


def drug_name_groups(prescriptions: DataFrame, folder: str) -> DataFrame:
    """``(spelling, drug, orders)`` for every spelling of a drug name.

    ``drug`` is the commonest name that is a letter away, if it has at least five times as many orders, or the
    one that this name itself is taken for; otherwise it is the spelling. Null and blank names are left out.
    Intermediate tables go to ``folder``.
    """
    names = write_and_read(spellings(prescriptions), f"{folder}/spellings")
    filed = _filed(names)
    commonest = filed.groupBy("entry").agg(F.max(F.struct("orders", "spelling")).alias("other"))
    nearest = filed.join(commonest, "entry").groupBy("spelling", "orders").agg(F.max("other").alias("other"))
    right = F.when(F.col("other.orders") >= TIMES_AS_COMMON * F.col("orders"), F.col("other.spelling"))
    groups = write_and_read(nearest.select("spelling", "orders", F.coalesce(right, "spelling").alias("drug")), f"{folder}/0")
    step, moving = 0, True
    while moving:  # each name taken for another is far rarer than it, so chains are short
        step += 1
        further = groups.select(F.col("spelling").alias("drug"), F.col("drug").alias("further"))
        found = write_and_read(groups.join(further, "drug"), f"{folder}/{step}")
        moving = not found.where("further != drug").isEmpty()
        groups = found.select("spelling", "orders", F.col("further").alias("drug"))
    return groups.select("spelling", "drug", "orders")
