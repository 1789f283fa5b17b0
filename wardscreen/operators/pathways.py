"""The ways that patients take through care units, and how often each leads on to the next unit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscreen.functions.exprs import blank_to_null, time_bucket
from wardscreen.functions.ordering import lag_in_order
from wardscreen.sources.writes import write_and_read

#: Units that the longest pathway has.
LONGEST = 4


def ward_pathways(transfers: DataFrame, folder: str, longest: int = LONGEST) -> DataFrame:
    """Every run of 2 to ``longest`` successive care units, with the admissions that passed through it.

    ``passages`` counts how often patients took the pathway, ``next_share`` is the share of those who came through all
    but its last unit and went on to that one next. Movements within a unit count as one stay; rows without an
    admission, a unit or an arrival are passed over. Each arrival carries the few units before it, handed on from one
    arrival to the next, so no admission is gathered in one place. Intermediate tables go to ``folder``.
    """
    admission, order, bucket = ["subject_id", "hadm_id"], [F.col("intime"), F.col("transfer_id")], time_bucket("intime")
    moves = transfers.select(*admission, "transfer_id", "intime", blank_to_null("careunit").alias("unit")).where(
        "hadm_id is not null and intime is not null and unit is not null").distinct()
    arrivals = lag_in_order(moves, admission, order, ["unit"], bucket).where("prev_unit is null or prev_unit <> unit")
    arrivals = write_and_read(arrivals.withColumn("path", F.array_compact(F.array("prev_unit", "unit"))).drop("prev_unit"),
                              f"{folder}/arrivals-2")
    for length in range(3, longest + 1):
        path = F.concat(F.coalesce("prev_path", F.array().cast("array<string>")), F.array("unit"))
        handed_on = lag_in_order(arrivals, admission, order, ["path"], bucket)
        arrivals = write_and_read(handed_on.withColumn("path", F.slice(path, -F.least(F.size(path), F.lit(length)), length))
                                  .drop("prev_path"), f"{folder}/arrivals-{length}")
    ends = F.transform(F.sequence(F.lit(1), F.size("path")), lambda n: F.slice("path", -n, n))
    taken = arrivals.select(*admission, F.explode(ends).alias("pathway")).groupBy("pathway", *admission).count()
    counts = write_and_read(taken.groupBy("pathway").agg(F.count(F.lit(1)).alias("admissions"), F.sum("count").alias("passages")),
                            f"{folder}/counts")
    begun = counts.select(F.col("pathway").alias("beginning"), F.col("passages").alias("begun"))
    units = F.size("pathway")
    return counts.where(units > 1).withColumn("beginning", F.slice("pathway", 1, units - 1)).join(begun, "beginning").select(
        "pathway", units.alias("units"), "admissions", "passages", (F.col("passages") / F.col("begun")).alias("next_share"))
