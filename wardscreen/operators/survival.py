"""How long patients stay in each care unit, from stays of which some are still open.

An open stay is known to have lasted until its patient was next seen. It counts among those at risk up to that length
and never as ended, so the curve is not pulled down as it would be if open stays lasted 0 hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscreen.functions.exprs import MICROS_PER_HOUR, time_bucket
from wardscreen.functions.ordering import lag_in_order, running_in_order
from wardscreen.sources.writes import write_and_read


def stay_lengths(transfers: DataFrame) -> DataFrame:
    """``(careunit, micros, ended)`` for every stay that lasted: how long, and whether it is over."""
    arrivals = transfers.where("subject_id is not null and intime is not null").select("subject_id", "intime").distinct()
    later = lag_in_order(arrivals, ["subject_id"], [F.col("intime")], ["intime"], time_bucket("intime"), "before_")
    later = later.where("before_intime is not null").select(
        "subject_id", F.col("before_intime").alias("intime"), F.col("intime").alias("seen_again"))
    newest = transfers.agg(F.greatest(F.max("intime"), F.max("outtime"))).first()[0]
    stays = transfers.where("careunit is not null and intime is not null").select("subject_id", "careunit", "intime", "outtime")
    still = stays.where("outtime is null").join(later, ["subject_id", "intime"], "left").select(
        "careunit", "intime", F.coalesce("seen_again", F.lit(newest).cast("timestamp_ntz")).alias("until"), F.lit(0).alias("ended"))
    over = stays.where("outtime is not null").select("careunit", "intime", F.col("outtime").alias("until"), F.lit(1).alias("ended"))
    lengths = over.unionByName(still).select(
        "careunit", F.timestamp_diff("MICROSECOND", "intime", "until").alias("micros"), "ended")
    return lengths.where("micros > 0")


def stay_survival(transfers: DataFrame, folder: str) -> DataFrame:
    """The product-limit curve of each care unit: one row for every length at which a stay ended.

    ``at_risk`` counts the unit's stays of at least ``hours``, ``ended`` those that ended then, and ``staying`` is the
    share of patients who stay longer. Intermediate tables go to ``folder``.
    """
    lengths = write_and_read(stay_lengths(transfers).groupBy("careunit", "micros").agg(
        F.sum("ended").alias("ended"), F.count("*").alias("stays")), f"{folder}/lengths")
    hours = F.col("micros") / F.lit(MICROS_PER_HOUR)
    longest_first = running_in_order(lengths, ["careunit"], [-F.col("micros")], -F.floor(hours), {"at_risk": F.col("stays")})
    steps = write_and_read(longest_first.where("ended > 0"), f"{folder}/steps")
    numbered = running_in_order(steps, ["careunit"], [F.col("micros")], F.floor(hours), {"step": F.lit(1).cast("long")})
    curve = running_in_order(numbered, ["careunit"], [F.col("micros")], F.floor(hours),
                             {"staying": 1 - F.col("ended") / F.col("at_risk")}, F.product)
    return curve.select("careunit", "step", hours.alias("hours"), "at_risk", "ended", "staying")


#: DuckDB over a view named transfers.
STAY_SURVIVAL_SQL = f"""
WITH arrivals AS (
  SELECT subject_id, intime, lead(intime) OVER (PARTITION BY subject_id ORDER BY intime) AS seen_again
  FROM (SELECT DISTINCT subject_id, intime FROM transfers WHERE intime IS NOT NULL)),
lengths AS (
  SELECT careunit, outtime IS NOT NULL AS over,
         date_diff('microsecond', intime, coalesce(outtime, seen_again, (SELECT greatest(max(intime), max(outtime)) FROM transfers))) AS micros
  FROM transfers LEFT JOIN arrivals USING (subject_id, intime) WHERE careunit IS NOT NULL AND intime IS NOT NULL),
risks AS (
  SELECT careunit, micros, count(*) FILTER (WHERE over) AS ended,
         sum(count(*)) OVER (PARTITION BY careunit ORDER BY micros DESC) AS at_risk
  FROM lengths WHERE micros > 0 GROUP BY careunit, micros)
SELECT careunit, row_number() OVER unit AS step, micros / {MICROS_PER_HOUR} AS hours, CAST(at_risk AS BIGINT) AS at_risk, ended,
       product(1 - ended / at_risk) OVER unit AS staying
FROM risks WHERE ended > 0 WINDOW unit AS (PARTITION BY careunit ORDER BY micros)"""
