"""Charted vital signs by the care unit in which the patient stayed when they were taken."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscreen.functions.exprs import time_bucket
from wardscreen.functions.ordering import running_in_order
from wardscreen.operators.alerts import VITAL_RULES, out_of_range, out_of_range_sql
from wardscreen.operators.vitals import VITAL_OBSERVATIONS_SQL, vital_observations

RULED_METRICS = [rule[0] for rule in VITAL_RULES]


#: Quantiles of the roll-up, and the size of its sketches: ranks are off by well under a hundredth.
QUANTILES = {"p05": 0.05, "p25": 0.25, "median": 0.5, "p75": 0.75, "p95": 0.95}
SKETCH_SIZE = 800


def in_care_units(readings: DataFrame, transfers: DataFrame) -> DataFrame:
    """``readings`` (``subject_id``, ``hadm_id``, ``time`` and others) with the ``careunit`` in which they were taken.

    A reading belongs to the latest movement of its admission that began by then, if that stay has not ended.
    Movements and readings are laid out on one time line per admission, along which the latest movement is a
    running maximum; that needs no pairing of every reading with every movement, and long admissions stay
    split by time. Readings outside any stay have a null unit.
    """
    movements = transfers.where(F.col("hadm_id").isNotNull() & F.col("intime").isNotNull()).select(
        "subject_id", "hadm_id", F.col("intime").alias("time"),
        F.struct("intime", "transfer_id", "outtime", "careunit").alias("movement"))
    line = readings.withColumn("is_reading", F.lit(True)).unionByName(movements, allowMissingColumns=True)
    placed = running_in_order(line, ["subject_id", "hadm_id"], [F.col("time"), F.col("movement").isNull()],
                              time_bucket("time"), {"latest": F.col("movement")}, F.max)
    there = F.col("latest.outtime").isNull() | (F.col("latest.outtime") > F.col("time"))
    return placed.where("is_reading").select(*readings.columns, F.when(there, F.col("latest.careunit")).alias("careunit"))


def care_unit_vitals(chartevents: DataFrame, transfers: DataFrame) -> DataFrame:
    """Readings, their out-of-range share and patients per care unit; a null unit has those taken outside any.

    Readings of one moment are counted together before they are placed.
    """
    taken = vital_observations(chartevents).where(F.col("metric").isin(RULED_METRICS))
    readings = taken.groupBy("subject_id", "hadm_id", F.col("charttime").alias("time")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(out_of_range(F.col("metric"), F.col("value"))).alias("out_of_range"))
    per_patient = in_care_units(readings, transfers).groupBy("careunit", "subject_id").agg(
        F.sum("readings").alias("readings"), F.sum("out_of_range").alias("out_of_range"))
    units = per_patient.groupBy("careunit").agg(
        F.sum("readings").alias("readings"), F.sum("out_of_range").alias("out_of_range"),
        F.count(F.lit(1)).alias("patients"))
    return units.select("careunit", "readings", "out_of_range",
                        (F.col("out_of_range") / F.col("readings")).alias("out_of_range_share"), "patients")


def vital_sketches(chartevents: DataFrame, transfers: DataFrame) -> DataFrame:
    """``careunit, day, metric, readings, sketch``: a mergeable quantile sketch of each unit's and day's vital signs.

    Written once, sketches answer for any longer time or wider group without reading the charted events again.
    """
    taken = vital_observations(chartevents).select("subject_id", "hadm_id", F.col("charttime").alias("time"), "metric", "value")
    return in_care_units(taken, transfers).groupBy("careunit", F.to_date("time").alias("day"), "metric").agg(
        F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def vital_quantile_rollup(sketches: DataFrame) -> DataFrame:
    """Quantiles of each vital sign per care unit and day, with the totals over units, over days and over both.

    ``all_units`` and ``all_days`` mark the totals, whose ``careunit`` or ``day`` is null; a null unit without the mark
    has readings taken outside any unit. Every quantile is a value that was measured.
    """
    keys = ["metric", "careunit", "day"]
    merged = sketches.groupingSets([keys, ["metric", "careunit"], ["metric", "day"], ["metric"]], *keys).agg(
        (F.grouping("careunit") == 1).alias("all_units"), (F.grouping("day") == 1).alias("all_days"),
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select(*keys, "all_units", "all_days", "readings",
                         *[F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in QUANTILES.items()])


# DuckDB statements over views named chartevents and transfers.
PLACED_VITALS_SQL = f"""
SELECT o.subject_id, o.charttime, o.metric, o.value,
       CASE WHEN m.outtime IS NULL OR m.outtime > o.charttime THEN m.careunit END AS careunit
FROM ({VITAL_OBSERVATIONS_SQL}) o ASOF LEFT JOIN (
  SELECT * FROM transfers WHERE intime IS NOT NULL AND hadm_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY subject_id, hadm_id, intime ORDER BY transfer_id DESC) = 1) m
ON o.subject_id = m.subject_id AND o.hadm_id = m.hadm_id AND o.charttime >= m.intime
"""

CARE_UNIT_VITALS_SQL = f"""
WITH placed AS (SELECT *, {out_of_range_sql("metric")} AS outside FROM ({PLACED_VITALS_SQL})
                WHERE metric IN ({", ".join(f"'{m}'" for m in RULED_METRICS)}))
SELECT careunit, count(*) AS readings, CAST(count_if(outside) AS BIGINT) AS out_of_range,
       count_if(outside) / count(*) AS out_of_range_share, count(DISTINCT subject_id) AS patients
FROM placed GROUP BY careunit
"""
