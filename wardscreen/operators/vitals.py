"""Vital-sign features: charted cohort measurements and bedside readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscreen.functions.exprs import nulls_last_bucket, time_bucket
from wardscreen.functions.ordering import lag_in_order
from wardscreen.sources.tables import nan_to_null

# Charted item codes of the five vital metrics (two codes each for the three pressures).
VITAL_CODES = {
    220045: "heart_rate",
    220277: "spo2",
    220179: "systolic_bp",
    220050: "systolic_bp",
    220180: "diastolic_bp",
    220051: "diastolic_bp",
    220181: "mean_bp",
    220052: "mean_bp",
}
VITAL_METRICS = ["heart_rate", "spo2", "systolic_bp", "diastolic_bp", "mean_bp"]
DELTA_METRICS = ["heart_rate", "spo2", "systolic_bp"]
VITAL_FEATURES = VITAL_METRICS + [f"{m}_delta" for m in DELTA_METRICS]
STAY_KEYS = ["subject_id", "hadm_id", "stay_id"]


def vital_observations(chartevents: DataFrame) -> DataFrame:
    """Charted rows of the eight vital codes with a usable value and time, named by metric."""
    codes = list(VITAL_CODES)
    lookup = F.create_map(*[x for code, m in VITAL_CODES.items() for x in (F.lit(code), F.lit(m))])
    kept = chartevents.where(
        F.col("itemid").isin(codes) & F.col("valuenum").isNotNull() & ~F.isnan("valuenum")
        & F.col("charttime").isNotNull())
    return kept.select(*STAY_KEYS, "charttime", "itemid",
                       lookup[F.col("itemid")].alias("metric"), F.col("valuenum").alias("value"))


def vital_pivot(observations: DataFrame) -> DataFrame:
    """One wide row per (stay, time): the mean of every value of each metric at that key.

    Conditional averages in a single aggregation keep this at one hash exchange; the partial
    aggregation before the exchange also absorbs repeated rows of a busy stay.
    """
    keyed = observations.where(F.col("hadm_id").isNotNull() & F.col("stay_id").isNotNull())
    return keyed.groupBy(*STAY_KEYS, "charttime").agg(
        *[F.avg(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in VITAL_METRICS])


def _with_deltas(df: DataFrame) -> DataFrame:
    return df.withColumns({f"{m}_delta": F.col(m) - F.col(f"prev_{m}") for m in DELTA_METRICS}) \
        .drop(*[f"prev_{m}" for m in DELTA_METRICS])


def vital_training_features(pivot: DataFrame) -> DataFrame:
    """The wide cohort vitals plus signed changes from the previous time of the same stay."""
    lagged = lag_in_order(pivot, STAY_KEYS, [F.col("charttime")], DELTA_METRICS,
                          bucket=time_bucket("charttime"))
    return _with_deltas(lagged).select(*STAY_KEYS, "charttime", *VITAL_FEATURES)


def conform_bedside(bedside_vitals: DataFrame) -> DataFrame:
    return nan_to_null(bedside_vitals.select("patient_id", "row_seq", "charttime", *VITAL_METRICS),
                       VITAL_METRICS)


def patient_vital_features(bedside_vitals: DataFrame) -> DataFrame:
    """Per reading: the five measures and changes from the patient's previous reading.

    Readings sort by time with untimed ones last, then by ``row_seq``; nothing is merged.
    """
    readings = conform_bedside(bedside_vitals)
    lagged = lag_in_order(readings, ["patient_id"], [F.col("charttime"), F.col("row_seq")],
                          DELTA_METRICS, bucket=nulls_last_bucket("charttime", "row_seq"))
    return _with_deltas(lagged).select("patient_id", "row_seq", "charttime", *VITAL_FEATURES)


_CODE_CASE = " ".join(f"WHEN {code} THEN '{m}'" for code, m in VITAL_CODES.items())
_CODE_LIST = ", ".join(str(c) for c in VITAL_CODES)

# DuckDB statement of the vital observations, over a view named chartevents.
VITAL_OBSERVATIONS_SQL = f"""
SELECT subject_id, hadm_id, stay_id, charttime, itemid,
       CASE itemid {_CODE_CASE} END AS metric, valuenum AS value
FROM chartevents
WHERE itemid IN ({_CODE_LIST}) AND valuenum IS NOT NULL AND NOT isnan(valuenum)
  AND charttime IS NOT NULL
"""

VITAL_PIVOT_SQL = f"""
WITH obs AS ({VITAL_OBSERVATIONS_SQL})
SELECT subject_id, hadm_id, stay_id, charttime,
       {", ".join(f"avg(value) FILTER (WHERE metric = '{m}') AS {m}" for m in VITAL_METRICS)}
FROM obs WHERE hadm_id IS NOT NULL AND stay_id IS NOT NULL
GROUP BY subject_id, hadm_id, stay_id, charttime
"""

VITAL_TRAINING_FEATURES_SQL = f"""
WITH p AS ({VITAL_PIVOT_SQL})
SELECT *, {", ".join(f"{m} - lag({m}) OVER w AS {m}_delta" for m in DELTA_METRICS)}
FROM p WINDOW w AS (PARTITION BY subject_id, hadm_id, stay_id ORDER BY charttime)
"""

PATIENT_VITAL_FEATURES_SQL = f"""
WITH b AS (
  SELECT patient_id, row_seq, charttime,
         {", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in VITAL_METRICS)}
  FROM bedside_vitals)
SELECT *, {", ".join(f"{m} - lag({m}) OVER w AS {m}_delta" for m in DELTA_METRICS)}
FROM b WINDOW w AS (PARTITION BY patient_id ORDER BY charttime NULLS LAST, row_seq)
"""
