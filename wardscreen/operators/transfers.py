"""Ward-transfer features: stay durations, intensive-care flags, admission and patient summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscreen.functions.exprs import is_icu, is_quick, stay_hours

TRANSFER_FEATURES = ["transfer_count", "unique_careunits", "total_los_hours", "avg_stay_hours",
                     "min_stay_hours", "icu_transfer_count", "quick_transfer_count"]


def with_stay_flags(transfers: DataFrame) -> DataFrame:
    hours = stay_hours("intime", "outtime")
    return transfers.withColumn("hours", hours).withColumns(
        {"is_quick": is_quick("hours"), "is_icu": is_icu("careunit")})


def stay_durations(transfers: DataFrame) -> DataFrame:
    return with_stay_flags(transfers).select("transfer_id", "subject_id", "hadm_id", "careunit", "intime",
                                             "outtime", "hours", "is_quick")


def icu_unit_flag(transfers: DataFrame) -> DataFrame:
    return transfers.select("transfer_id", "careunit", is_icu("careunit").alias("is_icu"))


def _summary(count_col):
    return [count_col.alias("transfer_count"),
            F.count_distinct("careunit").alias("unique_careunits"),
            F.sum("hours").alias("total_los_hours"),
            F.avg("hours").alias("avg_stay_hours"),
            F.min("hours").alias("min_stay_hours"),
            F.count_if("is_icu").alias("icu_transfer_count"),
            F.count_if("is_quick").alias("quick_transfer_count")]


def admission_transfer_features(transfers: DataFrame) -> DataFrame:
    """The transfer training matrix; the count covers rows with a unit, the hours every row."""
    rows = with_stay_flags(transfers.where(F.col("hadm_id").isNotNull()))
    return rows.groupBy("subject_id", "hadm_id").agg(*_summary(F.count("careunit")))


def patient_transfer_features(transfers: DataFrame) -> DataFrame:
    """The seven features per patient over all their rows."""
    rows = with_stay_flags(transfers).withColumn("patient_id", F.col("subject_id"))
    return rows.groupBy("patient_id").agg(*_summary(F.count(F.lit(1))))


_HOURS_SQL = ("CASE WHEN date_diff('microsecond', intime, outtime) >= 0 "
              "THEN date_diff('microsecond', intime, outtime) / 3600000000.0 ELSE 0.0 END")
_ICU_SQL = ("(contains(upper(coalesce(careunit, '')), 'ICU') "
            "OR contains(upper(coalesce(careunit, '')), 'INTENSIVE'))")
_FLAGGED_SQL = f"""
SELECT *, hours > 0 AND hours < 6 AS is_quick, {_ICU_SQL} AS is_icu
FROM (SELECT *, CAST({_HOURS_SQL} AS DOUBLE) AS hours FROM transfers)
"""
_SUMMARY_SQL = """count(DISTINCT careunit) AS unique_careunits, sum(hours) AS total_los_hours,
       avg(hours) AS avg_stay_hours, min(hours) AS min_stay_hours,
       CAST(count_if(is_icu) AS BIGINT) AS icu_transfer_count,
       CAST(count_if(is_quick) AS BIGINT) AS quick_transfer_count"""

# DuckDB statements over a view named transfers.
STAY_DURATIONS_SQL = f"""
SELECT transfer_id, subject_id, hadm_id, careunit, intime, outtime, hours, is_quick FROM ({_FLAGGED_SQL})
"""
ICU_UNIT_FLAG_SQL = f"SELECT transfer_id, careunit, {_ICU_SQL} AS is_icu FROM transfers"
ADMISSION_TRANSFER_FEATURES_SQL = f"""
SELECT subject_id, hadm_id, count(careunit) AS transfer_count, {_SUMMARY_SQL}
FROM ({_FLAGGED_SQL}) WHERE hadm_id IS NOT NULL GROUP BY subject_id, hadm_id
"""
PATIENT_TRANSFER_FEATURES_SQL = f"""
SELECT subject_id AS patient_id, count(*) AS transfer_count, {_SUMMARY_SQL}
FROM ({_FLAGGED_SQL}) GROUP BY subject_id
"""
