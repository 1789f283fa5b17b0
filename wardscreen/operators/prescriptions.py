"""Prescription features: parsed doses, IV routes, dose and route changes, daily and patient summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscreen.functions.exprs import (DOSE_PATTERN, MICROS_PER_HOUR, dose_number, is_iv, nulls_last_bucket,
                                         time_bucket)
from wardscreen.functions.ordering import lag_in_order, running_in_order
from wardscreen.operators.alerts import PRESCRIPTION_VOLUME_MIN

PRESCRIPTION_FEATURES = ["total_prescriptions", "unique_drugs", "iv_prescriptions", "avg_dose",
                         "max_dose", "dose_change_count", "route_change_count"]


def with_dose_and_route(prescriptions: DataFrame) -> DataFrame:
    return prescriptions.withColumns({"dose": dose_number("dose_val_rx"), "is_iv": is_iv("route")})


def dose_extraction(prescriptions: DataFrame) -> DataFrame:
    return prescriptions.select("subject_id", "hadm_id", "pharmacy_id", "starttime", "drug",
                                "dose_val_rx", dose_number("dose_val_rx").alias("dose"))


def iv_route_flag(prescriptions: DataFrame) -> DataFrame:
    return prescriptions.select("subject_id", "pharmacy_id", "drug", "route", is_iv("route").alias("is_iv"))


ORDER_COLUMNS = ["drug", "starttime", "pharmacy_id", "dose", "route_text"]


COPY_BLOCK = 10_000
# Orders of one drug are far apart, so the stretches that split a long history are wide.
ORDER_HOURS = 30 * 24


def _distinct_orders(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Orders with exact copies collapsed into one row and their number of ``copies``.

    Copies agree on every column the change flags and features use, so a copy can never change
    dose or route against the copy before it; collapsing them first is exact, aggregates
    partially before the shuffle, and keeps a large group of copies from landing in one task.
    """
    keyed = rows.select(*group_cols, "drug", "starttime", "pharmacy_id", "dose",
                        F.coalesce(F.col("route"), F.lit("")).alias("route_text"))
    return keyed.groupBy(*group_cols, *ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _change_flags(rows: DataFrame, group_cols: list[str], bucket) -> DataFrame:
    """Distinct orders flagged for a dose and a route change against the previous order of the
    same drug in the group; the flags hold for the first copy, later copies never change.

    Orders sort by start time, order id, dose and route, each nulls last. A null on either side is no
    dose change; a null route reads as empty text. Rows without a drug never change.
    """
    orders = _distinct_orders(rows, group_cols)
    lagged = lag_in_order(orders, group_cols + ["drug"],
                          [F.col("starttime"), F.col("pharmacy_id"), F.col("dose"), F.col("route_text")],
                          ["dose", "route_text"], bucket=bucket)
    has_drug = F.col("drug").isNotNull()
    return lagged.withColumns({
        "dose_changed": has_drug & F.coalesce(F.abs(F.col("dose") - F.col("prev_dose")) > 0, F.lit(False)),
        "route_changed": has_drug & F.coalesce(F.col("route_text") != F.col("prev_route_text"), F.lit(False)),
        "is_iv": is_iv("route_text"),
    }).drop("prev_dose", "prev_route_text")


def admission_orders(prescriptions: DataFrame) -> DataFrame:
    """Distinct orders with a start time and an admission, with copies, IV and change flags."""
    rows = prescriptions.withColumn("dose", dose_number("dose_val_rx")).where(
        F.col("starttime").isNotNull() & F.col("hadm_id").isNotNull())
    return _change_flags(rows, ["subject_id", "hadm_id"], time_bucket("starttime", ORDER_HOURS))


def dose_changes(prescriptions: DataFrame) -> DataFrame:
    """One row per order, copies included; only the first of a group of copies can change."""
    flagged = admission_orders(prescriptions.where(F.col("drug").isNotNull()))
    # Copies are written out block by block, so that no array grows with their number.
    blocks = flagged.withColumn("first", F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPY_BLOCK))))
    last = F.least(F.col("copies"), F.col("first") + COPY_BLOCK) - 1
    copies = blocks.withColumn("copy", F.explode(F.sequence("first", last)))
    return copies.select("subject_id", "hadm_id", "pharmacy_id", "drug", "starttime", "dose",
                         (F.col("dose_changed") & (F.col("copy") == 0)).alias("dose_changed"))


def route_changes(prescriptions: DataFrame) -> DataFrame:
    """Route changes per admission and drug, beside the model feature's count.

    The ``route_change_count`` feature the models train on by default subtracts one from each
    0/1 change flag and clips at zero, so it never counts a change; it is reported as
    ``reference_route_change_count`` for comparison with the documented count.
    """
    flagged = admission_orders(prescriptions.where(F.col("drug").isNotNull()))
    return flagged.groupBy("subject_id", "hadm_id", "drug").agg(
        F.count_if("route_changed").alias("route_change_count"),
        F.lit(0).cast("long").alias("reference_route_change_count"))


def _summary(count_route_changes: bool, all_rows: bool) -> list:
    """The seven features over distinct orders, each weighted by its number of copies."""
    n = F.col("copies")
    with_dose = F.sum(F.when(F.col("dose").isNotNull(), n))
    route = F.count_if("route_changed") if count_route_changes else F.lit(0).cast("long")
    return [
        F.coalesce(F.sum(n) if all_rows else F.sum(F.when(F.col("drug").isNotNull(), n)), F.lit(0))
        .cast("long").alias("total_prescriptions"),
        F.count_distinct("drug").alias("unique_drugs"),
        F.coalesce(F.sum(F.when(F.col("is_iv"), n)), F.lit(0)).cast("long").alias("iv_prescriptions"),
        (F.sum(F.col("dose") * n) / with_dose).alias("avg_dose"),
        F.max("dose").alias("max_dose"),
        F.count_if("dose_changed").alias("dose_change_count"),
        route.alias("route_change_count"),
    ]


def daily_prescription_features(prescriptions: DataFrame, count_route_changes: bool = False) -> DataFrame:
    """The prescription training matrix: seven features per subject, admission and day."""
    flagged = admission_orders(prescriptions)
    return flagged.groupBy("subject_id", "hadm_id", F.to_date("starttime").alias("day")).agg(
        *_summary(count_route_changes, all_rows=False))


def patient_prescription_features(prescriptions: DataFrame, count_route_changes: bool = False) -> DataFrame:
    """The seven features over each patient's whole history, every row counted."""
    rows = prescriptions.withColumn("dose", dose_number("dose_val_rx")).withColumn("patient_id", F.col("subject_id"))
    flagged = _change_flags(rows, ["patient_id"], nulls_last_bucket("starttime", "pharmacy_id",
                                                                     hours=ORDER_HOURS))
    return flagged.groupBy("patient_id").agg(*_summary(count_route_changes, all_rows=True))


def simultaneous_prescriptions(prescriptions: DataFrame, limit: int = PRESCRIPTION_VOLUME_MIN) -> DataFrame:
    """How many orders each patient has running at once: the peak, its first moment, and the hours at ``limit``.

    An order runs from its start up to, not including, its stop; orders without both times or that stop before
    they start are left out. Orders that start or stop together are added up first, so copies cost nothing.
    """
    runs = prescriptions.where(F.col("stoptime") > F.col("starttime"))
    one = F.lit(1).cast("long")
    events = runs.select(F.col("subject_id").alias("patient_id"), F.inline(F.array(
        F.struct(F.col("starttime").alias("time"), one.alias("change")),
        F.struct(F.col("stoptime").alias("time"), (-one).alias("change")))))
    changes = events.groupBy("patient_id", "time").agg(F.sum("change").alias("change"))
    running = running_in_order(changes, ["patient_id"], [F.col("time")], time_bucket("time", ORDER_HOURS),
                               {"running": F.col("change")})
    at_limit, was_at_limit = F.col("running") >= limit, F.col("running") - F.col("change") >= limit
    # The time spent at the limit is the sum of the moments it is left less those it is reached. Moments
    # are large numbers, hence decimals.
    moment = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("time")) \
        .cast("decimal(20,0)")
    signed = F.when(was_at_limit & ~at_limit, moment).when(at_limit & ~was_at_limit, -moment)
    return running.groupBy("patient_id").agg(
        F.min(F.struct((-F.col("running")).alias("below"), "time")).alias("peak"),
        F.coalesce(F.sum(signed).cast("double") / MICROS_PER_HOUR, F.lit(0.0)).alias("hours_at_limit")).select(
        "patient_id", (-F.col("peak.below")).alias("peak_count"), F.col("peak.time").alias("peak_start"),
        "hours_at_limit")


_DOSE_SQL = f"TRY_CAST(NULLIF(regexp_extract(dose_val_rx, '{DOSE_PATTERN}', 0), '') AS DOUBLE)"
_IV_SQL = "contains(upper(coalesce(route, '')), 'IV')"

# DuckDB statements over a view named prescriptions.
DOSE_EXTRACTION_SQL = f"""
SELECT subject_id, hadm_id, pharmacy_id, starttime, drug, dose_val_rx, {_DOSE_SQL} AS dose
FROM prescriptions
"""

IV_ROUTE_FLAG_SQL = f"SELECT subject_id, pharmacy_id, drug, route, {_IV_SQL} AS is_iv FROM prescriptions"

_ADMISSION_ORDERS_SQL = f"""
SELECT *, drug IS NOT NULL AND coalesce(abs(dose - lag(dose) OVER w) > 0, false) AS dose_changed,
       drug IS NOT NULL AND coalesce(rt <> lag(rt) OVER w, false) AS route_changed
FROM (SELECT *, {_DOSE_SQL} AS dose, {_IV_SQL} AS is_iv, coalesce(route, '') AS rt FROM prescriptions
      WHERE starttime IS NOT NULL AND hadm_id IS NOT NULL)
WINDOW w AS (PARTITION BY subject_id, hadm_id, drug
             ORDER BY starttime, pharmacy_id NULLS LAST, dose NULLS LAST)
"""

DOSE_CHANGES_SQL = f"""
SELECT subject_id, hadm_id, pharmacy_id, drug, starttime, dose, dose_changed
FROM ({_ADMISSION_ORDERS_SQL}) WHERE drug IS NOT NULL
"""

ROUTE_CHANGES_SQL = f"""
SELECT subject_id, hadm_id, drug, CAST(count_if(route_changed) AS BIGINT) AS route_change_count,
       CAST(0 AS BIGINT) AS reference_route_change_count
FROM ({_ADMISSION_ORDERS_SQL}) WHERE drug IS NOT NULL GROUP BY ALL
"""

DAILY_PRESCRIPTION_FEATURES_SQL = f"""
SELECT subject_id, hadm_id, CAST(starttime AS DATE) AS day,
       count(drug) AS total_prescriptions, count(DISTINCT drug) AS unique_drugs,
       CAST(count_if(is_iv) AS BIGINT) AS iv_prescriptions, avg(dose) AS avg_dose, max(dose) AS max_dose,
       CAST(count_if(dose_changed) AS BIGINT) AS dose_change_count, CAST(0 AS BIGINT) AS route_change_count
FROM ({_ADMISSION_ORDERS_SQL}) GROUP BY ALL
"""

PATIENT_PRESCRIPTION_FEATURES_SQL = f"""
SELECT subject_id AS patient_id, count(*) AS total_prescriptions, count(DISTINCT drug) AS unique_drugs,
       CAST(count_if(is_iv) AS BIGINT) AS iv_prescriptions, avg(dose) AS avg_dose, max(dose) AS max_dose,
       CAST(count_if(dose_changed) AS BIGINT) AS dose_change_count, CAST(0 AS BIGINT) AS route_change_count
FROM (SELECT *, drug IS NOT NULL AND coalesce(abs(dose - lag(dose) OVER w) > 0, false) AS dose_changed
      FROM (SELECT *, {_DOSE_SQL} AS dose, {_IV_SQL} AS is_iv FROM prescriptions)
      WINDOW w AS (PARTITION BY subject_id, drug
                   ORDER BY starttime NULLS LAST, pharmacy_id NULLS LAST, dose NULLS LAST))
GROUP BY subject_id
"""

SIMULTANEOUS_PRESCRIPTIONS_SQL = f"""
WITH runs AS (SELECT subject_id AS patient_id, starttime, stoptime FROM prescriptions WHERE stoptime > starttime),
changes AS (
  SELECT patient_id, t, sum(c) AS c
  FROM (SELECT patient_id, starttime AS t, 1 AS c FROM runs UNION ALL SELECT patient_id, stoptime, -1 FROM runs)
  GROUP BY ALL),
stretches AS (SELECT patient_id, t, sum(c) OVER w AS n, lead(t) OVER w AS until FROM changes
              WINDOW w AS (PARTITION BY patient_id ORDER BY t))
SELECT patient_id, CAST(max(n) AS BIGINT) AS peak_count, first(t ORDER BY n DESC, t) AS peak_start,
       coalesce(sum(date_diff('microsecond', t, until)) FILTER (WHERE n >= {PRESCRIPTION_VOLUME_MIN}), 0)
         / {MICROS_PER_HOUR} AS hours_at_limit
FROM stretches GROUP BY patient_id
"""
