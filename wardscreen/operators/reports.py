"""Review outputs: ordered alert feeds, per-patient reports, vital timelines and cohort comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscreen.sources.writes import write_and_read

from wardscreen.functions.exprs import nulls_last_bucket, time_bucket
from wardscreen.functions.ordering import number_in_order
from wardscreen.functions.quantiles import approx_quantiles, exact_quantiles
from wardscreen.operators import alerts
from wardscreen.operators.models import DOMAINS
from wardscreen.operators.vitals import VITAL_METRICS, VITAL_PIVOT_SQL, conform_bedside

MODEL_SECTIONS = {"vital_signs": 6, "prescriptions": 7, "transfers": 8}
TIMELINE_METRICS = ["heart_rate", "spo2", "systolic_bp"]
TIMELINE_LIMITS = {"heart_rate": (45.0, 120.0), "spo2": (90.0, None), "systolic_bp": (90.0, 180.0)}
FEED_COLUMNS = ["patient_id", "alert_seq", "rule_id", "row_seq", "category", "severity", "title", "message", "score"]


def alert_feed(rule_rows: DataFrame | None, scores: DataFrame | None, staging: str | None = None) -> DataFrame:
    """Number every patient's alerts: rules in feed order, then model alerts by domain.

    ``rule_rows`` comes from :func:`alerts.rule_alert_rows`; ``scores`` from the anomaly scorer
    with ``order_time``. Vital model alerts follow reading time (untimed last), then ``row_seq``.
    The numbering is skew-safe: a patient with very many alerts is split into buckets. It reads
    its input twice; with a ``staging`` folder the unnumbered alerts are written there first, so
    neither the rules nor the scores are computed twice.
    """
    parts = []
    if rule_rows is not None:
        parts.append(rule_rows.withColumn("t", F.lit(None).cast("timestamp_ntz")))
    if scores is not None:
        section = F.create_map(*[x for d, s in MODEL_SECTIONS.items() for x in (F.lit(d), F.lit(s))])
        model = alerts.model_alerts(scores.where(F.col("label") == -1))
        vital = F.col("category") == "vital_signs"
        parts.append(model.select(
            *alerts.ALERT_COLUMNS, section[F.col("category")].alias("section"),
            F.when(vital, F.col("row_seq")).otherwise(F.lit(0)).cast("long").alias("o1"),
            F.lit(0).cast("long").alias("o2"), F.col("order_time").alias("t")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if staging is not None:
        out = write_and_read(out, f"{staging}/unnumbered")
    sub = (F.when(F.col("section") == 1, F.floor(F.col("o1") / 65536).cast("long"))
           .when(F.col("section") == 6, nulls_last_bucket("t", "o1"))
           .otherwise(F.lit(0).cast("long")))
    numbered = number_in_order(out, ["patient_id"],
                               [F.col("section"), F.col("t"), F.col("o1"), F.col("o2")],
                               bucket=F.struct(F.col("section").alias("s"), sub.alias("b")), name="alert_seq")
    return numbered.select(*FEED_COLUMNS)


def patient_report(patients: DataFrame, feed: DataFrame, category_scores: DataFrame) -> DataFrame:
    """One row per listed patient: the ordered alerts and the three domain scores with a class."""
    alerts_per = feed.groupBy("patient_id").agg(F.array_sort(F.collect_list(F.struct(
        "alert_seq", "rule_id", "category", "severity", "score"))).alias("alerts"))
    scores = category_scores.groupBy("patient_id").agg(
        *[F.max(F.when(F.col("domain") == d, F.col("mean_score"))).alias(f"{d}_score") for d in DOMAINS])
    base = patients.select(F.col("subject_id").alias("patient_id"))
    empty = F.array().cast("array<struct<alert_seq:int,rule_id:string,category:string,severity:string,score:double>>")
    joined = base.join(alerts_per, "patient_id", "left").join(scores, "patient_id", "left")
    cols = [F.col("patient_id"), F.size(F.coalesce("alerts", empty)).cast("int").alias("alert_count"),
            F.coalesce("alerts", empty).alias("alerts")]
    for d in DOMAINS:
        s = F.col(f"{d}_score")
        cols += [s.alias(f"{d}_score"),
                 F.when(s.isNull(), "missing").when(s < 0, "anomalous").otherwise("normal").alias(f"{d}_class")]
    return joined.select(*cols)


def patient_review_queue(scores: DataFrame, rule_rows: DataFrame) -> DataFrame:
    """All scored patients ranked by their most isolated record, which is named, with their alert counts.

    Equal scores of a patient go to the earlier domain, then the lowest ``entity_id``; equal patients rank by
    id. The ranking is cut into ranges of scores, so no task sorts all patients.
    """
    place = F.array_position(F.array(*[F.lit(d) for d in DOMAINS]), F.col("domain"))
    worst = scores.groupBy("patient_id").agg(
        F.min(F.struct("score", place.alias("place"), "entity_id", "domain")).alias("worst"),
        F.count(F.lit(1)).alias("scored_rows"), F.count_if(F.col("label") == -1).alias("anomalous_rows"))
    rules = rule_rows.groupBy("patient_id").agg(F.count(F.lit(1)).alias("rule_alerts"),
                                                F.count_if(F.col("severity") == "high").alias("high_rule_alerts"))
    queue = worst.join(rules, "patient_id", "left").select(
        "patient_id", "worst.score", "worst.domain", "worst.entity_id", "scored_rows", "anomalous_rows",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rule_alerts", "high_rule_alerts")])
    ranked = number_in_order(queue, [], [F.col("score"), F.col("patient_id")], bucket=None, name="review_rank")
    return ranked.select(F.col("review_rank").cast("long").alias("review_rank"), *queue.columns)


def vital_timeline(bedside_vitals: DataFrame) -> DataFrame:
    """Timed heart rate, SpO2 and systolic points per patient, numbered per metric in time order."""
    readings = conform_bedside(bedside_vitals)
    long = readings.unpivot(["patient_id", "row_seq", "charttime"], TIMELINE_METRICS, "metric", "value") \
        .where(F.col("value").isNotNull() & F.col("charttime").isNotNull())
    out_of_range = F.lit(False)
    for m, (lo, hi) in TIMELINE_LIMITS.items():
        cond = F.col("value") < lo
        if hi is not None:
            cond = cond | (F.col("value") > hi)
        out_of_range = F.when(F.col("metric") == m, cond).otherwise(out_of_range)
    long = long.withColumn("out_of_range", out_of_range)
    numbered = number_in_order(long, ["patient_id", "metric"], [F.col("charttime"), F.col("row_seq")],
                               bucket=time_bucket("charttime"), name="point_seq")
    return numbered.select("patient_id", "row_seq", "charttime", "metric", "value", "out_of_range", "point_seq")


def cohort_box_statistics(pivot: DataFrame, approximate: bool = False) -> DataFrame:
    """Quartiles, whiskers (last value within 1.5 IQR of the box) and outlier counts per metric."""
    long = pivot.unpivot([], VITAL_METRICS, "metric", "value").where(
        F.col("value").isNotNull() & ~F.isnan("value"))
    quant = (approx_quantiles if approximate else exact_quantiles)(long, ["metric"], "value", [0.25, 0.5, 0.75])
    box = quant.groupBy("metric").agg(
        *[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(n)
          for p, n in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]])
    box = box.withColumn("lo_fence", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
        .withColumn("hi_fence", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    v = F.col("value")
    whiskers = long.join(F.broadcast(box), "metric").groupBy("metric").agg(
        F.min(F.when(v >= F.col("lo_fence"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("hi_fence"), v)).alias("whisker_high"),
        F.count_if((v < F.col("lo_fence")) | (v > F.col("hi_fence"))).alias("outlier_count"))
    return box.join(whiskers, "metric").select("metric", "q1", "median", "q3", "whisker_low", "whisker_high",
                                               "outlier_count")


def cohort_comparison(bedside_vitals: DataFrame, pivot: DataFrame, approximate: bool = False) -> DataFrame:
    """Each patient's mean of every vital beside the charted cohort's box statistics."""
    readings = conform_bedside(bedside_vitals)
    means = readings.groupBy("patient_id").agg(*[F.avg(m).alias(m) for m in VITAL_METRICS])
    long = means.unpivot(["patient_id"], VITAL_METRICS, "metric", "patient_mean")
    box = cohort_box_statistics(pivot, approximate)
    return long.join(F.broadcast(box), "metric", "left").select(
        "patient_id", "metric", "patient_mean", "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("outlier_count").cast("long").alias("outlier_count"))


_TIMELINE_CASES = " ".join(
    f"WHEN metric = '{m}' THEN value < {lo}" + (f" OR value > {hi}" if hi is not None else "")
    for m, (lo, hi) in TIMELINE_LIMITS.items())

# DuckDB statement of the vital timeline, over a view named bedside_vitals.
VITAL_TIMELINE_SQL = f"""
WITH long AS (
  SELECT patient_id, row_seq, charttime, metric, value FROM (
    UNPIVOT (SELECT patient_id, row_seq, charttime,
                    {", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in TIMELINE_METRICS)}
             FROM bedside_vitals)
    ON {", ".join(TIMELINE_METRICS)} INTO NAME metric VALUE value)
  WHERE value IS NOT NULL AND charttime IS NOT NULL)
SELECT patient_id, row_seq, charttime, metric, value, CASE {_TIMELINE_CASES} END AS out_of_range,
       CAST(row_number() OVER (PARTITION BY patient_id, metric ORDER BY charttime, row_seq) AS INTEGER) AS point_seq
FROM long
"""

_MEASURES_SQL = ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in VITAL_METRICS)


def _cohort_comparison_sql(pivot_sql: str) -> str:
    return f"""
WITH wide AS ({pivot_sql}),
long AS (SELECT metric, value FROM (UNPIVOT wide ON {", ".join(VITAL_METRICS)} INTO NAME metric VALUE value)
         WHERE value IS NOT NULL AND NOT isnan(value)),
box AS (SELECT metric, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
               quantile_cont(value, 0.75) AS q3 FROM long GROUP BY metric),
fenced AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM box),
whisk AS (SELECT f.metric, min(value) FILTER (WHERE value >= lo_f) AS whisker_low,
                 max(value) FILTER (WHERE value <= hi_f) AS whisker_high,
                 count(*) FILTER (WHERE value < lo_f OR value > hi_f) AS outlier_count
          FROM long JOIN fenced f USING (metric) GROUP BY f.metric),
means AS (SELECT patient_id, {", ".join(f"avg({m}) AS {m}" for m in VITAL_METRICS)}
          FROM (SELECT patient_id, {_MEASURES_SQL} FROM bedside_vitals) GROUP BY patient_id),
pm AS ({" UNION ALL ".join(f"SELECT patient_id, '{m}' AS metric, {m} AS patient_mean FROM means" for m in VITAL_METRICS)})
SELECT pm.patient_id, pm.metric, pm.patient_mean, b.q1, b.median, b.q3, w.whisker_low, w.whisker_high,
       w.outlier_count
FROM pm LEFT JOIN box b USING (metric) LEFT JOIN whisk w USING (metric)
"""


# DuckDB statement of the cohort comparison, over views named chartevents and bedside_vitals.
COHORT_COMPARISON_SQL = _cohort_comparison_sql(VITAL_PIVOT_SQL)
