"""Rule alerts on vitals, prescriptions and transfers, and alerts from model scores.

Alert texts are fixed per rule and direction so that every alert is reproducible; the measured
value travels in its own column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscreen.functions.exprs import is_icu, is_iv, time_bucket
from wardscreen.functions.ordering import number_in_order, running_in_order
from wardscreen.operators.vitals import conform_bedside
from wardscreen.sources.writes import write_and_read

# Vital-sign rules: (rule_id, severity, low limit, high limit, title). Limits are strict.
VITAL_RULES = [
    ("heart_rate", "high", 45.0, 120.0, "Heart rate out of range"),
    ("spo2", "high", 90.0, None, "Low oxygen saturation"),
    ("systolic_bp", "medium", 90.0, 180.0, "Systolic pressure out of range"),
    ("diastolic_bp", "medium", 50.0, 120.0, "Diastolic pressure out of range"),
]
PRESCRIPTION_VOLUME_MIN = 8
FREQUENT_TRANSFER_MIN = 4
IV_EXAMPLES = 5
HIGH_SCORE_CUT = -0.05
ALERT_COLUMNS = ["patient_id", "rule_id", "row_seq", "category", "severity", "title", "message", "score"]


def _vital_rule_structs(rank_offset: int = 1) -> list[Column]:
    out = []
    for rank, (metric, severity, low, high, title) in enumerate(VITAL_RULES, start=rank_offset):
        v = F.col(metric)
        below = v < F.lit(low)
        fires = below if high is None else (below | (v > F.lit(high)))
        message = F.when(below, F.lit(f"{metric} below {low:g}"))
        if high is not None:
            message = message.otherwise(F.lit(f"{metric} above {high:g}"))
        out.append(F.when(fires, F.struct(
            F.lit(metric).alias("rule_id"), F.lit(rank).alias("rule_rank"),
            F.lit("vital_signs").alias("category"), F.lit(severity).alias("severity"),
            v.alias("value"), F.lit(title).alias("title"), message.alias("message"))))
    return out


def _fired(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per rule that fires, in rule order; a row with no firing rule gives nothing."""
    arr = F.filter(F.array(*_vital_rule_structs()), lambda x: x.isNotNull())
    return rows.select(*keys, F.inline(arr))


def vital_rule_alerts(bedside_vitals: DataFrame) -> DataFrame:
    """Up to four threshold alerts per bedside reading; null and NaN readings never fire."""
    return _fired(conform_bedside(bedside_vitals), ["patient_id", "row_seq"])


def out_of_range(metric: Column, value: Column) -> Column:
    """Whether a value breaks the limits of the metric's rule; false for a metric without one."""
    breaks = F.lit(False)
    for name, _, low, high, _ in VITAL_RULES:
        outside = value < low if high is None else (value < low) | (value > high)
        breaks = F.when(metric == name, outside).otherwise(breaks)
    return breaks


def vital_episodes(bedside_vitals: DataFrame, staging: str | None = None) -> DataFrame:
    """Each patient's runs of consecutive out-of-range readings, per rule, numbered in time order.

    Readings sort by time, then ``row_seq``; untimed readings and missing measures are passed over. One value
    in range ends an episode, so the readings of one share the number of in-range values before them, a
    running count that stays split by time for patients with very many readings. The numbering reads the
    episodes twice; with a ``staging`` folder they are written there first.
    """
    timed = conform_bedside(bedside_vitals).where(F.col("charttime").isNotNull())
    values = timed.unpivot(["patient_id", "row_seq", "charttime"], [rule[0] for rule in VITAL_RULES],
                           "rule_id", "value").where(F.col("value").isNotNull())
    values = values.withColumn("fires", out_of_range(F.col("rule_id"), F.col("value")))
    counted = running_in_order(values, ["patient_id", "rule_id"],
                               [F.col("charttime"), F.col("row_seq"), F.col("value")], time_bucket("charttime"),
                               {"in_range_before": (~F.col("fires")).cast("long")})
    episodes = counted.where("fires").groupBy("patient_id", "rule_id", "in_range_before").agg(
        F.min("charttime").alias("start_time"), F.max("charttime").alias("end_time"),
        F.count(F.lit(1)).alias("readings"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    if staging is not None:
        episodes = write_and_read(episodes, f"{staging}/episodes")
    numbered = number_in_order(episodes, ["patient_id", "rule_id"], [F.col("in_range_before")],
                               F.floor(F.col("in_range_before") / 65536), "episode_seq")
    return numbered.select("patient_id", "rule_id", F.col("episode_seq").cast("long").alias("episode_seq"),
                           "start_time", "end_time", "readings", "min_value", "max_value")


def cohort_vital_alerts(pivot: DataFrame) -> DataFrame:
    """The bedside rules over the charted cohort's wide rows (already averaged per time)."""
    fired = _fired(pivot, ["subject_id", "hadm_id", "stay_id", "charttime"])
    return fired.select("subject_id", "hadm_id", "stay_id", "charttime", "rule_id", "severity", "value")


def prescription_volume_alerts(prescriptions: DataFrame, min_rows: int = PRESCRIPTION_VOLUME_MIN) -> DataFrame:
    """Patients with at least ``min_rows`` prescription rows of any kind."""
    counts = prescriptions.groupBy(F.col("subject_id").alias("patient_id")).agg(
        F.count(F.lit(1)).alias("prescription_count"))
    return counts.where(F.col("prescription_count") >= min_rows).select(
        "patient_id", F.lit("prescription_volume").alias("rule_id"), F.lit("prescriptions").alias("category"),
        F.lit("medium").alias("severity"), "prescription_count",
        F.lit(f"At least {min_rows} prescription orders on record").alias("message"))


def iv_summary_alerts(prescriptions: DataFrame, examples: int = IV_EXAMPLES) -> DataFrame:
    """One low-severity alert per patient with IV orders, naming the first distinct drugs.

    Names are de-duplicated with a grouped aggregation, and the first few per patient come from
    a ranked window that Spark limits per group before the shuffle, so a patient with a very long
    drug list never gathers it in one place.
    """
    iv = prescriptions.where(is_iv("route")).select(
        F.col("subject_id").alias("patient_id"),
        F.coalesce(F.col("drug"), F.lit("unknown drug")).alias("name"))
    names = iv.groupBy("patient_id", "name").agg(F.count(F.lit(1)).alias("n"))
    per_patient = names.groupBy("patient_id").agg(
        F.sum("n").alias("iv_count"), F.count(F.lit(1)).alias("distinct_names"))
    ranked = names.withColumn("k", F.row_number().over(Window.partitionBy("patient_id").orderBy("name")))
    first = ranked.where(F.col("k") <= examples).groupBy("patient_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("k", "name"))), lambda s: s["name"]),
                     ", ").alias("examples"))
    return per_patient.join(first, "patient_id").select(
        "patient_id", F.lit("iv_summary").alias("rule_id"), F.lit("prescriptions").alias("category"),
        F.lit("low").alias("severity"), F.col("iv_count").cast("long").alias("iv_count"), "examples",
        (F.col("distinct_names") > examples).alias("has_more"))


def frequent_transfer_alerts(transfers: DataFrame, min_rows: int = FREQUENT_TRANSFER_MIN) -> DataFrame:
    counts = transfers.groupBy(F.col("subject_id").alias("patient_id")).agg(
        F.count(F.lit(1)).alias("transfer_count"))
    return counts.where(F.col("transfer_count") >= min_rows).select(
        "patient_id", F.lit("frequent_transfers").alias("rule_id"), F.lit("transfers").alias("category"),
        F.lit("medium").alias("severity"), "transfer_count",
        F.lit(f"At least {min_rows} ward movements on record").alias("message"))


def icu_passage_alerts(transfers: DataFrame) -> DataFrame:
    counts = transfers.groupBy(F.col("subject_id").alias("patient_id")).agg(
        F.count_if(is_icu("careunit")).alias("icu_count"))
    return counts.where(F.col("icu_count") > 0).select(
        "patient_id", F.lit("icu_passage").alias("rule_id"), F.lit("transfers").alias("category"),
        F.lit("medium").alias("severity"), "icu_count",
        F.lit("Passed through an intensive-care unit").alias("message"))


def model_alerts(scores: DataFrame, high_cut: float = HIGH_SCORE_CUT) -> DataFrame:
    """One alert per row labelled anomalous; below ``high_cut`` it is high, otherwise medium."""
    flagged = scores.where(F.col("label") == -1)
    return flagged.select(
        "patient_id",
        F.when(F.col("domain") == "vital_signs", F.col("entity_id")).cast("long").alias("row_seq"),
        F.lit("model").alias("rule_id"), F.col("domain").alias("category"),
        F.when(F.col("score") < high_cut, F.lit("high")).otherwise(F.lit("medium")).alias("severity"),
        "score",
        F.concat(F.lit("Anomalous "), F.col("domain"), F.lit(" pattern")).alias("title"),
        F.lit("The anomaly model scored this record below its boundary").alias("message"),
        *([F.col("order_time")] if "order_time" in scores.columns else []))


def rule_alert_rows(vitals: DataFrame | None, prescriptions: DataFrame | None,
                    transfers: DataFrame | None) -> DataFrame | None:
    """The rule part of an alert feed in feed order, as common alert rows with a section number.

    ``vitals`` has ``patient_id, row_seq`` and the five measures; ``prescriptions`` and
    ``transfers`` have ``subject_id`` as the patient column. Any part may be absent.
    """
    parts = []
    if vitals is not None:
        v = vital_rule_alerts(vitals).select(
            "patient_id", "rule_id", "row_seq", "category", "severity", "title", "message",
            F.lit(None).cast("double").alias("score"), F.lit(1).alias("section"),
            F.col("row_seq").alias("o1"), F.col("rule_rank").cast("long").alias("o2"))
        parts.append(v)

    def per_patient(df: DataFrame, rule_title: str, section: int) -> DataFrame:
        return df.select("patient_id", "rule_id", F.lit(None).cast("long").alias("row_seq"), "category",
                         "severity", F.lit(rule_title).alias("title"), "message",
                         F.lit(None).cast("double").alias("score"), F.lit(section).alias("section"),
                         F.lit(0).cast("long").alias("o1"), F.lit(0).cast("long").alias("o2"))

    if prescriptions is not None:
        parts.append(per_patient(prescription_volume_alerts(prescriptions), "High prescription volume", 2))
        iv = iv_summary_alerts(prescriptions).withColumn(
            "message", F.concat(F.lit("IV orders: "), F.col("iv_count").cast("string"), F.lit("; drugs: "),
                                F.col("examples"), F.when(F.col("has_more"), F.lit(", ...")).otherwise(F.lit(""))))
        parts.append(per_patient(iv, "Intravenous medication", 3))
    if transfers is not None:
        parts.append(per_patient(frequent_transfer_alerts(transfers), "Frequent transfers", 4))
        parts.append(per_patient(icu_passage_alerts(transfers), "Intensive-care passage", 5))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_VITAL_RULE_SQL = ",\n".join(
    "CASE WHEN {c} THEN {{'rule_id': '{m}', 'rule_rank': {r}, 'category': 'vital_signs', 'severity': '{s}', "
    "'value': {m}, 'title': '{t}', 'message': CASE WHEN {m} < {lo} THEN '{m} below {lo:g}' "
    "ELSE '{m} above {hi}' END}} END".format(
        c=f"{m} < {lo}" + (f" OR {m} > {hi}" if hi is not None else ""), m=m, r=r, s=s, t=t, lo=lo,
        hi=(f"{hi:g}" if hi is not None else ""))
    for r, (m, s, lo, hi, t) in enumerate(VITAL_RULES, start=1))

# DuckDB statements over views named after the input tables.
VITAL_RULE_ALERTS_SQL = f"""
WITH b AS (SELECT patient_id, row_seq,
                  {", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}"
                             for m in ["heart_rate", "spo2", "systolic_bp", "diastolic_bp"])}
           FROM bedside_vitals),
a AS (SELECT patient_id, row_seq, unnest([{_VITAL_RULE_SQL}]) AS x FROM b)
SELECT patient_id, row_seq, x.rule_id, CAST(x.rule_rank AS INTEGER) AS rule_rank, x.category, x.severity,
       x.value, x.title, x.message
FROM a WHERE x IS NOT NULL
"""

_OUT_OF_RANGE_SQL = "CASE {metric} " + " ".join(
    f"WHEN '{m}' THEN value < {lo}" + (f" OR value > {hi}" if hi is not None else "")
    for m, _, lo, hi, _ in VITAL_RULES) + " END"


def out_of_range_sql(metric: str) -> str:
    """The DuckDB form of :func:`out_of_range` over a column named value."""
    return _OUT_OF_RANGE_SQL.format(metric=metric)


VITAL_EPISODES_SQL = f"""
WITH long AS (
  SELECT * FROM (UNPIVOT (SELECT patient_id, row_seq, charttime, {", ".join(r[0] for r in VITAL_RULES)}
                          FROM bedside_vitals WHERE charttime IS NOT NULL)
                 ON {", ".join(r[0] for r in VITAL_RULES)} INTO NAME rule_id VALUE value)
  WHERE value IS NOT NULL AND NOT isnan(value)),
flagged AS (SELECT *, {out_of_range_sql("rule_id")} AS fires FROM long),
begun AS (SELECT *, fires AND NOT coalesce(lag(fires) OVER w, false) AS begins FROM flagged
          WINDOW w AS (PARTITION BY patient_id, rule_id ORDER BY charttime, row_seq, value)),
numbered AS (SELECT *, count_if(begins) OVER (PARTITION BY patient_id, rule_id ORDER BY charttime, row_seq, value
                                              ROWS UNBOUNDED PRECEDING) AS seq FROM begun)
SELECT patient_id, rule_id, CAST(seq AS BIGINT) AS episode_seq, min(charttime) AS start_time,
       max(charttime) AS end_time, count(*) AS readings, min(value) AS min_value, max(value) AS max_value
FROM numbered WHERE fires GROUP BY patient_id, rule_id, seq
"""

PRESCRIPTION_VOLUME_ALERTS_SQL = f"""
SELECT subject_id AS patient_id, 'prescription_volume' AS rule_id, 'prescriptions' AS category,
       'medium' AS severity, count(*) AS prescription_count,
       'At least {PRESCRIPTION_VOLUME_MIN} prescription orders on record' AS message
FROM prescriptions GROUP BY subject_id HAVING count(*) >= {PRESCRIPTION_VOLUME_MIN}
"""

IV_SUMMARY_ALERTS_SQL = f"""
WITH iv AS (SELECT subject_id AS patient_id, coalesce(drug, 'unknown drug') AS name FROM prescriptions
            WHERE contains(upper(coalesce(route, '')), 'IV')),
names AS (SELECT patient_id, name, row_number() OVER (PARTITION BY patient_id ORDER BY name) AS k
          FROM (SELECT DISTINCT patient_id, name FROM iv))
SELECT patient_id, 'iv_summary' AS rule_id, 'prescriptions' AS category, 'low' AS severity,
       (SELECT count(*) FROM iv WHERE iv.patient_id = n.patient_id) AS iv_count,
       string_agg(name, ', ' ORDER BY k) FILTER (WHERE k <= {IV_EXAMPLES}) AS examples,
       max(k) > {IV_EXAMPLES} AS has_more
FROM names n GROUP BY patient_id
"""

FREQUENT_TRANSFER_ALERTS_SQL = f"""
SELECT subject_id AS patient_id, 'frequent_transfers' AS rule_id, 'transfers' AS category,
       'medium' AS severity, count(*) AS transfer_count,
       'At least {FREQUENT_TRANSFER_MIN} ward movements on record' AS message
FROM transfers GROUP BY subject_id HAVING count(*) >= {FREQUENT_TRANSFER_MIN}
"""

ICU_PASSAGE_ALERTS_SQL = """
SELECT subject_id AS patient_id, 'icu_passage' AS rule_id, 'transfers' AS category, 'medium' AS severity,
       CAST(count_if(contains(upper(coalesce(careunit, '')), 'ICU')
                     OR contains(upper(coalesce(careunit, '')), 'INTENSIVE')) AS BIGINT) AS icu_count,
       'Passed through an intensive-care unit' AS message
FROM transfers GROUP BY subject_id
HAVING count_if(contains(upper(coalesce(careunit, '')), 'ICU')
                OR contains(upper(coalesce(careunit, '')), 'INTENSIVE')) > 0
"""
