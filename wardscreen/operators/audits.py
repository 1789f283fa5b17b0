"""Checks of the screening itself: input drift, alert rates by patient group, and deaths after anomalous records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscreen.functions.exprs import strip_unicode
from wardscreen.functions.ordering import running_in_order
from wardscreen.operators import models as m, prescriptions as rx, transfers as tr, vitals
from wardscreen.sources.writes import write_and_read

#: Decimals to which feature values are compared.
DECIMALS = 6
#: Parts into which subjects are split; each is scored by models fitted on the others.
FOLDS = 3
HORIZON_DAYS = 30


def _stacked(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- input drift

def _value_counts(matrix: DataFrame, side: str) -> DataFrame:
    """``domain, ordinal, value, <side>``: how often each feature of an aligned matrix has each value."""
    long = matrix.select("domain", F.posexplode(F.array(*m.MATRIX_COLUMNS)).alias("ordinal", "value"))
    value = F.when(~F.isnan("value"), F.round("value", DECIMALS))
    return long.groupBy("domain", "ordinal", value.alias("value")).agg(F.count(F.lit(1)).alias(side))


def input_drift(sets: dict[str, DataFrame], screened: DataFrame, folder: str) -> DataFrame:
    """How far the screened patients' features (an aligned matrix) lie from those of the training sets.

    ``distance`` is the greatest difference between the two cumulative distributions: 0 for equal ones, 1 if one side
    lies wholly above the other, null if a side has no values. Rows are counted by value before anything is sorted, and
    the cumulative counts run over ranges of values, so neither a frequent value nor a long feature fills a task.
    Intermediate tables go to ``folder``.
    """
    training = _stacked([m.training_matrix(domain, rows) for domain, rows in sets.items()])
    counts = _stacked([_value_counts(training, "training").withColumn("screened", F.lit(0).cast("long")),
                       _value_counts(screened, "screened").withColumn("training", F.lit(0).cast("long"))])
    feature = ["domain", "ordinal"]
    counts = write_and_read(counts.groupBy(*feature, "value").agg(
        F.sum("training").alias("training"), F.sum("screened").alias("screened")), f"{folder}/value_counts")
    sides = ["training", "screened"]
    totals = counts.groupBy(*feature).agg(
        *[F.sum(s).alias(f"{s}_rows") for s in sides],
        *[F.sum(F.when(F.col("value").isNotNull(), F.col(s)).otherwise(0)).alias(f"{s}_values") for s in sides])
    below = running_in_order(counts.where("value is not null"), feature, [F.col("value")], None,
                             {f"{s}_below": F.col(s) for s in sides})
    share = {s: F.try_divide(f"{s}_below", f"{s}_values") for s in sides}
    distances = below.join(F.broadcast(totals), feature).groupBy(*feature).agg(
        F.max(F.abs(share["training"] - share["screened"])).alias("distance"))
    every = m.feature_list(counts.sparkSession)
    return every.join(F.broadcast(totals), feature, "left").join(F.broadcast(distances), feature, "left").select(
        "domain", "feature", *[F.coalesce(f"{s}_rows", F.lit(0)).cast("long").alias(f"{s}_rows") for s in sides],
        *[F.try_divide(F.col(f"{s}_rows") - F.col(f"{s}_values"), F.col(f"{s}_rows")).alias(f"{s}_missing") for s in sides],
        "distance")


# ---------------------------------------------------------------- alert rates by patient group

def screening_bias(patients: DataFrame, screened: DataFrame, rule_rows: DataFrame, scores: DataFrame) -> DataFrame:
    """How many screened patients of each gender and age group have rule alerts and model alerts, per category.

    ``screened`` has ``patient_id, category`` for every row that was screened, ``rule_rows`` the alerts of the rules and
    ``scores`` the labelled model scores. Everything is reduced to one row per patient and category before it meets
    ``patients``. Genders other than F and M, and ages that are missing, count as ``unknown``.
    """
    def flagged(rows: DataFrame, flag: str) -> DataFrame:
        return rows.select("patient_id", "category", *[F.lit(int(f == flag)).alias(f) for f in ("row", "rule", "model")])

    anomalous = scores.where("label = -1").select("patient_id", F.col("domain").alias("category"))
    seen = _stacked([flagged(screened, "row"), flagged(rule_rows, "rule"), flagged(anomalous, "model")]).groupBy(
        "patient_id", "category").agg(*[F.max(f).alias(f) for f in ("row", "rule", "model")]).where("row = 1")

    gender = F.upper(strip_unicode("gender"))
    decade = (F.floor(F.col("anchor_age") / 10) * 10).cast("string")
    groups = F.array(
        F.struct(F.lit("gender").alias("attribute"), F.when(gender.isin("F", "M"), gender).otherwise("unknown").alias("group_value")),
        F.struct(F.lit("age").alias("attribute"), F.coalesce(decade, F.lit("unknown")).alias("group_value")))
    members = patients.select(F.col("subject_id").alias("patient_id"), F.inline(groups))
    counts = seen.join(members, "patient_id").groupBy("attribute", "group_value", "category").agg(
        F.count(F.lit(1)).alias("screened_patients"), F.sum("rule").alias("rule_patients"), F.sum("model").alias("model_patients"))
    return counts.select(
        "attribute", "group_value", "category", "screened_patients",
        "rule_patients", (F.col("rule_patients") / F.col("screened_patients")).alias("rule_share"),
        "model_patients", (F.col("model_patients") / F.col("screened_patients")).alias("model_share"))


# ---------------------------------------------------------------- deaths after anomalous records

def dated_sets(sets: dict[str, DataFrame], transfers: DataFrame) -> dict[str, DataFrame]:
    """The training sets with each row's ``date``: an admission's is that of its latest movement."""
    latest = transfers.where("hadm_id is not null").groupBy("subject_id", "hadm_id").agg(
        F.to_date(F.max(F.greatest("intime", "outtime"))).alias("date"))
    return {"vital_signs": sets["vital_signs"].withColumn("date", F.to_date("charttime")),
            "prescriptions": sets["prescriptions"].withColumn("date", F.col("day")),
            "transfers": sets["transfers"].join(latest, ["subject_id", "hadm_id"], "left")}


def unseen_scores(sets: dict[str, DataFrame], folder: str, folds: int = FOLDS, **fit_args) -> DataFrame:
    """``domain, subject_id, date, score`` of every row of the dated sets, by a model that saw none of its subject.

    Subjects are split by a hash of their id into ``folds`` parts. A domain needs subjects in at least two parts;
    otherwise the fit finds nothing to learn from and fails. Intermediate tables go to ``folder``.
    """
    sets = m.written_sets(sets, f"{folder}/sets")
    part = F.pmod(F.xxhash64(F.lit("fold"), "subject_id"), F.lit(folds))
    scored = []
    for fold in range(folds):
        models = m.fit_models({d: rows.where(part != fold) for d, rows in sets.items()}, staging=f"{folder}/fit-{fold}", **fit_args)
        for domain, rows in sets.items():
            keys = rows.where(part == fold).select(
                F.lit(domain).alias("domain"), "subject_id", "date", *m.aligned_features(domain))
            scored.append(m.label_scores(m.score_matrix(keys, {domain: models[domain]}, ["subject_id", "date"]), models))
    return _stacked(scored).select("domain", "subject_id", "date", "score")


def outcome_validation(scores: DataFrame, patients: DataFrame, folder: str, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Whether low scores come before deaths: counts per domain and the area under the ROC curve.

    A row counts as ``died`` if its subject died within ``horizon_days`` after its date. Rows without a date, after the
    death, or of unlisted subjects are left out. ``auc`` is the chance that a died row scores lower than another one,
    ties counting half: rows are counted by score, and a running count over ranges of scores ranks them, so the
    number of pairs does not matter. Intermediate tables go to ``folder``.
    """
    days = F.datediff(F.to_date("dod"), F.col("date"))
    counted = scores.where("date is not null").join(patients.select("subject_id", "dod"), "subject_id").where(
        days.isNull() | (days >= 0))
    died = F.coalesce(days <= horizon_days, F.lit(False))
    by_score = write_and_read(counted.groupBy("domain", "score").agg(
        F.count_if(died).alias("died"), F.count_if(~died).alias("others")), f"{folder}/by_score")
    low = F.col("score") < 0
    totals = by_score.groupBy("domain").agg(
        F.sum(F.col("died") + F.col("others")).alias("scored_rows"), F.sum("died").alias("died_rows"),
        F.sum(F.when(low, F.col("died") + F.col("others")).otherwise(0)).alias("flagged_rows"),
        F.sum(F.when(low, F.col("died")).otherwise(0)).alias("flagged_died_rows"))
    ranked = running_in_order(by_score, ["domain"], [F.col("score")], None, {"died_below": F.col("died")})
    won = ranked.groupBy("domain").agg(F.sum(F.col("others") * (F.col("died_below") - F.col("died") / 2)).alias("won"))
    pairs = F.col("died_rows").cast("double") * (F.col("scored_rows") - F.col("died_rows"))
    every = m.feature_list(scores.sparkSession).select("domain").distinct()
    counts = ["scored_rows", "died_rows", "flagged_rows", "flagged_died_rows"]
    return every.join(F.broadcast(totals), "domain", "left").join(F.broadcast(won), "domain", "left").select(
        "domain", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.try_divide("won", pairs).alias("auc"))


_FEATURE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{domain}' AS domain, '{feature}' AS feature, {trained} AS trained, "
    f"CASE WHEN NOT isnan(CAST({feature} AS DOUBLE)) THEN round(CAST({feature} AS DOUBLE), {DECIMALS}) END AS value "
    f"FROM {domain}_{trained}"
    for domain, features in m.DOMAIN_FEATURES.items() for feature in features for trained in (1, 0))

#: DuckDB over views named chartevents, bedside_vitals, prescriptions and transfers.
INPUT_DRIFT_SQL = f"""
WITH vital_signs_1 AS ({vitals.VITAL_TRAINING_FEATURES_SQL}), vital_signs_0 AS ({vitals.PATIENT_VITAL_FEATURES_SQL}),
prescriptions_1 AS ({rx.DAILY_PRESCRIPTION_FEATURES_SQL}), prescriptions_0 AS ({rx.PATIENT_PRESCRIPTION_FEATURES_SQL}),
transfers_1 AS ({tr.ADMISSION_TRANSFER_FEATURES_SQL}), transfers_0 AS ({tr.PATIENT_TRANSFER_FEATURES_SQL}),
long AS ({_FEATURE_COUNTS_SQL}),
totals AS (
  SELECT domain, feature, count(*) FILTER (WHERE trained = 1) AS training_rows, count(*) FILTER (WHERE trained = 0) AS screened_rows,
         count(value) FILTER (WHERE trained = 1) AS training_values, count(value) FILTER (WHERE trained = 0) AS screened_values
  FROM long GROUP BY domain, feature),
below AS (
  SELECT domain, feature, sum(count(*) FILTER (WHERE trained = 1)) OVER w AS training, sum(count(*) FILTER (WHERE trained = 0)) OVER w AS screened
  FROM long WHERE value IS NOT NULL GROUP BY domain, feature, value WINDOW w AS (PARTITION BY domain, feature ORDER BY value))
SELECT domain, feature, training_rows, screened_rows, 1 - training_values / training_rows AS training_missing,
       1 - screened_values / screened_rows AS screened_missing,
       max(abs(training / nullif(training_values, 0) - screened / nullif(screened_values, 0))) AS distance
FROM totals LEFT JOIN below USING (domain, feature) GROUP BY ALL"""
