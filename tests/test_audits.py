"""Input drift, alert rates by group and deaths after anomalous records, against SQL and plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, sf_dir
from wardscreen.operators import audits
from wardscreen.operators import models as m
from wardscreen.plans import audits as plans, models, reports
from wardscreen.sources.tables import read_table


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_drift_matches_sql(spark, sf):
    found = plans.input_drift(spark, sf_dir(sf))
    assert found.count() == 22
    assert_same_rows(found, duck(sf_dir(sf)), audits.INPUT_DRIFT_SQL)


def test_drift_of_equal_apart_and_absent_values(spark, tmp_path):
    names = m.DOMAIN_FEATURES["transfers"]
    rows = [(1, i, *[float(i)] * 5, None, float("nan")) for i in range(4)]
    sets = {"transfers": spark.createDataFrame(
        rows, "subject_id long, hadm_id long, " + ", ".join(f"{n} double" for n in names))}
    screened = m.training_matrix("transfers", sets["transfers"]).withColumn("f2", F.col("f2") + 10).withColumn("f3", F.col("f3") + 2)
    found = {r.feature: tuple(r)[2:] for r in audits.input_drift(sets, screened, str(tmp_path / "some")).collect() if r.domain == "transfers"}
    assert [found[n][4] for n in names] == [0.0, 1.0, 0.5, 0.0, 0.0, None, None]
    assert found[names[6]] == (4, 4, 1.0, 1.0, None)
    none = audits.input_drift({"transfers": sets["transfers"].limit(0)}, screened.limit(0), str(tmp_path / "none")).collect()
    assert len(none) == 22 and {tuple(r)[2:] for r in none} == {(0, 0, None, None, None)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_alert_rates_match_the_feed(spark, sf):
    folder = sf_dir(sf)
    people = {r.subject_id: r for r in read_table(spark, folder, "patients").collect()}
    columns = {"vital_signs": ("bedside_vitals", "patient_id"), "prescriptions": ("prescriptions", "subject_id"),
               "transfers": ("transfers", "subject_id")}
    seen = {c: {r[0] for r in read_table(spark, folder, t).select(k).distinct().collect()} for c, (t, k) in columns.items()}
    alerted = defaultdict(set)
    for r in reports.patient_alert_feed(spark, folder).select("patient_id", "category", "rule_id").distinct().collect():
        alerted[r.category, r.rule_id == "model"].add(r.patient_id)
    want = defaultdict(lambda: [0, 0, 0])
    for category, patients in seen.items():
        for p in patients & set(people):
            gender = (people[p].gender or "").strip().upper()
            for group in (("gender", gender if gender in ("F", "M") else "unknown"), ("age", str(people[p].anchor_age // 10 * 10))):
                counts = want[(*group, category)]
                for i, hit in enumerate((True, p in alerted[category, False], p in alerted[category, True])):
                    counts[i] += hit
    found = plans.screening_bias_audit(spark, folder).collect()
    assert {tuple(r)[:3]: [r.screened_patients, r.rule_patients, r.model_patients] for r in found} == want
    assert all(r.rule_share == r.rule_patients / r.screened_patients for r in found)


def test_every_row_is_scored_once_by_a_model_without_its_subject(spark, tmp_path):
    folder = sf_dir("sf0.001")
    sets = audits.dated_sets(models.cohort_training_sets(spark, folder), read_table(spark, folder, "transfers"))
    scores = audits.unseen_scores(sets, str(tmp_path), folds=2, trees=10).groupBy("domain", "subject_id").count()
    want = {(d, r.subject_id): r["count"] for d, rows in sets.items() for r in rows.groupBy("subject_id").count().collect()}
    assert {(r.domain, r.subject_id): r["count"] for r in scores.collect()} == want
    for domain in sets:
        learned = [{r[0] for r in spark.read.parquet(f"{tmp_path}/fit-{i}/{domain}").select("subject_id").distinct().collect()}
                   for i in (0, 1)]
        assert not learned[0] & learned[1] and learned[0] | learned[1] == {s for d, s in want if d == domain}


def test_deaths_within_the_horizon_against_all_pairs(spark, tmp_path):
    """Made-up scores with ties; subject 1 dies on day 40, subject 2 lives, subject 3 is not listed."""
    day = dt.date(2150, 1, 1)
    rows = [("vital_signs", 1 + i % 3, None if i == 4 else day + dt.timedelta(i), (i * 7 % 11 - 4) / 10) for i in range(60)]
    patients = spark.createDataFrame([(1, dt.datetime(2150, 2, 10, 5)), (2, None)], "subject_id long, dod timestamp_ntz")
    scores = spark.createDataFrame(rows, "domain string, subject_id long, date date, score double")
    found = {r.domain: tuple(r)[1:] for r in audits.outcome_validation(scores, patients, str(tmp_path)).collect()}
    kept = [(s == 1 and (dt.date(2150, 2, 10) - d).days <= 30, x) for _, s, d, x in rows
            if d and s < 3 and (s == 2 or d <= dt.date(2150, 2, 10))]
    died, others = ([x for hit, x in kept if hit == which] for which in (True, False))
    auc = sum((a < b) + (a == b) / 2 for a in died for b in others) / len(died) / len(others)
    assert found["vital_signs"] == (len(kept), len(died), sum(x < 0 for _, x in kept), sum(x < 0 for x in died), pytest.approx(auc))
    assert found["transfers"] == (0, 0, 0, 0, None)
