"""Episodes, simultaneous orders, care units, the review queue, route screening and uploaded media."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardscreen.functions.exprs import dose_number
from wardscreen.operators import alerts, care_units, prescriptions as rx, reports
from wardscreen.plans import clinical, interviews, models, reports as plans, uploads, video
from wardscreen.sources.tables import read_table

from conftest import assert_same_rows, duck, sf_dir

CASES = [
    ("vital_episodes", alerts.VITAL_EPISODES_SQL),
    ("simultaneous_prescriptions", rx.SIMULTANEOUS_PRESCRIPTIONS_SQL),
    ("care_unit_vitals", care_units.CARE_UNIT_VITALS_SQL),
]


def at(hour: float) -> dt.datetime:
    return dt.datetime(2150, 1, 1) + dt.timedelta(hours=hour)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, sf):
    folder = sf_dir(sf)
    assert_same_rows(getattr(clinical, name)(spark, folder), duck(folder), sql)


def test_episodes_cross_days_and_end_at_a_value_in_range(spark):
    rates = [(1, 130.0, 1), (30, 30.0, 2), (31, None, 3), (80, 125.0, 4), (81, 80.0, 5), (81, 140.0, 6), (None, 140.0, 7)]
    rows = [(1, seq, None if hour is None else at(hour), rate, None, None, None, None) for hour, rate, seq in rates]
    df = spark.createDataFrame(rows, "patient_id long, row_seq long, charttime timestamp_ntz, heart_rate double, "
                                     "spo2 double, systolic_bp double, diastolic_bp double, mean_bp double")
    got = [tuple(r) for r in alerts.vital_episodes(df).orderBy("episode_seq").collect()]
    assert got == [(1, "heart_rate", 1, at(1), at(80), 3, 30.0, 130.0), (1, "heart_rate", 2, at(81), at(81), 1, 140.0, 140.0)]
    assert alerts.vital_episodes(df.limit(0)).count() == 0


def test_an_order_that_ends_as_another_begins_does_not_overlap_it(spark):
    spans = [(0, 2), (2, 4), (2, 4), (3, 5), (10, 1500), (11, 12), (11, 12), (7, 7), (9, 8), (None, 3)]
    df = spark.createDataFrame([(1, None if a is None else at(a), at(b)) for a, b in spans],
                               "subject_id long, starttime timestamp_ntz, stoptime timestamp_ntz")
    assert [tuple(r) for r in rx.simultaneous_prescriptions(df, limit=2).collect()] == [(1, 3, at(3), 3.0)]
    assert [tuple(r) for r in rx.simultaneous_prescriptions(df, limit=4).collect()] == [(1, 3, at(3), 0.0)]


def test_review_queue_by_brute_force(spark):
    folder = sf_dir("sf0.01")
    places = {"vital_signs": 1, "prescriptions": 2, "transfers": 3}
    per_patient = {}
    for r in models.anomaly_scores(spark, folder).collect():
        per_patient.setdefault(r.patient_id, []).append((r.score, places[r.domain], r.entity_id, r.domain, r.label))
    counts = {}
    for r in plans.patient_alert_feed(spark, folder).where("rule_id <> 'model'").collect():
        n, high = counts.get(r.patient_id, (0, 0))
        counts[r.patient_id] = (n + 1, high + (r.severity == "high"))
    expected = []
    for patient, rows in per_patient.items():
        score, _, entity, domain, _ = min(rows)
        expected.append((score, patient, domain, entity, len(rows), sum(row[-1] == -1 for row in rows),
                         *counts.get(patient, (0, 0))))
    got = plans.patient_review_queue(spark, folder).orderBy("review_rank").collect()
    assert [r.review_rank for r in got] == list(range(1, len(expected) + 1))
    assert [(r.score, r.patient_id, r.domain, r.entity_id, r.scored_rows, r.anomalous_rows, r.rule_alerts,
             r.high_rule_alerts) for r in got] == sorted(expected)


def test_review_queue_breaks_ties_by_domain_and_record(spark):
    scores = spark.createDataFrame(
        [(2, "transfers", 2, -0.5, -1), (2, "vital_signs", 9, -0.5, -1), (2, "vital_signs", 8, -0.5, -1),
         (1, "prescriptions", 1, -0.5, -1)], "patient_id long, domain string, entity_id long, score double, label int")
    rules = spark.createDataFrame([(2, "high"), (2, "low")], "patient_id long, severity string")
    got = [tuple(r) for r in reports.patient_review_queue(scores, rules).orderBy("review_rank").collect()]
    assert got == [(1, 1, -0.5, "prescriptions", 1, 1, 1, 0, 0), (2, 2, -0.5, "vital_signs", 8, 3, 3, 2, 1)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_route_screening_scores_real_changes(spark, sf):
    folder = sf_dir(sf)
    got = {r.patient_id: r for r in models.prescription_route_screening(spark, folder).collect()}
    orders = {}
    far = dt.datetime.max
    rows = read_table(spark, folder, "prescriptions")
    for r in rows.withColumn("dose", dose_number("dose_val_rx")).collect():
        changes = orders.setdefault(r.subject_id, {})
        if r.drug is not None:
            changes.setdefault(r.drug, []).append((r.starttime or far, r.pharmacy_id is None, r.pharmacy_id or 0,
                                                   r.dose is None, r.dose or 0, r.route or ""))
    expected = {p: sum(a[-1] != b[-1] for rows in drugs.values() for a, b in zip(sorted(rows), sorted(rows)[1:]))
                for p, drugs in orders.items()}
    assert {p: r.route_change_count for p, r in got.items()} == expected
    assert sum(expected.values()) > 0
    assert all((r.label == -1) == (r.score < 0) for r in got.values())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_uploaded_media_carry_their_results(spark, sf):
    folder = sf_dir(sf)
    got = {(r.archive_path, r.member_path): r for r in uploads.uploaded_media_results(spark, folder).collect()}
    pending = {(r.archive_path, r.member_path): r.file_type for r in
               uploads.archive_ingest(spark, folder).where("outcome = 'pending'").collect()}
    assert {k: r.file_type for k, r in got.items()} == pending
    links = {(r.archive_path, r.member_path): r for r in read_table(spark, folder, "media_links").collect()}
    framed = {r.video_id for r in read_table(spark, folder, "frames").select("video_id").distinct().collect()}
    evaluations = {r.video_id: r for r in video.video_evaluation(spark, folder).collect()}
    transcripts = {r.interview_id: r.transcript for r in interviews.transcript_assembly(spark, folder).collect()}
    analyses = {r.interview_id: r for r in interviews.analysis_results(spark, folder).collect()}
    for key, kind in pending.items():
        link, want = links.get(key), ("pending", *[None] * 7)
        if link and kind == "video" and link.video_id in evaluations and link.video_id in framed:
            e = evaluations[link.video_id]
            want = ("processed", link.video_id, e.status, [f.finding_type for f in e.findings], *[None] * 4)
        elif link and kind == "audio" and link.interview_id in transcripts:
            a = analyses.get(link.interview_id)
            lines = a and [f"{c.condition} ({c.confidence}): {c.rationale}" for c in a.possible_conditions]
            want = ("processed", None, None, None, link.interview_id, transcripts[link.interview_id],
                    a and a.chief_complaint, lines)
        assert tuple(got[key])[3:] == want, key
    assert {r.outcome for r in got.values()} == {"processed", "pending"}
