"""Named jobs without a DuckDB statement, run over the sf0.01 tables and checked by the
properties their results must have, against brute force where it is cheap."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardscreen.operators import models as m
from wardscreen.plans import clinical, interviews, models, reports, uploads, video

from conftest import sf_dir


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.01")


def test_model_jobs(spark, folder):
    trained = {r.domain: r for r in models.domain_model_training(spark, folder).collect()}
    sizes = {d: df.count() for d, df in models.cohort_training_sets(spark, folder).items()}
    assert set(trained) == set(m.DOMAINS)
    assert len({r.version for r in trained.values()}) == 1
    for d, r in trained.items():
        assert (r.training_rows, r.trees, r.sample_size) == (sizes[d], 200, min(256, sizes[d]))

    nodes = models.isolation_forest_fit(spark, folder)
    per_domain = {r.domain: r.trees for r in nodes.groupBy("domain").agg(
        F.countDistinct("tree_id").alias("trees")).collect()}
    assert per_domain == {d: 200 for d in m.DOMAINS}
    assert nodes.where("(feature IS NULL) != (path_length IS NOT NULL)").count() == 0

    thresholds = {r.domain: r for r in models.contamination_threshold(spark, folder).collect()}
    scores = models.training_anomaly_scores(spark, folder)
    for d, r in thresholds.items():
        assert r.training_rows == sizes[d]
        # Below an interpolated 8th percentile lie floor((n - 1) * 0.08) + 1 rows, up to one more than 8%.
        assert 0.06 <= r.flagged_fraction <= 0.08 + 1 / r.training_rows
        rows = scores.where(F.col("domain") == d)
        assert rows.count() == sizes[d]
        assert rows.where("(label = -1) != (score < 0)").count() == 0


def test_scoring_jobs(spark, folder):
    matrix = models.feature_alignment(spark, folder)
    readings = spark.read.parquet(f"{folder}/bedside_vitals.parquet").count()
    rx_patients = spark.read.parquet(f"{folder}/prescriptions.parquet").select("subject_id").distinct().count()
    tr_patients = spark.read.parquet(f"{folder}/transfers.parquet").select("subject_id").distinct().count()
    counts = {r.domain: r["count"] for r in matrix.groupBy("domain").count().collect()}
    assert counts == {"vital_signs": readings, "prescriptions": rx_patients, "transfers": tr_patients}
    assert matrix.where("domain != 'vital_signs' AND f8 IS NOT NULL").count() == 0

    offsets = {d: x.offset for d, x in models.fitted_models(spark, folder).items()}
    scores = models.anomaly_scores(spark, folder)
    assert scores.count() == matrix.count()
    assert scores.where("(label = -1) != (score < 0)").count() == 0
    for r in scores.groupBy("domain").agg(F.min("score").alias("lo"), F.max("score").alias("hi")).collect():
        assert -1 - offsets[r.domain] <= r.lo and r.hi <= -offsets[r.domain]

    feed = reports.patient_alert_feed(spark, folder)
    model_rows = feed.where("rule_id = 'model'").count()
    assert model_rows == scores.where("label = -1").count()


def test_approximate_medians_within_rank_error(spark, folder):
    sets = {d: df.toPandas() for d, df in models.cohort_training_sets(spark, folder).items()}
    for r in models.approx_training_medians(spark, folder).collect():
        values = np.sort(sets[r.domain][r.feature].astype(float).dropna().to_numpy())
        assert r.non_null_rows == len(values)
        if len(values) == 0:
            assert r.median is None
            continue
        first, last = np.searchsorted(values, r.median, "left"), np.searchsorted(values, r.median, "right") - 1
        assert first <= last, "the approximate median is a training value"
        middle = (len(values) - 1) / 2
        gap = 0 if first <= middle <= last else min(abs(first - middle), abs(last - middle))
        assert gap <= 0.01 * len(values) + 1


def test_cohort_vital_alerts_by_brute_force(spark, folder):
    pivot = clinical.vital_pivot(spark, folder).toPandas()
    expected = set()
    for r in pivot.itertuples():
        key = (r.subject_id, r.hadm_id, r.stay_id, r.charttime)
        for rule, value, fires in [("heart_rate", r.heart_rate, lambda v: v > 120 or v < 45),
                                   ("spo2", r.spo2, lambda v: v < 90),
                                   ("systolic_bp", r.systolic_bp, lambda v: v < 90 or v > 180),
                                   ("diastolic_bp", r.diastolic_bp, lambda v: v < 50 or v > 120)]:
            if value == value and value is not None and fires(value):
                expected.add((*key, rule))
    got = {(r.subject_id, r.hadm_id, r.stay_id, r.charttime.to_pydatetime() if hasattr(r.charttime, "to_pydatetime")
            else r.charttime, r.rule_id) for r in clinical.cohort_vital_alerts(spark, folder).collect()}
    expected = {(a, b, c, t.to_pydatetime(), rule) for a, b, c, t, rule in expected}
    assert got == expected


def test_analysis_requests(spark, folder):
    requests = interviews.analysis_requests(spark, folder).collect()
    transcripts = {r.interview_id: r.transcript for r in interviews.transcript_assembly(spark, folder).collect()}
    assert {r.interview_id for r in requests} == set(transcripts)
    for r in requests:
        assert r.transcript == transcripts[r.interview_id]
        assert r.transcript in r.prompt
        if r.transcript:
            assert r.prompt.count(r.transcript) == 1
        assert (r.temperature, r.max_output_tokens) == (0.0, 4096)
        assert r.response_fields == ["chief_complaint", "symptoms_reported", "relevant_history",
                                     "possible_conditions", "red_flags", "recommendation", "notes"]


def test_report_sinks(spark, folder, tmp_path):
    digest = {r.interview_id: r for r in
              interviews.interview_report_sink(spark, folder, f"{tmp_path}/interviews").collect()}
    results = {r.interview_id: r for r in interviews.analysis_results(spark, folder).collect()}
    assert set(digest) == set(results)
    for k, d in digest.items():
        a = results[k]
        assert d.complaint == (a.chief_complaint or "-")
        assert d.recommendation == (a.recommendation or "-")
        assert d.symptoms == (", ".join(a.symptoms_reported) or "-")
        assert d.red_flag_count == len(a.red_flags)
        assert d.show_notes == (a.notes != "")
        assert d.condition_lines == [f"{c.condition} ({c.confidence})" for c in a.possible_conditions]

    written = {r.interview_id: r for r in spark.read.json(f"{tmp_path}/interviews/analyses").collect()}
    assert {k: r.recommendation for k, r in written.items()} == {k: r.recommendation for k, r in results.items()}
    lines = spark.read.json(f"{tmp_path}/interviews/transcripts").groupBy("interview_id").count().collect()
    # Interviews without a response have a transcript too, but no digest.
    assert {r.interview_id: r["count"] for r in lines if r.interview_id in digest} == {
        k: len(d.transcript_lines) for k, d in digest.items() if d.transcript_lines}
    text = "\n".join(r.value for r in spark.read.text(f"{tmp_path}/interviews/text").collect())
    assert text.count("Chief complaint: ") == len(digest)
    reasons = [f"{c.condition} ({c.confidence}): {c.rationale}" for a in results.values() for c in a.possible_conditions
               if c.rationale]
    assert reasons and all(reason in text for reason in reasons)

    evaluations = {r.video_id: r for r in video.video_evaluation(spark, folder).collect()}
    for r in video.video_report_sink(spark, folder, run_time="2150-01-01T00:00:00",
                                     folder=f"{tmp_path}/videos").collect():
        e = evaluations[r.video_id]
        assert r.status == e.status.upper()
        assert r.presence_percent == int(np.floor(e.patient_presence_rate * 100 + 0.5))
        assert r.anomaly_percent == pytest.approx(round(e.anomaly_rate * 100, 2))
        assert r.finding_lines == [f"[{f.severity.upper()}] {f.finding_type}" for f in e.findings]
    assert len(evaluations) == spark.read.parquet(f"{folder}/videos.parquet").count()
    envelopes = [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/videos/json").collect()]
    assert {(e["type"], e["timestamp"]) for e in envelopes} == {("video_evaluation", "2150-01-01T00:00:00")}
    assert {e["summary"]["video_id"]: e["summary"]["status"] for e in envelopes} == {
        k: e.status for k, e in evaluations.items()}
    assert spark.read.text(f"{tmp_path}/videos/text").where("value LIKE 'Status: %'").count() == len(evaluations)


def test_upload_jobs_agree(spark, folder):
    outcomes = uploads.archive_ingest(spark, folder)
    members = uploads.archive_members(spark, folder)
    typed = {(r.archive_path, r.member_path): r.file_type for r in uploads.file_classification(spark, folder).collect()}
    listed = {(r.archive_path, r.member_path) for r in members.collect()}
    assert listed == set(typed)
    from_outcomes = {(r.archive_path, r.member_path): r.file_type for r in outcomes.where("member_path IS NOT NULL").collect()}
    assert from_outcomes == typed
    processed = {f"{r.upload_id}/{r.member_path}" for r in outcomes.where("outcome = 'processed'").collect()}
    alert_keys = {r.patient_key for r in uploads.workbook_patient_alerts(spark, folder).collect()}
    assert alert_keys <= processed
    report_keys = {r.patient_key for r in uploads.workbook_patient_report(spark, folder).collect()}
    assert report_keys == processed
