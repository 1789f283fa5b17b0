"""Report outputs: timelines and cohort comparison against DuckDB, feeds and reports by their rules."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from wardscreen.operators import reports
from wardscreen.plans import reports as plans

from conftest import assert_same_rows, duck, sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_vital_timeline(spark, sf):
    folder = sf_dir(sf)
    assert_same_rows(plans.vital_timeline(spark, folder), duck(folder), reports.VITAL_TIMELINE_SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_cohort_comparison(spark, sf):
    folder = sf_dir(sf)
    assert_same_rows(plans.cohort_comparison(spark, folder), duck(folder), reports.COHORT_COMPARISON_SQL)


def test_approx_cohort_comparison_within_rank_error(spark):
    import bisect

    from wardscreen.operators.vitals import VITAL_METRICS, VITAL_PIVOT_SQL
    folder = sf_dir("sf0.01")
    con = duck(folder)
    cohort = {m: sorted(v for (v,) in con.sql(f"SELECT {m} FROM ({VITAL_PIVOT_SQL}) WHERE {m} IS NOT NULL").fetchall())
              for m in VITAL_METRICS}
    exact = {(r.patient_id, r.metric): r for r in plans.cohort_comparison(spark, folder).collect()}
    approx = plans.approx_cohort_comparison(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.patient_id, r.metric)]
        assert (r.patient_mean is None and e.patient_mean is None) or abs(r.patient_mean - e.patient_mean) < 1e-9
        values = cohort[r.metric]
        n = len(values)
        for p, q in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
            first, last = bisect.bisect_left(values, q), bisect.bisect_right(values, q) - 1
            assert first <= last, "the approximate quantile is a cohort value"
            target = (n - 1) * p
            assert min(abs(first - target), abs(last - target), 0 if first <= target <= last else n) <= 0.01 * n


def test_alert_feed_is_numbered_without_gaps(spark):
    folder = sf_dir("sf0.01")
    feed = plans.alert_feed(spark, folder)
    gaps = feed.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"), F.max("alert_seq").alias("m"),
                                          F.min("alert_seq").alias("lo"))
    assert gaps.where((F.col("n") != F.col("m")) | (F.col("lo") != 1)).count() == 0
    assert feed.groupBy("patient_id", "alert_seq").count().where("count > 1").count() == 0


def test_feed_order_and_report_rows_by_brute_force(spark):
    from wardscreen.operators import alerts
    from wardscreen.plans.models import scored_patients
    from wardscreen.sources.tables import read_table

    folder = sf_dir("sf0.01")
    v, p, t = (read_table(spark, folder, n) for n in ["bedside_vitals", "prescriptions", "transfers"])
    expected = {}
    for r in alerts.vital_rule_alerts(v).collect():
        expected.setdefault(r.patient_id, []).append((1, r.row_seq, r.rule_rank, r.rule_id))
    for section, df in [(2, alerts.prescription_volume_alerts(p)), (3, alerts.iv_summary_alerts(p)),
                        (4, alerts.frequent_transfer_alerts(t)), (5, alerts.icu_passage_alerts(t))]:
        for r in df.collect():
            expected.setdefault(r.patient_id, []).append((section, 0, 0, r.rule_id))
    rank = {"vital_signs": 6, "prescriptions": 7, "transfers": 8}
    far = datetime.datetime.max
    for r in scored_patients(spark, folder).where("label = -1").collect():
        key = (r.order_time is None, r.order_time or far, r.entity_id if r.domain == "vital_signs" else 0)
        expected.setdefault(r.patient_id, []).append((rank[r.domain], key, 0, "model"))

    report = {r.patient_id: r for r in plans.patient_report(spark, folder).collect()}
    patients = [r.subject_id for r in read_table(spark, folder, "patients").collect()]
    assert sorted(report) == sorted(patients)
    for pid, rows in expected.items():
        if pid not in report:
            continue
        want = [rule for *_, rule in sorted(rows, key=lambda x: (x[0], x[1], x[2]))]
        got = [a.rule_id for a in report[pid].alerts]
        assert got == want, pid
        assert [a.alert_seq for a in report[pid].alerts] == list(range(1, len(want) + 1))
    for r in report.values():
        for d in ["vital_signs", "prescriptions", "transfers"]:
            score, cls = r[f"{d}_score"], r[f"{d}_class"]
            assert cls == ("missing" if score is None else "anomalous" if score < 0 else "normal")
