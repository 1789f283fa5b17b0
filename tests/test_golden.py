"""Golden cases: a stable and an extreme patient, and the boundary rows of each clinical rule."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from wardscreen.operators import alerts, prescriptions as rx, reports, transfers as tr, vitals
from wardscreen.operators.forest import Forest, average_path_length

VITALS = ("patient_id long, row_seq long, charttime timestamp_ntz, heart_rate double, spo2 double, "
          "systolic_bp double, diastolic_bp double, mean_bp double")
RX = ("subject_id long, hadm_id long, pharmacy_id long, starttime timestamp_ntz, stoptime timestamp_ntz, "
      "drug string, dose_val_rx string, dose_unit_rx string, route string")
TR = ("subject_id long, hadm_id long, transfer_id long, eventtype string, careunit string, "
      "intime timestamp_ntz, outtime timestamp_ntz")
CHART = ("subject_id long, hadm_id long, stay_id long, charttime timestamp_ntz, storetime timestamp_ntz, "
         "itemid long, valuenum double, valueuom string, warning int")


def at(hour: int, minute: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2150, 1, day, 0, 0) + dt.timedelta(hours=hour, minutes=minute)


@pytest.fixture(scope="module")
def demo(spark):
    """Made-up stable patient 1 and extreme patient 2."""
    v = spark.createDataFrame([
        (1, 1, at(8), 78.0, 97.0, 118.0, 72.0, 88.0), (1, 2, at(10), 80.0, 96.0, 122.0, 74.0, 90.0),
        (2, 3, at(8), 82.0, 96.0, 120.0, 75.0, 90.0), (2, 4, at(10), 132.0, 86.0, 82.0, 45.0, 58.0)], VITALS)
    orders = [(1, 10, 1, at(8), at(32), "Example Analgesic", "500", "mg", "PO")]
    orders += [(2, 20, 100 + i, at(8, i), at(8, i + 30), f"Extreme Drug {i % 80}", str(20000 + 100 * i), "mg", "IV")
               for i in range(120)]
    p = spark.createDataFrame(orders, RX)
    t = spark.createDataFrame([
        (1, 10, 1, "admit", "Medicine", at(6), at(54)),
        (2, 20, 2, "admit", "Medicine", at(6), at(8)),
        (2, 20, 3, "transfer", "Medical Intensive Care Unit", at(8), at(11)),
        (2, 20, 4, "transfer", "Stepdown Unit", at(11), at(14)),
        (2, 20, 5, "transfer", "Surgical Intensive Care Unit", at(14), at(18))], TR)
    return v, p, t


def test_demo_vital_deltas(demo):
    v, _, _ = demo
    rows = {r.row_seq: r for r in vitals.patient_vital_features(v).collect()}
    assert (rows[2].heart_rate_delta, rows[2].spo2_delta, rows[2].systolic_bp_delta) == (2.0, -1.0, 4.0)
    assert (rows[4].heart_rate_delta, rows[4].spo2_delta, rows[4].systolic_bp_delta) == (50.0, -10.0, -38.0)
    assert rows[1].heart_rate_delta is None and rows[3].heart_rate_delta is None


def test_demo_prescription_and_transfer_features(demo):
    _, p, t = demo
    g3 = {r.patient_id: tuple(r)[1:] for r in rx.patient_prescription_features(p).collect()}
    assert g3[1] == (1, 1, 0, 500.0, 500.0, 0, 0)
    assert g3[2] == (120, 80, 120, 25950.0, 31900.0, 40, 0)
    g5 = {r.patient_id: tuple(r)[1:] for r in tr.patient_transfer_features(t).collect()}
    assert g5[1] == (1, 1, 48.0, 48.0, 48.0, 0, 0)
    assert g5[2] == (4, 4, 12.0, 3.0, 2.0, 2, 4)


def test_demo_rule_alerts(demo):
    v, p, t = demo
    feed = reports.alert_feed(alerts.rule_alert_rows(v, p, t), None)
    got = [(r.patient_id, r.alert_seq, r.rule_id, r.severity) for r in feed.orderBy("patient_id", "alert_seq").collect()]
    assert got == [(2, 1, "heart_rate", "high"), (2, 2, "spo2", "high"), (2, 3, "systolic_bp", "medium"),
                   (2, 4, "diastolic_bp", "medium"), (2, 5, "prescription_volume", "medium"),
                   (2, 6, "iv_summary", "low"), (2, 7, "frequent_transfers", "medium"), (2, 8, "icu_passage", "medium")]
    iv = alerts.iv_summary_alerts(p).first()
    assert (iv.iv_count, iv.has_more) == (120, True)
    assert iv.examples == "Extreme Drug 0, Extreme Drug 1, Extreme Drug 10, Extreme Drug 11, Extreme Drug 12"


def test_dose_and_route_texts(spark):
    doses = ["2-4", "1,000", ".5", "-3", "1e-05", "abc", None]
    routes = ["iv drip", "IVPCA", "PO", None, "IV", "ivpb", "PO/NG"]
    rows = [(1, 1, i, at(8), None, "d", d, "mg", r) for i, (d, r) in enumerate(zip(doses, routes))]
    df = spark.createDataFrame(rows, RX)
    got = sorted(rx.dose_extraction(df).collect(), key=lambda r: r.pharmacy_id)
    assert [r.dose for r in got] == [2.0, 1.0, 0.5, -3.0, 1.0, None, None]
    flags = sorted(rx.iv_route_flag(df).collect(), key=lambda r: r.pharmacy_id)
    assert [r.is_iv for r in flags] == [True, True, False, False, True, True, False]


def test_stay_hours_and_units(spark):
    rows = [(1, 1, 1, "transfer", "MICU", at(8), at(7)), (1, 1, 2, "transfer", "Coronary Care Unit (CCU)", at(8), at(8)),
            (1, 1, 3, "transfer", None, at(8), at(9, 30)), (1, 1, 4, "transfer", "Neuro intensive care", at(8), at(14)),
            (1, 1, 5, "discharge", None, at(20), None)]
    df = spark.createDataFrame(rows, TR)
    got = sorted(tr.stay_durations(df).collect(), key=lambda r: r.transfer_id)
    assert [r.hours for r in got] == [0.0, 0.0, 1.5, 6.0, 0.0]
    assert [r.is_quick for r in got] == [False, False, True, False, False]
    icu = sorted(tr.icu_unit_flag(df).collect(), key=lambda r: r.transfer_id)
    assert [r.is_icu for r in icu] == [True, False, False, True, False]
    g4 = tr.admission_transfer_features(df.where("transfer_id IN (2, 3)")).first()
    g5 = tr.patient_transfer_features(df.where("transfer_id IN (2, 3)")).first()
    assert (g4.transfer_count, g5.transfer_count) == (1, 2)


def test_adjacent_row_deltas_and_dose_changes(spark):
    v = spark.createDataFrame([(1, i, at(8 + i), hr, 95.0, 120.0, 80.0, 90.0)
                               for i, hr in enumerate([1.0, None, 4.0, 6.0])], VITALS)
    deltas = [r.heart_rate_delta for r in vitals.patient_vital_features(v).orderBy("row_seq").collect()]
    assert deltas == [None, None, None, 2.0]

    orders = [(1, 1, i, at(8 + i), None, "d", dose, "mg", route)
              for i, (dose, route) in enumerate([("5", "PO"), ("5", "IV"), ("10", "IV"), (None, "PO"), ("20", "PO")])]
    df = spark.createDataFrame(orders, RX)
    changed = [r.dose_changed for r in rx.dose_changes(df).orderBy("pharmacy_id").collect()]
    assert changed == [False, False, True, False, False]
    four = spark.createDataFrame(orders[:4], RX)
    default = rx.daily_prescription_features(four).first().route_change_count
    counted = rx.daily_prescription_features(four, count_route_changes=True).first().route_change_count
    assert (default, counted) == (0, 2)


def test_pivot_averages_codes_and_drops_unkeyed_rows(spark):
    rows = [(1, 10, 100, at(8), at(8), 220179, 100.0, "mmHg", 0), (1, 10, 100, at(8), at(8), 220050, 110.0, "mmHg", 0),
            (1, None, 100, at(8), at(8), 220045, 70.0, "bpm", 0)]
    pivot = vitals.vital_pivot(vitals.vital_observations(spark.createDataFrame(rows, CHART))).collect()
    assert len(pivot) == 1 and pivot[0].systolic_bp == 105.0 and pivot[0].heart_rate is None


def test_vital_rule_bounds_do_not_fire(spark):
    rows = [(1, 1, at(8), 45.0, 90.0, 90.0, 50.0, 1.0), (1, 2, at(9), 120.0, 95.0, 180.0, 120.0, 1.0),
            (1, 3, at(10), float("nan"), float("nan"), float("nan"), float("nan"), 1.0)]
    assert alerts.vital_rule_alerts(spark.createDataFrame(rows, VITALS)).count() == 0


def test_count_rules_fire_at_their_minimum(spark):
    rxs = [(p, 1, p * 100 + i, at(8), None, "d", "1", "mg", "PO") for p, n in [(1, 7), (2, 8)] for i in range(n)]
    trs = [(p, 1, p * 100 + i, "transfer", "Medicine", at(8), at(9)) for p, n in [(1, 3), (2, 4)] for i in range(n)]
    assert [r.patient_id for r in alerts.prescription_volume_alerts(spark.createDataFrame(rxs, RX)).collect()] == [2]
    assert [r.patient_id for r in alerts.frequent_transfer_alerts(spark.createDataFrame(trs, TR)).collect()] == [2]


def test_model_alert_severity(spark):
    scores = spark.createDataFrame(
        [(1, "transfers", 1, 0.0, 1), (2, "transfers", 2, -0.01, -1), (3, "transfers", 3, -0.05, -1),
         (4, "transfers", 4, -0.06, -1)], "patient_id long, domain string, entity_id long, score double, label int")
    got = {r.patient_id: r.severity for r in alerts.model_alerts(scores).collect()}
    assert got == {2: "medium", 3: "medium", 4: "high"}


def test_one_split_tree_scores():
    c = average_path_length
    nodes = [(0, 0, 0, 0.5, 1, 2, 0.0), (0, 1, -1, 0.0, 0, 0, 1.0), (0, 2, -1, 0.0, 0, 0, 1 + float(c([3])[0]))]
    scores = Forest.from_nodes(nodes, sample_size=4).raw_scores(np.array([[0.0], [1.0]]))
    assert scores[0] == pytest.approx(-0.687744, abs=1e-6)
    assert scores[1] == pytest.approx(-0.437660, abs=1e-6)


def test_no_nan_reaches_a_rule(spark):
    rows = [(1, 1, at(8), float("nan"), 80.0, None, None, None)]
    got = alerts.vital_rule_alerts(spark.createDataFrame(rows, VITALS)).select("rule_id").collect()
    assert [r.rule_id for r in got] == ["spo2"]


def test_many_copies_of_one_order_match_sql(spark):
    import duckdb

    from conftest import assert_same_rows

    # Made-up orders: one order repeated 500 times among changing doses and routes, some null.
    rows = [(1, 1, 7, at(9), None, "A", "10", "mg", "PO")] * 500
    rows += [(1, 1, i, at(8 + i), None, "A", str(5 * i), "mg", route) for i, route in
             enumerate(["PO", "IV", None, "iv drip", "PO", None])]
    rows += [(1, 1, 50, at(9), None, None, "3", "mg", "IV")] * 3 + [(2, None, 60, None, None, "B", None, None, None)] * 4
    df = spark.createDataFrame(rows, RX)
    con = duckdb.connect()
    con.register("prescriptions", df.toPandas())
    assert_same_rows(rx.dose_changes(df), con, rx.DOSE_CHANGES_SQL)
    assert_same_rows(rx.route_changes(df), con, rx.ROUTE_CHANGES_SQL)
    assert_same_rows(rx.daily_prescription_features(df), con, rx.DAILY_PRESCRIPTION_FEATURES_SQL)
    assert_same_rows(rx.patient_prescription_features(df), con, rx.PATIENT_PRESCRIPTION_FEATURES_SQL)
    assert rx.dose_changes(df).count() == 506
