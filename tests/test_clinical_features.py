"""Clinical features and rule alerts against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardscreen.operators.forest import tree_sample
from wardscreen.operators import alerts, prescriptions as rx, transfers as tr, vitals
from wardscreen.plans import clinical

from conftest import assert_same_rows, duck, sf_dir

CASES = [
    ("vital_observations", vitals.VITAL_OBSERVATIONS_SQL),
    ("vital_pivot", vitals.VITAL_PIVOT_SQL),
    ("vital_training_features", vitals.VITAL_TRAINING_FEATURES_SQL),
    ("patient_vital_features", vitals.PATIENT_VITAL_FEATURES_SQL),
    ("dose_extraction", rx.DOSE_EXTRACTION_SQL),
    ("iv_route_flag", rx.IV_ROUTE_FLAG_SQL),
    ("dose_changes", rx.DOSE_CHANGES_SQL),
    ("route_changes", rx.ROUTE_CHANGES_SQL),
    ("daily_prescription_features", rx.DAILY_PRESCRIPTION_FEATURES_SQL),
    ("patient_prescription_features", rx.PATIENT_PRESCRIPTION_FEATURES_SQL),
    ("stay_durations", tr.STAY_DURATIONS_SQL),
    ("icu_unit_flag", tr.ICU_UNIT_FLAG_SQL),
    ("admission_transfer_features", tr.ADMISSION_TRANSFER_FEATURES_SQL),
    ("patient_transfer_features", tr.PATIENT_TRANSFER_FEATURES_SQL),
    ("vital_rule_alerts", alerts.VITAL_RULE_ALERTS_SQL),
    ("prescription_volume_alerts", alerts.PRESCRIPTION_VOLUME_ALERTS_SQL),
    ("iv_summary_alerts", alerts.IV_SUMMARY_ALERTS_SQL),
    ("frequent_transfer_alerts", alerts.FREQUENT_TRANSFER_ALERTS_SQL),
    ("icu_passage_alerts", alerts.ICU_PASSAGE_ALERTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, sf):
    folder = sf_dir(sf)
    df = getattr(clinical, name)(spark, folder)
    assert_same_rows(df, duck(folder), sql)


def test_orders_that_differ_only_in_route_keep_their_rows(spark):
    rows = [(1, 1, 7, "x", "2150-01-01 08:00:00", "5", r) for r in ("IV", "PO", "PR", "IM", "SC")] * 3
    df = spark.createDataFrame(rows, "subject_id long, hadm_id long, pharmacy_id long, drug string, starttime string, "
                                     "dose_val_rx string, route string")
    df = df.withColumn("starttime", F.col("starttime").cast("timestamp_ntz"))
    assert rx.dose_changes(df).count() == 15
    assert rx.route_changes(df).first().route_change_count == 4


def test_trees_sample_by_one_rule():
    for pool in (51_199, 51_200):
        draws = [set(tree_sample(pool, 256, 42, tree).tolist()) for tree in range(3)]
        assert all(len(d) == 256 and max(d) - min(d) > 10_000 for d in draws)
