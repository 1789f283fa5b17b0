"""Physical plan shapes: jobs built from column expressions run no Python, nothing funnels the
data through a single partition, and scans read only the columns they use."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from wardscreen.plans import clinical, interviews, video

from conftest import sf_dir

PYTHON_NODES = re.compile(r"MapInPandas|MapInArrow|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas")

EXPRESSION_JOBS = {
    "vital_observations": clinical.vital_observations,
    "vital_pivot": clinical.vital_pivot,
    "vital_training_features": clinical.vital_training_features,
    "patient_vital_features": clinical.patient_vital_features,
    "dose_changes": clinical.dose_changes,
    "route_changes": clinical.route_changes,
    "daily_prescription_features": clinical.daily_prescription_features,
    "patient_prescription_features": clinical.patient_prescription_features,
    "admission_transfer_features": clinical.admission_transfer_features,
    "patient_transfer_features": clinical.patient_transfer_features,
    "vital_rule_alerts": clinical.vital_rule_alerts,
    "cohort_vital_alerts": clinical.cohort_vital_alerts,
    "prescription_volume_alerts": clinical.prescription_volume_alerts,
    "iv_summary_alerts": clinical.iv_summary_alerts,
    "frequent_transfer_alerts": clinical.frequent_transfer_alerts,
    "icu_passage_alerts": clinical.icu_passage_alerts,
    "detection_records": video.detection_records,
    "object_class_counts": video.object_class_counts,
    "video_statistics": video.video_statistics,
    "presence_and_crowding": video.presence_and_crowding,
    "video_findings": video.video_findings,
    "transcript_assembly": interviews.transcript_assembly,
    "transcript_redaction": interviews.transcript_redaction,
}


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(EXPRESSION_JOBS))
def test_expression_jobs_stay_in_the_jvm_and_partitioned(spark, name):
    plan = _plan(EXPRESSION_JOBS[name](spark, sf_dir("sf0.01")))
    assert not PYTHON_NODES.search(plan)
    assert "SinglePartition" not in plan


def test_vital_scan_prunes_columns_and_pushes_the_code_filter(spark):
    plan = _plan(clinical.vital_pivot(spark, sf_dir("sf0.01")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "valueuom" not in schema and "storetime" not in schema and "warning" not in schema
    assert re.search(r"PushedFilters: \[[^\]]*In\(itemid", plan)


def test_pivot_is_one_exchange(spark):
    plan = _plan(clinical.vital_pivot(spark, sf_dir("sf0.01")))
    assert len(re.findall(r"^\(\d+\) Exchange$", plan, re.M)) == 1
