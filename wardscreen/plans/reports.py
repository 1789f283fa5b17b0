"""Review jobs: alert feeds, patient reports, vital timelines and cohort comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardscreen.operators import alerts, models as m, reports
from wardscreen.plans import clinical
from wardscreen.plans.models import fitted_models, scored_patients
from wardscreen.session import run_folder
from wardscreen.sources.tables import read_table
from wardscreen.sources.writes import write_and_read


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def alert_feed(spark: SparkSession, tables_dir: str, scores: DataFrame | None = None,
               staging: str | None = None) -> DataFrame:
    rules = alerts.rule_alert_rows(_t(spark, tables_dir, "bedside_vitals"), _t(spark, tables_dir, "prescriptions"),
                                   _t(spark, tables_dir, "transfers"))
    return reports.alert_feed(rules, scores if scores is not None else scored_patients(spark, tables_dir), staging)


def patient_alert_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every patient's ordered rule and model alerts, written as the alert table.

    Numbering reads its input twice (positions within buckets, then bucket offsets), so the
    model scores are written first and the forest runs once.
    """
    folder = run_folder(spark, "alert_feed")
    fitted_models(spark, tables_dir)
    scores = write_and_read(scored_patients(spark, tables_dir), f"{folder}/scores")
    return write_and_read(alert_feed(spark, tables_dir, scores, staging=folder), f"{folder}/feed")


def patient_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One review row per listed patient, written as the report table.

    The model scores feed both the alert part and the domain means, so they are computed once
    and written before either reads them.
    """
    folder = run_folder(spark, "patient_report")
    fitted_models(spark, tables_dir)
    scores = write_and_read(scored_patients(spark, tables_dir), f"{folder}/scores")
    feed = write_and_read(alert_feed(spark, tables_dir, scores, staging=folder), f"{folder}/alert_feed")
    category = m.category_scores(_t(spark, tables_dir, "patients"), scores)
    report = reports.patient_report(_t(spark, tables_dir, "patients"), feed, category)
    return write_and_read(report, f"{folder}/report")


def patient_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All screened patients in the order in which a professional should review them."""
    rules = alerts.rule_alert_rows(_t(spark, tables_dir, "bedside_vitals"), _t(spark, tables_dir, "prescriptions"),
                                   _t(spark, tables_dir, "transfers"))
    return reports.patient_review_queue(scored_patients(spark, tables_dir), rules)


def vital_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vital_timeline(_t(spark, tables_dir, "bedside_vitals"))


def cohort_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient means beside the cohort's box statistics; the wide cohort vitals are written once
    because the quartiles and the whiskers each read them."""
    pivot = write_and_read(clinical.vital_pivot(spark, tables_dir), f"{run_folder(spark, 'cohort_comparison')}/pivot")
    return reports.cohort_comparison(_t(spark, tables_dir, "bedside_vitals"), pivot)


def approx_cohort_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`cohort_comparison` with sketched quartiles; the pivot is again written once."""
    folder = run_folder(spark, "approx_cohort_comparison")
    pivot = write_and_read(clinical.vital_pivot(spark, tables_dir), f"{folder}/pivot")
    return reports.cohort_comparison(_t(spark, tables_dir, "bedside_vitals"), pivot, approximate=True)
