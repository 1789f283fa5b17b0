"""Clinical jobs: each takes ``(spark, tables_dir)``, reads the tables it needs and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardscreen.operators import (alerts, care_units, drug_names, level_shifts, pathways, prescriptions as rx, survival,
                                  transfers as tr, vitals)
from wardscreen.session import run_folder
from wardscreen.sources.tables import read_table
from wardscreen.sources.writes import write_and_read


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def vital_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vitals.vital_observations(_t(spark, tables_dir, "chartevents"))


def vital_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vitals.vital_pivot(vital_observations(spark, tables_dir))


def vital_training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vitals.vital_training_features(vital_pivot(spark, tables_dir))


def patient_vital_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vitals.patient_vital_features(_t(spark, tables_dir, "bedside_vitals"))


def dose_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rx.dose_extraction(_t(spark, tables_dir, "prescriptions"))


def iv_route_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rx.iv_route_flag(_t(spark, tables_dir, "prescriptions"))


def dose_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rx.dose_changes(_t(spark, tables_dir, "prescriptions"))


def route_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rx.route_changes(_t(spark, tables_dir, "prescriptions"))


def daily_prescription_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rx.daily_prescription_features(_t(spark, tables_dir, "prescriptions"))


def patient_prescription_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rx.patient_prescription_features(_t(spark, tables_dir, "prescriptions"))


def stay_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.stay_durations(_t(spark, tables_dir, "transfers"))


def icu_unit_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.icu_unit_flag(_t(spark, tables_dir, "transfers"))


def admission_transfer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.admission_transfer_features(_t(spark, tables_dir, "transfers"))


def patient_transfer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.patient_transfer_features(_t(spark, tables_dir, "transfers"))


def vital_rule_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.vital_rule_alerts(_t(spark, tables_dir, "bedside_vitals"))


def cohort_vital_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.cohort_vital_alerts(vital_pivot(spark, tables_dir))


def prescription_volume_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.prescription_volume_alerts(_t(spark, tables_dir, "prescriptions"))


def iv_summary_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.iv_summary_alerts(_t(spark, tables_dir, "prescriptions"))


def frequent_transfer_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.frequent_transfer_alerts(_t(spark, tables_dir, "transfers"))


def icu_passage_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.icu_passage_alerts(_t(spark, tables_dir, "transfers"))


def vital_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.vital_episodes(_t(spark, tables_dir, "bedside_vitals"), run_folder(spark, "vital_episodes"))


def simultaneous_prescriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rx.simultaneous_prescriptions(_t(spark, tables_dir, "prescriptions"))


def care_unit_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return care_units.care_unit_vitals(_t(spark, tables_dir, "chartevents"), _t(spark, tables_dir, "transfers"))


def vital_quantile_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of each vital sign per care unit and day with all totals, merged from written sketches."""
    sketches = care_units.vital_sketches(_t(spark, tables_dir, "chartevents"), _t(spark, tables_dir, "transfers"))
    return care_units.vital_quantile_rollup(
        write_and_read(sketches, f"{run_folder(spark, 'vital_quantile_rollup')}/sketches"))


def drug_name_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of a drug name in the orders, with the name that it stands for."""
    return drug_names.drug_name_groups(_t(spark, tables_dir, "prescriptions"), run_folder(spark, "drug_names"))


def stay_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each care unit, the share of patients still there after each length of stay."""
    return survival.stay_survival(_t(spark, tables_dir, "transfers"), run_folder(spark, "stay_survival"))


def ward_pathways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of successive care units, how many admissions took them and how often each leads on to its last unit."""
    return pathways.ward_pathways(_t(spark, tables_dir, "transfers"), run_folder(spark, "ward_pathways"))


def vital_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lasting changes in the level of each charted vital sign within a stay."""
    return level_shifts.vital_level_shifts(vital_pivot(spark, tables_dir))
