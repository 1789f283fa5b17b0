"""Jobs that check the screening itself before its alerts are relied on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscreen.operators import alerts, audits
from wardscreen.plans.models import cohort_training_sets, feature_alignment, scored_patients
from wardscreen.session import run_folder
from wardscreen.sources.tables import read_table


def input_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each model feature, how far screened patients differ from the cohort that the models learned from."""
    return audits.input_drift(cohort_training_sets(spark, tables_dir), feature_alignment(spark, tables_dir),
                              run_folder(spark, "input_drift"))


def screening_bias_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often rule and model alerts fall on patients of each gender and age group."""
    vitals, orders, transfers = (read_table(spark, tables_dir, t) for t in ("bedside_vitals", "prescriptions", "transfers"))
    screened = vitals.select("patient_id", F.lit("vital_signs").alias("category")).unionByName(
        orders.select(F.col("subject_id").alias("patient_id"), F.lit("prescriptions").alias("category"))).unionByName(
        transfers.select(F.col("subject_id").alias("patient_id"), F.lit("transfers").alias("category")))
    return audits.screening_bias(read_table(spark, tables_dir, "patients"), screened,
                                 alerts.rule_alert_rows(vitals, orders, transfers), scored_patients(spark, tables_dir))


def outcome_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each domain's model foretells deaths of patients that it never saw."""
    folder = run_folder(spark, "outcome_validation")
    sets = audits.dated_sets(cohort_training_sets(spark, tables_dir), read_table(spark, tables_dir, "transfers"))
    return audits.outcome_validation(audits.unseen_scores(sets, folder), read_table(spark, tables_dir, "patients"), folder)
