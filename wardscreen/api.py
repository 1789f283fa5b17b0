"""DataFrames in, DataFrames out: the entry points of the screening workflow.

These are the calls a screening service makes: fit or reuse the cohort models, turn patient
inputs into an ordered alert feed and a review report, evaluate recordings from their detections,
prepare model requests for interviews and read the model's answers back, and ingest uploaded
archives. Patient inputs are tables keyed by patient: ``vitals`` with ``patient_id, row_seq,
charttime`` and the five measures; ``prescriptions`` and ``transfers`` with ``subject_id`` as the
patient column.

What a call reads more than once, such as model scores, it first writes under ``staging``: by default a new
folder of the shared storage that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardscreen.operators import alerts, interviews, models as m, reports, video
from wardscreen.plans import uploads
from wardscreen.session import run_folder
from wardscreen.sources.writes import write_and_read


def fit_models(chartevents: DataFrame, prescriptions: DataFrame, transfers: DataFrame,
               count_route_changes: bool = False, staging: str | None = None) -> dict[str, m.DomainModel]:
    """Fit the three domain models on the charted cohort."""
    sets = m.training_sets(chartevents, prescriptions, transfers, count_route_changes)
    return m.fit_models(sets, staging=staging, count_route_changes=count_route_changes)


def load_or_fit(spark: SparkSession, folder: str, chartevents: DataFrame, prescriptions: DataFrame,
                transfers: DataFrame, version: str = m.MODEL_VERSION) -> tuple[dict[str, m.DomainModel], str]:
    """Reuse the models saved in ``folder`` when all three carry ``version``, else refit all three.

    Returns the models and ``loaded`` or ``trained``.
    """
    return m.load_or_fit(spark, folder, lambda: m.training_sets(chartevents, prescriptions, transfers), version)


def anomaly_scores(vitals: DataFrame | None, prescriptions: DataFrame | None, transfers: DataFrame | None,
                   models: dict[str, m.DomainModel]) -> DataFrame:
    """Score every reading (vitals) and every patient's history (prescriptions, transfers)."""
    return m.anomaly_scores(m.scoring_matrix(vitals, prescriptions, transfers, models), models)


def _written_scores(vitals, prescriptions, transfers, models, staging: str) -> DataFrame:
    return write_and_read(anomaly_scores(vitals, prescriptions, transfers, models), f"{staging}/scores")


def _folder(staging: str | None, *tables: DataFrame | None) -> str:
    return staging or run_folder(next(t for t in tables if t is not None).sparkSession, "screening")


def alert_feed(vitals: DataFrame | None, prescriptions: DataFrame | None, transfers: DataFrame | None,
               models: dict[str, m.DomainModel] | None = None, staging: str | None = None) -> DataFrame:
    """Every patient's rule alerts, then model alerts when models are given, numbered in order."""
    staging = _folder(staging, vitals, prescriptions, transfers)
    rules = alerts.rule_alert_rows(vitals, prescriptions, transfers)
    scores = _written_scores(vitals, prescriptions, transfers, models, staging) if models else None
    return reports.alert_feed(rules, scores, staging)


def patient_report(patients: DataFrame, vitals: DataFrame | None, prescriptions: DataFrame | None,
                   transfers: DataFrame | None, models: dict[str, m.DomainModel],
                   staging: str | None = None) -> DataFrame:
    """One review row per patient of ``patients`` (column ``subject_id``): alerts and domain scores."""
    staging = _folder(staging, patients)
    scores = _written_scores(vitals, prescriptions, transfers, models, staging)
    feed = reports.alert_feed(alerts.rule_alert_rows(vitals, prescriptions, transfers), scores, staging)
    return reports.patient_report(patients, feed, m.category_scores(patients, scores))


def evaluate_videos(videos: DataFrame, frames: DataFrame, detections: DataFrame, classes: DataFrame,
                    sample_rate: int = video.SAMPLE_RATE, min_confidence: float = video.MIN_CONFIDENCE) -> DataFrame:
    """One quality record per recording from the detector's frame and detection tables."""
    return video.video_evaluation(videos, frames, detections, classes, sample_rate, min_confidence)


def analysis_requests(utterances: DataFrame) -> DataFrame:
    """One batch model request per interview, built from its assembled transcript."""
    return interviews.analysis_requests(interviews.transcript_assembly(utterances))


def parse_analyses(responses: DataFrame) -> DataFrame:
    """The final analysis of each interview from its latest model response."""
    return interviews.analysis_records(interviews.response_recovery(interviews.latest_responses(responses)))


def ingest(archives: DataFrame, folder: str) -> DataFrame:
    """Ingest uploaded archives into ``folder``; returns the outcome of every archive and file."""
    return uploads.ingest(archives, folder)
