"""Interview jobs: each takes ``(spark, tables_dir)`` and reads utterances or model responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardscreen.operators import interviews as iv, search
from wardscreen.session import run_folder
from wardscreen.sources.tables import read_table
from wardscreen.sources.writes import write_and_read


def _utterances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "utterances")


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_responses")


def transcript_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iv.transcript_assembly(_utterances(spark, tables_dir))


def transcript_redaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iv.transcript_redaction(_utterances(spark, tables_dir))


def analysis_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One batch request per interview, written as the request table."""
    requests = iv.analysis_requests(transcript_assembly(spark, tables_dir))
    return write_and_read(requests, run_folder(spark, "analysis_requests"))


def response_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iv.response_recovery(_responses(spark, tables_dir)).drop("response")


def analysis_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iv.analysis_normalization(iv.response_recovery(_responses(spark, tables_dir)))


def condition_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iv.condition_normalization(analysis_normalization(spark, tables_dir))


def unparsed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses with no JSON object, written as the quarantine table."""
    quarantine = iv.unparsed_responses(iv.response_recovery(_responses(spark, tables_dir)))
    return write_and_read(quarantine, run_folder(spark, "unparsed_responses"))


def analysis_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = iv.latest_responses(_responses(spark, tables_dir))
    return iv.analysis_records(iv.response_recovery(latest))


def analysis_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each interview's latest response as its final analysis; unparsed ones also quarantined."""
    folder = run_folder(spark, "analysis_results")
    results = write_and_read(analysis_records(spark, tables_dir), f"{folder}/analysis")
    quarantine = results.where("NOT parsed").select("interview_id", "received_at", "raw_response")
    quarantine.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return results


def interview_report_sink(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write transcript JSON, analysis JSON and a text digest per interview; return the digest rows."""
    folder = folder or run_folder(spark, "interview_report")
    analyses = write_and_read(analysis_records(spark, tables_dir), f"{folder}/analysis_table")
    utterances = _utterances(spark, tables_dir)
    iv.transcript_lines(utterances).write.mode("overwrite").json(f"{folder}/transcripts")
    analyses.write.mode("overwrite").json(f"{folder}/analyses")
    digest = write_and_read(iv.interview_digest(analyses, utterances), f"{folder}/digest")
    iv.digest_text(digest, analyses).select("value").write.mode("overwrite").text(f"{folder}/text")
    return digest


def interview_search(spark: SparkSession, tables_dir: str, terms: Sequence[str] = ("chest", "dizzy", "febre")) -> DataFrame:
    """Index everything that was said, then rank the interviews that mention any of the clinical ``terms``."""
    folder = run_folder(spark, "interview_search")
    search.index_interviews(_utterances(spark, tables_dir), folder)
    return search.search_interviews(spark, folder, terms)
