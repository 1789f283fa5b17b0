"""Upload jobs: archives expanded, classified, validated and ingested with an outcome per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscreen.operators import alerts, interviews as iv, models as m, reports, video
from wardscreen.plans.models import fitted_models
from wardscreen.session import run_folder
from wardscreen.sources import archives as ar, workbooks as wb
from wardscreen.sources.tables import read_table
from wardscreen.sources.writes import write_and_read

OUTCOME_COLUMNS = ["upload_id", "archive_path", "member_path", "file_type", "outcome", "reason"]


def expanded(spark: SparkSession, tables_dir: str, reads: bool = True) -> DataFrame:
    return ar.expanded_archives(read_table(spark, tables_dir, "upload_archives"), reads)


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.archive_members(expanded(spark, tables_dir, reads=False))


def file_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.file_classification(archive_members(spark, tables_dir))


def container_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.container_validation(expanded(spark, tables_dir))


def ooxml_workbooks(members: DataFrame) -> DataFrame:
    """Members typed as workbooks that carry the OOXML (ZIP) signature, keyed per patient.

    The key names the archive's content, so an archive uploaded twice gives each workbook once.
    """
    books = members.where((F.col("archive_status") == "ok") & (ar.file_type(F.col("member_path")) == "xls")
                          & ar.is_ooxml(F.col("content")))
    keyed = books.select(F.concat_ws("/", "upload_id", "member_path").alias("patient_key"), "content")
    return keyed.dropDuplicates(["patient_key"])


def workbook_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wb.workbook_rows(wb.workbook_reads(ooxml_workbooks(expanded(spark, tables_dir))))


def record_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wb.record_cleaning(workbook_rows(spark, tables_dir))


def workbook_alerts(cleaned: DataFrame) -> DataFrame:
    """Rule alerts of workbook patients, numbered in feed order per workbook."""
    inputs = wb.patient_inputs(cleaned)
    rules = alerts.rule_alert_rows(inputs["vitals"], inputs["prescriptions"], inputs["transfers"])
    feed = reports.alert_feed(rules, None)
    return feed.select(F.col("patient_id").alias("patient_key"), "alert_seq", "rule_id", "row_seq", "category",
                       "severity")


def staged_workbooks(spark: SparkSession, tables_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Expanded archives and parsed workbooks, each written once under ``folder``.

    Every alert rule and sheet reads the parsed rows; writing them keeps the archives from being
    expanded and the workbooks from being parsed once per branch, and cuts the lineage.
    """
    members = write_and_read(ar.expanded_archives(read_table(spark, tables_dir, "upload_archives")),
                             f"{folder}/members")
    reads = write_and_read(wb.workbook_reads(ooxml_workbooks(members)), f"{folder}/workbook_reads")
    return members, reads


def workbook_patient_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, reads = staged_workbooks(spark, tables_dir, run_folder(spark, "workbook_alerts"))
    return workbook_alerts(wb.record_cleaning(wb.workbook_rows(reads)))


def typed_members(members: DataFrame) -> DataFrame:
    """Members of readable archives with their file type and what their first bytes say."""
    head = F.coalesce(F.col("head"), F.lit(b"").cast("binary"))
    return members.where(F.col("archive_status") == "ok").select(
        "upload_id", "archive_path", "member_path", "damaged", "oversized", ar.file_type(F.col("member_path")).alias("file_type"),
        ar.video_signature_ok(head).alias("video_ok"), ar.is_ooxml(head).alias("ooxml"),
        ar.is_legacy_workbook(head).alias("legacy"),
        F.concat_ws("/", "upload_id", "member_path").alias("patient_key"))


def ingest(archives: DataFrame, folder: str) -> DataFrame:
    """Ingest archives into ``folder``: patient inputs per sheet and the outcome table.

    The expanded members are written once and reused by every branch; each file's outcome is
    a row, so a failing file never stops the others.
    """
    members = write_and_read(ar.expanded_archives(archives), f"{folder}/members")
    reads = write_and_read(wb.workbook_reads(ooxml_workbooks(members)), f"{folder}/workbook_reads")
    cleaned = wb.record_cleaning(wb.workbook_rows(reads))
    for name, df in wb.patient_inputs(cleaned).items():
        df.write.mode("overwrite").parquet(f"{folder}/patient_inputs/{name}")

    readable = reads.where(F.col("sheet").isNull()).select("patient_key", "readable")
    typed = typed_members(members).join(readable, "patient_key", "left")
    kind = F.col("file_type")

    def result(outcome: str, reason: str | None):
        return F.struct(F.lit(outcome).alias("o"), F.lit(reason).cast("string").alias("r"))

    outcome = (F.when(kind == "ignored", result("ignored", None))
               .when(F.col("damaged"), result("error", "damaged_member"))
               .when((kind == "video") & ~F.col("video_ok"), result("rejected", "bad_signature"))
               .when((kind == "xls") & ~(F.col("ooxml") | F.col("legacy")), result("rejected", "bad_signature"))
               .when((kind == "xls") & F.col("legacy"), result("error", "legacy_workbook"))
               .when(F.col("oversized"), result("error", "oversized_workbook"))
               .when((kind == "xls") & F.coalesce(F.col("readable"), F.lit(False)), result("processed", None))
               .when(kind == "xls", result("error", "unreadable_workbook"))
               .when(kind == "video", result("pending", "awaiting_detections"))
               .otherwise(result("pending", "awaiting_transcript")))
    files = typed.select("upload_id", "archive_path", "member_path", "file_type",
                         outcome["o"].alias("outcome"), outcome["r"].alias("reason"))
    rejected = members.where(F.col("archive_status") != "ok").select(
        "upload_id", "archive_path", F.lit(None).cast("string").alias("member_path"),
        F.lit(None).cast("string").alias("file_type"), F.lit("rejected").alias("outcome"),
        F.col("archive_status").alias("reason"))
    return write_and_read(files.unionByName(rejected).select(*OUTCOME_COLUMNS), f"{folder}/outcomes")


def archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest(read_table(spark, tables_dir, "upload_archives"), run_folder(spark, "ingest"))


def workbook_report(cleaned: DataFrame, patients: DataFrame, models: dict, staging: str | None = None) -> DataFrame:
    """The full review row of each workbook patient: rule and model alerts in feed order and the
    three domain scores, scored with models fitted on the charted cohort.

    ``patients`` lists the readable workbooks' ``patient_key``; one without rows in a domain has
    that domain missing. A workbook row's order id is its row in the sheet. Scores are written
    under ``staging`` when given, so that the forest runs once for the feed and the means.
    """
    inputs = wb.patient_inputs(cleaned)
    rules = alerts.rule_alert_rows(inputs["vitals"], inputs["prescriptions"], inputs["transfers"])
    orders = inputs["prescriptions"].withColumn("pharmacy_id", F.col("row_seq"))
    scores = m.anomaly_scores(m.scoring_matrix(inputs["vitals"], orders, inputs["transfers"], models), models)
    if staging is not None:
        scores = write_and_read(scores, f"{staging}/scores")
    feed = reports.alert_feed(rules, scores, staging)
    listed = patients.select(F.col("patient_key").alias("subject_id"))
    report = reports.patient_report(listed, feed, m.category_scores(listed, scores))
    return report.withColumnRenamed("patient_id", "patient_key")


def workbook_patient_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One review row per uploaded workbook patient, as the upload flow reports each workbook."""
    folder = run_folder(spark, "workbook_report")
    _, reads = staged_workbooks(spark, tables_dir, folder)
    patients = reads.where(F.col("sheet").isNull() & F.col("readable")).select("patient_key")
    cleaned = wb.record_cleaning(wb.workbook_rows(reads))
    report = workbook_report(cleaned, patients, fitted_models(spark, tables_dir), staging=folder)
    return write_and_read(report, f"{folder}/report")


def linked_media(members: DataFrame, links: DataFrame) -> DataFrame:
    """Valid video and audio members with the recording or interview they became, null where not known."""
    kind = F.col("file_type")
    media = typed_members(members).where(~F.col("damaged") & ((kind == "audio") | ((kind == "video") & F.col("video_ok"))))
    keys = ["archive_path", "member_path"]
    # Repeated links of a file count once.
    known = links.groupBy(*keys).agg(F.max("video_id").alias("video"), F.max("interview_id").alias("interview"))
    return media.join(known, keys, "left").select(
        *keys, "file_type", F.when(kind == "video", F.col("video")).alias("video_id"),
        F.when(kind == "audio", F.col("interview")).alias("interview_id"))


def media_results(media: DataFrame, evaluations: DataFrame, transcripts: DataFrame, analyses: DataFrame) -> DataFrame:
    """Each media file with its recording's evaluation or its interview's transcript and analysis.

    A file whose recording has no evaluation, or whose interview has no transcript, stays pending.
    """
    videos = evaluations.select("video_id", F.col("status").alias("video_status"),
                                F.transform("findings", lambda f: f["finding_type"]).alias("finding_types"))
    lines = F.transform("possible_conditions", lambda c: F.concat(
        c["condition"], F.lit(" ("), c["confidence"], F.lit("): "), c["rationale"]))
    interviews = transcripts.select("interview_id", "transcript").join(
        analyses.select("interview_id", "chief_complaint", lines.alias("condition_lines")), "interview_id", "left")
    joined = media.join(videos, "video_id", "left").join(interviews, "interview_id", "left")
    done = F.col("video_status").isNotNull() | F.col("transcript").isNotNull()
    return joined.select(
        "archive_path", "member_path", "file_type",
        F.when(done, F.lit("processed")).otherwise(F.lit("pending")).alias("outcome"),
        F.when(done, F.col("video_id")).alias("video_id"), "video_status", "finding_types",
        F.when(done, F.col("interview_id")).alias("interview_id"), "transcript", "chief_complaint", "condition_lines")


def uploaded_media_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results of uploaded video and audio files; only the recordings and interviews they name are evaluated."""
    folder = run_folder(spark, "uploaded_media")
    media = write_and_read(linked_media(expanded(spark, tables_dir), read_table(spark, tables_dir, "media_links")),
                           f"{folder}/media")

    def named(table: str, key: str) -> DataFrame:
        return read_table(spark, tables_dir, table).join(media.select(key), key, "left_semi")

    frames = named("frames", "video_id")
    records = write_and_read(
        video.detection_records(named("detections", "video_id"), frames, read_table(spark, tables_dir, "object_classes")),
        f"{folder}/records")
    recordings = named("videos", "video_id").join(frames.select("video_id"), "video_id", "left_semi")
    evaluations = video.evaluation_of(recordings, video.frame_sampling(frames), records)
    responses = iv.latest_responses(named("model_responses", "interview_id"))
    return media_results(media, evaluations, iv.transcript_assembly(named("utterances", "interview_id")),
                         iv.analysis_records(iv.response_recovery(responses)))
