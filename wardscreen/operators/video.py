"""Recording-quality analytics over frame and object-detection tables.

All per-video results are small (one row per recording); the work is in the frame and detection
tables, which are joined on (video_id, frame_index) so that one very long recording spreads over
every task instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscreen.functions.exprs import ratio_half_up_4

SAMPLE_RATE = 15
MIN_CONFIDENCE = 0.25
UNEXPECTED_MIN_CONFIDENCE = 0.45
# Objects that should not appear in a clinical recording, by detector class name.
UNEXPECTED_CLASSES = ["cell phone", "bottle", "scissors", "knife"]
PERSON = "person"
CROWD_MIN_PEOPLE = 3
PRESENCE_WARNING = 0.7
PRESENCE_CRITICAL = 0.5
CROWD_WARNING = 0.2
UNEXPECTED_FRAMES_WARNING = 3
UNEXPECTED_RATE_WARNING = 0.01
UNEXPECTED_RATE_CRITICAL = 0.2

# Finding texts: (finding_type, evidence, impact, recommendation).
FINDING_TEXTS = {
    "low_patient_visibility": ("A person is visible in too few analysed frames",
                               "The procedure cannot be followed on the recording",
                               "Film from a place that shows the whole treatment area"),
    "crowded_scene_interference": ("Three or more people appear in many analysed frames",
                                   "People block the view of the procedure",
                                   "Keep the view of the patient clear"),
    "unexpected_objects": ("Objects that do not belong in a clinical recording were detected",
                           "Foreign objects may signal a safety or privacy problem",
                           "Review the flagged frames"),
    "procedure_ok": ("No quality problem was detected", "None", "No action needed"),
}
SEVERITY_RANK = {"normal": 0, "warning": 1, "critical": 2}


def frame_sampling(frames: DataFrame, sample_rate: int = SAMPLE_RATE) -> DataFrame:
    """Frames whose zero-based index is a multiple of ``sample_rate``: the analysed frames."""
    if sample_rate < 1:
        raise ValueError("sample_rate must be at least 1")
    return frames.where(F.col("frame_index") % F.lit(sample_rate) == 0).select("video_id", "frame_index")


def named_detections(detections: DataFrame, frames: DataFrame, classes: DataFrame,
                     sample_rate: int = SAMPLE_RATE, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Detections on analysed frames at or above the confidence, with their class name and as detected."""
    analysed = frame_sampling(frames, sample_rate)
    kept = detections.where((F.col("confidence") >= F.lit(min_confidence))
                            & (F.col("frame_index") % F.lit(sample_rate) == 0))
    on_frames = kept.join(analysed, ["video_id", "frame_index"], "left_semi")
    names = classes.select("class_id", "class_name")
    named = on_frames.join(names, "class_id", "left")
    return named.withColumn("class_name", F.coalesce(
        F.col("class_name"), F.concat(F.lit("class_"), F.col("class_id").cast("string"))))


def detection_records(detections: DataFrame, frames: DataFrame, classes: DataFrame,
                      sample_rate: int = SAMPLE_RATE, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Detections on analysed frames at or above the confidence, named, with integer boxes and centres."""
    return named_detections(detections, frames, classes, sample_rate, min_confidence).select(
        "video_id", "frame_index", "det_seq", "class_id", "class_name", "confidence",
        *[F.col(c).cast("long").alias(f"b{c}") for c in ["x1", "y1", "x2", "y2"]],
        ((F.col("x1") + F.col("x2")) / 2).alias("center_x"), ((F.col("y1") + F.col("y2")) / 2).alias("center_y"))


def object_class_counts(records: DataFrame) -> DataFrame:
    """Detections per (video, class); classes ranked by count, ties to the class seen first."""
    counts = records.groupBy("video_id", "class_name").agg(
        F.count(F.lit(1)).alias("detections"), F.min(F.struct("frame_index", "det_seq")).alias("first_seen"))
    # A video has one row per class name, so this window is bounded by the class vocabulary.
    w = Window.partitionBy("video_id").orderBy(F.desc("detections"), "first_seen")
    return counts.select("video_id", "class_name", "detections", F.row_number().over(w).alias("class_rank"))


def _per_video_counts(analysed: DataFrame, records: DataFrame, min_confidence: float) -> DataFrame:
    """One row per video with frames or detections: every count the evaluation needs.

    Detections are first reduced to one row per analysed frame, then frames to one row per video.
    """
    unexpected_conf = max(min_confidence, UNEXPECTED_MIN_CONFIDENCE)
    is_event = F.col("class_name").isin(UNEXPECTED_CLASSES) & (F.col("confidence") >= F.lit(unexpected_conf))
    per_frame_det = records.groupBy("video_id", "frame_index").agg(
        F.count(F.lit(1)).alias("dets"),
        F.count_if(F.col("class_name") == PERSON).alias("people"),
        F.count_if(is_event).alias("events"))
    frames = analysed.join(per_frame_det, ["video_id", "frame_index"], "left")
    frame_level = frames.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("frames_analyzed"),
        F.count_if(F.col("people") >= 1).alias("frames_with_patient"),
        F.count_if(F.col("people") >= CROWD_MIN_PEOPLE).alias("frames_with_three_or_more_people"),
        F.count_distinct(F.when(F.col("events") > 0, F.col("frame_index"))).alias("frames_with_unexpected_objects"))
    # Detections count once each, even where a frame row is repeated.
    detection_level = per_frame_det.groupBy("video_id").agg(
        F.sum("dets").cast("long").alias("total_detections"),
        F.sum("events").cast("long").alias("unexpected_object_events"))
    return frame_level.join(detection_level, "video_id", "left")


def _rate(num: str) -> Column:
    return F.col(num) / F.greatest(F.col("frames_analyzed"), F.lit(1))


def video_measures(videos: DataFrame, frames: DataFrame, detections: DataFrame, classes: DataFrame,
                   sample_rate: int = SAMPLE_RATE, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Every videos row with its counts and unrounded rates (videos without frames get zeros)."""
    return measures_of(videos, frame_sampling(frames, sample_rate),
                       detection_records(detections, frames, classes, sample_rate, min_confidence), min_confidence)


def measures_of(videos: DataFrame, analysed: DataFrame, records: DataFrame,
                min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """:func:`video_measures` from the analysed frames and their detection records."""
    counts = _per_video_counts(analysed, records, min_confidence)
    count_cols = ["frames_analyzed", "total_detections", "frames_with_patient", "frames_with_three_or_more_people",
                  "frames_with_unexpected_objects", "unexpected_object_events"]
    out = videos.join(counts, "video_id", "left").fillna(0, subset=count_cols)
    return out.withColumns({
        "patient_presence_rate": _rate("frames_with_patient"),
        "crowd_rate": _rate("frames_with_three_or_more_people"),
        "unexpected_rate": _rate("frames_with_unexpected_objects"),
    })


def video_statistics(measures: DataFrame) -> DataFrame:
    frames_total = F.coalesce(F.col("total_frames"), F.lit(0)).cast("long")
    fps = F.coalesce(F.col("fps"), F.lit(0.0))
    duration = F.when(fps > 0, F.round(frames_total / fps, 2)).otherwise(F.lit(0.0))
    return measures.select("video_id", "video_name", frames_total.alias("frames_total"), fps.alias("fps"),
                           duration.alias("duration_seconds"), "frames_analyzed", "total_detections")


def unexpected_classes(records: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    conf = max(min_confidence, UNEXPECTED_MIN_CONFIDENCE)
    events = records.where(F.col("class_name").isin(UNEXPECTED_CLASSES) & (F.col("confidence") >= F.lit(conf)))
    return events.groupBy("video_id").agg(F.array_sort(F.collect_set("class_name")).alias("unexpected_classes"))


def unexpected_objects(measures: DataFrame, classes_per_video: DataFrame) -> DataFrame:
    empty = F.array().cast("array<string>")
    return measures.join(classes_per_video, "video_id", "left").select(
        "video_id", "unexpected_object_events", "frames_with_unexpected_objects", "unexpected_rate",
        F.coalesce("unexpected_classes", empty).alias("unexpected_classes"))


def presence_and_crowding(measures: DataFrame) -> DataFrame:
    return measures.select("video_id", "frames_with_patient", "patient_presence_rate",
                           "frames_with_three_or_more_people", "crowd_rate")


def _finding(kind: str, severity: Column) -> Column:
    evidence, impact, recommendation = FINDING_TEXTS[kind]
    return F.struct(F.lit(kind).alias("finding_type"), severity.alias("severity"), F.lit(evidence).alias("evidence"),
                    F.lit(impact).alias("impact"), F.lit(recommendation).alias("recommendation"))


def findings_array(measures: DataFrame) -> Column:
    """The ordered findings of a video from its unrounded rates; ``procedure_ok`` when none fires."""
    presence, crowd, rate = F.col("patient_presence_rate"), F.col("crowd_rate"), F.col("unexpected_rate")
    fired = F.filter(F.array(
        F.when(presence < PRESENCE_WARNING, _finding(
            "low_patient_visibility",
            F.when(presence < PRESENCE_CRITICAL, F.lit("critical")).otherwise(F.lit("warning")))),
        F.when(crowd >= CROWD_WARNING, _finding("crowded_scene_interference", F.lit("warning"))),
        F.when((F.col("frames_with_unexpected_objects") >= UNEXPECTED_FRAMES_WARNING) | (rate >= UNEXPECTED_RATE_WARNING),
               _finding("unexpected_objects",
                        F.when(rate >= UNEXPECTED_RATE_CRITICAL, F.lit("critical")).otherwise(F.lit("warning"))))),
        lambda x: x.isNotNull())
    return F.when(F.size(fired) > 0, fired).otherwise(F.array(_finding("procedure_ok", F.lit("normal"))))


def video_findings(measures: DataFrame) -> DataFrame:
    return measures.select("video_id", F.posexplode(findings_array(measures)).alias("pos", "f")).select(
        "video_id", (F.col("pos") + 1).cast("int").alias("finding_seq"), "f.finding_type", "f.severity",
        "f.evidence", "f.impact", "f.recommendation")


def status_of(findings: Column) -> Column:
    """The worst severity among the findings."""
    sev = F.transform(findings, lambda f: f["severity"])
    return (F.when(F.array_contains(sev, "critical"), F.lit("critical"))
            .when(F.array_contains(sev, "warning"), F.lit("warning")).otherwise(F.lit("normal")))


def video_evaluation(videos: DataFrame, frames: DataFrame, detections: DataFrame, classes: DataFrame,
                     sample_rate: int = SAMPLE_RATE, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """One quality record per recording with its findings and status."""
    return evaluation_of(videos, frame_sampling(frames, sample_rate),
                         detection_records(detections, frames, classes, sample_rate, min_confidence), min_confidence)


def evaluation_of(videos: DataFrame, analysed: DataFrame, records: DataFrame,
                  min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """:func:`video_evaluation` from the analysed frames and their detection records.

    ``records`` is read three times (per frame, per class, unexpected classes); pass a written
    table when the detections are large.
    """
    measures = measures_of(videos, analysed, records, min_confidence)
    counts = object_class_counts(records).groupBy("video_id").agg(
        F.array_sort(F.collect_list(F.struct("class_rank", "class_name", "detections"))).alias("_ranked"))
    unexpected = unexpected_classes(records, min_confidence)
    struct_type = "array<struct<class_name:string,detections:bigint>>"
    joined = (measures.join(counts, "video_id", "left").join(unexpected, "video_id", "left")
              .withColumn("_findings", findings_array(measures)))
    den = F.greatest(F.col("frames_analyzed"), F.lit(1))
    out = joined.select(
        "video_id", "video_name",
        F.coalesce(F.col("total_frames"), F.lit(0)).cast("long").alias("frames_total"), "frames_analyzed",
        F.coalesce(F.col("fps"), F.lit(0.0)).alias("fps"),
        F.when(F.coalesce(F.col("fps"), F.lit(0.0)) > 0,
               F.round(F.coalesce(F.col("total_frames"), F.lit(0)) / F.col("fps"), 2)).otherwise(F.lit(0.0))
        .alias("duration_seconds"),
        "total_detections",
        F.coalesce(F.transform("_ranked", lambda s: F.struct(s["class_name"].alias("class_name"),
                                                             s["detections"].alias("detections"))),
                   F.array().cast(struct_type)).alias("objects_detected"),
        F.coalesce(F.array_sort(F.transform("_ranked", lambda s: s["class_name"])),
                   F.array().cast("array<string>")).alias("unique_objects"),
        F.coalesce("unexpected_classes", F.array().cast("array<string>")).alias("unexpected_objects"),
        "frames_with_unexpected_objects", "unexpected_object_events",
        ratio_half_up_4(F.col("frames_with_unexpected_objects"), den).alias("anomaly_rate"),
        ratio_half_up_4(F.col("frames_with_patient"), den).alias("patient_presence_rate"),
        ratio_half_up_4(F.col("frames_with_three_or_more_people"), den).alias("crowd_rate"),
        F.transform("_findings", lambda f: F.struct(f["finding_type"].alias("finding_type"),
                                                    f["severity"].alias("severity"))).alias("findings"),
        status_of(F.col("_findings")).alias("status"))
    return out


def video_digest(evaluation: DataFrame) -> DataFrame:
    """Rows of the short text digest: status, frames, presence and anomaly percentages, findings."""
    return evaluation.select(
        "video_id", "video_name", F.upper("status").alias("status"), "frames_analyzed",
        F.round(F.col("patient_presence_rate") * 100).cast("long").alias("presence_percent"),
        F.round(F.col("anomaly_rate") * 100, 2).alias("anomaly_percent"),
        F.transform("findings", lambda f: F.concat(F.lit("["), F.upper(f["severity"]), F.lit("] "),
                                                   f["finding_type"])).alias("finding_lines"))


def digest_text(digest: DataFrame) -> Column:
    return F.concat_ws(
        "\n",
        F.concat(F.lit("Video: "), F.col("video_name")),
        F.concat(F.lit("Status: "), F.col("status")),
        F.concat(F.lit("Frames analysed: "), F.col("frames_analyzed").cast("string")),
        F.concat(F.lit("Patient presence: "), F.col("presence_percent").cast("string"), F.lit("%")),
        F.concat(F.lit("Anomaly rate: "), F.format_number(F.col("anomaly_percent"), 2), F.lit("%")),
        F.lit("Findings:"),
        F.array_join(F.col("finding_lines"), "\n"))


def evaluation_envelope(evaluation: DataFrame, run_time: str) -> DataFrame:
    """One JSON document per recording: type, run timestamp and the full evaluation."""
    return evaluation.select("video_id", F.to_json(F.struct(
        F.lit("video_evaluation").alias("type"), F.lit(run_time).alias("timestamp"),
        F.struct(*evaluation.columns).alias("summary"))).alias("value"))


def _texts_sql(kind: str) -> str:
    evidence, impact, recommendation = FINDING_TEXTS[kind]
    return f"'evidence': '{evidence}', 'impact': '{impact}', 'recommendation': '{recommendation}'"


_UNEXPECTED_SQL = ", ".join(f"'{c}'" for c in UNEXPECTED_CLASSES)
_MEASURES_SQL = f"""
analysed AS (SELECT video_id, frame_index FROM frames WHERE frame_index % {SAMPLE_RATE} = 0),
records AS (
  SELECT d.video_id, d.frame_index, d.det_seq, d.class_id,
         coalesce(c.class_name, 'class_' || CAST(d.class_id AS VARCHAR)) AS class_name, d.confidence,
         CAST(trunc(d.x1) AS BIGINT) AS bx1, CAST(trunc(d.y1) AS BIGINT) AS by1,
         CAST(trunc(d.x2) AS BIGINT) AS bx2, CAST(trunc(d.y2) AS BIGINT) AS by2,
         (d.x1 + d.x2) / 2 AS center_x, (d.y1 + d.y2) / 2 AS center_y
  FROM detections d LEFT JOIN object_classes c USING (class_id)
  WHERE d.confidence >= {MIN_CONFIDENCE}
    AND EXISTS (SELECT 1 FROM analysed a WHERE a.video_id = d.video_id AND a.frame_index = d.frame_index)),
per_frame AS (
  SELECT video_id, frame_index, count(*) AS dets,
         count(*) FILTER (WHERE class_name = '{PERSON}') AS people,
         count(*) FILTER (WHERE class_name IN ({_UNEXPECTED_SQL})
                          AND confidence >= {max(MIN_CONFIDENCE, UNEXPECTED_MIN_CONFIDENCE)}) AS events
  FROM records GROUP BY video_id, frame_index),
frame_level AS (
  SELECT a.video_id, count(*) AS frames_analyzed,
         count(*) FILTER (WHERE people >= 1) AS frames_with_patient,
         count(*) FILTER (WHERE people >= {CROWD_MIN_PEOPLE}) AS frames_with_three_or_more_people,
         count(DISTINCT a.frame_index) FILTER (WHERE events > 0) AS frames_with_unexpected_objects
  FROM analysed a LEFT JOIN per_frame p USING (video_id, frame_index) GROUP BY a.video_id),
per_video AS (
  SELECT f.*, d.total_detections, d.unexpected_object_events FROM frame_level f
  LEFT JOIN (SELECT video_id, sum(dets) AS total_detections, sum(events) AS unexpected_object_events
             FROM per_frame GROUP BY video_id) d USING (video_id)),
m AS (
  SELECT v.*, {", ".join(f"CAST(coalesce(p.{c}, 0) AS BIGINT) AS {c}" for c in [
      "frames_analyzed", "total_detections", "frames_with_patient", "frames_with_three_or_more_people",
      "frames_with_unexpected_objects", "unexpected_object_events"])}
  FROM videos v LEFT JOIN per_video p USING (video_id)),
rated AS (
  SELECT *, frames_with_patient / greatest(frames_analyzed, 1) AS patient_presence_rate,
         frames_with_three_or_more_people / greatest(frames_analyzed, 1) AS crowd_rate,
         frames_with_unexpected_objects / greatest(frames_analyzed, 1) AS unexpected_rate
  FROM m),
fired AS (
  SELECT *, list_filter([
      CASE WHEN patient_presence_rate < {PRESENCE_WARNING} THEN {{'finding_type': 'low_patient_visibility',
        'severity': CASE WHEN patient_presence_rate < {PRESENCE_CRITICAL} THEN 'critical' ELSE 'warning' END,
        {_texts_sql("low_patient_visibility")}}} END,
      CASE WHEN crowd_rate >= {CROWD_WARNING} THEN {{'finding_type': 'crowded_scene_interference',
        'severity': 'warning', {_texts_sql("crowded_scene_interference")}}} END,
      CASE WHEN frames_with_unexpected_objects >= {UNEXPECTED_FRAMES_WARNING}
                OR unexpected_rate >= {UNEXPECTED_RATE_WARNING} THEN {{'finding_type': 'unexpected_objects',
        'severity': CASE WHEN unexpected_rate >= {UNEXPECTED_RATE_CRITICAL} THEN 'critical' ELSE 'warning' END,
        {_texts_sql("unexpected_objects")}}} END], lambda x: x IS NOT NULL) AS fl
  FROM rated),
found AS (
  SELECT * EXCLUDE (fl), CASE WHEN len(fl) > 0 THEN fl ELSE [{{'finding_type': 'procedure_ok', 'severity': 'normal',
        {_texts_sql("procedure_ok")}}}] END AS findings_full
  FROM fired),
class_counts AS (
  SELECT video_id, class_name, count(*) AS detections,
         CAST(row_number() OVER (PARTITION BY video_id ORDER BY count(*) DESC, min(frame_index), arg_min(det_seq, frame_index)) AS INTEGER) AS class_rank
  FROM records GROUP BY video_id, class_name)
"""

# DuckDB statements over views named videos, frames, detections and object_classes.
FRAME_SAMPLING_SQL = f"SELECT video_id, frame_index FROM frames WHERE frame_index % {SAMPLE_RATE} = 0"
DETECTION_RECORDS_SQL = f"WITH {_MEASURES_SQL} SELECT * FROM records"
OBJECT_CLASS_COUNTS_SQL = f"WITH {_MEASURES_SQL} SELECT video_id, class_name, detections, class_rank FROM class_counts"
VIDEO_STATISTICS_SQL = f"""WITH {_MEASURES_SQL}
SELECT video_id, video_name, CAST(coalesce(total_frames, 0) AS BIGINT) AS frames_total, coalesce(fps, 0.0) AS fps,
       CASE WHEN coalesce(fps, 0.0) > 0 THEN round(coalesce(total_frames, 0) / fps, 2) ELSE 0.0 END AS duration_seconds,
       frames_analyzed, total_detections
FROM m"""
UNEXPECTED_OBJECTS_SQL = f"""WITH {_MEASURES_SQL},
uc AS (SELECT video_id, list_sort(list(DISTINCT class_name)) AS unexpected_classes FROM records
       WHERE class_name IN ({_UNEXPECTED_SQL}) AND confidence >= {max(MIN_CONFIDENCE, UNEXPECTED_MIN_CONFIDENCE)}
       GROUP BY video_id)
SELECT video_id, unexpected_object_events, frames_with_unexpected_objects, unexpected_rate,
       coalesce(unexpected_classes, []) AS unexpected_classes
FROM rated LEFT JOIN uc USING (video_id)"""
PRESENCE_AND_CROWDING_SQL = f"""WITH {_MEASURES_SQL}
SELECT video_id, frames_with_patient, patient_presence_rate, frames_with_three_or_more_people, crowd_rate FROM rated"""
VIDEO_FINDINGS_SQL = f"""WITH {_MEASURES_SQL}
SELECT video_id, CAST(i AS INTEGER) AS finding_seq, f.finding_type, f.severity, f.evidence, f.impact, f.recommendation
FROM (SELECT video_id, unnest(findings_full) AS f, unnest(range(1, len(findings_full) + 1)) AS i FROM found)"""
VIDEO_EVALUATION_SQL = f"""WITH {_MEASURES_SQL},
uc AS (SELECT video_id, list_sort(list(DISTINCT class_name)) AS unexpected_classes FROM records
       WHERE class_name IN ({_UNEXPECTED_SQL}) AND confidence >= {max(MIN_CONFIDENCE, UNEXPECTED_MIN_CONFIDENCE)}
       GROUP BY video_id),
objs AS (SELECT video_id, list({{'class_name': class_name, 'detections': detections}} ORDER BY class_rank) AS objects_detected,
                list_sort(list(class_name)) AS unique_objects FROM class_counts GROUP BY video_id)
SELECT video_id, video_name, CAST(coalesce(total_frames, 0) AS BIGINT) AS frames_total, frames_analyzed,
       coalesce(fps, 0.0) AS fps,
       CASE WHEN coalesce(fps, 0.0) > 0 THEN round(coalesce(total_frames, 0) / fps, 2) ELSE 0.0 END AS duration_seconds,
       total_detections, coalesce(objects_detected, []) AS objects_detected, coalesce(unique_objects, []) AS unique_objects,
       coalesce(unexpected_classes, []) AS unexpected_objects, frames_with_unexpected_objects, unexpected_object_events,
       ((20000 * frames_with_unexpected_objects + greatest(frames_analyzed, 1)) // (2 * greatest(frames_analyzed, 1))) / 10000.0 AS anomaly_rate,
       ((20000 * frames_with_patient + greatest(frames_analyzed, 1)) // (2 * greatest(frames_analyzed, 1))) / 10000.0 AS patient_presence_rate,
       ((20000 * frames_with_three_or_more_people + greatest(frames_analyzed, 1)) // (2 * greatest(frames_analyzed, 1))) / 10000.0 AS crowd_rate,
       [{{'finding_type': x.finding_type, 'severity': x.severity}} FOR x IN findings_full] AS findings,
       CASE WHEN list_contains([x.severity FOR x IN findings_full], 'critical') THEN 'critical'
            WHEN list_contains([x.severity FOR x IN findings_full], 'warning') THEN 'warning' ELSE 'normal' END AS status
FROM found LEFT JOIN objs USING (video_id) LEFT JOIN uc USING (video_id)"""
