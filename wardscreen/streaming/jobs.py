"""Incremental versions of the screening jobs on Structured Streaming.

Every job takes a stream of arriving rows, a sink folder and a checkpoint folder, and runs until
the input present at start is processed (``availableNow``); started again with the same
checkpoint it continues with the new input only. Results equal the batch jobs over all input.

- Vital alerts are stateless and go to Spark's exactly-once file sink.
- The wide vital table keeps running sums and counts per (stay, time) in streaming state with no
  watermark, because late measurements must still update their row; each batch upserts the keys
  it changed into a keyed table.
- The latest analysis per interview is a running maximum of (received_at, response).
- Recording evaluations keep the counts of each stretch of frames in streaming state; each batch adds up the
  stretches of the recordings it touched and upserts their evaluations.
- Archive ingestion runs the batch ingest on each micro-batch and upserts its outcomes and patient
  inputs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wardscreen.functions.exprs import ratio_half_up_4
from wardscreen.operators import alerts, interviews as iv, video, vitals
from wardscreen.plans import uploads
from wardscreen.session import ship_package
from wardscreen.streaming.keyed_table import read_current, write_batch

PIVOT_KEYS = ["subject_id", "hadm_id", "stay_id", "charttime"]


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ---------------------------------------------------------------- vital alerts

def vital_alert_stream(readings: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append the rule alerts of arriving bedside readings to a Parquet table."""
    out = alerts.vital_rule_alerts(readings)
    _run(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return readings.sparkSession.read.parquet(sink)


# ---------------------------------------------------------------- wide vitals

def vital_pivot_stream(chartevents: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Keep the wide vital table current; late rows update the means of their key."""
    obs = vitals.vital_observations(chartevents).where(F.col("hadm_id").isNotNull() & F.col("stay_id").isNotNull())
    sums = obs.groupBy(*PIVOT_KEYS).agg(
        *[F.sum(F.when(F.col("metric") == m, F.col("value"))).alias(f"{m}_sum") for m in vitals.VITAL_METRICS],
        *[F.count(F.when(F.col("metric") == m, F.col("value"))).alias(f"{m}_n") for m in vitals.VITAL_METRICS])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id, PIVOT_KEYS)

    _run(sums.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return current_vital_pivot(chartevents.sparkSession, sink)


def current_vital_pivot(spark: SparkSession, sink: str) -> DataFrame:
    cur = read_current(spark, sink, PIVOT_KEYS, empty_schema=", ".join(
        ["subject_id long, hadm_id long, stay_id long, charttime timestamp_ntz"]
        + [f"{m}_sum double, {m}_n long" for m in vitals.VITAL_METRICS]))
    return cur.select(*PIVOT_KEYS, *[(F.col(f"{m}_sum") / F.when(F.col(f"{m}_n") > 0, F.col(f"{m}_n"))).alias(m)
                                     for m in vitals.VITAL_METRICS])


# ---------------------------------------------------------------- latest analysis

def latest_analysis_upsert(responses: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Keep one current analysis per interview: the response with the latest received_at."""
    latest = responses.groupBy("interview_id").agg(F.max(F.struct("received_at", "response")).alias("r"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("interview_id", "r.received_at", "r.response")
        records = iv.analysis_records(iv.response_recovery(rows))
        write_batch(records.select("interview_id", "received_at", "parsed", "chief_complaint", "recommendation"),
                    sink, batch_id, ["interview_id"])

    _run(latest.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return read_current(responses.sparkSession, sink, ["interview_id"], empty_schema=(
        "interview_id long, received_at timestamp_ntz, parsed boolean, chief_complaint string, "
        "recommendation string"))


# ---------------------------------------------------------------- video evaluations

def _frame_facts(frames: DataFrame, detections: DataFrame, classes: DataFrame,
                 sample_rate: int, min_confidence: float) -> DataFrame:
    """Per-frame contributions from both streams, unioned for one stateful aggregation."""
    conf = max(min_confidence, video.UNEXPECTED_MIN_CONFIDENCE)
    zero = F.lit(0).cast("long")
    f = video.frame_sampling(frames, sample_rate).select(
        "video_id", "frame_index", F.lit(1).cast("long").alias("frame_rows"), zero.alias("dets"),
        zero.alias("people"), zero.alias("events"))
    names = classes.select("class_id", "class_name")
    d = (detections.where((F.col("confidence") >= min_confidence) & (F.col("frame_index") % sample_rate == 0))
         .join(names, "class_id", "left")
         .withColumn("class_name", F.coalesce("class_name", F.concat(F.lit("class_"), F.col("class_id").cast("string")))))
    d = d.select("video_id", "frame_index", zero.alias("frame_rows"), F.lit(1).cast("long").alias("dets"),
                 (F.col("class_name") == video.PERSON).cast("long").alias("people"),
                 (F.col("class_name").isin(video.UNEXPECTED_CLASSES) & (F.col("confidence") >= conf))
                 .cast("long").alias("events"))
    return f.unionByName(d)


#: Frames of a recording whose counts are one state value, so that a long recording is many.
STRETCH_FRAMES = 15_000
# Per-video counts the evaluation needs.
TOTAL_COLUMNS = ["frames_analyzed", "total_detections", "with_patient", "crowded", "unexpected_frames"]
_FACTS = ["frame_rows", "dets", "people", "events"]


def count_stretch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add arriving facts to the stretch's counts per frame; a frame counts once its own row has arrived."""
    rows = [batch[["frame_index", *_FACTS]] for batch in batches]
    if state.exists:
        frames, *counts = state.get
        rows.append(pd.DataFrame(dict(zip(["frame_index", *_FACTS], [frames, *counts])), dtype="int64"))
    frames = pd.concat(rows).groupby("frame_index", as_index=False).sum()
    state.update(tuple(frames[c].tolist() for c in ["frame_index", *_FACTS]))
    seen = frames[frames["frame_rows"] > 0]
    yield pd.DataFrame([[*key, seen["frame_rows"].sum(), seen["dets"].sum(),
                         seen["frame_rows"][seen["people"] >= 1].sum(),
                         seen["frame_rows"][seen["people"] >= video.CROWD_MIN_PEOPLE].sum(), (seen["events"] > 0).sum()]],
                       columns=["video_id", "stretch", *TOTAL_COLUMNS])


def evaluate_totals(totals: DataFrame, videos: DataFrame) -> DataFrame:
    """Evaluation columns of every recording from its running totals (none yet counts as zero)."""
    m = videos.select("video_id").join(totals.select("video_id", *TOTAL_COLUMNS), "video_id", "left") \
        .fillna(0, subset=TOTAL_COLUMNS)
    den = F.greatest(F.col("frames_analyzed"), F.lit(1))
    m = m.withColumns({"patient_presence_rate": F.col("with_patient") / den, "crowd_rate": F.col("crowded") / den,
                       "unexpected_rate": F.col("unexpected_frames") / den,
                       "frames_with_unexpected_objects": F.col("unexpected_frames")})
    return m.select(
        "video_id", F.col("frames_analyzed").cast("long"), F.col("total_detections").cast("long"),
        ratio_half_up_4(F.col("unexpected_frames"), den).alias("anomaly_rate"),
        ratio_half_up_4(F.col("with_patient"), den).alias("patient_presence_rate"),
        ratio_half_up_4(F.col("crowded"), den).alias("crowd_rate"),
        video.status_of(video.findings_array(m)).alias("status"))


def video_evaluation_stream(frames: DataFrame, detections: DataFrame, videos: DataFrame, classes: DataFrame,
                            sink: str, checkpoint: str, sample_rate: int = video.SAMPLE_RATE,
                            min_confidence: float = video.MIN_CONFIDENCE) -> DataFrame:
    """Keep a table of recording evaluations, one row a recording, current while frames and detections stream in.

    The first batch writes a row for every recording, each later one replaces those that it has new rows for.
    """
    spark = videos.sparkSession
    ship_package(spark)
    facts = _frame_facts(frames, detections, classes, sample_rate, min_confidence)
    facts = facts.withColumn("stretch", F.floor(F.col("frame_index") / STRETCH_FRAMES))
    counts = facts.groupBy("video_id", "stretch").applyInPandasWithState(
        count_stretch, f"video_id long, stretch long, {', '.join(f'{c} long' for c in TOTAL_COLUMNS)}",
        ", ".join(f"{c} array<long>" for c in ["frame_index", *_FACTS]), "update", GroupStateTimeout.NoTimeout)
    stretches, evaluations = os.path.join(sink, "stretches"), os.path.join(sink, "evaluations")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch, stretches, batch_id, ["video_id", "stretch"])
        touched = videos if batch_id == 0 else videos.join(batch.select("video_id"), "video_id", "left_semi")
        totals = read_current(spark, stretches, ["video_id", "stretch"]).join(touched.select("video_id"), "video_id", "left_semi")
        totals = totals.groupBy("video_id").agg(*(F.sum(c).alias(c) for c in TOTAL_COLUMNS))
        write_batch(evaluate_totals(totals, touched), evaluations, batch_id, ["video_id"])
        batch.unpersist()

    _run(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return current_video_evaluations(spark, sink)


def current_video_evaluations(spark: SparkSession, sink: str) -> DataFrame:
    """The evaluation table that :func:`video_evaluation_stream` keeps."""
    return read_current(spark, os.path.join(sink, "evaluations"), ["video_id"], (
        "video_id long, frames_analyzed long, total_detections long, anomaly_rate double, patient_presence_rate double, "
        "crowd_rate double, status string"))


# ---------------------------------------------------------------- archive ingestion

INPUT_KEYS = {"vitals": ["patient_id", "row_seq"], "prescriptions": ["subject_id", "row_seq"],
              "transfers": ["subject_id", "row_seq"]}


def archive_ingest_stream(archives: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Ingest each micro-batch of arriving archives; outcomes keyed by (archive, member).

    The patient inputs of all batches are in :func:`current_patient_inputs`.
    """
    spark = archives.sparkSession
    outcomes, keys = os.path.join(sink, "outcomes"), ["archive_path", "_member"]

    def process(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(sink, "batches", f"batch_id={batch_id}")
        result = uploads.ingest(batch, folder)
        for name, input_keys in INPUT_KEYS.items():
            write_batch(spark.read.parquet(f"{folder}/patient_inputs/{name}"), f"{sink}/patient_inputs/{name}",
                        batch_id, input_keys)
        write_batch(result.withColumn("_member", F.coalesce("member_path", F.lit(""))), outcomes, batch_id, keys)

    _run(archives.writeStream.foreachBatch(process), checkpoint)
    empty = ", ".join(f"{c} string" for c in uploads.OUTCOME_COLUMNS + ["_member"])
    return read_current(spark, outcomes, keys, empty_schema=empty).drop("_member")


def current_patient_inputs(spark: SparkSession, sink: str) -> dict[str, DataFrame | None]:
    """The three patient input tables of all ingested archives; an archive sent twice counts once."""
    return {name: read_current(spark, f"{sink}/patient_inputs/{name}", keys) for name, keys in INPUT_KEYS.items()}
