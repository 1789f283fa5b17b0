"""Video jobs: each takes ``(spark, tables_dir)`` and reads the frame and detection tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardscreen.operators import tracks, video
from wardscreen.session import run_folder
from wardscreen.sources.tables import read_table
from wardscreen.sources.writes import write_and_read


def _inputs(spark: SparkSession, tables_dir: str):
    return tuple(read_table(spark, tables_dir, t) for t in ["videos", "frames", "detections", "object_classes"])


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, frames, detections, classes = _inputs(spark, tables_dir)
    return video.detection_records(detections, frames, classes)


def _measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video.video_measures(*_inputs(spark, tables_dir))


def frame_sampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video.frame_sampling(read_table(spark, tables_dir, "frames"))


def detection_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir)


def object_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video.object_class_counts(_records(spark, tables_dir))


def video_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video.video_statistics(_measures(spark, tables_dir))


def unexpected_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unexpected-object measures; the detection records are written once and read twice."""
    videos, frames, detections, classes = _inputs(spark, tables_dir)
    records = write_and_read(video.detection_records(detections, frames, classes),
                             f"{run_folder(spark, 'unexpected_objects')}/records")
    measures = video.measures_of(videos, video.frame_sampling(frames), records)
    return video.unexpected_objects(measures, video.unexpected_classes(records))


def presence_and_crowding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video.presence_and_crowding(_measures(spark, tables_dir))


def video_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video.video_findings(_measures(spark, tables_dir))


def evaluation(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Recording evaluations; the detection records of analysed frames are written once under
    ``folder`` because the evaluation reads them three times."""
    videos, frames, detections, classes = _inputs(spark, tables_dir)
    records = write_and_read(video.detection_records(detections, frames, classes), f"{folder}/records")
    return video.evaluation_of(videos, video.frame_sampling(frames), records)


def video_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recording's quality record, written as the evaluation table."""
    folder = run_folder(spark, "video_evaluation")
    return write_and_read(evaluation(spark, tables_dir, folder), f"{folder}/evaluation")


def video_report_sink(spark: SparkSession, tables_dir: str, run_time: str | None = None,
                      folder: str | None = None) -> DataFrame:
    """Write one JSON envelope and one text digest per recording; return the digest rows."""
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(timespec="seconds")
    folder = folder or run_folder(spark, "video_report")
    evaluated = write_and_read(evaluation(spark, tables_dir, folder), f"{folder}/evaluation")
    video.evaluation_envelope(evaluated, run_time).select("value").write.mode("overwrite").text(f"{folder}/json")
    digest = write_and_read(video.video_digest(evaluated), f"{folder}/digest")
    digest.select(video.digest_text(digest).alias("value")).write.mode("overwrite").text(f"{folder}/text")
    return digest


def object_tracks(spark: SparkSession, tables_dir: str, min_overlap: float = tracks.MIN_OVERLAP,
                  folder: str | None = None) -> DataFrame:
    """Follow each detected object over the analysed frames of its recording, one row per track.

    Every track's path is written to ``paths`` under ``folder``: its boxes as rows, in frame order in each file.
    """
    folder = folder or run_folder(spark, "object_tracks")
    _, frames, detections, classes = _inputs(spark, tables_dir)
    paths = tracks.track_paths(detections, frames, classes, folder, min_overlap)
    order = ["video_id", "start_frame", "start_det_seq", "frame_index"]
    paths = write_and_read(paths.repartitionByRange(*order).sortWithinPartitions(*order), f"{folder}/paths")
    return tracks.object_tracks(paths)
