"""Video analytics against DuckDB statements, plus threshold boundaries on built rows."""

from __future__ import annotations

import pytest

from wardscreen.operators import video
from wardscreen.plans import video as plans

from conftest import assert_same_rows, duck, sf_dir

CASES = [
    ("frame_sampling", video.FRAME_SAMPLING_SQL),
    ("detection_records", video.DETECTION_RECORDS_SQL),
    ("object_class_counts", video.OBJECT_CLASS_COUNTS_SQL),
    ("video_statistics", video.VIDEO_STATISTICS_SQL),
    ("unexpected_objects", video.UNEXPECTED_OBJECTS_SQL),
    ("presence_and_crowding", video.PRESENCE_AND_CROWDING_SQL),
    ("video_findings", video.VIDEO_FINDINGS_SQL),
    ("video_evaluation", video.VIDEO_EVALUATION_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, sf):
    folder = sf_dir(sf)
    assert_same_rows(getattr(plans, name)(spark, folder), duck(folder), sql)


def test_sample_rate_must_be_positive(spark):
    frames = spark.createDataFrame([(1, 0)], "video_id long, frame_index long")
    with pytest.raises(ValueError):
        video.frame_sampling(frames, 0)


def _tables(spark, people_frames: int, crowd_frames: int, knife_frames: int, n: int = 100):
    """Made-up recording: n analysed frames with people, crowds and knives in the first frames."""
    videos = spark.createDataFrame([(1, "v", n * 15, 30.0)], "video_id long, video_name string, total_frames long, fps double")
    frames = spark.createDataFrame([(1, i * 15) for i in range(n)], "video_id long, frame_index long")
    dets = []
    for i in range(n):
        seq = 0
        people = 3 if i < crowd_frames else (1 if i < people_frames else 0)
        for _ in range(people):
            dets.append((1, i * 15, seq, 0, 0.9, 0.0, 0.0, 1.0, 1.0))
            seq += 1
        if i < knife_frames:
            dets.append((1, i * 15, seq, 43, 0.45, 0.0, 0.0, 1.0, 1.0))
    detections = spark.createDataFrame(dets, "video_id long, frame_index long, det_seq int, class_id int, "
                                             "confidence double, x1 double, y1 double, x2 double, y2 double")
    classes = spark.createDataFrame([(0, "person"), (43, "knife")], "class_id int, class_name string")
    return videos, frames, detections, classes


@pytest.mark.parametrize("people,crowd,knives,expected", [
    (70, 0, 0, "normal"), (69, 0, 0, "warning"), (50, 0, 0, "warning"), (49, 0, 0, "critical"),
    (100, 19, 0, "normal"), (100, 20, 0, "warning"), (100, 0, 1, "warning"), (100, 0, 20, "critical"),
])
def test_status_boundaries(spark, people, crowd, knives, expected):
    row = video.video_evaluation(*_tables(spark, people, crowd, knives)).first()
    assert row.status == expected


def test_video_without_frames_is_critical(spark):
    videos = spark.createDataFrame([(2, "empty", 0, 0.0)], "video_id long, video_name string, total_frames long, fps double")
    _, frames, detections, classes = _tables(spark, 0, 0, 0, n=1)
    row = video.video_evaluation(videos, frames, detections, classes).first()
    assert (row.frames_analyzed, row.duration_seconds, row.status) == (0, 0.0, "critical")
