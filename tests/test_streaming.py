"""Streaming jobs on small built inputs: late rows, retries out of order, repeats and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from wardscreen.operators import alerts, interviews as iv, vitals
from wardscreen.streaming import jobs
from wardscreen.streaming.keyed_table import table_stream

CHART_SCHEMA = ("subject_id long, hadm_id long, stay_id long, charttime timestamp_ntz, storetime timestamp_ntz, "
                "itemid long, valuenum double, valueuom string, warning int")
VITALS_SCHEMA = ("patient_id long, row_seq long, charttime timestamp_ntz, heart_rate double, spo2 double, "
                 "systolic_bp double, diastolic_bp double, mean_bp double")
RESPONSE_SCHEMA = "interview_id long, received_at timestamp_ntz, response string"


def _t(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2150, 1, 1, hour, minute)


def _folders():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return tuple(os.path.join(root, p) for p in ("landing", "sink", "checkpoint"))


def _land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)


def _sorted(df, keys):
    return [tuple(r) for r in df.orderBy(*keys).collect()]


def test_vital_pivot_stream_updates_late_rows(spark):
    landing, sink, ckpt = _folders()
    first = [
        (1, 10, 100, _t(8), _t(8), 220045, 80.0, "bpm", 0),
        (1, 10, 100, _t(8), _t(8), 220179, 120.0, "mmHg", 0),
        (1, 10, 100, _t(9), _t(9), 220045, 90.0, "bpm", 0),
        (1, None, 100, _t(9), _t(9), 220045, 70.0, "bpm", 0),   # no admission: never a wide row
        (2, 20, 200, None, None, 220277, 95.0, "%", 0),          # no time: dropped
        (2, 20, 200, _t(8), _t(8), 220277, float("nan"), "%", 0),
        (2, 20, 200, _t(8), _t(8), 223761, 98.6, "F", 0),        # not a vital code
    ]
    late = [
        (1, 10, 100, _t(8), _t(8) + dt.timedelta(days=3), 220045, 100.0, "bpm", 0),  # recorded days later
        (1, 10, 100, _t(8), _t(8), 220050, 130.0, "mmHg", 0),                       # same metric, second code
        (2, 20, 200, _t(8), _t(8), 220277, 97.0, "%", 0),
        (1, 10, 100, _t(9), _t(9), 220045, 90.0, "bpm", 0),                         # exact repeat of a row
    ]
    _land(spark, first, CHART_SCHEMA, landing)
    jobs.vital_pivot_stream(table_stream(spark, landing, CHART_SCHEMA, max_files_per_trigger=1), sink, ckpt)
    _land(spark, late, CHART_SCHEMA, landing)
    got = jobs.vital_pivot_stream(table_stream(spark, landing, CHART_SCHEMA, max_files_per_trigger=1), sink, ckpt)
    # Restarting with no new input changes nothing.
    again = jobs.vital_pivot_stream(table_stream(spark, landing, CHART_SCHEMA), sink, ckpt)

    batch = vitals.vital_pivot(vitals.vital_observations(spark.createDataFrame(first + late, CHART_SCHEMA)))
    keys = ["subject_id", "hadm_id", "stay_id", "charttime"]
    assert _sorted(got, keys) == _sorted(batch.select(*got.columns), keys)
    assert _sorted(again, keys) == _sorted(got, keys)
    row = got.where("subject_id = 1 AND charttime = '2150-01-01 08:00:00'").first()
    assert row.heart_rate == 90.0 and row.systolic_bp == 125.0
    assert got.count() == 3


def test_vital_alert_stream_restart_adds_nothing_twice(spark):
    landing, sink, ckpt = _folders()
    part1 = [(1, 1, _t(8), 130.0, 88.0, 85.0, 45.0, 60.0), (1, 2, _t(9), float("nan"), None, 999.0, 0.0, 60.0)]
    part2 = [(2, 3, None, 45.0, 90.0, 180.0, 120.0, 1.0), (2, 4, _t(10), 44.0, 100.0, 90.0, 50.0, 1.0)]
    _land(spark, part1, VITALS_SCHEMA, landing)
    jobs.vital_alert_stream(table_stream(spark, landing, VITALS_SCHEMA), sink, ckpt)
    _land(spark, part2, VITALS_SCHEMA, landing)
    jobs.vital_alert_stream(table_stream(spark, landing, VITALS_SCHEMA), sink, ckpt)
    got = jobs.vital_alert_stream(table_stream(spark, landing, VITALS_SCHEMA), sink, ckpt)
    batch = alerts.vital_rule_alerts(spark.createDataFrame(part1 + part2, VITALS_SCHEMA))
    keys = ["row_seq", "rule_rank"]
    assert _sorted(got, keys) == _sorted(batch.select(*got.columns), keys)
    assert [(r.row_seq, r.rule_id) for r in got.orderBy(*keys).collect()] == [
        (1, "heart_rate"), (1, "spo2"), (1, "systolic_bp"), (1, "diastolic_bp"),
        (2, "systolic_bp"), (2, "diastolic_bp"), (4, "heart_rate")]


def test_latest_analysis_upsert_keeps_latest_in_any_order(spark):
    landing, sink, ckpt = _folders()
    # Model responses below are made up for the test.
    newer = (7, _t(12), '{"chief_complaint": "cough", "recommendation": "rest"}')
    older = (7, _t(9), '```json\n{"chief_complaint": "fever"}\n```')
    broken = (8, _t(10), 'Here it is: {"chief_complaint": "pain", "symptoms_reported": ["a"')
    unreadable = (9, _t(10), None)
    _land(spark, [newer, broken], RESPONSE_SCHEMA, landing)
    jobs.latest_analysis_upsert(table_stream(spark, landing, RESPONSE_SCHEMA), sink, ckpt)
    _land(spark, [older, newer, unreadable], RESPONSE_SCHEMA, landing)  # a late retry and an exact repeat
    got = jobs.latest_analysis_upsert(table_stream(spark, landing, RESPONSE_SCHEMA), sink, ckpt)

    all_rows = spark.createDataFrame([newer, broken, older, newer, unreadable], RESPONSE_SCHEMA)
    batch = iv.analysis_records(iv.response_recovery(iv.latest_responses(all_rows)))
    assert _sorted(got, ["interview_id"]) == _sorted(batch.select(*got.columns), ["interview_id"])
    by_id = {r.interview_id: r for r in got.collect()}
    assert by_id[7].chief_complaint == "cough" and by_id[7].received_at == _t(12)
    assert by_id[8].parsed and by_id[8].chief_complaint == "pain"
    assert not by_id[9].parsed


def test_video_evaluation_stream_replaces_rows_per_batch(spark, monkeypatch):
    from wardscreen.operators import video

    monkeypatch.setattr(jobs, "STRETCH_FRAMES", 30)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    frames_in, dets_in = os.path.join(root, "frames"), os.path.join(root, "detections")
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "checkpoint")
    frame_schema = "video_id long, frame_index long"
    det_schema = ("video_id long, frame_index long, det_seq int, class_id int, confidence double, "
                  "x1 double, y1 double, x2 double, y2 double")
    videos = spark.createDataFrame([(1, "long", 900, 30.0), (2, "short", 60, 30.0), (3, "silent", 0, 0.0)],
                                   "video_id long, video_name string, total_frames long, fps double")
    classes = spark.createDataFrame([(0, "person"), (43, "knife")], "class_id int, class_name string")

    def person(v, f, seq, conf=0.9):
        return (v, f, seq, 0, conf, 0.0, 0.0, 1.0, 1.0)

    # Made-up recordings: the long one has rows in every batch; frame 30's detections land one
    # batch before its frame row; frame 7 is not on the sampling step.
    batches = [
        ([(1, 0), (1, 15), (2, 0)], [person(1, 0, 0), person(1, 15, 0), person(1, 30, 0), person(1, 30, 1),
                                     person(2, 0, 0, conf=0.2)]),
        ([(1, 45), (1, 7)], [person(1, 30, 2), (1, 45, 0, 43, 0.5, 0.0, 0.0, 1.0, 1.0), person(1, 7, 0)]),
        ([(1, 30), (1, 60), (2, 15)], [person(1, 60, 0), person(2, 15, 0)]),
    ]
    all_frames, all_dets = [], []
    for i, (f, d) in enumerate(batches):
        spark.createDataFrame(f, frame_schema).write.mode("append").parquet(frames_in)
        spark.createDataFrame(d, det_schema).write.mode("append").parquet(dets_in)
        all_frames += f
        all_dets += d
        got = jobs.video_evaluation_stream(table_stream(spark, frames_in, frame_schema),
                                           table_stream(spark, dets_in, det_schema), videos, classes, sink, ckpt)
        # Each run restarts the stream; its table then has one current row for every recording.
        expected = video.video_evaluation(videos, spark.createDataFrame(all_frames, frame_schema),
                                          spark.createDataFrame(all_dets, det_schema), classes).select(*got.columns)
        table = jobs.current_video_evaluations(spark, sink)
        assert _sorted(table, ["video_id"]) == _sorted(got, ["video_id"]) == _sorted(expected, ["video_id"])
    long = got.where("video_id = 1").first()
    assert (long.frames_analyzed, long.total_detections) == (5, 7)
    assert got.where("video_id = 3").first().status == "critical"


def test_archive_ingest_stream_restarts_without_duplicates(spark):
    import io
    import zipfile

    from wardscreen.plans import uploads

    def archive(members):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            for name, data in members.items():
                zf.writestr(name, data)
        return buf.getvalue()

    schema = "path string, modification_time timestamp_ntz, length long, content binary"
    # Made-up uploads: a video and a note, an unsafe archive, and bytes that are not a ZIP.
    first = [("a.zip", _t(8), 1, archive({"v.mp4": b"\x00\x00\x00\x18ftypisom", "note.txt": b"x"})),
             ("bad.zip", _t(8), 1, archive({"../escape.txt": b"x"}))]
    second = [("c.zip", _t(9), 1, b"not a zip at all")]
    landing, sink, ckpt = _folders()
    _land(spark, first, schema, landing)
    jobs.archive_ingest_stream(table_stream(spark, landing, schema), sink, ckpt)
    _land(spark, second, schema, landing)
    jobs.archive_ingest_stream(table_stream(spark, landing, schema), sink, ckpt)
    got = jobs.archive_ingest_stream(table_stream(spark, landing, schema), sink, ckpt)

    batch = uploads.ingest(spark.createDataFrame(first + second, schema), tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    columns = uploads.OUTCOME_COLUMNS
    assert sorted(map(tuple, got.select(*columns).collect()), key=str) == \
        sorted(map(tuple, batch.select(*columns).collect()), key=str)
    assert {(r.archive_path, r.outcome, r.reason) for r in got.where("member_path IS NULL").collect()} == {
        ("bad.zip", "rejected", "unsafe_path"), ("c.zip", "rejected", "not_zip")}


def test_keyed_table_over_generations_equals_last_writes(spark, monkeypatch):
    from wardscreen.streaming import keyed_table

    monkeypatch.setattr(keyed_table, "FIRST_GENERATION", 2)
    table = _folders()[1]
    assert keyed_table.read_current(spark, table, ["k"]) is None
    expected = {}
    for batch in range(9):
        rows = {k: batch for k in {batch % 3, 10 + batch}}
        expected |= rows
        changed = spark.createDataFrame(list(rows.items()), "k long, v long")
        for _ in range(2 if batch in (2, 4, 5) else 1):  # these batches run again after a failure
            keyed_table.write_batch(changed, table, batch, ["k"])
        assert dict(map(tuple, keyed_table.read_current(spark, table, ["k"]).collect())) == expected
    # The newest generation is enough: it opened with all that was there before batch 8.
    newest = spark.read.parquet(f"{table}/generation=3")
    assert {r.k for r in newest.collect()} == set(expected)


def test_streamed_patient_inputs_equal_those_of_one_ingest(spark):
    from conftest import sf_dir

    from wardscreen.plans import uploads

    archives = spark.read.parquet(sf_dir("sf0.001") + "/upload_archives.parquet")
    landing, sink, ckpt = _folders()
    first = F.crc32("path") % 2 == 0
    for part in (archives.where(first), archives.where(~first), archives.where(first)):  # some are sent twice
        part.write.mode("append").parquet(landing)
        jobs.archive_ingest_stream(table_stream(spark, landing, archives.schema), sink, ckpt)
    whole = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    uploads.ingest(archives, whole)
    for name, got in jobs.current_patient_inputs(spark, sink).items():
        expected = spark.read.parquet(f"{whole}/patient_inputs/{name}")
        assert expected.count() > 0
        assert sorted(map(str, got.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))
