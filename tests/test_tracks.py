"""Object tracks against plain matching, frame by frame."""

from __future__ import annotations

import collections
import math
import os

import pandas as pd
import pytest

from conftest import data_root
from wardscreen.operators import tracks
from wardscreen.plans import video as plans


def _area(b) -> float:
    return max(b["x2"] - b["x1"], 0.0) * max(b["y2"] - b["y1"], 0.0)


def _overlap(a, b) -> float:
    if not _area(a) or not _area(b):
        return 0.0
    shared = (max(min(a["x2"], b["x2"]) - max(a["x1"], b["x1"]), 0.0)
              * max(min(a["y2"], b["y2"]) - max(a["y1"], b["y1"]), 0.0))
    return shared / (_area(a) + _area(b) - shared)


def plain_tracks(detections: pd.DataFrame, frames: pd.DataFrame, names: dict, min_overlap=0.3) -> tuple[set, dict]:
    """All tracks, and the boxes of each."""
    analysed = collections.defaultdict(list)
    for r in frames[frames.frame_index % 15 == 0].drop_duplicates().sort_values("frame_index").itertuples():
        analysed[r.video_id].append(r.frame_index)
    boxes = collections.defaultdict(list)
    for r in detections[detections.confidence >= 0.25].to_dict("records"):
        boxes[r["video_id"], r["frame_index"]].append(r)
    rows, paths = set(), {}
    for video_id, indexes in analysed.items():
        open_tracks, before = {}, []
        for index in indexes:
            here = boxes[video_id, index]
            pairs = sorted((-_overlap(a, b), a["det_seq"], b["det_seq"]) for a in before for b in here
                           if a["class_id"] == b["class_id"] and _overlap(a, b) >= min_overlap)
            came = {}
            for _, a, b in pairs:
                if a not in came.values() and b not in came:
                    came[b] = a
            open_tracks = {b["det_seq"]: [*(open_tracks[came[b["det_seq"]]] if b["det_seq"] in came else []), b] for b in here}
            for path in open_tracks.values():
                paths[video_id, path[0]["frame_index"], path[0]["det_seq"]] = path
            before = here
    for (video_id, frame, seq), path in paths.items():
        centres = [((b["x1"] + b["x2"]) / 2, (b["y1"] + b["y2"]) / 2) for b in path]
        rows.add((video_id, frame, seq, path[-1]["frame_index"], path[-1]["det_seq"],
                  names.get(path[0]["class_id"], f"class_{path[0]['class_id']}"), len(path),
                  round(sum(math.dist(a, b) for a, b in zip(centres, centres[1:])), 6)))
    return rows, paths


def _rows(found) -> list[tuple]:
    return [(*r[:-1], round(r.path_length, 6)) for r in found.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_recordings(spark, folder, tmp_path):
    folder = os.path.join(data_root(), folder)
    if not os.path.exists(folder):
        pytest.skip("no such tables")
    tables = {t: pd.read_parquet(os.path.join(folder, f"{t}.parquet")) for t in ("detections", "frames", "object_classes")}
    names = dict(zip(tables["object_classes"].class_id, tables["object_classes"].class_name))
    expected, paths = plain_tracks(tables["detections"], tables["frames"], names)
    found = _rows(plans.object_tracks(spark, folder, folder=str(tmp_path)))
    assert len(found) == len(expected) and set(found) == expected
    written = spark.read.parquet(f"{tmp_path}/paths").toPandas()
    got = written.groupby(["video_id", "start_frame", "start_det_seq"])[["frame_index", "det_seq"]].apply(
        lambda path: path.to_numpy().tolist()).to_dict()
    assert got == {k: [[b["frame_index"], b["det_seq"]] for b in path] for k, path in paths.items()}


def test_long_tracks_and_ties(spark, tmp_path, monkeypatch):
    """Made-up boxes: one stands still over many segments, two are equal, one has no area."""
    monkeypatch.setattr(tracks, "SEGMENT_FRAMES", 45)
    frames = pd.DataFrame({"video_id": 1, "frame_index": range(0, 3_000, 15)})
    still = [(1, f, 0, 7, 0.9, 0.0, 0.0, 10.0, 10.0 + f % 2) for f in frames.frame_index if f != 1_500]
    twins = [(1, f, s, 7, 0.9, 50.0, 50.0, 60.0, 60.0) for f in (0, 15, 30) for s in (2, 1)]
    flat = [(1, f, 5, 7, 0.9, 80.0, 80.0, 80.0, 90.0) for f in (0, 15)]
    other = [(1, f, 6, f % 2, 0.9, 50.0, 50.0, 60.0, 60.0) for f in (0, 15)]
    detections = pd.DataFrame([*still, *twins, *flat, *other], columns=[
        "video_id", "frame_index", "det_seq", "class_id", "confidence", "x1", "y1", "x2", "y2"])
    expected, _ = plain_tracks(detections, frames, {7: "chair"})
    classes = spark.createDataFrame([(7, "chair")], "class_id int, class_name string")
    schema = ("video_id long, frame_index long, det_seq int, class_id int, confidence double, x1 double, y1 double, "
              "x2 double, y2 double")
    paths = tracks.track_paths(spark.createDataFrame(detections, schema), spark.createDataFrame(frames), classes, str(tmp_path))
    found = _rows(tracks.object_tracks(paths))
    assert len(found) == len(expected) and set(found) == expected
    assert max(r[6] for r in found) == 100
    nothing = tracks.track_paths(spark.createDataFrame([], schema), spark.createDataFrame(frames), classes, f"{tmp_path}/empty")
    assert tracks.object_tracks(nothing).count() == 0
