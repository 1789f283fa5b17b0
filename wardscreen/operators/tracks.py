"""Objects followed over the analysed frames of a recording.

Boxes of one class on neighbouring frames are linked one to one by how much they overlap, and chains of links are
tracks. Frames are matched independently, so a long recording spreads over all tasks. Its chains are first followed
inside segments of frames, then the pieces are joined end to end in a few rounds, each of which doubles the number of
segments that a piece looks back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardscreen.functions.ordering import lag_in_order
from wardscreen.operators import video
from wardscreen.session import ship_package
from wardscreen.sources.writes import write_and_read

#: The share of their common area that two boxes must overlap to be the same object.
MIN_OVERLAP = 0.3
#: Frames of a recording whose chains are followed in one group.
SEGMENT_FRAMES = 15_000

BOX = ["video_id", "frame_index", "det_seq"]
_PIECE = ("video_id long, frame_index long, det_seq int, class_name string, x1 double, y1 double, x2 double, y2 double, "
          "moved double, start_frame long, start_det_seq int, before_frame long, before_det_seq int")


def overlap(a: str, b: str) -> Column:
    """The area that two boxes share over the area that they cover together; 0 if either has none.

    ``a`` and ``b`` are struct columns with the corners ``x1``, ``y1``, ``x2`` and ``y2``.
    """
    def side(low: Column, high: Column) -> Column:
        return F.greatest(high - low, F.lit(0.0))

    def area(box: str) -> Column:
        return side(F.col(f"{box}.x1"), F.col(f"{box}.x2")) * side(F.col(f"{box}.y1"), F.col(f"{box}.y2"))

    shared = F.lit(1.0)
    for axis in "xy":
        shared *= side(F.greatest(f"{a}.{axis}1", f"{b}.{axis}1"), F.least(f"{a}.{axis}2", f"{b}.{axis}2"))
    return F.when((area(a) > 0) & (area(b) > 0), shared / (area(a) + area(b) - shared)).otherwise(0.0)


def _distance(a: str, b: str) -> Column:
    """Between the centres of two boxes."""
    return F.hypot(*((F.col(f"{b}.{axis}1") + F.col(f"{b}.{axis}2") - F.col(f"{a}.{axis}1") - F.col(f"{a}.{axis}2")) / 2
                     for axis in "xy"))


def _one_to_one(pairs: Column) -> Column:
    """Of pairs sorted by preference, each whose boxes no earlier kept pair has."""
    return F.aggregate(pairs, F.slice(pairs, 1, 0), lambda kept, pair: F.when(
        F.exists(kept, lambda k: (k["before_det_seq"] == pair["before_det_seq"]) | (k["det_seq"] == pair["det_seq"])), kept)
        .otherwise(F.concat(kept, F.array(pair))))


def box_links(boxes: DataFrame, frames: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """``(video_id, frame_index, det_seq, before_frame, before_det_seq, moved)`` for boxes that were on the frame before.

    ``frames`` are the analysed frames, those without boxes included. Between two neighbouring frames the pairs of
    one class that overlap most are linked first, ties going to the lower ``det_seq`` on the earlier frame, then on
    the later one. ``moved`` is the distance between the centres.
    """
    neighbours = lag_in_order(frames.select("video_id", "frame_index"), ["video_id"], [F.col("frame_index")],
                              ["frame_index"], F.floor(F.col("frame_index") / SEGMENT_FRAMES), "before_")
    neighbours = neighbours.where("before_frame_index is not null").withColumnRenamed("before_frame_index", "before_frame")
    corners = F.struct("x1", "y1", "x2", "y2")
    here = boxes.select(*BOX, "class_id", corners.alias("here")).join(neighbours, ["video_id", "frame_index"])
    there = boxes.select("video_id", F.col("frame_index").alias("before_frame"), "class_id",
                         F.col("det_seq").alias("before_det_seq"), corners.alias("there"))
    pairs = here.join(there, ["video_id", "before_frame", "class_id"]).withColumn("overlap", overlap("there", "here"))
    # One class on two frames: as many pairs as a detector finds boxes on a picture, squared.
    found = pairs.where(F.col("overlap") >= min_overlap).groupBy("video_id", "frame_index", "before_frame", "class_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("overlap")).alias("less"), "before_det_seq", "det_seq",
                                             _distance("there", "here").alias("moved")))).alias("pairs"))
    linked = found.select("video_id", "frame_index", "before_frame", F.explode(_one_to_one(F.col("pairs"))).alias("link"))
    return linked.select("video_id", "frame_index", "link.det_seq", "before_frame", "link.before_det_seq", "link.moved")


def follow(boxes: pd.DataFrame) -> pd.DataFrame:
    """Give each box of one recording's segment the first box of its chain there, and what came before that one."""
    place = pd.MultiIndex.from_frame(boxes[["frame_index", "det_seq"]])
    before = place.get_indexer(pd.MultiIndex.from_frame(
        boxes[["before_frame", "before_det_seq"]].fillna(-1).astype("int64").set_axis(place.names, axis=1)))
    first = np.where(before < 0, np.arange(len(boxes)), before)
    while (first[first] != first).any():
        first = first[first]
    start = boxes.iloc[first]
    return boxes.assign(start_frame=start["frame_index"].to_numpy(), start_det_seq=start["det_seq"].to_numpy(),
                        before_frame=start["before_frame"].array, before_det_seq=start["before_det_seq"].array)


def _joined_starts(pieces: DataFrame, folder: str) -> DataFrame:
    """``(video_id, start_frame, start_det_seq, first_frame, first_det_seq)``: for every piece that continues one of an
    earlier segment, the first box of the whole track."""
    piece = ["video_id", "start_frame", "start_det_seq"]
    continued = pieces.where("frame_index = start_frame and det_seq = start_det_seq and before_frame is not null")
    ends = pieces.select("video_id", F.col("frame_index").alias("before_frame"), F.col("det_seq").alias("before_det_seq"),
                         F.col("start_frame").alias("first_frame"), F.col("start_det_seq").alias("first_det_seq"))
    found = continued.select(*piece, "before_frame", "before_det_seq").join(
        ends, ["video_id", "before_frame", "before_det_seq"]).select(*piece, "first_frame", "first_det_seq")
    for step in range(64):
        found = write_and_read(found, f"{folder}/{step}")
        earlier = found.select("video_id", F.col("start_frame").alias("first_frame"),
                               F.col("start_det_seq").alias("first_det_seq"), F.col("first_frame").alias("earlier_frame"),
                               F.col("first_det_seq").alias("earlier_det_seq"))
        further = found.join(earlier, ["video_id", "first_frame", "first_det_seq"], "left")
        if further.where("earlier_frame is not null").isEmpty():
            break
        found = further.select(*piece, F.coalesce("earlier_frame", "first_frame").alias("first_frame"),
                               F.coalesce("earlier_det_seq", "first_det_seq").alias("first_det_seq"))
    return found


def track_paths(detections: DataFrame, frames: DataFrame, classes: DataFrame, folder: str, min_overlap: float = MIN_OVERLAP,
                sample_rate: int = video.SAMPLE_RATE, min_confidence: float = video.MIN_CONFIDENCE) -> DataFrame:
    """Every box of the detection records with the track that it belongs to, named by the track's first box.

    ``moved`` is the distance from the track's previous box, 0 for the first. Intermediate tables go to ``folder``.
    """
    ship_package(detections.sparkSession)
    boxes = write_and_read(video.named_detections(detections, frames, classes, sample_rate, min_confidence).select(
        *BOX, "class_id", "class_name", "x1", "y1", "x2", "y2"), f"{folder}/boxes")
    links = box_links(boxes, video.frame_sampling(frames, sample_rate), min_overlap)
    linked = boxes.join(links, BOX, "left").select(
        *BOX, "class_name", "x1", "y1", "x2", "y2", F.coalesce("moved", F.lit(0.0)).alias("moved"), "before_frame",
        "before_det_seq")
    segment = F.floor(F.col("frame_index") / SEGMENT_FRAMES).alias("segment")
    pieces = write_and_read(linked.groupBy("video_id", segment).applyInPandas(follow, _PIECE), f"{folder}/pieces")
    joined = _joined_starts(pieces, f"{folder}/joined")
    return pieces.join(joined, ["video_id", "start_frame", "start_det_seq"], "left").select(
        "video_id", F.coalesce("first_frame", "start_frame").alias("start_frame"),
        F.coalesce("first_det_seq", "start_det_seq").alias("start_det_seq"), "frame_index", "det_seq", "class_name",
        "x1", "y1", "x2", "y2", "moved")


def object_tracks(paths: DataFrame) -> DataFrame:
    """One row per track: its first and last box, the number of boxes and the length of its path."""
    last = F.max(F.struct("frame_index", "det_seq"))
    return paths.groupBy("video_id", "start_frame", "start_det_seq").agg(
        last.alias("last"), F.min("class_name").alias("class_name"), F.count("*").alias("boxes"),
        F.sum("moved").alias("path_length")).select(
        "video_id", "start_frame", "start_det_seq", F.col("last.frame_index").alias("end_frame"),
        F.col("last.det_seq").alias("end_det_seq"), "class_name", "boxes", "path_length")
