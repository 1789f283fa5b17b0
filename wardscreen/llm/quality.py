"""Document quality from compression: text is good when a dictionary of good text suits it better.

Two zstandard dictionaries are built, one from labelled good text and one from bad. A text is compressed
block by block with both, and the difference of the two sizes over the text's own size
becomes a probability by a calibration on labelled documents. Text that merely repeats itself compresses
well with either, so its difference is near zero, below that of good text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscreen.llm.samples import labelled_sample
from wardscreen.llm.textbatch import mix, with_text
from wardscreen.session import run_folder
from wardscreen.sources.writes import write_and_read

#: Labelled documents of each class that a fit uses at most.
PER_CLASS = 4_000
#: Bytes of each class that a dictionary learns from at most, in excerpts spread evenly over all of its texts.
LEARNT_BYTES, EXCERPT_BYTES = 12_000_000, 1_500
DICTIONARY_BYTES = 112_640
#: Text is compressed in blocks, so that a long one cannot outgrow the dictionaries.
BLOCK = 4_096
LEVEL = 3


@dataclass
class QualityModel:
    """The two dictionaries and the calibration: scores at increasing size differences."""

    good: bytes
    bad: bytes
    differences: np.ndarray
    scores: np.ndarray

    def score(self, difference: np.ndarray) -> np.ndarray:
        return np.interp(difference, self.differences, self.scores)


def _excerpts(apart: dict[int, int]):
    """Stretches of text that begin ``apart[label]`` bytes after one another, from a place that the document's id decides."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in with_text(batches):
            parts, out = [], []
            places = mix(batch.column("doc_id").to_numpy().view(np.uint64)).tolist()
            for place, label, a, b in zip(places, batch.column("label").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                for at in range(a - place % apart[label], b, apart[label]):
                    if at + EXCERPT_BYTES > a:
                        parts.append(data[max(a, at):min(at + EXCERPT_BYTES, b)].tobytes())
                        out.append(label)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.int32()), pa.array(parts, pa.binary())],
                                             names=["label", "excerpt"])

    return cut


def _differences(good: bytes, bad: bytes, keep: list[str]):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = []
        for content in (good, bad):
            words = zstandard.ZstdCompressionDict(content)
            words.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False))
        empty = len(packers[0].compress(b""))
        for batch, data, offsets in with_text(batches):
            text, out = data.tobytes(), []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                blocks = [text[at:min(at + BLOCK, b)] for at in range(a, b, BLOCK)]
                sizes = [sum(len(p.compress(x)) - empty for x in blocks) for p in packers]
                out.append((sizes[1] - sizes[0]) / max(1, b - a))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(out, pa.float64())],
                                             names=[*keep, "difference"])

    return compare


def _dictionary(excerpts: list[bytes]) -> bytes:
    """A dictionary from excerpts; from very few, which cannot train one, simply their text."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, excerpts, k=256, d=8, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(excerpts)[-DICTIONARY_BYTES:] or b" " * 8


def calibrate(difference: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing step function of the difference that fits the labels best, as points."""
    order = np.argsort(difference, kind="stable")
    pools: list[list[float]] = []  # weight, weighted label, first and last difference
    for x, y, w in zip(difference[order].tolist(), label[order].tolist(), weight[order].tolist()):
        pools.append([w, w * y, x, x])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [pools[-1][0] + last[0], pools[-1][1] + last[1], pools[-1][2], last[3]]
    points = [(x, (p[1] + 0.5) / (p[0] + 1)) for p in pools for x in (p[2], p[3])]
    return np.array([x for x, _ in points]), np.maximum.accumulate([y for _, y in points])


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> QualityModel:
    """Fit on at most ``per_class`` documents of each label (``doc_id``, ``quality`` 0 or 1).

    Without documents of both labels every score is the share of good ones, or a half without any.
    """
    labels = labels.where("quality in (0, 1)")
    sample = labelled_sample(docs, labels, "quality", per_class)
    sample = write_and_read(sample, run_folder(docs.sparkSession, "quality-sample"))
    size = {r["label"]: r["size"] for r in sample.groupBy("label").agg(F.sum(F.octet_length("text")).alias("size")).collect()}
    apart = {label: max(EXCERPT_BYTES, -(-n * EXCERPT_BYTES // LEARNT_BYTES)) for label, n in size.items()}
    excerpts = sample.mapInArrow(_excerpts(apart), "label int, excerpt binary").toPandas()
    texts = [excerpts["excerpt"][excerpts["label"] == value].map(bytes).tolist() for value in (0, 1)]
    if not texts[0] or not texts[1]:
        share = 0.5 if texts[0] == texts[1] else float(bool(texts[1]))
        return QualityModel(b" " * 8, b" " * 8, np.array([0.0]), np.array([share]))
    bad, good = map(_dictionary, texts)
    known = sample.mapInArrow(_differences(good, bad, ["label"]), "label int, difference double").toPandas()
    shares = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    weight = known["label"].map(lambda v: shares[v] / max(1, (known["label"] == v).sum()))
    weight = weight / weight.max()
    return QualityModel(good, bad, *calibrate(known["difference"].to_numpy(), known["label"].to_numpy(), weight.to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)``: how likely each whole text is good, from 0 to 1.

    A null or empty text has no size difference and is scored as such. Repeated rows are scored each;
    other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    compare = _differences(model.good, model.bad, ["doc_id"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in compare(batches):
            scores = model.score(batch.column("difference").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.mapInArrow(score, "doc_id long, score double")


def good_documents(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores ``least`` or more."""
    compare = _differences(model.good, model.bad, docs.columns)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in compare(batches):
            good = model.score(batch.column(batch.num_columns - 1).to_numpy()) >= least
            yield batch.select(docs_columns).filter(pa.array(good))

    docs_columns = list(range(len(docs.columns)))
    return docs.mapInArrow(keep, docs.schema)
