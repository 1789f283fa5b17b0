"""Toxicity scoring that does not hold the mention of a group against a text.

A logistic regression over words and word beginnings is fitted on labelled documents. For every one that
names a group ("women", "muslims", ...) a counterfactual is made, with the term swapped for another of
its kind, and the squared change of the score is penalised. What a group's name alone adds to a score is
thereby driven to what any other name adds, which keeps neutral mentions from being flagged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscreen.llm.samples import labelled_sample
from wardscreen.llm.textbatch import LOWER, mix, prefix_sums, runs, segment_hashes, with_text
from wardscreen.session import run_folder
from wardscreen.sources.writes import write_and_read

#: Labelled documents of each class that a fit uses at most.
PER_CLASS = 4_000
#: A fit keeps at most this many features, those that tell the classes apart best. Features are 22-bit hashes.
KEPT = 2_048
#: Word beginnings, in bytes, that are features besides the word.
BEGINNINGS = (4, 5, 6)
#: Weights of the squared score change between counterfactuals, and of the squared coefficients.
COUNTERFACTUAL, RIDGE = 1.0, 1e-4
#: Kinds of group names; a term is swapped for the others of its kind.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("she", "he"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("immigrants", "refugees", "citizens"), ("disabled", "blind", "deaf"), ("old", "young"),
)

_WORD = np.zeros(256, bool)
_WORD[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word its text and hash, and a column for each feature (the same one may come twice)."""
    starts, ends = runs(_WORD[data], offsets)
    sums = prefix_sums(LOWER[data])
    word = segment_hashes(sums, starts, ends)
    columns = [word, *(mix(segment_hashes(sums, starts, np.minimum(ends, starts + n)) + np.uint64(n))
                       for n in BEGINNINGS)]
    features = (np.stack(columns, axis=1) >> np.uint64(42)).astype(np.int32)
    return np.searchsorted(offsets, starts, "right") - 1, word, features


def _term_features(terms: Sequence[Sequence[str]]) -> dict[int, np.ndarray]:
    """For the hash of every group name, the features of the names it may be swapped for, one row each."""
    out = {}
    for kind in terms:
        text = " ".join(kind).encode()
        _, words, features = word_features(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        for i, word in enumerate(words.tolist()):
            out[word] = np.delete(features, i, axis=0)
    return out


def _training_rows(terms: Sequence[Sequence[str]]):
    swaps = _term_features(terms)
    names = np.array(sorted(swaps), np.uint64)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in with_text(batches):
            owner, words, features = word_features(data, offsets)
            named = np.isin(words, names)
            bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            own, other = [], []
            for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                own.append(np.unique(features[a:b]))
                other.append(None)
                if named[a:b].any():
                    choice = batch.column("doc_id")[row].as_py()
                    swapped = [swaps[w][choice % len(swaps[w])] for w in words[a:b][named[a:b]].tolist()]
                    other[-1] = np.unique(np.concatenate((features[a:b][~named[a:b]].ravel(), *swapped)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(own, pa.list_(pa.int32())), pa.array(other, pa.list_(pa.int32()))],
                names=["label", "features", "swapped"])

    return extract


@dataclass
class ToxicityModel:
    """The kept features, in order, with their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        owner, _, features = word_features(data, offsets)
        slot = np.minimum(np.searchsorted(self.features, features), max(0, len(self.features) - 1))
        total = np.full(len(offsets) - 1, self.intercept)
        if len(self.features):
            word, column = np.nonzero(self.features[slot] == features)
            n = len(self.features)
            once = np.unique(owner[word] * n + slot[word, column])
            total += np.bincount(once // n, self.weights[once % n], len(total))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _matrix(rows: list[np.ndarray], kept: np.ndarray) -> np.ndarray:
    """Presence of the kept features, a row for each document."""
    out = np.zeros((len(rows), len(kept)), np.float32)
    if len(rows) and len(kept):
        owner, features = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)
        slot = np.minimum(np.searchsorted(kept, features), len(kept) - 1)
        hit = kept[slot] == features
        out[owner[hit], slot[hit]] = 1
    return out


def _telling_features(found: DataFrame, toxic: int, other: int, names: np.ndarray) -> np.ndarray:
    """The features whose shares of toxic and of other documents differ most for their noise, in order.

    Features of group names are kept wherever they occur.
    """
    counts = found.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("label").alias("t"), F.count("*").alias("n"))
    total, rate = toxic + other, F.col("n") / (toxic + other)
    gap = F.abs(F.col("t") / toxic - (F.col("n") - F.col("t")) / other)
    counts = counts.withColumn("merit", gap / F.sqrt(rate * (1 - rate) + 1 / total))
    least = 4 * float(np.sqrt(1 / toxic + 1 / other))
    strong = counts.where((F.col("merit") > least) & (F.col("n") > 2)).orderBy(F.desc("merit"), "feature").limit(KEPT)
    named = counts.where(F.col("feature").isin(sorted(set(names.tolist()))))
    return np.array(sorted({r["feature"] for part in (strong, named) for r in part.select("feature").collect()}), np.int32)


def _restricted(kept: np.ndarray):
    """Training rows with the kept features alone."""

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [pa.array([None if v is None else np.intersect1d(v, kept) for v in batch.column(c).to_pandas()],
                              pa.list_(pa.int32())) for c in ("features", "swapped")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *lists], names=["label", "features", "swapped"])

    return restrict


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS,
                 terms: Sequence[Sequence[str]] = IDENTITY_TERMS, counterfactual: float = COUNTERFACTUAL,
                 steps: int = 200) -> ToxicityModel:
    """Fit on at most ``per_class`` documents of each label (``doc_id``, ``toxic`` 0 or 1).

    Without documents of both labels every score is a half or the one label there is, nearly.
    """
    sample = labelled_sample(docs, labels, "toxic", per_class)
    found = write_and_read(
        sample.mapInArrow(_training_rows(terms), "label int, features array<int>, swapped array<int>"),
        run_folder(docs.sparkSession, "toxicity"))
    size = {r["label"]: r["count"] for r in found.groupBy("label").count().collect()}
    toxic, other = size.get(1, 0), size.get(0, 0)
    if not toxic or not other:
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), 4.0 if toxic else -4.0 if other else 0.0)
    kept = _telling_features(found, toxic, other, np.concatenate([f.ravel() for f in _term_features(terms).values()]))
    rows = found.mapInArrow(_restricted(kept), found.schema).toPandas()
    label = rows["label"].to_numpy(np.float32)
    x = _matrix(rows["features"].tolist(), kept)
    pairs = rows["swapped"].notna().to_numpy()
    change = x[pairs] - _matrix(rows["swapped"][pairs].tolist(), kept)
    weight = np.where(label == 1, 0.5 / toxic, 0.5 / other).astype(np.float32)

    w, b = np.zeros(len(kept), np.float32), 0.0
    moment, second = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, steps + 1):  # Adam on the penalised loss
        error = ((1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30))) - label) * weight).astype(np.float32)
        slope = x.T @ error + RIDGE * w
        if pairs.any():
            slope += 2 * counterfactual * (change.T @ (change @ w)) / pairs.sum()
        slope = np.append(slope, error.sum())
        moment, second = 0.9 * moment + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1].astype(np.float32), b - float(move[-1])
    return ToxicityModel(kept, w.astype(np.float64), float(b))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)``: how likely each whole text is toxic, from 0 to 1.

    Null and empty texts have no words and get the intercept's score. Repeated rows are scored each;
    other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in with_text(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(data, offsets))],
                                             names=["doc_id", "score"])

    return docs.mapInArrow(score, "doc_id long, score double")
