"""Language identification with a string kernel.

Two texts are as alike as the n-grams of one to four bytes that both contain, counted once each and
normalised (a blended-spectrum presence kernel). Nyström landmarks, texts of every language, stand for the
kernel's feature space, and one kernel ridge regression for each language against the rest is fitted in
it on all labelled texts, whose moments Spark sums. Landmarks and regressions together give every n-gram a
weight for each language, so a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscreen.llm.textbatch import LOWER, with_text

#: Texts of each language that span the feature space.
LANDMARKS = 40
SIZES = (1, 2, 3, 4)
#: N-grams are told apart by this many hash values.
WIDTH = 8_192
RIDGE = 1e-3
#: The share of labelled texts that may fall below the least margins, and how many a margin is set from.
LOST, ENOUGH = 0.002, 50
#: Margins are counted in steps of this size, and a least margin is the lower end of its step.
STEP = 1 / 1024
#: Bytes at which labelled texts are cut, to see how margins grow with a text's size.
CUTS = [1, 2, 3, 4, 6, *(round(8 * 2 ** (i / 2)) for i in range(18))]
UNKNOWN = "und"

#: Bytes that may belong to a word: letters, and all bytes of characters outside ASCII.
_WORD = np.zeros(256, bool)
_WORD[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _slots(text: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For every size the hashes of all n-grams of that size, by where they start."""
    gram = np.zeros(len(text), np.uint32)
    for size in range(1, max(SIZES) + 1):
        count = len(text) - size + 1
        if count <= 0:
            break
        gram = (gram[:count] << np.uint32(8)) | text[size - 1:]
        if size in SIZES:
            yield size, ((gram * np.uint32(0x9E3779B1) + np.uint32(size * 0x85EBCA6B % 2**32)) >> np.uint32(19)).astype(np.int64)


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row for each text with 1 at the hash of every n-gram in it, scaled to length 1.

    A-Z are lower-cased, and whatever is no letter counts as a blank.
    """
    rows = len(offsets) - 1
    seen = np.zeros((rows, WIDTH), np.float32)
    text = np.where(_WORD[data], LOWER[data], 32).astype(np.uint32)
    owner = np.repeat(np.arange(rows, dtype=np.int64), np.diff(offsets))
    for size, slots in _slots(text):
        inside = owner[:len(slots)] == owner[size - 1:]
        seen.reshape(-1)[(owner[:len(slots)] * WIDTH + slots)[inside]] = 1
    return seen / np.sqrt(np.maximum(1, seen.sum(axis=1, keepdims=True)))


def _presence_of_beginnings(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Presence rows of one text's beginnings of ``ends`` bytes, from where each n-gram first ends."""
    text = np.where(_WORD[text], LOWER[text], 32).astype(np.uint32)
    first = np.full(WIDTH, len(text) + 1)
    for size, slots in _slots(text):
        found = np.full(WIDTH, len(text) + 1)
        found[slots[::-1]] = np.arange(len(text), size - 1, -1)
        first = np.minimum(first, found)
    seen = (first <= ends[:, None]).astype(np.float32)
    return seen / np.sqrt(np.maximum(1, seen.sum(axis=1, keepdims=True)))


def _packed_presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Presence rows of landmarks as bits, so that a long text returns no more than a short one."""
    for batch, data, offsets in with_text(batches):
        for at in range(0, batch.num_rows, 512):
            own = offsets[at:at + 513]
            bits = np.packbits(presence(data[own[0]:own[-1]], own - own[0]) > 0, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").slice(at, 512), batch.column("h").slice(at, 512),
                 pa.array([row.tobytes() for row in bits], pa.binary())], names=["lang", "h", "bits"])


@dataclass
class LanguageModel:
    """Languages, and every n-gram's weight for each of them, with the regressions' constants in the last row."""

    languages: list[str]
    weights: np.ndarray

    def margins(self, seen: np.ndarray) -> np.ndarray:
        """How far presence rows lie on each language's side."""
        return seen @ self.weights[:-1] + self.weights[-1]

    def best_margins(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every text's size, the whole binary logarithm of its number of n-grams, and its greatest margin."""
        sizes = np.log2(np.maximum(1, np.count_nonzero(seen, axis=1))).astype(np.int64)
        return sizes, self.margins(seen).max(axis=1, initial=-np.inf)


def _labelled(docs: DataFrame) -> DataFrame:
    """``(lang, doc_id, h, text)`` of all rows with a text and a language; ``h`` is a hash of the id."""
    docs = docs.select(F.col("lang").cast("string").alias("lang"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64("doc_id").alias("h"), F.col("text").cast("string").alias("text"))
    return docs.where("lang is not null and text is not null and doc_id is not null")


def _landmarks(known: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages, and the presence rows of each one's texts with the lowest hashes of their ids."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h", "doc_id"))
    # Spark applies the limit to each partition before the shuffle, and only ids are ranked.
    ids = known.select("lang", "doc_id", "h").withColumn("r", rank).where(F.col("r") <= LANDMARKS)
    texts = known.join(F.broadcast(ids.select("doc_id").distinct()), "doc_id").select("lang", "h", "text")
    rows = texts.mapInArrow(_packed_presence, "lang string, h long, bits binary").toPandas()
    rows = rows.sort_values(["h", "lang"], ignore_index=True)
    languages = sorted(rows["lang"].unique())
    if not languages:
        return [], np.zeros((0, WIDTH), np.float32)
    seen = np.unpackbits(np.frombuffer(b"".join(map(bytes, rows["bits"])), np.uint8)).reshape(len(rows), WIDTH)
    seen = seen / np.sqrt(np.maximum(1, seen.sum(axis=1, keepdims=True, dtype=np.float32)))
    return languages, seen[np.concatenate([np.flatnonzero(rows["lang"] == x)[:LANDMARKS] for x in languages])]


def _moments(known: DataFrame, languages: list[str], features: np.ndarray) -> np.ndarray:
    """Products of all labelled texts' features with each other and with their targets, summed.

    ``features`` maps presence rows to features, to which a constant is added. Every language weighs the same.
    """
    texts = dict(known.groupBy("lang").count().collect())
    share = 1 / np.array([texts[x] for x in languages])
    width = features.shape[1] + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, width + len(languages)))
        for batch, data, offsets in with_text(batches):
            own_language = pc.index_in(batch.column("lang"), pa.array(languages)).to_numpy(zero_copy_only=False)
            for at in range(0, batch.num_rows, 512):
                own, lang = offsets[at:at + 513], own_language[at:at + 512]
                found = presence(data[own[0]:own[-1]], own - own[0]) @ features
                found = np.hstack((found, np.ones((len(found), 1)))).astype(np.float64)
                target = np.where(lang[:, None] == np.arange(len(languages)), 1.0, -1.0)
                sums += found.T @ (np.hstack((found, target)) * share[lang][:, None])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["cell", "value"])

    cells = known.select("lang", "text").mapInArrow(add, "cell long, value double").groupBy("cell").agg(
        F.sum("value").alias("value")).toPandas()
    return cells.sort_values("cell")["value"].to_numpy().reshape(width, -1)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit on every text of ``docs`` that has a ``lang``.

    Rows without a text or a language are passed over. Without any there is no language to predict.
    """
    known = _labelled(docs)
    languages, landmarks = _landmarks(known)
    if not languages:
        return LanguageModel([], np.zeros((WIDTH + 1, 0), np.float32))
    # Nyström: kernels with the landmarks, whitened by the landmarks' own kernel, are explicit features.
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    strong = values > 1e-6 * values.max()
    features = landmarks.T @ (vectors[:, strong] / np.sqrt(values[strong]))
    moments = _moments(known, languages, features.astype(np.float32))
    width = len(moments)
    solved = np.linalg.solve(moments[:, :width] + RIDGE * np.eye(width), moments[:, width:])
    return LanguageModel(languages, np.vstack((features @ solved[:-1], solved[-1:])).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row, from the whole text alone.

    ``score`` is the winning language's share of the softmax over all margins. A text that is null,
    empty or without a letter is ``und`` with score 0. Repeated rows are predicted each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       _has_letter().alias("letters"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, languages, scores in _predictions(batches, model):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), languages, scores],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _predictions(batches: Iterator[pa.RecordBatch], model: LanguageModel
                 ) -> Iterator[tuple[pa.RecordBatch, pa.Array, pa.Array]]:
    """Batches, whose last column says which texts have a letter, with predictions and their scores."""
    names = np.array([*model.languages, UNKNOWN], object)
    for whole, data, offsets in with_text(batches):
        for at in range(0, whole.num_rows, 512):
            batch, own = whole.slice(at, 512), offsets[at:at + 513]
            letters = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False) & bool(model.languages)
            best, score = np.full(len(letters), len(names) - 1), np.zeros(len(letters))
            if letters.any():
                power = np.exp(4 * model.margins(presence(data[own[0]:own[-1]], own - own[0])).astype(np.float64))
                best = np.where(letters, power.argmax(axis=1), best)
                score = np.where(letters, power.max(axis=1) / power.sum(axis=1), 0)
            yield batch, pa.array(names[best], pa.string()), pa.array(score)


def least_margins(docs: DataFrame, model: LanguageModel) -> np.ndarray:
    """For every size of text, the margin that all but ``LOST`` of the labelled texts reach.

    ``docs`` are labelled texts that the model was not fitted on; all of them count, and their beginnings stand for
    shorter texts. Margins grow with the size, so the next smaller size counts too, which spares the smallest texts
    of a size. Where texts are too few, the margin for the next smaller size holds.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in with_text(batches):
            found = []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                ends = np.array([*(n for n in CUTS if n < b - a), b - a])
                sizes, margins = model.best_margins(_presence_of_beginnings(data[a:b], ends))
                found.append(np.stack((sizes, np.floor(margins / STEP).astype(np.int64))))
            (sizes, steps), texts = np.unique(np.hstack(found), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(sizes), pa.array(steps), pa.array(texts)],
                                             names=["size", "step", "texts"])

    least = np.full(WIDTH.bit_length(), -np.inf)
    if not model.languages:
        return least
    texts = _labelled(docs).where(_has_letter()).select("text")
    found = texts.mapInArrow(measure, "size long, step long, texts long").groupBy("size", "step").agg(
        F.sum("texts").alias("texts")).toPandas().sort_values("step")
    for size in range(len(least)):
        near = found[found["size"].isin([size - 1, size])]
        upto, total = near["texts"].cumsum().to_numpy(), near["texts"].sum()
        least[size] = (near["step"].iloc[np.searchsorted(upto, int((total - 1) * LOST), "right")] * STEP
                       if total >= ENOUGH else least[size - 1])
    return least


def documents_in_known_languages(docs: DataFrame, model: LanguageModel, least: np.ndarray) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that reach the ``least`` margin for their size in a language.

    Texts without a letter go, as they have no language.
    """
    columns = list(range(len(docs.columns)))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole, data, offsets in with_text(batches):
            for at in range(0, whole.num_rows, 512):
                batch, own = whole.slice(at, 512), offsets[at:at + 513]
                letters = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False) & bool(model.languages)
                sizes, margins = model.best_margins(presence(data[own[0]:own[-1]], own - own[0]))
                yield batch.select(columns).filter(pa.array(letters & (margins >= least[sizes])))

    return docs.select("*", _has_letter().alias("_letters")).mapInArrow(keep, docs.schema)
