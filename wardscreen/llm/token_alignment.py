"""Alignment of two tokenizers over a corpus: which tokens of one stand where tokens of the other do.

Both tokenizers cut the same bytes. A 0/1 matrix in compressed rows says which bytes each token covers, and the
product of one tokenizer's matrix with the other's transpose counts the bytes that two tokens share. Places where
tokens of both end cut a text into groups. A second pair of matrices says which group each token closes, and
their product links the two tokens that close a group together.

A group is kept as the tokens of either side. Their pairs are never written out: a long unbroken run can be one
group of very many tokens.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscreen.llm.byte_bpe import Spelling, share_file, vocabulary
from wardscreen.llm.piece_bpe import BLANK, parts, pieces, with_blanks
from wardscreen.llm.textbatch import with_text
from wardscreen.session import run_folder
from wardscreen.sources.writes import write_and_read

#: Bytes of text that are aligned at a time, and those whose matrices are multiplied at a time.
SLICE, BLOCK = 1_000_000, 100_000
#: Links that are counted or weighed at a time.
LINKS = 500_000

_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_overlaps"]
_ALIGNED = ("doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS)
            + ", groups_sha256 string, linked_a binary, linked_b binary")


@dataclass
class Incidence:
    """A 0/1 matrix in compressed rows: row ``i`` has ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        order = np.argsort(self.columns, kind="stable")
        counts = np.bincount(self.columns, minlength=self.width)
        return Incidence(np.concatenate(([0], np.cumsum(counts))), rows[order], len(self.starts) - 1)

    def times(self, right: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, columns and values of the product's entries, row by row.

        Each row is the sum of those rows of ``right`` that its ones name (Gustavson's order).
        """
        length = np.diff(right.starts)[self.columns]
        ends = np.cumsum(length)
        entries = np.arange(ends[-1] if len(ends) else 0) + np.repeat(right.starts[self.columns] - (ends - length), length)
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), length)
        cells, values = np.unique(rows * right.width + right.columns[entries], return_counts=True)
        return cells // max(1, right.width), cells % max(1, right.width), values


def covered_bytes(ends: np.ndarray, size: int) -> Incidence:
    """Which of ``size`` bytes each token covers, for tokens without gaps that end at ``ends``."""
    return Incidence(np.concatenate(([0], ends)), np.arange(size), size)


def closed_groups(closes: np.ndarray) -> Incidence:
    """Which group each token closes, if any."""
    ends = np.concatenate(([0], np.cumsum(closes)))
    return Incidence(ends, np.arange(ends[-1]), int(ends[-1]))


class Aligner:
    """Two vocabularies: byte-level ranks (a) and SentencePiece pieces (b)."""

    def __init__(self, ranks: str, model: str):
        self.a, self.b = vocabulary(ranks), pieces(model)
        self.id_type = np.min_scalar_type(max(len(self.a.spelling.length), len(self.b.spelling.length)))
        # Tokens as they stand in a written group: after another group, the other side, or a token of their own.
        self.size_a, self.size_b = len(self.a.spelling.length), len(self.b.spelling.length)
        self.written = Spelling([b"%s%d" % (mark, i) for mark, size in
                                 ((b";", self.size_a), (b",", self.size_a), (b"|", self.size_b), (b",", self.size_b))
                                 for i in range(size)])

    def align(self, data: np.ndarray, offsets: np.ndarray) -> Alignment:
        """Align the tokens of texts that begin with a blank and hold no blank mark."""
        (ids_a, at_a), (ids_b, at_b) = (words.cache.texts(data, offsets) for words in (self.a, self.b))
        ends_a, ends_b = np.cumsum(self.a.spelling.length[ids_a]), np.cumsum(self.b.spelling.length[ids_b])
        both = np.zeros((2, len(data) + 1), bool)
        both[0, ends_a] = both[1, ends_b] = True
        both = both[0] & both[1]
        return Alignment(offsets, ids_a, at_a, ends_a, both[ends_a], ids_b, at_b, ends_b, both[ends_b])

    def write(self, found: Alignment) -> tuple[bytes, np.ndarray]:
        """Every text's groups as ``;a1,a2|b1;a3|b2,b3`` in decimal ids, and where each text begins in them."""
        last_a, last_b = np.flatnonzero(found.closes_a), np.flatnonzero(found.closes_b)
        length_a, length_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        mark_a, mark_b = np.full(len(found.ids_a), self.size_a), np.full(len(found.ids_b), 2 * self.size_a + self.size_b)
        mark_a[last_a - length_a + 1] = 0
        mark_b[last_b - length_b + 1] = 2 * self.size_a
        numbers = np.zeros(len(found.ids_a) + len(found.ids_b), np.int64)
        # A group's ids of a follow all ids of b in the groups before, its ids of b those of a up to here.
        numbers[np.arange(len(mark_a)) + np.repeat(last_b - length_b + 1, length_a)] = found.ids_a + mark_a
        numbers[np.arange(len(mark_b)) + np.repeat(last_a + 1, length_b)] = found.ids_b + mark_b
        return self.written.join(numbers, found.at_a + found.at_b)


@dataclass
class Alignment:
    """For both tokenizers the ids, where each text's begin, and where each ends and whether it closes a group."""

    offsets: np.ndarray
    ids_a: np.ndarray
    at_a: np.ndarray
    ends_a: np.ndarray
    closes_a: np.ndarray
    ids_b: np.ndarray
    at_b: np.ndarray
    ends_b: np.ndarray
    closes_b: np.ndarray

    def overlaps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs of tokens that share bytes, and how many, in blocks of whole groups."""
        groups = self.ends_a[self.closes_a]
        size = int(self.offsets[-1])
        cuts = groups[np.unique(np.searchsorted(groups, np.append(np.arange(BLOCK, size, BLOCK), size)))] if size else []
        begin = first_a = first_b = 0
        for end in np.asarray(cuts).tolist():
            last_a, last_b = (int(np.searchsorted(ends, end, "right")) for ends in (self.ends_a, self.ends_b))
            a, b, shared = covered_bytes(self.ends_a[first_a:last_a] - begin, end - begin).times(
                covered_bytes(self.ends_b[first_b:last_b] - begin, end - begin).transposed())
            yield a + first_a, b + first_b, shared
            begin, first_a, first_b = end, last_a, last_b

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of tokens that close a group together."""
        a, b, _ = closed_groups(self.closes_a).times(closed_groups(self.closes_b).transposed())
        return a, b

    def by_text(self, ends: np.ndarray) -> np.ndarray:
        """Where each text's begin among things that end at ``ends``."""
        return np.searchsorted(ends, self.offsets, "right")


@lru_cache(maxsize=1)
def aligner(ranks: str, model: str) -> Aligner:
    return Aligner(ranks, model)


def _without_marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts, those that hold a blank mark emptied: pieces spell it as a blank, so their bytes differ."""
    mark = np.frombuffer(BLANK.encode(), np.uint8)
    found = np.flatnonzero((data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2]))
    if not len(found):
        return data, offsets
    length = np.diff(offsets)
    good = np.ones(len(length), bool)
    good[np.searchsorted(offsets, found, "right") - 1] = False
    return data[np.repeat(good, length)], np.concatenate(([0], np.cumsum(length * good)))


def _aligned(ranks: str, model: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = aligner(ranks, model)
        for batch, data, offsets in with_text(batches, limit=SLICE):
            rows = batch.num_rows
            counts, written = np.zeros((len(_COUNTS), rows), np.int64), [hashlib.sha256() for _ in range(rows)]
            linked = [[b""] * rows for _ in range(2)]
            for text, at in parts(*with_blanks(*_without_marks(data, offsets)), limit=SLICE):
                found = words.align(text, at)
                a, b = found.links()
                link_at = found.by_text(found.ends_a[a])
                groups, group_at = words.write(found)
                skip = (counts[0] == 0).astype(np.int64)
                for row, (x, y) in enumerate(zip((group_at[:-1] + skip).tolist(), group_at[1:].tolist())):
                    written[row].update(groups[x:y])
                counts[:4] += [np.diff(x) for x in (found.at_a, found.at_b, found.by_text(found.ends_a[found.closes_a]), link_at)]
                for covering, _, _ in found.overlaps():
                    counts[4] += np.diff(found.by_text(found.ends_a[covering]))
                for column, ids in zip(linked, (found.ids_a[a], found.ids_b[b])):
                    packed, width = ids.astype(words.id_type).tobytes(), words.id_type.itemsize
                    for row, (x, y) in enumerate(zip((link_at[:-1] * width).tolist(), (link_at[1:] * width).tolist())):
                        column[row] += packed[x:y]
            digests = pa.array([s.hexdigest() if n else "" for s, n in zip(written, counts[0].tolist())])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts), digests,
                                              *(pa.array(x, pa.binary()) for x in linked)],
                                             names=["doc_id", *_COUNTS, "groups_sha256", "linked_a", "linked_b"])

    return align


def _packed(column: pa.Array, links: int) -> np.ndarray:
    """The ids of ``links`` links, as a binary column's rows hold them one after the other."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[[column.offset, column.offset + len(column)]]
    return np.frombuffer(column.buffers()[2], np.uint8)[slice(*ends)].view(f"u{np.diff(ends)[0] // links}")


def _pairs(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """The linked ids of a batch, each pair as one number, in stretches with the number of links before them."""
    links = int(batch.column("n_links").to_numpy().sum())
    if links:
        a, b = (_packed(batch.column(c), links) for c in ("linked_a", "linked_b"))
        for first in range(0, links, LINKS):
            yield first, a[first:first + LINKS].astype(np.int64) << 32 | b[first:first + LINKS]


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = counts = np.zeros(0, np.int64)
    for batch in batches:
        for _, found in _pairs(batch):
            new, n = np.unique(found, return_counts=True)
            pairs, slot = np.unique(np.concatenate((pairs, new)), return_inverse=True)
            before, counts = counts, np.zeros(len(pairs), np.int64)
            counts[slot[:len(before)]] = before
            counts[slot[len(before):]] += n
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])


def _weighed(pairs: np.ndarray, counts: np.ndarray, best: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.concatenate(([0], np.cumsum(batch.column("n_links").to_numpy())))
            sums = np.zeros((2, batch.num_rows), np.int64)
            for first, found in _pairs(batch):
                slot, bounds = np.searchsorted(pairs, found), np.clip(at - first, 0, len(found))
                sums += [np.diff(np.concatenate(([0], np.cumsum(x[slot])))[bounds]) for x in (best, counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *map(pa.array, sums)],
                                             names=[*batch.schema.names[:-2], "n_best", "count_sum"])

    return weigh


def align_documents(docs: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """How the tokens of two vocabularies align in every row of ``docs`` (``doc_id``, ``text``).

    Tokenizer a is the byte-level rank file on the text with a blank before it, b the SentencePiece model, which
    adds that blank itself. ``n_a`` and ``n_b`` count tokens, ``n_groups`` the stretches between places where
    tokens of both end, ``n_links`` the pairs that end together, and ``n_overlaps`` those that share bytes.
    ``count_sum`` adds up how often each link's two ids are linked in the whole corpus, and ``n_best`` counts the
    links whose ids are linked as often as any with the same id of b. ``groups_sha256`` is a digest of
    ``a1,a2|b1;a3|b2,b3``, the ids of each group.

    A text that is null or empty, or holds the mark that pieces write for a blank, has no tokens: all counts are
    0 and the digest is an empty string. Repeated rows count each; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    aligned = write_and_read(docs.mapInArrow(_aligned(share_file(docs, rank_file), share_file(docs, model_file)), _ALIGNED),
                             run_folder(docs.sparkSession, "token-alignment"))
    # Of two tokens that end together one's bytes are an ending of the other's. So the vocabularies bound the number
    # of distinct pairs, by the sum of their tokens' lengths (about half a million), whatever the corpus holds.
    counts = (aligned.select("n_links", "linked_a", "linked_b").mapInArrow(_pair_counts, "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")).orderBy("pair").toPandas())
    most = counts["n"].groupby(counts["pair"] & 0xFFFFFFFF).transform("max")
    weigh = _weighed(counts["pair"].to_numpy(np.int64), counts["n"].to_numpy(np.int64),
                     (counts["n"] == most).to_numpy(np.int64))
    columns = [c for c in aligned.columns if not c.startswith("linked")]
    return aligned.mapInArrow(weigh, ", ".join(
        f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in [*columns, "n_best", "count_sum"]))


def _groups(ranks: str, model: str):
    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = aligner(ranks, model)
        for batch, data, offsets in with_text(batches, limit=SLICE):
            number = np.zeros(batch.num_rows, np.int64)
            for text, at in parts(*with_blanks(*_without_marks(data, offsets)), limit=SLICE):
                found = words.align(text, at)
                groups = found.ends_a[found.closes_a]
                bounds = found.by_text(groups)
                owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
                lists = [pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.searchsorted(ends, groups, "right"))), pa.int32()),
                    pa.array(ids, pa.int32())) for ids, ends in ((found.ids_a, found.ends_a), (found.ids_b, found.ends_b))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner)),
                     pa.array(number[owner] + np.arange(len(owner)) - bounds[owner]), *lists],
                    names=["doc_id", "group", "ids_a", "ids_b"])
                number += np.diff(bounds)

    return group


def token_groups(docs: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """``(doc_id, group, ids_a, ids_b)``: the ids of every group of every text, groups numbered from 0.

    Every id of ``ids_a`` is linked with every one of ``ids_b`` by sharing the group. Texts are treated as in
    :func:`align_documents`; those without tokens have no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_groups(share_file(docs, rank_file), share_file(docs, model_file)),
                           "doc_id long, group long, ids_a array<int>, ids_b array<int>")
