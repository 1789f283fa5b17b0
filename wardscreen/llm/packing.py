"""Packing tokenised documents into training sequences, online and in bounded space.

Every partition keeps a fixed number of open sequences. A document that fits goes whole into the one it
fills best. When none fits, the fullest sequence is emitted, topped up with the document's first ids
unless its gap is negligible. What partitions leave open is merged at the end, the pieces of many partitions in one task.

Only pieces travel (document, start, length, checksum), never ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardscreen.llm.byte_bpe import share_file
from wardscreen.llm.grouping import whole_groups
from wardscreen.llm.pretokens import TokenCache, token_ids
from wardscreen.session import run_folder
from wardscreen.sources.writes import write_and_read

LENGTH = 2048
#: Open sequences of a partition, and ids of padding that are not worth cutting a document for.
OPEN, NEGLIGIBLE = 32, 8
END_OF_TEXT = 1

#: Left-over sequences of 2**6 partitions are merged by one task.
MERGED_BITS = 6

COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
_SCHEMA = ", ".join(f"`{c}` long" for c in COLUMNS) + ", left boolean"


class Windows:
    """The open sequences of one task, each with its fill and its pieces."""

    def __init__(self, task: int, length: int = LENGTH, limit: int = OPEN):
        self.next_id, self.length, self.limit = task << 32, length, limit
        self.open: dict[int, list] = {}
        self.done: list[tuple] = []

    def _put(self, window: int | None, doc: int, start: int, ids: np.ndarray, total: int) -> int:
        if window is None:
            window, self.next_id = self.next_id, self.next_id + 1
            self.open[window] = [0, []]
        held = self.open[window]
        held[1].append((doc, start, len(ids), zlib.crc32(ids), total, window, held[0]))
        held[0] += len(ids)
        if held[0] == self.length:
            self.emit(window)
        return start + len(ids)

    def emit(self, window: int) -> None:
        self.done += self.open.pop(window)[1]

    def place(self, doc: int, ids: np.ndarray) -> None:
        """Put the ids of one document (little-endian 32-bit) into sequences."""
        at, total = 0, len(ids)
        while total - at >= self.length:
            at = self._put(None, doc, at, ids[at:at + self.length], total)
        while at < total:
            room = self.length - (total - at)
            fitting = max(((held[0], -w) for w, held in self.open.items() if held[0] <= room), default=None)
            if fitting or len(self.open) < self.limit:
                at = self._put(-fitting[1] if fitting else None, doc, at, ids[at:], total)
                continue
            fill, window = max((held[0], -w) for w, held in self.open.items())
            if self.length - fill > NEGLIGIBLE:
                at = self._put(-window, doc, at, ids[at:at + self.length - fill], total)
            else:
                self.emit(-window)


def merge_pieces(pieces: list[tuple], length: int) -> list[tuple]:
    """Pack the pieces of left-over sequences anew, the longest first, each where it fits best.

    The result uses no more sequences than before, and their ids: if packing anew would need more, the
    pieces stay where they stood.
    """
    names = iter(sorted({p[5] for p in pieces}))
    windows: list[list[int]] = []
    out = []
    for piece in sorted(pieces, key=lambda p: (-p[2], p[0], p[1])):
        held = max((w for w in windows if w[0] + piece[2] <= length), default=None)
        if held is None:
            name = next(names, None)
            if name is None:
                return pieces
            held = [0, name]
            windows.append(held)
        out.append((*piece[:5], held[1], held[0]))
        held[0] += piece[2]
    return out


@lru_cache(maxsize=2)
def _cache(name: str) -> TokenCache:
    """A cache that has the ``tokenizers`` library encode new pre-tokens, each apart from the others."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.encode_special_tokens = True

    def encode(pretokens: list[bytes], keys: np.ndarray) -> list[list[int]]:
        texts = [p.decode("utf-8") for p in pretokens]
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return TokenCache(encode)


def _rows(pieces: list[tuple], left: bool) -> pa.RecordBatch:
    columns = [pa.array(c, pa.int64()) for c in zip(*pieces)] or [pa.array([], pa.int64())] * 7
    return pa.RecordBatch.from_arrays([*columns, pa.array([left] * len(pieces), pa.bool_())], names=[*COLUMNS, "left"])


def _pack(name: str, length: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(TaskContext.get().partitionId(), length)
        for batch, ids, offsets in token_ids(batches, _cache(name)):
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                windows.place(doc, np.append(ids[a:b], END_OF_TEXT).astype("<u4"))
            yield _rows(windows.done, False)
            windows.done = []
        for window in list(windows.open):
            windows.emit(window)
        yield _rows(windows.done, True)

    return pack


def _merge(length: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["merge"]):
            rows = list(zip(*(table[c].to_pylist() for c in COLUMNS)))
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                yield _rows(merge_pieces(rows[a:b], length), True)

    return merge


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """One row per piece of a packed document of ``docs`` (``doc_id``, ``text``).

    A document is its ids followed by the end-of-text id, so a null or empty text is one id long. Pieces
    of a document are told apart by ``start``; ``sequence_id`` and ``offset`` say where a piece stands.
    Repeated rows are packed each, a null doc_id stays null, and other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    packed = write_and_read(docs.mapInArrow(_pack(share_file(docs, tokenizer_file), length), _SCHEMA),
                            run_folder(docs.sparkSession, "packing"))
    left = (packed.where("left").withColumn("merge", F.shiftright("sequence_id", 32 + MERGED_BITS))
            .repartition("merge").sortWithinPartitions("merge"))
    return packed.where("not left").unionByName(left.mapInArrow(_merge(length), _SCHEMA)).drop("left")
