"""Byte-level BPE encoding and decoding with a two-tier lookup.

The first tier is a minimal perfect hash over the vocabulary (:class:`Vocabulary`): a pre-token that is
itself a token is resolved by one probe. The second tier merges the bytes of the others: the bytes form
a linked list, and a heap yields the adjacent pair of lowest rank until no pair is in the vocabulary.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscreen.llm.pretokens import TokenCache, token_ids
from wardscreen.llm.textbatch import mix, prefix_sums, segment_hashes


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys: ``n`` keys fill ``n`` slots.

    Keys fall into buckets; each bucket, the fullest first, gets the first seed that sends its keys to
    free slots. Buckets of one key name their slot directly.
    """

    def __init__(self, keys: np.ndarray):
        n = len(keys)
        self.buckets = max(1, n // 2)
        self.seeds = np.zeros(self.buckets, np.int64)
        self.keys = np.zeros(n, np.uint64)
        self.order = np.zeros(n, np.int64)
        taken = np.zeros(n, bool)
        bucket = (keys % np.uint64(self.buckets)).astype(np.int64)
        by_bucket = np.argsort(bucket, kind="stable")
        groups = np.split(by_bucket, np.flatnonzero(np.diff(bucket[by_bucket])) + 1)
        groups.sort(key=len, reverse=True)
        free = iter(())
        for members in groups:
            if len(members) > 1:
                seed = 1
                while True:
                    tries = np.arange(seed, seed + 32, dtype=np.uint64)[:, None]
                    slots = (mix(keys[members] + tries) % np.uint64(n)).astype(np.int64)
                    fits = [i for i in np.flatnonzero(~taken[slots].any(axis=1)).tolist()
                            if len(set(slots[i].tolist())) == len(members)]
                    if fits:
                        slots, seed = slots[fits[0]], seed + fits[0]
                        break
                    seed += 32
            else:
                slot = next(free, None)
                if slot is None:
                    free = iter(np.flatnonzero(~taken).tolist())
                    slot = next(free)
                slots, seed = np.array([slot]), -slot
            taken[slots] = True
            self.seeds[bucket[members[0]]] = seed
            self.keys[slots], self.order[slots] = keys[members], members

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key in the array given at first, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        seeds = self.seeds[(keys % np.uint64(self.buckets)).astype(np.int64)]
        slots = (mix(keys + seeds.astype(np.uint64)) % np.uint64(len(self.keys))).astype(np.int64)
        slots = np.where(seeds > 0, slots, -seeds)
        return np.where(self.keys[slots] == keys, self.order[slots], -1)


class Spelling:
    """Byte strings by number, joined by array gathers."""

    def __init__(self, strings: list[bytes]):
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.length = np.array([len(s) for s in strings], np.int64)
        self.first = np.cumsum(self.length) - self.length

    def join(self, numbers: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The strings' bytes in a row, and where each stretch between ``offsets`` begins in them."""
        length = self.length[numbers]
        ends = np.concatenate(([0], np.cumsum(length)))
        data = self.data[np.arange(ends[-1]) + np.repeat(self.first[numbers] - ends[:-1], length)]
        return data.tobytes(), ends[offsets]


class Vocabulary:
    """A rank file (``base64-token rank`` lines) with its perfect hash, merging and decoding."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = list(self.ranks)
        ends = np.cumsum([len(t) for t in tokens])
        data = np.frombuffer(b"".join(tokens), np.uint8)
        self.whole = PerfectHash(segment_hashes(prefix_sums(data), np.append(0, ends[:-1]), ends))
        self.rank_of = np.array(list(self.ranks.values()), np.int64)
        by_rank = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            by_rank[rank] = token
        self.spelling = Spelling(by_rank)
        self.decimals = Spelling([b"%d " % i for i in range(len(by_rank))])
        self.cache = TokenCache(self.encode)

    def encode(self, pretokens: list[bytes], keys: np.ndarray) -> list[list[int]]:
        found = self.whole.find(keys)
        return [[rank] if number >= 0 else self.merge(pretoken) for pretoken, number, rank in
                zip(pretokens, found.tolist(), self.rank_of[found].tolist())]

    def merge(self, word: bytes) -> list[int]:
        """The ids of one pre-token: merge the pair of lowest rank, the leftmost first, while there is one.

        Parts are linked by where they end and by where the part before them begins; a heap entry whose
        parts have changed since is skipped.
        """
        n, ranks = len(word), self.ranks
        end, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(ranks[pair], i, i + 1, i + 2) for i in range(n - 1) if (pair := word[i:i + 2]) in ranks]
        heapq.heapify(heap)
        while heap:
            _, a, b, c = heapq.heappop(heap)
            if end[a] != b or b >= n or end[b] != c:
                continue
            end[a], end[b], before[c] = c, 0, a
            if c < n and (rank := ranks.get(word[a:end[c]])) is not None:
                heapq.heappush(heap, (rank, a, c, end[c]))
            if a > 0 and (rank := ranks.get(word[before[a]:c])) is not None:
                heapq.heappush(heap, (rank, before[a], a, c))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[word[at:end[at]]])
            at = end[at]
        return ids


@lru_cache(maxsize=2)
def vocabulary(name: str) -> Vocabulary:
    """The vocabulary of a rank file that :func:`share_file` gave to the session."""
    return Vocabulary(SparkFiles.get(name))


def share_file(docs: DataFrame, path: str) -> str:
    """Send a vocabulary file (a few megabytes) to the executors; returns its name there."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def _encode(name: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in token_ids(batches, vocabulary(name).cache):
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "ids"])

    return encode


def _decode(name: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids").fill_null([])
            ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))))
            data, at = vocabulary(name).spelling.join(lists.flatten().to_numpy(), ends)
            texts = pa.array([data[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], names=["doc_id", "decoded"])

    return decode


def _digests(name: str):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(name)
        for batch, ids, offsets in token_ids(batches, words.cache):
            columns = []
            for spelling, cut in ((words.decimals, 1), (words.spelling, 0)):
                data, at = spelling.join(ids, offsets)
                columns.append([hashlib.sha256(data[a:max(a, b - cut)]).hexdigest()
                                for a, b in zip(at[:-1].tolist(), at[1:].tolist())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), *map(pa.array, columns)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return digest


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, ids)`` of every row of ``docs`` (``doc_id``, ``text``); null and empty texts have no ids.

    Strings of special tokens are ordinary text. Repeated rows are encoded each; other columns are ignored.
    """
    return _documents(docs).mapInArrow(_encode(share_file(docs, rank_file)), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, decoded)`` with the UTF-8 bytes that the ids of each row spell; null ids spell nothing."""
    return encoded.select("doc_id", "ids").mapInArrow(_decode(share_file(encoded, rank_file)),
                                                      "doc_id long, decoded binary")


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every row in one pass and keep digests instead of ids and texts.

    ``ids_sha256`` is over the decimal ids joined by blanks, ``decoded_sha256`` over the decoded bytes.
    """
    return _documents(docs).mapInArrow(
        _digests(share_file(docs, rank_file)),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
