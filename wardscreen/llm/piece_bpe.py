"""SentencePiece encoding and decoding for models of the merge type (BPE).

The characters of a text are symbols, and an agenda holds every adjacent pair whose joined text is a piece.
The pair of the highest score is merged first, the leftmost of equal ones, until no pair is a piece. Symbols
outside the vocabulary are spelled by their bytes.

Two characters that no piece holds side by side are never merged, so a text falls apart there into stretches
with agendas of their own. Natural text repeats them, and each distinct one is merged once a task.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from wardscreen.llm.byte_bpe import Spelling, share_file
from wardscreen.llm.pretokens import LOOKUP_BYTES, TokenCache
from wardscreen.llm.textbatch import with_text

#: The mark that stands for a blank inside pieces.
BLANK = "▁"
#: Bits of the table of neighbours; two pairs of characters that share an entry only make stretches longer.
_TABLE_BITS = 22
_NORMAL, _BYTE = 1, 6


def _neighbours(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The table entry of each pair of code points."""
    mixed = left * np.uint32(0x9E3779B1) ^ right * np.uint32(0x85EBCA6B)
    return (mixed * np.uint32(0xC2B2AE35)) >> np.uint32(32 - _TABLE_BITS)


def _code_points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode("utf-8").encode("utf-32-le"), np.uint32)


class Pieces:
    """A model file's pieces with their scores, for encoding and for spelling ids.

    Only models that leave text as it is are taken: merge type, no normalisation but a blank put before the
    text, unknown characters spelled by bytes, and blanks only where pieces begin.
    """

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = {p.type for p in model.pieces}
        rules, trained = model.normalizer_spec, model.trainer_spec
        normal = [p.piece.replace(BLANK, " ") for p in model.pieces if p.type == _NORMAL]
        if (trained.model_type != trained.BPE or not trained.byte_fallback or trained.treat_whitespace_as_suffix
                or rules.precompiled_charsmap or not rules.add_dummy_prefix or rules.remove_extra_whitespaces
                or not kinds <= {_NORMAL, 2, 3, _BYTE} or any(" " in p.lstrip(" ") for p in normal)):
            raise ValueError(f"{path} is no merge-type model that leaves text as it is")
        self.library = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.ids = {p.piece.replace(BLANK, " "): i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        self.cost = {p.piece.replace(BLANK, " "): -p.score for p in model.pieces if p.type == _NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        spelled = {i: bytes([b]) for b, i in self.bytes.items()} | {i: p.encode() for p, i in self.ids.items()}
        self.spelling = Spelling([spelled.get(i, b"") for i in range(len(model.pieces))])
        self.decimals = Spelling([b",%d" % i for i in range(len(model.pieces))])
        self.joined = np.zeros(2**_TABLE_BITS, bool)
        code = _code_points("\n".join(p for p in normal if len(p) > 1).encode())
        inside = (code[1:] != 10) & (code[:-1] != 10)
        self.joined[_neighbours(code[:-1], code[1:])[inside]] = True
        for piece in normal:  # a piece with a line break cannot stand in the joined text above
            if "\n" in piece and len(piece) > 1:
                code = _code_points(piece.encode())
                self.joined[_neighbours(code[:-1], code[1:])] = True
        self.cache = TokenCache(lambda stretches, _: [self.merge(s.decode()) for s in stretches], self.cut)

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte positions at which stretches begin: every text, and between characters that are in no piece together."""
        if not len(data):
            return np.zeros(0, np.int64)
        code = _code_points(data.tobytes())
        at = np.flatnonzero((data & 0xC0) != 0x80)
        begins = np.ones(len(code), bool)
        begins[1:] = ~self.joined[_neighbours(code[:-1], code[1:])]
        first = np.searchsorted(at, offsets)
        begins[first[first < len(begins)]] = True
        return at[begins]

    def merge(self, text: str) -> list[int]:
        """The ids of one stretch of text.

        Symbols are linked by where they end and by where the one before them begins; an agenda entry whose
        symbols have changed since is skipped.
        """
        n, cost = len(text), self.cost
        end, before = list(range(1, n + 1)), list(range(-1, n))
        agenda = [(cost[pair], i, i + 1, i + 2) for i in range(n - 1) if (pair := text[i:i + 2]) in cost]
        heapq.heapify(agenda)
        while agenda:
            _, a, b, c = heapq.heappop(agenda)
            if end[a] != b or b >= n or end[b] != c:
                continue
            end[a], end[b], before[c] = c, 0, a
            if c < n and (score := cost.get(text[a:end[c]])) is not None:
                heapq.heappush(agenda, (score, a, c, end[c]))
            if a > 0 and (score := cost.get(text[before[a]:c])) is not None:
                heapq.heappush(agenda, (score, before[a], a, c))
        ids, at = [], 0
        while at < n:
            symbol = text[at:end[at]]
            known = self.ids.get(symbol)
            ids += [known] if known is not None else [self.bytes[b] for b in symbol.encode()]
            at = end[at]
        return ids


@lru_cache(maxsize=2)
def pieces(name: str) -> Pieces:
    """The pieces of a model file that :func:`share_file` gave to the session."""
    return Pieces(SparkFiles.get(name))


def with_blanks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a blank before each that is not empty, and their new offsets."""
    some = np.diff(offsets) > 0
    return (np.insert(data, offsets[:-1][some], 0x20),
            offsets + np.concatenate(([0], np.cumsum(some))))


def marks_as_blanks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with every blank mark, which pieces cannot tell from a blank, turned into one."""
    mark = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81))
    if not len(mark):
        return data, offsets
    keep = np.ones(len(data), bool)
    keep[mark + 1] = keep[mark + 2] = False
    data = data.copy()
    data[mark] = 0x20
    return data[keep], offsets - 2 * np.searchsorted(mark, offsets)


def parts(data: np.ndarray, offsets: np.ndarray, limit: int = LOOKUP_BYTES
          ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A slice of texts that begin with a blank, cut if it is one long text, so that work on it needs little memory.

    A long text is cut before a blank that follows a visible ASCII character. No token of this or of a
    byte-level vocabulary crosses such a place. A text without one stays whole.
    """
    if len(offsets) != 2 or len(data) <= 2 * limit:
        yield data, offsets
        return
    begin = 0
    while begin < len(data):
        end, look = len(data), begin + limit
        while look < len(data):
            near = data[look - 1:look + limit]
            found = np.flatnonzero((near[1:] == 0x20) & (near[:-1] > 0x20) & (near[:-1] < 0x7F))
            if len(found):
                end = look + int(found[0])
                break
            look += limit
        yield data[begin:end], np.array([0, end - begin])
        begin = end


def _as_library(library: SentencePieceProcessor, text: bytes, at: np.ndarray, ids: np.ndarray, id_at: np.ndarray,
                decoded: bytes, decoded_at: np.ndarray) -> list[bool]:
    """Whether the library encodes each text, less its first blank, to the same ids, and decodes these alike."""
    texts = [text[a + 1:b].decode() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
    numbers = ids.tolist()
    own = [numbers[a:b] for a, b in zip(id_at[:-1].tolist(), id_at[1:].tolist())]
    spelled = [decoded[a + 1:b] for a, b in zip(decoded_at[:-1].tolist(), decoded_at[1:].tolist())]
    return [a == b and c.encode() == d for a, b, c, d in
            zip(library.encode(texts, num_threads=1), own, library.decode(own, num_threads=1), spelled)]


def _digests(name: str):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pieces(name)
        for batch, data, offsets in with_text(batches, limit=LOOKUP_BYTES):
            rows = batch.num_rows
            count, same = np.zeros(rows, np.int64), np.ones(rows, bool)
            encoded, decoded = ([hashlib.sha256() for _ in range(rows)] for _ in range(2))
            for text, at in parts(*with_blanks(data, offsets)):
                ids, id_at = words.cache.texts(*marks_as_blanks(text, at))
                numbers, number_at = words.decimals.join(ids, id_at)
                spelled, spelled_at = words.spelling.join(ids, id_at)
                same &= _as_library(words.library, text.tobytes(), at, ids, id_at, spelled, spelled_at)
                # The first comma and the blank put before a text do not count.
                skip = (count == 0).astype(np.int64)
                for sums, found, bounds in ((encoded, numbers, number_at), (decoded, spelled, spelled_at)):
                    for row, (a, b) in enumerate(zip((bounds[:-1] + skip).tolist(), bounds[1:].tolist())):
                        sums[row].update(found[a:b])
                count += np.diff(id_at)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count), *(pa.array([s.hexdigest() for s in x]) for x in (encoded, decoded)),
                 pa.array(same)], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "as_library"])

    return digest


def _encode(name: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pieces(name)
        for batch, data, offsets in with_text(batches, limit=LOOKUP_BYTES):
            found = [words.cache.texts(*marks_as_blanks(text, at)) for text, at in parts(*with_blanks(data, offsets))]
            ends = found[0][1] if len(found) == 1 else np.array([0, sum(len(ids) for ids, _ in found)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                             pa.array(np.concatenate([ids for ids, _ in found]), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "ids"])

    return encode


def _decode(name: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pieces(name).library.decode([ids or [] for ids in batch.column("ids").to_pylist()], num_threads=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             names=["doc_id", "decoded"])

    return decode


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, ids)`` of every row of ``docs`` (``doc_id``, ``text``); null and empty texts have no ids.

    No begin or end ids are added, and the names of special pieces are ordinary text. Repeated rows are encoded
    each; other columns are ignored.
    """
    return _documents(docs).mapInArrow(_encode(share_file(docs, model_file)), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, decoded)`` with the text of each row's ids; null ids give an empty text."""
    return encoded.select("doc_id", "ids").mapInArrow(_decode(share_file(encoded, model_file)),
                                                      "doc_id long, decoded string")


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode every row in one pass and keep digests instead of ids and texts.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256`` over the decoded text.
    ``as_library`` tells whether the sentencepiece library gives the same ids and the same decoded text.
    """
    return _documents(docs).mapInArrow(
        _digests(share_file(docs, model_file)),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, as_library boolean")
