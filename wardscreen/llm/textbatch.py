"""Vectorised work on the text of an Arrow batch: word runs, segment hashes, shingles.

A batch's text column is one byte buffer with offsets. These helpers mark and hash runs inside the
buffer with NumPy, so no Python loop touches single words. Callers walk a batch in slices of a few
megabytes (:func:`slices`), which bounds the arrays whatever the batch or the texts hold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Text worked on at a time. Its arrays hold eight bytes or more for each byte of text, and a worker keeps their memory.
SLICE_BYTES = 500_000
_BASE = 0x9E3779B97F4A7C15
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_powers: dict[str, np.ndarray] = {}

#: The bytes that end a word: space and tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: A-Z to a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts together hold about ``limit`` bytes; a longer text stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(last, rows)
        first = last


def with_text(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
              ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch in slices of about ``limit`` bytes, with the bytes and row offsets of its text column."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(column))
        for a, b in slices(offsets, limit):
            yield batch.slice(a, b - a), data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix finaliser, a permutation)."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_A
    h = (h ^ (h >> np.uint64(27))) * _MIX_B
    return h ^ (h >> np.uint64(31))


#: A random 64-bit value for each byte.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = -(-n // 2**17) * 2**17
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            _powers[name] = np.concatenate(([np.uint64(1)], np.cumprod(np.full(size - 1, base, np.uint64))))
    return _powers["up"][:n], _powers["down"][:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`segment_hashes` reads the hash of any stretch of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data))[0], out=sums[1:])
    return sums


def segment_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes in [start, end), equal for equal bytes wherever they stand."""
    down = powers(len(sums))[1]
    raw = (sums[ends] - sums[starts]) * down[starts]
    return mix(raw + (ends - starts).astype(np.uint64) * _MIX_A)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true bytes; no run crosses from one text to the next."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """Each text's distinct word shingles as sorted 64-bit hashes.

    Words are runs without white space, compared with A-Z lower-cased. A text with fewer than
    ``width`` words has one shingle, its whole word sequence; a text without words has none.
    """
    data = LOWER[data]
    starts, ends = runs(~SPACES[data], offsets)
    words = segment_hashes(prefix_sums(data), starts, ends)
    first = np.searchsorted(starts, offsets[:-1])
    last = np.searchsorted(starts, offsets[1:])
    salts = mix(np.arange(1, width + 1, dtype=np.uint64))
    n = max(0, len(words) - width + 1)
    joined = np.zeros(n, np.uint64)
    for j in range(width):
        joined += words[j:j + n] * (salts[j] | np.uint64(1))
    joined = mix(joined)
    out = []
    for a, b in zip(first.tolist(), last.tolist()):
        if b - a >= width:
            out.append(np.unique(joined[a:b - width + 1]))
        elif b > a:
            few = (words[a:b] * (salts[:b - a] | np.uint64(1))).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([few], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
