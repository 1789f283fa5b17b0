"""Splitting text into byte-level BPE pre-tokens, and encoding each distinct pre-token once.

The split follows the public pattern of the rank files::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

A slice of text is classified character by character with NumPy and cut where the classes demand it.
Natural text repeats its words, so a task keeps the ids of the pre-tokens it has met
(:class:`TokenCache`), under a bound on their number, and asks an encoder only for new ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from wardscreen.llm.textbatch import prefix_sums, segment_hashes, with_text

_SPACE, _WHITE, _LETTER, _NUMBER, _OTHER = range(5)
#: Pre-tokens that a task keeps at most: about 150 MB.
CACHED = 1_500_000
#: Text looked up at a time; every look passes over all that is kept.
LOOKUP_BYTES = 2_000_000


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point: blank, other white space, letter, number, or anything else."""
    table = np.full(0x110000, _OTHER, np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for kind, pattern in ((_WHITE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for match in regex.finditer(pattern, every):
            table[ord(match[0][0]):ord(match[0][-1]) + 1] = kind
    table[0x20] = _SPACE
    return table


def split(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the pre-tokens of the texts in ``data`` begin."""
    if not len(data):
        return np.zeros(0, np.int64)
    code = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)  # the byte at which each character begins
    n = len(code)
    kind = character_classes()[code]
    family = np.maximum(kind, _WHITE)
    text_start = np.zeros(n + 1, bool)
    text_start[np.searchsorted(at, offsets)] = True

    begins = text_start[:-1].copy()
    begins[1:] |= family[1:] != family[:-1]
    # The last white space before a word stands alone, or with the word if it is a blank.
    word = np.flatnonzero(begins[1:] & ~text_start[1:-1] & (family[1:] != _WHITE) & (family[:-1] == _WHITE)) + 1
    begins[word - 1] = True
    begins[word[kind[word - 1] == _SPACE]] = False
    # Contractions: a lone apostrophe that begins a pre-token takes s, t, m, d, re, ve or ll with it.
    quote = np.flatnonzero((code == 0x27) & begins)
    quote = quote[quote + 1 < n]
    quote = quote[(kind[quote + 1] == _LETTER) & ~text_start[quote + 1]]
    one, two = code[quote + 1], code[np.minimum(quote + 2, n - 1)]
    two = np.where(text_start[quote + 2], 0, two)
    short = np.isin(one, [*b"stmd"])
    long = ~short & (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
    begins[quote[short | long] + 1] = False
    after = np.concatenate((quote[short] + 2, quote[long] + 3))
    after = after[after < n]
    begins[after] = True
    return at[begins]


class TokenCache:
    """Ids of distinct pre-tokens; ``encode`` is asked for those not met before. ``cut`` says where they begin."""

    def __init__(self, encode: Callable[[list[bytes], np.ndarray], list[list[int]]],
                 cut: Callable[[np.ndarray, np.ndarray], np.ndarray] = split):
        self.encode, self.cut = encode, cut
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, pretokens: list[bytes]) -> None:
        if len(self.keys) + len(keys) > CACHED:
            self.clear()
        new = self.encode(pretokens, keys)
        length = np.array([len(x) for x in new], np.int64)
        first = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate((self.ids, np.fromiter((i for x in new for i in x), np.int32, int(length.sum()))))
        where = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, where, keys)
        self.first, self.length = np.insert(self.first, where, first), np.insert(self.length, where, length)

    def texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets of each text's ids."""
        starts = self.cut(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        keys, sample, which = np.unique(segment_hashes(prefix_sums(data), starts, ends),
                                        return_index=True, return_inverse=True)
        known = np.isin(keys, self.keys, assume_unique=True)
        if not known.all():
            if len(self.keys) + len(keys) > CACHED:
                self.clear()
                known[:] = False
            text, new = data.tobytes(), sample[~known]
            self._learn(keys[~known], [text[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())])
        slot = np.searchsorted(self.keys, keys)
        length = self.length[slot][which]
        total = np.concatenate(([0], np.cumsum(length)))
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.first[slot][which] - total[:-1], length)]
        return ids, total[np.searchsorted(starts, offsets)]


def token_ids(batches: Iterable[pa.RecordBatch], cache: TokenCache
              ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches in slices of bounded text, with the ids of their texts and each text's id offsets."""
    for batch, data, offsets in with_text(batches, limit=LOOKUP_BYTES):
        yield batch, *cache.texts(data, offsets)
