"""Removal of repeated passages by sorting the suffixes that could repeat.

A byte goes when a string of ``length`` bytes that covers it also starts earlier: in a document with a
smaller id, or at an earlier byte of the same one. All strings are judged on the input.

Sorting every suffix of a corpus would shuffle many times its size, so a sampling rule that depends on
content alone picks the suffixes worth sorting. Each string of ``length`` bytes is filed under the
smallest hash among its 24-byte grams; equal strings are filed alike. Neighbouring strings share that
gram, so they travel as one stretch of text, about one for 40 bytes. A stretch whose gram is met
nowhere else holds no repeat and is dropped before any text moves.

The suffixes of the remaining stretches are sorted deep-shallow (:func:`equal_suffixes`): a multikey
quicksort orders them to a shallow depth, eight bytes to a key, and splits only groups that still tie;
groups with a longer common prefix are then ordered by blind tries, which look at nothing but the bytes
at which their members branch. Suffixes equal over the whole length are repeats, and all but the
earliest are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscreen.llm.grouping import whole_groups
from wardscreen.llm.identity import one_row_per_document
from wardscreen.llm.textbatch import SLICE_BYTES, mix, powers, prefix_sums, slices, text_buffer, with_text

GRAM = 24
#: Bytes ordered by the quicksort before blind tries take over.
SHALLOW = 32
#: Stretches under one gram above which they are cut into single strings, filed by their own content.
CROWDED = 5_000
#: Stretches among which equal ones are combined before they travel, and the bytes of text that they come from.
COMBINED, COMBINED_BYTES = 50_000, 2_000_000
#: Strings whose suffixes are sorted at a time; a larger group is sorted as a whole.
SORTED_STRINGS = 250_000


def _pieces(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int]]:
    """Row ranges and byte ranges to sample at a time; a very long text comes in overlapping parts."""
    for a, b in slices(offsets):
        begin, end = int(offsets[a]), int(offsets[b])
        while end - begin > 2 * SLICE_BYTES:
            yield a, b, begin, begin + SLICE_BYTES + length - 1
            begin += SLICE_BYTES
        yield a, b, begin, end


def stretches(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """File every string of ``length`` bytes that lies within one text; ``starts`` are the texts' starts.

    Returns the filing grams' hashes, first strings, numbers of strings, and whether the gram occurs
    more than once within the stretch, so that it may repeat itself.
    """
    window = length - GRAM + 1
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    sums = prefix_sums(data)
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * powers(len(sums))[1][:len(sums) - GRAM])
    bits = np.uint64(len(data).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:width - window], least[window - width:])
    at = (least & low).astype(np.int64)
    gram = grams[at]
    inside = np.ones(n + 1, bool)
    inside[-1] = False
    for s in starts[(starts > 0) & (starts < len(data))].tolist():
        inside[max(0, s - length + 1):min(s, n)] = False
    begins = inside[:-1].copy()
    begins[1:] &= (gram[1:] != gram[:-1]) | ~inside[:-2]
    first = np.flatnonzero(begins)
    last = np.flatnonzero(inside[:-1] & np.concatenate((begins[1:] | ~inside[1:-1], [True])))
    return gram[first], first, last - first + 1, at[first] != at[last]


def _stretch_rows(length: int):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for a, b, begin, end in _pieces(offsets, length):
                gram, first, count, again = stretches(data[begin:end], offsets[a:b] - begin, length)
                row = a + np.searchsorted(offsets[a:b + 1], begin + first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram.view(np.int64)), pa.array(ids[row]), pa.array(begin + first - offsets[row]),
                     pa.array(count.astype(np.int32)), pa.array(again)],
                    names=["gram", "doc_id", "start", "strings", "again"])

    return sample


def equal_suffixes(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Class numbers of suffixes: equal where group and the first ``length`` bytes are equal.

    ``group`` must be non-negative. Singletons keep a class of their own.
    """
    label = np.unique(group, return_inverse=True)[1].astype(np.int64)
    live = np.arange(len(starts))

    def split(by: np.ndarray) -> None:
        """Order the live suffixes within their groups by ``by``; those left alone are finished."""
        nonlocal live, free
        order = np.lexsort((by, label[live]))
        live, by = live[order], by[order]
        new = np.ones(len(live) + 1, bool)
        new[1:-1] = (label[live][1:] != label[live][:-1]) | (by[1:] != by[:-1])
        label[live] = free + np.cumsum(new[:-1])
        free += len(live) + 1
        live = live[~(new[:-1] & new[1:])]

    free = len(starts) + 1
    split(np.zeros(len(live), np.uint8))
    for depth in range(0, min(SHALLOW, length) // 8 * 8, 8):
        key = np.zeros(len(live), np.uint64)
        for j in range(8):
            key = (key << np.uint64(8)) | data[starts[live] + depth + j]
        split(key)
        if not len(live):
            return label
    depth = min(SHALLOW, length) // 8 * 8
    # Blind tries, one level of all of them at a time: a group branches at its first differing byte.
    while len(live):
        heads = np.flatnonzero(np.concatenate(([True], label[live][1:] != label[live][:-1])))
        member = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(live))))
        branch = np.full(len(heads), length)
        for at in range(0, len(live), 10_000):
            part = slice(at, at + 10_000)
            columns = np.arange(depth, length)
            differs = (data[starts[live[part]][:, None] + columns]
                       != data[starts[live[heads[member[part]]]][:, None] + columns])
            found = np.where(differs.any(axis=1), depth + differs.argmax(axis=1), length)
            np.minimum.at(branch, member[part], found)
        open_ = branch[member] < length
        live, where = live[open_], branch[member][open_]
        if len(live):
            split(data[starts[live] + where])
    return label


def _first_of(code: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each row is the earliest of its class."""
    order = np.lexsort((starts, ids, code))
    first = np.zeros(len(code), bool)
    first[order] = np.concatenate(([True], code[order][1:] != code[order][:-1])) if len(code) else []
    return first


def _string_hashes(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """64-bit hashes of the strings of ``length`` bytes that start at ``at``."""
    out, piece = np.zeros(len(at), np.uint64), at // SLICE_BYTES
    for number in np.unique(piece).tolist():
        own = piece == number
        begin, end = int(at[own].min()), int(at[own].max()) + length
        sums, here = prefix_sums(data[begin:end]), at[own] - begin
        out[own] = mix((sums[here + length] - sums[here]) * powers(len(sums))[1][here])
    return out


def _joined(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> pa.Array:
    """The stretches of ``data`` that begin at ``begin``, as one column."""
    ends = np.concatenate(([0], np.cumsum(size)))
    taken = np.empty(ends[-1], np.uint8)
    for a, b in slices(ends):
        if b - a == 1:
            taken[ends[a]:ends[b]] = data[begin[a]:begin[a] + size[a]]
        else:
            taken[ends[a]:ends[b]] = data[np.arange(ends[a], ends[b]) + np.repeat(begin[a:b] - ends[a:b], size[a:b])]
    return pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(taken)])


def _cut_stretches(length: int):
    """Attach the bytes of each document's remaining stretches.

    Equal stretches of a batch are combined: all but the earliest are repeats already and travel on
    without their bytes. Under a crowded gram every string travels alone, filed by its own hash.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in with_text(batches, limit=COMBINED_BYTES):
            found = batch.column("found")
            owner = np.repeat(np.arange(batch.num_rows), found.value_lengths().to_numpy())
            columns = [x.to_numpy(zero_copy_only=False) for x in found.flatten().flatten()]
            lone = np.where(columns[4], columns[2], 1)
            for first_row, last_row in slices(np.concatenate(([0], np.cumsum(lone))), COMBINED):
                row, (gram, start, strings, again, crowded) = owner[first_row:last_row], (x[first_row:last_row] for x in columns)
                if crowded.any():
                    times = lone[first_row:last_row]
                    pick = np.repeat(np.arange(len(gram)), times)
                    step = np.arange(len(pick)) - np.repeat(np.cumsum(times) - times, times)
                    single = crowded[pick]
                    row, gram, again = row[pick], gram[pick].copy(), again[pick] & ~single
                    start, strings = start[pick] + step, np.where(single, 1, strings[pick])
                    gram[single] = _string_hashes(data, (offsets[row] + start)[single], length).view(np.int64)
                ids = batch.column("doc_id").to_numpy()[row]
                begin = offsets[row] + start
                for a in range(0, len(gram), COMBINED):
                    part = slice(a, a + COMBINED)
                    text = _joined(data, begin[part], strings[part] + length - 1)
                    first = _first_of(text.dictionary_encode().indices.to_numpy(), ids[part], start[part])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.where(first, gram[part], mix(begin[part].astype(np.uint64)).view(np.int64))),
                         pa.array(ids[part]), pa.array(start[part]), pa.array(strings[part].astype(np.int32)),
                         pa.array(again[part]), text.take(pa.array(np.arange(len(first)), mask=~first))],
                        names=["gram", "doc_id", "start", "strings", "again", "bytes"])

    return cut


def _mark_repeats(length: int):
    """Byte ranges covered by strings that start earlier, from all stretches filed under a gram."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["gram"]):
            ids, start, strings = (table[c].to_numpy() for c in ("doc_id", "start", "strings"))
            again = table["again"].to_numpy()
            group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            text = table["bytes"].combine_chunks()
            known = text.is_null().to_numpy(zero_copy_only=False)
            code = text.dictionary_encode().indices.fill_null(0).to_numpy() + 1
            code = np.where(known, -1 - np.arange(len(code)), group * (int(code.max()) + 1) + code)
            first = _first_of(code, ids, start) & ~known
            out = [(ids[~first], start[~first], start[~first] + strings[~first] + length - 1)]
            # A stretch that differs from others under its gram, or repeats itself, is sorted by suffix.
            alike = np.bincount(group[first], minlength=len(bounds))
            rows = np.flatnonzero(first & ((alike[group] > 1) | again))
            if len(rows):
                data = text.cast(pa.large_binary())
                offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
                data = np.frombuffer(data.buffers()[2], np.uint8)
                totals = np.cumsum(strings[rows])
                number = totals // SORTED_STRINGS
                for part in np.split(rows, np.flatnonzero(
                        (group[rows][1:] != group[rows][:-1]) & (number[1:] != number[:-1])) + 1):
                    pick = np.repeat(part, strings[part])
                    step = np.arange(len(pick)) - np.repeat(np.cumsum(strings[part]) - strings[part], strings[part])
                    label = equal_suffixes(data, offsets[pick] + step, group[pick], length)
                    repeat = ~_first_of(label, ids[pick], start[pick] + step)
                    pick, at = pick[repeat], (start[pick] + step)[repeat]
                    new = np.ones(len(pick) + 1, bool)
                    new[1:-1] = (pick[1:] != pick[:-1]) | (at[1:] != at[:-1] + 1)
                    heads, tails = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
                    out.append((ids[pick[heads]], at[heads], at[tails] + length))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                             names=["doc_id", "begin", "end"])

    return mark


def _remove(characters: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _without_spans(batches, characters)

    return remove


def _without_spans(batches: Iterator[pa.RecordBatch], characters: bool) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in with_text(batches):
        spans = batch.column("spans")
        per = spans.value_lengths().to_numpy()
        change = np.zeros(len(data) + 1, np.int32)
        if per.any():
            row = np.repeat(np.arange(len(per)), per)
            begin, end = (x.to_numpy(zero_copy_only=False) for x in spans.flatten().flatten())
            np.add.at(change, offsets[row] + begin, 1)
            np.add.at(change, offsets[row] + end, -1)
        removed = np.cumsum(change[:-1]) > 0
        if characters and removed.any():  # a character that loses a byte goes as a whole
            number = np.cumsum((data & 0xC0) != 0x80)
            removed = np.bincount(number[removed], minlength=number[-1] + 1)[number] > 0
        count = np.concatenate(([0], np.cumsum(removed)))
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        begins = removed & (edge[:-1] | ~np.concatenate(([False], removed[:-1])))
        begun = np.concatenate(([0], np.cumsum(begins)))
        left = (offsets - count[offsets]).astype(np.int64)
        kept = pa.Array.from_buffers(pa.large_binary(), len(per), [None, pa.py_buffer(left),
                                                                  pa.py_buffer(data[~removed])])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(count[offsets])),
             pa.array(np.diff(begun[offsets])), kept.cast(pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, length: int = 100, characters: bool = False) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every document of ``docs`` (``doc_id``, ``text``).

    ``kept`` holds the UTF-8 bytes that remain, ``n_spans`` counts the maximal removed runs. With
    ``characters`` what remains is whole characters, so that ``kept`` is text again. Null and
    empty texts keep nothing and lose nothing; of equal texts the one with the smallest id stays whole.
    ``doc_id`` identifies a document: rows with a null id are left out, and a repeated id gives one row,
    for the greatest of its texts. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = one_row_per_document(docs.where("doc_id is not null"))
    # A copy of a whole earlier text holds nothing new: it is marked at once and kept out of the sort.
    digests = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
                          F.octet_length("text").cast("long").alias("end")).where(F.col("end") >= length)
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = digests.join(firsts, "digest").where("doc_id != first").select("doc_id", F.lit(0).cast("long").alias("begin"), "end")
    fresh = docs.join(copies.select("doc_id"), "doc_id", "left_anti")
    filed = fresh.mapInArrow(_stretch_rows(length), "gram long, doc_id long, start long, strings int, again boolean")
    met = (filed.groupBy("gram").agg(F.count("*").alias("n"), F.max("again").alias("loops"))
           .where("n > 1 or loops").select("gram", (F.col("n") > CROWDED).alias("crowded")))
    found = filed.join(met, "gram").groupBy("doc_id").agg(
        F.collect_list(F.struct("gram", "start", "strings", "again", "crowded")).alias("found"))
    cut = docs.join(found, "doc_id").select("doc_id", "text", "found").mapInArrow(
        _cut_stretches(length), "gram long, doc_id long, start long, strings int, again boolean, bytes binary")
    spans = (cut.repartition("gram").sortWithinPartitions("gram")
             .mapInArrow(_mark_repeats(length), "doc_id long, begin long, end long").unionByName(copies)
             .groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans")))
    return docs.join(spans, "doc_id", "left").select(
        "doc_id", "text", F.coalesce("spans", F.array().cast("array<struct<begin:long,end:long>>")).alias("spans")
    ).mapInArrow(_remove(characters), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
