"""Training-data operations on made-up documents, against brute force and exact round trips."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wardscreen.llm import byte_bpe, components, ngram_join, packing, pretokens, sketches, suffix_dedup

SCHEMA = "doc_id long, text string, doc string, n_shingles string"


def _documents() -> list[tuple]:
    """Made-up texts: copies, edits, shared passages, repetition, odd and empty ones."""
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 7))) for _ in range(400)]

    def text(n: int) -> str:
        return " ".join(rng.choice(words) for _ in range(n))

    passage, base = text(30), text(120).split(" ")
    texts = [None, "", " \n\t ", "one", "ONE", "One two", "x" * 5_000, "the " * 300, "the " * 301, passage]
    texts += [f"{text(rng.randint(1, 60))} {passage} {text(rng.randint(1, 60))}" for _ in range(25)]
    for _ in range(40):  # copies with one to twelve words changed
        copy = base.copy()
        for _ in range(rng.randint(1, 12)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 4 + [text(rng.randint(1, 40)) for _ in range(30)] + ["日本語" * 60, "本語日" * 60]
    rows = [(7 * i - 20, t, "other column", "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _components(ids, links) -> dict:
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: find(i) for i in ids}


def _shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_connected_components(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 440)]
    got = components.connected_components(spark.createDataFrame([*links, (None, 3), (9, 9)], "a long, b long"), "a", "b")
    want = _components({x for link in links for x in link}, links)
    want = {i: c for i, c in want.items() if any(i in link and link[0] != link[1] for link in links)}
    assert {r.id: r.component for r in got.collect()} == want


def test_connected_components_take_few_tasks(spark):
    links, sizes = spark.range(0, 300, 3).selectExpr("id a", "id + 1 b").coalesce(1), {
        "spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in sizes}
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("few-tasks", "components")
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        components.connected_components(links, "a", "b")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("few-tasks")]
    stages = {s: tracker.getStageInfo(s) for job in jobs for s in job.stageIds}
    assert 0 < sum(s.numCompletedTasks for s in stages.values() if s) < 200


@pytest.mark.parametrize("tile", [2_000_000, 700])
def test_similar_documents_equal_all_pairs(docs, rows, monkeypatch, tile):
    monkeypatch.setattr(ngram_join, "TILE_SHINGLES", tile)
    sets = {r[0]: _shingles(r[1]) for r in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _components(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_templated_pages_meet_two_tiles_at_a_time(spark, monkeypatch):
    """Made-up pages that share half of their text hang together in one block, but hardly any are near copies."""
    rng = random.Random(6)
    template = [f"t{i}" for i in range(60)]
    pages = [" ".join([*template, *(f"p{i}w{j}" for j in range(20))]) for i in range(300)]
    pages += [f"{pages[i]} end" for i in rng.sample(range(300), 40)]
    ids = rng.sample(range(1_000), len(pages))
    monkeypatch.setattr(ngram_join, "TILE_SHINGLES", 2_000)
    dealt, by_tile = [], ngram_join._by_tile
    monkeypatch.setattr(ngram_join, "_by_tile", lambda rows, percent: dealt.append(rows) or by_tile(rows, percent))
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(
        spark.createDataFrame(list(zip(ids, pages)), "doc_id long, text string")).collect()}
    sets = dict(zip(ids, map(_shingles, pages)))
    assert got == _components(ids, [(a, b) for a, b in itertools.combinations(ids, 2)
                                    if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])])
    assert len(dealt) == 2
    for rows in dealt:
        task = [c for c in rows.columns if c not in ("doc_id", "text", "leads", "asks")]
        assert rows.groupBy(task).count().agg(F.max("count")).first()[0] < 100


@pytest.mark.parametrize("length,crowded", [(100, 5_000), (100, 3), (40, 5_000)])
def test_repeats_equal_a_search_for_every_string(docs, rows, monkeypatch, length, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        removed = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - length + 1):
            string = data[at:at + length]
            if string in seen:
                removed[at:at + length] = True
            seen.add(string)
        spans = int((np.diff(np.concatenate(([0], removed.astype(int)))) == 1).sum())
        want[doc_id] = (len(data), int(removed.sum()), spans, bytes(b for b, r in zip(data, removed) if not r))
    got = suffix_dedup.without_repeats(docs, length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want
    for row in suffix_dedup.without_repeats(docs, length, characters=True).collect():
        bytes(row.kept).decode("utf-8")


def test_a_repeated_id_links_with_one_of_its_texts(spark):
    """Made-up texts: document 2 stands twice, once as a copy of 1 and once, greater, as a copy of 3."""
    one, three = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "az")
    rows = [(1, one), (2, one + " end"), (2, three), (3, three + " end"), (3, three + " end"), (None, one)]
    for order in (rows, rows[::-1]):
        got = ngram_join.similar_documents(spark.createDataFrame(order, "doc_id long, text string"))
        assert sorted(map(tuple, got.collect())) == [(1, 36, 1), (2, 36, 2), (3, 37, 2)]


def test_repeated_rows_count_as_one_document(spark):
    # Made-up texts: document 1 stands in two equal rows, document 3 in rows with different texts.
    text = {i: " ".join(f"d{i}w{j}" for j in range(60)) for i in (1, 2, 3)}
    rows = [(1, "en", text[1], 1), (1, "en", text[1], 1), (2, "en", text[2], 2), (3, "de", text[3], 3), (3, "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, n_chars long").repartition(3)
    got = suffix_dedup.without_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_removed, bytes(r.kept).decode()) for r in got) == [(i, 0, text[i]) for i in text]
    for stage in (corpus_pipeline.one_of_near_copies, corpus_pipeline.without_repeated_passages):
        assert sorted((r.doc_id, r.lang, r.text) for r in stage(spark, docs, "").collect()) == [
            (1, "en", text[1]), (2, "en", text[2]), (3, "de", text[3])]


def test_very_long_text_is_sampled_in_overlapping_parts(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SLICE_BYTES", 500)
    rng = random.Random(2)
    text = "".join(rng.choice("abcdefgh") for _ in range(5_000))
    docs = spark.createDataFrame([(1, text + text[1_000:1_400])], "doc_id long, text string")
    row = suffix_dedup.without_repeats(docs).first()
    assert (row.n_removed, row.n_spans, bytes(row.kept).decode()) == (400, 1, text)


def _traced(step, batch: pa.RecordBatch) -> tuple[pa.Table, float]:
    """What a step makes of a batch, and the MB that it took at most beside Arrow's own memory."""
    tracemalloc.start()
    try:
        return pa.Table.from_batches(list(step(iter([batch])))).combine_chunks(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("crowded", [False, True])
def test_search_for_repeats_takes_little_memory_beside_the_text(crowded):
    """Four MB of made-up text, the second half a copy of the first with other beginnings."""
    letters = np.random.default_rng(4).integers(97, 123, (1_000, 2_000), np.uint8)
    texts = [row.tobytes().decode() for row in letters]
    texts += [f"{i:04}{t[4:]}" for i, t in enumerate(texts)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(2_000), "text": texts})
    filed, most = _traced(suffix_dedup._stretch_rows(100), batch)
    assert most < 60
    ends = np.searchsorted(filed["doc_id"].to_numpy(), np.arange(2_001))
    columns = [filed[c].chunk(0) for c in ("gram", "start", "strings", "again")]
    found = pa.StructArray.from_arrays([*columns, pa.array(np.full(len(filed), crowded))],
                                       ["gram", "start", "strings", "again", "crowded"])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)
    cut, most = _traced(suffix_dedup._cut_stretches(100), batch.append_column("found", lists))
    assert most < (200 if crowded else 60)
    spans, most = _traced(suffix_dedup._mark_repeats(100), cut.sort_by("gram").to_batches()[0])
    assert most < 250
    assert set(spans["doc_id"].to_pylist()) == set(range(1_000, 2_000))


# Made-up texts for the split rules.
ODD = ["it's I'll 's 'S ''s a'b they've're 'sabc l'rex x'v", " 's  'll\n's \n\n  a\t b  x　　y  ", "a  ",
       " <|endoftext|> 12 345x½²Ⅷ 中文字 ñé́ 🎉🎉!! -- \r\n\r\n z", "don't'd 'd'", "'", "a'", "'l", "👩‍👧 \x00\x1c\x1d a\x85b  c"]


def _reference_encoding(path: str):
    import base64

    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_bpe_equals_tiktoken_and_round_trips(spark, rows, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rng = random.Random(3)
    texts = [r[1] for r in rows] + ODD
    texts += ["".join(rng.choice("'' \n\tasltdmreveé1²!中") for _ in range(rng.randint(1, 60))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    encoding = _reference_encoding(path)
    encoded = byte_bpe.encode_documents(docs, path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {
        i: encoding.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode_documents(encoded, path).collect()} == {
        i: t or "" for i, t in enumerate(texts)}
    for row in byte_bpe.round_trip(docs, path).collect():
        ids = encoding.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_perfect_hash_fills_its_slots():
    keys = np.random.default_rng(1).integers(0, 2**64, 3_000, np.uint64)
    table = byte_bpe.PerfectHash(keys)
    assert (table.find(keys) == np.arange(3_000)).all() and (table.find(keys + np.uint64(1)) == -1).all()
    assert sorted(table.order.tolist()) == list(range(3_000))


def test_token_cache_forgets_when_full(monkeypatch):
    monkeypatch.setattr(pretokens, "CACHED", 3)
    cache = pretokens.TokenCache(lambda words, keys: [list(w) for w in words])
    for text in (b"ab cd", b"ef gh ij", b"ab ab cd"):
        ids, offsets = cache.texts(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        assert bytes(ids.tolist()) == text and offsets.tolist() == [0, len(text)]


def test_packing_places_every_id_once(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(docs, path, length=64).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(by_doc[doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length])
            at += p.length
        assert at == len(ids)
    for places in by_sequence.values():
        ends = list(itertools.accumulate(length for _, length in sorted(places)))
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert sum(p.length for p in pieces) > 0.9 * 64 * len(by_sequence)


def test_left_over_sequences_stay_if_packing_anew_needs_more():
    windows = packing.Windows(0, 2_048)
    for doc, length in enumerate([1_000, 600, 440, 900, 700, 440]):
        windows.place(doc, np.zeros(length, "<u4"))
    for window in list(windows.open):
        windows.emit(window)
    assert len({p[5] for p in windows.done}) == 2
    assert sorted(packing.merge_pieces(windows.done, 2_048)) == sorted(windows.done)


def test_fingerprints_follow_the_texts(docs, rows):
    got = {r.doc_id: r for r in sketches.edited_fingerprints(docs).collect()}
    texts = [(i, t or "") for i, t in sorted((r[0], r[1]) for r in rows)]
    assert set(got) == {i for i, _ in texts}
    by_text = collections.defaultdict(set)
    for (doc_id, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        by_text[text].add(row.fingerprint)
        if text == following:
            assert row.near_next == 1
    assert all(len(prints) == 1 for prints in by_text.values())


def test_containment_of_a_part_in_a_much_longer_text(spark):
    words = [f"w{i}" for i in range(20_000)]
    df = spark.createDataFrame([(" ".join(words[5_000:6_000]), " ".join(words))], "part string, whole string")
    part, whole = sketches.sketch(F.col("part")), sketches.sketch(F.col("whole"))
    row = df.select(sketches.containment(part, whole), sketches.containment(whole, part), F.size(whole)).first()
    assert row[0] == 1 and 0.03 < row[1] < 0.07 and 4_500 < row[2] < 5_500


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    for result in (ngram_join.similar_documents(empty), suffix_dedup.without_repeats(empty),
                   sketches.edited_fingerprints(empty), packing.pack_documents(empty, f"{folder}/byte_bpe_50k.json"),
                   byte_bpe.round_trip(empty, f"{folder}/byte_bpe_50k.tiktoken")):
        assert result.count() == 0
