"""SentencePiece encoding and tokenizer alignment on made-up texts, against the public libraries."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardscreen.llm import piece_bpe, token_alignment
from wardscreen.llm.textbatch import text_buffer

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, ids string, n_a string"
# Made-up texts with whatever tokenizers treat in a way of its own.
TEXTS = [None, "", " ", "  \n\t ", "a", "Hello, world! It's 2024.", "one  two   three", "<s></s><unk><0x41>", "▁", "a▁ b",
         "naïve café 日本語の文 😀 é", "a\0b\r\n", "x" * 3_000, "=" * 999, " " * 500 + "end", "<|endoftext|>",
         "def f(x):\n        return x+1\n", "　wide blank", "ab" * 700, "Hello, world! It's 2024."]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def words():
    return piece_bpe.Pieces(MODEL)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def _expected(library, text) -> tuple:
    ids = library.encode(text or "")
    return len(ids), _sha(",".join(map(str, ids))), _sha(library.decode(ids)), True


def test_round_trip_as_library(spark, library):
    got = {r[0]: tuple(r[1:]) for r in piece_bpe.round_trip(_frame(spark, TEXTS), MODEL).collect()}
    assert got == {i: _expected(library, t) for i, t in enumerate(TEXTS)}
    assert piece_bpe.round_trip(_frame(spark, TEXTS).limit(0), MODEL).count() == 0


def test_ids_and_back(spark, library):
    encoded = piece_bpe.encode_documents(_frame(spark, TEXTS), MODEL)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(TEXTS)}
    decoded = {r.doc_id: r.decoded for r in piece_bpe.decode_documents(encoded, MODEL).collect()}
    assert decoded == {i: (t or "").replace("▁", " ") for i, t in enumerate(TEXTS)}


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" ▁\nabeinorst.,="), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text_as_library(words, library, text):
    data, offsets = piece_bpe.marks_as_blanks(*piece_bpe.with_blanks(*text_buffer(pa.array([text, "", text + text]))))
    ids, at = words.cache.texts(data, offsets)
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [library.encode(t) for t in (text, "", text + text)]


def _long_text() -> str:
    rng = random.Random(3)
    return " ".join(rng.choice(["lorem", "ipsum,", "  dolor", "sit\n", "日本", "=" * 40]) for _ in range(3_000))


def test_long_texts_are_cut_between_tokens(words, library):
    data, offsets = piece_bpe.with_blanks(*text_buffer(pa.array([_long_text()])))
    cut = list(piece_bpe.parts(data, offsets, limit=500))
    assert len(cut) > 10 and b"".join(d.tobytes() for d, _ in cut) == data.tobytes()
    assert np.concatenate([words.cache.texts(*part)[0] for part in cut]).tolist() == library.encode(_long_text())
    unbroken = np.full(5_000, ord("x"), np.uint8)
    assert [len(d) for d, _ in piece_bpe.parts(unbroken, np.array([0, 5_000]), limit=500)] == [5_000]


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _brute_force(texts, library) -> tuple[dict, list]:
    """Alignment by sets of byte offsets, and the groups of every text."""
    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    tokenizer.encode_special_tokens = True
    values = _byte_values()
    links, every_group = [], []
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids_a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = library.encode(text or "")
        a = [bytes(values[c] for c in tokenizer.id_to_token(i)) for i in ids_a]
        b = [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode()
             for i in ids_b for p in [library.id_to_piece(i)]]
        if not text or b"".join(a) != whole or b"".join(b) != whole:
            links.append(([], 0, 0, 0))
            every_group.append([])
            continue
        ends = [np.cumsum([len(t) for t in x]).tolist() for x in (a, b)]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups, begin = [], 0
        for end in common:
            groups.append(tuple([i for i, e in zip(ids, own) if begin < e <= end]
                                for ids, own in ((ids_a, ends[0]), (ids_b, ends[1]))))
            begin = end
        starts = [[0, *e[:-1]] for e in ends]
        overlaps = sum(1 for s, e in zip(starts[0], ends[0]) for s2, e2 in zip(starts[1], ends[1]) if s < e2 and s2 < e)
        pairs = [(i, j) for i, e in zip(ids_a, ends[0]) for j, e2 in zip(ids_b, ends[1]) if e == e2]
        links.append((pairs, len(ids_a), len(ids_b), overlaps))
        every_group.append(groups)
    count = collections.Counter(p for pairs, *_ in links for p in pairs)
    best = collections.Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    out = {}
    for i, ((pairs, n_a, n_b, overlaps), groups) in enumerate(zip(links, every_group)):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out[i] = {"n_a": n_a, "n_b": n_b, "n_groups": len(groups), "n_links": len(pairs), "n_overlaps": overlaps,
                  "n_best": sum(count[p] == best[p[1]] for p in pairs), "count_sum": sum(count[p] for p in pairs),
                  "groups_sha256": _sha(written) if groups else ""}
    return out, every_group


def test_alignment_against_brute_force(spark, library):
    texts = [t for t in TEXTS if len(t or "") < 1_000] + [_long_text()[:900]]
    expected, groups = _brute_force(texts, library)
    docs = _frame(spark, texts)
    aligned = token_alignment.align_documents(docs, RANKS, MODEL)
    got = {r.doc_id: {k: v for k, v in r.asDict().items() if k != "doc_id"} for r in aligned.collect()}
    assert got == expected
    found = collections.defaultdict(dict)
    for r in token_alignment.token_groups(docs, RANKS, MODEL).collect():
        found[r.doc_id][r.group] = (r.ids_a, r.ids_b)
    assert [[found[i][k] for k in range(len(found[i]))] for i in range(len(texts))] == groups
    assert token_alignment.align_documents(docs.limit(0), RANKS, MODEL).count() == 0


def test_incidence_product():
    rng = np.random.default_rng(5)
    dense = [rng.random((7, 11)) < 0.3, rng.random((5, 11)) < 0.4]
    left, right = (token_alignment.Incidence(np.concatenate(([0], np.cumsum(m.sum(axis=1)))), np.nonzero(m)[1], 11)
                   for m in dense)
    product = np.zeros((7, 5), int)
    rows, columns, values = left.times(right.transposed())
    product[rows, columns] = values
    assert (product == dense[0].astype(int) @ dense[1].T.astype(int)).all()


def test_overlaps_do_not_depend_on_blocks(monkeypatch):
    rng = np.random.default_rng(6)
    ends = [np.append(np.flatnonzero(rng.random(999) < 0.3), 999) + 1 for _ in range(2)]
    closes = [np.isin(own, other) for own, other in (ends, ends[::-1])]
    nothing = np.zeros(0, np.int64)
    found = token_alignment.Alignment(np.array([0, 1_000]), nothing, nothing, ends[0], closes[0], nothing, nothing, ends[1],
                                      closes[1])
    pairs = []
    for size in (10**6, 50):
        monkeypatch.setattr(token_alignment, "BLOCK", size)
        pairs.append([tuple(x) for block in found.overlaps() for x in np.stack(block, axis=1).tolist()])
    assert pairs[0] == pairs[1] and sum(shared for _, _, shared in pairs[0]) == 1_000


def test_links_are_counted_and_weighed_in_little_memory():
    rng = np.random.default_rng(7)
    rows = np.array([2_700_000, 0, 1_299_000, 1_000])
    a, b = rng.integers(0, 50, (2, rows.sum()), np.uint16)
    at = np.concatenate(([0], np.cumsum(rows)))
    linked = [pa.array([ids[x:y].tobytes() for x, y in zip(at[:-1], at[1:])], pa.binary()) for ids in (a, b)]
    batch = pa.RecordBatch.from_arrays([pa.array(rows), *linked], names=["n_links", "linked_a", "linked_b"])
    expected = np.bincount(a.astype(int) * 50 + b, minlength=2_500)
    of_row = [np.bincount(a[x:y].astype(int) * 50 + b[x:y], minlength=2_500) for x, y in zip(at[:-1], at[1:])]
    best = expected == np.tile(expected.reshape(50, 50).max(axis=0), 50)

    tracemalloc.start()
    counted = pa.Table.from_batches(token_alignment._pair_counts(iter([batch]))).to_pydict()
    pairs, counts = np.array(counted["pair"]), np.array(counted["n"])
    weighed, = token_alignment._weighed(pairs, counts, best[(pairs >> 32) * 50 + (pairs & 0xFFFFFFFF)].astype(int))(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert dict(zip(((pairs >> 32) * 50 + (pairs & 0xFFFFFFFF)).tolist(), counts.tolist())) == dict(enumerate(expected.tolist()))
    assert weighed.to_pydict() == {"n_links": rows.tolist(), "n_best": [int(n @ best) for n in of_row],
                                   "count_sum": [int(n @ expected) for n in of_row]}
    assert peak < 16 * rows.sum()
