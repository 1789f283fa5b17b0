"""The trie of conversation beginnings on made-up conversations, against a plain tree."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from wardscreen.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turn long, role string, text string, depth string, n_convs string"


def brute_force(turns: list[tuple], more: list[int] = ()) -> set[tuple]:
    """All nodes, from every conversation's list of turns."""
    said = collections.defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(said[c])) for c in {*said, *more}}
    nodes = collections.defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            nodes[path[:depth]].append(conv)
    children = collections.Counter(n[:-1] for n in nodes if n)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, convs in nodes.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return {(convs[0], len(n), nodes[n[:-1]][0] if n else None, len(convs), children[n], leaves[n], saved[n],
             hashlib.sha256(",".join(str(c) for c in convs if len(paths[c]) == len(n)).encode()).hexdigest())
            for n, convs in nodes.items()}


def _made_up(seed: int, conversations: int, longest: int, words: int) -> list[tuple]:
    """Conversations of few different turns, so that many begin alike; some are copies or beginnings of others."""
    rng = random.Random(seed)
    paths = [[(rng.choice(["user", "assistant"]), rng.choice(["é", "yes", "no", "", "perhaps"][:words]))
              for _ in range(rng.randint(1, longest))] for _ in range(conversations)]
    for i in range(0, conversations, 3):
        source = paths[rng.randrange(conversations)]
        paths[i] = source[:rng.randint(1, len(source))]
    ids = rng.sample(range(-50, 10 * conversations), conversations)
    return [(c, 10 * i, *turn) for c, path in zip(ids, paths) for i, turn in enumerate(path)]


def _run(spark, turns, more=(), **options) -> list[tuple]:
    frame = spark.createDataFrame([(*t, "clash", "clash") for t in turns], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in more], "conv_id long") if more else None
    found = prefix_trie.conversation_prefixes(frame, ids, **options)
    assert found.columns == COLUMNS
    return [tuple(r) for r in found.collect()]


@pytest.mark.parametrize("turns, stretch", [
    (_made_up(1, 200, 6, 4), 1_024), (_made_up(2, 60, 30, 2), 4), (_made_up(3, 40, 12, 1), 1)])
def test_against_a_plain_tree(spark, turns, stretch):
    found = _run(spark, turns, stretch=stretch)
    assert len(found) == len(set(found)) and set(found) == brute_force(turns)


def test_odd_rows(spark):
    turns = [(4, None, "user", "first"), (4, 0, None, None), (4, 1, "user", "x"), (4, 1, "user", "x"), (None, 0, "user", "x"),
             (5, 0, "user", "first"), (6, 0, "user", "first"), (6, 1, "", ""), (9, 3, "user", "x" * 100_000)]
    found = _run(spark, turns, [2, 5, 2, 11])
    assert len(found) == len(set(found)) and set(found) == brute_force(turns, [2, 5, 11])
    assert _run(spark, []) == []
    assert set(_run(spark, [], [3])) == brute_force([], [3])


def test_small_shards_give_the_same(monkeypatch):
    rng = np.random.default_rng(1)
    lists = [[{"at": i, "a": 1 << int(3 * i + rng.integers(3)), "b": 1, "bytes": 2} for i in range(rng.integers(1, 9))]
             for _ in range(50)]
    zeros = np.zeros(50, np.int64)
    batch = pa.RecordBatch.from_pydict({"turns": lists, "conv_id": np.arange(50), "copies": zeros + 1, "n_turns": zeros,
                                        "start_a": zeros, "start_b": zeros, "start_bytes": zeros})
    sums = []
    for size in (10**6, 7):
        monkeypatch.setattr(prefix_trie, "SHARD_TURNS", size)
        passing = collections.Counter()
        for part in prefix_trie._first_walk([batch.slice(0, 20), batch.slice(20)]):
            for r in part.to_pylist():
                passing[r["depth"], r["a"], r["b"]] += r["n_convs"]
        sums.append(passing)
    assert sums[0] == sums[1] and sum(sums[0].values()) == sum(map(len, lists))


def test_double_array():
    rng = np.random.default_rng(2)
    rows = [rng.integers(0, 40, rng.integers(0, 7)) for _ in range(800)]
    starts = np.concatenate(([0], np.cumsum([len(r) for r in rows])))
    node = prefix_trie.walk(np.concatenate(rows).astype(np.int64), starts)
    names = {}
    for row, begin in zip(rows, starts.tolist()):
        for i in range(len(row)):
            assert names.setdefault(tuple(row[:i + 1].tolist()), node[begin + i]) == node[begin + i]
    assert len(set(names.values())) == len(names) and 0 not in names.values()
