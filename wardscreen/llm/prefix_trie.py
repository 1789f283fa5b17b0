"""A trie of conversation beginnings: what conversations share, and where they part.

Conversations that say the same are one row with a count. Rows are dealt in the order of their turns, so that
each shard holds neighbouring beginnings, and every shard is packed as a double-array trie over its own dense turn
numbers: the child of node ``s`` by turn ``c`` is ``t = BASE[s] + c`` if ``CHECK[t] == s``. Walking the rows through
it sums up what passes each node. Beginnings that several shards share, mostly the upper nodes, are merged by
adding up, however the rows were dealt.

Sums over a node's subtree are sums over the conversations that pass it, so no step follows the tree's depth. Every
node belongs to its smallest conversation, and the nodes that a conversation owns are the end of its path. With the
place where this end begins known from a first walk, a second one adds up for every node passed how many children,
leaves and bytes below it the passing conversations own.

A long conversation is cut into stretches, each known by the turns before it, and none is gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardscreen.functions.ordering import running_in_order
from wardscreen.session import run_folder
from wardscreen.sources.writes import write_and_read

#: Turns of a conversation that one row holds, and turns that one shard holds at most (about 100 MB).
STRETCH_TURNS, SHARD_TURNS = 1_024, 500_000
#: Places from the first free one on that a node with several children tries before it goes to the end.
WINDOW = 512

#: A beginning is known by its length and two hashes.
NODE = ["depth", "a", "b"]
_FIRST_WALK = "depth long, a long, b long, conv_id long, n_convs long, longest long, before long"
_SECOND_WALK = "depth long, a long, b long, n_children long, n_leaves long, saved_tokens long, parts array<long>"


class DoubleArray:
    """A trie in two arrays. Node 0 is the root; labels count from 0."""

    def __init__(self, size: int):
        self.base = np.zeros(size, np.int64)
        self.check = np.full(size, -1, np.int64)
        self.check[0] = 0
        self.free, self.end = 1, 1  # no place before the first is free, and all are from the second on

    def _take(self, places: np.ndarray, nodes: np.ndarray) -> None:
        self.end = max(self.end, int(places[-1]) + 1)
        if self.end > len(self.check):
            more = max(self.end, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate((self.base, np.zeros(more, np.int64)))
            self.check = np.concatenate((self.check, np.full(more, -1, np.int64)))
        self.check[places] = nodes

    def _place(self, gaps: np.ndarray) -> int:
        """Where children with these ``gaps`` from the first one find only free places."""
        near = self.free + np.flatnonzero(self.check[self.free:self.free + WINDOW] < 0)
        for gap in gaps[1:].tolist():
            near = near[self.check[np.minimum(near + gap, len(self.check) - 1)] < 0]
            near = near[near + gap < len(self.check)]
        return int(near[0]) if len(near) else self.end

    def add_children(self, nodes: np.ndarray, labels: np.ndarray) -> None:
        """Give childless nodes their children: distinct pairs of a node and a label, sorted."""
        first = np.flatnonzero(np.diff(nodes, prepend=-1))
        count = np.diff(np.append(first, len(nodes)))
        for at, n in zip(first[count > 1].tolist(), count[count > 1].tolist()):
            gaps = labels[at:at + n] - labels[at]
            place = self._place(gaps) if n < WINDOW else self.end
            self.base[nodes[at]] = place - labels[at]
            self._take(place + gaps, nodes[at])
        only = first[count == 1]
        if len(only):
            places = self.free + np.flatnonzero(self.check[self.free:self.end] < 0)[:len(only)]
            places = np.concatenate((places, self.end + np.arange(len(only) - len(places))))
            self.base[nodes[only]] = places - labels[only]
            self._take(places, nodes[only])
            self.free = int(places[-1]) + 1

    def step(self, nodes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The child of each node by a label, or -1."""
        child = self.base[nodes] + labels
        inside = (child > 0) & (child < len(self.check))
        return np.where(inside & (self.check[np.where(inside, child, 0)] == nodes), child, -1)


def dense_labels(*columns: np.ndarray) -> np.ndarray:
    """Numbers from 0 that are equal where all columns are."""
    code = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        values, own = np.unique(column, return_inverse=True)
        code = np.unique(code * len(values) + own, return_inverse=True)[1]
    return code


def walk(labels: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The node of every turn, for rows of labels that begin at ``starts`` (the end included)."""
    trie, node = DoubleArray(2 * len(labels) + 1), np.zeros(len(labels), np.int64)
    length, width = np.diff(starts), int(labels.max(initial=0)) + 1
    at, rows = np.zeros(len(length), np.int64), np.flatnonzero(length > 0)
    for step in range(int(length.max(initial=0))):
        rows = rows[length[rows] > step]
        turn = starts[rows] + step
        edges = np.unique(at[rows] * width + labels[turn])
        trie.add_children(edges // width, edges % width)
        at[rows] = node[turn] = trie.step(at[rows], labels[turn])
    return node


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows in shards of bounded size: their columns, those of their turns, each turn's row, the node it
    leads to, numbered densely, and a turn that stands for each node."""
    waiting, size = [], 0
    for batch in batches:
        turns = batch.column("turns").value_lengths().to_numpy()
        ends = np.cumsum(turns)
        begin = 0
        while begin < batch.num_rows:
            taken = int(ends[begin - 1]) if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, taken + SHARD_TURNS - size, "right")))
            waiting.append(batch.slice(begin, end - begin))
            size += int(ends[end - 1]) - taken
            begin = end
            if size >= SHARD_TURNS:
                yield _shard(waiting)
                waiting, size = [], 0
    if waiting:
        yield _shard(waiting)


def _shard(batches: list[pa.RecordBatch]) -> tuple[dict, dict, np.ndarray, np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    lists = table["turns"].combine_chunks()
    said = lists.flatten()
    row = {c: table[c].to_numpy() for c in table.column_names if c != "turns"}
    turns = {field.name: values.to_numpy() for field, values in zip(said.type, said.flatten())}
    starts = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    labels = dense_labels(turns["a"], turns["b"])
    # The turns before a stretch are its first label: stretches after different beginnings share no node.
    begun = dense_labels(row["start_a"], row["start_b"]) + int(labels.max(initial=-1)) + 1
    with_start = walk(np.insert(labels, starts[:-1], begun), starts + np.arange(len(starts)))
    node = np.delete(with_start, (starts + np.arange(len(starts)))[:-1])
    _, first, node = np.unique(node, return_index=True, return_inverse=True)
    # A beginning is hashed by the exclusive or of its turns' hashes, which hold their places.
    for c in "ab":
        running = np.concatenate(([0], np.bitwise_xor.accumulate(turns[c])))
        turns[c] = running[1:] ^ running[starts[owner]] ^ row[f"start_{c}"][owner]
    total = np.cumsum(turns["bytes"])
    turns["before"] = total - turns["bytes"] - np.append(0, total)[starts[owner]] + row["start_bytes"][owner]
    return row, turns, owner, node, first


def _sums(node: np.ndarray, values: np.ndarray) -> np.ndarray:
    order = np.argsort(node, kind="stable")
    return np.add.reduceat(values[order], np.flatnonzero(np.diff(node[order], prepend=-1)))


def _first_walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What passes each node of a shard: the smallest conversation, their number and the longest one's turns."""
    for row, turns, owner, node, first in _shards(batches):
        smallest, longest = np.full(len(first), np.iinfo(np.int64).max), np.zeros(len(first), np.int64)
        np.minimum.at(smallest, node, row["conv_id"][owner])
        np.maximum.at(longest, node, row["n_turns"][owner])
        columns = [*(turns[c][first] for c in ("at", "a", "b")), smallest, _sums(node, row["copies"][owner]), longest,
                   turns["before"][first]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns],
                                         names=[c.split()[0] for c in _FIRST_WALK.split(", ")])


def _second_walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the conversations that pass each node own below it, and which of them own only what comes next.

    A conversation owns its path from depth ``owns_from`` on, where ``owned_before`` bytes were said before.
    """
    for row, turns, owner, node, first in _shards(batches):
        own_depth, length = row["owns_from"][owner], row["n_turns"][owner]
        children = (turns["at"] + 1 >= own_depth) & (turns["at"] < length)
        below = row["n_bytes"][owner] - turns["before"]
        owned = np.where(own_depth <= length, np.minimum(below, (row["n_bytes"] - row["owned_before"])[owner]), 0)
        sums = [_sums(node, x.astype(np.int64)) for x in
                (children, row["leaf"][owner], below * row["copies"][owner] - owned)]
        part = np.flatnonzero(turns["at"] + 1 == own_depth)
        part = part[np.argsort(node[part], kind="stable")]
        parts = pa.ListArray.from_arrays(pa.array(np.searchsorted(node[part], np.arange(len(first) + 1)), pa.int32()),
                                         pa.array(row["conv_id"][owner[part]]))
        columns = [*(pa.array(turns[c][first]) for c in ("at", "a", "b")), *map(pa.array, sums), parts]
        yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _SECOND_WALK.split(", ")])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of the conversations that end at each node, from rows sorted by node and conversation.

    The digest runs over the rows as they arrive, so a node where very many end needs no more memory.
    """
    def ended(nodes: list[tuple], sums: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*(pa.array([n[i] for n in nodes], pa.int64()) for i in range(len(NODE))),
             pa.array([s.hexdigest() for s in sums], pa.string())], names=[*NODE, "ends_sha256"])

    last, running = None, None
    for batch in batches:
        nodes, sums = [], []
        keys = np.stack([batch.column(c).to_numpy() for c in NODE])
        ids = batch.column("conv_id").to_pylist()
        first = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))) if ids else np.zeros(0, int)
        for begin, end in zip(first.tolist(), [*first[1:].tolist(), len(ids)]):
            node, text = tuple(keys[:, begin].tolist()), ",".join(map(str, ids[begin:end])).encode()
            if node == last:
                running.update(b"," + text)
                continue
            if last is not None:
                nodes.append(last)
                sums.append(running)
            last, running = node, hashlib.sha256(text)
        yield ended(nodes, sums)
    if last is not None:
        yield ended([last], [running])


def _turn_rows(turns: DataFrame, conversations: DataFrame | None, stretch: int) -> DataFrame:
    """``(conv_id, stretch, at, a, b, bytes)`` for every turn, and a turn 0 without text for every conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("said"), F.xxhash64(text, role, F.lit(1)).alias("again"),
        F.octet_length(text).cast("long").alias("bytes"))
    order = [F.col("turn").isNotNull(), F.coalesce("turn", F.lit(0)), F.col("said"), F.col("again")]
    part = F.coalesce(F.floor(F.col("turn") / 4_096), F.lit(-2**62))
    numbered = running_in_order(said, ["conv_id"], order, part, {"at": F.lit(1).cast("long")})
    every = said.select("conv_id")
    if conversations is not None:
        every = every.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")))
    zero = F.lit(0).cast("long")
    roots = every.distinct().select("conv_id", zero.alias("at"), zero.alias("a"), zero.alias("b"), zero.alias("bytes"))
    marks = numbered.select("conv_id", "at", F.xxhash64("at", "said").alias("a"), F.xxhash64("again", "at").alias("b"), "bytes")
    return marks.unionByName(roots).withColumn("stretch", F.floor(F.col("at") / stretch))


def _rows(marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each conversation's end node, and the stretches of one conversation for each distinct end, with its
    number of copies. A stretch knows the hashes and bytes of all turns before it."""
    xor = [F.bit_xor(c).alias(c) for c in "ab"]
    totals = marks.groupBy("conv_id", "stretch").agg(F.max("at").alias("depth"), *xor, F.sum("bytes").alias("bytes"))
    ends = totals.groupBy("conv_id").agg(F.max("depth").alias("depth"), *xor, F.sum("bytes").alias("n_bytes"))
    distinct = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"),
                                       F.max("n_bytes").alias("n_bytes"))
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("conv_id", "stretch", *(
        F.coalesce(f(c).over(before), F.lit(0)).alias(f"start_{c}")
        for f, c in ((F.bit_xor, "a"), (F.bit_xor, "b"), (F.sum, "bytes"))))
    starts = starts.join(distinct.select("conv_id", "copies", F.col("depth").alias("n_turns"), "n_bytes"), "conv_id")
    turns = marks.groupBy("conv_id", "stretch").agg(
        F.sort_array(F.collect_list(F.struct("at", "a", "b", "bytes"))).alias("turns"))
    return ends, turns.join(starts, ["conv_id", "stretch"])


def _walked(rows: DataFrame, step, schema: str) -> DataFrame:
    """Rows dealt by what they begin with. A common beginning is cut by the turns after it, then by conversation."""
    order = ["start_a", F.slice("turns.a", 1, 16), "conv_id"]
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order).mapInArrow(step, schema)


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None,
                          stretch: int = STRETCH_TURNS) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns follow ``turn``, nulls first and ties by a hash of what was said; a null role or text counts as empty, a
    repeated row as a turn of its own. Rows without ``conv_id`` and other columns are ignored. ``conversations``
    may name further ones (``conv_id``) that have no turns. Without any conversation there are no rows.

    A beginning of ``depth`` turns is known by ``conv_id``, the smallest conversation that begins so;
    ``parent_conv_id`` is that of the beginning one turn shorter, null for the empty one. ``n_convs`` counts the
    conversations that begin so, ``n_children`` the ways they go on, and ``n_leaves`` the beginnings from here on
    that none goes beyond. ``saved_tokens`` is what storing each of these beginnings' last texts once saves, in bytes.
    ``ends_sha256`` is a digest of the comma-joined ids of the conversations that end here.
    """
    folder = run_folder(turns.sparkSession, "conversation-prefixes")
    marks = write_and_read(_turn_rows(turns, conversations, stretch), f"{folder}/turns")
    ends, rows = _rows(marks)
    rows = write_and_read(rows, f"{folder}/rows")
    nodes = _walked(rows, _first_walk, _FIRST_WALK).groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.max("longest").alias("longest"),
        F.max("before").alias("before"))
    nodes = write_and_read(nodes, f"{folder}/nodes")

    # What a conversation owns always reaches its end. Every stretch of it gets to know where that begins.
    owned = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "before")).alias("top"),
                                         F.max(F.struct("depth", "longest")).alias("end"))
    owned = owned.select("conv_id", F.explode(F.sequence(F.lit(0), F.floor(F.col("end.depth") / stretch))).alias("stretch"),
                         F.col("top.depth").alias("owns_from"), F.col("top.before").alias("owned_before"),
                         (F.col("end.longest") == F.col("end.depth")).cast("long").alias("leaf"))
    rows = rows.join(owned, ["conv_id", "stretch"], "left").fillna({"owns_from": 2**62, "owned_before": 0, "leaf": 0})
    passed = write_and_read(_walked(rows, _second_walk, _SECOND_WALK), f"{folder}/passed")
    below = passed.groupBy(*NODE).agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    # A conversation parts from a smaller one where what it owns begins.
    parted = passed.where(F.size("parts") > 0).join(nodes.select(*NODE, F.col("conv_id").alias("parent_conv_id")), NODE)
    parted = parted.select(F.explode("parts").alias("conv_id"), (F.col("depth") + 1).alias("depth"), "parent_conv_id")

    ended = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(
        _digests, "depth long, a long, b long, ends_sha256 string")
    return (nodes.join(below, NODE).join(ended, NODE, "left").join(parted, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
