"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learned on a bounded sample turns each vector into a balanced binary code whose Hamming
distances follow the angles (iterative quantisation); vectors of more components than the code has bits
are first projected on their leading principal components. Several tables file every code under different
subsets of its bits, so that near codes meet in at least one of them. Equal vectors are filed and compared
as one, which carries their number. Vectors that meet are compared by
Hamming distance first and then, exactly, by the cosine of the original vectors. A pair counts in the
first table in which it meets; only link counts and spanning edges leave a task, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscreen.llm.components import connected_components
from wardscreen.llm.grouping import whole_groups
from wardscreen.llm.textbatch import mix
from wardscreen.session import run_folder
from wardscreen.sources.writes import write_and_read

#: Vectors that the rotation is learned on at most, and passes of the learning.
SAMPLE, PASSES = 5_000, 30
BITS = 64
#: Tables, and the bits by which each files the codes. Two vectors at a cosine of 0.9 differ in a seventh
#: of the bits, so one table files them together in 16 cases of 100 and all but 2 in 100 meet somewhere.
TABLES, TABLE_BITS = 24, 12
#: Codes further apart than this are not compared by cosine.
FARTHEST = 22
#: Vectors of a table's entry that are compared in one task; larger entries are cut into tiles.
TILE = 4_096


def learn_rotation(vectors: np.ndarray, passes: int = PASSES) -> np.ndarray:
    """The rotation of unit vectors (rows) that loses least when only signs are kept.

    Wider vectors than ``BITS`` are rotated within their ``BITS`` leading principal components.
    """
    size = vectors.shape[1]
    if size > BITS:
        leading = np.linalg.eigh(vectors.T @ vectors)[1][:, -BITS:]
        return leading @ learn_rotation(vectors @ leading, passes)
    rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(size, max(size, BITS))).T)[0].T
    for _ in range(passes):
        left, _, right = np.linalg.svd(np.where(vectors @ rotation >= 0, 1.0, -1.0).T @ vectors, full_matrices=False)
        rotation = (left @ right).T
    return rotation[:, :BITS]


def _masks() -> np.ndarray:
    """The bits of each table."""
    picks = [np.random.default_rng(i).choice(BITS, TABLE_BITS, replace=False) for i in range(TABLES)]
    return np.array([sum(1 << int(b) for b in pick) for pick in picks], np.uint64)


def _common_length(column: pa.Array) -> int:
    """The length that most vectors have, the smallest of several; 0 if there is no vector."""
    lengths = pc.list_value_length(column).drop_null().to_numpy(zero_copy_only=False)
    return int(np.bincount(lengths[lengths > 0]).argmax()) if (lengths > 0).any() else 0


def _unit_rows(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and unit vectors, in double precision, of those of this length that have a direction."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), length), False)
    rows = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
    values = pc.fill_null(column.filter(fits).flatten().cast(pa.float64()), float("nan"))
    vectors = values.to_numpy(zero_copy_only=False).reshape(len(rows), length)
    with np.errstate(all="ignore"):
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    good = np.isfinite(vectors).all(axis=1)
    return rows[good], vectors[good] + 0.0  # no negative zeros: equal vectors have equal bytes


def _coded(rotation: np.ndarray, length: int):
    masks = _masks()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, unit = _unit_rows(batch.column("embedding"), length)
            if not len(rows):
                continue
            signs = np.packbits(unit @ rotation >= 0, axis=1)
            signs = np.pad(signs, ((0, 0), (0, 8 - signs.shape[1]))).view(np.uint64).ravel()
            entry = mix((signs[:, None] & masks) ^ mix(np.arange(TABLES, dtype=np.uint64)))
            entries = pa.ListArray.from_arrays(np.arange(0, entry.size + 1, TABLES, dtype=np.int32),
                                               pa.array(entry.view(np.int64).ravel()))
            units = [u.tobytes() for u in unit]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), pa.array(signs.view(np.int64)), entries, pa.array(units, pa.binary()),
                 pa.array([blake2b(u, digest_size=16).digest() for u in units], pa.binary())],
                names=["vec_id", "code", "entries", "unit", "digest"])

    return code


def _components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each of ``n`` vertices' component under the links (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(cosine: float):
    masks = _masks()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["entry", "first", "second"]):
            ids, codes = table["vec_id"].to_numpy(), table["code"].to_numpy().view(np.uint64)
            unit = np.frombuffer(b"".join(table["unit"].to_pylist()), np.float64).reshape(len(ids), -1)
            copies = table["copies"].to_numpy()
            number, tile = table["table"].to_numpy(), table["tile"].to_numpy()
            first, second = table["first"].to_numpy(), table["second"].to_numpy()
            left, right = [], []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                for at in range(a, b, 512):
                    apart = codes[at:min(at + 512, b), None] ^ codes[a:b]
                    i, j = np.nonzero(np.bitwise_count(apart) <= FARTHEST)
                    apart = apart[i, j]
                    i, j = i + at, j + a
                    good = (i < j) if first[a] == second[a] else (tile[i] == first[a]) & (tile[j] == second[a])
                    for mask in masks[:number[a]]:  # met before
                        good &= (apart & mask) != 0
                    i, j = i[good], j[good]
                    for k in range(0, len(i), 100_000):
                        x, y = i[k:k + 100_000], j[k:k + 100_000]
                        near = np.einsum("ij,ij->i", unit[x], unit[y]) >= cosine
                        left.append(x[near])
                        right.append(y[near])
            left, right = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
            count = np.zeros(len(ids), np.int64)
            np.add.at(count, left, copies[right])
            np.add.at(count, right, copies[left])
            root = _components(len(ids), left, right)
            some = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(count[some]), pa.array(ids[root[some]])],
                                             names=["vec_id", "links", "other"])

    return compare


def near_duplicates(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other vectors at a cosine of at least ``cosine``, ``component_id`` is the
    smallest ``vec_id`` reachable over links, and ``kept`` marks the vectors that are their own. Vectors
    that are null, empty or zero, hold null or non-finite components, or have another length than most of the
    sampled ones, link with nothing. A repeated ``vec_id`` gives one row, for the least of its vectors; other
    columns and rows with a null ``vec_id`` are ignored.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "embedding").limit(SAMPLE).select("embedding").toArrow()
    sample = pa.concat_arrays(sample["embedding"].chunks) if sample.num_rows else pa.array([], pa.list_(pa.float64()))
    length = _common_length(sample)
    _, unit = _unit_rows(sample, length)
    every = vectors.select("vec_id").distinct()
    if not len(unit):
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    folder = run_folder(vectors.sparkSession, "embeddings")
    coded = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).mapInArrow(
        _coded(learn_rotation(unit), length), "vec_id long, code long, entries array<long>, unit binary, digest binary")
    written = write_and_read(coded, f"{folder}/codes")
    # The smallest id of equal vectors stands for all of them.
    equal = write_and_read(written.groupBy("digest").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
                           f"{folder}/equal")
    coded = written.drop("digest").join(equal.select("vec_id", "copies"), "vec_id")

    filed = coded.select("vec_id", "copies", "code", "unit", F.posexplode("entries").alias("table", "entry"))
    met = (coded.select(F.explode("entries").alias("entry")).groupBy("entry").count().where("count > 1")
           .select("entry", F.ceil(F.col("count") / TILE).cast("int").alias("tiles")))
    # Tile t of an entry is compared with itself and with every other tile.
    tile = F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda o: F.struct(
        F.least(o, F.col("tile")).alias("first"), F.greatest(o, F.col("tile")).alias("second")))
    dealt = filed.join(met, "entry").withColumn("tile", tile).withColumn("pair", F.explode(pairs)).select(
        "entry", F.col("pair.first").alias("first"), F.col("pair.second").alias("second"), "table", "tile",
        "vec_id", "copies", "code", "unit")
    keys = ["entry", "first", "second"]
    found = write_and_read(dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        _links(cosine), "vec_id long, links long, other long"), f"{folder}/links")

    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    reached = connected_components(found, "vec_id", "other").withColumnRenamed("id", "vec_id")
    classes = equal.join(counts, "vec_id", "left").join(reached, "vec_id", "left").select(
        "digest", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    placed = written.select("vec_id", "digest").join(classes, "digest").drop("digest")
    out = every.join(placed, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))
