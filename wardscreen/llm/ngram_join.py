"""Jaccard self-join of documents on word shingles by a blocked sparse matrix product.

Documents are rows and shingles are columns of a 0/1 matrix ``M``. Two documents link when
``100 * |A & B| >= 80 * |A | B|``, which the entries of ``M @ M.T`` and the set sizes decide. The
product is never formed as a whole:

1. Documents with equal shingle sets collapse to one row of ``M``.
2. Min-hash bands group the rows that could reach the threshold. The groups, closed under sharing
   members, are the diagonal blocks of the product; all else is zero or too small. A pair at exactly
   0.8 misses all 48 bands of 6 with probability 5e-7, a closer one more rarely still.
3. Each block's overlap counts are accumulated column by column in one task, and pairs below the
   bound that their sizes set are discarded. Rows that already belong to the block's largest
   component are not multiplied with each other again, so a family of near copies costs one row of
   the product instead of all pairs.
4. A block too large for a task is cut into tiles. Every tile is first multiplied with itself and
   with the block's leading row. Rows that this leaves outside the leader's component are dealt to
   tiles of their own, which are multiplied with each other and with the tiles of the remaining rows,
   two tiles to a task.

Links come back as spanning edges, and connected components close them over all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardscreen.llm.components import connected_components
from wardscreen.llm.grouping import whole_groups
from wardscreen.llm.identity import one_row_per_document
from wardscreen.llm.textbatch import mix, shingle_sets, slices, text_buffer, with_text
from wardscreen.session import run_folder
from wardscreen.sources.writes import write_and_read

WIDTH = 5
BANDS, BAND_ROWS = 48, 6
#: Shingles in one tile of a block: about 100 MB of task memory while it is multiplied.
TILE_SHINGLES = 2_000_000

#: What is multiplied at a time: a tile of a block with itself, or two tiles.
_TASK = ["component", "first", "second"]

_SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def _band_hashes(shingles: np.ndarray) -> np.ndarray:
    """The hashes of the set's min-hash bands, each salted by its number."""
    seeds = mix(np.arange(1, 2 * BANDS * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1, 1)
    least = np.full(BANDS * BAND_ROWS, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, (short[at:at + 4096] * (seeds[0] | np.uint32(1)) + seeds[1]).min(axis=1), out=least)
    salted = least.reshape(BANDS, BAND_ROWS).astype(np.uint64) * mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64))
    return mix(salted.sum(axis=1, dtype=np.uint64) + mix(np.arange(BANDS, dtype=np.uint64)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in with_text(batches):
        sets = shingle_sets(data, offsets, WIDTH)
        sums = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
        xors = np.array([np.bitwise_xor.reduce(mix(s)) if len(s) else 0 for s in sets], np.uint64)
        bands = pa.array([_band_hashes(s).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums.view(np.int64)),
             pa.array(xors.view(np.int64)), bands], names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def overlap_components(sets: list[np.ndarray], percent: int, asking: np.ndarray | None = None) -> np.ndarray:
    """Multiply rows of a block with each other; for each row, the first row of its component.

    With ``asking`` those rows are multiplied with all others, but not among themselves. Without it,
    rows are multiplied with the whole block until every row outside the largest component has been: a
    product of two rows of that component could not change the result.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    asked = np.arange(len(sets)) if asking is None else np.flatnonzero(~asking)
    columns = np.concatenate([sets[i] for i in asked])
    owner = np.repeat(asked, sizes[asked])
    order = np.argsort(columns, kind="stable")
    columns, owner = columns[order], owner[order]
    component = np.arange(len(sets))
    done = np.zeros(len(sets), bool)
    wanted = np.ones(len(sets), bool) if asking is None else asking
    step = 1
    while True:
        todo = wanted & ~done
        if asking is None and done.any():
            todo &= component != np.bincount(component).argmax()
        todo = np.flatnonzero(todo)[:step]
        if not len(todo):
            return component
        for row in todo.tolist():
            done[row] = True
            first = np.searchsorted(columns, sets[row], "left")
            length = np.searchsorted(columns, sets[row], "right") - first
            ends = np.cumsum(length)
            entries = np.arange(ends[-1]) + np.repeat(first - (ends - length), length)
            overlap = np.bincount(owner[entries], minlength=len(sets))
            overlap[row] = sizes[row]
            joined = np.unique(component[100 * overlap >= percent * (sizes + sizes[row] - overlap)])
            component[np.isin(component, joined)] = joined[0]
        step = 64


def _multiply(percent: int):
    """Multiply the tiles of a partition. Rows outside the component of a tile's first row come back
    marked ``alone``: they may still link with rows in other tiles of their block."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, _TASK):
            data, offsets = text_buffer(table["text"])
            sets = [s for a, b in slices(offsets)
                    for s in shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], WIDTH)]
            ids, asks = table["doc_id"].to_numpy(), table["asks"].to_numpy()
            other, alone = ids.copy(), np.zeros(len(ids), bool)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                component = overlap_components(sets[a:b], percent, None if asks[a:b].all() else asks[a:b])
                other[a:b], alone[a:b] = ids[a:b][component], component != component[0]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(other), pa.array(alone)],
                                             names=["doc_id", "other", "alone"])

    return multiply


def _by_tile(rows: DataFrame, percent: int) -> DataFrame:
    sorted_rows = rows.repartition(*_TASK).sortWithinPartitions(*_TASK, F.desc("leads"))
    return sorted_rows.mapInArrow(_multiply(percent), "doc_id long, other long, alone boolean")


def _tile_pairs(members: DataFrame, alone: DataFrame) -> DataFrame:
    """Deal blocks anew so that each row of ``alone`` meets every other row of its block in one pair of tiles.

    Tiles hold either rows of ``alone`` (these come first) or others; two tiles of others never meet.
    """
    members = members.drop("tiles", "tile").join(alone.withColumn("alone", F.lit(True)), "doc_id", "left")
    members = members.withColumn("alone", F.coalesce("alone", F.lit(False)))

    def tiles(of: Column) -> Column:
        return F.ceil(F.coalesce(F.sum(F.when(of, F.col("n_shingles"))), F.lit(0)) / TILE_SHINGLES).cast("int")

    dealt = members.groupBy("component").agg(tiles(F.col("alone")).alias("asking"), tiles(~F.col("alone")).alias("asked"))
    number = F.xxhash64("doc_id")
    tile = F.when(F.col("alone"), F.pmod(number, "asking")).otherwise(F.col("asking") + F.pmod(number, "asked"))
    others = F.sequence(F.lit(0), F.col("asking") + F.when(F.col("alone"), F.col("asked")).otherwise(0) - 1)
    rows = (members.join(dealt.where("asking > 0"), "component").withColumn("tile", tile.cast("int"))
            .withColumn("other", F.explode(others)))
    first = F.least("tile", "other")
    return rows.select("component", "doc_id", "text", F.lit(False).alias("leads"), (F.col("tile") == first).alias("asks"),
                       first.alias("first"), F.greatest("tile", "other").alias("second"))


def similar_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest doc_id reachable over links. Null and empty texts and texts of
    white space have no shingles and link with nothing; texts with fewer than five words have their
    word sequence as the only shingle. Other columns are ignored, rows with a null doc_id are left
    out, and a repeated doc_id gives one row, for the greatest of its texts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = one_row_per_document(docs.where("doc_id is not null"))
    spark = docs.sparkSession
    folder = run_folder(spark, "ngram-join")
    signed = write_and_read(docs.mapInArrow(_signatures, _SIGNATURE), f"{folder}/signatures")

    full = signed.where("n_shingles > 0")
    first = full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("row_id"), F.count("*").alias("copies"))
    copies = (full.select("doc_id", "set_a", "set_b").join(first.where("copies > 1"), ["set_a", "set_b"])
              .where("doc_id != row_id").select("doc_id", F.col("row_id").alias("other")))
    rows = full.join(first.select(F.col("row_id").alias("doc_id")), "doc_id", "left_semi")

    bands = rows.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    near = bands.join(shared, "band").where("doc_id != first").select("doc_id", "first")
    blocks = connected_components(near, "doc_id", "first").withColumnRenamed("id", "doc_id")

    sized = blocks.join(rows.select("doc_id", "n_shingles").dropDuplicates(["doc_id"]), "doc_id")
    tiles = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("tiles"))
    members = (sized.join(tiles, "component")
               .withColumn("tile", F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int")))
    members = write_and_read(members.join(docs, "doc_id"), f"{folder}/members")

    every_tile = F.sequence(F.lit(0), F.col("tiles") - 1)
    leads = F.col("doc_id") == F.col("component")
    own = members.select("component", "doc_id", "text", leads.alias("leads"), F.lit(True).alias("asks"),
                         F.explode(F.when(leads, every_tile).otherwise(F.array("tile"))).alias("first"))
    multiplied = write_and_read(_by_tile(own.withColumn("second", F.col("first")), percent), f"{folder}/own-tiles")
    links = copies.unionByName(multiplied.select("doc_id", "other"))

    split = members.where("tiles > 1")
    if not split.isEmpty():
        alone = multiplied.where("alone").select("doc_id").distinct()
        links = links.unionByName(_by_tile(_tile_pairs(split, alone), percent).select("doc_id", "other"))

    reached = connected_components(links, "doc_id", "other").withColumnRenamed("id", "doc_id")
    return (signed.select("doc_id", "n_shingles").dropDuplicates(["doc_id"]).join(reached, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
