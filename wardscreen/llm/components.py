"""Connected components of a link table by repeated star contraction.

Each pass hangs every vertex's larger neighbours on its smallest neighbour, then its smaller ones.
Passes are joins and partially aggregated minima, so a vertex with very many links is spread over
tasks, and the number of passes grows with the logarithm of the longest chain of links. A pass writes its
links as a table, of which few tasks read many small files, so that Spark's driver keeps account of few tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscreen.session import run_folder
from wardscreen.sources.writes import write_and_read


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Of links (u, v) with v < u, hang every vertex's larger neighbours on the smallest of it and its neighbours."""
    far = edges.select(F.col("v").alias("u"), F.col("u").alias("far"))
    return far.join(_least(edges), "u", "left").select(F.col("far").alias("u"), F.coalesce("m", "u").alias("v"))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Of links (u, v) with v < u, hang every vertex and its smaller neighbours on the smallest of these."""
    hung = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
    return edges.join(_least(edges), "u").select(hung.alias("u"), F.col("m").alias("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(id, component)`` for every vertex that has a link, component being the smallest id reached.

    Links run either way; repeated links and links of a vertex to itself change nothing, rows with a
    null end are ignored, and an empty table gives an empty result.
    """
    folder = run_folder(links.sparkSession, "components")
    edges = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    edges = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
    edges = write_and_read(edges.distinct(), f"{folder}/0")
    before, after, passes = None, _fingerprint(edges), 0
    while before != after:
        passes += 1
        edges = write_and_read(_hang_smaller(_hang_larger(edges)), f"{folder}/{passes}")
        before, after = after, _fingerprint(edges)
    roots = edges.select(F.col("v").alias("id")).distinct()
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .unionByName(roots.select("id", F.col("id").alias("component"))))
