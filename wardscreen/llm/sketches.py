"""Document fingerprints that stay comparable between very unequal documents.

A fingerprint keeps every five-word shingle hash below a fixed fraction of the hash space. Its size
follows the document's, fingerprints merge by union, and how much of one document another contains can
be estimated whatever their sizes. The least hash is always kept, so that a short text has one too.

Everything is a column expression: the work stays in Spark's own operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDTH = 5
#: Hashes have 40 bits; those below a quarter of them are kept.
BITS, KEPT_BITS = 40, 38


def sketch(text: Column) -> Column:
    """The kept shingle hashes of a text, ascending and distinct.

    Words are runs without white space, compared in lower case. Fewer than five words are one shingle;
    a text that is null or has no words has an empty sketch.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+", " ")), " ")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - WIDTH, F.lit(0)))
        return F.transform(starts, lambda i: F.shiftrightunsigned(
            F.xxhash64(*(F.get(h, i + j) for j in range(WIDTH))), 64 - BITS))

    def keep(s: Column) -> Column:
        low = F.filter(s, lambda x: x < 2**KEPT_BITS)
        return F.when(F.size(low) > 0, F.sort_array(F.array_distinct(low))).otherwise(F.array(F.array_min(s)))

    # A one-element array binds a value to a name, so that it is computed once.
    bound = F.transform(F.array(hashes), lambda h: keep_all(shingles(h), keep))
    empty = F.array().cast("array<long>")
    return F.when(F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")) > 0,
                  F.get(bound, F.lit(0))).otherwise(empty)


def keep_all(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fingerprint(sketched: Column) -> Column:
    """A sketch as text: ten hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketched, lambda h: F.lpad(F.hex(h), BITS // 4, "0")), "")


def resemblance(a: Column, b: Column) -> Column:
    """The estimated share of common shingles among all of two texts; 1 for two texts without words."""
    common, total = F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)
    return F.when(total == 0, F.lit(1.0)).otherwise(common / (total - common))


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the first text's shingles that the second has; 1 if the first has none."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def with_next(docs: DataFrame, ranges: int) -> tuple[DataFrame, Window]:
    """``docs`` dealt into ranges of ``doc_id``, each followed by a guest: the first row of the next.

    Returns the rows with ``part`` and ``guest``, and the window in which the next row is the next
    document. After the last document comes the first. Only the ranges' first ids pass through Spark's
    driver.
    """
    ids = docs.select("doc_id")
    cuts = sorted(set(ids.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.001))) if ranges > 1 else []
    bounds = F.array(*map(F.lit, cuts)).cast("array<double>")
    part = F.size(F.filter(bounds, lambda c: c <= F.col("doc_id").cast("double")))
    firsts = sorted(tuple(r) for r in ids.groupBy(part.alias("part")).agg(F.min("doc_id").alias("doc_id")).collect())
    visits = [F.struct(F.lit(firsts[i - 1][0]).alias("part"), F.lit(True).alias("guest"), F.lit(doc).alias("first"))
              for i, (_, doc) in enumerate(firsts)]
    visits = F.filter(F.array(*visits), lambda v: v["first"] == F.col("doc_id")) if visits else None
    own = F.array(F.struct(part.alias("part"), F.lit(False).alias("guest"), F.col("doc_id").alias("first")))
    placed = docs.withColumn("at", F.explode(F.concat(own, visits) if visits is not None else own))
    placed = placed.withColumns({"part": F.col("at.part"), "guest": F.col("at.guest")}).drop("at")
    return placed, Window.partitionBy("part").orderBy("guest", "doc_id")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edit of it, with the likeness of both, and to the next text.

    The edit replaces the last half of a document's characters by as many from the start of the next
    document. Returns ``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next)``. A null text counts as empty, rows with a null ``doc_id`` are left out, repeated rows
    follow each other, and other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("doc_id is not null")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed, order = with_next(docs, ranges)
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half),
                      F.substring(F.coalesce(F.lead("text").over(order), F.lit("")), F.lit(1), half))
    rows = placed.withColumn("edited", edited).select(
        "part", "guest", "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        sketch(F.col("text")).alias("own"), sketch(F.col("edited")).alias("other"))
    return rows.withColumn("next", F.lead("own").over(order)).where("not guest").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("other")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("other")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next")).alias("near_next"))
