"""Previous-row values, row numbers and running totals over ordered groups that may be very large.

A plain ``Window.partitionBy(key)`` sends a whole group to one task. When one patient or stay
holds a large share of the rows, that task holds them all. These helpers split each group into
buckets that are monotone in the sort order (such as hours of the time column), do the window
work inside a bucket, and repair the bucket boundaries from a small per-bucket table:

- the previous row of a bucket's first row is the last row of the preceding bucket;
- a row number, running sum or running maximum combines the total of all earlier buckets with that
  within the bucket.

The per-bucket table has one row per (group, bucket), so it is small next to the data and its
own window runs over buckets, not rows. Results equal the single-window ones exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscreen.session import shared_root

_BUCKET = "_seg_bucket"


def _sort_key(order: Sequence[Column]) -> Column:
    """A struct that orders rows ascending with nulls last, field by field."""
    fields = []
    for i, c in enumerate(order):
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append(c.alias(f"v{i}"))
    return F.struct(*fields)


def _bucketed(df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column],
              bucket: Column | None) -> DataFrame:
    """``df`` with the sort key and its bucket.

    Without a bucket expression, buckets are the ranges of a range partitioning on (partition,
    sort key): one more shuffle and a write, but every (partition, bucket) holds about
    ``1 / ranges`` of the rows however the data is skewed, even when one hour of one group holds
    most of them. The range bounds come from a sample, so the bucketed rows are checkpointed to
    the shared folder: both uses below must see the same buckets, also after a lost executor.
    """
    d = df.withColumn("_seg_key", _sort_key(order))
    if bucket is not None:
        return d.withColumn(_BUCKET, bucket)
    spark = df.sparkSession
    shared_root(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = d.repartitionByRange(ranges, *[F.col(c) for c in partition_cols], F.col("_seg_key"))
    return ranged.withColumn(_BUCKET, F.spark_partition_id().cast("long")).checkpoint(eager=True)


def lag_in_order(df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column],
                 value_cols: Sequence[str], bucket: Column | None, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` holding ``v`` of the preceding row within each partition.

    ``order`` is ascending with nulls last and must be a total order within a partition; ``bucket``
    must never decrease along it (None: range buckets, see :func:`_bucketed`). The first row of a
    partition gets nulls.

    Rows after the first of their bucket take the lag inside the bucket. Only the edge rows of
    each bucket (its first and last) go through a second window across buckets, which therefore
    sees at most two rows per bucket; the two parts are unioned, with no join.
    """
    parts = list(partition_cols)
    d = _bucketed(df, parts, order, bucket)
    w = Window.partitionBy(*parts, _BUCKET).orderBy("_seg_key")
    size = Window.partitionBy(*parts, _BUCKET)
    d = d.withColumn("_seg_rn", F.row_number().over(w)).withColumn("_seg_n", F.count(F.lit(1)).over(size))
    inner = d
    for v in value_cols:
        inner = inner.withColumn(prefix + v, F.lag(v).over(w))
    inner = inner.where(F.col("_seg_rn") > 1)

    edges = d.where((F.col("_seg_rn") == 1) | (F.col("_seg_rn") == F.col("_seg_n")))
    across = Window.partitionBy(*parts).orderBy(_BUCKET, "_seg_key")
    for v in value_cols:
        edges = edges.withColumn(prefix + v, F.lag(v).over(across))
    edges = edges.where(F.col("_seg_rn") == 1)
    out = inner.unionByName(edges)
    return out.drop(_BUCKET, "_seg_key", "_seg_rn", "_seg_n")


#: How a running value of earlier buckets and one within the bucket combine, for each aggregate.
_COMBINED = {
    F.sum: lambda earlier, own: F.coalesce(earlier, F.lit(0)) + own,
    F.bit_xor: lambda earlier, own: F.coalesce(earlier, F.lit(0)).bitwiseXOR(own),
    F.max: F.greatest,
    F.product: lambda earlier, own: F.coalesce(earlier, F.lit(1.0)) * own,
}


def running_in_order(df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column], bucket: Column | None,
                     values: dict[str, Column], aggregate=F.sum) -> DataFrame:
    """Add a column for each of ``values``: its ``aggregate`` (``F.sum``, ``F.max``, ``F.product`` or
    ``F.bit_xor``) over the rows up to and including this one along ``order`` within each partition.

    ``order`` and ``bucket`` are as in :func:`lag_in_order`. Each bucket's total is aggregated before it is
    shuffled; the totals of all earlier buckets are joined back on (partition, bucket).
    """
    parts = [*partition_cols, _BUCKET]
    d = _bucketed(df, partition_cols, order, bucket).withColumns({f"_seg_{n}": v for n, v in values.items()})
    totals = d.groupBy(*parts).agg(*[aggregate(f"_seg_{n}").alias(f"_seg_{n}") for n in values])
    before = Window.partitionBy(*partition_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(*[F.col(c).alias(f"_seg_of_{c}") for c in parts],
                            *[aggregate(f"_seg_{n}").over(before).alias(f"_seg_before_{n}") for n in values])
    within = Window.partitionBy(*parts).orderBy("_seg_key").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumns({f"_seg_{n}": aggregate(f"_seg_{n}").over(within) for n in values})
    d = d.join(earlier, [F.col(c).eqNullSafe(F.col(f"_seg_of_{c}")) for c in parts])
    combine = _COMBINED[aggregate]
    d = d.withColumns({n: combine(F.col(f"_seg_before_{n}"), F.col(f"_seg_{n}")) for n in values})
    return d.drop(*[c for c in d.columns if c.startswith("_seg_")])


def number_in_order(df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column],
                    bucket: Column | None, name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... along ``order`` within each partition (a skew-safe row_number)."""
    numbered = running_in_order(df, partition_cols, order, bucket, {name: F.lit(1).cast("long")})
    return numbered.withColumn(name, F.col(name).cast("int"))
