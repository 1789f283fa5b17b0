"""Exact quantiles with linear interpolation, computed without gathering a group in one task.

Spark's exact ``percentile`` and ``median`` keep every distinct value of a group in one buffer.
For a feature of a very large cohort that is the whole column in one task. Here each wanted rank
is found by narrowing a value range: a pass counts the rows of the current range in ``buckets``
equal-width sub-ranges (a grouped aggregation, partially aggregated on every executor), and the
sub-range holding the rank becomes the next range, bounded by its actual smallest and largest
value. Once a range holds at most ``local_limit`` rows, or a single value, a window over just
those rows picks the exact value. Only histograms and the final values reach Spark's driver.

The values are read several times, so unless they come from written tables they are written once to the
shared folder: every pass sees the same values, also after an executor is lost.

Quantile ``p`` of ``n`` values is ``v[f] + (h - f) * (v[f + 1] - v[f])`` with ``h = (n - 1) p``
and ``f = floor(h)``, the default of NumPy and pandas and DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardscreen.session import run_folder
from wardscreen.sources.writes import write_and_read


def _target_frame(spark: SparkSession, group_cols: Sequence[str], group_types, rows) -> DataFrame:
    fields = [T.StructField(c, t, True) for c, t in zip(group_cols, group_types)]
    fields += [T.StructField("_tid", T.LongType(), False), T.StructField("_lo", T.DoubleType(), False),
               T.StructField("_hi", T.DoubleType(), False)]
    return spark.createDataFrame(rows, T.StructType(fields))


def _ranges(targets: dict[int, list]) -> list[tuple[tuple, list[int]]]:
    """Every distinct ``(group key, lo, hi)`` with the targets that lie in it, so that a value is counted once for all."""
    found: dict[tuple, list[int]] = {}
    for tid, state in targets.items():
        found.setdefault((state[0], state[2], state[3]), []).append(tid)
    return list(found.items())


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float],
                    local_limit: int = 100_000, buckets: int = 1024, written: bool = False) -> DataFrame:
    """Return ``group_cols..., prob, quantile, n`` for every group with a non-null value.

    NaN values are treated as missing. ``written`` says that ``df`` only selects from written tables, so that
    its values can be read anew in every pass and need no copy.
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    present = (df.select(*group_cols, F.col(value_col).cast("double").alias("_v"))
               .where(F.col("_v").isNotNull() & ~F.isnan("_v")))
    vals = present if written else write_and_read(present, run_folder(spark, "quantiles"))
    group_types = [vals.schema[c].dataType for c in group_cols]
    stats = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"),
                                          F.max("_v").alias("_max")).collect()

    # One target per (group, rank); state is [group key, rank, lo, hi, residual rank, rows in range].
    targets: dict[int, list] = {}
    wanted = []
    for g in stats:
        key = tuple(g[c] for c in group_cols)
        n = g["_n"]
        for p in probs:
            h = (n - 1) * p
            f = int(math.floor(h))
            ranks = (f, min(f + 1, n - 1))
            tids = []
            for r in ranks:
                tid = next((t for t, s in targets.items() if s[0] == key and s[1] == r), None)
                if tid is None:
                    tid = len(targets)
                    targets[tid] = [key, r, g["_min"], g["_max"], r, n]
                tids.append(tid)
            wanted.append((key, p, n, h - f, tids))

    # The smallest and the largest value have buckets of their own, so every pass narrows its ranges.
    while active := {t: s for t, s in targets.items() if s[5] > local_limit and s[2] < s[3]}:
        ranges = _ranges(active)
        frame = _target_frame(spark, group_cols, group_types,
                              [(*key, i, lo, hi) for i, ((key, lo, hi), _) in enumerate(ranges)])
        joined = vals.join(F.broadcast(frame), group_cols).where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
        inside = F.floor((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * buckets)
        bucket = (F.when(F.col("_v") == F.col("_lo"), -1).when(F.col("_v") == F.col("_hi"), buckets)
                  .otherwise(F.least(inside, F.lit(buckets - 1))).cast("int"))
        hist = joined.groupBy("_tid", bucket.alias("_b")).agg(
            F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax")).collect()
        by_range: dict[int, list] = {}
        for h in sorted(hist, key=lambda r: r["_b"]):
            by_range.setdefault(h["_tid"], []).append(h)
        for tid, rows in ((tid, rows) for i, rows in by_range.items() for tid in ranges[i][1]):
            state = targets[tid]
            seen = 0
            for h in rows:
                if state[4] < seen + h["_c"]:
                    state[2], state[3], state[4], state[5] = h["_bmin"], h["_bmax"], state[4] - seen, h["_c"]
                    break
                seen += h["_c"]

    values: dict[int, float] = {t: s[2] for t, s in targets.items() if s[2] == s[3]}
    rest = {t: s for t, s in targets.items() if t not in values}
    if rest:
        ranges = _ranges(rest)
        frame = _target_frame(spark, group_cols, group_types,
                              [(*key, i, lo, hi) for i, ((key, lo, hi), _) in enumerate(ranges)])
        joined = vals.join(F.broadcast(frame), group_cols).where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
        ranked = joined.withColumn("_r", F.row_number().over(Window.partitionBy("_tid").orderBy("_v")) - 1)
        wants = {(i, rest[t][4]): t for i, (_, tids) in enumerate(ranges) for t in tids}
        residual = spark.createDataFrame(list(wants), "_tid long, _want long")
        picked = ranked.join(F.broadcast(residual), "_tid").where(F.col("_r") == F.col("_want"))
        for r in picked.select("_tid", "_want", "_v").collect():
            values[wants[r["_tid"], r["_want"]]] = r["_v"]

    out = []
    for key, p, n, frac, (t_lo, t_hi) in wanted:
        lo, hi = values[t_lo], values[t_hi]
        out.append((*key, float(p), lo + frac * (hi - lo), int(n)))
    schema = T.StructType([T.StructField(c, t, True) for c, t in zip(group_cols, group_types)] + [
        T.StructField("prob", T.DoubleType(), False), T.StructField("quantile", T.DoubleType(), True),
        T.StructField("n", T.LongType(), False)])
    return spark.createDataFrame(out, schema)


def approx_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles from Spark's mergeable sketch: each is a value present in the data whose rank is
    within ``1 / accuracy`` of the exact one (no interpolation). One aggregation pass."""
    vals = (df.select(*group_cols, F.col(value_col).cast("double").alias("_v"))
            .where(F.col("_v").isNotNull() & ~F.isnan("_v")))
    agg = vals.groupBy(*group_cols).agg(
        F.percentile_approx("_v", list(probs), accuracy).alias("_q"), F.count(F.lit(1)).alias("n"))
    prob_array = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select(*group_cols, F.posexplode("_q").alias("_i", "quantile"), "n") \
        .select(*group_cols, F.element_at(prob_array, F.col("_i") + 1).alias("prob"), "quantile", "n")
