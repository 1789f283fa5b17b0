"""Lasting changes in the level of a vital sign within a stay.

A series of values is cut into runs so that the values lie close to their run's mean, at a price for every cut that
grows with the series' own restlessness. The best cuts of ever longer beginnings are found one after the other. A cut
that can no longer be the last one before a later value is dropped, so with shifts now and then the work grows with the
series' length, not with its square.

A series is what one stay charts of one vital sign. It is followed in one task, which holds its values once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscreen.operators.vitals import VITAL_METRICS
from wardscreen.session import ship_package

#: Adjacent values that a level lasts at least, and the price of a cut.
MIN_READINGS, PRICE = 5, 3.0
#: Totals that differ by less than this share of the whole are equal; sums of doubles are no more exact.
EQUAL = 1e-10

_SERIES = ["subject_id", "hadm_id", "stay_id", "metric"]
_SHIFT = ("subject_id long, hadm_id long, stay_id long, metric string, shift_seq long, shift_time timestamp_ntz, "
          "level_before double, level_after double")


def best_cuts(values: np.ndarray, min_readings: int = MIN_READINGS) -> list[int]:
    """Where the runs after the first begin, for the cheapest cutting of ``values``.

    A cutting costs the squared deviations from the runs' means, plus for each cut 3 ln(n) times half the mean squared
    difference of adjacent values. Of equal ones that with the fewest cuts is taken, then that with the earliest.
    """
    n = len(values)
    if n < 2 * min_readings or values.min() == values.max():
        return []
    price = PRICE * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    centred = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred ** 2))
    equal = EQUAL * squares[-1]
    best, cuts = np.zeros(n + 1), np.zeros(n + 1, np.int64)  # of each beginning: total and number of cuts
    last = np.zeros(n + 1, np.int64)
    best[0] = -price

    def path(end: int) -> list[int]:
        found = []
        while last[end] > 0:
            end = int(last[end])
            found.append(end)
        return found[::-1]

    starts, until = np.zeros(1, np.int64), np.full(1, n + 1)  # runs that may be the last, and up to which end
    for end in range(min_readings, n + 1):
        if end >= 2 * min_readings:
            starts, until = np.append(starts, end - min_readings), np.append(until, n + 1)
        own = sums[end] - sums[starts]
        total = best[starts] + squares[end] - squares[starts] - own * own / (end - starts)
        least = total.min()
        near = np.flatnonzero(total <= least + equal)
        if len(near) > 1:
            near = near[cuts[starts[near]] + (starts[near] > 0) == (cuts[starts[near]] + (starts[near] > 0)).min()]
        start = int(starts[near[0]]) if len(near) == 1 else min(
            starts[near].tolist(), key=lambda s: [*path(s), s] if s else [])
        best[end], last[end], cuts[end] = least + price, start, cuts[start] + (start > 0)
        # A run that costs more up to here than cutting here cannot be the last one once a run can begin here.
        until = np.where(total > best[end] + equal, np.minimum(until, end + min_readings), until)
        keep = until > end + 1
        if not keep.all():
            starts, until = starts[keep], until[keep]
    return path(n)


def _shifts(min_readings: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("points")
            times, values = points.flatten().flatten()
            numbers = values.to_numpy()
            ends = np.cumsum(points.value_lengths().to_numpy())
            row, number, place, before, after = [], [], [], [], []
            for i, (begin, end) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
                cuts = best_cuts(numbers[begin:end], min_readings)
                levels = [float(run.mean()) for run in np.split(numbers[begin:end], cuts)]
                row += [i] * len(cuts)
                number += range(1, len(cuts) + 1)
                place += [begin + cut for cut in cuts]
                before += levels[:-1]
                after += levels[1:]
            keys = [batch.column(c).take(pa.array(row, pa.int64())) for c in _SERIES]
            yield pa.RecordBatch.from_arrays(
                [*keys, pa.array(number, pa.int64()), times.take(pa.array(place, pa.int64())), pa.array(before, pa.float64()),
                 pa.array(after, pa.float64())], names=[c.split()[0] for c in _SHIFT.split(", ")])

    return find


def vital_level_shifts(wide: DataFrame, min_readings: int = MIN_READINGS) -> DataFrame:
    """One row per shift of a vital sign's level, from the wide vital table (one row per stay and time)."""
    ship_package(wide.sparkSession)
    values = wide.unpivot([*_SERIES[:-1], "charttime"], VITAL_METRICS, "metric", "value").where("value is not null")
    series = values.groupBy(*_SERIES).agg(F.sort_array(F.collect_list(F.struct("charttime", "value"))).alias("points"))
    return series.where(F.size("points") >= 2 * min_readings).mapInArrow(_shifts(min_readings), _SHIFT)
