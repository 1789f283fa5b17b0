"""Quantiles merged from sketches against all values of their group."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from conftest import duck, sf_dir
from wardscreen.operators import care_units
from wardscreen.plans import clinical


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_every_total_is_within_the_rank_error(spark, sf):
    values = defaultdict(list)
    for unit, day, metric, value in duck(sf_dir(sf)).sql(
            f"SELECT careunit, CAST(charttime AS DATE), metric, value FROM ({care_units.PLACED_VITALS_SQL}) ORDER BY value").fetchall():
        for key in ((unit, day, False, False), (None, day, True, False), (unit, None, False, True), (None, None, True, True)):
            values[(metric, *key)].append(value)
    found = {tuple(r)[:5]: tuple(r)[5:] for r in clinical.vital_quantile_rollup(spark, sf_dir(sf)).collect()}
    assert {key: row[0] for key, row in found.items()} == {key: len(v) for key, v in values.items()}
    for key, (n, *quantiles) in found.items():
        error = 0 if n <= care_units.SKETCH_SIZE else 0.01
        for share, value in zip(care_units.QUANTILES.values(), quantiles):
            below, up_to = bisect_left(values[key], value) / n, bisect_right(values[key], value) / n
            assert value in values[key] and below - error - 1e-9 <= share <= up_to + error + 1e-9, (key, share, value)


def test_no_events(spark):
    empty = (spark.read.parquet(f"{sf_dir('sf0.001')}/{t}.parquet").limit(0) for t in ("chartevents", "transfers"))
    assert care_units.vital_quantile_rollup(care_units.vital_sketches(*empty)).count() == 0
