"""Pathways through care units against a walk along every admission."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from conftest import sf_dir
from wardscreen.operators.pathways import ward_pathways
from wardscreen.sources.tables import read_table


def _walked(rows, longest: int) -> dict:
    stays = defaultdict(set)
    for r in rows:
        if r.hadm_id is not None and r.intime is not None and r.careunit and r.careunit.strip():
            stays[r.subject_id, r.hadm_id].add((r.intime, r.transfer_id, r.careunit.strip()))
    passages, admissions = Counter(), Counter()
    for moves in stays.values():
        units = [unit for unit, _ in groupby(m[2] for m in sorted(moves))]
        runs = Counter(tuple(units[i:i + n]) for n in range(1, longest + 1) for i in range(len(units) - n + 1))
        passages.update(runs)
        admissions.update(runs.keys())
    return {p: (len(p), admissions[p], n, pytest.approx(n / passages[p[:-1]])) for p, n in passages.items() if len(p) > 1}


@pytest.mark.parametrize("sf,longest", [("sf0.01", 4), ("odd", 5), ("sf0.001", 2)])
def test_given_transfers(spark, tmp_path, sf, longest):
    transfers = read_table(spark, sf_dir(sf), "transfers")
    found = {tuple(r.pathway): tuple(r)[1:] for r in ward_pathways(transfers, str(tmp_path), longest).collect()}
    assert found and found == _walked(transfers.collect(), longest)


def test_movements_within_a_unit_are_one_stay(spark, tmp_path):
    """Made-up movements of one admission: A, A, B, A, B, one of them repeated, and one without an admission."""
    rows = [(1, 1, i, unit, dt.datetime(2150, 1, 1 + i)) for i, unit in enumerate("AABAB")]
    rows += [rows[2], (1, None, 9, "C", dt.datetime(2150, 1, 9)), (1, 1, 10, " ", dt.datetime(2150, 1, 3, 5))]
    transfers = spark.createDataFrame(rows, "subject_id long, hadm_id long, transfer_id long, careunit string, intime timestamp_ntz")
    found = {"".join(r.pathway): tuple(r)[1:] for r in ward_pathways(transfers, str(tmp_path / "some")).collect()}
    assert found == {"AB": (2, 1, 2, 1.0), "BA": (2, 1, 1, 0.5), "ABA": (3, 1, 1, 0.5), "BAB": (3, 1, 1, 1.0), "ABAB": (4, 1, 1, 1.0)}
    assert ward_pathways(transfers.limit(0), str(tmp_path / "none")).count() == 0
