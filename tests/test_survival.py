"""Length-of-stay curves against a DuckDB statement and worked numbers."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from conftest import assert_same_rows, data_root, duck
from wardscreen.operators.survival import STAY_SURVIVAL_SQL, stay_survival


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_transfers(spark, folder, tmp_path):
    folder = os.path.join(data_root(), folder)
    if not os.path.exists(folder):
        pytest.skip("no such tables")
    found = stay_survival(spark.read.parquet(os.path.join(folder, "transfers.parquet")), str(tmp_path))
    assert_same_rows(found, duck(folder), STAY_SURVIVAL_SQL, digits=9)


def test_open_stays_are_at_risk_but_never_end(spark, tmp_path):
    """Made-up stays: two end after 2 and 4 hours, one is open for 3, one until the newest time, one lasts no time."""
    def at(hour):
        return dt.datetime(2150, 1, 1, hour)

    rows = [(1, "A", at(0), at(2)), (2, "A", at(0), at(4)), (3, "A", at(0), None), (3, None, at(3), None),
            (4, "A", at(1), None), (5, "A", at(2), at(2)), (6, "B", at(0), None), (7, None, at(9), at(10)), (8, "A", None, at(3))]
    transfers = spark.createDataFrame(rows, "subject_id long, careunit string, intime timestamp_ntz, outtime timestamp_ntz")
    found = [tuple(r) for r in stay_survival(transfers, str(tmp_path / "some")).orderBy("step").collect()]
    assert found == [("A", 1, 2.0, 4, 1, 0.75), ("A", 2, 4.0, 2, 1, 0.375)]
    assert stay_survival(transfers.limit(0), str(tmp_path / "none")).count() == 0
