"""The silent-monitor stream against the gaps between sorted readings, whatever the order of arrival."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from wardscreen.streaming.keyed_table import table_stream
from wardscreen.streaming.silences import covered_spans, current_silences, silent_monitor_stream

SCHEMA = ("patient_id long, row_seq long, charttime timestamp_ntz, heart_rate double, spo2 double, systolic_bp double, "
          "diastolic_bp double, mean_bp double")
START, DAY = dt.datetime(2150, 3, 1), dt.timedelta(days=1)


def _reading(patient, time, **measures):
    values = {"heart_rate": None, "spo2": 97.0, "systolic_bp": None, "diastolic_bp": float("nan"), "mean_bp": None} | measures
    return (patient, 0, time, *values.values())


def plain_silences(readings, longest=DAY) -> set[tuple]:
    """Every gap of more than ``longest`` between the distinct reading times of a patient, or up to the newest of all."""
    times: dict[int, set] = {}
    for patient, _, time, *values in readings:
        if time is not None and any(v is not None and v == v for v in values):
            times.setdefault(patient, set()).add(time)
    newest = max((t for own in times.values() for t in own), default=None)
    out = set()
    for patient, own in times.items():
        ordered = [*sorted(own), None]
        out |= {(patient, a, a + longest, b) for a, b in zip(ordered, ordered[1:]) if (b or newest) - a > longest}
    return out


def _made_up(seed: int) -> list[tuple]:
    """Made-up readings with long pauses, repeated times and rows that are no reading."""
    rng, rows = random.Random(seed), []
    for patient in range(12):
        time = START + rng.random() * 5 * DAY
        for _ in range(rng.randint(1, 40)):
            time += rng.choice([dt.timedelta(hours=1), dt.timedelta(hours=5), DAY, 1.5 * DAY, 4 * DAY])
            rows.append(_reading(patient, time))
    rows += [_reading(1, None), _reading(2, START + 50 * DAY, spo2=None), (20, 0, START, *[None] * 5), *rows[:9]]
    return rows


@pytest.mark.parametrize("seed, in_order", [(1, True), (2, False), (3, False)])
def test_any_order_and_restarts(spark, tmp_path, seed, in_order):
    rows = _made_up(seed)
    rows.sort(key=lambda r: (r[2] is None, r[2])) if in_order else random.Random(seed).shuffle(rows)
    landing, sink, checkpoint = (str(tmp_path / n) for n in ("landing", "sink", "checkpoint"))
    arrived = []
    for part in range(3):
        for i in range(2):
            new = rows[2 * part + i::6] if not in_order else rows[(2 * part + i) * len(rows) // 6:(2 * part + i + 1) * len(rows) // 6]
            arrived += new
            spark.createDataFrame(new, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = table_stream(spark, landing, SCHEMA, max_files_per_trigger=1)
        found = [tuple(r) for r in silent_monitor_stream(stream, sink, checkpoint).collect()]
        assert len(found) == len(set(found)) and set(found) == plain_silences(arrived)
    assert current_silences(spark, sink).columns == ["patient_id", "silent_since", "alert_time", "resumed_at"]


def test_spans():
    assert covered_spans([(50, 60), (0, 10), (12, 13), (9, 11)], 5) == [(0, 13), (50, 60)]
    assert covered_spans([], 5) == []
