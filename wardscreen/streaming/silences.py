"""Alerts for bedside monitors that fall silent, raised while the silence lasts.

The state of a patient is not its readings but the spans that they cover without a silence, a few numbers however
many readings arrive. A reading that comes late lands in a silence or in a span, so it can shorten, split or remove
what was reported before; the table then gets the corrected rows.

Nothing arrives for a silent patient, so an event-time timer raises the alert: it fires once the newest reading of
any patient is far enough ahead. Spark ignores rows older than the watermark, so the watermark trails the newest
reading by the longest delay that is accepted, and timers are set as much earlier.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wardscreen.operators.vitals import VITAL_METRICS
from wardscreen.session import ship_package
from wardscreen.streaming.keyed_table import read_current, write_batch

MAX_SILENCE = dt.timedelta(hours=24)
#: How long after the newest reading of any patient an older one may still arrive.
MAX_DELAY = dt.timedelta(days=3_650)

KEYS = ["patient_id", "silent_since"]
_ALERT = "patient_id long, silent_since timestamp_ntz, alert_time timestamp_ntz, resumed_at timestamp_ntz, withdrawn boolean"
_STATE = "starts array<long>, ends array<long>, alerted boolean"
_DAY = 86_400_000_000


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def _spans(max_silence: int):
    """The first and last reading of each patient in each stretch too short to hold a silence."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times = batch.column("charttime").cast(pa.int64())
            stretch = pa.array(times.to_numpy() // min(max_silence, _DAY) if len(times) else [], pa.int64())
            spans = pa.table({"patient_id": batch.column("patient_id"), "stretch": stretch, "at": times}).group_by(
                ["patient_id", "stretch"]).aggregate([("at", "min"), ("at", "max")])
            yield from spans.select(["patient_id", "at_min", "at_max"]).rename_columns(["patient_id", "first", "last"]).to_batches()

    return reduce


def covered_spans(spans: list[tuple[int, int]], max_silence: int) -> list[tuple[int, int]]:
    """Spans in order, those joined that no silence parts."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start - joined[-1][1] <= max_silence:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def _silences(spans: list[tuple[int, int]], alerted: bool) -> dict[int, int | None]:
    """When each silence began and ended; the last one has no end, and counts once it was alerted."""
    found: dict[int, int | None] = {end: start for (_, end), (start, _) in zip(spans, spans[1:])}
    return found | ({spans[-1][1]: None} if alerted else {})


def _watch(max_silence: int, max_delay: int):
    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends, alerted = state.get if state.exists else ([], [], False)
        spans = list(zip(starts, ends))
        before = _silences(spans, alerted)
        if not state.hasTimedOut:
            arrived = [span for rows in batches for span in zip(rows["first"].tolist(), rows["last"].tolist())]
            spans = covered_spans(spans + arrived, max_silence)
        due = (spans[-1][1] + max_silence - max_delay) // 1_000
        alerted = state.hasTimedOut or due < state.getCurrentWatermarkMs()
        state.update(([s for s, _ in spans], [e for _, e in spans], alerted))
        if not alerted:
            state.setTimeoutTimestamp(max(1, due))
        now = _silences(spans, alerted)
        changed = [(since, now.get(since), since not in now) for since in {**before, **now}
                   if since not in now or since not in before or now[since] != before[since]]
        since, resumed, withdrawn = ([row[i] for row in changed] for i in range(3))
        since = pd.Series(since, dtype="int64")
        yield pd.DataFrame({
            "patient_id": key[0], "silent_since": since.astype("datetime64[us]"),
            "alert_time": (since + max_silence).astype("datetime64[us]"),
            "resumed_at": pd.Series(resumed, dtype="Int64").astype("datetime64[us]"), "withdrawn": withdrawn})

    return watch


def silent_monitor_stream(readings: DataFrame, sink: str, checkpoint: str, max_silence: dt.timedelta = MAX_SILENCE,
                          max_delay: dt.timedelta = MAX_DELAY) -> DataFrame:
    """Keep a table of silences current while bedside readings arrive, and return it.

    A silence is longer than ``max_silence``, from a patient's reading to the next one, or to the newest reading of
    any patient while none has come. Only readings with a time and a measure count. The table does not depend on
    the order in which readings arrive, as long as none is more than ``max_delay`` older than the newest.
    """
    spark, silence, delay = readings.sparkSession, _micros(max_silence), _micros(max_delay)
    ship_package(spark)
    measured = F.lit(False)
    for measure in VITAL_METRICS:
        measured |= F.col(measure).isNotNull() & ~F.isnan(measure)
    spans = (readings.where(F.col("charttime").isNotNull() & measured).select("patient_id", "charttime")
             .mapInArrow(_spans(silence), "patient_id long, first long, last long")
             .withColumn("newest", F.timestamp_micros("last")).withWatermark("newest", f"{delay} microseconds"))
    alerts = spans.groupBy("patient_id").applyInPandasWithState(
        _watch(silence, delay), _ALERT, _STATE, "update", GroupStateTimeout.EventTimeTimeout)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id, KEYS)

    query = (alerts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_silences(spark, sink)


def current_silences(spark: SparkSession, sink: str) -> DataFrame:
    """The silences that stand, from the table that the stream keeps."""
    return read_current(spark, sink, KEYS, _ALERT).where("not withdrawn").drop("withdrawn")
