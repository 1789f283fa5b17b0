"""Whole groups from a stream of Arrow batches that is sorted by its group columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _changes(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Row numbers at which a group begins, the end of the table included."""
    new = np.zeros(table.num_rows + 1, bool)
    new[[0, -1]] = True
    for key in keys:
        column = table[key].combine_chunks()
        new[1:-1] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold complete groups only, with the row numbers at which their groups begin and end.

    The last group of a batch waits for the next batch, as it may go on there. Keys must not be null.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if waiting and all(batch.column(k)[-1] == waiting[-1].column(k)[-1] for k in keys):
            waiting.append(batch)
            continue
        table = pa.Table.from_batches([*waiting, batch]).combine_chunks()
        bounds = _changes(table, keys)
        if len(bounds) > 2:
            yield table.slice(0, bounds[-2]), bounds[:-1]
        waiting = table.slice(bounds[-2]).combine_chunks().to_batches()
    if waiting:
        table = pa.Table.from_batches(waiting).combine_chunks()
        yield table, _changes(table, keys)
