"""Vectorised kernels for downsampling sorted timestamps to a minimum gap.

A *chain* links each retained timestamp to the first one at least ``min_gap`` later. A *group* (or
cell) holds one key's sorted, distinct timestamps in one time slice, as microseconds since the slice
start. Its ``opening`` is the earliest time it may retain, given what the previous slice retained.

Groups arrive as flat rows of ``since_start``, with ``begins`` set on the first row, and may span
Arrow batches.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELL_COLUMNS = ["since_start", "begins", "may_open"]


def compute_slice_transitions(
    batches: Iterator[pa.RecordBatch], min_gap: int, slice_length: int
) -> Iterator[pa.RecordBatch]:
    """Compute the step function that maps each group's opening to that of the next slice.

    An opening above the previous bound and at most ``up_to[i]`` maps to ``next_opening[i]``. Groups
    whose next opening is always 0 are omitted. A chain starts at each row flagged ``may_open``.
    Only chain endpoints are carried over between batches.
    """
    bounds = pending_times = np.empty(0, np.int64)
    keys = None
    for batch in filter(len, batches):
        new_keys = batch.filter(batch["begins"]).drop_columns(_CELL_COLUMNS)
        keys = new_keys if keys is None else pa.concat_batches([keys[-1:], new_keys])
        new_group_ids = np.cumsum(_column_to_numpy(batch, "begins")) - (
            len(pending_times) == 0
        )
        group_ids = np.concatenate([np.zeros_like(pending_times), new_group_ids])
        times = np.concatenate([pending_times, _column_to_numpy(batch, "since_start")])
        starts = len(pending_times) + np.flatnonzero(
            _column_to_numpy(batch, "may_open")
        )

        successors = _find_successors(group_ids, times, min_gap, slice_length)
        ends = np.concatenate([np.arange(len(pending_times)), starts])
        while not np.array_equal(successors[ends], ends):
            ends = successors[ends]
        is_step = np.diff(ends, append=-1) != 0
        ends = ends[is_step]
        bounds = np.concatenate([bounds, times[starts]])[is_step]

        done = group_ids[ends] < group_ids[-1]
        yield _build_transition_batch(
            keys[:-1],
            group_ids[ends[done]],
            bounds[done],
            times[ends[done]] + min_gap - slice_length,
        )
        bounds = bounds[~done]
        pending_times = times[ends[~done]]
    if keys is not None:
        yield _build_transition_batch(
            keys[-1:],
            np.zeros_like(pending_times),
            bounds,
            pending_times + min_gap - slice_length,
        )


def resolve_openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each ``handover`` transition in order and replace it with the resulting ``opening``.

    Rows must be sorted by key and slice. ``continues`` is true when the previous row holds the
    same key's immediately preceding slice.
    """
    opening = 0
    for batch in batches:
        openings = []
        for is_contiguous, transition in zip(
            batch["continues"].to_pylist(), batch["handover"]
        ):
            bounds, next_openings = (
                field.values.to_numpy() for field in transition.values()
            )
            step = np.searchsorted(bounds, opening if is_contiguous else 0)
            opening = next_openings[step] if step < len(bounds) else 0
            openings.append(opening)
        passthrough = batch.drop_columns(["continues", "handover"])
        yield passthrough.append_column("opening", pa.array(openings, pa.int64()))


def select_retained_rows(
    batches: Iterator[pa.RecordBatch], min_gap: int, slice_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield rows at least ``min_gap`` apart from each group, starting at its ``opening``."""
    next_allowed_time = 0
    for batch in filter(len, batches):
        group_ids = np.cumsum(_column_to_numpy(batch, "begins"))
        times = _column_to_numpy(batch, "since_start")
        openings = np.where(
            group_ids == 0, next_allowed_time, _column_to_numpy(batch, "opening")
        )
        successors = _find_successors(group_ids, times, min_gap, slice_length)
        candidates = np.flatnonzero(times >= openings)
        frontier = candidates[np.diff(group_ids[candidates], prepend=-1) != 0]
        is_retained = np.zeros(len(times), dtype=bool)
        while len(frontier):
            is_retained[frontier] = True
            frontier = successors[frontier[successors[frontier] != frontier]]
        next_allowed_time = (
            times[is_retained & (group_ids == group_ids[-1])] + min_gap
        ).max(initial=openings[-1])
        yield batch.filter(is_retained)


def _column_to_numpy(batch: pa.RecordBatch, col_name: str) -> np.ndarray:
    return batch[col_name].to_numpy(zero_copy_only=False)


def _find_successors(
    group_ids: np.ndarray, times: np.ndarray, min_gap: int, slice_length: int
) -> np.ndarray:
    """For each row, return the index of the first row in its group at least ``min_gap`` later.

    A row with no successor maps to its own index.
    """
    sort_keys = group_ids * slice_length + times
    next_indices = np.searchsorted(sort_keys, sort_keys + min_gap)
    in_same_group = np.append(group_ids, -1)[next_indices] == group_ids
    return np.where(in_same_group, next_indices, np.arange(len(times)))


def _build_transition_batch(
    keys: pa.RecordBatch,
    group_ids: np.ndarray,
    bounds: np.ndarray,
    carryover: np.ndarray,
) -> pa.RecordBatch:
    """Build ``handover`` rows for groups where a chain's final gap extends into the next slice."""
    offsets = pa.array(np.searchsorted(group_ids, np.arange(len(keys) + 1)), pa.int32())
    fields = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (bounds, np.maximum(carryover, 0))
    ]
    transitions = pa.StructArray.from_arrays(fields, ["up_to", "next_opening"])
    return keys.append_column("handover", transitions).take(
        np.unique(group_ids[carryover > 0])
    )
