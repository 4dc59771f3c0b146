"""The array computations that run inside tasks because SQL cannot express them."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from nearwake.functions.geo import EARTH_RADIUS_M

# These functions travel with their tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each row's ``place`` in its ``split`` from 1, and fill a null ``mark`` with the last one.

    The rows of a split must come together and in order. No batch that is returned spans two.
    """
    split, n_rows, mark = None, 0, None
    for batch in batches:
        splits = batch["split"].to_numpy()
        starts = np.flatnonzero(np.append(True, splits[1:] != splits[:-1]))
        for start, end in pairwise([*starts, len(splits)]):
            if splits[start] != split:
                split = splits[start]
                n_rows = 0
                mark = pa.nulls(1, batch["mark"].type)
            run = batch[start:end]
            rows = np.arange(1, end - start + 1)
            is_marked = run["mark"].is_valid().to_numpy(zero_copy_only=False)
            last_marked = np.maximum.accumulate(rows * is_marked)
            marks = pa.concat_arrays([mark, run["mark"]]).take(last_marked)
            places = n_rows + rows
            n_rows, mark = places[-1], marks[-1:]
            filled = run.set_column(run.schema.get_field_index("mark"), "mark", marks)
            yield filled.append_column("place", pa.array(places))


def scan_split_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Only the last row of each batch of :func:`scan_splits`."""
    return (run[-1:] for run in scan_splits(batches))


def min_component_labels(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For nodes 0 to ``n_nodes - 1``, the least node that the given edges connect each with."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, above := root[root]):
            root = above
        left, right = root[left], root[right]
        apart = left != right
        left, right = left[apart], right[apart]
    return root


def essential_points(
    ends: np.ndarray,
    time: np.ndarray,
    lat: np.ndarray,
    lon: np.ndarray,
    tolerance_m: float,
) -> np.ndarray:
    """Mark enough points that the others can be interpolated in time to within the tolerance.

    The arrays hold tracks one after another, and ``ends`` marks each track's first and last point.
    This is top-down time-ratio compression (Meratnia and de By, 2004), on all spans at once.

    A span that does not fit is split at its worst point. It is also split at the peak of every
    *excursion*, a run of errors above half the worst, that rises two tolerances above that level.
    Any valid result keeps a point there, so this costs nothing, and it takes a ferry's track apart
    in a few passes instead of one per leg.
    """
    keep = ends.copy()
    doubtful = np.flatnonzero(~keep)
    while len(doubtful):
        kept = np.flatnonzero(keep)
        span = np.searchsorted(kept, doubtful)
        before, after = kept[span - 1], kept[span]
        error = _interpolation_error(time, lat, lon, before, doubtful, after)
        off_centre = np.abs(
            (time[doubtful] - time[before]) - (time[after] - time[doubtful])
        )

        opens_span = np.diff(span, prepend=-1) > 0
        is_worst, worst = _find_segment_peaks(opens_span, error, off_centre)
        is_peak, _ = _find_segment_peaks(
            opens_span | (error <= worst / 2), error, off_centre
        )
        split = is_worst & (error > tolerance_m) | is_peak & (
            error > worst / 2 + 2 * tolerance_m
        )
        keep[doubtful[split]] = True
        doubtful = doubtful[(worst > tolerance_m) & ~split]
    return keep


def _find_segment_peaks(
    opens_run: np.ndarray, error: np.ndarray, off_centre: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Mark each run's greatest error, of equal ones the most central, and repeat it per point."""
    starts = np.flatnonzero(opens_run)
    run = np.cumsum(opens_run) - 1
    greatest = np.maximum.reduceat(error, starts)[run]
    rank = np.where(error == greatest, off_centre, np.inf)
    best = np.flatnonzero(rank == np.minimum.reduceat(rank, starts)[run])
    is_peak = np.zeros(len(error), bool)
    is_peak[best[np.searchsorted(best, starts)]] = True
    return is_peak, greatest


def _interpolation_error(
    time: np.ndarray,
    lat: np.ndarray,
    lon: np.ndarray,
    before: np.ndarray,
    point: np.ndarray,
    after: np.ndarray,
) -> np.ndarray:
    share = (time[point] - time[before]) / (time[after] - time[before])
    guess_lat = np.radians(lat[before] + share * (lat[after] - lat[before]))
    guess_lon = np.radians(
        lon[before] + share * ((lon[after] - lon[before] + 180) % 360 - 180)
    )
    true_lat = np.radians(lat[point])
    true_lon = np.radians(lon[point])
    haversine = (
        np.sin((true_lat - guess_lat) / 2) ** 2
        + np.cos(true_lat) * np.cos(guess_lat) * np.sin((true_lon - guess_lon) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
