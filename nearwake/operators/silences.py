"""Find vessels that could have met during overlapping reporting gaps.

A *silence* is a long gap between two consecutive fixes of a vessel. If two silent vessels met,
each could have reached the other's end position. The required speed is therefore the greater of
the two speeds from one silence's start to the other's end.

The number of candidate partners grows with the fleet, but only the one with the lowest required
speed is needed. The search therefore starts with a low speed limit and retries only unmatched
silences at higher limits. Silences are bucketed by duration, and each pair of buckets is joined on
the finest spatiotemporal grid their durations allow, so a few very long silences never coarsen the
grid for the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.functions import geo, motion
from nearwake.operators.frames import aggregate
from nearwake.operators.joins import SaltedTable
from nearwake.operators.tracks import with_steps
from nearwake.workspace import ScratchSpace, materialize

PARTNERS_PER_SLICE = 2000
_SPEED_FRACTIONS = (1 / 36, 1 / 6, 1)
_CUBE_WIDTH_IN_RADII = 4
_ROUNDING_MARGIN = 1.0001
_SILENCE_KEYS = ["mmsi", "start_s"]


def find_silences(fixes: DataFrame, min_silence_s: int = 1800) -> DataFrame:
    """Return steps longer than ``min_silence_s``, with their start and end times and positions."""
    return (
        with_steps(fixes)
        .filter(f"step_s > {min_silence_s}")
        .selectExpr(
            "mmsi",
            "before.rx_s AS start_s",
            "rx_s AS end_s",
            "struct(before.lat AS lat, before.lon AS lon) AS start",
            "struct(lat, lon) AS end",
        )
    )


def dark_meeting_candidates(
    silences: DataFrame, min_overlap_s: int = 600, max_kn: float = 20
) -> DataFrame:
    """Match each silence to the partner with the lowest required speed, ``needed_kn``.

    Partners must belong to different vessels, overlap by at least ``min_overlap_s`` and require at
    most ``max_kn``. Ties are broken by lowest MMSI, then earliest start. Unmatched silences are
    omitted.
    """
    if min_overlap_s <= 0 or max_kn <= 0:
        raise ValueError("the overlap and the speed must be positive")
    duration_bucket_expr = "pow(4, ceil(length(bin(end_s - start_s)) / 2)) AS longest_s"
    with ScratchSpace() as scratch:
        unmatched = all_silences = scratch.keep(
            silences.selectExpr("*", duration_bucket_expr)
        )
        duration_buckets = [
            longest_s
            for (longest_s,) in all_silences.select("longest_s").distinct().collect()
        ]
        matches = []
        for fraction in _SPEED_FRACTIONS:
            pairs = _join_reachable_partners(
                unmatched, all_silences, duration_buckets, fraction * max_kn
            )
            matches.append(
                scratch.keep(
                    _select_min_speed_partner(pairs, min_overlap_s, fraction * max_kn)
                )
            )
            unmatched = unmatched.join(matches[-1], _SILENCE_KEYS, "left_anti")
        return materialize(reduce(DataFrame.union, matches))


def _join_reachable_partners(
    silences: DataFrame,
    partners: DataFrame,
    duration_buckets: Sequence[float],
    speed_kn: float,
) -> DataFrame:
    """Join each silence to every ``partner`` whose end is reachable from the silence's start.

    The result may include false positives.
    """
    other_bucket = F.explode(F.lit(list(duration_buckets)).cast("array<double>"))
    combined_duration_s = F.expr("longest_s + other_s")
    search_radius = combined_duration_s * (
        speed_kn * motion.METRES_PER_SECOND_PER_KNOT / geo.EARTH_RADIUS_M
    )
    cell_width = search_radius * _CUBE_WIDTH_IN_RADII

    end_cell_indices = [
        F.floor(axis / cell_width)
        for axis in geo.unit_vector("end.lat", "end.lon").values()
    ]
    partner_cell = F.xxhash64(
        "longest_s",
        "other_s",
        F.floor(F.col("end_s") / combined_duration_s),
        *end_cell_indices,
    )
    indexed_partners = partners.withColumn("other_s", other_bucket).select(
        partner_cell.alias("cell"), F.struct(*partners.columns).alias("partner")
    )

    padded_radius = search_radius * _ROUNDING_MARGIN
    cell_ranges = {
        "t": (
            F.col("start_s") / combined_duration_s,
            F.expr("end_s + other_s") / combined_duration_s,
        )
    }
    for name, axis in geo.unit_vector("start.lat", "start.lon").items():
        cell_ranges[name] = (axis - padded_radius) / cell_width, (
            axis + padded_radius
        ) / cell_width
    probes = silences.withColumn("other_s", other_bucket)
    for name, (low, high) in cell_ranges.items():
        probes = probes.withColumn(
            name, F.explode(F.sequence(F.floor(low), F.floor(high)))
        )
    probe_cell = F.xxhash64("other_s", "longest_s", *cell_ranges).alias("cell")
    salted_partners = SaltedTable(
        indexed_partners, ["cell"], ["partner"], PARTNERS_PER_SLICE
    )
    return salted_partners.join(
        probes.select(*silences.columns, probe_cell).hint("merge")
    )


def _select_min_speed_partner(
    pairs: DataFrame, min_overlap_s: int, max_kn: float
) -> DataFrame:
    to_partner_m = geo.distance_m(
        "start.lat", "start.lon", "partner.end.lat", "partner.end.lon"
    )
    from_partner_m = geo.distance_m(
        "partner.start.lat", "partner.start.lon", "end.lat", "end.lon"
    )
    speeds = to_partner_m / F.expr("partner.end_s - start_s"), from_partner_m / F.expr(
        "end_s - partner.start_s"
    )
    overlap_s = F.expr(
        "least(end_s, partner.end_s) - greatest(start_s, partner.start_s)"
    )
    required_kn = F.greatest(*speeds) / motion.METRES_PER_SECOND_PER_KNOT
    metrics = {
        "overlap_s": overlap_s,
        "needed_kn": F.when(overlap_s >= min_overlap_s, required_kn),
    }
    return aggregate(
        pairs.withColumns(metrics).filter(
            f"mmsi != partner.mmsi AND needed_kn <= {max_kn}D"
        ),
        [*_SILENCE_KEYS, "end_s"],
        "min(struct(needed_kn, partner.mmsi, partner.start_s, overlap_s)) AS best",
    ).selectExpr(
        *_SILENCE_KEYS,
        "end_s",
        "best.mmsi AS partner_mmsi",
        "best.start_s AS partner_start_s",
        "best.overlap_s",
        "best.needed_kn",
    )
