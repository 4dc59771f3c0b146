"""Detect groups of three or more vessels, per minute and across consecutive minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearwake.functions.clock import MINUTE_S
from nearwake.operators.components import connected_components
from nearwake.operators.frames import aggregate
from nearwake.workspace import materialize

MIN_VESSELS = 3

_SLOT_S = 1800
_GROUP_KEYS = ["minute_s", "group_id"]
_MEMBERS_AGG = "array_join(sort_array(collect_list(mmsi)), ',') AS members"


def assign_group_ids(pairs: DataFrame) -> DataFrame:
    """Assign each vessel a per-minute ``group_id``: the lowest MMSI in its connected component."""
    components = connected_components(pairs, "mmsi1", "mmsi2", ["minute_s"])
    return components.selectExpr("minute_s", "node AS mmsi", "component AS group_id")


def vessel_groups(pairs: DataFrame, min_vessels: int = MIN_VESSELS) -> DataFrame:
    """Return the per-minute groups of at least ``min_vessels`` vessels connected by close pairs."""
    pairs = materialize(pairs.selectExpr("minute_s", "mmsi1", "mmsi2", "region1"))
    link_counts = aggregate(
        pairs.withColumnRenamed("mmsi1", "mmsi"),
        ["minute_s", "mmsi"],
        "count(*) AS n_links",
        "min(region1) AS region",
    )
    return aggregate(
        assign_group_ids(pairs).join(link_counts, ["minute_s", "mmsi"], "left"),
        _GROUP_KEYS,
        "min(region) AS region",
        "count(*) AS n_vessels",
        "sum(n_links) AS n_links",
        _MEMBERS_AGG,
    ).filter(f"n_vessels >= {min_vessels}")


def convoy_discovery(
    pairs: DataFrame, min_vessels: int = MIN_VESSELS, min_minutes: int = 3
) -> DataFrame:
    """Find the maximal sets of vessels that share a group for several consecutive minutes.

    Vessels stay together over an interval if and only if they belong to the same sequence of
    groups. A running XOR of each vessel's 64-bit group hashes gives every segment of its path a
    fingerprint, so convoys can be found by grouping on start, end and fingerprint. A convoy is
    maximal unless its members also share a group in the previous or next minute. Candidate starts
    are therefore limited to minutes in which a group gains members, and candidate ends to minutes
    after which it loses members.
    """
    paths = materialize(_paths(assign_group_ids(pairs), min_vessels))
    convoys = aggregate(
        _candidate_intervals(paths, (min_minutes - 1) * MINUTE_S),
        ["start_s", "end_s", "first_group", "last_group", "path"],
        _MEMBERS_AGG,
        "count(*) AS n_vessels",
        _no_common_group_agg("came_from"),
        _no_common_group_agg("went_to"),
    )
    maximal = convoys.filter(
        f"n_vessels >= {min_vessels} AND came_from_apart AND went_to_apart"
    )
    return maximal.selectExpr("members", "start_s", "end_s", "n_vessels")


def _candidate_intervals(paths: DataFrame, min_duration_s: int) -> DataFrame:
    """Return each vessel's candidate maximal convoy intervals with their ``path`` fingerprints."""
    starts = (
        paths.join(_convoy_end_bounds(paths), _GROUP_KEYS)
        .selectExpr("*", "least(run_end_s, horizon_s) AS limit_s")
        .filter(f"limit_s >= minute_s + {min_duration_s}")
        .selectExpr(
            "mmsi",
            "minute_s AS start_s",
            "group_id AS first_group",
            "came_from",
            "trail ^ mark AS trail_before",
            "limit_s",
            f"explode(sequence(minute_s DIV {_SLOT_S}, limit_s DIV {_SLOT_S})) AS slot",
        )
    )
    splits = aggregate(paths, _GROUP_KEYS, _no_common_group_agg("went_to")).filter(
        "went_to_apart"
    )
    ends = paths.join(splits, _GROUP_KEYS, "left_semi").selectExpr(
        "mmsi",
        f"minute_s DIV {_SLOT_S} AS slot",
        "minute_s AS end_s",
        "group_id AS last_group",
        "went_to",
        "trail",
    )
    return (
        starts.join(ends, ["mmsi", "slot"])
        .filter(f"end_s BETWEEN start_s + {min_duration_s} AND limit_s")
        .selectExpr("*", "trail ^ trail_before AS path")
    )


def _no_common_group_agg(column: str) -> str:
    """Build a SQL aggregate that is true if the adjacent-minute group IDs differ or any is null."""
    return f"count({column}) < count(*) OR min({column}) != max({column}) AS {column}_apart"


def _paths(members: DataFrame, min_vessels: int) -> DataFrame:
    """Return members of large enough groups, with adjacent-minute group IDs and a running hash."""
    window = "OVER (PARTITION BY mmsi ORDER BY minute_s)"
    with_size = members.selectExpr(
        "*", "count(*) OVER (PARTITION BY minute_s, group_id) AS size"
    )

    def adjacent_group_expr(offset_fn: str) -> str:
        is_adjacent = f"abs({offset_fn}(minute_s) {window} - minute_s) = {MINUTE_S}"
        return f"IF({is_adjacent}, {offset_fn}(group_id) {window}, NULL)"

    return (
        with_size.filter(f"size >= {min_vessels}")
        .selectExpr(*members.columns, "xxhash64(minute_s, group_id) AS mark")
        .selectExpr(
            "*",
            f"{adjacent_group_expr('lag')} AS came_from",
            f"{adjacent_group_expr('lead')} AS went_to",
            f"bit_xor(mark) {window} AS trail",
            f"minute_s - {MINUTE_S}L * row_number() {window} AS run",
        )
        .selectExpr("*", "max(minute_s) OVER (PARTITION BY mmsi, run) AS run_end_s")
    )


def _convoy_end_bounds(paths: DataFrame) -> DataFrame:
    """Return the latest possible end minute for each group that can start a maximal convoy.

    Such a convoy has members from at least two subgroups that were separate a minute earlier, so
    it cannot outlast the second longest-lived subgroup. A group that only continues an earlier
    one has a single subgroup and produces no row.
    """
    subgroups = aggregate(
        paths.selectExpr("*", "coalesce(came_from, mmsi) AS party"),
        [*_GROUP_KEYS, "party"],
        "max(run_end_s) AS horizon_s",
    )
    rank = "row_number() OVER (PARTITION BY minute_s, group_id ORDER BY horizon_s DESC) AS place"
    return (
        subgroups.selectExpr(*_GROUP_KEYS, "horizon_s", rank)
        .filter("place = 2")
        .drop("place")
    )
