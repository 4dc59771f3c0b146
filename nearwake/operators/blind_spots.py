"""Diagnose false positives and false negatives in encounter detection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearwake.functions import clock, geo, motion
from nearwake.operators import reports as report_steps
from nearwake.operators.approaches import find_harbour_cells, sessionize_minutes
from nearwake.operators.encounters import (
    PAIR_COLUMNS,
    UNORDERED_PAIR_WINDOW,
    both_directions,
    close_pairs,
)
from nearwake.operators.frames import aggregate, first_per_key
from nearwake.operators.joins import join_lookup
from nearwake.operators.tracks import position_spikes, shared_mmsi_suspects


def doubtful_encounters(encounters: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return encounters that may be false positives, with the reason in ``doubt``.

    The reason is ``shared_mmsi`` if multiple transponders use either MMSI, otherwise ``spike`` if
    either position is an outlier that jumps off its track and immediately returns.
    """
    shared_mmsis = shared_mmsi_suspects(fixes).selectExpr(
        "mmsi AS mmsi1", "true AS shared"
    )
    spike_keys = ["mmsi1", "minute_s", "lat", "lon"]
    spikes = report_steps.bucket_minute(position_spikes(fixes)).withColumnRenamed(
        "mmsi", "mmsi1"
    )
    doubt_expr = f"""
        CASE WHEN bool_or(shared) OVER ({UNORDERED_PAIR_WINDOW}) THEN 'shared_mmsi'
             WHEN bool_or(wild) OVER ({UNORDERED_PAIR_WINDOW}) THEN 'spike' END AS doubt"""
    return (
        join_lookup(
            encounters, shared_mmsis, ["mmsi1"], ["batch_start_s", "mmsi2"], "left"
        )
        .join(
            spikes.selectExpr(*spike_keys, "true AS wild").distinct(),
            spike_keys,
            "left",
        )
        .selectExpr("batch_start_s", *PAIR_COLUMNS, doubt_expr)
        .filter("doubt IS NOT NULL")
    )


def visits_to_stopped_vessels(fixes: DataFrame) -> DataFrame:
    """Find episodes in which a moving vessel is close to a stationary one.

    Encounter detection requires both vessels to move, so it misses transfers to anchored vessels.
    A vessel is stationary in a minute if none of its fixes has a speed above zero. The position and
    ``near_harbour`` flag describe the stationary vessel at the start of the episode.
    """
    snapshots = first_per_key(
        report_steps.bucket_minute(fixes).selectExpr("*", "sog <= 0 AS still"),
        ["minute_s", "mmsi"],
        ["still", "rx_s"],
        ["lat", "lon", "still"],
    )
    pairs = both_directions(close_pairs(snapshots, same_region=False))
    visits = pairs.filter("still1 AND NOT still2").withColumnsRenamed(
        {"mmsi1": "mmsi", "mmsi2": "visitor_mmsi"}
    )
    first_position_aggs = (
        f"min_by({axis}, minute_s) AS {axis}" for axis in ("lat", "lon")
    )
    episodes = sessionize_minutes(
        visits, ["mmsi", "visitor_mmsi"], *first_position_aggs
    )
    harbours = (
        find_harbour_cells(fixes).distinct().selectExpr("*", "true AS near_harbour")
    )
    joined = episodes.withColumns(geo.grid_cell()).join(
        harbours, ["cell_y", "cell_x"], "left"
    )
    return joined.selectExpr(
        *episodes.columns, "near_harbour IS NOT NULL AS near_harbour"
    )


def feed_overlap(log_reports: DataFrame, feed_reports: DataFrame) -> DataFrame:
    """Count the vessel-minutes present in both report feeds or only one, per region and batch.

    ``est_unheard`` is Chapman's capture-recapture estimate of the number missing from both feeds,
    assuming that their misses are independent.
    """

    def extract_vessel_minutes(feed: DataFrame, in_logs: bool) -> DataFrame:
        valid_reports = report_steps.filter_timed(
            report_steps.filter_valid_positions(feed)
        )
        with_region = report_steps.assign_region(
            report_steps.bucket_minute(valid_reports)
        )
        return with_region.selectExpr(
            "region", "minute_s", "mmsi", f"{in_logs} AS in_logs"
        )

    vessel_minutes = aggregate(
        extract_vessel_minutes(log_reports, True).unionByName(
            extract_vessel_minutes(feed_reports, False)
        ),
        ["region", "minute_s", "mmsi"],
        "bool_or(in_logs) AS in_logs",
        "NOT bool_and(in_logs) AS in_reports",
    )
    return aggregate(
        report_steps.assign_batches(vessel_minutes),
        ["region", "batch_start_s"],
        "count_if(in_logs AND in_reports) AS n_both",
        "count_if(NOT in_reports) AS n_logs_only",
        "count_if(NOT in_logs) AS n_reports_only",
    ).selectExpr("*", "n_logs_only / (n_both + 1) * n_reports_only AS est_unheard")


def feed_disagreements(left: DataFrame, right: DataFrame) -> DataFrame:
    """Find minutes in which two feeds' snapshots of the same vessel differ by a position jump.

    This indicates a position outlier, an incorrect timestamp or an MMSI shared by transponders.
    """
    join_keys = ["minute_s", "mmsi"]
    joined = left.selectExpr(*join_keys, "lat AS lat1", "lon AS lon1").join(
        right.selectExpr(*join_keys, "lat AS lat2", "lon AS lon2").hint("merge"),
        join_keys,
    )
    with_distance = joined.withColumn(
        "distance_m", geo.distance_m("lat1", "lon1", "lat2", "lon2")
    )
    return with_distance.filter(
        motion.is_position_jump("distance_m", str(clock.MINUTE_S))
    )
