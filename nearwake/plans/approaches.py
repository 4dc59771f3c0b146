"""Queries that characterise encounters and the surrounding traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearwake.operators import (
    approaches,
    encounters,
    gatherings,
    identities,
    neighbours,
    silences,
)
from nearwake.plans import inputs


def closest_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's minimum distance, rather than the distance at first contact."""
    return approaches.closest_approach(inputs.close_pairs(spark, data_dir, "sog"))


def encounter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each pair's minutes in close proximity into episodes across batch boundaries."""
    return approaches.encounter_episodes(inputs.close_pairs(spark, data_dir))


def open_water_rendezvous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely transfers at sea: slow vessels close for ten minutes, away from harbours."""
    pairs = inputs.close_pairs(spark, data_dir, "sog")
    return approaches.open_water_rendezvous(pairs, inputs.fixes(spark, data_dir))


def encounter_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each encounter as same-direction, crossing or head-on."""
    return approaches.encounter_geometry(
        inputs.close_pairs(spark, data_dir, "sog", "cog")
    )


def dark_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps of over 30 minutes and count the vessels met shortly before or after."""
    pairs = inputs.close_pairs(spark, data_dir)
    return approaches.dark_periods(inputs.fixes(spark, data_dir), pairs)


def dark_meeting_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each long reporting gap, find the other silent vessel reachable at the lowest speed."""
    return silences.dark_meeting_candidates(
        silences.find_silences(inputs.fixes(spark, data_dir))
    )


def named_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich encounters with the names that both vessels were broadcasting at the time."""
    unique_encounters = encounters.find_encounters(
        inputs.snapshots(spark, data_dir)
    ).filter("mmsi1 < mmsi2")
    static_messages = identities.decode_static_messages(
        inputs.log_lines(spark, data_dir)
    )
    columns = [*encounters.BATCH_PAIR_KEYS, "minute_s", "distance_m"]
    return identities.named_encounters(
        unique_encounters.selectExpr(*columns), static_messages
    )


def nearest_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each moving vessel's nearest moving neighbour per minute; count those within a mile."""
    return neighbours.nearest_vessel(inputs.snapshots(spark, data_dir))


def predicted_close_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessels that will pass within 100 m in the next ten minutes on their current courses."""
    return neighbours.predicted_close_passes(
        inputs.snapshots(spark, data_dir, "sog", "cog")
    )


def vessel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of three or more moving vessels in each minute."""
    return gatherings.vessel_groups(inputs.close_pairs(spark, data_dir))


def convoy_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of three or more vessels that stay together for at least three minutes."""
    return gatherings.convoy_discovery(inputs.close_pairs(spark, data_dir))
