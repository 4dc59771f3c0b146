from __future__ import annotations

import math
import random

import numpy as np
import pytest

from nearwake.operators import neighbours, proximity
from tests.builders import DEGREES_PER_METRE, make_df, haversine, values

POINT_SCHEMA = "zone int, mmsi bigint, rx_s bigint, lat double, lon double"
CENTRES = [(0, 0), (52, 4), (-35, 180), (90, 0), (-90, 0), (0, 90), (80, -179.999)]


def make_clustered_points(radius_m: float) -> list[tuple]:
    """Generate clusters spanning several grid cells, with some duplicate positions and MMSIs."""
    rng = random.Random(radius_m)
    points = []
    for centre_lat, centre_lon in CENTRES:
        for n in range(150):
            if n == 0 or rng.random() > 0.1:
                spread_deg = 5 * radius_m * DEGREES_PER_METRE
                lat = rng.uniform(
                    max(centre_lat - spread_deg, -90), min(centre_lat + spread_deg, 90)
                )
                lon = centre_lon + rng.uniform(-spread_deg, spread_deg) / math.cos(
                    math.radians(lat)
                )
            wrapped_lon = (lon + 180) % 360 - 180
            points.append((rng.randrange(2), len(points) // 2, 3 * n, lat, wrapped_lon))
    return points


@pytest.mark.parametrize(
    ("radius_m", "same_position", "within_s", "slice_size"),
    [
        (100, False, None, 64),
        (1, True, None, 3),
        (1852, False, 30, 1),
        (200_000, True, 90, 7),
    ],
)
def test_near_pairs_match_brute_force(
    spark, monkeypatch, radius_m, same_position, within_s, slice_size
):
    monkeypatch.setattr(proximity, "POINTS_PER_SLICE", slice_size)
    points = make_clustered_points(radius_m)
    zone, mmsi, rx_s, lat, lon = map(np.array, zip(*points, strict=True))
    distance = haversine(lat[:, None], lon[:, None], lat, lon)
    is_near = (zone[:, None] == zone) & (mmsi[:, None] < mmsi) & (distance < radius_m)
    is_near &= (same_position | (distance > 0)) & (
        abs(rx_s[:, None] - rx_s) <= (within_s or np.inf)
    )
    expected = sorted(
        (mmsi[i], rx_s[i], mmsi[j], rx_s[j]) for i, j in np.argwhere(is_near)
    )

    points_df = make_df(spark, points, POINT_SCHEMA)
    pairs_df = proximity.near_pairs(
        points_df, radius_m, ["zone"], same_position=same_position, within_s=within_s
    )
    assert len(expected) > 100
    assert values(pairs_df, "mmsi1", "rx_s1", "mmsi2", "rx_s2") == expected


def test_radius_is_exclusive(spark):
    points = [(0, 1, 0, 52, 4), (0, 2, 0, 52.000899, 4), (0, 3, 0, 52 - 0.0008992, 4)]
    pairs_df = proximity.near_pairs(make_df(spark, points, POINT_SCHEMA), 100)
    assert values(pairs_df, "mmsi1", "mmsi2") == [(1, 2)]


@pytest.fixture
def pile(spark):
    """Build 200,000 co-located vessels and two nearby; comparing all pairs would take hours."""
    lat_expr = f"52 + {60 * DEGREES_PER_METRE}D * CASE id WHEN 0 THEN 1 WHEN 1 THEN -1 ELSE 0 END AS lat"
    return spark.range(200_002).selectExpr(
        "0L AS minute_s", "id AS mmsi", lat_expr, "4D AS lon"
    )


def test_colocated_vessels_are_not_compared_with_each_other(pile):
    pairs_df = proximity.near_pairs(pile, 100, ["minute_s"])
    assert values(pairs_df.groupBy("mmsi1").count()) == [(0, 200_000), (1, 200_000)]


def test_colocated_neighbours_are_counted_without_generating_pairs(pile):
    nearest_df = (
        neighbours.nearest_vessel(pile).groupBy("n_neighbours", "nearest_mmsi").count()
    )
    assert values(nearest_df) == [(200_001, 2, 200_001), (200_001, 3, 1)]
