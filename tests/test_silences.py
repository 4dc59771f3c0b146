"""Check the dark meeting search against a brute-force comparison of all silence pairs."""

from __future__ import annotations

import numpy as np

from nearwake.operators import silences
from tests.builders import make_df, haversine, values

SILENCE_SCHEMA = "mmsi bigint, start_s bigint, end_s bigint, y1 double, x1 double, y2 double, x2 double"


def test_finds_lowest_speed_candidate_across_durations_speeds_and_locations(spark):
    rng, n = np.random.default_rng(5), 900
    mmsi = np.arange(n) // 2
    start = 50 * rng.permutation(n) - 20_000
    duration_probs = {1850: 0.6, 4100: 0.2, 9000: 0.17, 70_000: 0.02, 3_000_000: 0.01}
    end = start + rng.choice(list(duration_probs), n, p=list(duration_probs.values()))
    centre = np.array([(52, 4), (-10, 180), (88, 0)])[rng.integers(3, size=n)]
    spread = rng.choice([0, 0.01, 0.3, 1.9], (n, 1), p=[0.03, 0.17, 0.3, 0.5])
    start_pos = centre + spread * rng.uniform(-1, 1, (n, 2))
    end_pos = start_pos + spread * rng.uniform(-0.05, 0.05, (n, 2))
    start_pos[:, 1], end_pos[:, 1] = (
        (pos[:, 1] + 180) % 360 - 180 for pos in (start_pos, end_pos)
    )

    distance_m = haversine(start_pos[:, :1], start_pos[:, 1:], *end_pos.T)
    speed_kn = distance_m / np.maximum(end - start[:, None], 1) * 3600 / 1852
    required_kn = np.maximum(speed_kn, speed_kn.T)
    overlap = np.minimum(end[:, None], end) - np.maximum(start[:, None], start)
    required_kn[(overlap < 600) | (mmsi[:, None] == mmsi)] = np.inf
    best_indices = [np.lexsort((start, mmsi, row))[0] for row in required_kn]
    expected_pairs = [
        (i, j) for i, j in enumerate(best_indices) if required_kn[i, j] <= 20
    ]
    assert min(np.histogram(required_kn.min(axis=1), [0, 0.5, 3, 20, np.inf])[0]) > 0

    silences_df = make_df(
        spark, zip(mmsi, start, end, *start_pos.T, *end_pos.T), SILENCE_SCHEMA
    ).selectExpr(
        "mmsi",
        "start_s",
        "end_s",
        "struct(y1 lat, x1 lon) start",
        "struct(y2 lat, x2 lon) AS end",
    )
    assert values(
        silences.dark_meeting_candidates(silences_df).drop("needed_kn")
    ) == sorted(
        (mmsi[i], start[i], end[i], mmsi[j], start[j], overlap[i, j])
        for i, j in expected_pairs
    )
