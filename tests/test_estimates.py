"""Tests that approximate results stay within their error bounds relative to exact results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearwake import schemas
from nearwake.functions.kernels import essential_points
from nearwake.operators import contacts, tracks, traffic
from nearwake.plans import inputs
from tests.builders import (
    DEGREES_PER_METRE,
    T0,
    make_df,
    haversine,
    make_encounter,
    values,
)


@pytest.fixture(scope="module")
def busy_feed(spark):
    """Return a three-region feed with a few heavy hitters and enough senders to overflow every sketch."""
    mmsi_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 29 = 1 THEN 2 WHEN id % 71 = 1 THEN 3 ELSE id END"
    return spark.range(4, 240_000).selectExpr(
        f"{mmsi_expr} AS mmsi",
        f"{T0} + id % 3600 AS rx_s",
        "5D + 10 * (id DIV 80000) AS lat",
        "5D AS lon",
        "IF(id % 5 = 0, 18, 1) AS msg_type",
        "0.1D + pmod(hash(id), 1000) * pmod(hash(id, 1), 1000) / 10000 AS sog",
        "CAST(1019 + 100 * (id DIV 80000) AS INT) AS true_region",
    )


def with_invalid_rows(feed, *invalid_values: tuple[str, object]):
    """Append many rows that must be excluded: bad MMSIs, bad positions and the given column values."""
    template_df = feed.where("mmsi = 2")
    for name, value in [
        ("mmsi", None),
        ("lat", 91),
        ("lat", None),
        ("lon", 0),
        *invalid_values,
    ]:
        feed = feed.union(template_df.withColumn(name, F.lit(value)))
    return feed


def test_vessel_counts_are_within_five_percent(busy_feed):
    feed = busy_feed.toPandas()
    sketches = traffic.sketch_vessels(with_invalid_rows(busy_feed, ("rx_s", None)))
    estimates = traffic.approx_vessel_counts(sketches).collect()
    assert len(estimates) == 3 * 2 + 3 + 2 + 1
    for row in estimates:
        group = feed[feed.true_region == row.region] if "region" in row.level else feed
        if "batch" in row.level:
            group = group[group.rx_s // 1800 * 1800 == row.batch_start_s]
        assert row.n_reports == len(group)
        assert row.approx_vessels == pytest.approx(group.mmsi.nunique(), rel=0.05)


def test_speed_quantile_rank_error_is_within_half_a_percent(busy_feed):
    groups = busy_feed.toPandas().groupby(["true_region", "msg_type"]).sog
    feed = with_invalid_rows(
        busy_feed, ("sog", 0), ("sog", 102.3), ("sog", None), ("msg_type", 9)
    )
    estimates = traffic.approx_speed_quantiles(feed).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        speeds = groups.get_group((row.region, {"A": 1, "B": 18}[row.ais_class]))
        assert row.n_reports == len(speeds)
        for quantile, speed in (
            (0.5, row.sog_p50),
            (0.9, row.sog_p90),
            (0.99, row.sog_p99),
        ):
            assert speed in speeds.values
            assert (
                (speeds < speed).mean() - 0.005
                <= quantile
                <= (speeds <= speed).mean() + 0.005
            )


def test_heavy_hitters_include_all_above_two_percent_and_none_below_one(busy_feed):
    counts = busy_feed.toPandas().groupby(["true_region", "mmsi"]).size()
    heavy_hitters = traffic.approx_heavy_senders(with_invalid_rows(busy_feed)).collect()
    assert sorted(row[:2] for row in heavy_hitters) == [
        (r, m) for r in (1019, 1119, 1219) for m in (1, 2)
    ]
    for region, mmsi, region_reports, estimate in heavy_hitters:
        assert region_reports == counts[region].sum()
        assert estimate == pytest.approx(
            counts[region, mmsi], abs=0.01 * region_reports
        )


def test_very_small_min_share_returns_all_senders(spark):
    feed = spark.range(30_000).selectExpr(
        "id % 3000 AS mmsi", "52D AS lat", "4D AS lon"
    )
    assert traffic.approx_heavy_senders(feed, min_share=1 / 4000).count() == 3000


def test_contact_rank_is_within_tolerance_of_exact_pagerank(spark, sample_dir):
    star = [make_encounter(0, 1, leaf) for leaf in range(10, 400)]
    chain = [make_encounter(0, n, n + 1) for n in range(500, 560)]
    edge_cases = [
        make_encounter(0, 2, 3),
        make_encounter(0, 3, 2),
        make_encounter(0, 2, 3),
        make_encounter(0, 4, 4),
    ]
    encounters_df = inputs.saved_encounters(spark, sample_dir).union(
        make_df(spark, star + chain + edge_cases, schemas.ENCOUNTER_SCHEMA)
    )
    edges = {
        (r.batch_start_s, *sorted(r[4:6]))
        for r in encounters_df.collect()
        if r.mmsi1 != r.mmsi2
    }
    vessels, edge_indices = np.unique([pair for _, *pair in edges], return_inverse=True)
    weights = np.zeros((len(vessels), len(vessels)))
    np.add.at(weights, tuple(edge_indices.T), 1)
    weights += weights.T
    coefficients = np.eye(len(vessels)) - 0.85 * weights / weights.sum(axis=0)
    exact = np.linalg.solve(coefficients, np.full(len(vessels), 0.15))

    ranks = contacts.contact_rank(encounters_df).toPandas().sort_values("mmsi")
    assert list(ranks.mmsi) == list(vessels)
    assert list(ranks.n_meetings) == list(weights.sum(axis=0))
    np.testing.assert_allclose(ranks.score, exact, rtol=contacts.RANK_TOLERANCE)


def interpolation_errors(track: np.ndarray, simplified: np.ndarray) -> np.ndarray:
    """Return the distance from each fix (time, lat, lon) to its position interpolated on ``simplified``."""
    lat = np.interp(track[:, 0], simplified[:, 0], simplified[:, 1])
    lon = np.interp(
        track[:, 0], simplified[:, 0], np.unwrap(simplified[:, 2], period=360)
    )
    return haversine(track[:, 1], track[:, 2], lat, lon)


def size_after_greedy_splitting(track: np.ndarray) -> int:
    size, stack = min(len(track), 2), [track]
    while stack:
        segment = stack.pop()
        errors = interpolation_errors(segment, segment[[0, -1]])
        if errors.max() > 50:
            size += 1
            stack += [segment[: errors.argmax() + 1], segment[errors.argmax() :]]
    return size


@pytest.mark.parametrize(
    ("folder", "stretch"), [("sample_dir", 500_000), ("awkward_dir", 5)]
)
def test_simplified_tracks_meet_size_and_error_bounds(
    spark, request, monkeypatch, folder, stretch
):
    monkeypatch.setattr(tracks, "FIXES_PER_STRETCH", stretch)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    fixes = inputs.fixes(session, request.getfixturevalue(folder))

    def collect_by_vessel(df):
        groups = df.toPandas().sort_values("rx_s").groupby("mmsi")
        return {
            mmsi: track[["rx_s", "lat", "lon"]].to_numpy() for mmsi, track in groups
        }

    original = collect_by_vessel(fixes)
    simplified = collect_by_vessel(tracks.simplify_tracks(fixes))
    assert simplified.keys() == original.keys()
    for mmsi, track in original.items():
        assert set(map(tuple, simplified[mmsi])) <= set(map(tuple, track))
        assert np.array_equal(simplified[mmsi][[0, -1]], track[[0, -1]])
        assert interpolation_errors(track, simplified[mmsi]).max() <= 50 + 1e-6
    greedy_size = sum(map(size_after_greedy_splitting, original.values()))
    assert sum(map(len, simplified.values())) <= 1.1 * greedy_size


def test_long_zigzag_track_keeps_every_fix():
    time = np.arange(100_000)
    is_endpoint = (time == 0) | (time == time[-1])
    assert essential_points(
        is_endpoint, time, 50.0 + time % 2, np.full(len(time), 4.0), 50
    ).all()


def ferry(n_legs: int, fixes_per_leg: int = 30) -> np.ndarray:
    """Return a synthetic ferry track going 1.5 km back and forth, with a fix every ten seconds."""
    n = np.arange(n_legs * fixes_per_leg + 1)
    north_m = 1500 * (1 - abs(n / fixes_per_leg % 2 - 1))
    return np.column_stack(
        [T0 + 10 * n, 52 + north_m * DEGREES_PER_METRE, np.full(len(n), 4.0)]
    )


def simplify_fleet_tracks(spark, *fleet_tracks: np.ndarray) -> list[np.ndarray]:
    rows = [
        (n, int(time), lat, lon)
        for n, track in enumerate(fleet_tracks)
        for time, lat, lon in track
    ]
    fixes = make_df(spark, rows, "mmsi bigint, rx_s bigint, lat double, lon double")
    simplified = np.array(values(tracks.simplify_tracks(fixes)))
    return [simplified[simplified[:, 0] == n, 1:] for n in range(len(fleet_tracks))]


def test_ferry_track_simplifies_to_turning_points(spark):
    leg_counts = (70, 144, 1000, 1001)
    for n_legs, simplified in zip(
        leg_counts, simplify_fleet_tracks(spark, *map(ferry, leg_counts))
    ):
        assert len(simplified) == n_legs + 1
        assert interpolation_errors(ferry(n_legs), simplified).max() <= 50


def test_tracks_split_across_tasks_keep_no_extra_fixes(spark, monkeypatch):
    monkeypatch.setattr(tracks, "FIXES_PER_STRETCH", 3000)
    many_turns, one_turn = ferry(601), ferry(2, 9000)
    moored = many_turns * [1, 0.001, 1]
    assert list(
        map(len, simplify_fleet_tracks(spark, moored, one_turn, many_turns))
    ) == [2, 3, 602]
