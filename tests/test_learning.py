"""Test models on held-out data and synthetic patterns, and after saving and reloading."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from nearwake import schemas
from nearwake.learning import anomalies, centres, fishing, forecast, lanes, repeats
from nearwake.operators.reports import assign_region, fix_per_second
from nearwake.plans import inputs
from tests.builders import (
    DEGREES_PER_METRE,
    T0,
    make_df,
    haversine,
    make_encounter,
    make_report,
    make_reports_df,
    values,
)

SNAPSHOT_SCHEMA = (
    "minute_s bigint, mmsi bigint, lat double, lon double, sog double, cog double"
)


def area_under_roc(scores, labels) -> float:
    positive, negative = (scores[labels == label].to_numpy(float) for label in (1, 0))
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def make_voyage_snapshots(
    mmsi: int, start_minute: int, lat: float, lon: float, courses, sog: float = 12
) -> list:
    """Build snapshots for a synthetic vessel that follows each course for one minute."""
    snapshots = []
    for minute, course in enumerate(courses, start_minute):
        snapshots.append(
            (T0 + 60 * minute, mmsi, lat, (lon + 180) % 360 - 180, sog, course % 360)
        )
        step_deg = sog * 1852 / 60 * DEGREES_PER_METRE
        lat += step_deg * math.cos(math.radians(course))
        lon += step_deg * math.sin(math.radians(course)) / math.cos(math.radians(lat))
    return snapshots


def test_cluster_centres_beat_busiest_region_baseline_and_are_saved(
    spark, sample_dir, tmp_path
):
    encounters_df = inputs.saved_encounters(spark, sample_dir)
    model_path = str(tmp_path / "model")
    centres_pdf = (
        centres.learn_encounter_centres(encounters_df, model_path)
        .rows.toPandas()
        .sort_values("centre_no")
    )
    assigned_pdf = assign_region(
        centres.assign_centres(encounters_df, model_path)
    ).toPandas()
    points_pdf = assigned_pdf.drop_duplicates(["lat", "lon"])

    def compute_distances(targets_pdf):
        lat = points_pdf.lat.to_numpy()[:, None]
        lon = points_pdf.lon.to_numpy()[:, None]
        return haversine(
            lat, lon, targets_pdf.lat.to_numpy(), targets_pdf.lon.to_numpy()
        )

    by_region = points_pdf.groupby("region")
    regions_pdf = by_region[["lat", "lon"]].mean().assign(n=by_region.size())
    inertia = (compute_distances(centres_pdf).min(axis=1) ** 2).sum()
    assert list(centres_pdf.centre_no) == list(range(1, 21))
    assert list(points_pdf.centre_no) == list(
        compute_distances(centres_pdf).argmin(axis=1) + 1
    )
    assert list(centres_pdf.n_points) == list(points_pdf.groupby("centre_no").size())
    assert (centres_pdf.n_points * centres_pdf.rms_m**2).sum() == pytest.approx(inertia)
    assert (
        inertia
        <= (compute_distances(regions_pdf.nlargest(20, "n")).min(axis=1) ** 2).sum()
    )


def test_cluster_centre_can_lie_on_antimeridian(spark, tmp_path):
    rows = [
        make_encounter(0, 1, 2, lat=5.0, lon=lon)
        for lon in (179.9, -179.9, 40.0, 40.0, 0.0, None)
    ]
    encounters_df = make_df(spark, rows, schemas.ENCOUNTER_SCHEMA)
    centres_df = centres.learn_encounter_centres(
        encounters_df, str(tmp_path / "model"), n_centres=2
    ).rows
    assert values(centres_df, "n_points", "round(abs(lon), 3)") == [(1, 40), (2, 180)]


def test_fishing_is_classified_without_leaking_vessel_labels(
    spark, sample_dir, tmp_path
):
    fixes_df = inputs.fixes(spark, sample_dir, "cog", "nav_status")
    key_cols = ["mmsi", "batch_start_s"]
    result = fishing.learn_fishing_activity(fixes_df, str(tmp_path / "a"))
    scored_pdf = result.rows.toPandas().set_index(key_cols).sort_index()

    statuses = (
        fixes_df.toPandas()
        .eval("batch_start_s = rx_s - rx_s % 1800")
        .groupby(key_cols)
        .nav_status
    )
    fishing_ratio = statuses.agg(lambda status: (status.dropna() == 7).mean())[
        statuses.size() >= 5
    ]
    np.testing.assert_array_equal(
        scored_pdf.label, np.where(fishing_ratio.isna(), np.nan, fishing_ratio > 0.5)
    )
    assert scored_pdf.score.between(0, 1).all()
    assert area_under_roc(scored_pdf.score, scored_pdf.label) > 0.8
    assert result.figures["area_under_roc"] == pytest.approx(
        area_under_roc(scored_pdf.score, scored_pdf.label), abs=0.005
    )

    fishing_mmsi = scored_pdf.label.idxmax()[0]
    relabel_expr = f"IF(mmsi = {fishing_mmsi}, 0, nav_status) AS nav_status"
    relabelled_df = fixes_df.selectExpr("* EXCEPT (nav_status)", relabel_expr)
    refitted_df = fishing.learn_fishing_activity(
        relabelled_df, str(tmp_path / "b")
    ).rows
    reloaded_df = fishing.score_fishing_activity(relabelled_df, str(tmp_path / "a"))
    for df in (refitted_df, reloaded_df):
        scores = [
            score
            for _, score in values(
                df.where(f"mmsi = {fishing_mmsi}"), key_cols[1], "score"
            )
        ]
        assert scores == pytest.approx(list(scored_pdf.loc[fishing_mmsi].score))


def test_vessel_without_status_is_scored_from_motion_features(spark, tmp_path):
    rows = []
    for mmsi in range(44):
        is_fishing = mmsi % 2
        status = None if mmsi >= 40 else 7 * is_fishing
        for n in range(8):
            motion = (
                {"sog": 3 + n % 2, "cog": 130 * n % 360}
                if is_fishing
                else {"sog": 12, "cog": 90}
            )
            if n == 3:
                motion = {"sog": 102.3, "cog": None}
            rows.append(
                make_report(len(rows), mmsi, T0 + 60 * n, nav_status=status, **motion)
            )
    sparse_rows = [make_report(1000 + n, 50, T0 + n % 4) for n in range(9)] + [
        make_report(2000, None, T0)
    ]
    fixes_df = fix_per_second(
        make_reports_df(spark, rows + rows[:20] + sparse_rows), ["cog", "nav_status"]
    )
    scored_df = fishing.learn_fishing_activity(fixes_df, str(tmp_path)).rows
    assert values(scored_df, "mmsi", "n_fixes", "label", "round(score)") == [
        (mmsi, 8, None if mmsi >= 40 else mmsi % 2, mmsi % 2) for mmsi in range(44)
    ]


def test_active_pairs_outscore_inactive_pairs_with_more_encounters(spark, tmp_path):
    active = [
        make_encounter(48 * day, n, n + 100)
        for n in range(20)
        for day in range(n % 2, 14, 2)
    ]
    inactive = [
        make_encounter(batch_no, n + 100, n)
        for n in range(20, 40)
        for batch_no in range(n)
    ]
    edge_cases = [
        make_encounter(9000, 7, 7),
        make_encounter(0, 100, 0, lat=None),
        *active[:9],
    ]
    encounters_df = make_df(
        spark, active + inactive + edge_cases, schemas.ENCOUNTER_SCHEMA
    )
    result = repeats.learn_repeat_encounters(encounters_df, str(tmp_path / "model"))
    assert values(result.rows, "mmsi1", "met_again") == [
        (n, int(n < 20)) for n in range(40)
    ]
    assert result.figures == {"area_under_roc": 1, "baseline_area_under_roc": 0}


def test_repeat_encounters_are_predicted_without_temporal_leakage(
    spark, sample_dir, tmp_path
):
    encounters_df = inputs.saved_encounters(spark, sample_dir)
    result = repeats.learn_repeat_encounters(encounters_df, str(tmp_path / "a"))
    scored_pdf = result.rows.toPandas().sort_values(["mmsi1", "mmsi2"])
    baseline_auc = area_under_roc(scored_pdf.n_before, scored_pdf.met_again)
    assert area_under_roc(scored_pdf.score, scored_pdf.met_again) >= baseline_auc - 0.05
    assert result.figures["baseline_area_under_roc"] == pytest.approx(
        baseline_auc, abs=0.005
    )

    encounter_keys = {
        (r.batch_start_s, *sorted(r[4:6]))
        for r in encounters_df.collect()
        if r.mmsi1 != r.mmsi2
    }
    last_s = max(encounter_keys)[0]
    cutoff_s = last_s + 1800 - 3 * 86400
    future_pairs = {(a, b) for time, a, b in encounter_keys if time >= cutoff_s}
    assert scored_pdf.n_before.sum() == sum(
        time < cutoff_s for time, _, _ in encounter_keys
    )
    assert list(scored_pdf.met_again) == [
        (r.mmsi1, r.mmsi2) in future_pairs for r in scored_pdf.itertuples()
    ]

    altered_future_df = make_df(
        spark, [make_encounter(0, 1, 2, batch_start_s=last_s)], schemas.ENCOUNTER_SCHEMA
    )
    history_df = encounters_df.where(f"batch_start_s < {cutoff_s}")
    refitted_df = repeats.learn_repeat_encounters(
        history_df.union(altered_future_df), str(tmp_path / "b")
    ).rows
    scores = [score for *_, score in values(refitted_df)]
    assert scores == pytest.approx(list(scored_pdf.score), abs=1e-6)
    assert repeats.score_repeats(history_df, str(tmp_path / "a")).count() == len(
        scored_pdf
    )


def test_forecasts_beat_stationary_baseline_without_temporal_leakage(
    spark, sample_dir, tmp_path
):
    snapshots_df = inputs.snapshots(spark, sample_dir, "sog", "cog")
    model_path = str(tmp_path / "model")
    result = forecast.learn_position_forecast(snapshots_df, model_path)
    current_pdf = snapshots_df.toPandas()
    targets_pdf = current_pdf.assign(
        minute_s=current_pdf.minute_s - 300,
        true_lat=current_pdf.lat,
        true_lon=current_pdf.lon,
    )
    cutoff_s = current_pdf.minute_s.max() - 7200
    expected_pdf = current_pdf[current_pdf.minute_s >= cutoff_s].merge(
        targets_pdf[["mmsi", "minute_s", "true_lat", "true_lon"]]
    )
    actual_pdf = result.rows.toPandas().merge(expected_pdf, how="outer")
    assert len(actual_pdf) == len(expected_pdf)
    errors = haversine(
        actual_pdf.pred_lat,
        actual_pdf.pred_lon,
        actual_pdf.true_lat,
        actual_pdf.true_lon,
    )
    np.testing.assert_allclose(actual_pdf.error_m, errors, atol=1e-3, equal_nan=False)
    baseline_errors = haversine(
        actual_pdf.lat, actual_pdf.lon, actual_pdf.true_lat, actual_pdf.true_lon
    )
    assert errors.median() < baseline_errors.median() / 4
    assert result.figures["median_error_m"] == pytest.approx(errors.median(), rel=0.01)

    truncated_pdf = forecast.forecast_positions(
        snapshots_df.where(f"minute_s <= {cutoff_s}"), model_path
    ).toPandas()
    joined_pdf = actual_pdf.merge(truncated_pdf, on=["mmsi", "minute_s"])
    assert len(joined_pdf) > 5
    np.testing.assert_allclose(
        joined_pdf.filter(regex="pred_.*_x"), joined_pdf.filter(regex="pred_.*_y")
    )


def test_forecasts_correct_for_overreported_speeds(spark, tmp_path):
    true_rows = [
        row
        for n in range(8)
        for row in make_voyage_snapshots(n, 0, 60, 179.9, [45 * n] * 40)
    ]
    rows = [(*row[:4], 1.25 * row[4], row[5]) for row in true_rows]
    rows += [(T0 + 60 * minute, 9, 89.9999, 1, 102.3, None) for minute in (30, 35)]
    snapshots_df = make_df(spark, rows, SNAPSHOT_SCHEMA)
    model_path = str(tmp_path / "model")
    errors = values(
        forecast.learn_position_forecast(snapshots_df, model_path, 1200).rows, "error_m"
    )
    assert len(errors) == 8 * 16 + 1
    assert errors[-1][0] < 10  # Dead reckoning alone would overshoot by 463 m.


def test_small_training_set_corrects_dead_reckoning(spark):
    rows = [
        (*row[:4], 1.25 * row[4], row[5])
        for row in make_voyage_snapshots(1, 0, 60, 5, [90] * 9)
    ]
    estimates_df = forecast.estimate_displacements(
        make_df(spark, rows, SNAPSHOT_SCHEMA)
    )
    assert forecast.fit_blend_weights(estimates_df)["reported"] < 0.95
    assert (
        forecast.fit_blend_weights(estimates_df.limit(0))
        == forecast.DEAD_RECKONING_WEIGHTS
    )


@pytest.fixture(scope="module")
def strait(spark):
    """Build eastbound traffic with anomalies: vessel 98 sails west; 96 and 97 drift together."""
    rows = make_voyage_snapshots(98, 0, 52.2, 4.4, [270] * 20) + [
        (T0, 99, 52.1, 4.1, 102.3, 360)
    ]
    rows += make_voyage_snapshots(
        96, 0, 52.4, 4.2, [0] * 20, 0.5
    ) + make_voyage_snapshots(97, 0, 52.4, 4.2005, [0] * 20, 0.5)
    rows += make_voyage_snapshots(
        20, 0, 52.1 + 50 * DEGREES_PER_METRE, 4.05, [100] * 30
    )
    for mmsi in range(20):
        rows += make_voyage_snapshots(
            mmsi, 0, 52.1 + mmsi / 300, 4.05, [100 - mmsi / 2] * 30
        )
    return assign_region(make_df(spark, rows, SNAPSHOT_SCHEMA))


def test_anomalous_tracks_and_encounters_rank_first(strait, tmp_path):
    model_path = str(tmp_path / "model")
    fitted_df = anomalies.learn_track_anomalies(strait, model_path).rows
    for ranked_df in (fitted_df, anomalies.score_anomalies(strait, model_path)):
        top_tracks_df = ranked_df.where("kind = 'track' AND rank_no <= 3")
        assert values(top_tracks_df, "mmsi") == [(96,), (97,), (98,)]
        encounter_ranks = values(
            ranked_df.where("kind = 'encounter'"), "rank_no", "least(mmsi, other_mmsi)"
        )
        assert encounter_ranks == [(1, 96), (2, 0)]


def test_ranking_includes_vessels_with_unknown_velocity(spark, strait, tmp_path):
    no_velocity_rows = [
        (T0, 200, 52.2002, 4.4),
        (T0, 201, 10, 10),
        (T0, 202, 10.0002, 10),
    ]
    no_velocity_df = assign_region(
        make_df(
            spark, [(*row, 102.3, 360) for row in no_velocity_rows], SNAPSHOT_SCHEMA
        )
    )
    ranked_df = anomalies.learn_track_anomalies(
        strait.union(no_velocity_df), str(tmp_path / "model")
    ).rows
    unscored_df = ranked_df.where("kind = 'track' AND score IS NULL")
    assert values(unscored_df, "rank_no", "mmsi") == [
        (25, 99),
        (26, 200),
        (27, 201),
        (28, 202),
    ]
    encounters_df = ranked_df.where("other_mmsi >= 200")
    assert values(encounters_df, "mmsi", "other_mmsi", "score > 1") == [
        (98, 200, True),
        (202, 201, None),
    ]


@pytest.mark.parametrize("fleet", [1, 20])
def test_synthetic_lanes_are_detected_in_random_traffic(spark, tmp_path, fleet):
    rng = random.Random(fleet)
    rows = []
    lane_origins = {60: (10.2, 20.1), 170: (10.9, 20.6)}
    for n in range(60 * fleet):
        start = 10 + rng.random(), 20 + rng.random()
        rows += make_voyage_snapshots(n, 0, *start, [rng.uniform(0, 360)] * 50, 30)
    for course, (lat, lon) in lane_origins.items():
        for n in range(15 * fleet):
            jitter = (
                rng.gauss(0, 300) * DEGREES_PER_METRE,
                rng.gauss(0, 300) * DEGREES_PER_METRE,
            )
            track = make_voyage_snapshots(
                1000 * course + n,
                0,
                lat + jitter[0],
                lon + jitter[1],
                [course] * 90,
                30,
            )
            rows += track[:40] + track[48:]
    snapshots_df = assign_region(make_df(spark, rows, SNAPSHOT_SCHEMA))
    lanes_pdf = lanes.learn_shipping_lanes(snapshots_df, str(tmp_path)).rows.toPandas()
    by_lane = lanes_pdf.groupby("lane_id")
    assert sorted(by_lane.course_deg.median()) == pytest.approx(
        list(lane_origins), abs=3
    )
    assert by_lane.size().min() >= 17 and lanes_pdf.lane_vessels.min() >= 15 * fleet
    assert lanes_pdf.width_m.min() > 400


def test_two_way_lane_is_detected_across_antimeridian(spark, tmp_path):
    rng = random.Random(4)
    rows = make_voyage_snapshots(90, 0, 10.5, 179.9, [30] * 60) + make_voyage_snapshots(
        91, 0, 10.5004, 179.9, [30] * 60
    )
    rows += make_voyage_snapshots(
        92, 3000, 10.02, 179.9, [90] * 5
    ) + make_voyage_snapshots(93, 3000, 10.0204, 179.9, [180])
    for n in range(12):
        rows += make_voyage_snapshots(
            n, 100 * n, 10.02 + rng.gauss(0, 300) * DEGREES_PER_METRE, 179.85, [90] * 90
        )
        rows += make_voyage_snapshots(
            20 + n,
            100 * n,
            10.06 + rng.gauss(0, 300) * DEGREES_PER_METRE,
            -179.85,
            [270] * 90,
        )
    snapshots_df = assign_region(make_df(spark, rows, SNAPSHOT_SCHEMA))
    lanes_pdf = lanes.learn_shipping_lanes(snapshots_df, str(tmp_path)).rows.toPandas()

    eastbound, westbound = (
        lane.sort_values("point_no") for _, lane in lanes_pdf.groupby("lane_id")
    )
    for lane, lat, course, sign in (
        (eastbound, 10.02, 90, 1),
        (westbound, 10.06, 270, -1),
    ):
        assert len(lane) >= 8
        assert (sign * np.diff(lane.lon % 360) > 0).all()
        np.testing.assert_allclose(lane.lat, lat, atol=300 * DEGREES_PER_METRE)
        np.testing.assert_allclose(lane.course_deg, course)
        np.testing.assert_allclose(lane.width_m, 4 * 300, rtol=0.5)
    encounters_df = lanes.encounters_by_lane(snapshots_df, str(tmp_path))
    assert set(values(encounters_df, "mmsi1", "lane_id1", "lane_id2", "off_lane")) == {
        (90, None, None, True),
        (92, eastbound.lane_id.iat[0], None, False),
    }


def test_curved_lane_is_split_into_segments_along_track(spark, tmp_path):
    courses = [minute * 0.6 for minute in range(300)]
    rows = [
        row
        for n in range(4)
        for row in make_voyage_snapshots(n, 400 * n, 30.01, 20 + n / 1000, courses)
    ]
    snapshots_df = assign_region(make_df(spark, rows, SNAPSHOT_SCHEMA))
    lanes_pdf = lanes.learn_shipping_lanes(snapshots_df, str(tmp_path)).rows.toPandas()
    lat, lon = np.array([row[2:4] for row in rows]).T
    distances_m = haversine(
        lanes_pdf.lat.to_numpy()[:, None], lanes_pdf.lon.to_numpy()[:, None], lat, lon
    )
    assert lanes_pdf.lane_id.nunique() == 4
    assert distances_m.min(axis=1).max() < 300
    assert distances_m.min(axis=0).max() < lanes.POINT_SPACING_M
