"""Tests for splitting vessels that share an MMSI into separate tracks."""

from __future__ import annotations

from nearwake.operators import encounters, reports, shared_ids, tracks
from nearwake.plans import inputs
from tests.builders import T0, make_report, make_reports_df, values

SHARED_MMSI = 111


def test_passing_vessels_keep_separate_tracks(spark):
    speed_mps = 10 * 1852 / 3600
    northbound = [
        make_report(t, SHARED_MMSI, T0 + t, speed_mps * t, sog=10)
        for t in range(0, 600, 30)
    ]
    southbound = [
        make_report(
            t, SHARED_MMSI, T0 + t, speed_mps * (600 - t), lon=4.0006, sog=10, cog=180
        )
        for t in range(1, 600, 30)
        if not 350 < t < 550
    ]
    duplicate = {**northbound[3], "line_no": 1000}
    outlier = make_report(1001, SHARED_MMSI, T0 + 100, lat=-30)
    invalid = [
        make_report(702, SHARED_MMSI, None),
        make_report(703, None, T0),
        make_report(704, SHARED_MMSI, T0, lat=91),
    ]
    unshared = make_report(1005, 5, T0, 20)
    reports_df = make_reports_df(
        spark,
        [*northbound, *southbound, duplicate, duplicate, outlier, unshared, *invalid],
    )

    assert values(shared_ids.split_shared_mmsi(reports_df), "track_no", "line_no") == [
        (track_no, row["line_no"])
        for track_no, track in enumerate(
            [[*northbound, duplicate], southbound, [outlier]], 1
        )
        for row in track
    ]
    encounters_df = shared_ids.shared_mmsi_encounters(reports_df)
    assert values(
        encounters_df, "mmsi1", "track_no1", "mmsi2", "track_no2", f"minute_s - {T0}"
    ) == [
        (5, 0, SHARED_MMSI, 1, 0),
        (SHARED_MMSI, 1, SHARED_MMSI, 2, 300),
    ]


def test_fast_vessels_with_sparse_reports_keep_their_tracks(spark):
    speed_mps = 25 * 1852 / 3600
    fleet_reports = [
        make_report(t, SHARED_MMSI, T0 + t, speed_mps * t, lon=4.0 + n, sog=25)
        for n in (0, 1)
        for t in range(n, 9600, 480)
    ]
    outlier = make_report(2, SHARED_MMSI, T0 + 5, lat=-30.0)
    nearby_report = make_report(3, 5, T0, lat=-30.0001)
    reports_df = make_reports_df(spark, [*fleet_reports, outlier, nearby_report])
    track_sizes_df = shared_ids.split_shared_mmsi(reports_df).select(
        "track_no", "lon", "n_track_points"
    )
    assert values(track_sizes_df.distinct()) == [(1, 4, 20), (2, 5, 20), (3, 4, 1)]
    encounters_df = shared_ids.shared_mmsi_encounters(reports_df)
    assert values(encounters_df, "mmsi1", "track_no2", "n_track_points2") == [(5, 3, 1)]


def test_candidate_links_scale_near_linearly_with_vessel_density(spark):
    def count_candidates(n_vessels: int) -> int:
        def build_random_expr(seed: int) -> str:
            return f"(pmod(xxhash64(id DIV 10, {seed}), 100000) / 100000)"

        course_expr = f"radians(360 * {build_random_expr(1)})"
        distance_expr = "id % 10 * 0.04D"
        points_df = spark.range(10 * n_vessels).selectExpr(
            "id AS node",
            f"{SHARED_MMSI}L AS mmsi",
            f"bigint({T0} + 480 * (id % 10 + {build_random_expr(2)})) AS rx_s",
            f"1 + {build_random_expr(3)} + {distance_expr} * cos({course_expr}) AS lat",
            f"1 + {build_random_expr(4)} + {distance_expr} * sin({course_expr}) AS lon",
            "18D AS sog",
            f"degrees({course_expr}) AS cog",
            *(f"true AS {name}" for name in ("class_b", "is_head", "is_tail")),
        )
        return shared_ids._candidates(
            points_df, *shared_ids.LINKING_PASSES[1][:2]
        ).count()

    baseline_count = count_candidates(100)
    assert baseline_count >= 900 and count_candidates(1000) < 13 * baseline_count


def test_recovers_tracks_and_encounters_when_half_the_fleet_shares_an_mmsi(
    spark, sample_dir
):
    suspects_df = tracks.shared_mmsi_suspects(inputs.fixes(spark, sample_dir))
    clean_df = inputs.position_reports(spark, sample_dir).where(
        f"mmsi NOT IN ({', '.join(str(row.mmsi) for row in suspects_df.collect())})"
    )
    is_masked = "pmod(hash(mmsi), 2) = 0"
    masked_df = clean_df.selectExpr(
        "* EXCEPT (mmsi)", f"IF({is_masked}, {SHARED_MMSI}, mmsi) AS mmsi"
    )
    ground_truth_pdf = (
        clean_df.selectExpr("file", "line_no", "mmsi AS vessel").distinct().toPandas()
    )
    split_pdf = (
        shared_ids.split_shared_mmsi(masked_df).toPandas().merge(ground_truth_pdf)
    )

    overlap_counts = split_pdf.groupby(["track_no", "vessel"]).size()
    assert overlap_counts.groupby("track_no").max().sum() > 0.95 * len(split_pdf)
    assert overlap_counts.groupby("vessel").max().sum() > 0.85 * len(split_pdf)

    vessel_by_track = dict(list(overlap_counts.groupby("track_no").idxmax()))
    recovered = {
        (
            batch,
            *sorted(
                (vessel_by_track.get(track1, mmsi1), vessel_by_track.get(track2, mmsi2))
            ),
        )
        for batch, _, _, _, mmsi1, track1, mmsi2, track2, *_ in values(
            shared_ids.shared_mmsi_encounters(masked_df)
        )
    }
    true_encounters_df = encounters.find_encounters(
        reports.snapshot_per_minute(clean_df)
    ).where("mmsi1 < mmsi2")
    masked_mmsis = set(split_pdf.vessel)
    expected = {
        row
        for row in values(true_encounters_df, *encounters.BATCH_PAIR_KEYS)
        if masked_mmsis & set(row[1:])
    }
    assert len(recovered & expected) > 0.9 * max(len(expected), len(recovered))
