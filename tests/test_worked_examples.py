"""Tests on small synthetic inputs with expected results calculated by hand, without SQL."""

from __future__ import annotations

from nearwake import schemas
from nearwake.operators import (
    activity,
    approaches,
    blind_spots,
    contacts,
    decoding,
    encounters,
    gatherings,
    history,
    neighbours,
    quality,
    routes,
)
from nearwake.operators.reports import fix_per_second, snapshot_per_minute
from nearwake.operators.sentences import parse_sentences
from nearwake.workspace import materialize
from tests.builders import (
    T0,
    encode,
    make_df,
    make_lines_df,
    make_encounter,
    make_report,
    make_reports_df,
    sentence,
    values,
)


def make_feed_df(spark, *observations):
    """Build reports from (MMSI, seconds after T0, metres north[, field overrides]) tuples."""
    rows = (
        make_report(i, mmsi, T0 + offset_s, north_m, **dict(*overrides))
        for i, (mmsi, offset_s, north_m, *overrides) in enumerate(observations)
    )
    return make_reports_df(spark, rows)


def find_close_pairs(reports):
    return encounters.close_pairs(snapshot_per_minute(reports))


def make_vessel_chains(spark, *layouts: str):
    """Build close pairs from one layout string per minute.

    Each character is a position along a line, 80 m apart: a digit is an MMSI, a space is a gap.
    """
    positions = (
        (minute, slot, mmsi)
        for minute, layout in enumerate(layouts)
        for slot, mmsi in enumerate(layout)
    )
    return find_close_pairs(
        make_feed_df(
            spark,
            *(
                (int(mmsi), 60 * minute, 80 * slot)
                for minute, slot, mmsi in positions
                if mmsi != " "
            ),
        )
    )


def test_groups_require_at_least_three_connected_vessels(spark):
    groups = gatherings.vessel_groups(make_vessel_chains(spark, "3142 56", "12 34"))
    assert values(groups, "members", "n_vessels", "n_links") == [("1,2,3,4", 4, 3)]


def test_convoys_can_overlap_and_connect_through_non_members(spark):
    pairs = make_vessel_chains(spark, "123 4", "1234", "12934", "1234", "1 234", "23 4")
    convoys = gatherings.convoy_discovery(pairs)
    assert values(convoys, "members", f"start_s - {T0}", f"end_s - {T0}") == [
        ("1,2,3", 0, 180),
        ("1,2,3,4", 60, 180),
        ("2,3,4", 60, 240),
    ]


def test_candidate_intervals_of_growing_group_share_end_time(spark):
    members = spark.range(360).selectExpr(
        "60 * id AS minute_s", "explode(sequence(1L, id + 3)) AS mmsi", "1L AS group_id"
    )
    intervals = gatherings._candidate_intervals(
        materialize(gatherings._paths(members, 3)), 120
    )
    assert values(intervals.groupBy("end_s").count()) == [
        (359 * 60, sum(range(3, 361)))
    ]


def test_contact_tracing_uses_earliest_path_with_one_hop_per_batch(spark):
    edges = [
        (0, 1, 2),
        (0, 2, 3),
        (1, 2, 4),
        (2, 4, 5),
        (9, 1, 5),
        (3, 5, 6),
        (3, 4, 6),
        (1, 6, 7),
    ]
    encounters_df = make_df(
        spark, [make_encounter(*edge) for edge in edges], schemas.ENCOUNTER_SCHEMA
    )
    traced = contacts.contact_tracing(
        encounters_df, make_df(spark, [(1,), (99,)], "mmsi bigint")
    )
    assert values(
        traced, "mmsi", f"(reached_s - {T0}) / 1800", "via_mmsi", "from_source"
    ) == [
        (2, 0, 1, True),
        (4, 1, 2, False),
        (5, 2, 4, False),
        (6, 3, 4, False),
    ]


def test_low_weight_edge_does_not_merge_communities(spark):
    triangle_edges = [(1, 2), (2, 3), (1, 3), (4, 5), (5, 6), (4, 6)]
    rows = [
        make_encounter(batch, *pair) for pair in triangle_edges for batch in range(3)
    ] + [make_encounter(0, 3, 4)]
    communities = contacts.contact_communities(
        make_df(spark, rows, schemas.ENCOUNTER_SCHEMA)
    )
    assert values(communities) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 3),
        (5, 4, 3),
        (6, 4, 3),
    ]


def test_dark_period_counts_partners_before_and_after_gap(spark):
    track = [(1, offset_s, 0) for offset_s in (0, 1800, 1860)] + [(1, 3661, 1000)]
    reports = make_feed_df(spark, *track, (2, 0, 10), (3, 1800, 10), (4, 3661, 1010))
    dark_periods = approaches.dark_periods(
        fix_per_second(reports), find_close_pairs(reports)
    )
    assert values(dark_periods, f"start_s - {T0}", "round(moved_m)", "n_partners") == [
        (1860, 1000, 2)
    ]


def test_interpolation_detects_encounter_between_fixes(spark):
    reports = make_feed_df(
        spark, (1, 10, 0), (1, 110, 1000), (2, 10, 1040), (2, 110, 40)
    )
    encounters_df = encounters.interpolated_encounters(fix_per_second(reports))
    assert values(encounters_df, f"minute_s - {T0}", "mmsi1", "round(distance_m)") == [
        (60, 1, 40)
    ]


def test_fixes_match_across_minute_boundary_within_thirty_seconds(spark):
    reports = make_feed_df(spark, (1, 50, 0), (2, 70, 30), (2, 80, 20), (2, 81, 10))
    encounters_df = encounters.time_tolerant_encounters(fix_per_second(reports))
    assert values(
        encounters_df, "n_matches", f"first_s - {T0}", "round(min_distance_m)"
    ) == [(2, 50, 20)]


def test_predicts_close_pass_for_head_on_vessels(spark):
    reports = make_feed_df(
        spark, (1, 0, 0), (2, 0, 926, {"cog": 180}), (3, 0, -300, {"cog": 180})
    )
    passes = neighbours.predicted_close_passes(
        snapshot_per_minute(reports, ["sog", "cog"])
    )
    assert values(passes, "mmsi1", "mmsi2", "round(tcpa_s)", "round(cpa_m)") == [
        (1, 2, 180, 0)
    ]


def test_fragments_join_by_sequence_id_and_channel(spark):
    payload1 = encode(5, 1, name="ONE", draught_m=2.5)
    payload2 = encode(5, 2, name="TWO")
    fragments = [
        (payload1[:60], "2,1,1,A"),
        (payload2[:60], "2,1,2,A"),
        (payload1[60:], "2,2,1,A"),
    ]
    fragments += [(payload2[60:], "2,2,2,B"), (payload1[60:], "2,2,1,A")]
    lines = make_lines_df(
        spark, [sentence(payload, T0, framing) for payload, framing in fragments]
    )
    voyages = decoding.decode_voyage_messages(lines)
    assert values(voyages, "line_no", "mmsi", "name", "draught_m") == [
        (1, 1, "ONE", 2.5)
    ]


def test_audit_counts_valid_invalid_and_missing_checksums(spark):
    valid_sentence = sentence(encode(1, 1))
    lines = make_lines_df(
        spark,
        [
            valid_sentence,
            "!AB*03",
            "!AB*04",
            valid_sentence.replace(",A,", ",B,"),
            "!AB*3",
            "",
        ],
    )
    assert values(quality.checksum_audit(parse_sentences(lines))) == [
        ("a.txt", 2, 2, 2, 1)
    ]


def test_station_clock_offsets_use_exact_median(spark):
    midnight_payload = encode(4, 7, year=2024, month=1, day=1)
    lines = [sentence(midnight_payload, T0 + offset_s) for offset_s in (-1, 2, 5, 90)]
    offsets = quality.station_clock_offsets(
        make_lines_df(spark, [*lines, sentence(encode(4, 7))])
    )
    columns = "n_messages", "n_compared", "min_offset_s", "median_offset_s"
    assert values(offsets, *columns) == [(5, 4, -1, 3.5)]


def test_diagonally_adjacent_dense_cells_form_one_hotspot(spark):
    batches_by_cell = {
        (52.005, 4.015): range(3),
        (52.015, 4.005): range(3, 6),
        (52.025, 4.005): (6, 7, 7),
    }
    rows = [
        make_encounter(batch, 1, 2, lat=lat, lon=lon)
        for (lat, lon), batches in batches_by_cell.items()
        for batch in batches
    ]
    hotspots = history.encounter_hotspots(
        make_df(spark, rows, schemas.ENCOUNTER_SCHEMA)
    )
    assert values(hotspots, "cell_y", "cell_x", "n_cells", "n_meetings") == [
        (5200, 401, 2, 6)
    ]


def test_similar_routes_require_jaccard_index_of_at_least_half(spark):
    cells_by_mmsi = {1: range(6), 2: range(2, 8), 3: range(5, 11)}
    rows = [
        (mmsi, 52.005 + cell / 100, 4.005)
        for mmsi, cells in cells_by_mmsi.items()
        for cell in cells
    ]
    similar_pairs = routes.similar_routes(
        make_df(spark, rows, "mmsi bigint, lat double, lon double")
    )
    assert values(similar_pairs) == [(1, 2, 4, 0.5)]


def test_encounter_at_position_spike_is_flagged(spark):
    reports = make_feed_df(
        spark, (1, 0, 0), (1, 60, 90_000), (1, 120, 0), (2, 60, 90_010), (3, 0, 10)
    )
    encounters_df = encounters.find_encounters(snapshot_per_minute(reports))
    flagged = blind_spots.doubtful_encounters(encounters_df, fix_per_second(reports))
    assert values(flagged, "mmsi1", "mmsi2", "doubt") == [
        (1, 2, "spike"),
        (2, 1, "spike"),
    ]


def test_detects_visit_to_anchored_vessel(spark):
    anchored = [(1, offset_s, 0, {"sog": 0}) for offset_s in (0, 60, 120)]
    reports = make_feed_df(spark, *anchored, (2, 0, 500), (2, 60, 50), (2, 120, 20))
    visits = blind_spots.visits_to_stopped_vessels(fix_per_second(reports))
    assert values(visits, "mmsi", "visitor_mmsi", "n_minutes", "near_harbour") == [
        (1, 2, 2, False)
    ]


def test_feed_overlap_estimates_vessels_missed_by_both_feeds(spark):
    logged, delivered = (
        make_feed_df(spark, *((int(mmsi), 0, 0) for mmsi in mmsis))
        for mmsis in ("1123", "3456")
    )
    overlap = blind_spots.feed_overlap(logged, delivered).drop(
        "region", "batch_start_s"
    )
    assert values(overlap) == [(1, 2, 3, 3)]


def test_daily_activity_splits_track_segments_at_midnight(spark):
    track = [
        (1, -100, 0),
        (1, 300, 800, {"sog": 0}),
        (1, 400, 800),
        (1, 2 * 86400 + 7, 800),
    ]
    reports = make_feed_df(spark, *track, (2, 400, 810))
    encounters_df = encounters.find_encounters(snapshot_per_minute(reports))
    daily_stats = activity.daily_activity(
        fix_per_second(reports), encounters_df
    ).filter("mmsi = 1")
    columns = (
        "n_fixes",
        "moving_s",
        "still_s",
        "unknown_s",
        "round(sailed_m)",
        "n_encounters",
    )
    assert values(daily_stats, f"(day_s - {T0}) / 86400", *columns) == [
        (-1, 1, 100, 0, 0, 200, 0),
        (0, 2, 300, 100, 86000, 600, 1),
        (2, 1, 0, 0, 7, 0, 0),
    ]


def test_harbour_calls_count_at_sea_partners_in_previous_24_hours(spark):
    west_berth, east_berth = (
        {"lat": 50.005, "lon": lon, "sog": 0} for lon in (-4.035, -4.005)
    )
    moored = [(mmsi, 0, 0, west_berth) for mmsi in (1, 2, 3)] + [
        (mmsi, 1800, 0, east_berth) for mmsi in (1, 2, 3)
    ]
    at_sea = [
        (mmsi, offset_s, 10 * mmsi)
        for offset_s, partner in ((-86400, 4), (-600, 5), (-60, 5))
        for mmsi in (1, partner)
    ]
    in_harbour = [
        (mmsi, -30_000, 0, {"lat": 50.005 + mmsi / 10_000, "lon": -4.025})
        for mmsi in (1, 6)
    ]
    reports = make_feed_df(
        spark, *moored, (1, 3601, 0, east_berth), *at_sea, *in_harbour
    )
    calls = activity.harbour_calls(fix_per_second(reports), find_close_pairs(reports))
    assert values(calls.filter("mmsi != 3")) == [
        (1, T0, T0 + 1800, 5000, -404, 2, 2),
        (1, T0 + 3601, T0 + 3601, 5000, -404, 1, 1),
        (2, T0, T0 + 1800, 5000, -404, 2, 0),
    ]
