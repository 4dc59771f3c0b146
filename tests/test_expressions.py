"""Check column expressions against hand-computed values."""

from __future__ import annotations

import pytest

from nearwake.functions import clock, geo, motion
from nearwake.operators.layers import project_mercator
from tests.builders import make_df, values


def evaluate(spark, column, schema, rows):
    return [row[0] for row in make_df(spark, rows, schema).select(column).collect()]


def test_boundary_position_maps_to_region_farther_from_zero(spark):
    regions = {
        (0.1, 0.1): 1019,
        (-0.1, -0.1): 918,
        (10, 20): 1121,
        (-10, -20): 816,
        (-9.999, -19.999): 917,
        (-89.9, -179.9): 101,
        (89.9, 179.9): 1836,
    }
    assert evaluate(spark, geo.region(), "lat double, lon double", regions) == [
        *regions.values()
    ]


def test_distance_matches_known_values(spark):
    expected_m = {
        (10, 10, 11, 10): 111229.833,
        (52, 4, 52.000899, 4): 99.996,
        (10, 179.9997, 10, -179.9997): 65.724,
        (89.9997, 10, 89.9997, -170): 66.738,
        (0, 0, 0, 180): 20021369.981,
        (52, 4, 52, 4): 0,
        (52, 4, None, 4): None,
    }
    schema = "a double, b double, c double, d double"
    actual_m = evaluate(spark, geo.distance_m(*"abcd"), schema, expected_m)
    assert actual_m == pytest.approx([*expected_m.values()], abs=1e-3)


def test_mercator_projection_has_corner_origin_and_inclusive_bounds(spark):
    positions = [
        (-80, -180),
        (52, 4),
        (80.001, 4),
        (52, 181),
        (0, 4),
        (52, 0),
        (None, 4),
    ]
    corner, point = values(
        project_mercator(make_df(spark, positions, "lat double, lon double"))
    )
    assert corner == (-80, -180, 0, 0)
    assert point == pytest.approx((52, 4, 19225976.52, 20968140.79), abs=0.01)


def test_timestamps_of_any_precision_parse_to_same_second(spark):
    valid = [
        "1704067205",
        "1704067205.000001",
        "1704067205999",
        "[1704067205.5]",
        "001704067205;",
    ]
    invalid = ["170406720", "0170406720", "clock?", "１７０４０６７２０５", "", None]
    timestamps = [[timestamp] for timestamp in valid + invalid]
    seconds = evaluate(
        spark, clock.parse_receive_time("stamp"), "stamp string", timestamps
    )
    assert seconds == [1704067205] * len(valid) + [None] * len(invalid)


def test_floor_to_period_rounds_down_before_and_after_origin(spark):
    times = [[-51], [9], [10], [69], [70]]
    starts = evaluate(spark, clock.floor_to_period("t", 60, 10), "t bigint", times)
    assert starts == [-110, -50, 10, 10, 70]
    with pytest.raises(ValueError):
        clock.floor_to_period("t", 0)


def test_course_difference_returns_smaller_angle(spark):
    courses = [(359, 1), (90, 270), (10, 10), (360, 1), (-1, 1), (None, 1)]
    angles = evaluate(
        spark, motion.course_difference("a", "b"), "a double, b double", courses
    )
    assert angles == [2, 180, 0, None, None, None]


def test_longitudes_wrap_at_antimeridian(spark):
    angles = [[180], [-180], [181], [-181], [4.1]]
    wrapped = evaluate(spark, geo.wrap_degrees("a"), "a double", angles)
    assert wrapped == [-180, -180, -179, 179, 4.1]
