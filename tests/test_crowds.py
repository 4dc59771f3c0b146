"""Tests that every detection job can split a spatial hotspot and still match brute force."""

from __future__ import annotations

from itertools import permutations

import pytest

from nearwake import schemas
from nearwake.jobs import detection, live
from nearwake.operators import proximity
from nearwake.streaming.encounters import stream_encounters
from nearwake.streaming.replay import replay
from tests.builders import (
    T0,
    make_df,
    make_moving_line,
    make_report,
    make_reports_df,
    values,
)

# Vessels along a north-south line, two per position.
NORTH_M = {mmsi: 13 * (mmsi // 2) for mmsi in range(1, 41)}


def reports(spark):
    return make_reports_df(
        spark, [make_report(mmsi, mmsi, T0, north) for mmsi, north in NORTH_M.items()]
    )


def by_file_batch(spark, folder):
    rows = [
        ("a.txt", mmsi, make_moving_line(T0, mmsi, north))
        for mmsi, north in NORTH_M.items()
    ]
    lines = make_df(spark, rows, schemas.LINE_SCHEMA)
    return detection.detect_encounters_by_file_batch(
        spark, lines, folder, split_crowds=True
    ).rows


def by_backfill(spark, folder):
    return detection.backfill_encounters(
        spark, reports(spark), folder, split_crowds=True
    ).rows


def by_merge(spark, folder):
    return live.merge_reports(spark, reports(spark), folder, split_crowds=True).rows


def by_stream(spark, _):
    output = replay([reports(spark)], stream_encounters, split_crowds=True)
    return live.LiveEncounters(spark, output).read()


@pytest.mark.parametrize("detect", [by_file_batch, by_backfill, by_merge, by_stream])
def test_hotspot_ranking_is_partitioned_by_strip(
    spark, tmp_path, monkeypatch, written_plans, detect
):
    monkeypatch.setattr(proximity, "CROWDED_CUBE_SIZE", 5)
    expected_pairs = [
        (a, b)
        for a, b in permutations(NORTH_M, 2)
        if 0 < abs(NORTH_M[a] - NORTH_M[b]) < 100
    ]
    assert (
        values(detect(spark, str(tmp_path / "flags")), "mmsi1", "mmsi2")
        == expected_pairs
    )
    assert any("_strip" in plan for plan in written_plans)
