"""Tests for repartitioning logs by minute and selecting the windows used to plot tracks."""

from __future__ import annotations

import pytest

from nearwake.jobs import archive, maps
from nearwake.operators.encounters import snapshots_from_logs
from nearwake.sources.logs import read_logs
from tests.builders import T0, make_moving_line, sentence, values, write_logs


def make_unstamped_line(mmsi: int) -> str:
    return make_moving_line(T0, mmsi).removeprefix(str(T0))


def test_refiling_moves_late_lines_and_drops_only_duplicates(spark, tmp_path):
    fragment = sentence("000", framing="2,2,1,A", fill=2)
    files = {
        "a.txt": [
            make_unstamped_line(3),
            f"{T0 + 61}.5{make_unstamped_line(1)}",
            fragment,
            fragment,
            "",
        ],
        "b.txt": [
            f"{T0 + 70}{make_unstamped_line(1)}",
            make_unstamped_line(2),
            f"[{T0 + 5}]{make_unstamped_line(1)}",
        ],
    }
    result = archive.refile_logs_by_minute(
        spark, write_logs(tmp_path, files), f"{tmp_path}/[new]"
    )
    assert result.figures == {
        "n_lines": 8,
        "n_written": 5,
        "n_set_aside": 2,
        "n_echoes": 1,
    }
    assert values(result.rows) == [
        (f"{T0}.txt", 1, f"{T0 + 5} {make_unstamped_line(1)}"),
        (f"{T0 + 60}.txt", 1, f"{T0 + 61} {make_unstamped_line(1)}"),
        (f"{T0 + 60}.txt", 2, f"{T0 + 61} {fragment}"),
        (f"{T0 + 60}.txt", 3, f"{T0 + 61} {fragment}"),
        (f"{T0 + 60}.txt", 4, f"{T0 + 70} {make_unstamped_line(2)}"),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/?new?/set_aside")
    assert values(quarantined_df, "file", "line_no") == [("a.txt", 1), ("a.txt", 5)]


def test_refiling_preserves_snapshots_and_is_idempotent(spark, awkward_dir, tmp_path):
    source_path = f"{awkward_dir}/log_lines.parquet"
    refiled_path = f"{tmp_path}/once/logs"
    first_run = archive.refile_logs_by_minute(spark, source_path, f"{tmp_path}/once")
    second_run = archive.refile_logs_by_minute(spark, refiled_path, f"{tmp_path}/twice")
    assert values(second_run.rows) == values(first_run.rows)
    before, after = (
        values(snapshots_from_logs(read_logs(spark, path)))
        for path in (source_path, refiled_path)
    )
    assert before == after


@pytest.fixture
def half_hourly_logs(tmp_path):
    unstamped_lines = [
        make_unstamped_line(1),
        "!junk",
        make_unstamped_line(2),
        make_unstamped_line(1),
    ]
    files = {
        f"{n}.txt": [make_moving_line(T0 + 1800 * n, 9), *unstamped_lines]
        for n in range(1, 7)
    }
    return write_logs(tmp_path / "logs", files)


@pytest.mark.parametrize("window", [{"batch_label": 3}, {"batch_end_s": T0 + 4 * 1800}])
def test_downsampling_and_metrics_are_scoped_to_window(
    spark, half_hourly_logs, tmp_path, window
):
    output_path = str(tmp_path / "points")
    options = {"every": 2, "files_per_batch": 1, **window}
    result = maps.track_window(spark, half_hourly_logs, output_path, 1, 2, **options)
    expected_metrics = {
        "n_files": 3,
        "n_lines": 15,
        "n_decoded": 6,
        "decode_rate": 0.4,
        "n_points": 5,
    }
    assert result.figures == expected_metrics
    assert values(result.rows, "sample_no", "mmsi", f"(rx_s - {T0}) DIV 1800") == [
        (2, 1, 2),
        (4, 2, 2),
        (10, 1, 3),
        (12, 1, 4),
        (14, 2, 4),
    ]


def test_batch_label_prunes_input_to_neighbouring_files(
    spark, half_hourly_logs, tmp_path
):
    lines, _ = maps._read_label_with_neighbours(
        spark, half_hourly_logs, 1, files_per_batch=1
    )
    assert sorted(path[-5:] for path in lines.inputFiles()) == ["1.txt", "2.txt"]
    out_of_range = maps.track_window(
        spark, half_hourly_logs, str(tmp_path / "none"), 1, batch_label=900
    )
    assert (out_of_range.figures["n_lines"], out_of_range.figures["decode_rate"]) == (
        0,
        None,
    )
