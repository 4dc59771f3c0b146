"""Tests for timestamping and numbering lines in track windows with bounded partition sizes."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake import schemas
from nearwake.operators import outline, sentences, windows
from nearwake.workspace import ScratchSpace
from tests.builders import T0, make_df, make_lines_df, make_moving_line, values

LINES_PER_TASK = 100


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(sentences, "LINES_PER_BLOCK", 5)
    monkeypatch.setattr(outline, "LINES_PER_TASK", LINES_PER_TASK)


def max_partition_rows(df: DataFrame) -> int:
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    return max(Counter(row.task for row in rows).values())


@pytest.mark.parametrize("n_lines", [1000, 4000])
def test_timestamping_keeps_partition_size_bounded_as_log_grows(
    spark, small_tasks, n_lines
):
    lines_df = make_lines_df(spark, [make_moving_line(T0, 1), "!junk"] * (n_lines // 2))
    with ScratchSpace() as scratch:
        timestamped_df = outline.LineMetadata(lines_df, None, scratch).timed()
        assert values(timestamped_df, "rx_s") == [(T0,)] * n_lines
        assert max_partition_rows(timestamped_df) <= 2 * LINES_PER_TASK


@pytest.mark.parametrize("n_lines", [1000, 4000])
def test_numbering_keeps_partition_size_bounded_as_window_grows(
    spark, small_tasks, n_lines
):
    lines_df = spark.range(n_lines).selectExpr(
        "'a.txt' AS file", "id AS line_no", "30L AS window_id"
    )
    numbered_df = windows.number_in_windows(sentences.with_line_block(lines_df))
    assert values(numbered_df, "line_no", "sample_no") == [
        (n, n + 1) for n in range(n_lines)
    ]
    assert max_partition_rows(numbered_df) <= 2 * LINES_PER_TASK


def test_lines_are_not_shuffled_once_per_window(spark, written_plans):
    log_rows = [(f"{n}.txt", 1, make_moving_line(T0 + 1800 * n, 1)) for n in range(3)]
    requests = [(1, 1, None, T0 + 1800), (2, 2, None, T0 + 3600)]
    input_dfs = make_df(spark, log_rows, schemas.LINE_SCHEMA), make_df(
        spark, requests, schemas.TRACK_REQUEST_SCHEMA
    )
    counts_df = windows.track_window_counts(
        *input_dfs, intervals=[1], files_per_batch=1
    )
    assert values(counts_df, "chosen_by", "window_id", "n_lines", "n_points") == [
        ("label", 1, 2, 2),
        ("label", 2, 3, 3),
        ("label", 3, 2, 2),
        ("time", T0 + 1800, 2, 2),
        ("time", T0 + 3600, 3, 0),
    ]
    shuffles = re.findall(r"\) Exchange\nInput .*", "".join(written_plans))
    line_shuffles = [shuffle for shuffle in shuffles if "line_no#" in shuffle]
    assert line_shuffles and not any(
        re.search("window_id|batch_end_s", shuffle) for shuffle in line_shuffles
    )


@pytest.mark.parametrize(
    ("holds", "range_of"),
    [
        ("rx_s >= window_id AND rx_s < window_id + 9", "rx_s"),
        ("window_id % 3 != int(file)", None),
    ],
)
def test_overlapping_window_numbering_matches_row_number(
    spark, small_tasks, holds, range_of
):
    rows = [
        (str(n % 3), n * n // 50 + n, None if n % 7 == 0 else n * 11 % 23)
        for n in range(120)
    ]
    duplicate_rows = rows[10:20]
    null_line_no_rows = [("1", None, 8)]
    schema = "file string, line_no bigint, rx_s bigint"
    lines_df = sentences.with_line_block(
        make_df(spark, duplicate_rows + rows[::-1] + null_line_no_rows, schema)
    )
    windowed_df = lines_df.selectExpr(
        "*", "explode(array(0, 1, 2, 7, 11, 99)) AS window_id"
    ).filter(holds)
    row_number_expr = (
        "row_number() OVER (PARTITION BY window_id ORDER BY file, line_no)"
    )
    expected = values(windowed_df, "*", row_number_expr)
    assert (
        values(windows.number_in_windows(windowed_df, lines_df, range_of)) == expected
    )
    assert values(windows.number_in_windows(windowed_df)) == expected
