"""Check physical plans for scalability regressions."""

from __future__ import annotations

import re

import pytest

from nearwake.operators import decoding, encounters, layers
from nearwake.plans import inputs
from nearwake.plans.catalog import QUERIES
from nearwake.sources import text as text_files
from nearwake.sources.logs import read_logs
from tests.comparing import shuffled_columns

# The JVM does not JIT-compile larger methods, which makes decoding several times slower.
MAX_JIT_METHOD_BYTES = 8000


def test_detection_stays_in_jvm_and_decodes_once(cluster, sample_dir, plan):
    plan_text = plan(
        encounters.detect_encounters(inputs.log_lines(cluster, sample_dir))
    )
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition|SortAggregate", plan_text
    )
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plan_text) == ["file"]
    assert plan_text.count("split(line") == 1
    shuffle_keys = [
        re.sub(r"#\w+", "", key)
        for key in re.findall(r"hashpartitioning\((.*), 8\)", plan_text)
    ]
    row_keys = [
        "batch_start_s, mmsi1, mmsi2",
        "_cube, minute_s, _slice",
        "_cube, minute_s",
        "minute_s, mmsi",
        "file, line_block",
    ]
    block_summary_keys = ["file, line_block", "file", "file, line_block"]
    assert shuffle_keys == row_keys + block_summary_keys


def test_small_text_logs_are_timestamped_without_shuffle(spark, known_logs, plan):
    messages_df = decoding.decode_archive(read_logs(spark, known_logs))
    assert len(messages_df.collect()) == 15
    assert "Exchange" not in plan(messages_df).partition("Initial Plan")[0]


def test_observation_layer_has_no_shuffle(cluster, sample_dir, plan):
    assert "Exchange" not in plan(
        layers.observation_layer(inputs.log_lines(cluster, sample_dir))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(
    cluster, sample_dir, written_plans
):
    QUERIES["proximity_pairs"](cluster, sample_dir)
    (scan,) = re.findall("PushedFilters.*\nReadSchema.*", written_plans[0])
    assert "GreaterThan(sog,0.0)" in scan and "LessThan(lat,90.0)" in scan
    assert "nav_status" not in scan and "cog" not in scan


@pytest.mark.parametrize("job", [encounters.detect_encounters, decoding.decode_archive])
def test_raw_lines_from_table_are_not_shuffled(cluster, sample_dir, plan, job):
    columns = shuffled_columns(
        plan(job(inputs.log_lines(cluster, sample_dir)), "formatted")
    )
    assert "payload" in columns and "line" not in columns


def test_large_text_logs_are_timestamped_without_shuffling_raw_lines(
    cluster, known_logs, plan, written_plans, monkeypatch
):
    monkeypatch.setattr(text_files, "MAX_WHOLE_FILE_BYTES", 0)
    messages_df = decoding.decode_archive(read_logs(cluster, known_logs))
    assert len(messages_df.collect()) == 15
    assert not shuffled_columns(plan(messages_df, "formatted"))
    assert {"split"} == {"split", "line"} & shuffled_columns(*written_plans)


def test_snapshots_are_selected_without_sorting(cluster, sample_dir, plan):
    plan_text = plan(QUERIES["snapshot_per_minute"](cluster, sample_dir))
    assert plan_text.count("HashAggregate") == 2 and "Sort" not in plan_text


def test_funnel_reuses_snapshot_exchange_and_avoids_sort_aggregate(
    cluster, sample_dir, plan
):
    plan_text = plan(QUERIES["stage_funnel"](cluster, sample_dir))
    assert "SortAggregate" not in plan_text
    assert re.search(
        r"ReusedExchange .* hashpartitioning\(minute_s#\w+, mmsi#", plan_text
    )


@pytest.mark.parametrize(
    "name", ["resume_encounter_run", "detect_encounters_by_file_batch"]
)
def test_batch_jobs_select_snapshots_without_sorting(
    cluster, sample_dir, written_plans, name
):
    QUERIES[name](cluster, sample_dir)
    detection_plans = [plan_text for plan_text in written_plans if "_cube" in plan_text]
    assert detection_plans and not any(
        "SortAggregate" in plan_text for plan_text in detection_plans
    )


def test_request_join_key_includes_time_bucket(cluster, sample_dir, plan):
    plan_text = plan(QUERIES["slice_around_batch"](cluster, sample_dir))
    assert re.search(r"Join \[mmsi#\w+, _slot#", plan_text)


def test_top_n_applies_partial_limit_before_shuffle(cluster, sample_dir, plan):
    plan_text = plan(QUERIES["top_vessels_per_region"](cluster, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan_text)


@pytest.mark.parametrize(
    "name", ["track_segments", "vessel_stops", "region_encounter_rates"]
)
def test_reused_table_is_scanned_once(cluster, sample_dir, plan, name):
    assert plan(QUERIES[name](cluster, sample_dir)).count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    [
        "stage_funnel",
        "decode_summary",
        "extract_reports",
        "message_type_mix",
        "decode_positions",
        "predicted_close_passes",
    ],
)
def test_generated_methods_fit_jit_size_limit(cluster, sample_dir, plan, name):
    code = plan(QUERIES[name](cluster, sample_dir), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        <= MAX_JIT_METHOD_BYTES
    )
