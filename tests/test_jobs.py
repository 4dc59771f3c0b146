"""Tests for batch job outputs, metrics, idempotent reruns and failure recovery."""

from __future__ import annotations

import json
from contextlib import contextmanager

import pytest

from nearwake import cli, schemas
from nearwake.jobs import archive, detection, history, live, maps
from nearwake.sources import logs
from nearwake.sources.store import PartitionedTable
from nearwake.sources.versions import VersionedTable
from tests.builders import (
    T0,
    list_data_files,
    encode,
    make_df,
    make_lines_df,
    make_encounter,
    make_moving_line,
    make_report,
    make_reports_df,
    sentence,
    values,
    write_logs,
)

EXPECTED_COUNTS = {"n_lines": 19, "n_decoded": 15, "decode_rate": 15 / 19}


@contextmanager
def stopping_before(method: str, table_name: str, kind: type = PartitionedTable):
    """Inject a failure just before a job modifies the given table, and expect it to propagate."""
    original = getattr(kind, method)

    def fail_on_target_table(table, *args, **kwargs):
        if table.path.endswith(table_name):
            raise OSError("stopped")
        return original(table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(kind, method, fail_on_target_table)
        yield


def test_detection_respects_radius_and_batch_length(spark, known_logs, tmp_path):
    default_radius_df = detection.detect_encounters(
        spark, known_logs, str(tmp_path), batch_minutes=1
    ).rows
    assert values(default_radius_df, "batch_start_s") == [
        (T0,),
        (T0,),
        (T0 + 60,),
        (T0 + 60,),
    ]
    files_before = list_data_files(tmp_path)
    detection.detect_encounters(
        spark, known_logs, str(tmp_path), radius_m=40, batch_minutes=1
    )
    (unchanged_file,) = files_before & list_data_files(tmp_path)
    assert unchanged_file.startswith(f"batch_start_s={T0}/")
    assert len(list_data_files(tmp_path)) == 2


def test_empty_log_directory_yields_no_encounters(spark, tmp_path):
    result = detection.detect_encounters(spark, str(tmp_path), str(tmp_path / "out"))
    assert values(result.rows) == []


def test_file_batches_are_processed_independently(spark, tmp_path):
    files = {f"{n}.txt": [make_moving_line(T0, n, 10 * n)] for n in (1, 2, 3)}
    source = write_logs(tmp_path / "logs", files)
    result = detection.detect_encounters_by_file_batch(
        spark, source, f"{tmp_path}/out/flags", 2
    )
    assert values(result.rows, "batch_label", "mmsi1", "mmsi2") == [
        (2, 1, 2),
        (2, 2, 1),
    ]
    assert list_data_files(tmp_path / "out") == {
        "flags2/part-00000",
        "flags4/part-00000",
    }


def test_backfill_resumes_and_hides_uncommitted_batches(spark, tmp_path):
    unpaired = [make_report(0, 1, T0)]
    pairs = [
        make_report(n * 2 + mmsi, mmsi, T0 + 1800 * n, 10 * mmsi)
        for n in (1, 2, 3)
        for mmsi in (1, 2)
    ]
    reports_df = make_reports_df(spark, unpaired + pairs)
    store_path = str(tmp_path)
    assert (
        detection.backfill_encounters(spark, reports_df, store_path, 2).figures[
            "n_remaining"
        ]
        == 2
    )
    committed_files = list_data_files(tmp_path)

    with stopping_before("replace", "finished_batches"):
        detection.backfill_encounters(spark, reports_df, store_path)
    assert detection.Backfill(spark, store_path).encounters().count() == 2

    result = detection.backfill_encounters(
        spark, reports_df, store_path, batches_per_commit=1
    )
    assert result.figures == {"n_finished": 2, "n_remaining": 0}
    assert values(result.rows, "run_no") == [(1,)] * 2 + [(3,)] * 4
    assert committed_files <= list_data_files(tmp_path)


def test_late_reports_insert_update_and_delete_encounters(spark, tmp_path):
    def make_batch_report(batch_no, mmsi, north_m, file="b.txt"):
        return make_report(
            10 * batch_no + mmsi, mmsi, T0 + 1800 * batch_no, north_m, file=file
        )

    on_time = [make_batch_report(n, 1, 0) for n in range(4)] + [
        make_batch_report(n, 2, 50) for n in range(3)
    ]
    late_df = make_reports_df(
        spark,
        [
            make_batch_report(1, 2, 60, "a.txt"),
            make_batch_report(2, 2, 500, "a.txt"),
            make_batch_report(3, 2, 50),
        ],
    )
    live.merge_reports(spark, make_reports_df(spark, on_time), str(tmp_path))
    files_before = list_data_files(tmp_path / "encounters")

    def merge_late_reports():
        merged_df = live.merge_reports(spark, late_df, str(tmp_path)).rows.where(
            "mmsi1 = 1"
        )
        return [outcome for _, outcome in values(merged_df, "batch_start_s", "outcome")]

    assert merge_late_reports() == ["unchanged", "updated", "deleted", "inserted"]
    files_after = list_data_files(tmp_path / "encounters")
    written_partitions = sorted(
        path.split("/")[-2] for path in files_after - files_before
    )
    assert files_before < files_after and written_partitions == [
        f"batch_start_s={T0 + 1800 * n}" for n in (1, 2, 3)
    ]
    assert merge_late_reports() == ["unchanged"] * 3
    assert list_data_files(tmp_path / "encounters") == files_after


def test_snapshot_files_are_sorted_by_minute_and_region(spark, awkward_dir, tmp_path):
    detection.minute_snapshots(
        spark, f"{awkward_dir}/position_reports.parquet", str(tmp_path)
    )
    snapshots_df = spark.read.parquet(str(tmp_path)).select(
        "_metadata.file_path", "minute_s", "region"
    )
    snapshots_pdf = snapshots_df.toPandas()
    assert snapshots_pdf.groupby("minute_s").file_path.nunique().max() == 1
    for _, file_pdf in snapshots_pdf.groupby("file_path"):
        assert file_pdf.set_index(["minute_s", "region"]).index.is_monotonic_increasing


def test_screening_validates_schema_and_quarantines_rejected_reports(spark, tmp_path):
    reports_df = make_reports_df(
        spark,
        [make_report(1, 1, T0), make_report(2, None, T0), make_report(3, 1, T0, sog=0)],
    )
    with pytest.raises(schemas.SchemaMismatchError):
        detection.screen_reports(spark, reports_df.drop("sog"), f"{tmp_path}/out")
    detection.screen_reports(spark, reports_df, f"{tmp_path}/out")
    valid_df = spark.read.parquet(f"{tmp_path}/out/part=kept/batch_start_s={T0}")
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/part=quarantine")
    assert values(valid_df, "line_no", "lat") == [(1, 52)]
    assert values(quarantine_df, "line_no", "verdict") == [
        (2, "no_mmsi"),
        (3, "not_moving"),
    ]


def test_decoding_appends_json_and_reports_decode_rate(spark, known_logs, tmp_path):
    for _ in range(2):
        result = archive.decode_archive(spark, known_logs, str(tmp_path), "json")
    assert result.figures == EXPECTED_COUNTS
    output_text = "".join(
        (tmp_path / path).read_text() for path in list_data_files(tmp_path)
    )
    assert [json.loads(line)["mmsi"] for line in output_text.splitlines()].count(
        477553000
    ) == 2


def test_retrying_failed_load_does_not_duplicate_rows(spark, tmp_path):
    source = write_logs(
        tmp_path / "logs", {"m[2].txt": [make_moving_line(T0, 2)], "m3.txt": ["junk"]}
    )
    store_path = str(tmp_path / "store")
    archive.append_new_logs(spark, source, store_path)
    write_logs(tmp_path / "logs", {"m1.txt": [make_moving_line(T0, 1)] * 2})
    with stopping_before("replace", "loaded_files"):
        archive.append_new_logs(spark, source, store_path)
    assert archive.MessageStore(spark, store_path).messages().count() == 1

    assert archive.append_new_logs(spark, source, store_path).figures == {
        "n_new_files": 1,
        "run_no": 2,
    }
    rerun = archive.append_new_logs(spark, source, store_path)
    assert rerun.figures == {"n_new_files": 0}
    assert values(rerun.rows) == [
        ("m1.txt", 2, 2, 2, T0, T0),
        ("m3.txt", 1, 1, 0, None, None),
        ("m[2].txt", 1, 1, 1, T0, T0),
    ]


def test_new_logs_exceeding_scan_limit_load_in_multiple_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(logs, "FILES_PER_SCAN", 2)
    source = write_logs(
        tmp_path / "logs", {f"{n}.txt": [make_moving_line(T0, n)] for n in range(3)}
    )
    loaded_df = archive.append_new_logs(spark, source, str(tmp_path / "store")).rows
    assert values(loaded_df, "run_no", "n_messages") == [(1, 1), (1, 1), (2, 1)]


def test_stale_and_blank_values_do_not_overwrite_vessel_register(spark, tmp_path):
    def upsert_messages(file, *messages):
        lines = (
            sentence(encode(24, 1, **fields), T0 + offset_s)
            for offset_s, fields in messages
        )
        return archive.upsert_vessel_register(
            spark, make_lines_df(spark, lines, file), str(tmp_path)
        )

    upsert_messages(
        "a.txt",
        (50, {"part_no": 0, "name": "NEW"}),
        (50, {"part_no": 1, "ship_type": 30}),
    )
    result = upsert_messages(
        "b.txt",
        (10, {"part_no": 0, "name": "OLD"}),
        (20, {"part_no": 1, "ship_type": 70, "callsign": "XX1"}),
        (90, {"part_no": 0, "name": ""}),
    )
    assert values(result.rows) == [(1, "NEW", "XX1", 30, 2, T0 + 10, T0 + 90)]


def test_rejected_lines_are_counted_by_reason(spark, known_logs, tmp_path):
    result = archive.quarantine_rejected_lines(spark, known_logs, str(tmp_path / "out"))
    reasons = ("wrong_length", "nonzero_fill", "empty_line", "few_fields")
    assert result.figures == dict.fromkeys(reasons, 1)


def test_layer_reports_point_count_and_does_not_overwrite_by_default(
    spark, known_logs, tmp_path
):
    output = str(tmp_path / "layer")
    result = maps.observation_layer(spark, known_logs, output)
    assert result.figures == EXPECTED_COUNTS | {"n_points": 13}
    with pytest.raises(Exception, match="already exists"):
        maps.observation_layer(spark, known_logs, output)


@pytest.fixture
def flag_folders(tmp_path):
    record = "Row(time=1704067200L, y=-5e-05, x=4.0, mmsi1=1L, mmsi2=2L, distance=1.5)"
    files = {
        "flags30/part-00000": [record, "junk", record.replace("4.0", "0.0")],
        "flags90/part-00000": [record],
        "flags90/_temporary/part-00000": [record],
        "flags1470/part-00000": [record],
    }
    return write_logs(tmp_path / "archive", files)


def test_encounter_layer_skips_missing_batches_and_malformed_lines(
    spark, flag_folders, tmp_path
):
    result = maps.encounter_layer(spark, flag_folders, str(tmp_path / "layer"))
    assert result.figures == {"n_lines": 4, "n_parsed": 3, "n_points": 2}
    assert values(result.rows, "batch_label", "lat") == [(30, -5e-05), (90, -5e-05)]


def test_parse_rate_is_cumulative_by_batch_label(spark, flag_folders, tmp_path):
    result = maps.encounter_file_parse_rate(
        spark, flag_folders, f"{tmp_path}/out", last_label=1470
    )
    assert values(result.rows.drop("file")) == [
        (30, 3, 2, 1, 3, 2, 1, 2 / 3),
        (90, 1, 1, 1, 4, 3, 2, 3 / 4),
        (1470, 1, 1, 1, 5, 4, 3, 4 / 5),
    ]


def test_downsampled_layer_is_built_from_detection_text_output(spark, tmp_path):
    lines = [
        make_moving_line(T0 + offset_s, mmsi, 10 * mmsi)
        for offset_s in (3600, 5400)
        for mmsi in (3, 2, 1)
    ]
    source = write_logs(
        tmp_path / "logs", {"a.txt": [make_moving_line(T0 + 99, 9), *lines]}
    )
    detection.detect_encounters(
        spark, source, f"{tmp_path}/text/flags", format="row_text"
    )
    layer = maps.encounter_layer(
        spark, f"{tmp_path}/text", f"{tmp_path}/layer", every=2
    )
    assert layer.figures == {"n_lines": 12, "n_parsed": 12, "n_points": 6}
    assert values(layer.rows, "batch_label", "mmsi1", "mmsi2") == [
        (label, *pair) for label in (90, 120) for pair in ((1, 3), (2, 3), (3, 2))
    ]
    output_dirs = f"{tmp_path}/more_text", f"{tmp_path}/more_layer"
    chained_df = maps.detect_and_map_encounters(
        spark, source, *output_dirs, T0 - 86400, every=5
    ).rows
    assert values(chained_df, "sample_no", "batch_label", "mmsi1") == [
        (5, 1530, 3),
        (10, 1560, 2),
    ]
    rerun_df = maps.detect_and_map_encounters(
        spark, source, *output_dirs, mode="overwrite"
    ).rows
    assert set(values(rerun_df, "batch_label")) == {(90,), (120,)}


def test_downsampled_tracks_forward_fill_timestamps_from_skipped_lines(spark, tmp_path):
    line_without_timestamp = make_moving_line(T0, 1).removeprefix(str(T0))
    files = {
        f"{n}.txt": [make_moving_line(T0 + n, 1), line_without_timestamp]
        for n in range(1, 6)
    }
    source = write_logs(tmp_path / "logs", files)
    output = str(tmp_path / "tracks")
    result = maps.tracks_by_batch_label(
        spark, source, output, 3, 1, every=2, files_per_batch=1
    )
    assert values(result.rows, "sample_no", "line_no", f"rx_s - {T0}") == [
        (2, 2, 2),
        (4, 2, 3),
        (6, 2, 4),
    ]


def test_text_import_quarantines_unparseable_lines(spark, flag_folders, tmp_path):
    imported_df = history.import_flag_files(
        spark, flag_folders, str(tmp_path / "out")
    ).rows
    assert values(imported_df, "batch_label", "line_no") == [
        (30, 1),
        (30, 3),
        (90, 1),
        (1470, 1),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert values(quarantine_df, "line_no", "line") == [(2, "junk")]


def test_text_export_counts_skipped_rows(spark, tmp_path):
    encounters_df = make_df(
        spark,
        [make_encounter(0, 1, 2, lon=None), make_encounter(2, 1, 2)],
        schemas.ENCOUNTER_SCHEMA,
    )
    result = history.export_encounter_text(spark, encounters_df, f"{tmp_path}/day")
    assert result.figures == {"origin_s": T0, "n_left_out": 1}
    assert list_data_files(tmp_path) == {"day90/part-00000"}


def test_pair_history_upsert_is_idempotent(spark, tmp_path):
    def upsert(*rows):
        encounters_df = make_df(spark, rows, schemas.ENCOUNTER_SCHEMA)
        merged_df = history.upsert_pair_history(
            spark, encounters_df, str(tmp_path)
        ).rows
        return values(merged_df, "mmsi1", "n_batches", "outcome")

    upsert(make_encounter(0, 1, 2), make_encounter(0, 3, 4))
    updates = [
        make_encounter(1, 2, 1),
        make_encounter(0, 4, 3),
        make_encounter(1, 5, 6),
        make_encounter(1, 7, 7),
    ]
    with stopping_before("commit", "pairs", VersionedTable):
        upsert(*updates)
    assert upsert(*updates) == [
        (1, 2, "updated"),
        (3, 1, "unchanged"),
        (5, 1, "inserted"),
    ]
    assert upsert(*updates) == [
        (1, 2, "unchanged"),
        (3, 1, "unchanged"),
        (5, 1, "unchanged"),
    ]


def test_pair_history_upsert_prunes_partitions_for_other_days(spark, tmp_path):
    def upsert(batch_no):
        encounters_df = make_df(
            spark, [make_encounter(batch_no, 1, 2)], schemas.ENCOUNTER_SCHEMA
        )
        return values(
            history.upsert_pair_history(spark, encounters_df, str(tmp_path)).rows
        )

    upsert(0)
    for path in list_data_files(tmp_path / "meetings"):
        (tmp_path / "meetings" / path).write_text("damaged on purpose")
    assert upsert(48) == [(1, 2, 2, T0, T0 + 86400, "updated")]


def test_incremental_loads_update_vessel_sketches(spark, tmp_path):
    for load_no, vessels in ((1, range(10)), (2, range(5, 20)), (2, range(5, 20))):
        reports_df = make_reports_df(spark, [make_report(n, n, T0) for n in vessels])
        counts_df = history.count_vessels(
            spark, reports_df, str(tmp_path), load_no
        ).rows
    assert values(counts_df, "n_reports", "approx_vessels") == [(25, 20)] * 4


def test_cli_runs_job_and_prints_metrics(spark, known_logs, tmp_path, capsys):
    pair_args = [
        "--mmsi1",
        "244000001",
        "--mmsi2",
        "244000002",
        "--batch-end-s",
        str(T0 + 1800),
    ]
    cli.main(["vessel-tracks", known_logs, str(tmp_path / "tracks"), *pair_args], spark)
    assert json.loads(capsys.readouterr().out) == EXPECTED_COUNTS | {"n_points": 5}


def test_cli_runs_queries_by_name(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        ["query", "decode_summary", awkward_dir, "--output", str(tmp_path / "out")],
        spark,
    )
    assert json.loads(capsys.readouterr().out) == {"n_rows": 1}
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", awkward_dir], spark)


def test_cli_saves_and_applies_model(spark, awkward_dir, tmp_path):
    encounters_path = f"{awkward_dir}/saved_encounters.parquet"
    model_path = str(tmp_path / "model")
    for command in ("learn", "score"):
        cli.main(
            [command, "centres", encounters_path, model_path, str(tmp_path / command)],
            spark,
        )
    centres_df, assigned_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("learn", "score")
    )
    assert set(values(assigned_df, "centre_no")) == set(values(centres_df, "centre_no"))
