from __future__ import annotations

import random
from pathlib import Path

import pytest

from nearwake import schemas, workspace
from nearwake.operators.sentences import carry_forward_stamp
from nearwake.sources import logs, records, store, text
from nearwake.sources.encounters import (
    encounter_table,
    scan_encounters,
    write_encounters,
)
from nearwake.sources.store import KeyedTable, PartitionedTable
from tests.awkward import MALFORMED_LINES
from tests.builders import (
    T0,
    list_data_files,
    make_df,
    make_encounter,
    make_moving_line,
    values,
    write_logs,
)

PARTITIONED_SCHEMA = "v bigint, p bigint"


@pytest.fixture(params=["whole files", "splits"])
def reader(request, spark, monkeypatch):
    """Return a session that reads text either as whole files or as input splits."""
    session = spark.newSession()
    if request.param == "splits":
        monkeypatch.setattr(text, "MAX_WHOLE_FILE_BYTES", 0)
        session.conf.set("spark.sql.files.maxPartitionBytes", "9000")
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


def test_scan_handles_mixed_line_endings_and_special_file_names(reader, tmp_path):
    # Synthetic files covering every line ending style and an invalid UTF-8 byte.
    (tmp_path / "a b+c%20é.txt").write_bytes(
        b"\xef\xbb\xbfone\r\n\r\nthree\rfo\xffur\n\n"
    )
    (tmp_path / "open.txt").write_bytes(b"\nlast")
    write_logs(
        tmp_path,
        {"empty.txt": [], "blank.txt": [""], "x.TXT": ["x"], "old/y.txt": ["y"]},
    )
    first_file_lines = ["one", "", "three", "fo\ufffdur", ""]
    assert values(logs.scan_raw_logs(reader, str(tmp_path))) == [
        *(("a b+c%20é.txt", n, line) for n, line in enumerate(first_file_lines, 1)),
        ("blank.txt", 1, ""),
        ("open.txt", 1, ""),
        ("open.txt", 2, "last"),
    ]


def test_line_order_and_timestamps_are_preserved_in_both_read_modes(reader, tmp_path):
    rng = random.Random(5)
    sample_lines = [
        *MALFORMED_LINES,
        *["!AIVDM"] * 30,
        *(make_moving_line(T0 + n, 1) for n in range(10)),
    ]
    files = {
        f"{n}.txt": rng.choices(sample_lines, k=size)
        for n, size in enumerate([1, 2, 30, 900])
    }
    rows = [(file, n, line) for file in files for n, line in enumerate(files[file], 1)]
    columns = ["file", "line_no", "line", "stamp", "rx_s"]
    expected = values(
        carry_forward_stamp(make_df(reader, rows, schemas.LINE_SCHEMA)), *columns
    )
    assert (
        values(logs.read_logs(reader, write_logs(tmp_path, files)), *columns)
        == expected
    )


@pytest.mark.parametrize("format", ["parquet", "row_text"])
def test_write_encounters_overwrites_only_incoming_batches(spark, tmp_path, format):
    path = str(tmp_path / "out [1]")
    initial_rows = [
        make_encounter(0, 1, 2),
        make_encounter(1, 1, 2),
        make_encounter(1, 2, 1),
    ]
    new_rows = [
        make_encounter(1, 3, 4, lat=-5e-05, distance_m=0.1 + 0.2),
        make_encounter(2, 5, 6),
    ]
    for rows in (initial_rows, new_rows, []):
        write_encounters(
            make_df(spark, rows, schemas.ENCOUNTER_SCHEMA), path, format, origin_s=T0
        )
    expected = values(
        make_df(spark, [initial_rows[0], *new_rows], schemas.ENCOUNTER_SCHEMA)
    )
    assert values(scan_encounters(spark, path, format, origin_s=T0)) == expected
    filtered_df = scan_encounters(
        spark, path, format, [T0 + 1800, T0 + 9000], origin_s=T0
    )
    assert values(filtered_df) == expected[1:2]
    assert len(list_data_files(tmp_path)) == 3


def test_text_batches_use_legacy_layout(spark, tmp_path):
    df = make_df(
        spark,
        [make_encounter(0, 1, 2), make_encounter(0, 3, 4, lat=None)],
        schemas.ENCOUNTER_SCHEMA,
    )
    write_logs(
        tmp_path, {"flags60/part-00000": ["stale"], "flags60/notes": ["keep me"]}
    )
    labelled_df = df.selectExpr("*", "30 AS batch_label")
    records.write_records(labelled_df, f"{tmp_path}/flags", [30, 60, 90])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "flags30",
        "flags60",
        "flags90",
    ]
    assert [(tmp_path / f"flags{n}/part-00000").read_text() for n in (30, 60, 90)] == [
        "Row(time=1704067200, y=52.0, x=4.0, mmsi1=1, mmsi2=2, distance=50.0)\n",
        "",
        "",
    ]
    assert (tmp_path / "flags60/notes").exists()


def test_negative_zero_and_large_batch_labels_round_trip(spark, tmp_path):
    df = make_df(
        spark,
        [make_encounter(n, 1, 2) for n in (-2, -1, 10**9)],
        schemas.ENCOUNTER_SCHEMA,
    )
    write_encounters(df, f"{tmp_path}/flags", "row_text", T0)
    assert {path.name for path in tmp_path.iterdir()} == {
        "flags-30",
        "flags0",
        "flags30000000030",
    }
    reloaded_df = scan_encounters(spark, f"{tmp_path}/flags", "row_text", origin_s=T0)
    assert values(reloaded_df) == values(df)


def test_large_live_table_batch_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    single_row_df = make_df(
        session, [make_encounter(0, 1, 2)], schemas.ENCOUNTER_SCHEMA
    )
    large_batch_df = single_row_df.selectExpr(
        "* EXCEPT (mmsi2)", "explode(sequence(2L, 20000)) AS mmsi2"
    )
    encounter_table(session, str(tmp_path)).replace(
        workspace.materialize(large_batch_df.repartition(4))
    )
    assert len(list_data_files(tmp_path)) > 1


def test_replace_clears_listed_partitions_without_new_rows(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "t"), PARTITIONED_SCHEMA, ["p"])
    assert values(table.read()) == []
    table.append(make_df(spark, [(1, -1), (2, 0), (3, 1)], PARTITIONED_SCHEMA))
    table.replace(make_df(spark, [(4, 1)], PARTITIONED_SCHEMA), [0, 1, 2])
    assert values(table.read()) == [(1, -1), (4, 1)]
    assert values(spark.read.parquet(table.path)) == [(1, -1), (4, 1)]


def test_recover_completes_interrupted_rewrite(spark, tmp_path, monkeypatch):
    table = PartitionedTable(spark, str(tmp_path), PARTITIONED_SCHEMA, ["p"])
    table.append(make_df(spark, [(1, 0), (2, 1)], PARTITIONED_SCHEMA))
    original_replace = PartitionedTable.replace

    def clear_partitions_and_fail(self, rows, partitions):
        original_replace(self, rows.limit(0), partitions)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "replace", clear_partitions_and_fail)
        table.rewrite(table.read().selectExpr("v * 10 AS v", "p + 1 AS p"), [0, 1])
    assert values(table.read()) == []
    table.recover()
    assert values(table.read()) == [(10, 1), (20, 2)]


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PARTITIONED_SCHEMA, ["p"], buckets=4)
    table.upsert(make_df(spark, [(0, key) for key in range(40)], PARTITIONED_SCHEMA))
    files_before = list_data_files(tmp_path)
    table.upsert(make_df(spark, [(1, 7)], PARTITIONED_SCHEMA))
    assert values(table.read(), "p", "v") == [(key, int(key == 7)) for key in range(40)]
    assert len(files_before & list_data_files(tmp_path)) == 3


def test_bucket_count_is_fixed_by_initial_load_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_BUCKET", 10)
    for value, n_rows in ((0, 120), (1, 300)):
        table = KeyedTable(spark, str(tmp_path), PARTITIONED_SCHEMA, ["p"])
        table.upsert(
            make_df(spark, [(value, key) for key in range(n_rows)], PARTITIONED_SCHEMA)
        )
    assert values(table.read()) == [(1, key) for key in range(300)]
    with pytest.raises(ValueError, match="12 buckets, not 16"):
        KeyedTable(spark, str(tmp_path), PARTITIONED_SCHEMA, ["p"], buckets=16)


def test_scratch_space_deletes_superseded_tables_only_if_it_owns_them(spark):
    def exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    external_df = workspace.materialize(spark.range(3))
    with workspace.ScratchSpace() as scratch:
        first_df = scratch.supersede(external_df, external_df)
        second_df = scratch.supersede(first_df, first_df)
        assert list(map(exists, (external_df, first_df, second_df))) == [
            True,
            False,
            True,
        ]
    assert exists(external_df) and not exists(second_df)


def test_schema_validation_reports_all_mismatches(spark):
    with pytest.raises(
        schemas.SchemaMismatchError, match="v: expected bigint, found int; p: .* no "
    ):
        schemas.require_schema(make_df(spark, [], "v int"), PARTITIONED_SCHEMA)


class StubSession:
    """SparkSession stub exposing only the master, config and checkpoint directory."""

    def __init__(self, master: str, conf: dict[str, str]):
        self.sparkContext = self
        self.master = master
        self.conf = conf
        self._folder = None

    def getCheckpointDir(self):
        return self._folder

    def setCheckpointDir(self, checkpoint_dir):
        self._folder = checkpoint_dir


def test_intermediate_results_use_configured_checkpoint_dir():
    configured_session = StubSession(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.shared_folder(configured_session) == "hdfs:///shared"
    assert workspace.shared_folder(StubSession("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(StubSession("yarn", {}))
