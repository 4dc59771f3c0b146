"""Tests for versioned tables and the live stores that write to them incrementally."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from nearwake import schemas
from nearwake.filesystem import FileSystem
from nearwake.jobs import history, live
from nearwake.operators.bounds import CoveringRanges
from nearwake.sources import versions
from nearwake.sources.encounters import (
    read_encounters,
    scan_encounters,
    write_encounters,
)
from nearwake.sources.versions import Version, VersionedTable
from tests.builders import (
    T0,
    list_data_files,
    make_df,
    make_encounter,
    make_report,
    make_reports_df,
    values,
)

ROW_SCHEMA = "k bigint, v bigint, p bigint"


class WrittenRowCounter:
    """Read rows from the data files added to a directory since the last check."""

    def __init__(self, table_dir: Path):
        self._folder = table_dir
        self._seen = list_data_files(table_dir)

    def rows(self, *columns: str) -> list[tuple]:
        new_files = list_data_files(self._folder) - self._seen
        self._seen |= new_files
        tables = (
            pq.ParquetFile(self._folder / path).read(list(columns))
            for path in new_files
        )
        return sorted(
            tuple(row.values()) for table in tables for row in table.to_pylist()
        )


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MAX_VERSIONS", 6)
    table = VersionedTable(spark, str(tmp_path / "t [1]"), ROW_SCHEMA, "p", ["k"])
    rng, state = random.Random(1), {k: k * k for k in range(3000)}
    table.commit(make_df(spark, [(k, v, k % 2) for k, v in state.items()], ROW_SCHEMA))
    initial_snapshot_df = table.read()
    for step in range(8):
        changes = [
            (k, step, k % 2, rng.random() < 0.4) for k in rng.sample(range(6), 3)
        ]
        table.commit(make_df(spark, changes, f"{ROW_SCHEMA}, removed boolean"))
        state |= {k: None if removed else v for k, v, _, removed in changes}
    expected = [(k, v, k % 2) for k, v in state.items() if v is not None]
    assert values(table.read()) == expected
    assert values(table.read(CoveringRanges([(1, 1)]))) == [
        row for row in expected if row[2]
    ]
    oldest_version, *newer_versions = table.manifest().versions
    assert oldest_version.folder.startswith("version=1/") and len(newer_versions) < 8

    table.compact()
    assert (
        values(table.read())
        == values(table.newest_version().drop("removed"))
        == expected
    )
    assert len(table.superseded_folders()) == table.manifest().number - 1
    assert values(initial_snapshot_df, "sum(v)") == [(sum(k * k for k in range(3000)),)]


def test_concurrent_commit_conflict_fails_without_data_loss(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), ROW_SCHEMA, "p", ["k"])
    original_write = VersionedTable._write

    def write_after_concurrent_commit(*args):
        monkeypatch.undo()
        table.commit(make_df(spark, [(1, 10, 0)], ROW_SCHEMA))
        return original_write(*args)

    monkeypatch.setattr(VersionedTable, "_write", write_after_concurrent_commit)
    pending_df = make_df(spark, [(2, 20, 0)], ROW_SCHEMA)
    with pytest.raises(FileExistsError, match="another writer"):
        table.commit(pending_df)
    assert values(table.read()) == [(1, 10, 0)] and len(table.superseded_folders()) == 1
    table.commit(pending_df)
    assert values(table.read()) == [(1, 10, 0), (2, 20, 0)]


def test_write_amplification_is_bounded_over_a_year_of_per_minute_commits():
    active_versions = []
    bytes_rewritten = 0
    n_commits = 525_600
    for _ in range(n_commits):
        if len(active_versions) >= versions.MAX_VERSIONS:
            start = versions._find_compaction_start(active_versions)
            active_versions[start:] = [
                Version(
                    "", sum(version.n_bytes for version in active_versions[start:]), []
                )
            ]
            bytes_rewritten += active_versions[-1].n_bytes
        active_versions.append(Version("", 1, []))
    assert (
        len(active_versions) <= versions.MAX_VERSIONS
        and bytes_rewritten < 10 * n_commits
    )


def test_multi_batch_write_is_atomic(spark, tmp_path, monkeypatch):
    def write_batches(mmsi, batches):
        df = make_df(
            spark,
            [make_encounter(n, mmsi, 9) for n in batches],
            schemas.ENCOUNTER_SCHEMA,
        )
        write_encounters(df, str(tmp_path), "versioned")

    def read_mmsis():
        encounters_df = read_encounters(spark, str(tmp_path))
        return [mmsi for _, mmsi in values(encounters_df, "minute_s", "mmsi1")]

    def fail_move(*_):
        raise OSError("stopped")

    write_batches(1, [0, 1, 2])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystem, "move", fail_move)
        write_batches(2, [1, 2, 3])
    assert len(list_data_files(tmp_path)) == 6 and read_mmsis() == [1, 1, 1]
    write_batches(3, [1, 2, 3])
    assert read_mmsis() == [1, 3, 3, 3]
    assert values(
        scan_encounters(spark, str(tmp_path), "versioned", [T0]), "mmsi1"
    ) == [(1,)]
    with pytest.raises(ValueError, match="keys"):
        VersionedTable(spark, str(tmp_path), ROW_SCHEMA, "p", ["k"]).commit(
            make_df(spark, [], ROW_SCHEMA)
        )


def minute(spark, minute_no: int, mmsis=(1, 2)):
    rows = [
        make_report(10 * minute_no + mmsi, mmsi, T0 + 60 * minute_no, 60 * mmsi)
        for mmsi in mmsis
    ]
    return make_reports_df(spark, rows)


def test_micro_batch_writes_only_affected_minute_and_changed_encounters(
    spark, tmp_path
):
    store = live.LiveEncounters(spark, str(tmp_path))
    store.add(minute(spark, 0).union(minute(spark, 1)).union(minute(spark, 2)))
    pair_writes = WrittenRowCounter(tmp_path / "close_pairs")
    encounter_writes = WrittenRowCounter(tmp_path / "encounters")
    changes_df = store.add(minute(spark, 3, (1, 2, 3)))
    assert pair_writes.rows("minute_s", "removed") == [(T0 + 180, False)] * 2 + [
        (T0 + 180, True)
    ]
    expected_inserts = [(2, 3, "inserted"), (3, 2, "inserted")]
    assert encounter_writes.rows("mmsi1", "mmsi2", "outcome") == expected_inserts
    assert values(changes_df, "mmsi1", "mmsi2", "outcome") == expected_inserts

    rows_before = values(store.read())
    assert len(live.compact_store(spark, str(tmp_path)).figures["unused_folders"]) == 6
    assert values(read_encounters(spark, str(tmp_path / "encounters"))) == rows_before


def test_day_long_batch_is_tracked_with_bounded_range_count(spark, tmp_path):
    timestamps_expr = f"explode(sequence({T0}L, {T0 + 86400}L, 60)) AS rx_s"
    batch_df = minute(spark, 0, [1]).selectExpr("* EXCEPT (rx_s)", timestamps_expr)
    affected = live.SnapshotLog(spark, str(tmp_path)).add(batch_df)
    assert affected.minutes.count() == 1441 and len(affected.spans.ranges) <= 32


def test_micro_batch_writes_only_extended_episodes(spark, tmp_path):
    store = live.WatchedEpisodes(spark, str(tmp_path))
    watchlist_df = make_df(spark, [(1, 7), (5, 8)], "mmsi bigint, request_id bigint")
    store.add(minute(spark, 0, (1, 2, 5, 6)), watchlist_df)
    episode_writes = WrittenRowCounter(tmp_path / "episodes")
    store.add(minute(spark, 1), watchlist_df)
    assert episode_writes.rows("mmsi", "end_s", "removed") == [
        (1, T0, True),
        (1, T0 + 60, False),
    ]
    assert values(store.read(), "mmsi", "n_minutes") == [(1, 2), (5, 1)]


def test_pair_history_upsert_writes_only_changes(spark, tmp_path):
    def upsert(rows):
        encounters_df = make_df(spark, rows, schemas.ENCOUNTER_SCHEMA)
        return history.upsert_pair_history(spark, encounters_df, str(tmp_path)).rows

    upsert([make_encounter(0, 0, n) for n in range(1, 500)])
    pair_writes = WrittenRowCounter(tmp_path / "pairs")
    merged_df = upsert([make_encounter(0, 0, 1), make_encounter(1, 0, 2)])
    assert pair_writes.rows("mmsi2", "n_batches") == [(2, 1)]
    assert values(merged_df.filter("outcome != 'unchanged'"), "mmsi2", "n_batches") == [
        (2, 2)
    ]
