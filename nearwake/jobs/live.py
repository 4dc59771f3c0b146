"""Incremental encounter tables that accept reports at any time and write only the changes.

An update commits to several tables in sequence. Each commit is derived from the preceding commits
and the incoming reports, so an interrupted update is safe to retry.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearwake import schemas
from nearwake.functions import clock
from nearwake.operators import encounters, reports
from nearwake.operators.approaches import EPISODE_GAP_S, sessionize_minutes
from nearwake.operators.bounds import CoveringRanges
from nearwake.operators.encounters import CLOSE_RADIUS_M, BATCH_PAIR_KEYS
from nearwake.operators.joins import join_lookup
from nearwake.operators.proximity import filter_near_anchors
from nearwake.outcome import Outcome
from nearwake.sources.tables import Source, read_reports
from nearwake.sources.versions import VersionedTable
from nearwake.workspace import ScratchSpace

WATCHED_EPISODES_SCHEMA = (
    "mmsi bigint, other_mmsi bigint, start_s bigint, end_s bigint, n_minutes bigint, "
    "min_distance_m double, request_id bigint"
)
_WATCHED_MINUTES_SCHEMA = "mmsi bigint, other_mmsi bigint, request_id bigint, minute_s bigint, distance_m double"
_CLOSE_PAIRS_SCHEMA = (
    "minute_s bigint, mmsi1 bigint, lat1 double, lon1 double, "
    "mmsi2 bigint, lat2 double, lon2 double, distance_m double"
)


@dataclass(frozen=True)
class AffectedMinutes:
    """The distinct ``minutes`` in the incoming reports, and a few time ranges that cover them."""

    minutes: DataFrame
    spans: CoveringRanges

    @property
    def batches(self) -> CoveringRanges:
        return self.spans.whole(clock.BATCH_S)


class SnapshotLog:
    """A log of the snapshot candidates from every update, deduplicated on read.

    Deduplication depends only on the reports' original arrival order, so updates may be late,
    out of order or replayed.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{schemas.SNAPSHOT_SCHEMA}, file string, line_no bigint, batch_start_s bigint"
        self.table = VersionedTable(
            spark, path, schema, "batch_start_s", fold=self._chosen
        )

    def add(
        self, reports_df: DataFrame, scratch: ScratchSpace | None = None
    ) -> AffectedMinutes:
        """Commit the snapshot candidates and materialize their distinct minutes in ``scratch``."""
        usable = reports.bucket_minute(reports.filter_usable(reports_df))
        added = self.table.commit(self._chosen(usable)).select(
            "batch_start_s", "minute_s"
        )
        minutes = (scratch or ScratchSpace()).keep(added.distinct())
        return AffectedMinutes(
            minutes,
            CoveringRanges.covering(minutes, "minute_s", "minute_s", clock.BATCH_S),
        )

    def snapshots(self, affected: AffectedMinutes) -> DataFrame:
        in_range = self.table.read(affected.batches).filter(
            affected.spans.hold("minute_s")
        )
        return in_range.join(affected.minutes, "minute_s", "left_semi").drop(
            "batch_start_s"
        )

    @staticmethod
    def _chosen(candidates: DataFrame) -> DataFrame:
        return reports.assign_batches(
            reports.select_snapshots(candidates, schemas.ARRIVAL_ORDER)
        )


class LiveEncounters:
    """Incrementally maintained encounters, with their underlying snapshots and close pairs.

    An update recomputes pairs only for the affected minutes, then writes those pairs and any
    changed encounters. ``split_crowds`` distributes the ranking of dense areas to reduce skew.
    """

    def __init__(self, spark: SparkSession, path: str, split_crowds: bool = False):
        self._split_crowds = split_crowds
        self._log = SnapshotLog(spark, f"{path}/snapshots")
        self._pairs = _minute_table(spark, f"{path}/close_pairs", _CLOSE_PAIRS_SCHEMA)
        schema = f"{schemas.ENCOUNTER_SCHEMA}, outcome string"
        self._encounters = VersionedTable(
            spark, f"{path}/encounters", schema, "batch_start_s", BATCH_PAIR_KEYS
        )
        self.tables = (self._log.table, self._pairs, self._encounters)

    def read(self) -> DataFrame:
        return self._encounters.read().drop("outcome")

    def add(self, reports_df: DataFrame) -> DataFrame:
        """Ingest reports and return the changed encounters, each with its ``outcome``."""
        with ScratchSpace() as scratch:
            affected = self._log.add(reports_df, scratch)
            snapshots = self._log.snapshots(affected)
            pairs = encounters.close_pairs(snapshots, split_crowds=self._split_crowds)
            self._pairs.commit(reports.assign_batches(pairs), emptied=affected.minutes)
        recomputed = encounters.pairs_to_encounters(self._pairs.read(affected.batches))
        diff = encounters.compare_encounters(
            self._encounters.read(affected.batches), recomputed
        )
        changes = diff.filter("outcome != 'unchanged'")
        with_tombstones = changes.selectExpr("*", "outcome = 'deleted' AS removed")
        return self._encounters.commit(with_tombstones).drop("removed")

    def merge(self, reports_df: DataFrame) -> DataFrame:
        """Ingest reports like :meth:`add`, but also return the unchanged encounters."""
        existing = self.read()
        changes = self.add(reports_df)
        unchanged = existing.join(changes, BATCH_PAIR_KEYS, "left_anti")
        return changes.unionByName(unchanged.withColumn("outcome", F.lit("unchanged")))


class WatchedEpisodes:
    """Incrementally maintained episodes in which a watched vessel is close to another vessel."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = SnapshotLog(spark, f"{path}/snapshots")
        self._minutes = _minute_table(spark, f"{path}/minutes", _WATCHED_MINUTES_SCHEMA)
        schema = f"{WATCHED_EPISODES_SCHEMA}, end_day_s bigint"
        keys = ["mmsi", "other_mmsi", "end_s"]
        self._episodes = VersionedTable(
            spark, f"{path}/episodes", schema, "end_day_s", keys
        )
        self.tables = (self._log.table, self._minutes, self._episodes)

    def read(self) -> DataFrame:
        return self._episodes.read().drop("end_day_s")

    def add(self, reports_df: DataFrame, watchlist: DataFrame) -> None:
        """Ingest reports and recompute pairs near ``watchlist`` vessels in the affected minutes."""
        with ScratchSpace() as scratch:
            affected = self._log.add(reports_df, scratch)
            if not affected.spans:
                return
            watchlist = scratch.keep(watchlist.withColumn("is_watched", F.lit(True)))
            snapshots = self._log.snapshots(affected).drop(*schemas.ARRIVAL_ORDER)
            flagged = join_lookup(
                snapshots, watchlist, ["mmsi"], ["minute_s"], "left", scratch
            )
            flagged = flagged.selectExpr(
                *snapshots.columns, "is_watched IS NOT NULL AS is_watched"
            )
            positions = scratch.keep_apart(flagged, "is_watched")
            anchors = positions.filter("is_watched")
            nearby = filter_near_anchors(
                positions.drop("is_watched"),
                anchors,
                CLOSE_RADIUS_M,
                ["minute_s"],
                scratch,
            )
            pairs = reports.assign_batches(encounters.proximity_pairs(nearby))
            renamed = pairs.withColumnsRenamed({"mmsi1": "mmsi", "mmsi2": "other_mmsi"})
            self._minutes.commit(
                renamed.join(watchlist, "mmsi"), emptied=affected.minutes
            )
        ranges = affected.spans.ranges
        self._rejoin(ranges[0][0] - EPISODE_GAP_S, ranges[-1][1] + EPISODE_GAP_S)

    def _rejoin(self, since_s: int, until_s: int) -> None:
        """Recompute the episodes that overlap a time range and commit the changes."""
        overlaps = f"end_s >= {since_s} AND start_s <= {until_s}"
        existing = self._episodes.read(
            CoveringRanges.since(since_s).whole(clock.DAY_S)
        ).filter(overlaps)
        bounds = f"least(min(start_s), {since_s})", f"greatest(max(end_s), {until_s})"
        minutes = self._minutes.read(
            CoveringRanges(existing.selectExpr(*bounds).collect()).whole(clock.BATCH_S)
        )
        recomputed = sessionize_minutes(
            minutes, ["mmsi", "other_mmsi", "request_id"]
        ).filter(overlaps)
        keys = self._episodes.keys
        values = "struct(start_s, n_minutes, min_distance_m, request_id)"
        changes = (
            existing.selectExpr(*keys, f"{values} AS old")
            .join(recomputed.selectExpr(*keys, f"{values} AS new"), keys, "full")
            .filter("old IS DISTINCT FROM new")
            .selectExpr(*keys, "new.*", "new IS NULL AS removed")
            .withColumn("end_day_s", clock.floor_to_period("end_s", clock.DAY_S))
        )
        self._episodes.commit(changes)


def merge_reports(
    spark: SparkSession, source: Source, store: str, split_crowds: bool = False
) -> Outcome:
    """Merge decoded reports, including late ones, and return each encounter with its outcome.

    The first merge creates the store. Subsequent merges write only the changed encounters.
    """
    return Outcome(
        LiveEncounters(spark, store, split_crowds).merge(read_reports(spark, source))
    )


def compact_store(spark: SparkSession, store: str) -> Outcome:
    """Compact a live store's table versions and list the directories that are no longer used.

    Run this between writes. Writers compact small versions automatically; a full compaction
    benefits readers that scan the entire history.
    """
    live_stores = LiveEncounters(spark, store), WatchedEpisodes(spark, store)
    tables = {
        table.path: table for live_store in live_stores for table in live_store.tables
    }.values()
    for table in tables:
        table.compact()
    unused = [folder for table in tables for folder in table.superseded_folders()]
    return Outcome(
        spark.createDataFrame(zip(unused), "folder string"), {"unused_folders": unused}
    )


def _minute_table(spark: SparkSession, path: str, schema: str) -> VersionedTable:
    table_schema = f"{schema}, batch_start_s bigint"
    return VersionedTable(spark, path, table_schema, "batch_start_s", ["minute_s"])
