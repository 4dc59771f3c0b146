"""Alerts for moving vessels that stop reporting.

The state is each vessel's *sessions*: runs of fixes with no gap over the silence threshold.
Sessions can be merged in any order, so a late fix just extends one or merges two. They are
partitioned by the day on which the next session starts. A fix cannot change a gap that ended before
it, so a micro-batch reads only the partitions from its earliest fix onward, plus each vessel's
latest session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearwake.functions import clock
from nearwake.operators.frames import aggregate
from nearwake.operators.reports import filter_fix_reports
from nearwake.sources.store import PartitionedTable
from nearwake.streaming.feeds import (
    FILES_PER_TRIGGER,
    read_report_stream,
    start_micro_batches,
)
from nearwake.workspace import cached

SILENCE_S = 600
# Sentinel value of resumed_day_s for a vessel that has not resumed reporting.
NOT_RESUMED = 2**63 - 1

SILENCE_ALERT_SCHEMA = "mmsi bigint, last_s bigint, lat double, lon double, resumed_s bigint, resumed_day_s bigint"
_SESSION_SCHEMA = (
    f"{SILENCE_ALERT_SCHEMA}, start_s bigint, sog double, file string, line_no bigint"
)
_LAST_FIX = "struct(last_s, lat, lon, sog, file, line_no)"


def silence_alerts(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the alerts table maintained by :func:`stream_silence_alerts`."""
    return PartitionedTable(
        spark, f"{output}/alerts", SILENCE_ALERT_SCHEMA, ["resumed_day_s"]
    )


def stream_silence_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_step: int | None = FILES_PER_TRIGGER,
    silence_s: int = SILENCE_S,
    follow: bool = False,
) -> StreamingQuery:
    """Maintain a table of moving fixes followed by more than ``silence_s`` seconds of silence.

    The current time is the latest receive time across all vessels, so an alert is raised while its
    vessel is still silent. ``resumed_s`` is set when the vessel reports again, and the alert is
    retracted if late fixes fill the gap.
    """
    sessions = PartitionedTable(
        spark, f"{output}/spells", _SESSION_SCHEMA, ["resumed_day_s"]
    )
    alerts = silence_alerts(spark, output)

    def process_micro_batch(batch_df: DataFrame, _: int) -> None:
        with cached(_build_slot_sessions(batch_df, silence_s)) as incoming:
            earliest_s = incoming.selectExpr("min(start_s)").first()[0]
            if earliest_s is None:
                return
            sessions.recover()
            days = _day_partitions_since(sessions, earliest_s)
            existing = sessions.read(days).drop("resumed_s", "resumed_day_s")
            sessions.rewrite(
                _merge_sessions(existing.unionByName(incoming), silence_s), days
            )

        now_s = sessions.read([NOT_RESUMED]).selectExpr("max(last_s)").first()[0]
        alert_condition = (
            f"sog > 0 AND coalesce(resumed_s, {now_s}) - last_s > {silence_s}"
        )
        days = _day_partitions_since(sessions, earliest_s)
        alerts.replace(sessions.read(days).filter(alert_condition), days)

    fixes = filter_fix_reports(read_report_stream(spark, source, files_per_step))
    projected_fixes = fixes.select(
        "mmsi", "rx_s", "lat", "lon", "sog", "file", "line_no"
    )
    return start_micro_batches(projected_fixes, process_micro_batch, checkpoint, follow)


def _day_partitions_since(sessions: PartitionedTable, time_s: int) -> list[int]:
    return [day for day in sessions.partitions() if day > time_s - clock.DAY_S]


def _build_slot_sessions(fixes: DataFrame, silence_s: int) -> DataFrame:
    """Build one session per vessel and time slot, as no gap within a slot exceeds ``silence_s``."""
    slotted = fixes.withColumn("spell", clock.floor_to_period("rx_s", silence_s))
    return _aggregate_sessions(
        slotted.selectExpr("*", "rx_s AS start_s", "rx_s AS last_s")
    )


def _merge_sessions(sessions: DataFrame, silence_s: int) -> DataFrame:
    window_spec = "PARTITION BY mmsi ORDER BY start_s"
    prev_end = f"max(last_s) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    sessionized = sessions.selectExpr(
        "*", f"IF(start_s - {prev_end} <= {silence_s}, NULL, start_s) AS opened_s"
    ).selectExpr("*", f"max(opened_s) OVER ({window_spec}) AS spell")
    resumed_day = F.coalesce(
        clock.floor_to_period("resumed_s", clock.DAY_S), F.lit(NOT_RESUMED)
    )
    merged = _aggregate_sessions(sessionized).selectExpr(
        "*", f"lead(start_s) OVER ({window_spec}) AS resumed_s"
    )
    return merged.withColumn("resumed_day_s", resumed_day)


def _aggregate_sessions(partial_sessions: DataFrame) -> DataFrame:
    return aggregate(
        partial_sessions,
        ["mmsi", "spell"],
        "min(start_s) AS start_s",
        f"min_by({_LAST_FIX}, struct(~last_s, file, line_no)) AS last_fix",
    ).selectExpr("mmsi", "start_s", "last_fix.*")
