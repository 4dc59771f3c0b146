"""Clean position reports and deduplicate them into snapshots and fixes.

A *snapshot* is a moving vessel's first-arriving report in each minute. A *fix* is a vessel's
first-arriving report with a non-null speed (including zero) in each second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearwake.functions import clock, geo
from nearwake.operators.arrival import arrival_order_columns
from nearwake.operators.frames import aggregate, first_per_key
from nearwake.schemas import ARRIVAL_ORDER

_IS_TIMED = "rx_s IS NOT NULL AND utc_second IS NOT NULL"


def filter_valid_positions(reports: DataFrame) -> DataFrame:
    """Keep reports with an MMSI and coordinates that are set and in range."""
    return reports.filter("mmsi IS NOT NULL").filter(geo.is_valid_position())


def filter_timed(reports: DataFrame) -> DataFrame:
    """Keep reports with both a receive time and the sender's UTC second."""
    return reports.filter(_IS_TIMED)


def filter_moving(reports: DataFrame, min_sog: float = 0.0) -> DataFrame:
    """Keep reports faster than ``min_sog`` knots. The "unknown" speed 102.3 counts as moving."""
    return reports.filter(f"sog > {min_sog}")


def is_usable() -> Column:
    """Return a predicate for reports usable in encounter detection: valid, timestamped and moving."""
    return (
        F.expr(f"mmsi IS NOT NULL AND {_IS_TIMED} AND sog > 0")
        & geo.is_valid_position()
    )


def filter_usable(reports: DataFrame) -> DataFrame:
    """Keep reports that are valid, timestamped and moving."""
    return reports.filter(is_usable())


def bucket_minute(rows: DataFrame, seconds: int = clock.MINUTE_S) -> DataFrame:
    """Add ``minute_s``, which is ``rx_s`` rounded down to a multiple of ``seconds``."""
    return rows.withColumn("minute_s", clock.floor_to_period("rx_s", seconds))


def assign_batches(
    rows: DataFrame,
    minutes: int = clock.BATCH_MINUTES,
    origin_s: int = 0,
    time: str = "minute_s",
) -> DataFrame:
    """Add ``batch_start_s``, the start of each row's tumbling window over the ``time`` column."""
    batch_start = clock.floor_to_period(time, minutes * clock.MINUTE_S, origin_s)
    return rows.withColumn("batch_start_s", batch_start)


def assign_region(rows: DataFrame) -> DataFrame:
    """Add the 10-degree ``region`` containing ``lat`` and ``lon``."""
    return rows.withColumn("region", geo.region())


def haversine_distance(
    rows: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str
) -> DataFrame:
    """Add ``distance_m``, the great-circle distance between two positions in each row."""
    return rows.withColumn("distance_m", geo.distance_m(lat1, lon1, lat2, lon2))


def snapshot_per_minute(
    reports: DataFrame, extra_cols: Sequence[str] = (), scope: Sequence[str] = ()
) -> DataFrame:
    """One row per minute and moving vessel: ``minute_s, mmsi, lat, lon, region``.

    ``carry`` names further columns of the chosen report. Reports that differ in a ``scope``
    column are reduced apart. Reports that have an ``_arrival`` key need no sorting.
    """
    return select_snapshots(bucket_minute(filter_usable(reports)), extra_cols, scope)


def select_snapshots(
    candidates: DataFrame, extra_cols: Sequence[str] = (), scope: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate like :func:`snapshot_per_minute`, given usable rows that already have ``minute_s``."""
    keys = [*scope, "minute_s", "mmsi"]
    order = arrival_order_columns(candidates)
    return assign_region(
        first_per_key(candidates, keys, order, ["lat", "lon", *extra_cols])
    )


def fix_per_second(reports: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per vessel and second: ``mmsi, rx_s, lat, lon, sog`` plus ``extra_cols``."""
    value_cols = ["lat", "lon", "sog", *extra_cols]
    return first_per_key(
        filter_fix_reports(reports), ["mmsi", "rx_s"], ARRIVAL_ORDER, value_cols
    )


def filter_fix_reports(reports: DataFrame) -> DataFrame:
    """Keep reports eligible to be a fix: valid, timestamped and with a non-null speed."""
    return filter_timed(filter_valid_positions(reports)).filter("sog IS NOT NULL")


def cluster_by_time_region(
    snapshots: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Range-partition snapshots by minute and sort each minute by region before writing.

    A minute has at most one row per vessel. ``partition_cols`` lists the coarser time columns that
    partition the output table; the writer preserves a sort order that starts with them.
    """
    by_minute = snapshots.repartitionByRange("minute_s")
    return by_minute.sortWithinPartitions(*partition_cols, "minute_s", "region")


def screen_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports, adding ``n_copies`` and a ``verdict`` (``kept`` or the rejection reason)."""
    deduplicated = aggregate(reports, reports.columns, "count(*) AS n_copies")
    with_region = deduplicated.withColumn(
        "region", F.when(geo.is_valid_position(), geo.region())
    )
    verdict = f"""
        CASE WHEN mmsi IS NULL THEN 'no_mmsi'
             WHEN region IS NULL THEN 'bad_position'
             WHEN NOT ({_IS_TIMED}) THEN 'untimed'
             WHEN sog > 0 THEN 'kept'
             ELSE 'not_moving' END"""
    return assign_batches(bucket_minute(with_region)).withColumn(
        "verdict", F.expr(verdict)
    )
