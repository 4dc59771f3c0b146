"""Encounter detection on live feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearwake.functions import clock, geo
from nearwake.jobs.live import LiveEncounters, WatchedEpisodes
from nearwake.operators import encounters, reports
from nearwake.operators.decoding import MOBILE_TYPES, decode_reports
from nearwake.operators.inspection import watched_vessels
from nearwake.operators.proximity import replicate_to_grid
from nearwake.sources.tables import Source, read_requests
from nearwake.streaming.feeds import (
    FILES_PER_TRIGGER,
    build_stream_writer,
    read_report_stream,
    start_log_micro_batches,
    start_micro_batches,
)

WATERMARK = "2 minutes"


def stream_encounters(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_step: int | None = FILES_PER_TRIGGER,
    follow: bool = False,
    split_crowds: bool = False,
) -> StreamingQuery:
    """Incrementally maintain a table of per-batch encounters from a stream of reports.

    After each micro-batch, the table matches a full recomputation over all reports so far,
    including open batches. Read it with :class:`nearwake.jobs.live.LiveEncounters`.
    """
    store = LiveEncounters(spark, output, split_crowds)
    usable_df = reports.filter_usable(read_report_stream(spark, source, files_per_step))
    pruned_df = usable_df.drop("msg_type", "cog", "nav_status")
    return start_micro_batches(
        pruned_df, lambda batch_df, _: store.add(batch_df), checkpoint, follow
    )


def windowed_encounters(
    stream: DataFrame,
    watermark: str = WATERMARK,
    radius_m: float = encounters.CLOSE_RADIUS_M,
) -> DataFrame:
    """Return a stream that emits each batch window's encounters once the watermark passes it.

    This suits append-only sinks. Unlike :func:`stream_encounters`, it may drop late reports that
    fall behind the watermark, and it does not emit the window that is still open.
    """
    timestamped_df = reports.filter_usable(stream).withColumn(
        "received", F.timestamp_seconds("rx_s")
    )
    snapshots = (
        timestamped_df.withWatermark("received", watermark)
        .groupBy(F.window("received", f"{clock.MINUTE_S} seconds"), "mmsi")
        .agg(F.expr("min_by(struct(lat, lon), struct(file, line_no)) AS first"))
        .select("window", "mmsi", "first.*")
        .transform(reports.assign_region)
    )
    replicated_df = replicate_to_grid(snapshots, radius_m)

    def suffix_columns(points: DataFrame, suffix: int) -> DataFrame:
        columns = ("mmsi", "lat", "lon", "region")
        return points.selectExpr(
            "window", "_cube", *(f"{name} {name}{suffix}" for name in columns)
        )

    pairs = (
        suffix_columns(replicated_df.filter("_home"), 1)
        .join(suffix_columns(replicated_df, 2), ["window", "_cube"])
        .filter("region1 = region2 AND (lat1 < lat2 OR lat1 = lat2 AND lon1 < lon2)")
        .withColumn("distance_m", geo.distance_m("lat1", "lon1", "lat2", "lon2"))
        .filter(f"distance_m > 0 AND distance_m < {radius_m}")
        .withColumn("minute_s", F.unix_seconds("window.start"))
        .transform(encounters.both_directions)
    )
    batch_window = F.window("window", f"{clock.BATCH_S} seconds").alias("batch")
    return (
        pairs.groupBy(batch_window, "mmsi1", "mmsi2")
        .agg(*map(F.expr, encounters.first_minute_aggs("lat", "lon", "distance_m")))
        .selectExpr(
            "unix_seconds(batch.start) AS batch_start_s", *encounters.PAIR_COLUMNS
        )
    )


def stream_windowed_encounters(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_step: int | None = FILES_PER_TRIGGER,
    watermark: str = WATERMARK,
    follow: bool = False,
) -> StreamingQuery:
    """Append each batch window's encounters to a table once, after the watermark passes it."""
    finalized_df = windowed_encounters(
        read_report_stream(spark, source, files_per_step), watermark
    )
    writer = build_stream_writer(finalized_df, checkpoint, follow).partitionBy(
        "batch_start_s"
    )
    return writer.format("parquet").start(output)


def stream_watched_encounters(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    requests: Source,
    files_per_step: int | None = FILES_PER_TRIGGER,
    format: str = "text",
    follow: bool = False,
) -> StreamingQuery:
    """Stream raw logs and maintain the episodes in which a watched vessel is close to another.

    A vessel is watched if it appears in ``requests``. Read the episodes with
    :class:`nearwake.jobs.live.WatchedEpisodes`.
    """
    store = WatchedEpisodes(spark, output)
    watchlist = watched_vessels(read_requests(spark, requests))

    def update_episodes(lines: DataFrame, _: int) -> None:
        store.add(decode_reports(lines, MOBILE_TYPES), watchlist)

    return start_log_micro_batches(
        spark, source, update_episodes, checkpoint, files_per_step, format, follow
    )
